"""Readers: source systems (JDBC, table folders), landing batches, layer tables."""
