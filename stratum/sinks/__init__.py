"""Writers: landing batches, run snapshots, versioned tables, JDBC, audit log."""
