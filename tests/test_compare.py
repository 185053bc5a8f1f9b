"""Snapshot diff, full-load counts and schema drift on small hand-built rows."""

from __future__ import annotations

from stratum.operators.compare import full_load_counts, snapshot_diff
from stratum.plans.source_checks import schema_drift

SCHEMA = "k int, v string, n double"


def test_snapshot_diff_marks_each_kind_of_change(spark):
    old = spark.createDataFrame(
        [(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, None, 4.0), (5, "e ", 5.0)], SCHEMA
    )
    new = spark.createDataFrame(
        [(2, "b", None), (3, "c", 3.5), (4, None, 4.0), (5, "e", 5.0), (6, "f", 6.0)], SCHEMA
    )
    got = sorted(tuple(r) for r in snapshot_diff(old, new, ["k"]).collect())
    # NULL equals NULL (keys 2 and 4 unchanged); trailing spaces count (key 5).
    assert got == [(1, "delete"), (3, "update"), (5, "update"), (6, "insert")]


def test_full_load_counts_fill_the_deleted_count(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)], SCHEMA)
    new = spark.createDataFrame([(2, "b", 2.0), (3, "x", 3.0), (4, "d", 4.0), (None, "n", 0.0)], SCHEMA)
    row = full_load_counts(old, new, ["k"]).collect()[0]
    assert tuple(row) == (4, 2, 2, 1)


def test_schema_drift_reports_missing_extra_and_changed_columns(spark):
    target = spark.createDataFrame([], "id bigint, Name string, amount decimal(18,2)")
    batch = spark.createDataFrame([], "ID bigint, name string, amount double, note string")
    assert sorted(schema_drift(target, batch)) == [
        ("amount", "type_changed", "decimal(18,2)", "double"),
        ("note", "extra_in_batch", None, "string"),
    ]
