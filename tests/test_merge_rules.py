"""Upsert, conflict and watermark rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.operators import merge
from stratum.operators.history import replay_history
from stratum.operators.merge import (
    KeyConflictError,
    SchemaDriftError,
    assert_no_conflicts,
    flag_conflicting_rows,
    merge_conflicts,
    merge_counts,
    merge_summary,
    split_conflicting_rows,
    upsert,
)
from stratum.operators.quality import expand_counts
from stratum.operators.watermark import mark_progression, watermark_filter

KV = "k int, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_merge_case(spark):
    target = spark.createDataFrame(
        [(1, "keep"), (2, "old"), (3, "same"), (4, "d1"), (4, "d2"), (None, "tn")], KV
    )
    source = spark.createDataFrame(
        [(2, None), (3, "same"), (4, "new"), (5, "i1"), (5, "i2"), (None, "sn")], KV
    )
    assert_no_conflicts(target, source, "k")
    merged = upsert(target, source, "k")
    assert rows(merged) == sorted(
        [(1, "keep"), (2, None), (3, "same"), (4, "new"), (4, "new"), (5, "i1"), (5, "i2"),
         (None, "tn"), (None, "sn")],
        key=repr,
    )
    counts = merge_counts(target, source, "k").collect()[0]
    assert (counts["Records_inserted"], counts["Records_updated"]) == (3, 3)


def test_summary_counts_and_conflicts_in_one_pass(spark):
    target = spark.createDataFrame(
        [(1, "keep"), (2, "old"), (3, "same"), (4, "d1"), (4, "d2"), (None, "tn")], KV
    )
    source = spark.createDataFrame(
        [(2, None), (3, "same"), (4, "new"), (5, "i1"), (5, "i2"), (None, "sn")], KV
    )
    summary = merge_summary(target, source, "k").collect()[0]
    assert tuple(summary) == (6, 3, 3, 0, 0)
    again = source.unionAll(spark.createDataFrame([(2, "again")], KV))
    assert merge_summary(target, again, "k").collect()[0]["conflicting_keys"] == 1


@pytest.mark.parametrize("words", [1, merge.FILTER_WORDS])
@pytest.mark.parametrize("key_type", ["int", "long"])
def test_full_filter_and_other_key_types_lose_no_match(spark, monkeypatch, words, key_type):
    monkeypatch.setattr(merge, "FILTER_WORDS", words)
    target = spark.range(500).selectExpr("cast(id as int) as k", "'old' as v")
    source = spark.range(400, 700).selectExpr(f"cast(id as {key_type}) as k", "'new' as v")
    expected = sorted([(k, "old") for k in range(400)] + [(k, "new") for k in range(400, 700)])
    assert sorted(tuple(r) for r in upsert(target, source, "k").collect()) == expected
    assert sorted(tuple(r) for r in upsert(target, source, "k", repeated_keys=False).collect()) == expected
    summary = merge_summary(target, source, "k", target_repeats=True).collect()[0]
    assert tuple(summary) == (300, 200, 100, 0, 0, 0)


def test_duplicate_matching_key_is_a_conflict(spark):
    target = spark.createDataFrame([(2, "old")], KV)
    source = spark.createDataFrame([(2, None), (2, "again")], KV)
    assert rows(merge_conflicts(target, source, "k")) == [(2, 2, 1)]
    with pytest.raises(KeyConflictError):
        assert_no_conflicts(target, source, "k")


def test_unmatched_repeated_keys_and_null_keys_never_conflict(spark):
    target = spark.createDataFrame([(1, "a"), (None, "x")], KV)
    source = spark.createDataFrame([(5, "i1"), (5, "i2"), (None, "y"), (None, "z")], KV)
    assert merge_conflicts(target, source, "k").count() == 0


def test_key_text_is_split_and_trimmed(spark):
    schema = "a int, b int, v string"
    target = spark.createDataFrame([(1, 1, "t"), (1, None, "tn")], schema)
    source = spark.createDataFrame([(1, 1, "s"), (1, None, "sn")], schema)
    merged = upsert(target, source, " a , b ")
    assert rows(merged) == sorted([(1, 1, "s"), (1, None, "tn"), (1, None, "sn")], key=repr)
    with pytest.raises(ValueError):
        upsert(target, source, " , ")


def test_schema_drift_stops_the_merge(spark):
    target = spark.createDataFrame([(1, "a")], KV)
    source = spark.createDataFrame([(1, "a", 2)], "k int, v string, extra int")
    with pytest.raises(SchemaDriftError):
        upsert(target, source, "k")


def test_quarantine_keeps_only_unambiguous_rows(spark):
    batch = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "x"), (2, "y"), (None, "n"), (None, "m")], KV
    )
    clean, quarantine = split_conflicting_rows(batch, "k")
    assert rows(clean) == sorted([(1, "a"), (None, "n"), (None, "m")], key=repr)
    assert rows(quarantine) == [(2, "x"), (2, "y")]


def test_flagged_rows_match_brute_force_on_composite_keys(spark):
    batch_rows = [
        (1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (1, 2, "a"), (1, None, "x"),
        (1, None, "y"), (None, 2, "p"), (None, 2, "q"), (2, 2, None), (2, 2, None),
        (2, 3, None), (2, 3, "z"),
    ]
    flagged = flag_conflicting_rows(
        spark.createDataFrame(batch_rows, "a int, b int, v string"), ["a", "b"]
    )
    distinct = set(batch_rows)
    held = {}
    for a, b, v in distinct:
        if a is not None and b is not None:
            held[(a, b)] = held.get((a, b), 0) + 1
    expected = sorted(
        ((a, b, v, held.get((a, b), 0) > 1) for a, b, v in distinct), key=repr
    )
    assert rows(flagged) == expected


def test_hot_target_key_expands_in_chunks(spark):
    counted = spark.createDataFrame([("hot", 250), ("cold", 1)], "v string, n long")
    expanded = expand_counts(counted, "n", chunk=100)
    assert expanded.where("v = 'hot'").count() == 250
    assert expanded.where("v = 'cold'").count() == 1


MARK = dt.datetime(2024, 1, 10)
WATERMARK_ROWS = [
    (1, dt.datetime(2024, 1, 9, 23, 59, 59, 999999)),
    (2, dt.datetime(2024, 1, 10)),
    (3, dt.datetime(2024, 1, 10, 0, 0, 0, 1)),
    (4, None),
]


@pytest.fixture
def marked(spark):
    df = spark.createDataFrame(WATERMARK_ROWS, "id int, updated_at timestamp_ntz")
    return df


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_incremental_keeps_only_rows_strictly_past_the_mark(marked):
    assert ids(watermark_filter(marked, "INC", "updated_at", MARK)) == [3]
    assert ids(watermark_filter(marked, "INC", "updated_at", "2024-01-10 00:00:00")) == [3]


@pytest.mark.parametrize("strategy", ["FULL", "inc", "INC ", None])
def test_other_strategies_and_null_marks_keep_everything(marked, strategy):
    assert ids(watermark_filter(marked, strategy, "updated_at", MARK)) == [1, 2, 3, 4]
    assert ids(watermark_filter(marked, "INC", "updated_at", None)) == [1, 2, 3, 4]


def test_mark_filter_reaches_the_parquet_scan(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_line.parquet")
    plan = watermark_filter(lines, "INC", "updated_at", MARK)._jdf.queryExecution().executedPlan()
    assert "GreaterThan(updated_at" in plan.toString()


def test_mark_never_moves_backwards(spark):
    batches = spark.createDataFrame(
        [
            ("r1", dt.datetime(2024, 1, 5)),
            ("r2", dt.datetime(2024, 1, 3)),
            ("r3", None),
            ("r4", dt.datetime(2024, 1, 7)),
        ],
        "run string, updated_at timestamp_ntz",
    )
    got = {r["run"]: (r["watermark_from"], r["watermark_to"]) for r in mark_progression(
        batches, "run", "updated_at"
    ).collect()}
    assert got["r1"] == (None, dt.datetime(2024, 1, 5))
    assert got["r2"] == (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5))
    assert got["r3"] == (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5))
    assert got["r4"] == (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 7))


def sequential_replay(runs):
    """Apply runs one at a time, the way a loader does it (brute force)."""
    table = []
    for run, batch in sorted(runs.items()):
        for k, v in sorted(set(batch), key=repr):
            if k is not None and any(row[1] == k for row in table):
                table = [(run, k, v) if row[1] == k else row for row in table]
            else:
                table.append((run, k, v))
    return sorted(table, key=repr)


keys = st.one_of(st.none(), st.integers(0, 4))
values = st.sampled_from(["a", "b"])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dictionaries(st.sampled_from(["r1", "r2", "r3"]), st.lists(st.tuples(keys, values), max_size=6)))
def test_closed_form_replay_equals_sequential_merges(spark, runs):
    # A run holding one key in two different rows is a conflict; skip those.
    for batch in runs.values():
        distinct = set(batch)
        seen = [k for k, _ in distinct if k is not None]
        if len(seen) != len(set(seen)):
            return
    data = [(run, k, v) for run, batch in runs.items() for k, v in batch]
    df = spark.createDataFrame(data, "run string, k int, v string")
    got = sorted((tuple(r) for r in replay_history(df, "run", "k").collect()), key=repr)
    assert got == sequential_replay(runs)
