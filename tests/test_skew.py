"""Hot keys: one key holding a third of the rows, checked against brute force.

The inputs are made up for the test: a landed history in which one order is
landed many times as exact copies in every run, beside many single-row
orders and a few rows without a key, and a target holding one key many times.
"""

from __future__ import annotations

from collections import Counter

import pytest

from stratum.operators.history import replay_history
from stratum.operators.merge import upsert
from stratum.operators.quality import exact_repeat_reasons, profile_columns

RUNS = ["r1", "r2", "r3", "r4", "r5"]
HOT_COPIES_PER_RUN = 130
COLD_KEYS = 1200


def history_rows():
    rows = []
    for i, run in enumerate(RUNS):
        # The hot order: one row per run, copied; its amount changes per run.
        rows += [(run, 1, f"v{i}", i * 10)] * HOT_COPIES_PER_RUN
    for k in range(2, COLD_KEYS + 2):
        rows.append((RUNS[k % len(RUNS)], k, f"c{k}", k))
    rows += [("r2", None, "no key", 0), ("r2", None, "no key", 0), ("r4", None, "other", 1)]
    return rows


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(history_rows(), "run string, k long, label string, amount int")


def test_hot_key_holds_a_third_of_the_rows():
    rows = history_rows()
    hot = sum(1 for r in rows if r[1] == 1)
    assert hot * 3 >= len(rows)


def test_replay_matches_brute_force(history):
    expected = {}
    for row in sorted(set(history_rows()), key=lambda r: r[0]):
        if row[1] is not None:
            expected[row[1]] = row
    unkeyed = {r for r in history_rows() if r[1] is None}
    want = sorted(list(expected.values()) + list(unkeyed), key=repr)
    got = sorted((tuple(r) for r in replay_history(history, "run", "k").collect()), key=repr)
    assert got == want


def test_repeat_quarantine_matches_brute_force(history):
    flagged = exact_repeat_reasons(history, null_checks={"null_key": "k"})
    got = Counter(
        (tuple(r[:4]), tuple(r["reasons"])) for r in flagged.where("size(reasons) > 0").collect()
    )
    want = Counter()
    for row, n in Counter(history_rows()).items():
        base = ["null_key"] if row[1] is None else []
        if base:
            want[(row, tuple(base))] += 1
        if n > 1:
            want[(row, tuple(sorted(base + ["repeated_row"])))] += n - 1
    assert got == want


def test_profile_matches_brute_force(history):
    got = {
        (r["run"], r["column_name"]): (r["rows"], r["null_count"], r["distinct_count"])
        for r in profile_columns(history, "run").collect()
    }
    rows = history_rows()
    for run in RUNS:
        in_run = [r for r in rows if r[0] == run]
        for pos, name in ((1, "k"), (2, "label"), (3, "amount")):
            values = [r[pos] for r in in_run]
            nulls = sum(v is None for v in values)
            distinct = len({v for v in values if v is not None})
            assert got[(run, name)] == (len(in_run), nulls, distinct)


def test_upsert_replaces_every_copy_of_a_hot_target_key(spark):
    target_rows = [(1, "old")] * 400 + [(k, f"t{k}") for k in range(2, 200)]
    batch_rows = [(1, "new"), (500, "added"), (None, "no key")]
    target = spark.createDataFrame(target_rows, "k long, label string")
    batch = spark.createDataFrame(batch_rows, "k long, label string")
    got = Counter(tuple(r) for r in upsert(target, batch, "k").collect())
    want = Counter([(1, "new")] * 400 + [(k, f"t{k}") for k in range(2, 200)])
    want.update([(500, "added"), (None, "no key")])
    assert got == want
