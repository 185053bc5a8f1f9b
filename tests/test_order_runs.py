"""Silver and gold kept current by changes, as-of joins, extract ranges and run summaries."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.lake import Lake, glob_paths, read_current
from stratum.operators.asof import as_of
from stratum.operators.merge import upsert
from stratum.operators.ranges import balanced_ranges
from stratum.plans import order_lines, order_runs
from stratum.session import fresh_dir
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (order_runs.monthly_silver, order_runs.MONTHLY_SILVER_SQL),
    (order_runs.gold_totals_by_change, order_runs.GOLD_TOTALS_BY_CHANGE_SQL),
    (order_lines.order_status_at_line_change, order_lines.ORDER_STATUS_AT_LINE_CHANGE_SQL),
])
def test_report_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


SCHEMA = "run string, id long, day string, value int"
RUNS = [
    [("r1", 1, "2024-01-05", 1), ("r1", 2, "2024-02-05", 1), ("r1", 3, "2024-03-05", 1), ("r1", None, None, 1), ("r1", None, None, 1)],
    [("r2", 2, "2024-03-06", 2), ("r2", 2, "2024-03-06", 2), ("r2", 1, "2024-01-05", 8), ("r2", 1, "2024-01-05", 9), ("r2", None, None, 1)],
    [("r3", 4, "2024-04-01", 3)],
]


def test_merge_by_part_equals_upserts_and_keeps_other_files(spark):
    lake, place = Lake(fresh_dir(spark, "lake")), ("silver_s_g", "orders")
    month = F.trunc(F.col("day").cast("date"), "month")
    whole = spark.createDataFrame([], SCHEMA)
    files, written = {}, []
    for rows in RUNS:
        batch = spark.createDataFrame(rows, SCHEMA)
        parts = order_runs.merge_by_part(spark, lake, place, batch, "run", "id", month).collect()
        clear = batch.dropDuplicates().where("not (run = 'r2' and id <=> 1)")
        whole = spark.createDataFrame(upsert(whole, clear, "id").collect(), SCHEMA)
        got = spark.read.parquet(*(p["folder"] for p in parts))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, whole.collect()))
        assert sum(p["row_count"] for p in parts) == whole.count()
        before, files = files, {p["part"]: glob_paths(spark, f"{p['folder']}/*") for p in parts}
        written.append({part for part in files if files[part] != before.get(part)})
    assert written == [{"2024-01-01", "2024-02-01", "2024-03-01", "none"}, {"2024-03-01", "none"}, {"2024-04-01"}]
    assert {p["part"]: p["last_written_by"] for p in parts} == {"2024-01-01": "r1", "2024-03-01": "r2", "2024-04-01": "r3", "none": "r2"}
    aside = [spark.read.parquet(f) for f in glob_paths(spark, f"{lake.root}/parts/*/*/*/quarantine")]
    assert sorted(r["value"] for table in aside for r in table.collect()) == [8, 9]


def test_runs_of_a_stopped_stage_wait_for_the_next(spark):
    columns = "run_stamp string, order_id long, status string"
    rows = [("2024/01/01/0605", 1, "a"), ("2024/01/02/0605", 1, "b"), ("2024/01/02/0605", None, "b"), ("2024/01/03/0605", 1, "c"),
            ("2024/01/03/0605", 2, "c"), ("2024/01/03/0605", 2, "d"), ("2024/01/04/0605", 1, "late")]
    lake = Lake(fresh_dir(spark, "lake"))
    stopped = F.col("run_stamp").isin("2024/01/02/0605", "2024/01/04/0605")
    got = {r[0][8:10]: tuple(r)[1:] for r in order_runs.catch_up(spark, lake, spark.createDataFrame(rows, columns), stopped).collect()}
    third = "2024/01/03/0605"
    assert got == {"01": ("2024/01/01/0605", 0, 1, 0), "02": (third, 0, 1, 1), "03": (third, 2, 0, 1), "04": (None,) * 4}
    silver = read_current(spark, lake, "silver_sales_general", "order_header")
    assert sorted((r["order_id"] or 0, r["status"]) for r in silver.collect()) == [(0, "b"), (1, "c")]


def test_as_of_spreads_one_key_over_ranges(spark):
    rng = random.Random(1)
    lines = [(rng.choice([7, 7, 7, 8, None]), rng.choice([None, *range(300)]), i) for i in range(900)]
    versions = [(rng.choice([7, 7, 7, 8, None]), rng.choice([None, *range(20, 300)]), rng.choice(["a", "b", None])) for _ in range(300)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = as_of(
            spark.createDataFrame(lines, "k int, t int, n int"), spark.createDataFrame(versions, "k int, t int, s string"), "k", "t", ["s"]
        ).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = Counter()
    for key, time, number in lines:
        there = [(t, s is not None, s or "", s) for k, t, s in versions if None not in (k, t, key, time) and k == key and t <= time]
        best = max(there, default=None)
        want[key, time, number, best and (key, best[0], best[3])] += 1
    assert Counter((r["k"], r["t"], r["n"], r["version"] and tuple(r["version"])) for r in got) == want


def test_ranges_are_balanced_and_name_hot_keys(spark):
    rng = random.Random(2)
    keys = [5000] * 4000 + [7] * 700 + [rng.randint(-10_000, 10_000) for _ in range(7000)] + [None] * 50
    table = spark.createDataFrame([(k,) for k in keys], "k long")
    rows = balanced_ranges(table, "k").collect()
    limit = 1.5 * 11_700 / 16
    assert len(rows) <= 24 and [r["range_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["upper_id"] < b["lower_id"] for a, b in zip(rows, rows[1:]))
    assert [r["lower_id"] for r in rows if r["is_hot"]] == [5000]
    for r in rows:
        assert r["row_count"] == sum(k is not None and r["lower_id"] <= k <= r["upper_id"] for k in keys)
        assert r["row_count"] <= limit or r["lower_id"] == r["upper_id"]
    assert sum(r["row_count"] for r in rows) == 11_700
    assert balanced_ranges(table.limit(0), "k").count() == 0
    assert [tuple(r) for r in balanced_ranges(table.where("k = 5000"), "k").collect()] == [(1, 5000, 5000, keys.count(5000), True)]


def test_spans_answered_from_summaries_are_near_exact(spark, mid_dir):
    landed = spark.read.parquet(f"{mid_dir}/order_landed.parquet")
    runs = sorted(r[0] for r in landed.select("run_stamp").distinct().collect())
    got = {r["run_stamp"]: r for r in order_runs.order_activity_by_span(spark, mid_dir).collect()}
    assert sorted(got) == runs
    for last in (0, 10, len(runs) - 1):
        row, span = got[runs[last]], landed.where(F.col("run_stamp").isin(runs[max(0, last - 29) : last + 1]))
        amounts = [float(r[0]) for r in span.where("net_amount is not null").select("net_amount").collect()]
        customers = span.select("customer_id").where("customer_id is not null").distinct().count()
        assert (row["runs"], row["row_count"]) == (min(30, last + 1), span.count())
        assert abs(row["approx_customers"] - customers) <= max(2, 0.05 * customers)
        median, most = row["approx_median_amount"], 0.53 * len(amounts) + 1
        assert sum(a < median for a in amounts) <= most and sum(a > median for a in amounts) <= most
    empty = order_runs.run_summaries(landed.limit(5).withColumn("net_amount", F.lit(None).cast("decimal(18,2)")))
    spans = empty.select(F.lit("all").alias("span"), "run_stamp")
    assert order_runs.span_activity(empty, spans).first()["approx_median_amount"] is None
