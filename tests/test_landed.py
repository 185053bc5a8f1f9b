"""Landed-history jobs against plain SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.operators.history import repaired_rows
from stratum.operators.merge import KeyConflictError
from stratum.plans import landed, order_history
from tests.compare import assert_matches_sql, duck_rows

CASES = [
    (landed.replay_landed_history, landed.REPLAY_LANDED_HISTORY_SQL),
    (landed.point_in_time_silver, landed.POINT_IN_TIME_SILVER_SQL),
    (landed.latest_landed_version, landed.LATEST_VERSION_PER_KEY_SQL),
    (landed.source_silver_reconciliation, landed.SOURCE_SILVER_RECONCILIATION_SQL),
    (landed.watermark_advance, landed.WATERMARK_ADVANCE_SQL),
    (landed.late_row_detection, landed.LATE_ROW_DETECTION_SQL),
    (landed.load_metrics, landed.LOAD_METRICS_SQL),
    (landed.merge_metrics, landed.MERGE_METRICS_SQL),
    (landed.landed_dedup, landed.LANDED_DEDUP_SQL),
    (landed.batch_validation_quarantine, landed.BATCH_VALIDATION_QUARANTINE_SQL),
    (landed.landed_run_inventory, landed.LANDED_RUN_INVENTORY_SQL),
    (landed.column_null_profile, landed.COLUMN_NULL_PROFILE_SQL),
    (landed.top_changed_orders, landed.TOP_CHANGED_ORDERS_SQL),
    (landed.late_row_rate_by_run, landed.LATE_ROW_RATE_BY_RUN_SQL),
    (landed.deleted_orders_in_silver, landed.DELETED_ORDERS_IN_SILVER_SQL),
    (order_history.order_versions, order_history.ORDER_VERSIONS_SQL),
    (order_history.repaired_orders, order_history.REPAIRED_ORDERS_SQL),
]

REPLAYS = {
    landed.replay_landed_history,
    landed.point_in_time_silver,
    landed.source_silver_reconciliation,
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_scale_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    if job in REPLAYS:
        # The odd tables hold runs with one order in two different rows.
        with pytest.raises(KeyConflictError, match="run 20"):
            job(spark, odd_dir)
        return
    if job is landed.latest_landed_version:
        # Rows tied on watermark and run may differ in other columns here; any
        # one of them is a right answer, so only the tie-free columns compare.
        got = job(spark, odd_dir).select("order_id", "run_stamp", "updated_at")
        sql = f"SELECT order_id, run_stamp, updated_at FROM ({sql})"
        assert_matches_sql(got, odd_dir, sql)
        return
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_approx_customers_within_tolerance(spark, mid_dir):
    got = {
        r["run_stamp"]: (r["rows"], r["approx_customers"])
        for r in landed.approx_distinct_customers_per_run(spark, mid_dir).collect()
    }
    _, exact = duck_rows(
        mid_dir,
        "SELECT run_stamp, count(*), count(DISTINCT customer_id) FROM order_landed "
        "GROUP BY run_stamp",
    )
    assert len(got) == len(exact)
    for run, rows, customers in exact:
        got_rows, approx = got[run]
        assert got_rows == rows
        assert abs(approx - customers) <= max(0.05 * customers, 2)


def test_repairing_again_changes_nothing(spark):
    columns = "run_stamp string, order_id long, status string"
    silver = spark.createDataFrame(
        [("r1", 1, "open"), ("r2", 2, None), ("r2", 3, "paid"), ("r2", 3, "open"), ("r1", None, "x"), ("r1", 9, "gone")],
        columns,
    )
    source = spark.createDataFrame([(1, "paid"), (2, None), (3, "paid"), (4, "new")], "order_id long, status string")
    first = repaired_rows(silver, source, "order_id", {"run_stamp": F.lit("r5")})
    assert {r["order_id"]: (r["run_stamp"], r["change"]) for r in first.collect()} == {
        1: ("r5", "updated"), 2: ("r2", "kept"), 3: ("r5", "updated"), 4: ("r5", "inserted"),
    }
    again = repaired_rows(first.drop("change"), source, "order_id", {"run_stamp": F.lit("r6")})
    assert {r["change"] for r in again.collect()} == {"kept"}
