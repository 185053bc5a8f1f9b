"""Audit, control, gold and source-check reports against plain SQL."""

from __future__ import annotations

import pytest

from stratum.plans import audit, control, gold, source_checks
from tests.compare import assert_matches_sql, duck_rows

CASES = [
    (audit.latest_run_record, audit.LATEST_RUN_RECORD_SQL),
    (audit.run_status_report, audit.RUN_STATUS_REPORT_SQL),
    (audit.table_freshness, audit.TABLE_FRESHNESS_SQL),
    (audit.daily_load_volume, audit.DAILY_LOAD_VOLUME_SQL),
    (audit.failure_rate_by_table, audit.FAILURE_RATE_BY_TABLE_SQL),
    (audit.load_duration_by_run, audit.LOAD_DURATION_BY_RUN_SQL),
    (audit.duplicate_audit_rows, audit.DUPLICATE_AUDIT_ROWS_SQL),
    (audit.run_stamp_collision, audit.RUN_STAMP_COLLISION_SQL),
    (audit.row_count_anomaly, audit.ROW_COUNT_ANOMALY_SQL),
    (audit.audit_rollup_by_domain, audit.AUDIT_ROLLUP_BY_DOMAIN_SQL),
    (audit.pending_runs, audit.PENDING_RUNS_SQL),
    (audit.watermark_restore, audit.WATERMARK_RESTORE_SQL),
    (audit.watermark_regression, audit.WATERMARK_REGRESSION_SQL),
    (audit.layer_count_reconciliation, audit.LAYER_COUNT_RECONCILIATION_SQL),
    (audit.landing_gaps, audit.LANDING_GAPS_SQL),
    (control.active_loads, control.ACTIVE_LOADS_SQL),
    (control.control_table_validation, control.CONTROL_TABLE_VALIDATION_SQL),
    (control.stale_active_tables, control.STALE_ACTIVE_TABLES_SQL),
    (control.mark_consistency_check, control.MARK_CONSISTENCY_CHECK_SQL),
    (gold.gold_transform, gold.GOLD_TRANSFORM_SQL),
    (gold.gold_order_totals, gold.GOLD_ORDER_TOTALS_SQL),
    (gold.gold_customer_order_summary, gold.GOLD_CUSTOMER_ORDER_SUMMARY_SQL),
    (gold.gold_material_volume, gold.GOLD_MATERIAL_VOLUME_SQL),
    (source_checks.orphan_order_lines, source_checks.ORPHAN_ORDER_LINES_SQL),
    (source_checks.key_uniqueness_check, source_checks.KEY_UNIQUENESS_CHECK_SQL),
    (source_checks.customer_code_conflicts, source_checks.CUSTOMER_CODE_CONFLICTS_SQL),
    (source_checks.unextractable_rows, source_checks.UNEXTRACTABLE_ROWS_SQL),
    (source_checks.hot_key_share, source_checks.HOT_KEY_SHARE_SQL),
    (source_checks.hot_customer_share, source_checks.HOT_CUSTOMER_SHARE_SQL),
    (source_checks.watermark_filter, source_checks.WATERMARK_FILTER_SQL),
    (source_checks.lineage_columns, source_checks.LINEAGE_COLUMNS_SQL),
    (source_checks.extract_backlog, source_checks.EXTRACT_BACKLOG_SQL),
]
IDS = [c[0].__name__ for c in CASES]
JSON = ("record",)

# Ties on timestamp between different rows of one table may pick either row;
# these reports are compared on odd data only where such ties cannot occur.
TIE_SENSITIVE = {audit.latest_run_record}


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_scale_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql, json_columns=JSON)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    got = job(spark, odd_dir)
    if job in TIE_SENSITIVE:
        keys = ["domain", "classification", "table_name", "timestamp"]
        got = got.select(*keys)
        sql = f"SELECT {', '.join(keys)} FROM ({sql})"
    assert_matches_sql(got, odd_dir, sql, json_columns=JSON)


def test_quantiles_are_present_values_near_their_rank(spark, mid_dir):
    got = audit.batch_size_quantiles(spark, mid_dir).collect()
    _, groups = duck_rows(
        mid_dir,
        "SELECT lower(trim(table_name)), CASE WHEN Layer = 'landing' THEN 'bronze' "
        "ELSE Layer END, list_sort(list(Total_row_count)) FROM ingestion_log "
        "WHERE success AND Total_row_count IS NOT NULL GROUP BY 1, 2",
    )
    values = {(t, layer): list(v) for t, layer, v in groups}
    assert len(got) == len(values)
    for row in got:
        sorted_counts = values[(row["table_name"], row["layer"])]
        n = len(sorted_counts)
        assert row["loads"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = row[name]
            ranks = [i + 1 for i, v in enumerate(sorted_counts) if v == value]
            assert ranks, (name, value)
            # Nearest-rank definition, with a tolerance of one rank or 1 % of n.
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n), (name, value, n)


def test_schema_drift_lists_the_soft_delete_flag(spark, small_dir):
    rows = [tuple(r) for r in source_checks.schema_drift_check(spark, small_dir).collect()]
    assert rows == [("is_deleted", "missing_in_batch", "boolean", None)]


def test_unknown_gold_job_is_rejected():
    with pytest.raises(KeyError):
        gold.resolve_gold_job("no_such_job")


def test_extract_backlog_edge_rows(spark, tmp_path):
    import datetime as dt

    from stratum.sources.tables import ParquetSource

    def day(d):
        return dt.datetime(2024, 1, d)

    # Made-up source table and control rows for the test.
    spark.createDataFrame(
        [(1, day(1)), (2, day(3)), (3, None), (4, day(2))], "id long, changed_at timestamp_ntz"
    ).write.parquet(str(tmp_path / "items.parquet"))
    fields = (
        "sno long, table_name string, database string, domain string, classification string, "
        "merge_strategy string, merge_key string, watermark_column string, "
        "last_ingested_time timestamp_ntz, source_system string, notebook_name string, "
        "is_active int, Layer string"
    )

    def row(sno, table, strategy, column, mark, active=1):
        return (sno, table, "db", "d", "c", strategy, "id", column, mark, "erp", None, active, "bronze")

    control = spark.createDataFrame(
        [
            row(1, "items", "INC", "changed_at", day(2)),
            row(2, "items", "INC", "changed_at", None),
            row(3, "items", "INC", None, day(2)),
            row(4, "items", "inc", "changed_at", day(2)),
            row(5, "missing", "INC", "changed_at", day(2)),
            row(6, "items", "INC", "changed_at", day(3)),
            row(7, "items", "INC", "changed_at", day(2), active=0),
        ],
        fields,
    )
    got = {
        r["sno"]: (r["in_source"], r["source_rows"], r["rows_to_extract"], r["newest_watermark"])
        for r in source_checks.extract_backlog_of(
            spark, control, ParquetSource(str(tmp_path))
        ).collect()
    }
    assert got == {
        1: (True, 4, 1, day(3)),
        2: (True, 4, 4, day(3)),
        3: (True, 4, None, None),
        4: (True, 4, 4, day(3)),
        5: (False, None, None, None),
        6: (True, 4, 0, None),
    }


def test_landing_gaps_edge_rows(spark):
    import datetime as dt

    from stratum.operators.audit import landing_gaps

    def at(day, hour=6):
        return dt.datetime(2024, 3, day, hour, 5)

    # Made-up audit rows for the test: names differ in case and spacing,
    # a legacy row has no success flag, one load failed, silver is not landing.
    log = spark.createDataFrame(
        [
            ("Orders ", "bronze", at(1), True),
            ("orders", "landing", at(1, 9), True),
            ("orders", "bronze", at(2), None),
            ("orders", "bronze", at(3), False),
            ("orders", "silver", at(4), True),
            ("ORDERS", "landing", at(5), True),
            ("orders", "bronze", at(6), True),
            ("fx", "bronze", at(1), True),
        ],
        "table_name string, Layer string, timestamp timestamp_ntz, success boolean",
    )
    got = sorted(tuple(r) for r in landing_gaps(log).collect())
    assert got == [("orders", dt.date(2024, 3, 1), dt.date(2024, 3, 5), 3)]
