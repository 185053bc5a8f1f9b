"""End-to-end loads: initial load, increment and empty run; reruns; lake reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.__main__ import main
from stratum.lake import Lake, current_version_path, read_current, register_all, write_version
from stratum.operators.control import CONTROL_SCHEMA
from stratum.operators.quality import exact_repeat_reasons
from stratum.plans import jobs
from stratum.plans import loads
from stratum.plans.order_history import repair_silver
from stratum.session import fresh_dir
from stratum.sinks.writers import landing_write
from stratum.sources.lake import landing_scan
from stratum.sources.tables import ParquetSource
from tests.compare import assert_matches_sql

CUTOFF = "2000-01-01 00:00:00"
LINEAGE = ("inserttimestamp", "source_system_name")


def _orders_states(spark, small_dir):
    """Two states of the source: v1 (old orders) and v2 (new and changed)."""
    orders = spark.read.parquet(f"{small_dir}/orders.parquet")
    cut = F.lit(CUTOFF).cast("timestamp_ntz")
    v1 = orders.where(F.col("o_orderdate") <= cut).withColumn("updated_at", F.col("o_orderdate"))
    changed = (F.col("o_orderdate") <= cut) & (F.col("o_orderkey") % 10 == 0)
    v2 = orders.select(
        "o_orderkey",
        "o_custkey",
        F.when(changed, F.lit("U")).otherwise(F.col("o_orderstatus")).alias("o_orderstatus"),
        "o_totalprice",
        "o_orderdate",
        "o_orderpriority",
        F.when(changed, F.col("o_orderdate") + F.expr("INTERVAL 3000 DAYS"))
        .otherwise(F.col("o_orderdate"))
        .alias("updated_at"),
    )
    folders = {}
    for name, df in (("v1", v1), ("v2", v2)):
        folder = fresh_dir(spark, f"source_{name}")
        df.write.parquet(f"{folder}/orders.parquet")
        folders[name] = folder
    return folders


def _control(spark):
    stages = ("bronze", "LandingToBronze", "BronzeToSilver", "SilverToGold")
    rows = [
        (sno, "orders", "erp", "sales", "general", "INC", "o_orderkey", "updated_at", None,
         None, None, "daily", "erp", None, 1, stage)
        for sno, stage in enumerate(stages, start=1)
    ]
    return spark.createDataFrame(rows, CONTROL_SCHEMA)


def _silver(spark, lake):
    path = current_version_path(spark, lake, "silver_sales_general", "orders")
    return spark.read.parquet(path).drop(*LINEAGE)


def test_three_runs_end_with_the_source(spark, small_dir):
    folders = _orders_states(spark, small_dir)
    lake = Lake(fresh_dir(spark, "lake"))
    runs = [
        ("2024-02-01 06:05:00", "v1", (1161, 1161, 0)),
        ("2024-02-02 06:05:00", "v2", (460, 339, 121)),
        ("2024-02-03 06:05:00", "v2", (0, 0, 0)),
    ]
    control = _control(spark)
    for run_time, state, (landed, inserted, updated) in runs:
        ctx = jobs.LoadContext(spark, lake, run_time, source=ParquetSource(folders[state]))
        audit = jobs.medallion_load(ctx, control)
        by_layer = {r["Layer"]: r for r in audit.collect()}
        assert all(r["success"] for r in by_layer.values()), by_layer
        assert by_layer["landing"]["Total_row_count"] == landed
        assert by_layer["silver"]["Records_inserted"] == inserted
        assert by_layer["silver"]["Records_updated"] == updated
        source = spark.read.parquet(f"{folders[state]}/orders.parquet")
        silver = _silver(spark, lake)
        assert silver.exceptAll(source).count() == 0 and source.exceptAll(silver).count() == 0
    marks = {r["Layer"]: r["last_ingested_time"] for r in jobs.current_control(ctx).collect()}
    assert marks["SilverToGold"] == dt.datetime(2024, 2, 3, 6, 5)
    expected_mark = spark.read.parquet(f"{folders['v2']}/orders.parquet").agg(
        F.max("updated_at")
    ).collect()[0][0]
    assert marks["bronze"] == expected_mark


def test_rerun_skips_finished_stages_and_ends_like_one_run(spark, small_dir):
    folders = _orders_states(spark, small_dir)

    class Down:
        """A made-up outage of the source during the first attempt."""

        def read(self, spark, table):
            raise ConnectionError("source unreachable")

    control = _control(spark)
    clean = Lake(fresh_dir(spark, "lake"))
    jobs.medallion_load(
        jobs.LoadContext(spark, clean, "2024-02-01 06:05:00", ParquetSource(folders["v1"])), control
    )
    broken = Lake(fresh_dir(spark, "lake"))
    ctx = jobs.LoadContext(spark, broken, "2024-02-01 06:05:00", Down())
    first = jobs.medallion_load(ctx, control)
    assert not any(r["success"] for r in first.collect())
    ctx.source = ParquetSource(folders["v1"])
    jobs.medallion_load(ctx)
    again = jobs.medallion_load(ctx)
    successes = again.where("success").groupBy("Layer").count().collect()
    assert {r["Layer"]: r["count"] for r in successes} == {
        "landing": 1, "bronze": 1, "silver": 1, "gold": 1
    }
    assert _silver(spark, broken).exceptAll(_silver(spark, clean)).count() == 0
    assert _silver(spark, clean).exceptAll(_silver(spark, broken)).count() == 0


def test_conflicting_batch_leaves_silver_unchanged(spark):
    lake = Lake(fresh_dir(spark, "lake"))
    schema = "k int, v string"
    write_version(spark, lake, "silver_d_c", "t", spark.createDataFrame([(2, "old")], schema))
    ctx = jobs.LoadContext(spark, lake, "2024-01-02 06:05:00")
    row = {"sno": 1, "table_name": "t", "database": "db", "domain": "d", "classification": "c",
           "merge_strategy": "INC", "merge_key": "k"}
    batch = spark.createDataFrame([(2, None), (2, "again")], schema)
    with pytest.raises(jobs.LoadError):
        jobs.bronze_to_silver(ctx, row, batch=batch)
    assert [tuple(r) for r in spark.table("silver_d_c.t").collect()] == [(2, "old")]
    audit = jobs.read_audit(spark, lake).collect()
    assert [(r["Layer"], r["success"]) for r in audit] == [("silver", False)]


def test_only_rows_that_share_a_key_are_compared(spark):
    lake = Lake(fresh_dir(spark, "lake"))
    schema = "k int, v string"
    # Silver holds key 3 twice; both copies take the batch row.
    write_version(spark, lake, "silver_d_c", "t", spark.createDataFrame([(3, "a"), (3, "b"), (-1, "old")], schema))
    ctx = jobs.LoadContext(spark, lake, "2024-01-02 06:05:00")
    row = {"sno": 1, "table_name": "t", "database": "db", "domain": "d", "classification": "c",
           "merge_strategy": "INC", "merge_key": "k"}
    alone = [(k, "new") for k in range(3, 200)]
    shared = [(1, "x"), (1, "y"), (2, "twice"), (2, "twice"), (None, "n"), (None, "n"), (None, "m")]
    record = jobs.bronze_to_silver(ctx, row, batch=spark.createDataFrame(alone + shared, schema), conflicts="quarantine")
    merged = alone + [(3, "new"), (-1, "old"), (2, "twice"), (None, "n"), (None, "m")]
    assert sorted(map(tuple, spark.table("silver_d_c.t").collect()), key=repr) == sorted(merged, key=repr)
    assert (record["Records_inserted"], record["Records_updated"]) == (len(alone) + 2, 1)
    aside = f"{lake.root}/quarantine_silver/d/c/t/2024/01/02/0605"
    assert sorted(map(tuple, spark.read.parquet(f"{aside}/rows").collect())) == [(1, "x"), (1, "y")]
    assert spark.read.parquet(f"{aside}/flagged").count() == 5


def test_versions_skip_unfinished_writes(spark, small_dir):
    lake = Lake(fresh_dir(spark, "lake"))
    orders = spark.read.parquet(f"{small_dir}/order_header.parquet")
    write_version(spark, lake, "silver_x_y", "orders", orders.where("order_id % 2 = 0"))
    write_version(spark, lake, "silver_x_y", "orders", orders)
    orders.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{lake.versions_path('silver_x_y', 'orders')}/99999999"
    )
    register_all(spark, lake)
    assert spark.table("silver_x_y.orders").count() == orders.count()


def test_landing_scan_reads_only_chosen_runs_of_one_table(spark, small_dir):
    lake = Lake(fresh_dir(spark, "lake"))
    orders = spark.read.parquet(f"{small_dir}/order_header.parquet")
    for day in (1, 2, 3):
        when = dt.datetime(2024, 3, day, 6, 5)
        landing_write(orders.where(F.col("order_id") % 3 == day - 1), lake, "s", "g", "orders", when)
        landing_write(orders.limit(2), lake, "s", "g", "other", when)
    got = landing_scan(spark, lake, "s", "g", "orders", ["2024/03/01/0605", "2024/03/03/0605"])
    counts = {r["run_stamp"]: r["count"] for r in got.groupBy("run_stamp").count().collect()}
    expected = {
        "2024/03/01/0605": orders.where("order_id % 3 = 0").count(),
        "2024/03/03/0605": orders.where("order_id % 3 = 2").count(),
    }
    assert counts == expected


def test_landing_stage_lands_rows_past_the_control_mark(spark, small_dir):
    got = loads.source_to_landing(spark, small_dir)
    assert_matches_sql(got, small_dir, loads.SOURCE_TO_LANDING_SQL)


def test_bronze_quarantine_sets_aside_flagged_rows(spark, odd_dir):
    lake = Lake(fresh_dir(spark, "lake"))
    history = spark.read.parquet(f"{odd_dir}/order_landed.parquet")
    stamps = [r[0] for r in history.select("run_stamp").distinct().orderBy("run_stamp").take(3)]
    for stamp in stamps:
        when = dt.datetime.strptime(stamp, "%Y/%m/%d/%H%M")
        batch = history.where(F.col("run_stamp") == stamp).drop("run_stamp")
        landing_write(batch, lake, "sales", "general", "order_header", when)
    ctx = jobs.LoadContext(spark, lake, "2024-07-01 06:05:00")
    row = {"sno": 1, "table_name": "order_header", "database": "erp", "domain": "sales",
           "classification": "general", "merge_key": "order_id", "watermark_column": "updated_at",
           "source_system": "erp"}
    record = jobs.landing_to_bronze(ctx, row, quarantine=True)
    landed = history.where(F.col("run_stamp").isin(stamps))
    expected = exact_repeat_reasons(landed, {"null_key": "order_id", "null_watermark": "updated_at"})
    held = spark.read.parquet(f"{lake.root}/quarantine/sales/general/order_header/2024/07/01/0605/rows")
    flagged = expected.where(F.size("reasons") > 0)
    assert held.exceptAll(flagged).count() == 0 and flagged.exceptAll(held).count() == 0
    assert record["Total_row_count"] == landed.count() - flagged.count()
    log = spark.read.parquet(f"{lake.root}/quarantine_log")
    assert log.agg(F.sum("rows")).collect()[0][0] == flagged.select(F.explode("reasons")).count()


def test_command_line_runs_a_daily_load(spark, small_dir, capsys):
    lake_root = fresh_dir(spark, "lake")
    main([
        "--lake", lake_root,
        "--control", f"{small_dir}/meta_data.parquet",
        "--source-dir", small_dir,
        "--run-time", "2024-07-01 06:05:00",
        "--tables", "customer_master",
        "--parallel", "2",
    ])
    printed = capsys.readouterr().out
    assert printed.count("customer_master") == 4
    audit = jobs.read_audit(spark, Lake(lake_root))
    assert audit.where("success").count() == 4


def _state(spark, rows):
    """A made-up source state: table names to (k, v, updated_at day) rows."""
    folder = fresh_dir(spark, "source")
    for name, values in rows.items():
        df = spark.createDataFrame(values, "k int, v string, day int")
        df.select("k", "v", F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0,0,0,day)").alias(
            "updated_at")).write.parquet(f"{folder}/{name}.parquet")
    return ParquetSource(folder)


def _small_control(spark, names):
    stages = ("bronze", "LandingToBronze", "BronzeToSilver", "SilverToGold")
    rows = [(10 * n + i, name, "erp", "d", "c", "INC", "k", "updated_at", None, None, None, "daily", "erp",
             None, 1, stage) for n, name in enumerate(names) for i, stage in enumerate(stages)]
    return spark.createDataFrame(rows, CONTROL_SCHEMA)


def _rows(spark, lake, layer, table):
    name = lake.layer_name(layer, "d", "c", table)
    return sorted(tuple(r) for r in spark.table(name).select("k", "v").collect())


def test_later_runs_apply_what_a_failed_silver_stage_left(spark, monkeypatch):
    lake = Lake(fresh_dir(spark, "lake"))
    days = [
        _state(spark, {"a": [(1, "old", 1)], "b": [(1, "old", 1)]}),
        _state(spark, {"a": [(1, "x", 2), (1, "y", 2)], "b": [(1, "new", 2), (2, "two", 2)]}),
        _state(spark, {"a": [(1, "z", 3)], "b": [(1, "new", 2), (2, "two", 2), (3, "three", 3)]}),
    ]
    run = lambda day, **more: jobs.medallion_load(
        jobs.LoadContext(spark, lake, f"2024-02-0{day} 06:05:00", days[day - 1]), _small_control(spark, "ab"), **more)
    run(1)
    apply = jobs._apply_batch

    def outage(*args):
        raise ConnectionError("made-up outage of the silver stage")

    monkeypatch.setattr(jobs, "_apply_batch", outage)
    run(2)
    monkeypatch.setattr(jobs, "_apply_batch", apply)
    run(3)
    end = [(1, "new"), (2, "two"), (3, "three")]
    assert _rows(spark, lake, "silver", "b") == end == _rows(spark, lake, "gold", "b")
    # Table a holds an ambiguous key on day 2, so its day 3 waits.
    assert _rows(spark, lake, "silver", "a") == [(1, "old")]
    run(2)
    assert _rows(spark, lake, "silver", "b") == end
    # Set aside, the ambiguous key no longer stops the table.
    run(3, quarantine=True)
    assert _rows(spark, lake, "silver", "a") == [(1, "z")] == _rows(spark, lake, "gold", "a")
    marks = {r["sno"]: r["last_ingested_time"] for r in jobs.current_control(
        jobs.LoadContext(spark, lake, "2024-02-03 06:05:00")).collect()}
    assert marks[0] == marks[10] == dt.datetime(2024, 1, 4) and marks[13] == dt.datetime(2024, 2, 3, 6, 5)


def test_loading_a_run_again_keeps_its_landed_rows(spark, monkeypatch):
    lake = Lake(fresh_dir(spark, "lake"))
    source = _state(spark, {"a": [(1, "one", 1), (2, "two", 2)]})
    ctx = jobs.LoadContext(spark, lake, "2024-02-01 06:05:00", source)
    write = jobs.append_records

    def lost(ctx, records):
        if records[0]["Layer"] == "bronze" and records[0]["success"]:
            raise OSError("made-up loss of the audit row")
        write(ctx, records)

    monkeypatch.setattr(jobs, "append_records", lost)
    jobs.medallion_load(ctx, _small_control(spark, "a"))
    monkeypatch.setattr(jobs, "append_records", write)
    jobs.medallion_load(ctx)
    assert _rows(spark, lake, "gold", "a") == [(1, "one"), (2, "two")]
    assert landing_scan(spark, lake, "d", "c", "a").count() == 2


def test_landed_columns_added_later_are_kept(spark):
    lake = Lake(fresh_dir(spark, "lake"))
    for day, row in ((1, "1 AS k"), (2, "2 AS k, 'x' AS extra")):
        landing_write(spark.sql(f"SELECT {row}"), lake, "d", "c", "t", dt.datetime(2024, 1, day))
    got = landing_scan(spark, lake, "d", "c", "t").select("k", "extra").collect()
    assert sorted(map(tuple, got)) == [(1, None), (2, "x")]
    with pytest.raises(FileNotFoundError):
        landing_scan(spark, lake, "d", "c", "t", ["2024/01/01/0000", "2024/01/03/0000"])


def test_repair_after_daily_loads_leaves_waiting_batches(spark, small_dir):
    folders = _orders_states(spark, small_dir)
    lake = Lake(fresh_dir(spark, "lake"))
    ctx = jobs.LoadContext(spark, lake, "2024-01-01 06:05:00", source=ParquetSource(folders["v1"]))
    jobs.medallion_load(ctx, control=_control(spark))
    database = lake.layer_database("silver", "sales", "general")
    silver = read_current(spark, lake, database, "orders")
    assert set(LINEAGE) < set(silver.columns)
    # Damage silver: a row is lost and another one is wrong.
    keys = [r[0] for r in silver.select("o_orderkey").orderBy("o_orderkey").take(2)]
    wrong = F.when(F.col("o_orderkey") == keys[1], F.lit("?")).otherwise(F.col("o_orderstatus"))
    write_version(spark, lake, database, "orders", silver.where(F.col("o_orderkey") != keys[0]).withColumn("o_orderstatus", wrong))
    # A bronze batch waits for silver when the repair of the same minute runs.
    when = "2024-01-02 06:05:00"
    later = jobs.LoadContext(spark, lake, when, source=ParquetSource(folders["v2"]))
    rows = {stage: next(r.asDict() for r in jobs.active_loads(jobs.current_control(later), stage).collect()) for stage in ("bronze", "LandingToBronze", "BronzeToSilver")}
    jobs.source_to_landing(later, rows["bronze"])
    jobs.landing_to_bronze(later, rows["LandingToBronze"])
    source = spark.read.parquet(f"{folders['v1']}/orders.parquet")
    for _ in range(2):
        fixed = repair_silver(spark, lake, "sales", "general", "orders", source, "o_orderkey", when, source_system="erp")
        assert fixed.select(source.columns).exceptAll(source).count() == 0 and fixed.count() == source.count()
        assert {r["o_orderkey"] for r in fixed.where("inserttimestamp >= '2024-01-02'").collect()} == set(keys)
    assert jobs.unapplied_batches(later, rows["BronzeToSilver"]) == ["2024/01/02/0605"]
    jobs.bronze_to_silver(later, rows["BronzeToSilver"])
    target = spark.read.parquet(f"{folders['v2']}/orders.parquet")
    merged = read_current(spark, lake, database, "orders").select(target.columns)
    assert merged.exceptAll(target).count() == target.exceptAll(merged).count() == 0


def test_report_tells_failure_of_rows_without_a_domain(spark, small_dir):
    control = _control(spark).withColumn("domain", F.lit(None).cast("string"))
    ctx = jobs.LoadContext(spark, Lake(fresh_dir(spark, "lake")), "2024-01-01 06:05:00", source=ParquetSource(small_dir, ["customer"]))
    jobs.medallion_load(ctx, control=control)
    assert [r["success"] for r in jobs.load_report(ctx).orderBy("sno").collect()] == [False, None, None, None]
