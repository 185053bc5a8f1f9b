"""Layer jobs and the daily load.

A load moves each control-listed table through four stages, each driven by
its own control row:

==================  ==============================  =====================
control ``Layer``   job                             audit ``Layer``
==================  ==============================  =====================
``bronze``          :func:`source_to_landing`       ``landing``
``LandingToBronze`` :func:`landing_to_bronze`       ``bronze``
``BronzeToSilver``  :func:`bronze_to_silver`        ``silver``
``SilverToGold``    :func:`silver_to_gold`          ``gold``
==================  ==============================  =====================

Every job writes its data first, then appends one audit row, then (landing
and gold) moves the control row's mark.  The audit ``timestamp`` is the run
time; its minute is the run's identity.  Loading the same run again skips every
stage that has a success row and repairs the rest: landed runs that bronze has
not taken and bronze batches that silver has not applied are remembered by
name, so a later run picks up whatever an earlier one left.

Only control rows and per-load metric values reach the driver; all table
data moves between Spark stages and files.
"""

from __future__ import annotations

import concurrent.futures
import datetime as dt
import functools
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import (
    STAMP_FORMAT,
    any_null,
    as_datetime,
    parse_key_list,
    stamp_of,
    ts_lit,
)
from stratum.lake import (
    Lake,
    current_version_path,
    empty_like,
    glob_paths,
    list_dirs,
    read_current,
    register_view,
    run_tag,
    write_version,
)
from stratum.operators.control import CONTROL_SCHEMA, active_loads, validation_reasons
from stratum.operators.history import replay_history
from stratum.operators.lineage import lineage_columns
from stratum.operators.quality import exact_repeat_reasons
from stratum.operators.merge import (
    KeyConflictError,
    SchemaDriftError,
    flag_conflicting_rows,
    key_filter,
    merge_summary,
    split_by_filter,
    upsert,
)
from stratum.operators.watermark import is_incremental, watermark_filter
from stratum.plans.gold import GOLD_INPUTS, resolve_gold_job
from stratum.plans.source_checks import schema_drift
from stratum.sinks.writers import (
    audit_append,
    audit_frame,
    jdbc_publish,
    landing_write,
    snapshot_write,
)
from stratum.sources.lake import landed_runs, landing_scan

CONTROL_DATABASE = "control"
CONTROL_TABLE = "meta_data"

# Stages in run order: control Layer value, audit Layer value.
STAGES = (
    ("bronze", "landing"),
    ("LandingToBronze", "bronze"),
    ("BronzeToSilver", "silver"),
    ("SilverToGold", "gold"),
)

@dataclass(frozen=True)
class ServingDatabase:
    """The JDBC database gold tables are published to."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int | None = None


@dataclass
class LoadContext:
    """Everything a layer job needs besides its control row."""

    spark: SparkSession
    lake: Lake
    run_time: dt.datetime
    source: object | None = None
    serving: ServingDatabase | None = None
    deferred_marks: list | None = None
    lock: threading.Lock = field(default_factory=threading.Lock)

    def __post_init__(self):
        self.run_time = as_datetime(self.run_time)


class LoadError(RuntimeError):
    """A layer job failed; its audit row has been written."""


# --------------------------------------------------------------------------
# Control table and audit log in the lake


def init_control(ctx: LoadContext, control: DataFrame) -> None:
    """Store a copy of the control table in the lake if it has none yet."""
    if current_version_path(ctx.spark, ctx.lake, CONTROL_DATABASE, CONTROL_TABLE) is None:
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CONTROL_SCHEMA]
        write_version(ctx.spark, ctx.lake, CONTROL_DATABASE, CONTROL_TABLE, control.select(*columns))


def current_control(ctx: LoadContext) -> DataFrame:
    control = read_current(ctx.spark, ctx.lake, CONTROL_DATABASE, CONTROL_TABLE)
    if control is None:
        raise LookupError("the lake holds no control table; call init_control first")
    return control


def set_marks(ctx: LoadContext, updates: list[tuple[int, object, bool]]) -> None:
    """Write one control version with the marks of several rows moved.

    Each update is ``(sno, mark, forward_only)``; with ``forward_only`` the
    mark never moves backwards (NULL is lowest).
    """
    if not updates:
        return
    control = current_control(ctx)
    column = F.col("last_ingested_time")
    for sno, mark, forward_only in updates:
        new = ts_lit(mark)
        if forward_only:
            new = F.greatest(F.col("last_ingested_time"), new)
        column = F.when(F.col("sno") == F.lit(sno), new).otherwise(column)
    updated = control.withColumn("last_ingested_time", column)
    write_version(ctx.spark, ctx.lake, CONTROL_DATABASE, CONTROL_TABLE, updated)


def set_mark(ctx: LoadContext, sno: int, mark, forward_only: bool) -> None:
    """Move one control row's mark, after that row's audit record is written.

    Inside :func:`medallion_load` the update is collected and all updates of
    a stage are written as one control version at its end.
    """
    if ctx.deferred_marks is not None:
        with ctx.lock:
            ctx.deferred_marks.append((sno, mark, forward_only))
        return
    set_marks(ctx, [(sno, mark, forward_only)])


def append_records(ctx: LoadContext, records: list[dict]) -> None:
    # Appends from concurrent table loads share one folder; one at a time.
    with ctx.lock:
        audit_append(audit_frame(ctx.spark, records), ctx.lake.audit_path())


def read_audit(spark: SparkSession, lake: Lake) -> DataFrame | None:
    if not glob_paths(spark, f"{lake.audit_path()}/*.parquet"):
        return None
    return spark.read.parquet(lake.audit_path())


def _record(row: Mapping, layer: str, ctx: LoadContext, **values) -> dict:
    record = {
        "table_name": row["table_name"],
        "database": row["database"],
        "domain": row["domain"],
        "classification": row["classification"],
        "Layer": layer,
        "timestamp": ctx.run_time,
        "success": True,
    }
    record.update(values)
    return record


def _counts(total: int, inserted: int | None = None, updated: int = 0) -> dict:
    return {
        "Total_row_count": total,
        "Records_inserted": total if inserted is None else inserted,
        "Records_updated": updated,
        "Records_deleted": 0,
    }


def _logged(layer: str):
    """Run a job; on failure append a failed audit row and raise LoadError."""

    def wrap(job: Callable[..., dict]):
        def run(ctx: LoadContext, row: Mapping, *args, **kwargs) -> dict:
            try:
                return job(ctx, row, *args, **kwargs)
            except Exception as exc:
                append_records(ctx, [_record(row, layer, ctx, success=False)])
                raise LoadError(f"{layer} load of {row['table_name']} failed: {exc}") from exc

        run.__name__ = job.__name__
        run.__doc__ = job.__doc__
        return run

    return wrap


# --------------------------------------------------------------------------
# Layer jobs


@_logged("landing")
def source_to_landing(ctx: LoadContext, row: Mapping) -> dict:
    """Extract a source table, fully or past its mark, into a landing batch.

    The batch is counted, and its largest watermark found, while it is
    written (``observe``), so the source is read once.  The new mark is the
    greater of the old mark and the largest landed watermark; an empty batch
    keeps the mark.
    """
    table = row["table_name"]
    strategy, column, mark = row["merge_strategy"], row["watermark_column"], row["last_ingested_time"]
    incremental = is_incremental(strategy)
    extracted = ctx.source.read(ctx.spark, table)
    batch = watermark_filter(extracted, strategy, column, mark)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if incremental and column:
        metrics.append(F.max(F.col(column)).alias("max_mark"))
    observation = Observation(f"landing_{table}")
    batch = batch.observe(observation, *metrics)
    landing_write(batch, ctx.lake, row["domain"], row["classification"], table, ctx.run_time)
    seen = observation.get
    values = _counts(int(seen["rows"]))
    new_mark = None
    if incremental:
        candidates = [m for m in (mark, seen.get("max_mark")) if m is not None]
        new_mark = max(candidates) if candidates else None
        values.update(watermark_from=mark, watermark_to=new_mark)
    record = _record(row, "landing", ctx, **values)
    append_records(ctx, [record])
    if incremental and new_mark is not None and new_mark != mark:
        set_mark(ctx, row["sno"], new_mark, forward_only=True)
    return record


def _state_path(ctx: LoadContext, step: str, row: Mapping) -> str:
    return f"{ctx.lake.root}/state/{step}/{row['domain']}/{row['classification']}/{row['table_name']}"


def pending_landing_runs(ctx: LoadContext, row: Mapping) -> list[str]:
    """Landed runs for this run's bronze batch: those no other batch has taken.

    Runs that an unfinished attempt of the same load took are included, so
    trying again gives the same batch.
    """
    landed = landed_runs(ctx.spark, ctx.lake, row["domain"], row["classification"], row["table_name"])
    path, taken = _state_path(ctx, "bronze_runs", row), set()
    batches = [b for b in list_dirs(ctx.spark, path) if b != f"batch=b{run_tag(ctx.run_time)}"]
    if batches:
        read = ctx.spark.read.parquet(*(f"{path}/{b}" for b in batches))
        taken = {r[0] for r in read.select("run_stamp").distinct().collect()}
    return [stamp for stamp in landed if stamp not in taken]


def _log_quarantine(ctx: LoadContext, row: Mapping, layer: str, run_time, held: DataFrame) -> None:
    """Write the count per landed run and reason, once however often it is tried."""
    load = f"{layer}-{row['domain']}-{row['classification']}-{row['table_name']}-{run_tag(run_time)}"
    held.select(
        F.lit(row["table_name"]).alias("table_name"),
        ts_lit(ctx.run_time).alias("timestamp"),
        "run_stamp",
        F.explode("reasons").alias("reason"),
    ).groupBy("table_name", "timestamp", "run_stamp", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    ).write.mode("overwrite").parquet(f"{ctx.lake.root}/quarantine_log/load={load}")


def _quarantine(ctx: LoadContext, row: Mapping, landed: DataFrame) -> DataFrame:
    """Set aside landed rows that must not reach bronze; return the clean rows.

    Rows with a NULL merge-key part, a NULL watermark, or that repeat an
    identical row go to ``quarantine/{d}/{c}/{t}/{stamp}/rows`` with their
    reasons; the count per landed run and reason goes to ``quarantine_log``.  The flagged batch is written once and read back, so
    the landed files are scanned a single time.
    """
    domain, classification, table = row["domain"], row["classification"], row["table_name"]
    checks = {}
    if row.get("merge_key"):
        checks["null_key"] = any_null(parse_key_list(row["merge_key"]))
    if row.get("watermark_column"):
        checks["null_watermark"] = F.col(row["watermark_column"]).isNull()
    folder = ctx.lake.snapshot_path("quarantine", domain, classification, table, ctx.run_time)
    exact_repeat_reasons(landed, checks).write.mode("overwrite").parquet(f"{folder}/flagged")
    flagged = ctx.spark.read.parquet(f"{folder}/flagged")
    held = flagged.where(F.size("reasons") > 0)
    held.write.mode("overwrite").parquet(f"{folder}/rows")
    _log_quarantine(ctx, row, "bronze", ctx.run_time, held)
    return flagged.where(F.size("reasons") == 0).drop("reasons")


@_logged("bronze")
def landing_to_bronze(
    ctx: LoadContext,
    row: Mapping,
    runs: list[str] | None = None,
    quarantine: bool = False,
) -> dict:
    """Move pending landed runs to bronze with lineage columns.

    The bronze batch keeps ``run_stamp`` (from the landing folder), every
    landed column, and appends ``inserttimestamp`` and ``source_system_name``.
    It is stored as this run's bronze snapshot and registered under the
    bronze catalog name.  By default nothing is cleaned; with ``quarantine``
    rows with NULL keys or watermarks and repeated copies are set aside first
    (see :func:`_quarantine`).
    """
    if runs is None:
        runs = pending_landing_runs(ctx, row)
    if not runs:
        # A later run has taken everything already.
        record = _record(row, "bronze", ctx, **_counts(0))
        append_records(ctx, [record])
        return record
    domain, classification, table = row["domain"], row["classification"], row["table_name"]
    landed = landing_scan(ctx.spark, ctx.lake, domain, classification, table, runs)
    if quarantine:
        landed = _quarantine(ctx, row, landed)
    bronze = lineage_columns(landed, ctx.run_time, row["source_system"])
    observation = Observation(f"bronze_{table}")
    bronze = bronze.observe(observation, F.count(F.lit(1)).alias("rows"))
    path = snapshot_write(bronze, ctx.lake, "bronze", domain, classification, table, ctx.run_time)
    rows = int(observation.get["rows"])
    database = ctx.lake.layer_database("bronze", domain, classification)
    register_view(ctx.spark, database, table, path)
    consumed = ctx.spark.createDataFrame([(stamp,) for stamp in runs], "run_stamp string")
    taken = f"{_state_path(ctx, 'bronze_runs', row)}/batch=b{run_tag(ctx.run_time)}"
    consumed.write.mode("overwrite").parquet(taken)
    record = _record(row, "bronze", ctx, **_counts(rows))
    append_records(ctx, [record])
    return record


def unapplied_batches(ctx: LoadContext, row: Mapping) -> list[str]:
    """Run stamps of the bronze batches that silver still lacks, oldest first.

    What a batch did is recorded after its silver version is written; should
    the record be missing, the version's own tag tells that it was applied.
    """
    spark, lake = ctx.spark, ctx.lake
    place = row["domain"], row["classification"], row["table_name"]
    written = glob_paths(spark, f"{lake.snapshot_glob('bronze', *place)}/_SUCCESS")
    stamps = ["/".join(path.split("/")[-5:-1]) for path in written]
    applied = {d.removeprefix("batch=b") for d in list_dirs(spark, _state_path(ctx, "silver_batches", row))}
    base = lake.versions_path(lake.layer_database("silver", *place[:2]), place[2])
    applied |= {path.split("/")[-2].partition("-")[2] for path in glob_paths(spark, f"{base}/*/_SUCCESS")}
    return sorted(stamp for stamp in stamps if stamp.replace("/", "") not in applied)


@_logged("silver")
def bronze_to_silver(
    ctx: LoadContext,
    row: Mapping,
    batch: DataFrame | None = None,
    conflicts: str = "fail",
) -> dict:
    """Bring silver up to date: keyed upserts for ``INC``, else replacement.

    All bronze batches that silver lacks are applied, oldest first, each to the
    current version; if one fails, the newer ones wait for it.  A full load
    needs only the newest.  ``batch`` applies one given batch instead.

    Before anything is written the batch schema is compared with silver and
    the batch is checked for keys that would match one silver row several
    times.  With ``conflicts="fail"`` such a batch stops the load and silver
    stays as it was; with ``conflicts="quarantine"`` exact repeats count
    once, rows of ambiguous keys go to a quarantine folder and the rest is
    merged.  The record's counts are the sums over the applied batches.
    """
    spark, lake = ctx.spark, ctx.lake
    place = row["domain"], row["classification"], row["table_name"]
    if batch is not None:
        totals = [_apply_batch(ctx, row, batch, ctx.run_time, conflicts)]
    else:
        stamps, totals = unapplied_batches(ctx, row), []
        if not is_incremental(row["merge_strategy"]):
            for stamp in stamps[:-1]:
                _mark_applied(ctx, row, stamp, {})
            stamps = stamps[-1:]
        for stamp in stamps:
            when = dt.datetime.strptime(stamp, "%Y/%m/%d/%H%M")
            bronze = spark.read.parquet(lake.snapshot_path("bronze", *place, when))
            totals.append(_apply_batch(ctx, row, bronze, when, conflicts))
            _mark_applied(ctx, row, stamp, totals[-1])
    summed = [sum(t[k] for t in totals) for k in ("Total_row_count", "Records_inserted", "Records_updated")]
    record = _record(row, "silver", ctx, **_counts(*summed))
    append_records(ctx, [record])
    return record


def _mark_applied(ctx: LoadContext, row: Mapping, stamp: str, counts: dict) -> None:
    """Record which run applied a bronze batch, and what it did."""
    done = [(stamp, stamp_of(ctx.run_time), counts.get("Records_inserted"), counts.get("Records_updated"))]
    schema = "run_stamp string, applied_by string, Records_inserted long, Records_updated long"
    path = f"{_state_path(ctx, 'silver_batches', row)}/batch=b{stamp.replace('/', '')}"
    ctx.spark.createDataFrame(done, schema).write.mode("overwrite").parquet(path)


def _set_ambiguous_aside(ctx: LoadContext, row: Mapping, batch: DataFrame, keys: list[str], run_time) -> DataFrame:
    """The batch without rows whose key one landed run holds in different rows.

    Exact repeats are left once.  Only rows that may share their key are compared
    with each other; the others are not shuffled.
    """
    place = row["domain"], row["classification"], row["table_name"]
    has_runs = "run_stamp" in batch.columns
    keys = [*keys, "run_stamp"] if has_runs else keys
    folder = ctx.lake.snapshot_path("quarantine_silver", *place, run_time)
    key_filter(batch, keys, repeated=True).write.mode("overwrite").parquet(f"{folder}/repeated_keys")
    alone, shared = split_by_filter(batch, ctx.spark.read.parquet(f"{folder}/repeated_keys"), keys)
    flagged = flag_conflicting_rows(shared, keys)
    # Written once; both parts are read from there.
    flagged.write.mode("overwrite").parquet(f"{folder}/flagged")
    flagged = ctx.spark.read.parquet(f"{folder}/flagged")
    held = flagged.where("_ambiguous").drop("_ambiguous")
    held.write.mode("overwrite").parquet(f"{folder}/rows")
    named = held if has_runs else held.withColumn("run_stamp", F.lit(stamp_of(run_time)))
    _log_quarantine(ctx, row, "silver", run_time, named.withColumn("reasons", F.array(F.lit("ambiguous_key"))))
    return alone.unionByName(flagged.where("not _ambiguous").drop("_ambiguous"))


def _apply_batch(ctx: LoadContext, row: Mapping, batch: DataFrame, run_time, conflicts: str) -> dict:
    """Apply one batch to the current silver version; returns its counts."""
    spark, lake = ctx.spark, ctx.lake
    domain, classification, table = row["domain"], row["classification"], row["table_name"]
    database = lake.layer_database("silver", domain, classification)
    columns = [c for c in batch.columns if c != "run_stamp"]
    if not is_incremental(row["merge_strategy"]):
        observation = Observation(f"silver_{table}")
        replaced = batch.select(*columns).observe(observation, F.count(F.lit(1)).alias("rows"))
        path = write_version(spark, lake, database, table, replaced, run_time=run_time)
        snapshot_write(spark.read.parquet(path), lake, "silver", domain, classification, table, run_time)
        return _counts(int(observation.get["rows"]))
    keys = parse_key_list(row["merge_key"])
    target_path = current_version_path(spark, lake, database, table)
    if target_path is not None:
        target = spark.read.parquet(target_path)
    else:
        target = empty_like(spark, batch.select(*columns).schema)
    drift = schema_drift(target, batch.select(*columns))
    if drift:
        raise SchemaDriftError(f"batch differs from silver: {drift}")
    if conflicts == "quarantine":
        batch = _set_ambiguous_aside(ctx, row, batch, keys, run_time)
    if "run_stamp" in batch.columns and len(batch.select("run_stamp").distinct().take(2)) > 1:
        # Several pending runs: applying them oldest first equals keeping,
        # per key, the row of the latest run (conflicts checked per run).
        batch = replay_history(batch, "run_stamp", keys)
    # The applied rows are written once, as the batch's silver snapshot, and
    # read back for the conflict check, the counts and the merge.
    snapshot = snapshot_write(batch.select(*columns), lake, "silver", domain, classification, table, run_time)
    data = spark.read.parquet(snapshot)
    counted = merge_summary(target, data, keys, target_repeats=True).collect()[0]
    if counted["conflicting_keys"]:
        raise KeyConflictError(
            f"{counted['conflicting_keys']} keys occur in several batch rows "
            "and match silver rows"
        )
    values = _counts(*(int(counted[k]) for k in ("Total_row_count", "Records_inserted", "Records_updated")))
    if values["Total_row_count"] == 0 and target_path is not None:
        # Nothing to apply: silver stays the version it was, unrewritten.
        register_view(spark, database, table, target_path)
    else:
        merged = upsert(target, data, keys, repeated_keys=counted["repeated_target_keys"] > 0)
        write_version(spark, lake, database, table, merged, run_time=run_time)
    return values


def _silver_of(ctx: LoadContext, table: str) -> DataFrame:
    """The current silver of a table, in the place its control row names."""
    rows = active_loads(current_control(ctx), "BronzeToSilver").where(F.col("table_name") == table).collect()
    if len(rows) != 1:
        raise LookupError(f"expected one active silver control row for {table}, found {len(rows)}")
    database = ctx.lake.layer_database("silver", rows[0]["domain"], rows[0]["classification"])
    silver = read_current(ctx.spark, ctx.lake, database, table)
    if silver is None:
        raise FileNotFoundError(f"no silver version of {table} in the lake")
    return silver


@_logged("gold")
def silver_to_gold(ctx: LoadContext, row: Mapping, silver: DataFrame | None = None) -> dict:
    """Build gold with the control row's gold job, snapshot and publish it.

    Gold fully replaces the previous gold table whatever the strategy.  The
    snapshot and the serving copy are written from the committed gold files,
    so silver is read once.  After success the control mark becomes the run
    time.
    """
    spark, lake = ctx.spark, ctx.lake
    domain, classification, table = row["domain"], row["classification"], row["table_name"]
    job = resolve_gold_job(row["notebook_name"])
    if silver is None:
        silver_db = lake.layer_database("silver", domain, classification)
        silver = read_current(spark, lake, silver_db, table)
        if silver is None:
            raise FileNotFoundError(f"no silver version of {table} in the lake")
    inputs = [silver]
    if row["notebook_name"] in GOLD_INPUTS:
        inputs = [_silver_of(ctx, name) for name in GOLD_INPUTS[row["notebook_name"]]]
    observation = Observation(f"gold_{table}")
    gold = job(*inputs).observe(observation, F.count(F.lit(1)).alias("rows"))
    database = lake.layer_database("gold", domain, classification)
    path = write_version(spark, lake, database, table, gold, run_time=ctx.run_time)
    rows = int(observation.get["rows"])
    written = spark.read.parquet(path)
    snapshot_write(written, lake, "gold", domain, classification, table, ctx.run_time)
    if ctx.serving is not None:
        jdbc_publish(
            written,
            ctx.serving.url,
            f"{database}.{table}",
            ctx.serving.options,
            num_partitions=ctx.serving.num_partitions,
        )
    record = _record(row, "gold", ctx, **_counts(rows))
    append_records(ctx, [record])
    set_mark(ctx, row["sno"], ctx.run_time, forward_only=True)
    return record


STAGE_JOBS = {
    "bronze": source_to_landing,
    "LandingToBronze": landing_to_bronze,
    "BronzeToSilver": bronze_to_silver,
    "SilverToGold": silver_to_gold,
}


# --------------------------------------------------------------------------
# Daily load


def _table(row: Mapping) -> tuple:
    return row["domain"], row["classification"], row["table_name"]


def run_records(ctx: LoadContext) -> DataFrame | None:
    """Audit rows of this run, told by its minute, as folder names are."""
    audit = read_audit(ctx.spark, ctx.lake)
    if audit is None:
        return None
    return audit.where(F.date_format("timestamp", STAMP_FORMAT) == stamp_of(ctx.run_time))


def _succeeded(ctx: LoadContext, audit_layer: str) -> dict[tuple, dict]:
    """Success rows of this run for one audit layer, by table."""
    records = run_records(ctx)
    if records is None:
        return {}
    found = records.where((F.col("Layer") == audit_layer) & F.col("success")).collect()
    return {_table(r): r.asDict() for r in found}


def medallion_load(
    ctx: LoadContext,
    control: DataFrame | None = None,
    tables: list[str] | None = None,
    parallel_tables: int = 1,
    quarantine: bool = False,
    bronze_quarantine: bool = False,
) -> DataFrame:
    """Take every active control-listed table through the four stages.

    A table goes on to a stage only if its stage before succeeded in this run;
    other tables are not held up by its failure.  A table is not extracted, and
    logged as failed, if validation reports any of its active control rows.

    Stages with a success row for this run are skipped, so loading a run again
    finishes it.  A landing batch is never extracted twice; a mark whose update
    was lost is restored from the audit row and never moves backwards.

    With ``parallel_tables`` above 1, that many tables of a stage load at once;
    their marks are written as one control version when the stage ends.
    ``tables`` limits the load to the listed tables.  With ``quarantine``
    ambiguous keys are set aside in silver instead of stopping the table, with
    ``bronze_quarantine`` flagged landed rows are (see
    :func:`landing_to_bronze`).  Returns this run's audit rows.
    """
    if control is not None:
        init_control(ctx, control)
    control = current_control(ctx)
    active = control.where("is_active = 1")
    faulty = {_table(r) for r in active.join(validation_reasons(control).select("sno"), "sno", "left_semi").collect()}
    options = {
        "LandingToBronze": {"quarantine": bronze_quarantine},
        "BronzeToSilver": {"conflicts": "quarantine" if quarantine else "fail"},
    }
    ready = renewed = None
    for stage, audit_layer in STAGES:
        done = _succeeded(ctx, audit_layer)
        rows = sorted(
            (r.asDict() for r in active_loads(current_control(ctx), stage).collect()),
            key=lambda r: r["sno"],
        )
        ctx.deferred_marks, todo = [], []
        try:
            for row in rows:
                if tables is not None and row["table_name"] not in tables:
                    continue
                name = _table(row)
                if name in done and not (stage == "SilverToGold" and name in renewed):
                    mark = done[name].get("watermark_to")
                    if stage == "bronze" and mark is not None and mark != row["last_ingested_time"]:
                        set_mark(ctx, row["sno"], mark, forward_only=True)
                elif ready is None or name in ready:
                    todo.append(row)
            renewed = _run_stage(ctx, stage, audit_layer, todo, faulty, parallel_tables, options.get(stage, {}))
            ready = renewed | set(done)
            set_marks(ctx, ctx.deferred_marks)
        finally:
            ctx.deferred_marks = None
    return run_records(ctx)


def _run_stage(ctx, stage, audit_layer, rows, faulty, parallel_tables, options) -> set[tuple]:
    """Load the rows' tables; returns those that succeeded."""

    def load(row: dict) -> tuple | None:
        if _table(row) in faulty:
            append_records(ctx, [_record(row, audit_layer, ctx, success=False)])
            return None
        try:
            STAGE_JOBS[stage](ctx, row, **options)
        except LoadError:
            return None
        return _table(row)

    with concurrent.futures.ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        return set(pool.map(load, rows)) - {None}


def load_report(ctx: LoadContext) -> DataFrame:
    """What this run did for each active control row, and the row's mark now.

    Stages that were never tried have NULL ``success`` and counts.
    """
    stages = F.create_map(*(F.lit(x) for pair in STAGES for x in pair))
    rows = current_control(ctx).where((F.col("is_active") == 1) & stages[F.col("Layer")].isNotNull())
    counts = ["Total_row_count", "Records_inserted", "Records_updated", "Records_deleted"]
    # A stage that was tried again counts by its success.
    tries = run_records(ctx).groupBy("domain", "classification", "table_name", "Layer").agg(
        F.max(F.struct("success", *counts)).alias("best")
    )
    rows = rows.select("sno", "domain", "classification", "table_name", stages[F.col("Layer")].alias("Layer"), "last_ingested_time")
    # Control rows may lack a part of the table's name.
    same = F.lit(True)
    for name in ("domain", "classification", "table_name", "Layer"):
        same = same & rows[name].eqNullSafe(tries[name])
    return rows.join(tries, same, "left").select(
        "sno", rows["table_name"], rows["Layer"], "best.success", *(f"best.{c}" for c in counts), "last_ingested_time"
    )


def table_report(ctx: LoadContext) -> DataFrame:
    """What this run did with each table: rows landed, set aside and merged, and silver's size."""
    spark, sizes = ctx.spark, []
    rows = active_loads(current_control(ctx), "BronzeToSilver").collect()
    for domain, classification, table in map(_table, rows):
        silver = read_current(spark, ctx.lake, ctx.lake.layer_database("silver", domain, classification), table)
        if silver is not None:
            sizes.append(silver.agg(F.lit(table).alias("table_name"), F.count("*").alias("silver_rows")))
    report = functools.reduce(DataFrame.union, sizes, spark.createDataFrame([], "table_name string, silver_rows long"))
    done = run_records(ctx).where("success")
    landed = done.where("Layer = 'landing'").select("table_name", F.col("Total_row_count").alias("landed_rows"))
    merged = done.where("Layer = 'silver'").select("table_name", "Records_inserted", "Records_updated")
    report = report.join(landed, "table_name", "left").join(merged, "table_name", "left")
    aside = F.lit(0).cast("long")
    logs = glob_paths(spark, f"{ctx.lake.root}/quarantine_log/load=silver-*/_SUCCESS")
    if logs:
        held = spark.read.parquet(*(path.rsplit("/", 1)[0] for path in logs)).where(F.col("timestamp") == ts_lit(ctx.run_time))
        report = report.join(held.groupBy("table_name").agg(F.sum("rows").alias("held")), "table_name", "left")
        aside = F.coalesce("held", aside)
    return report.select(
        "table_name", "landed_rows", aside.alias("quarantined_rows"), "Records_inserted", "Records_updated", "silver_rows"
    )
