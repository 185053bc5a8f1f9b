"""Reports kept up to date while landed runs and audit rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.functions.expressions import canonical_layer, canonical_table, none_null, stamp_to_time
from stratum.lake import Lake, path_exists, read_current, write_version
from stratum.operators.bursts import change_bursts
from stratum.streaming.landed import RUN, batch_tag, pending_batches, store_batches


def track_bursts(
    stream: DataFrame, lake: Lake, database: str, table: str, owner: str, item: str, at: str, checkpoint_path: str,
) -> StreamingQuery:
    """Keep a table of change bursts (see :func:`change_bursts`) current as runs arrive.

    The changes seen so far are kept in the lake; each micro-batch only adds its own.
    Once the stream has caught up, the bursts of the owners touched since the last
    version are worked out anew, so a row may come however late: bursts that it
    extends or joins are replaced.  The history is thus read once per call, however
    many micro-batches there were.  What a stopped call has stored but not yet
    worked into the table is taken up by the next one.
    """
    spark = stream.sparkSession
    seen = lake.changes_path(database, table)
    schema = stream.select(owner, item, at).schema

    def store(batch: DataFrame, batch_id: int) -> None:
        arrived = f"{seen}/batch={batch_tag(spark, checkpoint_path, batch_id)}"
        if path_exists(spark, f"{arrived}/_SUCCESS"):
            return
        # What a stopped attempt has written stays; repeated changes count once.
        batch.where(none_null([owner, item, at])).select(owner, item, at).distinct().write.mode("append").parquet(arrived)

    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    pending = pending_batches(spark, lake, database, table, query.id)
    if pending:
        changes = spark.read.schema(schema).parquet(seen)
        touched = changes.where(F.col("batch").endswith(query.id) & (F.col("batch") >= pending[0])).select(owner).distinct()
        bursts = change_bursts(changes.join(touched, owner, "left_semi"), owner, item, at)
        current = read_current(spark, lake, database, table)
        if current is not None:
            bursts = current.join(touched, owner, "left_anti").unionByName(bursts)
        write_version(spark, lake, database, table, bursts, tag=pending[-1])
    return query


def unlogged_runs(seen: DataFrame) -> DataFrame:
    """Landed runs that no load record followed within a day.

    ``seen`` holds what :func:`track_unlogged_runs` keeps: a row per landed run and,
    with an empty run, one per logged load, beside the newest time in the log.  A run is judged once the log
    has reached the end of its day.
    """
    newest = seen.agg(F.max("newest")).first()[0]
    day = F.make_dt_interval(F.lit(1))
    runs = seen.where(F.col(RUN) != "").select(
        RUN, stamp_to_time(F.col(RUN)).alias("run_time"), F.col("n").alias("landed_rows")
    )
    due = runs.where(F.col("run_time") + day <= F.lit(newest).cast("timestamp_ntz"))
    # A load within a day of its run falls on the run's date, not before the run, or on
    # the next, less than a day after it: the last and the first load of a date tell.
    date = Window.partitionBy("date")
    loads = seen.where(F.col("loaded_at").isNotNull()).groupBy(F.to_date("loaded_at").alias("date")).agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    dates = F.explode(F.sequence(F.to_date("run_time"), F.date_add(F.to_date("run_time"), 1))).alias("date")
    in_time = F.when(F.to_date("run_time") == F.col("date"), F.max("last").over(date) >= F.col("run_time")).otherwise(
        F.min("first").over(date) < F.col("run_time") + day
    )
    return (
        due.select("*", dates).unionByName(loads, allowMissingColumns=True)
        .withColumn("logged", F.coalesce(in_time, F.lit(False)))
        .where(F.col(RUN).isNotNull())
        .groupBy(*due.columns).agg(F.max("logged").alias("logged"))
        .where(~F.col("logged")).drop("logged")
    )


def track_unlogged_runs(
    landed: DataFrame, log: DataFrame, landed_table: str, lake: Lake, database: str, table: str, checkpoint_path: str,
) -> StreamingQuery:
    """Keep a report of landed runs without a load record, from both streams.

    A load that dies between writing its data and logging it leaves such a run.
    Either stream may be ahead, and rows may come in any order: the state holds one
    row per run and one per logged load of the table, and is never dropped, so no
    row comes too late.  It lives in the checkpoint and survives restarts.  The report
    is worked out once per call, when both streams have caught up.
    """
    spark = landed.sparkSession
    is_load = (
        F.col("success")
        & (canonical_layer(F.col("Layer")) == "bronze")
        & (canonical_table(F.col("table_name")) == landed_table.strip().lower())
    )
    no_time = F.lit(None).cast("timestamp_ntz")
    runs = landed.select(RUN, no_time.alias("loaded_at"), no_time.alias("at"))
    loads = log.select(
        F.lit("").alias(RUN), F.when(is_load, F.col("timestamp")).alias("loaded_at"),
        F.col("timestamp").alias("at"),
    )
    seen = runs.unionByName(loads).groupBy(RUN, "loaded_at").agg(
        F.count(F.lit(1)).alias("n"), F.max("at").alias("newest")
    )

    # Each micro-batch stores the whole state, so the report needs the newest only.
    query = store_batches(seen, lake, database, table, checkpoint_path, "complete")
    pending = pending_batches(spark, lake, database, table, query.id)
    if pending:
        newest = f"{lake.changes_path(database, table)}/batch={pending[-1]}"
        # A stopped attempt may have left some rows twice.
        state = spark.read.schema(seen.schema).parquet(newest).distinct()
        write_version(spark, lake, database, table, unlogged_runs(state), tag=pending[-1])
    return query
