"""As-of join: each row with the newest row of another table at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import fresh_dir


def as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, ties: Sequence[str]) -> DataFrame:
    """Add ``version``, the newest row of ``versions`` at or before each row's time.

    Both tables have the columns ``key`` and ``time``.  Of versions of equal time
    that with the greatest ``ties`` counts, null lowest.  ``version`` is a struct of
    all their columns, or null if there is none by then.  Rows without a key or
    time get none; versions without them never apply.

    The tables are united and sorted by key and time, and each row takes the
    last version before it.  They are sorted into ranges, so a key with many rows
    is spread over tasks; a range starts with the last version of the ranges
    before it.
    """
    spark, none = rows.sparkSession, F.lit(None)
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    row, version = F.struct(*rows.columns), F.struct(*versions.columns)
    row_type, version_type = (t.select(s.alias("s")).schema["s"].dataType for t, s in ((rows, row), (versions, version)))
    places = [F.col(key).alias("key"), F.col(time).alias("time")]
    tied = [F.struct(*ties).alias("tied")]
    tied_type = versions.select(tied).schema["tied"].dataType
    events = versions.where(known).select(
        *places, F.lit(False).alias("is_row"), *tied, none.cast(row_type).alias("row"), version.alias("version")
    ).union(rows.where(known).select(*places, F.lit(True), none.cast(tied_type), row, none.cast(version_type)))

    order = ["key", "time", "is_row", "tied"]
    folder = fresh_dir(spark, "as-of")
    events.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    # The last version of each key in a range is what the key's next ranges start with.
    last = ranges.where("not is_row").groupBy("range", "key").agg(F.max(F.struct("time", "tied", "version")).alias("last"))
    parts = ranges.groupBy("range", "key").agg(F.count_if("is_row").alias("n")).join(last, ["range", "key"], "left")
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("before", F.last("last.version", ignorenulls=True).over(earlier)).where("n > 0 and before is not null")
    here = Window.partitionBy("range", "key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    met = ranges.withColumn("version", F.last("version", ignorenulls=True).over(here)).where("is_row")
    found = met.join(before.select("range", "key", "before"), ["range", "key"], "left").select(
        "row.*", F.coalesce("version", "before").alias("version")
    )
    return found.union(rows.where(~F.coalesce(known, F.lit(False))).select("*", none.cast(version_type)))
