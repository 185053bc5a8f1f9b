"""Data-quality operators: repeats, NULL checks, key and column profiles.

All checks are aggregations that combine map-side.  Where a check must emit
one output row per input copy (quarantining repeated rows), copies are
counted first and re-expanded with :func:`expand_counts`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.expressions import none_null

# Rows generated per chunk when a counted group is expanded back into copies.
EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, count_column: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count_column`` times and drop the count.

    The copies are generated chunk by chunk, so no array grows with a count.
    """
    columns = [c for c in df.columns if c != count_column]
    n = F.col(count_column).cast("long")
    first = F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(chunk).cast("long"))).alias("_first")
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_first") + 1).cast("int")
    return (
        df.where(n > 0)
        .select(*columns, n.alias("_n"), first)
        .select(*columns, F.explode(F.array_repeat(F.lit(True), size)).alias("_copy"))
        .drop("_copy")
    )


def reason_array(checks: Mapping[str, Column]) -> Column:
    """Sorted array of the names whose condition holds."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def exact_repeat_reasons(
    df: DataFrame,
    null_checks: Mapping[str, str | Column],
    repeat_reason: str = "repeated_row",
) -> DataFrame:
    """Every row with its sorted list of reasons.

    ``null_checks`` maps a reason to a column that must not be NULL, or to a
    condition that flags the row.  Every copy beyond the first of a row
    identical in all columns (NULLs equal) also gets ``repeat_reason``.
    Identical copies are interchangeable, so rows are counted per distinct
    value and re-expanded.
    """
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    checks = {
        name: F.col(check).isNull() if isinstance(check, str) else check
        for name, check in null_checks.items()
    }
    first = counted.select(*columns, reason_array(checks).alias("reasons"), F.lit(1).alias("_n"))
    with_repeat = dict(checks)
    with_repeat[repeat_reason] = F.lit(True)
    extra = counted.where(F.col("_n") > 1).select(
        *columns,
        reason_array(with_repeat).alias("reasons"),
        (F.col("_n") - 1).alias("_n"),
    )
    return expand_counts(first.unionByName(extra), "_n")


def profile_columns(df: DataFrame, group_column: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values per group and column.

    Rows and NULLs come from one aggregation per group.  Distinct values are
    counted per column in the column's own type (maps, which cannot be
    grouped, as text), each branch reading only the group column and its own
    column, so wide text and timestamps are never turned into strings and the
    distinct (group, value) pairs of each column combine map-side.
    """
    columns = [c for c in df.columns if c != group_column]
    totals = df.groupBy(group_column).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(columns)],
    )
    nulls = totals.select(
        group_column,
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("null_count")
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("_c"),
    ).select(group_column, "_c.column_name", "rows", "_c.null_count")
    branches = []
    for c in columns:
        value = F.col(c)
        if isinstance(df.schema[c].dataType, T.MapType):
            value = value.cast("string")
        branches.append(
            df.select(group_column, value.alias("_v"))
            .where(F.col("_v").isNotNull())
            .distinct()
            .groupBy(group_column)
            .agg(F.count(F.lit(1)).alias("distinct_count"))
            .select(group_column, F.lit(c).alias("column_name"), "distinct_count")
        )
    distinct = branches[0]
    for branch in branches[1:]:
        distinct = distinct.unionByName(branch)
    return nulls.join(distinct, [group_column, "column_name"], "left").select(
        group_column,
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row describing whether ``keys`` is a usable unique merge key.

    ``total_rows``, ``null_key_rows`` (any key part NULL), ``distinct_keys``
    and ``duplicated_keys`` (non-NULL keys held by two or more rows), and
    ``exact_repeat_rows`` (rows minus distinct whole rows, NULLs equal).
    """
    keys = list(keys)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    has_null = ~none_null(keys)
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(has_null, F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("null_key_rows"),
        F.count_if(~has_null).alias("distinct_keys"),
        F.count_if(~has_null & (F.col("_rows") > 1)).alias("duplicated_keys"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct_rows")), F.lit(0))
        .cast("bigint")
        .alias("exact_repeat_rows"),
    )
