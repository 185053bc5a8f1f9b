"""Operators over a landed history: every batch a table received, by run.

Applying runs oldest first with the upsert rules has a closed form, so the
whole backlog is computed in one pass instead of one merge per run:

* within a run, exact repeated rows count once;
* a non-NULL key ends up holding the row of the *latest* run that carried it
  (there is no recency test on the watermark, so a late row can win);
* rows with a NULL key never match, so every distinct NULL-key row of every
  run survives.

The per-key winner is found with an aggregation rather than a window: the
latest run per key is a ``max`` over a struct led by the run column.  The
aggregation combines map-side, so a key that holds a large share of the rows
costs one row per map task in the shuffle instead of landing whole in a
single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import any_null, none_null
from stratum.operators.merge import KeyConflictError


def _keys(key_columns: str | Sequence[str]) -> list[str]:
    return [key_columns] if isinstance(key_columns, str) else list(key_columns)


def _row_fingerprints(columns: Sequence[str]) -> list[F.Column]:
    """Two independent 64/32-bit hashes of a row, NULL positions included.

    Spark's hash functions skip NULL inputs, so the NULL indicators are hashed
    too; otherwise rows differing only in which column is NULL would agree.
    """
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*parts), F.hash(*parts)]


def first_conflicting_run(
    history: DataFrame, run_column: str, key_column: str | Sequence[str]
) -> str | None:
    """The oldest run that holds one non-NULL key in two different rows.

    Rows are compared through two independent hashes aggregated per
    (key, run) -- fixed-width values, so Spark uses hash aggregation that
    combines map-side -- and a pair whose smallest and largest fingerprints
    differ holds two different rows.
    """
    keys = _keys(key_column)
    others = [c for c in history.columns if c != run_column and c not in keys]
    h1, h2 = _row_fingerprints(others)
    pairs = (
        history.where(none_null(keys))
        .groupBy(*keys, run_column)
        .agg(
            F.min(h1).alias("_a1"), F.max(h1).alias("_b1"),
            F.min(h2).alias("_a2"), F.max(h2).alias("_b2"),
        )
    )
    differs = (F.col("_a1") != F.col("_b1")) | (F.col("_a2") != F.col("_b2"))
    return pairs.where(differs).agg(F.min(run_column)).collect()[0][0]


def assert_runs_unambiguous(
    history: DataFrame, run_column: str, key_column: str | Sequence[str]
) -> None:
    """Raise :class:`KeyConflictError` naming the first ambiguous run."""
    run = first_conflicting_run(history, run_column, key_column)
    if run is not None:
        raise KeyConflictError(
            f"run {run} holds one {', '.join(_keys(key_column))} in two different rows"
        )


def replay_history(
    history: DataFrame,
    run_column: str,
    key_column: str | Sequence[str],
    upto_run: str | None = None,
    keep_null_keys: bool = True,
    check_conflicts: bool = True,
) -> DataFrame:
    """The table after applying every run (up to ``upto_run``) oldest first.

    ``run_column`` tells which run last wrote each surviving row.  With
    ``keep_null_keys`` false, rows whose key is NULL are dropped instead of
    accumulating.  With ``check_conflicts`` the history is checked first and
    an ambiguous run raises :class:`KeyConflictError`.

    Once no run holds a key in two different rows, the surviving row of a
    key is simply the largest (run, row) struct of that key: one aggregation
    that combines map-side, however many runs or copies a key has.
    """
    if upto_run is not None:
        history = history.where(F.col(run_column) <= F.lit(upto_run))
    if check_conflicts:
        assert_runs_unambiguous(history, run_column, key_column)
    columns = history.columns
    keys = _keys(key_column)
    others = [c for c in columns if c != run_column and c not in keys]
    winners = (
        history.where(none_null(keys))
        .groupBy(*keys)
        .agg(F.max(F.struct(F.col(run_column), *[F.col(c) for c in others])).alias("_w"))
        .select(
            *[F.col(k) for k in keys],
            *[F.col(f"_w.{c}").alias(c) for c in [run_column, *others]],
        )
        .select(*columns)
    )
    if not keep_null_keys:
        return winners
    unkeyed = history.where(any_null(keys)).dropDuplicates()
    return winners.unionByName(unkeyed)


def latest_version_per_key(
    history: DataFrame,
    key_column: str,
    order_columns: Sequence[str],
) -> DataFrame:
    """The newest row per non-NULL key, by ``order_columns`` in priority order.

    NULLs in an order column rank lowest.  Rows still tied on every order
    column are exact copies in practice; the largest row wins then.  Uses a
    struct ``max`` aggregation, which combines map-side (skew-safe).
    """
    columns = history.columns
    rest = [c for c in columns if c != key_column and c not in order_columns]
    ordered = F.struct(
        *[F.col(c) for c in order_columns], *[F.col(c) for c in rest]
    )
    return (
        history.where(F.col(key_column).isNotNull())
        .groupBy(key_column)
        .agg(F.max(ordered).alias("_w"))
        .select(
            F.col(key_column),
            *[F.col(f"_w.{c}").alias(c) for c in list(order_columns) + rest],
        )
        .select(*columns)
    )


def key_versions(
    history: DataFrame, run_column: str, key_column: str
) -> tuple[DataFrame, DataFrame]:
    """Every version of each key, and the rows that cannot name one.

    A run's row is a new version unless it equals the version before in every
    column but the run.  A run that holds a key in two different rows gives it no
    version; those rows come back as the second table, each once.  Rows without
    a key take no part.  ``is_current`` marks the last version of a key.

    Each run is reduced to one row per key first, combined map-side, so the
    windows hold at most one row per run and key however often a key repeats.
    """
    others = [c for c in history.columns if c not in (run_column, key_column)]
    keyed = history.where(F.col(key_column).isNotNull())
    row = F.struct(*others)
    per_run = keyed.groupBy(key_column, run_column).agg(F.min(row).alias("_row"), F.max(row).alias("_other"))
    same = F.col("_row").eqNullSafe(F.col("_other"))

    in_order = Window.partitionBy(key_column).orderBy(run_column)
    versions = (
        per_run.where(same)
        .withColumn("_before", F.lag("_row").over(in_order))
        .where(~F.col("_row").eqNullSafe(F.col("_before")))
        .withColumn("next_run", F.lead(run_column).over(in_order))
        .select(key_column, run_column, "next_run", F.col("next_run").isNull().alias("is_current"), "_row.*")
    )
    ambiguous = per_run.where(~same).select(key_column, run_column)
    held = keyed.dropDuplicates().join(ambiguous, [key_column, run_column], "left_semi")
    return versions, held.select(history.columns)


def latest_run_rows(history: DataFrame, run_column: str, key_column: str) -> DataFrame:
    """The distinct rows of each key's latest run, and all distinct rows without a key."""
    distinct_rows = history.dropDuplicates()
    latest = history.where(F.col(key_column).isNotNull()).groupBy(key_column).agg(F.max(run_column).alias(run_column))
    kept = distinct_rows.join(latest, [key_column, run_column], "left_semi").select(history.columns)
    return kept.union(distinct_rows.where(F.col(key_column).isNull()))


def repaired_rows(
    silver: DataFrame, source: DataFrame, key_column: str, stamps: Mapping[str, Column]
) -> DataFrame:
    """Source rows as silver should hold them, with what had to be done for each.

    ``stamps`` has the columns that the source lacks, as they tell of the load
    that wrote a row.  A row that silver holds exactly once and without a
    difference keeps its own; all others get these.  ``change`` is ``kept``,
    ``updated`` or ``inserted`` (the key was not there).
    """
    columns = [c for c in silver.columns if c not in stamps]
    held = (
        silver.where(F.col(key_column).isNotNull())
        .groupBy(key_column)
        .agg(F.count("*").alias("_n"), F.max(F.struct(*columns)).alias("_held"), F.max(F.struct(*stamps)).alias("_stamps"))
    )
    equal = (F.col("_n") == 1) & F.struct(*columns).eqNullSafe(F.col("_held"))
    change = F.when(F.col("_n").isNull(), "inserted").when(equal, "kept").otherwise("updated")
    return (
        source.select(columns).join(held, key_column, "left")
        .withColumn("change", change)
        .withColumns({c: F.when(F.col("change") == "kept", F.col(f"_stamps.{c}")).otherwise(new) for c, new in stamps.items()})
        .select(*silver.columns, "change")
    )
