"""Keyed upsert (MERGE ... UPDATE SET * / INSERT *) on plain DataFrames.

Rules, for target ``T``, batch ``S`` and key columns ``K``:

* A target row whose key equals a batch row's key takes every column of that
  batch row, NULLs included, even when the batch row is identical or older.
* A batch row that matches nothing is appended; unmatched repeats all append.
* Target rows that match nothing stay; deletes never propagate.
* Keys match by ``=``, so a NULL in any key column never matches and such
  batch rows are appended on every merge.
* Several batch rows matching one target key make the merge ambiguous; that
  is a conflict and must stop the load before anything is written.
* Repeated target keys are each replaced, so the row count stays.

Plan shape: the batch keys are reduced to distinct keys, the target's key
column is semi-joined to them and counted per key (partial aggregation
first, so a hot key costs one row per map task), the batch is joined to that
copy table, and each matched batch row is repeated once per target copy.
Unmatched target rows come from an anti-join.  Only target rows that may match
take part in the joins: a filter with one bit per batch key, of bounded size
(:func:`key_filter`), is broadcast and tells the others where they are scanned,
so they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.expressions import any_null, none_null, parse_key_list
from stratum.operators.quality import expand_counts


# 64-bit words of a key filter at most: 32 MB with their numbers.
FILTER_WORDS = 1 << 21


class KeyConflictError(RuntimeError):
    """A batch holds one key in several different rows, so a merge is ambiguous."""


class SchemaDriftError(RuntimeError):
    """Batch and target columns differ, so ``UPDATE SET *`` cannot apply."""


def key_columns(keys: str | Sequence[str]) -> list[str]:
    """Normalise a comma-separated key text or a list of names."""
    if isinstance(keys, str):
        return parse_key_list(keys)
    names = [k.strip() for k in keys if k and k.strip()]
    if not names:
        raise ValueError("merge key names no column")
    return names


def _check_columns(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    target_cols = {c.lower(): c for c in target.columns}
    source_cols = {c.lower(): c for c in source.columns}
    if set(target_cols) != set(source_cols):
        missing = sorted(set(target_cols) - set(source_cols))
        extra = sorted(set(source_cols) - set(target_cols))
        raise SchemaDriftError(
            f"batch columns differ from target: missing {missing}, extra {extra}"
        )
    for key in keys:
        if key.lower() not in target_cols:
            raise ValueError(f"key column {key!r} is not in the target")


def merge_conflicts(
    target: DataFrame, source: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Keys held by two or more batch rows that also occur in the target.

    ``source_rows`` counts the batch rows with the key (exact repeats count)
    and ``target_rows`` the target rows.  Keys with a NULL part never match,
    so they never conflict.  Both sides are aggregated before the join, so
    the join runs on one row per key whatever the skew, and the target is
    counted only for the batch's repeated keys (usually few, so adaptive
    execution broadcasts them and filters the target as it is scanned).
    """
    keys = key_columns(keys)
    batch_counts = (
        source.where(none_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    target_counts = (
        target.select(*keys)
        .join(batch_counts.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("target_rows"))
    )
    return batch_counts.join(target_counts, keys, "inner").select(
        *keys, "source_rows", "target_rows"
    )


def assert_no_conflicts(
    target: DataFrame, source: DataFrame, keys: str | Sequence[str]
) -> None:
    """Raise :class:`KeyConflictError` if the merge would be ambiguous."""
    keys = key_columns(keys)
    found = merge_conflicts(target, source, keys).limit(1).collect()
    if found:
        row = found[0]
        values = ", ".join(f"{k}={row[k]!r}" for k in keys)
        raise KeyConflictError(
            f"{row['source_rows']} batch rows match target key ({values})"
        )


def _filter_bit(key_hash: Column) -> tuple[Column, Column]:
    """The word of a key filter that a hash belongs to, and its bit there."""
    place = F.pmod(key_hash, F.lit(64 * FILTER_WORDS).cast("long"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    return F.shiftright(place, 6), bit


def key_filter(rows: DataFrame, keys: list[str], repeated: bool = False) -> DataFrame:
    """Words of bits in which the bit of every key of ``rows`` is set.

    With ``repeated`` only keys of two or more rows count.  Keys may share a bit,
    so a set bit means "perhaps"; more keys make that less telling, not the filter
    larger.
    """
    hashes = rows.select(F.xxhash64(*keys).alias("_hash"))
    if repeated:
        hashes = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    word, bit = _filter_bit(F.col("_hash"))
    return hashes.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def split_by_filter(rows: DataFrame, bits: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is surely not in a key filter, and rows whose key may be."""
    word, bit = _filter_bit(F.xxhash64(*keys))
    placed = rows.withColumns({"_row_word": word, "_row_bit": bit})
    found = (F.col("_row_word") == F.col("_word")) & (F.col("_row_bit").bitwiseAND(F.col("_bits")) != 0)
    absent, perhaps = (placed.join(F.broadcast(bits), found, how) for how in ("left_anti", "left_semi"))
    return absent.drop("_row_word", "_row_bit"), perhaps.drop("_row_word", "_row_bit")


def _split_target(target: DataFrame, source: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Target rows that match no batch row for sure, and those that may."""
    types = [[field.dataType for field in df.select(*keys).schema] for df in (target, source)]
    if types[0] != types[1]:
        # Equal keys of different types have different hashes.
        return target.limit(0), target
    return split_by_filter(target, key_filter(source.where(none_null(keys)), keys), keys)


def target_copies(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target copies per key, for the non-NULL keys the batch holds only."""
    batch_keys = source.select(*keys).where(none_null(keys)).distinct()
    _, perhaps = _split_target(target.select(*keys), source, keys)
    return (
        perhaps.join(batch_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )


def _match_batch(
    target: DataFrame, source: DataFrame, keys: list[str]
) -> DataFrame:
    """Batch rows with the number of target copies each one replaces."""
    return source.join(target_copies(target, source, keys), keys, "left")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    repeated_keys: bool = True,
) -> DataFrame:
    """The target after merging the batch into it (see module rules).

    Conflicts are not checked here; call :func:`assert_no_conflicts` first.
    Counts come from :func:`merge_counts`, which reads only key columns.
    With ``repeated_keys=False`` the target holds no key of the batch more than
    once (:func:`merge_summary` tells), so its copies need no counting.
    """
    keys = key_columns(keys)
    _check_columns(target, source, keys)
    columns = target.columns
    source = source.select(*columns)
    keyed, unkeyed = source.where(none_null(keys)), source.where(any_null(keys))
    applied = keyed
    if repeated_keys:
        matched = _match_batch(target, keyed, keys)
        applied = expand_counts(
            matched.select(*columns, F.coalesce(F.col("_copies"), F.lit(1)).alias("_copies")),
            "_copies",
        )
    # Rows with a NULL key never match; kept out of the joins they can't pile
    # up in one partition.
    absent, perhaps = _split_target(target.where(none_null(keys)), source, keys)
    untouched = perhaps.join(keyed.select(*keys), keys, "left_anti")
    return (
        untouched.select(*columns)
        .unionByName(absent)
        .unionByName(target.where(any_null(keys)))
        .unionByName(applied)
        .unionByName(unkeyed)
    )


def merge_counts(
    target: DataFrame, source: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """One row: the batch rows a merge would update and insert.

    ``Records_updated`` counts batch rows whose key occurs in the target,
    ``Records_inserted`` the others (NULL keys included); repeated target keys
    do not change the counts.
    """
    keys = key_columns(keys)
    matched = _match_batch(target, source.select(*keys), keys)
    return matched.agg(
        F.count(F.lit(1)).alias("Total_row_count"),
        F.count_if(F.col("_copies").isNull()).alias("Records_inserted"),
        F.count_if(F.col("_copies").isNotNull()).alias("Records_updated"),
        F.lit(0).cast("bigint").alias("Records_deleted"),
    )


def flag_conflicting_rows(
    batch: DataFrame, keys: str | Sequence[str], flag: str = "_ambiguous"
) -> DataFrame:
    """Distinct batch rows with ``flag`` true where the key is ambiguous.

    A key is ambiguous when two or more different rows hold it; exact
    repeats count once and rows with a NULL key part never conflict.  The
    ambiguous keys are aggregated first, so the join back is one-to-one.
    """
    keys = key_columns(keys)
    distinct_rows = batch.dropDuplicates()
    ambiguous = (
        distinct_rows.where(none_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(*keys, F.lit(True).alias(flag))
    )
    return distinct_rows.join(ambiguous, keys, "left").select(
        *distinct_rows.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )


def split_conflicting_rows(
    batch: DataFrame, keys: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Separate batch rows whose key is held by two or more different rows.

    Exact repeats count once.  Returns ``(clean, quarantine)``: the
    quarantined rows take no part in the merge, so the target keeps its rows
    for those keys.  Rows with a NULL key part never conflict.
    """
    flagged = flag_conflicting_rows(batch, keys)
    clean = flagged.where(~F.col("_ambiguous")).drop("_ambiguous")
    quarantine = flagged.where(F.col("_ambiguous")).drop("_ambiguous")
    return clean, quarantine


def merge_summary(
    target: DataFrame, source: DataFrame, keys: str | Sequence[str], target_repeats: bool = False
) -> DataFrame:
    """One row: merge counts and the number of ambiguous keys.

    Batch keys are counted once per key and joined to the target's per-key
    copy counts (both sides aggregated first, so the join is one-to-one).
    ``conflicting_keys`` counts non-NULL batch keys held by two or more batch
    rows that also occur in the target -- a merge must not run if it is
    above zero.  With ``target_repeats`` a last column, ``repeated_target_keys``,
    counts the batch keys that the target holds more than once.
    """
    keys = key_columns(keys)
    matched = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(target_copies(target, source, keys), keys)
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("Records_updated"),
            F.count_if(F.col("_rows") > 1).alias("conflicting_keys"),
            F.count_if(F.col("_copies") > 1).alias("repeated_target_keys"),
        )
    )
    return source.agg(F.count(F.lit(1)).alias("Total_row_count")).crossJoin(matched).select(
        "Total_row_count",
        (F.col("Total_row_count") - F.col("Records_updated")).alias("Records_inserted"),
        "Records_updated",
        F.lit(0).cast("bigint").alias("Records_deleted"),
        "conflicting_keys",
        *(["repeated_target_keys"] if target_repeats else []),
    )
