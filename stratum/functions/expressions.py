"""Column expressions for names, run stamps, marks and row comparison.

Everything here builds Catalyst expressions, so the work stays in the JVM and
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strategy value that selects an incremental load; it is compared exactly,
# so "inc" or "INC " mean a full load.
INCREMENTAL = "INC"

# Run stamp of a load, used in landing and snapshot folder names.
STAMP_FORMAT = "yyyy/MM/dd/HHmm"
_PY_STAMP_FORMAT = "%Y/%m/%d/%H%M"

# Control-table Layer value of each stage, in run order.  The value 'bronze'
# selects the landing stage.
LAYER_STAGES = ("bronze", "LandingToBronze", "BronzeToSilver", "SilverToGold")

# Audit-log Layer values in load order; 'landing' and 'bronze' both mean the
# first stage in older logs.
_LAYER_RANK = {"landing": 1, "bronze": 1, "silver": 2, "gold": 3}


def ts_lit(value: str | dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_datetime(value: str | dt.datetime | None) -> dt.datetime | None:
    """Parse a run time given as text or datetime."""
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def stamp_of(run_time: str | dt.datetime) -> str:
    """The ``yyyy/MM/dd/HHmm`` stamp of a run time, as used in folder names."""
    return as_datetime(run_time).strftime(_PY_STAMP_FORMAT)


def time_to_stamp(col: Column) -> Column:
    """Column form of :func:`stamp_of`."""
    return F.date_format(col, STAMP_FORMAT)


def stamp_to_time(col: Column) -> Column:
    """Read a ``yyyy/MM/dd/HHmm`` stamp back as a ``timestamp_ntz``."""
    return F.to_timestamp_ntz(col, F.lit(STAMP_FORMAT))


def canonical_table(col: Column) -> Column:
    """Table names in the audit log match control names after trim and lower."""
    return F.lower(F.trim(col))


def canonical_layer(col: Column) -> Column:
    """Audit Layer with the legacy value 'landing' read as 'bronze'."""
    return F.when(col == F.lit("landing"), F.lit("bronze")).otherwise(col)


def layer_rank(col: Column) -> Column:
    """Load order of an audit Layer value: landing/bronze, silver, gold."""
    expr = F.lit(None).cast("int")
    for name, rank in _LAYER_RANK.items():
        expr = F.when(col == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def parse_key_list(merge_key: str | None) -> list[str]:
    """Split a comma-separated merge key into trimmed column names.

    An empty list is an error: an upsert without a key would match nothing and
    silently duplicate every row.
    """
    names = [part.strip() for part in (merge_key or "").split(",")]
    names = [name for name in names if name]
    if not names:
        raise ValueError(f"merge key {merge_key!r} names no column")
    return names


def all_columns_equal(left: str, right: str, columns: Iterable[str]) -> Column:
    """Null-safe equality of every listed column between two aliases."""
    expr = F.lit(True)
    for name in columns:
        expr = expr & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return expr


def any_null(columns: Sequence[str]) -> Column:
    """True when any of the columns is NULL."""
    expr = F.lit(False)
    for name in columns:
        expr = expr | F.col(name).isNull()
    return expr


def none_null(columns: Sequence[str]) -> Column:
    """True when every listed column holds a value."""
    return ~any_null(columns)
