"""Column expressions and small helpers shared by every job."""

from stratum.functions.expressions import (
    INCREMENTAL,
    LAYER_STAGES,
    STAMP_FORMAT,
    all_columns_equal,
    canonical_layer,
    canonical_table,
    layer_rank,
    parse_key_list,
    stamp_of,
    stamp_to_time,
    time_to_stamp,
    ts_lit,
)

__all__ = [
    "INCREMENTAL",
    "LAYER_STAGES",
    "STAMP_FORMAT",
    "all_columns_equal",
    "canonical_layer",
    "canonical_table",
    "layer_rank",
    "parse_key_list",
    "stamp_of",
    "stamp_to_time",
    "time_to_stamp",
    "ts_lit",
]
