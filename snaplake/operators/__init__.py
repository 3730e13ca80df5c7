"""Generic ``DataFrame -> DataFrame`` operators; column names are parameters."""

from .columns import (
    ColumnError,
    col,
    drop_incomplete,
    exclude_columns,
    move_to_front,
    nans_to_nulls,
    normalize_columns,
    rename_columns,
    require_columns,
    select_columns,
)
from .history import consecutive_steps, pair_with_previous
from .keys import DuplicateKeyError, lookup_key, row_digest, surrogate_keys
from .metrics import dense_rank_within, distinct_count, group_aggregate, mean_of, sum_or_zero, top_n_with_ties

__all__ = [
    "ColumnError",
    "DuplicateKeyError",
    "col",
    "consecutive_steps",
    "dense_rank_within",
    "distinct_count",
    "drop_incomplete",
    "exclude_columns",
    "group_aggregate",
    "lookup_key",
    "mean_of",
    "move_to_front",
    "nans_to_nulls",
    "normalize_columns",
    "pair_with_previous",
    "rename_columns",
    "row_digest",
    "require_columns",
    "select_columns",
    "sum_or_zero",
    "surrogate_keys",
    "top_n_with_ties",
]
