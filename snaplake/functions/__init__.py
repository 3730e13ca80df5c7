"""Column expressions shared by the operators and jobs."""

from .numbers import (
    DECIMAL_PATTERN,
    coercion_outcome,
    nan_to_null,
    positive_ratio,
    round_half_even,
    whole_number,
)
from .paths import file_name, is_iso_date, iso_date, snapshot_of_path
from .text import (
    MISSING_TOKENS,
    fold_name,
    is_missing_token,
    normalize_name,
    normalize_name_col,
    null_if_missing,
)

__all__ = [
    "DECIMAL_PATTERN",
    "MISSING_TOKENS",
    "coercion_outcome",
    "file_name",
    "fold_name",
    "is_iso_date",
    "is_missing_token",
    "iso_date",
    "nan_to_null",
    "normalize_name",
    "normalize_name_col",
    "null_if_missing",
    "positive_ratio",
    "round_half_even",
    "snapshot_of_path",
    "whole_number",
]
