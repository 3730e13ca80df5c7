"""Numeric rules: whole-number coercion, half-to-even rounding, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import MISSING_TOKENS, is_missing_token

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. No spaces, no type suffixes.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PLAIN_INTEGER = r"^[+-]?[0-9]{1,18}\z"
_LONG_LIMIT = 9.2e18

OUTCOME_YEAR = "year"
OUTCOME_NULL = "null"
OUTCOME_ERROR = "error"


def _as_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(text: Column, tokens=MISSING_TOKENS) -> Column:
    """The whole number a text cell holds, else null.

    ``2020``, ``2020.0`` and ``2.02e3`` all give 2020. Plain digit strings are
    cast directly so they stay exact; others go through double. Junk and
    missing tokens give null, and so do fractions (see :func:`coercion_outcome`
    to tell a fraction from junk).
    """
    d = _as_double(text)
    whole = d.isNotNull() & (F.abs(d) < _LONG_LIMIT) & (F.rint(d) == d)
    return (
        F.when(is_missing_token(text, tokens), F.lit(None).cast("long"))
        .when(text.rlike(_PLAIN_INTEGER), text.try_cast("long"))
        .when(whole, d.cast("long"))
    )


def coercion_outcome(text: Column, tokens=MISSING_TOKENS) -> Column:
    """How a text cell coerces to a whole number: 'year', 'null' or 'error'.

    'null' covers null cells, missing tokens and non-numbers; 'error' is a
    number without a whole value (such as ``1990.5``), which fails a run.
    """
    d = _as_double(text)
    return (
        F.when(text.isNull() | is_missing_token(text, tokens) | d.isNull(), F.lit(OUTCOME_NULL))
        .when((F.abs(d) < _LONG_LIMIT) & (F.rint(d) == d), F.lit(OUTCOME_YEAR))
        .otherwise(F.lit(OUTCOME_ERROR))
    )


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even on the scaled value: ``rint(x * 10^n) / 10^n``.

    This is the presentation rounding of the gold tables: 0.125 gives 0.12,
    1.015 gives 1.01 and 0.545 gives 0.55, which neither ``round`` nor
    ``bround`` reproduces.
    """
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column) -> Column:
    """Null for NaN, so that sums and means skip it like a missing value."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def positive_ratio(num: Column, den: Column) -> Column:
    """``num / den`` where the denominator is above zero, else null."""
    return F.when(den > 0, F.try_divide(num, den))
