"""Text cell rules: missing-value tokens, header normalization, name folding."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Cell texts a CSV reader treats as missing by default, in this order: the
# empty string, NA, N/A, n/a, NULL, null, None, NaN, nan, -NaN, -nan, <NA>,
# #NA, #N/A, #N/A N/A, 1.#IND, -1.#IND, 1.#QNAN, -1.#QNAN.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@functools.lru_cache(maxsize=None)
def _token_literals(tokens: tuple[str, ...]) -> list[Column]:
    # Literals hold no session state, so one list per token list serves every
    # expression of the process instead of rebuilding them.
    return [F.lit(t) for t in tokens]


def is_missing_token(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the text equals one of the missing tokens exactly (null
    for a null text)."""
    return c.isin(*_token_literals(tuple(tokens)))


def null_if_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text, or null when it is exactly a missing token."""
    return F.when(is_missing_token(c, tokens), F.lit(None).cast("string")).otherwise(c)


def normalize_name(raw: str) -> str:
    """Header rule: strip surrounding white space, lower-case, each space to ``_``.

    Punctuation, dots and camelCase joins are kept; two inner spaces give two
    underscores.
    """
    return raw.strip().lower().replace(" ", "_")


_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def normalize_name_col(c: Column) -> Column:
    """Column version of :func:`normalize_name`, evaluated on executors."""
    return F.regexp_replace(F.lower(F.regexp_replace(c, _EDGE_SPACE, "")), " ", "_")


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def fold_name(c: Column) -> Column:
    """A name's folded form: trimmed, NFC-composed, lower-cased.

    Two spellings with the same folded form differ only by surrounding space,
    letter case or Unicode composition. Spark has no Unicode normalization
    built in, so composition runs in an Arrow-batched pandas UDF; callers
    apply it to distinct spellings, not to every row.
    """
    return F.lower(_nfc(F.regexp_replace(c, _EDGE_SPACE, "")))
