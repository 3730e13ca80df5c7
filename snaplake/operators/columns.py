"""Column hygiene: header normalization, strict projections, key ordering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from ..functions.text import normalize_name


class ColumnError(ValueError):
    """A column the job needs is missing, or names collide."""


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    """A column reference that survives dots and spaces in the name."""
    return F.col(_quoted(name))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule (strip, lower-case, space to ``_``).

    Raises when two headers normalize to the same name, since the later one
    would silently shadow the earlier.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ColumnError(f"headers {seen[new]!r} and {raw!r} both normalize to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Raise, naming every missing column, unless all are present."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ColumnError(f"{what} lacks required columns: {', '.join(sorted(missing))}")


def select_columns(df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """Project the required columns plus whichever optional ones exist."""
    require_columns(df, required)
    keep = list(required) + [c for c in optional if c in df.columns]
    return df.select(*[col(c) for c in keep])


def exclude_columns(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """All columns but the listed ones; an absent column raises when strict."""
    cols = list(cols)
    if strict:
        require_columns(df, cols)
    drop = set(cols)
    return df.select(*[col(c) for c in df.columns if c not in drop])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; every source name must exist."""
    require_columns(df, mapping.keys())
    return df.withColumnsRenamed(dict(mapping))


def move_to_front(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The listed columns first, the rest in their current order."""
    require_columns(df, cols)
    front = list(cols)
    return df.select(*[col(c) for c in front], *[col(c) for c in df.columns if c not in front])


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null (or NaN for numbers)."""
    require_columns(df, cols)
    return df.dropna(subset=list(cols))


def nans_to_nulls(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating-point columns, so aggregates skip it."""
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    targets = [c for c in (cols if cols is not None else df.columns) if c in floats]
    if not targets:
        return df
    return df.withColumns({c: nan_to_null(col(c)) for c in targets})
