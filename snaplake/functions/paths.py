"""Snapshot directory values in paths and ISO date checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "snapshot_date="
_SEGMENT = r"(^|/)snapshot_date=([^/]*)"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def snapshot_of_path(path: Column) -> Column:
    """Text after ``snapshot_date=`` in the first path segment starting with it.

    Null when no segment starts with that prefix; the text is kept exactly,
    whether or not it is a date.
    """
    return F.when(path.rlike(_SEGMENT), F.regexp_extract(path, _SEGMENT, 2))


def iso_date(text: Column) -> Column:
    """The date a ``YYYY-MM-DD`` text names, else null (``2026-7-6``, ``latest``,
    ``2026-02-30`` are all null)."""
    return F.when(text.rlike(_ISO_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def is_iso_date(text: Column) -> Column:
    """True when the text is a valid calendar date written ``YYYY-MM-DD``."""
    return F.coalesce(iso_date(text).isNotNull(), F.lit(False))


def file_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.element_at(F.split(path, "/"), -1)
