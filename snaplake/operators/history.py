"""Comparing each snapshot with the one before it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .columns import col
from .keys import row_digest


def consecutive_steps(dates: DataFrame, date: str) -> DataFrame:
    """Pairs ``(__old, __new)`` of consecutive distinct values of ``date``.

    The window runs in one task, which is fine: it holds one row per
    snapshot date.
    """
    distinct = dates.select(col(date)).where(col(date).isNotNull()).distinct()
    steps = distinct.select(
        col(date).alias("__old"), F.lead(col(date)).over(Window.orderBy(col(date))).alias("__new")
    )
    return steps.where(F.col("__new").isNotNull())


def pair_with_previous(
    values: DataFrame,
    steps: DataFrame,
    date: str,
    keys: Sequence[str],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Line up every key of each snapshot with the same key in the snapshot
    before it.

    ``values`` must hold at most one row per (``date``, keys). Returns, per
    pair of consecutive dates in ``steps`` and key present on either side:
    ``date`` (the newer date), ``previous_date``, the keys, ``old_<m>`` and
    ``new_<m>`` for every measure, and ``in_old`` / ``in_new`` flags.

    Each value row is tagged through a broadcast table of two rows per step
    (it is the new side of the pair with the previous date and the old side
    of the pair with the next date), and one grouping pairs the sides. So
    ``values`` is computed once and no side of a join is shuffled; a group
    holds at most two rows, so no key can be hot.
    """
    sides = F.array(
        F.struct(F.col("__new").alias("__date"), F.lit(True).alias("__is_new")),
        F.struct(F.col("__old").alias("__date"), F.lit(False).alias("__is_new")),
    )
    roles = steps.select("__new", "__old", F.inline(sides))
    tagged = values.join(F.broadcast(roles), values[date] == roles["__date"])
    is_new = F.col("__is_new")
    aggs = []
    for m in measures:
        aggs.append(F.max(F.when(~is_new, col(m))).alias(f"old_{m}"))
        aggs.append(F.max(F.when(is_new, col(m))).alias(f"new_{m}"))
    aggs.append(F.coalesce(F.max(F.when(~is_new, F.lit(True))), F.lit(False)).alias("in_old"))
    aggs.append(F.coalesce(F.max(F.when(is_new, F.lit(True))), F.lit(False)).alias("in_new"))
    return tagged.groupBy(
        F.col("__new").alias(date), F.col("__old").alias("previous_date"), *[col(k) for k in keys]
    ).agg(*aggs)


def validity_ranges(values: DataFrame, dates: DataFrame, date: str, keys: Sequence[str]) -> DataFrame:
    """Unbroken runs of snapshots that hold each value.

    ``values`` must hold at most one row per (``date``, keys), and ``dates``
    has every snapshot's date. Returns the keys with ``valid_from``, the run's
    first snapshot, and ``valid_to``, the first one after it (null if the run
    reaches the newest). Null keys equal each other. A window group holds one
    row per snapshot at most.
    """
    order = Window.orderBy("__date")
    places = dates.select(col(date).alias("__date")).where(F.col("__date").isNotNull()).distinct()
    # One row per snapshot date.
    places = places.select("__date", F.row_number().over(order).alias("__at"), F.lead("__date").over(order).alias("__next"))
    placed = values.join(F.broadcast(places), col(date) == F.col("__date"))
    names = [col(k) for k in keys]
    # Within a run, place and row number grow together.
    run = F.col("__at") - F.row_number().over(Window.partitionBy(*names).orderBy("__at"))
    return (
        placed.withColumn("__run", run)
        .groupBy(*names, "__run")
        .agg(F.min("__date").alias("valid_from"), F.max_by("__next", "__at").alias("valid_to"))
        .drop("__run")
    )


def valid_on(ranges: DataFrame, dates: DataFrame, date: str) -> DataFrame:
    """The rows of ``ranges`` once for each snapshot in ``dates`` on which they
    are valid, with its date in column ``date``."""
    days = dates.select(col(date)).where(col(date).isNotNull()).distinct()
    current = (F.col("valid_from") <= col(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > col(date)))
    # One row per snapshot date.
    return ranges.join(F.broadcast(days), current)


TOLERANCE = 1e-12


def _close(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def compare_rows(
    rows: DataFrame, steps: DataFrame, date: str, keys: Sequence[str], before_rounding: Mapping[str, str] | None = None
) -> DataFrame:
    """Compare each snapshot's rows with those of the snapshot before it.

    Returns (``date``, ``previous_date``, keys, ``change``) for every key whose
    rows were ``added``, ``removed`` or ``changed``. A key may have many rows:
    their order doesn't matter, repeats do, and null equals null. Floats that
    differ relatively by at most 1e-12 are equal, and so are floats whose
    values before rounding do; ``before_rounding`` names the columns that hold
    these. Equal rows cancel out in partial counts, so only rows that differ
    are ever lined up.
    """
    exact = dict(before_rounding or {})
    values = [f.name for f in rows.schema.fields if f.name not in (date, *keys, *exact.values())]
    floats = [f.name for f in rows.schema.fields if f.name in values and f.dataType.typeName() in ("double", "float")]
    others = [c for c in values if c not in floats]
    sides = F.array(F.struct(F.col("__new").alias("__date"), F.lit(1).alias("__side")), F.struct(F.col("__old").alias("__date"), F.lit(-1).alias("__side")))
    roles = steps.select("__new", "__old", F.inline(sides))
    tagged = rows.join(F.broadcast(roles), col(date) == F.col("__date"))
    key = ["__new", "__old", *keys]
    counted = tagged.groupBy(*[col(k) for k in key], *row_digest(values)).agg(
        F.sum("__side").alias("__more"),
        F.count_if(F.col("__side") == 1).alias("__in_new"),
        F.count_if(F.col("__side") == -1).alias("__in_old"),
        F.first(F.struct(*[col(c) for c in (*others, *floats, *exact.values())])).alias("__row"),
    )
    counted = stored(counted, "compared-rows")
    present = counted.groupBy(*[col(k) for k in key]).agg(F.sum("__in_new").alias("__in_new"), F.sum("__in_old").alias("__in_old"))
    # What is left of each side is lined up by its values.
    left = counted.where("__more <> 0").withColumn("__side", F.signum("__more"))
    left = left.select(*[col(k) for k in key], "__side", "__row", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("__more"))))
    line = Window.partitionBy(*[col(k) for k in key], "__side").orderBy("__row")
    left = left.withColumn("__at", F.row_number().over(line))
    pairs = left.groupBy(*[col(k) for k in key], "__at").agg(
        F.max(F.when(F.col("__side") > 0, F.col("__row"))).alias("a"), F.max(F.when(F.col("__side") < 0, F.col("__row"))).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    same = a.isNotNull() & b.isNotNull()
    for c in others:
        same &= a[c].eqNullSafe(b[c])
    for c in floats:
        same &= _close(a[c], b[c]) | (_close(a[exact[c]], b[exact[c]]) if c in exact else F.lit(False))
    unlike = pairs.groupBy(*[col(k) for k in key]).agg(F.max(~same).alias("__unlike"))
    judged = present.join(unlike, [present[k].eqNullSafe(unlike[k]) for k in key], "left").select(*[present[k] for k in key], "__in_new", "__in_old", "__unlike")
    change = F.when(F.col("__in_old") == 0, "added").when(F.col("__in_new") == 0, "removed").when(F.col("__unlike"), "changed")
    judged = judged.select(F.col("__new").alias(date), F.col("__old").alias("previous_date"), *[col(k) for k in keys], change.alias("change"))
    return judged.where("change IS NOT NULL")
