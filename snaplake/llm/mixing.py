"""Mixing sources to target weights, with a cap on repetition.

Shares follow the weights until a source would repeat more than the allowed
number of times. Such sources are clamped, their excess is dealt to the others
by weight, and so on until no source is above its cap. Each source then gives
whole repetitions of all its documents and a seeded selection for the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import surrogate_keys
from ..sources.tables import read_table
from .common import ROW, numbered, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
HASH_RANGE = 1 << 40


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Targets sum to ``total`` (or to all caps, if these are less) and are in
    proportion to the weights, but for sources at ``max_epochs`` their size.
    Each pass is one aggregate over the sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        clamped, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        raised = (total - clamped) / weight if weight > 0 else math.inf
        if weight <= 0 or raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if weight > 0 else cap)


def draw(rows: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Choose how often each document is taken, as ``repeats``.

    A source's whole epochs take every document. For the rest, its documents
    stand in the order of a seeded hash and are taken from the front until
    the target is met, to the nearest document. The order is cut by summed
    hash ranges first and by documents only within the range that holds the
    cut, so no task sees a whole source. Documents without words follow the
    whole epochs alone.
    """
    ranges = math.isqrt(rows.count()) + 1
    by_source = F.col("source").eqNullSafe(F.col("of"))
    placed = rows.withColumn("place", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(HASH_RANGE))).withColumn(
        "range", F.expr(f"place div {HASH_RANGE // ranges + 1}")
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    goal = targets.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).alias("epochs"),
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    cuts = (
        sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(goal, by_source)
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select("of", F.col("range").alias("cut"), "before")
    )
    goal = goal.join(cuts.withColumnRenamed("of", "cut_of"), F.col("of").eqNullSafe(F.col("cut_of")), "left")
    marked = placed.join(goal.drop("cut_of"), by_source)
    whole = marked.where(~F.col("range").eqNullSafe(F.col("cut"))).withColumn(
        "chosen", F.coalesce(F.col("range") < F.col("cut"), F.lit(False))
    )
    earlier = Window.partitionBy("source").orderBy(F.desc("size"), "place", ROW).rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    cut = marked.where(F.col("range") == F.col("cut")).withColumn("chosen", middle <= F.col("rest"))
    return whole.unionByName(cut).select(
        ROW, "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") + F.col("chosen").cast("long")).alias("repeats"),
    )


def mix(rows: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Mix numbered rows (``__row``, ``doc_id``, ``source``, ``size``).

    Sources in code-point order, null last, weigh 5, 2, 1 in turn, and share
    ``share`` times all words. The result does not change between runs. An
    empty table gives an empty mix.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = surrogate_keys(sources, ["source"], "rank")
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    ranked = stored(
        ranked.withColumn("weight", F.get(weights, ((F.col("rank") - 1) % len(WEIGHTS)).cast("int"))), "mix-sources"
    )
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    return draw(rows, water_fill(ranked, share * total, max_epochs), seed)


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of each document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    rows = numbered(sized(read_table(spark, data_dir, "documents")), "mix-rows")
    return mix(rows).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
