"""Aggregates and rankings with the gold tables' null semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import col


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0 (not null) when every value is null."""
    c = col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0))


def exact_sum_or_zero(column: str) -> Column:
    """Like :func:`sum_or_zero`, but the same in whatever order rows are added,
    so equal rows always give equal sums, and ties stay ties.

    Values are added as decimals with 12 places, for up to 26 digits before
    the point.
    """
    return F.coalesce(F.sum(col(column).cast("decimal(38,12)")).cast("double"), F.lit(0.0))


def mean_of(c: str | Column) -> Column:
    """Unweighted mean of the non-null values; null when there are none."""
    return F.avg(col(c) if isinstance(c, str) else c)


def distinct_count(c: str | Column) -> Column:
    """Exact count of distinct non-null values (0 is possible)."""
    return F.count_distinct(col(c) if isinstance(c, str) else c)


def group_aggregate(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Named aggregates per group; rows with a null key are dropped first,
    so a null group can never win a ranking."""
    kept = df.dropna(subset=list(keys)) if keys else df
    return kept.groupBy(*[col(k) for k in keys]).agg(*[a.alias(n) for n, a in aggs.items()])


def dense_rank_within(df: DataFrame, by: Sequence[str], measure: str, name: str = "rank") -> DataFrame:
    """Dense rank of ``measure`` descending within each ``by`` group (ties share,
    no gaps); a null measure gets a null rank."""
    w = Window.partitionBy(*[col(b) for b in by]).orderBy(col(measure).desc_nulls_last())
    return df.withColumn(name, F.when(col(measure).isNotNull(), F.dense_rank().over(w)).cast("long"))


def top_n_with_ties(df: DataFrame, by: Sequence[str], measure: str, n: int = 10, name: str = "rank") -> DataFrame:
    """Rows whose dense rank is at most ``n``: the ``n`` highest distinct values
    per group, with all their ties. Spark plans the filter as a window group
    limit on both sides of the shuffle, so only candidates are exchanged."""
    w = Window.partitionBy(*[col(b) for b in by]).orderBy(col(measure).desc_nulls_last())
    ranked = df.withColumn(name, F.dense_rank().over(w))
    return ranked.where((F.col(name) <= n) & col(measure).isNotNull()).withColumn(name, F.col(name).cast("long"))
