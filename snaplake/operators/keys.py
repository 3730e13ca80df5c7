"""Star-schema building blocks: gap-free surrogate keys and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .columns import col

# Dimensions at or below this many rows are broadcast into the fact; the
# count is taken on the materialized dimension before the join is planned.
BROADCAST_MAX_ROWS = 2_000_000

# Keyless fact rows are spread over this many join partitions instead of
# all hashing to the partition of the null key.
NULL_KEY_SALTS = 1024

_ID_BITS = 33


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [c if isinstance(c, Column) else col(c).asc_nulls_last() for c in order_by]


def surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    within: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Number rows 1..n without gaps in ``order_by`` order (per ``within`` group).

    ``order_by`` should be total, or ties are numbered in no defined order.
    Plain strings sort ascending with nulls last, by code point.

    With ``small_groups`` (each group is known to be small, such as one
    snapshot's distinct countries) a ``row_number`` window does the work.
    Otherwise the rows are range-partitioned on the sort keys and numbered
    inside each partition; per-partition counts (one row per partition, so a
    proven small table) give each partition its offset. No step holds more
    than one partition, so the dimension may be far larger than one task.
    """
    order = _order_cols(order_by)
    if small_groups or not order:
        w = Window.partitionBy(*[col(c) for c in within]).orderBy(*order) if within else Window.orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("long"))

    within_order = [col(c).asc_nulls_last() for c in within]
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n_parts, *within_order, *order)
        .sortWithinPartitions(*within_order, *order)
        .withColumn("__sk_id", F.monotonically_increasing_id())
    )
    # The ids depend on the sampled range bounds: materialize once so every
    # later use sees the same numbering, even after an executor is lost.
    ranged = cut_lineage(ranged)
    part = F.shiftright(F.col("__sk_id"), _ID_BITS)
    local = F.col("__sk_id").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    ranged = ranged.withColumn("__sk_part", part).withColumn("__sk_local", local)
    sizes = ranged.groupBy("__sk_part").agg(F.count(F.lit(1)).alias("__sk_n"))
    offsets = sizes.select(
        "__sk_part",
        (F.sum("__sk_n").over(Window.orderBy("__sk_part")) - F.col("__sk_n")).alias("__sk_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "__sk_part").withColumn(
        "__sk_pos", F.col("__sk_offset") + F.col("__sk_local") + 1
    )
    if within:
        starts = numbered.groupBy(*[col(c) for c in within]).agg(F.min("__sk_pos").alias("__sk_start"))
        numbered = numbered.join(starts, [numbered[c].eqNullSafe(starts[c]) for c in within]).drop(
            *[starts[c] for c in within]
        )
        key = F.col("__sk_pos") - F.col("__sk_start") + 1
    else:
        key = F.col("__sk_pos")
    out = numbered.withColumn(name, key.cast("long"))
    return out.drop("__sk_id", "__sk_part", "__sk_local", "__sk_offset", "__sk_pos", "__sk_start")


def row_digest(columns: Sequence[str], names: tuple[str, str] = ("__h1", "__h2")) -> list[Column]:
    """Two independent 64-bit hashes of the values of ``columns``, to group
    or shuffle rows by their content without moving the content itself.

    Each value is hashed together with its null flag, so null in different
    positions gives different digests (the hash alone skips nulls). Equal
    rows by Spark's grouping rules get equal digests (0.0 and -0.0 hash
    alike, as do all NaNs). Two different rows share a digest with
    probability about 2^-128 per pair, so among 10^12 rows a false match
    has probability below 10^-14.
    """
    parts: list[Column] = []
    for c in columns:
        parts += [col(c), col(c).isNull()]
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in enumerate(names)]


class DuplicateKeyError(ValueError):
    """A lookup key maps to more than one dimension row."""


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    key: str,
    validate: bool = False,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``dim[key]`` onto every fact row by the ``(fact_col, dim_col)`` pairs.

    Unmatched rows (and rows with a null lookup column) keep a null key; a
    natural key with several dimension rows fans out, unless ``validate``
    raises on it. The dimension should be materialized: its row count decides
    between a broadcast join (no shuffle of the fact) and a shuffle join in
    which keyless rows are salted across partitions instead of landing in the
    one partition of the null key. Hot non-null keys are left to adaptive
    skew-join splitting. ``carry`` names further dimension columns to bring
    along with the key.
    """
    right = dim.select(
        *[col(d).alias(f"__lk{i}") for i, (_, d) in enumerate(on)],
        col(key).alias("__lk_key"),
        *[col(c) for c in carry],
    )
    if validate:
        dup = right.groupBy(*[f"__lk{i}" for i in range(len(on))]).count().where("count > 1").limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"lookup key {list(dup[0])[:-1]} has {dup[0]['count']} dimension rows")
    n = right.count()
    cond = [col(f) == F.col(f"__lk{i}") for i, (f, _) in enumerate(on)]
    if n <= broadcast_max_rows:
        joined = fact.join(F.broadcast(right), cond, "left")
    else:
        any_null = F.lit(False)
        for f, _ in on:
            any_null = any_null | col(f).isNull()
        salted = fact.withColumn(
            "__lk_salt",
            F.when(any_null, F.pmod(F.xxhash64(*[col(c) for c in fact.columns]), F.lit(NULL_KEY_SALTS))).otherwise(
                F.lit(0)
            ),
        )
        # Always 0, but derived from the data so the optimizer cannot fold it
        # into a filter: the salt must stay an equi-join key to spread the
        # keyless rows over the exchange.
        right = right.withColumn("__lk_salt", F.pmod(F.xxhash64(F.col("__lk_key")), F.lit(1)))
        joined = salted.join(right, cond + [salted["__lk_salt"] == right["__lk_salt"]], "left").drop("__lk_salt")
    return joined.drop(*[f"__lk{i}" for i in range(len(on))]).withColumnRenamed("__lk_key", key)
