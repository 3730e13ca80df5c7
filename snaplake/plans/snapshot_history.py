"""What stays and what changes from snapshot to snapshot.

Every snapshot is a full copy, so most of it repeats the one before. These jobs
keep one country dimension for all snapshots, with keys that stay; store rows
once, with the snapshots that hold them; and compare published gold tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import col
from ..operators.history import compare_rows, consecutive_steps, valid_on, validity_ranges
from ..operators.keys import lookup_key, row_digest, surrogate_keys
from ..session import stored, work_dir
from ..sources.lake import path_exists
from ..sources.tables import read_table
from . import gold
from .publish import DIM, FACT, GLOBAL, GOLD_TABLES, PER_CAPITA, TOP, backfill_gold, read_published

SNAPSHOT = gold.SNAPSHOT
UNIT = ("country_id", "country", "continent")


class HistoryError(ValueError):
    """A snapshot can't be rebuilt from the compacted history."""


# ------------------------------------------------------------ one dimension


def country_history(silver: DataFrame) -> DataFrame:
    """One country dimension over all snapshots of ``silver``.

    A row per distinct (code, country, continent) and unbroken run of snapshots
    that hold it, numbered by first snapshot, then code, name and continent.
    Numbers are permanent: a newer snapshot only adds rows behind the others or
    closes open ones.
    """
    units = silver.where(col("iso_code").isNotNull()).select(SNAPSHOT, col("iso_code").alias("country_id"), "country", "continent")
    ranges = validity_ranges(units.distinct(), silver, SNAPSHOT, UNIT)
    return surrogate_keys(ranges, ["valid_from", *UNIT], "country_sk").select("country_sk", *UNIT, "valid_from", "valid_to")


def history_star(silver: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Publish the dimension of all snapshots and a fact that points to it.

    Facts lie under their snapshot's date and by year. Their keys never change,
    so snapshots whose facts exist are left as they are. Returns both tables
    as written. Every silver row gives one fact row; rows without a code have
    no key.
    """
    spark = silver.sparkSession
    country_history(silver).write.mode("overwrite").parquet(f"{root}/{DIM}")
    dim, path = spark.read.parquet(f"{root}/{DIM}"), f"{root}/{FACT}"
    done = [r[0] for r in spark.read.parquet(path).select(SNAPSHOT).distinct().collect()] if path_exists(spark, path) else []
    todo = silver.where(~col(SNAPSHOT).isin(done)) if done else silver
    # No continent is a value of its own here, as equal as any other.
    place = [F.coalesce("continent", F.lit("")).alias("__continent"), col("continent").isNull().alias("__nowhere")]
    daily = valid_on(dim, todo, SNAPSHOT).select("country_sk", SNAPSHOT, "country_id", F.col("country").alias("__country"), *place)
    daily = stored(daily, "units-by-snapshot")
    same = [(SNAPSHOT, SNAPSHOT), ("iso_code", "country_id"), ("country", "__country"), ("__place", "__continent"), ("__no_place", "__nowhere")]
    rows = todo.withColumns({"__place": F.coalesce("continent", F.lit("")), "__no_place": col("continent").isNull()})
    measures = [c for c in silver.columns if c not in (SNAPSHOT, "year", "country", "iso_code", "continent")]
    fact = lookup_key(rows, daily, same, "country_sk").select(SNAPSHOT, "country_sk", "year", *[col(c) for c in measures])
    writer = fact.hint("rebalance", SNAPSHOT, "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(SNAPSHOT, "year").parquet(path)
    return dim, spark.read.schema(fact.schema).parquet(path).select(fact.columns)


# ------------------------------------------------------------ rows stored once


def compact_snapshots(silver: DataFrame, path: str) -> DataFrame:
    """Store each distinct row once per unbroken run of snapshots that hold it
    equally often, and check that every snapshot can be rebuilt.

    Adds ``copies``, ``valid_from`` and ``valid_to`` to the row's columns.
    Returns the written table; :func:`snapshot_rows` rebuilds a snapshot.
    """
    columns = [c for c in silver.columns if c != SNAPSHOT]
    counted = silver.groupBy(SNAPSHOT, *[col(c) for c in columns]).agg(F.count(F.lit(1)).alias("copies"))
    validity_ranges(counted, silver, SNAPSHOT, [*columns, "copies"]).write.mode("overwrite").parquet(path)
    written = silver.sparkSession.read.parquet(path)
    wrong = different_rows(silver, written)
    if wrong:
        raise HistoryError(f"{wrong} rows of the snapshots differ from the compacted table {path}")
    return written


def snapshot_rows(history: DataFrame, date: str) -> DataFrame:
    """Exactly the rows of snapshot ``date``, from the compacted table."""
    day = F.lit(date).cast("date")
    rows = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("__copy")
    return rows.select("*", copies).drop("copies", "valid_from", "valid_to", "__copy")


def different_rows(silver: DataFrame, history: DataFrame) -> int:
    """How many distinct rows of any snapshot the compacted table holds more or
    less often than the snapshot does. Rows are compared by 128-bit digests."""
    columns = [c for c in silver.columns if c != SNAPSHOT]
    digest = row_digest(columns)
    original = silver.select(SNAPSHOT, *digest, F.lit(1).cast("long").alias("n"))
    rebuilt = valid_on(history, silver, SNAPSHOT).select(SNAPSHOT, *digest, (-F.col("copies")).alias("n"))
    return original.unionAll(rebuilt).groupBy(SNAPSHOT, "__h1", "__h2").agg(F.sum("n").alias("n")).where("n <> 0").count()


# ------------------------------------------------------------ gold compared


def gold_changes(spark: SparkSession, gold_root: str) -> DataFrame:
    """Per gold table, how many keys were added, removed or changed between
    consecutive snapshots below ``gold_root``.

    Rows are matched on natural keys, since each snapshot numbers its countries
    anew. Sums that differ only by the order of addition count as equal.
    """
    tables = {name: read_published(spark, gold_root, name) for name in GOLD_TABLES}
    fact, by = tables[FACT], (SNAPSHOT,)

    def named(rows: DataFrame) -> DataFrame:
        own = [(SNAPSHOT, SNAPSHOT), ("country_sk", "country_sk")]
        return lookup_key(rows, tables[DIM], own, "country_id").drop("country_sk")

    totals = gold.global_by_year(fact, by, rounded=False).select(
        SNAPSHOT, "year", F.col("total_co2").alias("__total"), F.col("avg_co2").alias("__avg")
    )
    shares = gold.per_capita(fact, by, places=None, name="__share")
    compared = {
        DIM: (tables[DIM].drop("country_sk"), ["country_id"], {}),
        FACT: (named(fact), ["country_id", "year"], {}),
        GLOBAL: (tables[GLOBAL].join(totals, [SNAPSHOT, "year"]), ["year"], {"total_co2": "__total", "avg_co2": "__avg"}),
        TOP: (named(tables[TOP]), ["country_id", "year"], {}),
        PER_CAPITA: (
            named(tables[PER_CAPITA].join(shares, [SNAPSHOT, "year", "country_sk"])), ["country_id", "year"], {"co2_per_capita": "__share"},
        ),
    }
    steps = stored(consecutive_steps(tables[DIM].select(SNAPSHOT).unionAll(fact.select(SNAPSHOT)), SNAPSHOT), "steps")
    found = None
    for name, (rows, keys, exact) in compared.items():
        changes = compare_rows(rows, steps, SNAPSHOT, keys, exact).select(SNAPSHOT, F.lit(name).alias("table_name"), "change")
        found = changes if found is None else found.unionAll(changes)
    kinds = ("added", "removed", "changed")
    counts = found.groupBy(SNAPSHOT, "table_name").agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
    every = steps.select(
        F.col("__new").alias(SNAPSHOT), F.col("__old").alias("previous_date"), F.explode(F.array(*map(F.lit, GOLD_TABLES))).alias("table_name")
    )
    return every.join(counts, [SNAPSHOT, "table_name"], "left").fillna(0).select(SNAPSHOT, "previous_date", "table_name", *kinds)


# ------------------------------------------------- queries over a data folder


def country_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One country dimension over all snapshots, with permanent keys."""
    return country_history(read_table(spark, data_dir, "changing_unit_snapshots"))


def history_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The emissions fact of all snapshots with permanent country keys."""
    return history_star(read_table(spark, data_dir, "changing_unit_snapshots"), root or work_dir(spark, "history"))[1]


def compact_snapshot_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All silver snapshots with repeated rows stored once."""
    return compact_snapshots(read_table(spark, data_dir, "emission_snapshots"), path or work_dir(spark, "compact"))


def gold_snapshot_diff(spark: SparkSession, data_dir: str, gold_root: str | None = None) -> DataFrame:
    """Rows added, removed or changed per gold table between snapshots."""
    root = gold_root or work_dir(spark, "gold")
    backfill_gold(read_table(spark, data_dir, "changing_unit_snapshots"), root)
    return gold_changes(spark, root)
