"""Publishing gold: the five tables of a snapshot, backfills, the end-to-end
flow, and the manifest that tells readers which build of a snapshot counts.

Every build writes its tables to folders of its own,
``<gold>/<table>/build=<id>/snapshot_date=<D>/``, the fact with a directory
per year below that. ``<gold>/_manifest/snapshot_date=<D>/`` is written when all
of them are complete, and names the build. So readers never see a half-written
snapshot, a build that stops changes nothing, and whoever has opened an earlier
build can read on. Earlier builds stay on disk until someone removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions.paths import SNAPSHOT_PREFIX
from ..operators.columns import col, require_columns
from ..operators.quality import QualityError
from ..session import work_dir
from ..sources.lake import path_exists, snapshot_dir, write_partitioned
from ..sources.tables import read_table
from . import gold
from .gold import SNAPSHOT
from .landing import land_files, read_landed_dir, resolve_snapshot, silver_from_csv

DIM = "dim_country"
FACT = "fact_emissions"
GLOBAL = "agg_global_emissions_by_year"
TOP = "agg_top_emitters_by_year"
PER_CAPITA = "agg_emissions_per_capita"
GOLD_TABLES = (DIM, FACT, GLOBAL, TOP, PER_CAPITA)
BUILD = "build"
MANIFEST = "_manifest"
MANIFEST_SCHEMA = f"table_name string, row_count long, {BUILD} string, layout string, {SNAPSHOT} string"
REQUIRED = ("country", "year", "iso_code", "co2", "population")


class NotPublishedError(LookupError):
    """A gold snapshot was read before all of its tables were published."""


# ------------------------------------------------------------ reading


def _manifest(spark: SparkSession, gold_root: str) -> DataFrame:
    path = f"{gold_root}/{MANIFEST}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def published_snapshots(spark: SparkSession, gold_root: str) -> DataFrame:
    """Snapshot date, table name and row count of all published tables."""
    return _manifest(spark, gold_root).select(col(SNAPSHOT).cast("date").alias(SNAPSHOT), "table_name", "row_count")


def published_layouts(spark: SparkSession, gold_root: str, table: str, date: str | None = None) -> list[DataFrame]:
    """The published rows of a gold table, one frame for each set of columns
    and types that its snapshots have."""
    entries = _manifest(spark, gold_root).where(F.col("table_name") == table)
    if date is not None:
        entries = entries.where(col(SNAPSHOT) == date)
    layouts: dict[str, list[tuple[str, str]]] = {}
    for r in entries.collect():  # one short row per snapshot
        layouts.setdefault(r["layout"], []).append((r[BUILD], r[SNAPSHOT]))
    base, found = f"{gold_root}/{table}", []
    for layout, members in sorted(layouts.items()):
        schema = StructType.fromJson(json.loads(layout))
        paths = sorted({f"{base}/{BUILD}={build}" for build, _ in members})
        rows = spark.read.schema(StructType([*schema.fields]).add(BUILD, StringType())).option("basePath", base).parquet(*paths)
        current = spark.createDataFrame([(b, dt.date.fromisoformat(d)) for b, d in members], f"{BUILD} string, {SNAPSHOT} date")
        found.append(rows.join(F.broadcast(current), [BUILD, SNAPSHOT], "left_semi").select(*map(col, schema.names)))
    return found


def read_published(spark: SparkSession, gold_root: str, table: str) -> DataFrame:
    """One gold table of all published snapshots. Columns that a snapshot lacks
    are null."""
    layouts = published_layouts(spark, gold_root, table)
    if not layouts:
        raise NotPublishedError(f"no gold snapshot is published under {gold_root}")
    rows = layouts[0]
    for more in layouts[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows


def read_gold(spark: SparkSession, gold_root: str, table: str, date: str) -> DataFrame:
    """One gold table of one published snapshot, without its date."""
    layouts = published_layouts(spark, gold_root, table, date)
    if not layouts:
        raise NotPublishedError(f"gold snapshot {date} is not published")
    return layouts[0].where(col(SNAPSHOT) == F.lit(date).cast("date")).drop(SNAPSHOT)


# ------------------------------------------------------------ building


def _written(frame: DataFrame, gold_root: str, table: str, build: str) -> DataFrame:
    """Write a table into its build's own folder and return the rows as written."""
    parts = [SNAPSHOT, "year"] if table == FACT else [SNAPSHOT]
    return write_partitioned(frame, f"{gold_root}/{table}/{BUILD}={build}", parts)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each table by snapshot; none for a snapshot without rows."""
    counts = None
    for name, rows in tables.items():
        own = rows.groupBy(SNAPSHOT).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    return counts


def _publish(tables: Mapping[str, DataFrame], dates: list[dt.date], gold_root: str, build: str) -> None:
    """Let readers see a finished build: from here on it counts for ``dates``."""
    spark = next(iter(tables.values())).sparkSession
    counts = {(r["table_name"], r[SNAPSHOT]): r["row_count"] for r in row_counts(tables).collect()}
    entries = [(t, counts.get((t, d), 0), build, rows.schema.json(), d.isoformat()) for d in dates for t, rows in tables.items()]
    writer = spark.createDataFrame(entries, MANIFEST_SCHEMA).repartition(1).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT).parquet(f"{gold_root}/{MANIFEST}")


def _dates(rows: DataFrame) -> list[dt.date]:
    return sorted(r[SNAPSHOT] for r in rows.select(SNAPSHOT).distinct().collect())


def aggregates(fact: DataFrame, top_n: int = gold.TOP_N) -> dict[str, DataFrame]:
    """The three aggregate tables of a fact that holds many snapshots."""
    return {
        GLOBAL: gold.global_by_year(fact),
        TOP: gold.top_emitters(fact, top_n),
        PER_CAPITA: gold.per_capita(fact),
    }


def publish_star(silver_rows: DataFrame, gold_root: str) -> list[str]:
    """Build and publish only the dimension and the fact, for silver rows whose
    measures may be of any type; returns the snapshots' dates."""
    build, dates = uuid.uuid4().hex, _dates(silver_rows)
    if dates:
        dim, fact = gold.star(silver_rows)
        _publish({t: _written(rows, gold_root, t, build) for t, rows in ((DIM, dim), (FACT, fact))}, dates, gold_root, build)
    return [d.isoformat() for d in dates]


def publish_snapshots(silver_rows: DataFrame, gold_root: str, top_n: int = gold.TOP_N) -> list[str]:
    """(Re)build and publish gold for every snapshot present in ``silver_rows``
    (which must hold all rows of those snapshots); returns their dates.

    Snapshots are modelled together, with keys of their own, and each table is
    written in one job. The aggregates read the written fact, so its join runs
    once.
    """
    require_columns(silver_rows, (*REQUIRED, SNAPSHOT), "silver")
    build, dates = uuid.uuid4().hex, _dates(silver_rows)
    if dates:
        dim, fact = gold.star(silver_rows)
        tables = {DIM: _written(dim, gold_root, DIM, build), FACT: _written(fact, gold_root, FACT, build)}
        for name, rows in aggregates(tables[FACT], top_n).items():
            tables[name] = _written(rows, gold_root, name, build)
        _publish(tables, dates, gold_root, build)
    return [d.isoformat() for d in dates]


def build_gold(silver: DataFrame, gold_root: str, date: str, top_n: int = gold.TOP_N) -> DataFrame:
    """Publish the five gold tables of one silver snapshot under ``date``.

    Required columns are checked before the first write. Returns the table
    names and row counts.
    """
    try:
        require_columns(silver, REQUIRED, f"silver snapshot {date}")
    except ValueError as err:
        raise QualityError("columns", 0, str(err)) from err
    if not publish_snapshots(silver.withColumn(SNAPSHOT, F.lit(date).cast("date")), gold_root, top_n):
        raise QualityError("empty", 0, f"silver snapshot {date} has no rows")
    published = published_snapshots(silver.sparkSession, gold_root)
    return published.where(col(SNAPSHOT) == F.lit(date).cast("date")).select("table_name", "row_count")


def backfill_gold(silver_all: DataFrame, gold_root: str, top_n: int = gold.TOP_N) -> DataFrame:
    """Build gold for every snapshot of an all-snapshot silver table.

    Snapshots already published are skipped, so a restart completes only the
    missing ones.
    """
    spark = silver_all.sparkSession
    done = _dates(published_snapshots(spark, gold_root))
    publish_snapshots(silver_all.where(~col(SNAPSHOT).isin(done)) if done else silver_all, gold_root, top_n)
    return published_snapshots(spark, gold_root)


def compare_with_silver(silver_all: DataFrame, gold_root: str, top_n: int = gold.TOP_N) -> DataFrame:
    """Per silver snapshot: how many gold tables are published, whether all five
    are, and whether what lies on disk has as many rows as the silver rows give.

    Expected counts come from the silver rows alone, so rows lost while writing
    or afterwards are found.
    """
    spark = silver_all.sparkSession
    dim, fact = gold.star(silver_all)
    expected = row_counts({DIM: dim, FACT: fact, **aggregates(fact, top_n)}).withColumnRenamed("row_count", "expected")
    listed = published_snapshots(spark, gold_root).select(SNAPSHOT, "table_name", F.lit(True).alias("listed"))
    on_disk = row_counts({t: read_published(spark, gold_root, t) for t in GOLD_TABLES})
    every = silver_all.select(SNAPSHOT).distinct().select(SNAPSHOT, F.explode(F.array(*map(F.lit, GOLD_TABLES))).alias("table_name"))
    keys = [SNAPSHOT, "table_name"]
    joined = every.join(listed, keys, "left").join(expected, keys, "left").join(on_disk, keys, "left").fillna(0)
    return joined.groupBy(SNAPSHOT).agg(
        F.count("listed").alias("tables"),
        F.min(F.col("expected") == F.col("row_count")).alias("counts_match"),
        (F.count("listed") == len(GOLD_TABLES)).alias("published"),
    )


# ------------------------------------------------- queries over a data folder


def _latest_silver_date(silver_all: DataFrame) -> str:
    return silver_all.agg(F.max("snapshot_date").alias("d")).first()["d"].isoformat()


def gold_build_snapshot(
    spark: SparkSession, data_dir: str, gold_root: str | None = None, snapshot: str | None = None
) -> DataFrame:
    """Publish the five gold tables of one silver snapshot (the newest by default)."""
    silver_all = read_table(spark, data_dir, "emission_snapshots")
    date = snapshot or _latest_silver_date(silver_all)
    one = silver_all.where(col("snapshot_date") == F.lit(date).cast("date")).drop("snapshot_date")
    if one.limit(1).count() == 0:
        raise ValueError(f"snapshot {date} is not in the silver table")
    return build_gold(one, gold_root or work_dir(spark, "gold"), date)


def gold_backfill_all_snapshots(spark: SparkSession, data_dir: str, gold_root: str | None = None) -> DataFrame:
    """Publish gold for every silver snapshot; one row per snapshot and table."""
    silver_all = read_table(spark, data_dir, "emission_snapshots")
    return backfill_gold(silver_all, gold_root or work_dir(spark, "gold"))


def bronze_to_gold_latest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, as_of: str | None = None
) -> DataFrame:
    """Land, build silver and build gold for the newest valid landed snapshot.

    A failing stage raises before it writes, so later stages never run on
    partial input. Returns a row per written table with its row count (files
    for bronze).
    """
    root = lake_root or work_dir(spark, "lake")
    files = read_table(spark, data_dir, "landed_files")
    date = resolve_snapshot(files)
    manifest = land_files(files, f"{SNAPSHOT_PREFIX}{date}", f"{root}/bronze", date)
    landed_count = manifest.count()
    landed = read_landed_dir(spark, snapshot_dir(f"{root}/bronze", date))
    silver, _ = silver_from_csv(landed, f"{root}/silver", date, as_of)
    silver_rows = silver.count()
    gold_counts = build_gold(silver, f"{root}/gold", date).collect()
    rows = [("bronze", "emissions", landed_count), ("silver", "emissions", silver_rows)]
    rows += [("gold", r["table_name"], r["row_count"]) for r in gold_counts]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count long")


def gold_publish_consistency(spark: SparkSession, data_dir: str, gold_root: str | None = None) -> DataFrame:
    """Publish every snapshot's gold and check what readers see of it against
    the silver rows."""
    root = gold_root or work_dir(spark, "gold")
    silver_all = read_table(spark, data_dir, "emission_snapshots")
    backfill_gold(silver_all, root)
    return compare_with_silver(silver_all, root)
