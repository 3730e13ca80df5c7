"""From CSV files with any columns to the emissions fact.

The other silver jobs expect every further column to hold numbers. Here each
column is typed by its own cells, snapshot by snapshot, and text goes through
to the fact. One aggregate over all cells finds the types; the same stored
cells are then cast and written.

Layout: ``<root>/silver/snapshot_date=<D>/``, and ``<root>/gold`` as described in
:mod:`.publish`, with the dimension and the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import OUTCOME_ERROR, coercion_outcome, whole_number
from ..functions.paths import is_iso_date, snapshot_of_path
from ..operators.columns import col
from ..operators.quality import expect_between, expect_non_empty, expect_true, first_failure, violation_counts
from ..session import cut_lineage, stored, work_dir
from ..sources.csv_files import chunk_records, data_records, file_headers, header_collisions, typed_cells
from ..sources.lake import SNAPSHOT_COLUMN, snapshot_dir
from ..sources.run_log import finished_snapshots, store_runs, stored_runs
from ..sources.tables import read_table
from .landing import TEXT_COLUMNS, cell_types, header_summary
from .publish import FACT, publish_star, published_layouts
from .silver import FIRST_YEAR, as_of_date

REQUIRED = ("country", "year", "iso_code")
# Names that the star schema gives to columns of its own.
RESERVED = (SNAPSHOT_COLUMN, "country_sk", "country_id")


def _usable(name: Column) -> Column:
    return (name != "") & ~name.startswith("__") & ~name.isin(*RESERVED)


def _typed(name: str, kind: str) -> Column:
    text = col(name)
    if name == "year":
        return whole_number(text).alias(name)
    return (text if kind == "string" else F.trim(text).try_cast(kind)).alias(name)


def publish_open_schema(chunks: DataFrame, root: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Publish silver, dimension and fact of every valid snapshot that passes.

    ``chunks`` hold the bytes of CSV files (``path``, ``byte_offset``,
    ``content``). A snapshot's column is bigint if all its cells are whole
    numbers, double if all that aren't missing are decimal numbers, boolean if
    all are true or false, else string; country, iso_code and continent are
    always text. ``first_failure`` is ``unreadable`` (damaged text, a record
    longer than its header, headers that collide), ``column_names`` (a header
    without a name, or with one that the star schema needs), ``missing_columns``
    (country, year, iso_code), ``text_co2``, or a check of the silver gate.
    Failing snapshots publish nothing, and a snapshot's types never depend on
    another's. Published ones are left out when the job runs again. Returns the
    outcome of every snapshot.
    """
    spark, silver_root = chunks.sparkSession, f"{root}/silver"
    snapshot = snapshot_of_path(F.col("path"))
    todo = chunks.where(is_iso_date(snapshot) & ~snapshot.isin(finished_snapshots(spark, silver_root)))
    records = chunk_records(todo)
    headers = file_headers(records)
    names = headers.select(
        "snapshot", F.exists(header_collisions(F.col("names")), lambda x: x).alias("collides"), F.explode("names").alias("name")
    )
    name = F.col("name")
    shapes = names.groupBy("snapshot").agg(
        F.count_distinct("name").alias("raw_columns"),
        F.max("collides").alias("collides"),
        F.max(~_usable(name)).alias("misnamed"),
        (F.count_distinct(F.when(name.isin(*REQUIRED), name)) == len(REQUIRED)).alias("complete"),
    )
    present = header_summary(headers.withColumn("names", F.filter("names", _usable)))[0]
    present += [n for n in (*REQUIRED, "co2") if n not in present]
    cells = stored(typed_cells(data_records(records), present, []), "open-cells")
    types = cell_types(cells.unpivot("__snapshot", [col(n) for n in present], "column_name", "v").withColumnRenamed("__snapshot", "snapshot"))
    own = names.select("snapshot", F.col("name").alias("column_name")).distinct()
    types = types.join(own, ["snapshot", "column_name"]).groupBy("snapshot").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("column_name", "type")))).alias("types")
    )
    year, co2 = whole_number(F.col("year")), F.trim("co2").try_cast("double")
    kept = F.col("country").isNotNull() & year.isNotNull()
    checked = cells.select("__snapshot", "__problem", kept.alias("kept"), year.alias("year"), coercion_outcome(F.col("year")).alias("outcome"), co2.alias("co2"))
    rules = [
        expect_true("fraction_year", F.col("outcome") == OUTCOME_ERROR),
        expect_non_empty("empty", rows=F.col("kept")),
        expect_between("year", FIRST_YEAR, as_of_date(as_of).year).among(F.col("kept")),
        expect_true("negative_co2", F.col("kept") & (F.col("co2") < 0)),
    ]
    read = [expect_true("unreadable_records", F.col("__problem").isNotNull()), expect_non_empty("raw_rows")]
    counts = violation_counts(checked, [*read, *rules], by=["__snapshot"]).withColumnRenamed("__snapshot", "snapshot")
    runs = todo.select(snapshot.alias("snapshot")).distinct()
    for more in (shapes, counts, types):
        runs = runs.join(more, "snapshot", "left")
    failure = (
        F.when(F.col("collides") | (F.col("unreadable_records") > 0), "unreadable")
        .when(F.col("misnamed"), "column_names")
        .when(~F.col("complete"), "missing_columns")
        .when(F.col("types")["co2"].isin("string", "boolean"), "text_co2")
        .otherwise(first_failure(rules))
    )
    runs = runs.fillna(0).fillna(False).withColumn("first_failure", failure)
    runs = cut_lineage(
        runs.withColumn("silver_rows", F.when(F.col("first_failure").isNull(), F.col("empty")).otherwise(0))
        .withColumnRenamed("snapshot", SNAPSHOT_COLUMN)
    )
    # Snapshots with the same columns and types are published together.
    layouts: dict[tuple, list[str]] = {}
    for r in runs.where("first_failure is null").select(SNAPSHOT_COLUMN, "types").collect():
        layouts.setdefault(tuple(sorted(r["types"].items())), []).append(r[SNAPSHOT_COLUMN])
    for layout, dates in layouts.items():
        kinds = dict(layout) | dict.fromkeys((c for c in TEXT_COLUMNS if c in dict(layout)), "string")
        rows = cells.where(kept & F.col("__snapshot").isin(dates))
        rows = rows.select(*[_typed(n, kinds[n]) for n in present if n in kinds], F.col("__snapshot").cast("date").alias(SNAPSHOT_COLUMN))
        writer = rows.hint("rebalance", SNAPSHOT_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(SNAPSHOT_COLUMN).parquet(silver_root)
        paths = [snapshot_dir(silver_root, d) for d in sorted(dates)]
        publish_star(spark.read.schema(rows.schema).option("basePath", silver_root).parquet(*paths), f"{root}/gold")
    store_runs(runs, silver_root)
    return stored_runs(spark, silver_root)


def column_profile(fact: DataFrame) -> DataFrame:
    """Type, filled cells and distinct values of each column of a fact, per
    snapshot. Equal values are counted before they are shuffled."""
    kinds = {f.name: f.dataType.simpleString() for f in fact.schema.fields if f.name != SNAPSHOT_COLUMN}
    # Adding zero makes -0.0 the same text as 0.0.
    texts = fact.select(SNAPSHOT_COLUMN, *[(col(c) + 0.0 if k == "double" else col(c)).cast("string").alias(c) for c, k in kinds.items()])
    values = texts.unpivot(SNAPSHOT_COLUMN, [col(c) for c in kinds], "column_name", "value")
    counts = values.groupBy(SNAPSHOT_COLUMN, "column_name", "value").agg(F.count("value").alias("n"))
    found = counts.groupBy(SNAPSHOT_COLUMN, "column_name").agg(F.sum("n").alias("filled"), F.count("value").alias("distinct_values"))
    kind = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])[F.col("column_name")]
    return found.select(SNAPSHOT_COLUMN, "column_name", kind.alias("column_type"), "filled", "distinct_values")


def open_schema_to_gold(spark: SparkSession, data_dir: str, root: str | None = None, as_of: str | None = "2026-12-31") -> DataFrame:
    """Publish all snapshots of whole CSV files with their further columns, and
    describe every column of the published facts."""
    root = root or work_dir(spark, "open-schema")
    publish_open_schema(read_table(spark, data_dir, "landed_file_chunks"), root, as_of)
    profile = spark.createDataFrame([], f"{SNAPSHOT_COLUMN} date, column_name string, column_type string, filled long, distinct_values long")
    for fact in published_layouts(spark, f"{root}/gold", FACT):
        profile = profile.unionByName(column_profile(fact))
    return profile
