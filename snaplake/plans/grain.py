"""Grain and history checks on silver: duplicates, code conflicts, revisions,
and a cross-snapshot unit dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import col
from ..operators.history import consecutive_steps, pair_with_previous
from ..operators.keys import row_digest, surrogate_keys
from ..sources.tables import read_table

SNAPSHOT = "snapshot_date"
# Sums of the same values in another order differ by less than this, relatively.
SUM_TOLERANCE = 1e-12


def duplicate_keys(silver: DataFrame, key: tuple[str, ...] = (SNAPSHOT, "country", "year")) -> DataFrame:
    """Grain keys that occur more than once, with how many distinct full rows
    and distinct non-null co2 values they hold.

    Full rows are grouped first (null equals null), so a hot key is combined
    map-side before it is shuffled. They are grouped by the key, co2 and a
    128-bit digest of the whole row (see :func:`row_digest`), so the shuffle
    carries those instead of every cell.
    """
    full = silver.select(*[col(c) for c in key], col("co2"), *row_digest(silver.columns)).groupBy(
        *[col(c) for c in key], "co2", "__h1", "__h2"
    ).agg(F.count(F.lit(1)).alias("__n"))
    g = full.groupBy(*[col(c) for c in key]).agg(
        F.sum("__n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_distinct(col("co2")).cast("long").alias("co2_values"),
    )
    return g.where(F.col("rows") >= 2)


def code_conflicts(silver: DataFrame) -> DataFrame:
    """Codes with more than one (name, continent) tuple in a snapshot, and the
    extra fact rows the fan-out creates (rows with the code times variants - 1)."""
    attrs = ["iso_code", "country"] + (["continent"] if "continent" in silver.columns else [])
    tuples = (
        silver.where(col("iso_code").isNotNull())
        .groupBy(SNAPSHOT, *attrs)
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    g = tuples.groupBy(SNAPSHOT, "iso_code").agg(
        F.count(F.lit(1)).cast("long").alias("variants"), F.sum("__rows").alias("__rows")
    )
    return g.where(F.col("variants") >= 2).select(
        SNAPSHOT,
        "iso_code",
        "variants",
        (F.col("__rows") * (F.col("variants") - 1)).cast("long").alias("fact_rows_added"),
    )


def revisions(silver: DataFrame) -> DataFrame:
    """Unit-years whose co2 was added, removed or revised between consecutive
    snapshots.

    Values are summed per snapshot, code and year in one pass, then paired
    with the previous snapshot's values by :func:`pair_with_previous` (one
    grouping, no join of the values with themselves). Sums within
    ``SUM_TOLERANCE`` of each other count as equal.
    """
    vals = (
        silver.where(col("iso_code").isNotNull())
        .groupBy(SNAPSHOT, "iso_code", "year")
        .agg(F.sum(col("co2")).alias("co2"))
    )
    both = pair_with_previous(vals, consecutive_steps(silver, SNAPSHOT), SNAPSHOT, ["iso_code", "year"], ["co2"])
    old, new = F.col("old_co2"), F.col("new_co2")
    near = F.abs(old - new) < SUM_TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    same = old.eqNullSafe(new) | F.coalesce(near, F.lit(False))
    change = (
        F.when(~F.col("in_old"), F.lit("added"))
        .when(~F.col("in_new"), F.lit("removed"))
        .when(~same, F.lit("revised"))
    )
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select(SNAPSHOT, "previous_date", "iso_code", "year", "old_co2", "new_co2", "change")


def unit_dimension(silver: DataFrame) -> DataFrame:
    """Every distinct code across all snapshots, numbered 1..n in code order,
    with the first and last snapshot it occurs in. Numbering uses range
    partitions with per-partition offsets, so no task holds the whole
    dimension."""
    units = (
        silver.where(col("iso_code").isNotNull())
        .groupBy(col("iso_code").alias("unit_code"))
        .agg(F.min(SNAPSHOT).alias("first_snapshot"), F.max(SNAPSHOT).alias("last_snapshot"))
    )
    keyed = surrogate_keys(units, ["unit_code"], "unit_sk")
    return keyed.select("unit_code", "unit_sk", "first_snapshot", "last_snapshot")


# ------------------------------------------------- queries over a data folder


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emission_snapshots")


def duplicate_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year keys occurring more than once per snapshot."""
    return duplicate_keys(_silver(spark, data_dir))


def dimension_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes mapping to more than one name or continent per snapshot."""
    return code_conflicts(_silver(spark, data_dir))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """co2 additions, removals and revisions between consecutive snapshots."""
    return revisions(_silver(spark, data_dir))


def number_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free keys over all distinct unit codes across every snapshot."""
    return unit_dimension(_silver(spark, data_dir))


# ------------------------------------------- reference SQL (DuckDB dialect)

DUPLICATE_COUNTRY_YEARS_SQL = """
WITH full_rows AS (SELECT *, count(*) AS n FROM emission_snapshots GROUP BY ALL)
SELECT snapshot_date, country, year, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows, CAST(count(DISTINCT co2) AS BIGINT) AS co2_values
FROM full_rows GROUP BY snapshot_date, country, year HAVING sum(n) >= 2"""

DIMENSION_CODE_CONFLICTS_SQL = """
WITH t AS (SELECT snapshot_date, iso_code, country, continent, count(*) AS n
           FROM emission_snapshots WHERE iso_code IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, iso_code, CAST(count(*) AS BIGINT) AS variants,
       CAST(sum(n) * (count(*) - 1) AS BIGINT) AS fact_rows_added
FROM t GROUP BY snapshot_date, iso_code HAVING count(*) >= 2"""

SNAPSHOT_REVISIONS_SQL = f"""
WITH v AS (SELECT snapshot_date, iso_code, year, sum(co2) AS co2
           FROM emission_snapshots WHERE iso_code IS NOT NULL GROUP BY ALL),
d AS (SELECT snapshot_date AS old_d, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS new_d
      FROM (SELECT DISTINCT snapshot_date FROM emission_snapshots)),
steps AS (SELECT * FROM d WHERE new_d IS NOT NULL),
n AS (SELECT s.new_d, s.old_d, v.iso_code, v.year, v.co2 FROM v JOIN steps s ON v.snapshot_date = s.new_d),
o AS (SELECT s.new_d, s.old_d, v.iso_code, v.year, v.co2 FROM v JOIN steps s ON v.snapshot_date = s.old_d),
b AS (
  SELECT coalesce(n.new_d, o.new_d) AS snapshot_date, coalesce(n.old_d, o.old_d) AS previous_date,
         coalesce(n.iso_code, o.iso_code) AS iso_code, coalesce(n.year, o.year) AS year,
         o.co2 AS old_co2, n.co2 AS new_co2,
         CASE WHEN o.iso_code IS NULL THEN 'added' WHEN n.iso_code IS NULL THEN 'removed'
              WHEN o.co2 IS DISTINCT FROM n.co2
                AND NOT coalesce(abs(o.co2 - n.co2) < {SUM_TOLERANCE} * greatest(abs(o.co2), abs(n.co2)), false)
                THEN 'revised' END AS change
  FROM o FULL OUTER JOIN n
    ON o.new_d = n.new_d AND o.iso_code = n.iso_code AND o.year = n.year)
SELECT * FROM b WHERE change IS NOT NULL"""

NUMBER_REPORTING_UNITS_SQL = """
SELECT iso_code AS unit_code, CAST(row_number() OVER (ORDER BY iso_code) AS BIGINT) AS unit_sk,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
FROM emission_snapshots WHERE iso_code IS NOT NULL GROUP BY iso_code"""
