"""Gold model of the emissions panel: dimension, fact and the BI aggregates.

Every builder takes the snapshot column(s) as ``by``: ``("snapshot_date",)``
models all snapshots at once (each with its own keys), ``()`` models one
snapshot already selected. The query functions at the end read the silver
table ``emission_snapshots`` under a data folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import positive_ratio, round_half_even
from ..operators.columns import (
    col,
    drop_incomplete,
    exclude_columns,
    move_to_front,
    rename_columns,
    require_columns,
    select_columns,
)
from ..operators.keys import lookup_key, surrogate_keys
from ..operators.metrics import (
    dense_rank_within,
    distinct_count,
    exact_sum_or_zero,
    mean_of,
    sum_or_zero,
    top_n_with_ties,
)
from ..session import cut_lineage, work_dir
from ..sources.tables import read_table

SNAPSHOT = "snapshot_date"
BY_SNAPSHOT = (SNAPSHOT,)
TOP_N = 10
FUELS = ("coal", "oil", "gas", "cement", "flaring")


# ---------------------------------------------------------------- star schema


def build_dimension(silver: DataFrame, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """``dim_country``: distinct (code, name[, continent]) with a non-null code,
    numbered 1..n per snapshot in code, name, continent order (nulls last).

    A code with two names gets two rows and two keys; keys are renumbered in
    every snapshot. The numbering runs over ranges of the sorted units, so no
    task holds a whole dimension.
    """
    require_columns(silver, ["iso_code", "country", *by], "silver")
    units = drop_incomplete(select_columns(silver, [*by, "iso_code", "country"], ["continent"]), ["iso_code"])
    tuples, attrs = units.distinct(), units.columns[len(by) :]
    keyed = surrogate_keys(tuples, attrs, "country_sk", within=by)
    return rename_columns(select_columns(keyed, [*by, *attrs, "country_sk"]), {"iso_code": "country_id"})


def build_fact(
    silver: DataFrame,
    dim: DataFrame,
    by: Sequence[str] = BY_SNAPSHOT,
    validate: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``fact_emissions``: every silver row with the dimension key in place of
    code, name and continent; unmatched rows keep a null key, and a code
    with several dimension rows fans out (``validate=True`` raises instead)."""
    require_columns(silver, ["iso_code", "year", *by], "silver")
    descriptive = [c for c in ("country", "continent") if c in silver.columns]
    fact = exclude_columns(silver, descriptive)
    joined = lookup_key(
        fact,
        dim,
        on=[(b, b) for b in by] + [("iso_code", "country_id")],
        key="country_sk",
        validate=validate,
        carry=carry,
    )
    joined = exclude_columns(joined, ["iso_code"])
    return move_to_front(joined, [*by, "country_sk", "year"])


def star(silver: DataFrame, by: Sequence[str] = BY_SNAPSHOT, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Dimension (materialized once in the shared checkpoint folder) and fact."""
    dim = cut_lineage(build_dimension(silver, by))
    return dim, build_fact(silver, dim, by, carry=carry)


# ------------------------------------------------------------------ aggregates


def global_by_year(fact: DataFrame, by: Sequence[str] = BY_SNAPSHOT, keyed_only: bool = False, rounded: bool = True) -> DataFrame:
    """Per year: total co2 (0 when all null, 2 places), mean co2 (4 places) and
    distinct keyed countries. Keyless aggregate rows count in the sums unless
    ``keyed_only``. Without ``rounded``, sums and means keep all places."""
    require_columns(fact, ["co2", "year", "country_sk"], "fact")
    src = fact.where(col("country_sk").isNotNull()) if keyed_only else fact
    g = src.groupBy(*[col(c) for c in by], "year").agg(
        sum_or_zero("co2").alias("total_co2"),
        mean_of("co2").alias("avg_co2"),
        distinct_count("country_sk").cast("long").alias("country_count"),
    )
    if not rounded:
        return g
    return g.select(
        *[col(c) for c in by],
        "year",
        round_half_even(F.col("total_co2"), 2).alias("total_co2"),
        round_half_even(F.col("avg_co2"), 4).alias("avg_co2"),
        "country_count",
    )


def country_year_totals(fact: DataFrame, by: Sequence[str] = BY_SNAPSHOT, measure: str = "co2") -> DataFrame:
    """Summed ``measure`` (0 when all null) per snapshot, year and non-null key.
    Only keyless rows are left out; every other key value, null included,
    forms its own group."""
    keyed = fact.where(col("country_sk").isNotNull())
    return keyed.groupBy(*[col(c) for c in by], "year", "country_sk").agg(exact_sum_or_zero(measure).alias("total_co2"))


def top_emitters(fact: DataFrame, n: int = TOP_N, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """Top ``n`` distinct yearly totals per snapshot and year with all ties,
    ordered by snapshot, year, rank and key. Keyless rows are excluded."""
    require_columns(fact, ["co2"], "fact")
    top = top_n_with_ties(country_year_totals(fact, by), [*by, "year"], "total_co2", n)
    return top.select(*[col(c) for c in by], "year", "country_sk", "total_co2", "rank").orderBy(
        *[col(c) for c in by], "year", "rank", "country_sk"
    )


def emitter_ranks(fact: DataFrame, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """Dense rank of every keyed country's yearly total, without a cut-off."""
    ranked = dense_rank_within(country_year_totals(fact, by), [*by, "year"], "total_co2")
    return ranked.select(*[col(c) for c in by], "year", "country_sk", "total_co2", "rank")


def per_capita(
    fact: DataFrame,
    by: Sequence[str] = BY_SNAPSHOT,
    scale: float = 1,
    places: int | None = 6,
    name: str = "co2_per_capita",
) -> DataFrame:
    """Summed co2 times ``scale`` over mean population, per snapshot, year and
    keyed country, for groups whose mean population is above 0; rounded half
    to even at ``places``, or not at all if that is None. No unit conversion
    unless ``scale`` says so."""
    require_columns(fact, ["co2", "population"], "fact")
    keyed = fact.where(col("country_sk").isNotNull())
    g = keyed.groupBy(*[col(c) for c in by], "year", "country_sk").agg(
        sum_or_zero("co2").alias("total"), mean_of("population").alias("pop")
    )
    value = positive_ratio(F.col("total") * F.lit(scale), F.col("pop"))
    return g.where(F.col("pop") > 0).select(
        *[col(c) for c in by], "year", "country_sk", (value if places is None else round_half_even(value, places)).alias(name)
    )


def top_per_capita(
    fact: DataFrame, n: int = TOP_N, by: Sequence[str] = BY_SNAPSHOT, scale: float = 1_000_000, places: int = 6
) -> DataFrame:
    """Top ``n`` distinct rounded per-capita values (tonnes per person by
    default) per snapshot and year, with ties."""
    pc = per_capita(fact, by, scale=scale, places=places, name="tonnes_per_capita")
    top = top_n_with_ties(pc, [*by, "year"], "tonnes_per_capita", n)
    return top.select(*[col(c) for c in by], "year", "country_sk", "tonnes_per_capita", "rank")


def country_shares(fact: DataFrame, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """Each keyed country's share of the keyed yearly total (null when that
    total is not above 0)."""
    totals = country_year_totals(fact, by)
    keys = [*by, "year"]
    yearly = totals.groupBy(*[col(c).alias(f"__{c}") for c in keys]).agg(F.sum("total_co2").alias("year_total"))
    joined = totals.join(yearly, [col(c).eqNullSafe(F.col(f"__{c}")) for c in keys])
    return joined.select(
        *[col(c) for c in by],
        "year",
        "country_sk",
        "total_co2",
        positive_ratio(F.col("total_co2"), F.col("year_total")).alias("share"),
    )


def fuel_mix(fact: DataFrame, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """Share of keyed yearly co2 from each fuel source (null when the total is
    not above 0); shares need not add up to 1."""
    fuels = [f for f in FUELS]
    require_columns(fact, ["co2", *[f"{f}_co2" for f in fuels]], "fact")
    g = fact.where(col("country_sk").isNotNull()).groupBy(*[col(c) for c in by], "year").agg(
        sum_or_zero("co2").alias("total_co2"), *[sum_or_zero(f"{f}_co2").alias(f"__{f}") for f in fuels]
    )
    return g.select(
        *[col(c) for c in by],
        "year",
        "total_co2",
        *[positive_ratio(F.col(f"__{f}"), F.col("total_co2")).alias(f"{f}_share") for f in fuels],
    )


def continent_rollup(fact_with_continent: DataFrame, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """Summed co2 and distinct keyed countries per snapshot, continent and year
    over keyed fact rows; the continent comes from each row's dimension row."""
    keyed = fact_with_continent.where(col("country_sk").isNotNull())
    return keyed.groupBy(*[col(c) for c in by], "continent", "year").agg(
        sum_or_zero("co2").alias("total_co2"), distinct_count("country_sk").cast("long").alias("countries")
    )


def emission_trends(fact: DataFrame, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """Per keyed country and year: the yearly total, the previous reported
    year's total, the change between them and the running total since the
    country's first year. One window group is one country's years in one
    snapshot, bounded by the number of years."""
    totals = country_year_totals(fact, by)
    w = Window.partitionBy(*[col(c) for c in by], "country_sk").orderBy("year")
    prev = F.lag("total_co2").over(w)
    running = F.sum("total_co2").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.select(
        *[col(c) for c in by],
        "year",
        "country_sk",
        "total_co2",
        prev.alias("previous_total_co2"),
        (F.col("total_co2") - prev).alias("change_co2"),
        running.alias("cumulative_co2"),
    )


def snapshot_profile(silver: DataFrame, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """Shape of each silver snapshot in one aggregate: rows, keyed and keyless
    rows, distinct codes, year span and missing co2 and population."""
    return silver.groupBy(*[col(c) for c in by]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(col("iso_code")).alias("keyed_rows"),
        F.count_if(col("iso_code").isNull()).cast("long").alias("keyless_rows"),
        F.count_distinct(col("iso_code")).cast("long").alias("units"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if(col("co2").isNull()).cast("long").alias("co2_missing"),
        F.count_if(col("population").isNull()).cast("long").alias("population_missing"),
    )


# ------------------------------------------------------------- silver reports


def keyless_rows(silver: DataFrame, by: Sequence[str] = BY_SNAPSHOT) -> DataFrame:
    """Rows without a code (aggregates such as World) per snapshot, year and
    name, with how much co2 they carry: the part a global total double counts."""
    return (
        silver.where(col("iso_code").isNull())
        .groupBy(*[col(c) for c in by], "year", "country")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(col("co2")).alias("co2_rows"),
            F.sum(col("co2")).alias("co2_sum"),
        )
    )


def approx_country_counts(silver: DataFrame, by: Sequence[str] = BY_SNAPSHOT, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct codes per snapshot and year: fixed
    memory per group, merged partially before the shuffle."""
    return (
        silver.where(col("iso_code").isNotNull())
        .groupBy(*[col(c) for c in by], "year")
        .agg(F.approx_count_distinct(col("iso_code"), rsd).cast("long").alias("approx_countries"))
    )


def approx_co2_quantiles(silver: DataFrame, by: Sequence[str] = BY_SNAPSHOT, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of keyed per-row co2 per snapshot
    and year, from mergeable quantile sketches (rank error about n/accuracy)."""
    q = F.percentile_approx(col("co2"), [0.5, 0.9], accuracy)
    return (
        silver.where(col("iso_code").isNotNull() & col("co2").isNotNull())
        .groupBy(*[col(c) for c in by], "year")
        .agg(q.alias("__q"))
        .select(*[col(c) for c in by], "year", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


# ------------------------------------------------- queries over a data folder


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emission_snapshots")


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension of every silver snapshot, keyed per snapshot."""
    return build_dimension(_silver(spark, data_dir))


def write_fact(fact: DataFrame, root: str) -> DataFrame:
    """Write the fact with a directory per year, replacing the whole target so
    no stale year survives, and return the rows as written."""
    writer = fact.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("year").parquet(root)
    return fact.sparkSession.read.schema(fact.schema).parquet(root).select(fact.columns)


def build_fact_emissions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Emissions fact of every silver snapshot, keyed by its own dimension and
    written partitioned by year."""
    fact = star(_silver(spark, data_dir))[1]
    return write_fact(fact, target or work_dir(spark, "fact_emissions"))


def global_emissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per snapshot over all fact rows (keyless included)."""
    return global_by_year(star(_silver(spark, data_dir))[1])


def global_by_year_keyed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per snapshot over keyed fact rows only."""
    return global_by_year(star(_silver(spark, data_dir))[1], keyed_only=True)


def top_emitters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten emitters per snapshot and year, with ties."""
    return top_emitters(star(_silver(spark, data_dir))[1])


def emitter_rank_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense emitter rank of every keyed country per snapshot and year."""
    return emitter_ranks(star(_silver(spark, data_dir))[1])


def emissions_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Million tonnes of co2 per person per snapshot, year and country."""
    return per_capita(star(_silver(spark, data_dir))[1])


def emissions_per_capita_tonnes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes of co2 per person per snapshot, year and country."""
    return per_capita(star(_silver(spark, data_dir))[1], scale=1_000_000, name="tonnes_per_capita")


def top_per_capita_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest per-capita values per snapshot and year, with ties."""
    return top_per_capita(star(_silver(spark, data_dir))[1])


def country_share_of_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed country's share of the keyed yearly total."""
    return country_shares(star(_silver(spark, data_dir))[1])


def fuel_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel-source shares of keyed co2 per snapshot and year."""
    return fuel_mix(star(_silver(spark, data_dir))[1])


def continent_emissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """co2 per snapshot, continent and year through the star schema."""
    silver = _silver(spark, data_dir)
    carry = ["continent"] if "continent" in silver.columns else []
    fact = star(silver, carry=carry)[1]
    if not carry:
        fact = fact.withColumn("continent", F.lit(None).cast("string"))
    return continent_rollup(fact)


def emissions_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change and cumulative co2 per snapshot and keyed country."""
    return emission_trends(star(_silver(spark, data_dir))[1])


def silver_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, units, year span and missing measures of every silver snapshot."""
    return snapshot_profile(_silver(spark, data_dir))


def keyless_rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """co2 carried by rows without a code, per snapshot, year and name."""
    return keyless_rows(_silver(spark, data_dir))


def approx_country_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keyed countries per snapshot and year."""
    return approx_country_counts(_silver(spark, data_dir))


def approx_co2_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of keyed co2 per snapshot and year."""
    return approx_co2_quantiles(_silver(spark, data_dir))


# ------------------------------------------- reference SQL (DuckDB dialect)
# Each statement states a query's result over the table ``emission_snapshots``
# and is compared with the DataFrame version in the tests. Rounding is half to
# even on the scaled value, as in :func:`round_half_even`.

DIM_COUNTRY_CTE = """
dim AS (
  SELECT snapshot_date, iso_code AS country_id, country, continent,
         CAST(row_number() OVER (PARTITION BY snapshot_date
              ORDER BY iso_code, country NULLS LAST, continent NULLS LAST) AS BIGINT) AS country_sk
  FROM (SELECT DISTINCT snapshot_date, iso_code, country, continent
        FROM emission_snapshots WHERE iso_code IS NOT NULL) t
)"""

FACT_EMISSIONS_CTE = (
    DIM_COUNTRY_CTE
    + """,
fact AS (
  SELECT s.snapshot_date, d.country_sk, s.year, s.population, s.gdp, s.co2, s.coal_co2,
         s.oil_co2, s.gas_co2, s.cement_co2, s.flaring_co2, s.methane, s.nitrous_oxide,
         d.continent AS dim_continent
  FROM emission_snapshots s
  LEFT JOIN dim d ON s.snapshot_date = d.snapshot_date AND s.iso_code = d.country_id
),
totals AS (
  SELECT snapshot_date, year, country_sk, coalesce(sum(co2), 0.0) AS total_co2
  FROM fact WHERE country_sk IS NOT NULL GROUP BY ALL
),
percap AS (
  SELECT snapshot_date, year, country_sk, coalesce(sum(co2), 0.0) AS total, avg(population) AS pop
  FROM fact WHERE country_sk IS NOT NULL GROUP BY ALL HAVING avg(population) > 0
)"""
)

DIM_COUNTRY_SQL = f"WITH {DIM_COUNTRY_CTE} SELECT * FROM dim"

FACT_EMISSIONS_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, country_sk, year, population, gdp, co2, coal_co2, oil_co2, gas_co2,
       cement_co2, flaring_co2, methane, nitrous_oxide FROM fact"""

GLOBAL_EMISSIONS_BY_YEAR_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, year,
       round_even(coalesce(sum(co2), 0.0) * 100, 0) / 100 AS total_co2,
       round_even(avg(co2) * 10000, 0) / 10000 AS avg_co2,
       CAST(count(DISTINCT country_sk) AS BIGINT) AS country_count
FROM fact GROUP BY ALL"""

GLOBAL_BY_YEAR_KEYED_ONLY_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, year,
       round_even(coalesce(sum(co2), 0.0) * 100, 0) / 100 AS total_co2,
       round_even(avg(co2) * 10000, 0) / 10000 AS avg_co2,
       CAST(count(DISTINCT country_sk) AS BIGINT) AS country_count
FROM fact WHERE country_sk IS NOT NULL GROUP BY ALL"""

TOP_EMITTERS_BY_YEAR_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT * FROM (
  SELECT snapshot_date, year, country_sk, total_co2,
         CAST(dense_rank() OVER (PARTITION BY snapshot_date, year ORDER BY total_co2 DESC) AS BIGINT) AS rank
  FROM totals) r
WHERE rank <= 10 ORDER BY snapshot_date, year, rank, country_sk"""

EMITTER_RANK_ALL_YEARS_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, year, country_sk, total_co2,
       CAST(dense_rank() OVER (PARTITION BY snapshot_date, year ORDER BY total_co2 DESC) AS BIGINT) AS rank
FROM totals"""

EMISSIONS_PER_CAPITA_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, year, country_sk, round_even(total / pop * 1000000, 0) / 1000000 AS co2_per_capita
FROM percap"""

EMISSIONS_PER_CAPITA_TONNES_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, year, country_sk,
       round_even(total * 1000000 / pop * 1000000, 0) / 1000000 AS tonnes_per_capita
FROM percap"""

TOP_PER_CAPITA_BY_YEAR_SQL = f"""WITH {FACT_EMISSIONS_CTE},
pc AS (SELECT snapshot_date, year, country_sk,
              round_even(total * 1000000 / pop * 1000000, 0) / 1000000 AS tonnes_per_capita FROM percap)
SELECT * FROM (
  SELECT snapshot_date, year, country_sk, tonnes_per_capita,
         CAST(dense_rank() OVER (PARTITION BY snapshot_date, year ORDER BY tonnes_per_capita DESC) AS BIGINT) AS rank
  FROM pc) r
WHERE rank <= 10"""

COUNTRY_SHARE_OF_GLOBAL_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, year, country_sk, total_co2,
       CASE WHEN sum(total_co2) OVER w > 0 THEN total_co2 / sum(total_co2) OVER w END AS share
FROM totals WINDOW w AS (PARTITION BY snapshot_date, year)"""

FUEL_MIX_BY_YEAR_SQL = f"""WITH {FACT_EMISSIONS_CTE},
f AS (
  SELECT snapshot_date, year, coalesce(sum(co2), 0.0) AS total_co2,
         coalesce(sum(coal_co2), 0.0) AS coal, coalesce(sum(oil_co2), 0.0) AS oil,
         coalesce(sum(gas_co2), 0.0) AS gas, coalesce(sum(cement_co2), 0.0) AS cement,
         coalesce(sum(flaring_co2), 0.0) AS flaring
  FROM fact WHERE country_sk IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, year, total_co2,
       CASE WHEN total_co2 > 0 THEN coal / total_co2 END AS coal_share,
       CASE WHEN total_co2 > 0 THEN oil / total_co2 END AS oil_share,
       CASE WHEN total_co2 > 0 THEN gas / total_co2 END AS gas_share,
       CASE WHEN total_co2 > 0 THEN cement / total_co2 END AS cement_share,
       CASE WHEN total_co2 > 0 THEN flaring / total_co2 END AS flaring_share
FROM f"""

CONTINENT_EMISSIONS_BY_YEAR_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, dim_continent AS continent, year, coalesce(sum(co2), 0.0) AS total_co2,
       CAST(count(DISTINCT country_sk) AS BIGINT) AS countries
FROM fact WHERE country_sk IS NOT NULL GROUP BY ALL"""

KEYLESS_ROWS_BY_YEAR_SQL = """
SELECT snapshot_date, year, country, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(co2) AS BIGINT) AS co2_rows, sum(co2) AS co2_sum
FROM emission_snapshots WHERE iso_code IS NULL GROUP BY ALL"""

EMISSIONS_TREND_BY_COUNTRY_SQL = f"""WITH {FACT_EMISSIONS_CTE}
SELECT snapshot_date, year, country_sk, total_co2,
       lag(total_co2) OVER w AS previous_total_co2,
       total_co2 - lag(total_co2) OVER w AS change_co2,
       sum(total_co2) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_co2
FROM totals WINDOW w AS (PARTITION BY snapshot_date, country_sk ORDER BY year)"""

SILVER_SNAPSHOT_PROFILE_SQL = """
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(iso_code) AS BIGINT) AS keyed_rows,
       CAST(count(*) FILTER (WHERE iso_code IS NULL) AS BIGINT) AS keyless_rows,
       CAST(count(DISTINCT iso_code) AS BIGINT) AS units, min(year) AS first_year, max(year) AS last_year,
       CAST(count(*) FILTER (WHERE co2 IS NULL) AS BIGINT) AS co2_missing,
       CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS population_missing
FROM emission_snapshots GROUP BY snapshot_date"""
