import pytest

from snaplake.plans import gold

from .compare import assert_matches_sql

CASES = [
    (gold.build_dim_country, gold.DIM_COUNTRY_SQL, 0.0),
    (gold.build_fact_emissions, gold.FACT_EMISSIONS_SQL, 0.0),
    (gold.global_emissions_by_year, gold.GLOBAL_EMISSIONS_BY_YEAR_SQL, 0.011),
    (gold.global_by_year_keyed_only, gold.GLOBAL_BY_YEAR_KEYED_ONLY_SQL, 0.011),
    (gold.top_emitters_by_year, gold.TOP_EMITTERS_BY_YEAR_SQL, 1e-9),
    (gold.emitter_rank_all_years, gold.EMITTER_RANK_ALL_YEARS_SQL, 1e-9),
    (gold.emissions_per_capita, gold.EMISSIONS_PER_CAPITA_SQL, 1.1e-6),
    (gold.emissions_per_capita_tonnes, gold.EMISSIONS_PER_CAPITA_TONNES_SQL, 1.1e-6),
    (gold.top_per_capita_by_year, gold.TOP_PER_CAPITA_BY_YEAR_SQL, 1.1e-6),
    (gold.country_share_of_global, gold.COUNTRY_SHARE_OF_GLOBAL_SQL, 1e-9),
    (gold.fuel_mix_by_year, gold.FUEL_MIX_BY_YEAR_SQL, 1e-9),
    (gold.continent_emissions_by_year, gold.CONTINENT_EMISSIONS_BY_YEAR_SQL, 1e-9),
    (gold.keyless_rows_by_year, gold.KEYLESS_ROWS_BY_YEAR_SQL, 1e-9),
    (gold.emissions_trend_by_country, gold.EMISSIONS_TREND_BY_COUNTRY_SQL, 1e-6),
    (gold.silver_snapshot_profile, gold.SILVER_SNAPSHOT_PROFILE_SQL, 0.0),
]


@pytest.mark.parametrize("query,sql,abs_tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_query_matches_reference_sql(spark, sf001, query, sql, abs_tol):
    assert_matches_sql(query(spark, sf001), sf001, sql, tol=1e-9, abs_tol=abs_tol)


@pytest.mark.parametrize("query,sql,abs_tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_query_on_odd_rows(spark, odd_dir, query, sql, abs_tol):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql, tol=1e-9, abs_tol=abs_tol)


def test_approx_country_count_within_bounds(spark, sf001):
    from .compare import duckdb_result

    approx = gold.approx_country_count_by_year(spark, sf001).toPandas()
    exact = duckdb_result(
        sf001,
        "SELECT snapshot_date, year, count(DISTINCT iso_code) AS exact FROM emission_snapshots "
        "WHERE iso_code IS NOT NULL GROUP BY ALL",
    )
    approx["snapshot_date"] = approx["snapshot_date"].astype(str)
    exact["snapshot_date"] = exact["snapshot_date"].astype(str)
    m = approx.merge(exact, on=["snapshot_date", "year"], how="outer")
    assert m["approx_countries"].notna().all() and m["exact"].notna().all()
    err = (m["approx_countries"] - m["exact"]).abs()
    assert (err <= 0.05 * m["exact"] + 1).all()
    assert (err <= 0.02 * m["exact"] + 1).mean() >= 0.95


def test_approx_quantiles_within_rank_error(spark, sf001):
    import math

    from .compare import duckdb_result

    got = gold.approx_co2_quantiles_by_year(spark, sf001).toPandas()
    vals = duckdb_result(
        sf001,
        "SELECT snapshot_date, year, list(co2 ORDER BY co2) AS v FROM emission_snapshots "
        "WHERE iso_code IS NOT NULL AND co2 IS NOT NULL GROUP BY ALL",
    )
    got["snapshot_date"] = got["snapshot_date"].astype(str)
    vals["snapshot_date"] = vals["snapshot_date"].astype(str)
    m = got.merge(vals, on=["snapshot_date", "year"])
    assert len(m) == len(got) == len(vals)
    for _, row in m.iterrows():
        v = list(row["v"])
        n = len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == row[col]]
            assert ranks, (row["snapshot_date"], row["year"], col)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (row["snapshot_date"], row["year"], col)
