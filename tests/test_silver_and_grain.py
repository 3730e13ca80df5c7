import pytest
from snaplake.plans import grain

GRAIN_CASES = [
    (grain.duplicate_country_years, grain.DUPLICATE_COUNTRY_YEARS_SQL),
    (grain.dimension_code_conflicts, grain.DIMENSION_CODE_CONFLICTS_SQL),
    (grain.snapshot_revisions, grain.SNAPSHOT_REVISIONS_SQL),
    (grain.number_reporting_units, grain.NUMBER_REPORTING_UNITS_SQL),
]


def _raw_rows(spark, rows):
    # Made-up bronze rows for the test.
    schema = (
        "snapshot_date string, source_file string, line_no bigint, country string, year string, "
        "iso_code string, co2 double"
    )
    return spark.createDataFrame(rows, schema)


def test_unit_dimension_keys_are_gap_free(spark, sf001):
    keys = [r["unit_sk"] for r in grain.number_reporting_units(spark, sf001).collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_revisions_ignore_the_order_of_summation(spark):
    # Made-up emissions: the same three values in another order, then a real change.
    days = {"2024-01-01": (0.1, 0.2, 0.3), "2024-01-02": (0.3, 0.2, 0.1), "2024-01-03": (0.3, 0.2, 0.2)}
    rows = [(day, "AAA", 2000, value) for day, values in days.items() for value in values]
    silver_rows = spark.createDataFrame(rows, "snapshot_date string, iso_code string, year long, co2 double").coalesce(1)
    found = grain.revisions(silver_rows).collect()
    assert [(r["snapshot_date"], r["change"]) for r in found] == [("2024-01-03", "revised")]
