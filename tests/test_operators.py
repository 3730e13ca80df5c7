import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplake.functions import coercion_outcome, normalize_name, round_half_even, whole_number
from snaplake.operators import DuplicateKeyError, lookup_key, normalize_columns, surrogate_keys
from snaplake.operators.columns import ColumnError
from snaplake.plans import gold


def test_header_rule():
    assert normalize_name(" ISO Code ") == "iso_code"
    assert normalize_name("a  b") == "a__b"
    assert normalize_name("camelCase") == "camelcase"
    assert normalize_name("a-b") == "a-b" and normalize_name("a.b") == "a.b"


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`CO2` int, `co2 ` int")
    with pytest.raises(ColumnError):
        normalize_columns(df)
    assert normalize_columns(spark.createDataFrame([(1,)], "`Coal CO2` int")).columns == ["coal_co2"]


def test_year_coercion_cases(spark):
    texts = ["2020", "2020.0", "2.02e3", "abc", "2020d", "", "NA", "2020.5", "-5", "+1990", " 1990", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["y"], r["o"]) for r in df.select("t", whole_number(F.col("t")).alias("y"),
                                                        coercion_outcome(F.col("t")).alias("o")).collect()}
    assert got["2020"] == got["2020.0"] == got["2.02e3"] == (2020, "year")
    for junk in ("abc", "2020d", "", "NA", " 1990", None):
        assert got[junk] == (None, "null"), junk
    assert got["2020.5"] == (None, "error")
    assert got["-5"] == (-5, "year") and got["+1990"] == (1990, "year")


def test_half_even_rounding_on_scaled_value(spark):
    cases = [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01), (0.545, 0.55), (0.575, 0.57), (142.125, 142.12)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [y for _, y in cases]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.text("xyzé", max_size=3)), st.integers(0, 50)),
        min_size=0,
        max_size=40,
        unique_by=lambda r: (r[0], r[2]),
    )
)
def test_range_partitioned_keys_are_gap_free_and_ordered(spark, rows):
    df = spark.createDataFrame(rows, "g string, name string, id int").repartition(3)
    keyed = surrogate_keys(df, ["name", "id"], "sk", within=["g"]).collect()
    assert len(keyed) == len(rows)
    by_group: dict = {}
    for r in keyed:
        by_group.setdefault(r["g"], []).append(r)
    for group in by_group.values():
        group.sort(key=lambda r: r["sk"])
        assert [r["sk"] for r in group] == list(range(1, len(group) + 1))
        order = [(r["name"] is None, r["name"] or "", r["id"]) for r in group]
        assert order == sorted(order)
    window = surrogate_keys(df, ["name", "id"], "sk", within=["g"], small_groups=True).collect()
    assert sorted((r["g"], r["id"], r["sk"]) for r in window) == sorted((r["g"], r["id"], r["sk"]) for r in keyed)


def test_salted_shuffle_join_equals_broadcast_join(spark):
    fact = spark.createDataFrame(
        [("s1", "A", 1.0), ("s1", None, 2.0), ("s1", None, 2.0), ("s2", "A", 3.0), ("s1", "B", 4.0), ("s1", "Z", 5.0)],
        "snapshot_date string, iso_code string, co2 double",
    )
    dim = spark.createDataFrame(
        [("s1", "A", 1), ("s1", "B", 2), ("s1", "B", 3), ("s2", "A", 1)],
        "snapshot_date string, country_id string, country_sk long",
    )
    on = [("snapshot_date", "snapshot_date"), ("iso_code", "country_id")]
    small = lookup_key(fact, dim, on, "country_sk")
    large = lookup_key(fact, dim, on, "country_sk", broadcast_max_rows=0)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, large.collect()), key=repr)
    assert small.count() == 7  # B fans out to two keys; keyless and unmatched rows keep a null key
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lookup_key(fact, dim, on, "country_sk", broadcast_max_rows=0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert exchanges and all("__lk_salt" in line for line in exchanges)
    with pytest.raises(DuplicateKeyError):
        lookup_key(fact, dim, on, "country_sk", validate=True)


def _panel(spark, rows, with_continent=True):
    # Made-up panel rows for the test.
    if with_continent:
        schema = "country string, year long, iso_code string, continent string, population double, co2 double"
    else:
        schema = "country string, year long, iso_code string, population double, co2 double"
        rows = [(c, y, i, p, v) for c, y, i, _, p, v in rows]
    return spark.createDataFrame(rows, schema)


def test_one_code_two_names_fans_out(spark):
    p = _panel(spark, [("Arcadia", 2020, "ARC", None, 1.0, 1.0), ("New Arcadia", 2021, "ARC", None, 1.0, 2.0)])
    dim, fact = gold.star(p, by=())
    assert dim.count() == 2 and fact.count() == 4
    totals = {r["year"]: (r["total_co2"], r["country_count"]) for r in gold.global_by_year(fact, by=()).collect()}
    assert totals == {2020: (2.0, 2), 2021: (4.0, 2)}


def test_without_continent_and_keys_shift(spark):
    base = [
        ("Borduria", 2020, "BOR", "Europe", 200.0, 30.5),
        ("Arcadia", 2020, "ARC", "Europe", 100.0, 30.5),
        ("Carpania", 2020, "CAR", "Asia", 500.0, 10.125),
    ]
    dim = gold.build_dimension(_panel(spark, base, with_continent=False), by=())
    assert dim.columns == ["country_id", "country", "country_sk"]
    keys = {r["country_id"]: r["country_sk"] for r in dim.collect()}
    shifted = gold.build_dimension(_panel(spark, base + [("Aaland", 2020, "AAA", "Europe", 1.0, 1.0)]), by=())
    new_keys = {r["country_id"]: r["country_sk"] for r in shifted.collect()}
    assert new_keys["AAA"] == 1 and all(new_keys[k] == v + 1 for k, v in keys.items())


def test_pair_with_previous_matches_brute_force(spark):
    import datetime as dt

    from snaplake.operators import consecutive_steps, pair_with_previous

    d1, d2, d3, d4 = (dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1))
    rows = [
        (d1, "A", 1.0),
        (d1, "B", None),
        (d1, "C", 3.0),
        (d2, "A", 1.0),
        (d2, "B", 2.0),
        (d2, "D", float("nan")),
        # d3 has no values at all; d4 brings A back.
        (d4, "A", 5.0),
    ]
    values = spark.createDataFrame(rows, "d date, k string, v double")
    dates = spark.createDataFrame([(d,) for d in (d1, d2, d3, d4, d1, None)], "d date")
    got = pair_with_previous(values, consecutive_steps(dates, "d"), "d", ["k"], ["v"])

    def norm(x):
        return "nan" if isinstance(x, float) and x != x else x

    by_date = {}
    for d, k, v in rows:
        by_date.setdefault(d, {})[k] = v
    ordered = [d1, d2, d3, d4]
    expect = set()
    for old, new in zip(ordered, ordered[1:]):
        o, n = by_date.get(old, {}), by_date.get(new, {})
        for k in set(o) | set(n):
            expect.add((new, old, k, norm(o.get(k)), norm(n.get(k)), k in o, k in n))
    actual = {tuple(norm(x) for x in r) for r in got.collect()}
    assert got.columns == ["d", "previous_date", "k", "old_v", "new_v", "in_old", "in_new"]
    assert actual == expect
    assert got.count() == len(expect)


def test_row_digest_groups_like_full_rows(spark):
    from snaplake.operators import row_digest

    long_note = "note " * 2000
    rows = [
        ("a", None, 1.0, long_note),
        (None, "a", 1.0, long_note),
        ("a", None, 1.0, long_note),
        ("a", "", 0.0, None),
        ("a", "", -0.0, None),
        ("b", "b", float("nan"), "x"),
        ("b", "b", float("nan"), "x"),
        ("b", "b", None, "x"),
        (None, None, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "s string, t string, x double, note string")
    by_rows = sorted(r["count"] for r in df.groupBy(*df.columns).count().collect())
    digests = df.select(*row_digest(df.columns))
    by_digest = sorted(r["count"] for r in digests.groupBy("__h1", "__h2").count().collect())
    assert by_digest == by_rows
    assert len(by_rows) == 6
