import csv
import io
import os

import pytest

from snaplake.functions.text import MISSING_TOKENS, normalize_name
from snaplake.plans import gold, landing, publish
from snaplake.sources.tables import read_table

from .compare import assert_matches_sql


def _py_records(content: bytes):
    """Brute-force CSV parse with the standard library, blank lines skipped."""
    text = content.decode("utf-8")
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


@pytest.fixture(scope="module")
def landed(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    return d, {r["path"]: bytes(r["content"]) for r in read_table(spark, d, "landed_files").collect()}


def test_profile_matches_standard_library_parse(spark, landed):
    d, files = landed
    got = {r["path"]: r for r in landing.profile_raw_shape(spark, d).collect()}
    assert set(got) == set(files)
    for path, content in files.items():
        recs = _py_records(content)
        header = len(recs[0]) if recs else 0
        data = recs[1:]
        assert got[path]["data_rows"] == len(data), path
        assert got[path]["columns"] == header, path
        assert got[path]["short_rows"] == sum(len(r) < header for r in data), path
        assert got[path]["long_rows"] == sum(len(r) > header for r in data), path


def test_malformed_rows_and_headers_match_standard_library(spark, landed):
    d, files = landed
    expect = set()
    heads = set()
    for path, content in files.items():
        recs = _py_records(content)
        if not recs:
            continue
        for i, r in enumerate(recs[1:], start=1):
            if len(r) > len(recs[0]):
                expect.add((path, i, len(r), len(recs[0])))
        names = [normalize_name(h) for h in recs[0]]
        for pos, (raw, name) in enumerate(zip(recs[0], names), start=1):
            heads.add((path, pos, raw, name, names.count(name) > 1))
    got = {tuple(r) for r in landing.malformed_csv_rows(spark, d).collect()}
    assert got == expect and got
    assert {tuple(r) for r in landing.normalize_headers(spark, d).collect()} == heads


def test_read_landed_csv_matches_standard_library(spark, landed):
    d, files = landed
    snap = "2026-10-05"
    expect = []
    for path, content in files.items():
        if f"snapshot_date={snap}/" not in path:
            continue
        recs = _py_records(content)
        names = [normalize_name(h) for h in recs[0]]
        for r in recs[1:]:
            cells = dict(zip(names, r))
            row = []
            for c in landing.CSV_COLUMNS:
                v = cells.get(c)
                v = None if v is None or v in MISSING_TOKENS else v
                row.append(v if c in landing.TEXT_COLUMNS or v is None else float(v))
            expect.append(tuple(row))
    got = [tuple(r) for r in landing.read_landed_csv(spark, d, snap).collect()]
    assert sorted(got, key=repr) == sorted(expect, key=repr)


def test_long_record_fails_the_read(spark, landed):
    d, _ = landed
    with pytest.raises(Exception, match="record longer than its header"):
        landing.read_landed_csv(spark, d, "2025-07-01").count()


LISTING_CASES = [
    (landing.list_snapshots, landing.LIST_SNAPSHOTS_SQL),
    (landing.resolve_latest_snapshot, landing.RESOLVE_LATEST_SNAPSHOT_SQL),
    (landing.invalid_snapshot_dirs, landing.INVALID_SNAPSHOT_DIRS_SQL),
    (landing.late_landed_files, landing.LATE_LANDED_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", LISTING_CASES, ids=[c[0].__name__ for c in LISTING_CASES])
def test_listing_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", LISTING_CASES, ids=[c[0].__name__ for c in LISTING_CASES])
def test_listing_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_resolve_requested_and_missing(spark, sf001):
    files = read_table(spark, sf001, "landed_files")
    assert landing.resolve_snapshot(files, "2024-04-02") == "2024-04-02"
    with pytest.raises(landing.SnapshotError):
        landing.resolve_snapshot(files, "2024-04-03")
    with pytest.raises(landing.SnapshotError):
        landing.resolve_snapshot(files, "latest")


# Made-up landed CSV for the test: a dirty panel with a padded header, a
# quoted name with a comma, an NA continent and rows that silver drops.
FX1 = (
    " Country ,Year,ISO Code,Continent,Population,CO2,Coal CO2\r\n"
    "Borduria,2020,BOR,Europe,200,30.5,1.5\r\n"
    "Arcadia,2020,ARC,Europe,100,30.5,\r\n"
    "Carpania,2020,CAR,Asia,500,10.125,2\r\n"
    "Dravia,2020,DRA,Asia,50,,\r\n"
    "World,2020,,,850,71,3.5\r\n"
    "Arcadia,2021.0,ARC,Europe,0,20,\r\n"
    "Borduria,2021,BOR,Europe,,8,1\r\n"
    "Carpania,2021,CAR,Asia,300,4,\r\n"
    "Carpania,2021,CAR,Asia,500,6,\r\n"
    '"Elbonia, North",1750,ELB,NA,3,1,\r\n'
    "Dravia,1800,DRA,Asia,40,,\r\n"
    "World,1900,,,600,5,\r\n"
    ",2020,XXX,Asia,1,1,\r\n"
    "Arcadia,n.d.,ARC,Europe,1,-1,\r\n"
    "Arcadia,,ARC,Europe,1,1,\r\n"
)


def _files(spark, *items):
    import datetime as dt

    rows = [(p, dt.datetime(2024, 1, 15), len(c.encode()), bytearray(c.encode())) for p, c in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_fixture_panel_end_to_end(spark, scratch):
    files = _files(spark, ("bronze/co2/snapshot_date=2024-01-15/a.csv", FX1))
    silver, profile = landing.silver_from_csv(files, f"{scratch}/silver", as_of="2026-12-31")
    assert profile["raw_rows"] == 15 and profile["columns"] == 7
    assert silver.columns == ["country", "year", "iso_code", "continent", "population", "co2", "coal_co2"]
    assert silver.count() == 12
    counts = {r["table_name"]: r["row_count"] for r in publish.build_gold(silver, f"{scratch}/gold", "2024-01-15").collect()}
    assert counts == {
        "dim_country": 5,
        "fact_emissions": 12,
        "agg_global_emissions_by_year": 5,
        "agg_top_emitters_by_year": 9,
        "agg_emissions_per_capita": 7,
    }
    g = f"{scratch}/gold"
    dim = [tuple(r) for r in publish.read_gold(spark, g, "dim_country", "2024-01-15").orderBy("country_sk").collect()]
    assert dim == [
        ("ARC", "Arcadia", "Europe", 1),
        ("BOR", "Borduria", "Europe", 2),
        ("CAR", "Carpania", "Asia", 3),
        ("DRA", "Dravia", "Asia", 4),
        ("ELB", "Elbonia, North", None, 5),
    ]
    glob = sorted(tuple(r) for r in publish.read_gold(spark, g, "agg_global_emissions_by_year", "2024-01-15").collect())
    assert glob == [
        (1750, 1.0, 1.0, 1),
        (1800, 0.0, None, 1),
        (1900, 5.0, 5.0, 0),
        (2020, 142.12, 35.5312, 4),
        (2021, 38.0, 9.5, 3),
    ]
    top = [tuple(r) for r in publish.read_gold(spark, g, "agg_top_emitters_by_year", "2024-01-15").collect()]
    assert top == [
        (1750, 5, 1.0, 1),
        (1800, 4, 0.0, 1),
        (2020, 1, 30.5, 1),
        (2020, 2, 30.5, 1),
        (2020, 3, 10.125, 2),
        (2020, 4, 0.0, 3),
        (2021, 1, 20.0, 1),
        (2021, 3, 10.0, 2),
        (2021, 2, 8.0, 3),
    ]
    pc = sorted(tuple(r) for r in publish.read_gold(spark, g, "agg_emissions_per_capita", "2024-01-15").collect())
    assert pc == [
        (1750, 5, 0.333333),
        (1800, 4, 0.0),
        (2020, 1, 0.305),
        (2020, 2, 0.1525),
        (2020, 3, 0.02025),
        (2020, 4, 0.0),
        (2021, 3, 0.025),
    ]


def test_top_n_keeps_ties_beyond_n(spark):
    # Made-up panel: 13 countries in one year, co2 12, 12, 11, ..., 1.
    values = [12, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1]
    rows = [(f"C{i:02d}", 2020, f"C{i:02d}", None, 1.0, float(v)) for i, v in enumerate(values)]
    panel = spark.createDataFrame(rows, "country string, year long, iso_code string, continent string, population double, co2 double")
    fact = gold.star(panel, by=())[1]
    top = gold.top_emitters(fact, 10, by=()).collect()
    assert len(top) == 11 and top[-1]["total_co2"] == 3.0 and top[-1]["rank"] == 10


def test_header_collision_and_missing_columns_fail(spark, scratch):
    bad = _files(spark, ("b/snapshot_date=2024-01-15/a.csv", "country,year,CO2,co2\nA,2020,1,2\n"))
    with pytest.raises(landing.CsvReadError):
        landing.silver_from_csv(bad, f"{scratch}/s", as_of="2026-12-31")
    no_year = _files(spark, ("b/snapshot_date=2024-01-15/a.csv", "country,co2\nA,1\n"))
    with pytest.raises(ValueError):
        landing.silver_from_csv(no_year, f"{scratch}/s", as_of="2026-12-31")
    frac = _files(spark, ("b/snapshot_date=2024-01-15/a.csv", "country,year\nA,2020.5\n"))
    with pytest.raises(ValueError):
        landing.silver_from_csv(frac, f"{scratch}/s", as_of="2026-12-31")


def test_files_are_read_by_their_own_header(spark, scratch):
    files = _files(
        spark,
        ("b/snapshot_date=2024-01-15/a.csv", "country,year,co2\nA,2020,1\n"),
        ("b/snapshot_date=2024-01-15/b.csv", "co2,Year, Country \n2,2021,B\n3\n"),
    )
    out, _ = landing.silver_from_csv(files, f"{scratch}/s", as_of="2026-12-31")
    assert sorted(tuple(r) for r in out.collect()) == [("A", 2020, 1.0), ("B", 2021, 2.0)]


def test_landing_copies_bytes_and_replaces_the_date(spark, scratch):
    crlf = "a,b\r\n1,2\r\n"
    files = _files(
        spark,
        ("bronze/snapshot_date=2024-01-15/x.csv", crlf),
        ("bronze/snapshot_date=2024-01-15/empty.csv", ""),
        ("bronze/snapshot_date=2024-02-01/y.csv", "a\n1\n"),
    )
    root = f"{scratch}/bronze"
    m = landing.land_files(files, "snapshot_date=2024-01-15", root, "2024-03-01")
    assert sorted((r["file_name"], r["length"]) for r in m.collect()) == [("empty.csv", 0), ("x.csv", len(crlf))]
    target = os.path.join(root, "snapshot_date=2024-03-01")
    with open(os.path.join(target, "x.csv"), "rb") as fh:
        assert fh.read() == crlf.encode()
    landing.land_files(files, "snapshot_date=2024-02-01", root, "2024-03-05")
    landing.land_files(files, "snapshot_date=2024-02-01", root, "2024-03-01")
    csvs = sorted(f for f in os.listdir(target) if f.endswith(".csv"))
    assert csvs == ["y.csv"]
    assert os.listdir(os.path.join(root, "snapshot_date=2024-03-05"))


def test_schema_changes_and_type_inference(spark, sf001):
    changes = [tuple(r) for r in landing.snapshot_schema_changes(spark, sf001).collect()]
    assert [(str(a), str(b), c, d) for a, b, c, d in changes] == [
        ("2026-01-05", "2025-09-29", "share_global_co2", "added")
    ]
    types = {
        (r["snapshot_date"], r["column_name"]): r["inferred_type"]
        for r in landing.infer_csv_types(spark, sf001).collect()
    }
    assert types[("2026-10-05", "country")] == "string"
    assert types[("2026-10-05", "co2")] == "double"


def test_late_files_whole_days(spark):
    import datetime as dt

    # Made-up listing: one file written 20 days and 5 hours after its snapshot,
    # one on time, and one just before the next snapshot's date.
    rows = [
        ("b/snapshot_date=2024-01-01/a.csv", dt.datetime(2024, 1, 21, 5), 1),
        ("b/snapshot_date=2024-01-10/b.csv", dt.datetime(2024, 1, 10, 1), 1),
        ("b/snapshot_date=2024-01-01/c.csv", dt.datetime(2024, 1, 9, 23), 1),
        ("b/snapshot_date=latest/d.csv", dt.datetime(2024, 3, 1), 1),
    ]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long")
    got = [(r["path"], str(r["next_date"]), r["days_late"]) for r in landing.late_files(files).collect()]
    assert got == [("b/snapshot_date=2024-01-01/a.csv", "2024-01-10", 20)]


def test_fact_is_written_by_year(spark, sf0001, scratch):
    fact = gold.build_fact_emissions(spark, sf0001, scratch)
    assert fact.columns[:3] == ["snapshot_date", "country_sk", "year"]
    years = {d.removeprefix("year=") for d in os.listdir(scratch) if d.startswith("year=")}
    assert years == {str(r.year) for r in fact.select("year").distinct().collect()}
    assert fact.count() == read_table(spark, sf0001, "emission_snapshots").count()
    written = spark.read.parquet(scratch)
    cols = ["country_sk", "co2", "population"]
    assert sorted(map(tuple, written.select(*cols).collect()), key=repr) == sorted(
        map(tuple, fact.select(*cols).collect()), key=repr
    )


def test_read_skips_empty_and_header_only_files(spark):
    odd = 'Country, Year ,CO2\r\n"Elbonia, North",1990,1.5\r\n\r\nArcadia,1991\r\n"Two\nlines",NA,2\r\n'
    files = _files(
        spark,
        ("bronze/snapshot_date=2024-01-15/empty.csv", ""),
        ("bronze/snapshot_date=2024-01-15/head.csv", "country,year,co2\n"),
        ("bronze/snapshot_date=2024-01-15/a.csv", odd),
        ("bronze/snapshot_date=2024-02-01/b.csv", "country,year\nOther,2000\n"),
    )
    df = landing.read_snapshot_csv(files, "2024-01-15")
    assert df.count() == 3
    co2 = landing.CSV_COLUMNS.index("co2")
    got = sorted((r["country"], r["year"], r[co2]) for r in df.collect())
    assert got == [("Arcadia", "1991", None), ("Elbonia, North", "1990", 1.5), ("Two\nlines", None, 2.0)]


def test_read_fails_on_a_non_numeric_measure(spark):
    files = _files(spark, ("bronze/snapshot_date=2024-01-15/a.csv", "country,year,co2\nA,1990,lots\n"))
    with pytest.raises(Exception, match="non-numeric co2"):
        landing.read_snapshot_csv(files, "2024-01-15").collect()


# Made-up files: bare quotes, control characters, quoted line ends, a byte
# order mark, and a two-byte character on the 64 KB boundary.
CSV_TEXTS = [
    "a,b",
    "a,b\n1,2\n",
    "\r\n\na,b\r\n1",
    '"h\nq",b\n1,2',
    'size,b\n5" pipe,2\n3,4" x\n5,6',
    'a,b\n"x ""y"", z",2\n"",\n,""',
    "a,b\nx\u0001y,2",
    "\ufeffcountry,year\nA,1990",
    "a," + "x" * (65_535 - 2) + "é\n1,2\n",
]


def _cut(content, rng, longest):
    """Chunks of random sizes, with their offsets."""
    at, chunks = 0, []
    while at < len(content):
        size = rng.randint(1, longest)
        chunks.append((at, bytearray(content[at : at + size])))
        at += size
    return chunks


def test_failed_write_keeps_the_old_snapshot(spark, scratch):
    from pyspark.sql import functions as F

    from snaplake.sources.lake import read_snapshot, write_snapshot

    write_snapshot(spark.range(5), scratch, "2024-01-15")
    write_snapshot(spark.range(3), scratch, "2024-02-01")
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_snapshot(broken, scratch, "2024-01-15")
    assert read_snapshot(spark, scratch, "2024-01-15").count() == 5
    write_snapshot(spark.range(2), scratch, "2024-01-15")
    assert [read_snapshot(spark, scratch, d).count() for d in ("2024-01-15", "2024-02-01")] == [2, 3]
    write_snapshot(spark.range(0), scratch, "2024-01-15")
    assert read_snapshot(spark, scratch, "2024-01-15").count() == 0


def test_absent_source_leaves_the_landed_date(spark, scratch):
    from snaplake.plans.landing import land_files

    files = _files(spark, ("bronze/snapshot_date=2024-01-15/x.csv", "a\n1\n"))
    land_files(files, "snapshot_date=2024-01-15", scratch, "2024-01-15")
    with pytest.raises(ValueError, match="no file to land"):
        land_files(files, "snapshot_date=2024-01-16", scratch, "2024-01-15")
    assert os.path.exists(f"{scratch}/snapshot_date=2024-01-15/x.csv")
