"""CSV columns of any type, from landed chunks to the fact."""

from snaplake.plans import open_schema
from snaplake.plans.publish import DIM, FACT, read_gold

HEAD = b"Country,Year,ISO Code,CO2,"


def in_chunks(spark, contents):
    """Made-up files, in chunks of eleven bytes."""
    rows = [(f"whole/snapshot_date={d}/a.csv", at, bytearray(c[at : at + 11])) for d, c in contents.items() for at in range(0, len(c), 11)]
    return spark.createDataFrame(rows, "path string, byte_offset long, content binary")


def test_columns_are_typed_by_their_own_cells(spark, scratch):
    chunks = in_chunks(spark, {
        "2026-01-01": HEAD + b"Plants,Share,Member,Lead `Office`,Empty\nArcadia,2020,ARC,1.5,3,1,True,  North ,\nArcadia,2021.0,ARC,,4,NA,false,007,NA\n,,,2,5,-0.0,TRUE\n",
        "2026-01-02": HEAD + b"Plants\nArcadia,2020,ARC,1,many\nWorld,2020,,2,NA\n",
        "2026-01-03": HEAD + b"Plants\nArcadia,2020,ARC,much,1\n",
        "2026-01-04": b"Country,Year,CO2\nArcadia,2020,1\n",
        "2026-01-05": HEAD + b"Country SK\nArcadia,2020,ARC,1,1\n",
        "2026-01-06": HEAD + b"\nArcadia,2020,ARC,1,1\n",
        "2026-01-07": HEAD + b"Plants\nArcadia,2020,ARC,-1,1\n",
    })
    runs = {r.snapshot_date: (r.silver_rows, r.first_failure) for r in open_schema.publish_open_schema(chunks, scratch, "2026-12-31").collect()}
    assert runs == {
        "2026-01-01": (2, None), "2026-01-02": (2, None), "2026-01-03": (0, "text_co2"), "2026-01-04": (0, "missing_columns"),
        "2026-01-05": (0, "column_names"), "2026-01-06": (0, "column_names"), "2026-01-07": (0, "negative_co2"),
    }
    fact = read_gold(spark, f"{scratch}/gold", FACT, "2026-01-01")
    assert dict(fact.dtypes) == {
        "country_sk": "bigint", "year": "bigint", "co2": "double", "plants": "bigint", "share": "double", "member": "boolean",
        "lead_`office`": "string", "empty": "double",
    }
    names = ("country_sk", "year", "co2", "plants", "share", "member", "lead_`office`", "empty")
    assert sorted(tuple(r[n] for n in names) for r in fact.collect()) == [
        (1, 2020, 1.5, 3, 1.0, True, "  North ", None), (1, 2021, None, 4, None, False, "007", None),
    ]
    other = read_gold(spark, f"{scratch}/gold", FACT, "2026-01-02")
    assert dict(other.dtypes)["plants"] == "string"
    assert read_gold(spark, f"{scratch}/gold", DIM, "2026-01-02").count() == 1
    again = open_schema.publish_open_schema(chunks, scratch, "2026-12-31").collect()
    assert {r.snapshot_date: (r.silver_rows, r.first_failure) for r in again} == runs


def test_profile_counts_equal_values_once(spark):
    fact = spark.createDataFrame([(None, 0.0, "a"), (1, -0.0, "a"), (1, None, "b")], "country_sk long, x double, `n.b` string")
    fact = fact.selectExpr("date '2026-01-01' as snapshot_date", "*")
    got = {tuple(r)[1:] for r in open_schema.column_profile(fact).collect()}
    assert got == {("country_sk", "bigint", 2, 1), ("x", "double", 2, 1), ("n.b", "string", 3, 2)}
