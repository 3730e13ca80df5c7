import os
import shutil

import pytest

from snaplake.plans import orders, publish
from snaplake.sources.tables import read_table, table_path
from snaplake.streaming import silver_stream

from .compare import assert_matches_sql, assert_same_rows, duckdb_result

ORDER_CASES = [
    (orders.customer_surrogate_keys, orders.CUSTOMER_SURROGATE_KEYS_SQL),
    (orders.top_customers_by_order_year, orders.TOP_CUSTOMERS_BY_ORDER_YEAR_SQL),
    (orders.lineitem_gate_report, orders.LINEITEM_GATE_REPORT_SQL),
    (orders.orders_partitioned_by_year, orders.ORDERS_PARTITIONED_BY_YEAR_SQL),
]


@pytest.mark.parametrize("query,sql", ORDER_CASES, ids=[c[0].__name__ for c in ORDER_CASES])
def test_order_queries_match_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", ORDER_CASES, ids=[c[0].__name__ for c in ORDER_CASES])
def test_order_queries_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_partitioned_write_leaves_no_stale_years(spark, sf001, scratch):
    o = read_table(spark, sf001, "orders")
    orders.write_by_year(o, scratch)
    assert any(d.startswith("year=1995") for d in os.listdir(scratch))
    orders.write_by_year(o.where("year(o_orderdate) > 1996"), scratch)
    years = sorted(d for d in os.listdir(scratch) if d.startswith("year="))
    assert not any(d.startswith(("year=1995", "year=1996")) for d in years)
    assert spark.read.parquet(scratch).count() == o.where("year(o_orderdate) > 1996").count()


def test_gold_snapshot_rerun_and_reader_guard(spark, sf001, scratch):
    counts = {r["table_name"]: r["row_count"] for r in publish.gold_build_snapshot(spark, sf001, scratch).collect()}
    again = {r["table_name"]: r["row_count"] for r in publish.gold_build_snapshot(spark, sf001, scratch).collect()}
    assert counts == again
    latest = str(publish.published_snapshots(spark, scratch).first().snapshot_date)
    assert publish.read_gold(spark, scratch, "fact_emissions", latest).count() == counts["fact_emissions"]
    with pytest.raises(publish.NotPublishedError):
        publish.read_gold(spark, scratch, "fact_emissions", "1999-01-01")


def _silver(spark, co2):
    # Made-up silver rows of one snapshot.
    rows = [("Arcadia", 2020, "ARC", 10.0, co2), ("World", 2021, None, None, co2)]
    return spark.createDataFrame(rows, "country string, year long, iso_code string, population double, co2 double")


def test_readers_keep_their_build_and_never_see_half_of_one(spark, scratch, monkeypatch):
    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(publish.gold, "per_capita", fail)
        with pytest.raises(RuntimeError):
            publish.build_gold(_silver(spark, 1.0), scratch, "2026-01-01")
    with pytest.raises(publish.NotPublishedError):
        publish.read_gold(spark, scratch, publish.FACT, "2026-01-01")
    publish.build_gold(_silver(spark, 2.0), scratch, "2026-01-01")
    opened = publish.read_gold(spark, scratch, publish.FACT, "2026-01-01")
    publish.build_gold(_silver(spark, 3.0).where("year = 2020"), scratch, "2026-01-01")
    assert [tuple(r) for r in opened.orderBy("year").collect()] == [(1, 2020, 10.0, 2.0), (None, 2021, None, 2.0)]
    assert [tuple(r) for r in publish.read_gold(spark, scratch, publish.FACT, "2026-01-01").collect()] == [(1, 2020, 10.0, 3.0)]


def test_tables_without_rows_are_published(spark, scratch):
    counts = publish.build_gold(_silver(spark, 1.0).where("iso_code is null"), scratch, "2026-01-01")
    assert {r.table_name: r.row_count for r in counts.collect()} == dict(zip(publish.GOLD_TABLES, (0, 1, 1, 0, 0)))
    assert publish.read_gold(spark, scratch, publish.DIM, "2026-01-01").count() == 0


def test_lost_rows_are_reported(spark, sf0001, scratch):
    found = publish.gold_publish_consistency(spark, sf0001, scratch).collect()
    assert found and all((r.tables, r.counts_match, r.published) == (5, True, True) for r in found)
    silver_rows = read_table(spark, sf0001, "emission_snapshots")
    day = found[0].snapshot_date
    more = silver_rows.unionByName(silver_rows.where(silver_rows["snapshot_date"] == day).limit(1))
    assert {r.snapshot_date for r in publish.compare_with_silver(more, scratch).collect() if not r.counts_match} == {day}


def test_gold_backfill_matches_all_snapshot_queries(spark, sf001, scratch):
    from snaplake.plans import gold

    got = {
        (str(r["snapshot_date"]), r["table_name"]): r["row_count"]
        for r in publish.gold_backfill_all_snapshots(spark, sf001, scratch).collect()
    }
    expect_global = gold.global_emissions_by_year(spark, sf001).groupBy("snapshot_date").count().collect()
    for r in expect_global:
        assert got[(str(r["snapshot_date"]), "agg_global_emissions_by_year")] == r["count"]
    # A second run finds every snapshot published and writes nothing new.
    again = publish.gold_backfill_all_snapshots(spark, sf001, scratch).count()
    assert again == len(got)


def _split_by_time(spark, src_dir, name, order_col, out_dir, parts):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = read_table(spark, src_dir, name)
    tagged = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        tagged.where(F.col("__part") == i + 1).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return df.schema, paths


def test_silver_stream_equals_batch_silver(spark, sf0001, scratch):
    from snaplake.plans import landing

    got = silver_stream.silver_stream_from_landing(spark, sf0001, as_of="2026-12-31").toPandas()
    files = read_table(spark, sf0001, "landed_files")
    snapshots = [r["snapshot_date"] for r in landing.list_snapshots(spark, sf0001).where("is_iso").collect()]
    expect = []
    for d in snapshots:
        try:
            out, _ = landing.silver_from_csv(files, f"{scratch}/s", d, "2026-12-31")
        except (ValueError,):
            continue
        pdf = out.toPandas()
        pdf.insert(0, "snapshot_date", d)
        expect.append(pdf)
    import pandas as pd

    exp = pd.concat(expect, ignore_index=True).reindex(columns=got.columns)
    got["snapshot_date"] = got["snapshot_date"].astype(str)
    assert_same_rows(got, exp)
    assert {str(d) for d in got["snapshot_date"].unique()} < set(snapshots)


def test_table_path_is_under_the_data_folder(sf001):
    assert table_path(sf001, "orders").startswith(sf001)
    assert duckdb_result(sf001, "SELECT 1 AS x").iloc[0, 0] == 1
