"""The generic operators applied to large business facts (orders, lineitem,
customer): gap-free keys for a big dimension, top-N with ties on the largest
fact, the gate's rule kinds as a report, and a year-partitioned write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import surrogate_keys
from ..operators.metrics import top_n_with_ties
from ..operators.quality import expect_non_empty, expect_true, first_failure, violation_counts
from ..session import work_dir
from ..sources.tables import read_table

TOP_N = 10


def customer_keys(customer: DataFrame) -> DataFrame:
    """Keys 1..n in name order (nulls last), ties by customer key; numbered
    across range partitions, never in one task."""
    keyed = surrogate_keys(
        customer.select("c_custkey", "c_name"),
        [F.col("c_name").asc_nulls_last(), F.col("c_custkey").asc_nulls_last()],
        "customer_sk",
    )
    return keyed.select("c_custkey", "customer_sk")


def spend_cents(price) -> F.Column:
    """A price in whole cents, rounded per row."""
    return F.round(price * 100).cast("long")


def top_customers(orders: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per order year, the customers with the ``n`` highest distinct spend
    totals (in cents), ties included."""
    o = orders.where(F.col("o_orderdate").isNotNull() & F.col("o_custkey").isNotNull())
    totals = o.groupBy(F.year("o_orderdate").cast("long").alias("year"), "o_custkey").agg(
        F.coalesce(F.sum(spend_cents(F.col("o_totalprice"))), F.lit(0)).cast("long").alias("spend_cents")
    )
    top = top_n_with_ties(totals, ["year"], "spend_cents", n)
    return top.select("year", "o_custkey", "spend_cents", "rank")


def lineitem_rules():
    """The gate's rule kinds on lineitem, in reporting order."""
    ship = F.col("l_shipdate")
    return [
        expect_non_empty("empty"),
        expect_true("null_orderkey", F.col("l_orderkey").isNull()),
        expect_true("null_shipdate", ship.isNull()),
        expect_true("ship_year_out_of_range", ship.isNotNull() & ((F.year(ship) < 1992) | (F.year(ship) > 2026))),
        expect_true("negative_quantity", F.col("l_quantity") < 0),
    ]


def lineitem_report(lineitem: DataFrame) -> DataFrame:
    """One row of violation counts and the first failing rule; never raises."""
    rules = lineitem_rules()
    counts = violation_counts(lineitem, rules)
    return counts.select(
        F.col("empty").alias("row_count"),
        "null_orderkey",
        "null_shipdate",
        "ship_year_out_of_range",
        "negative_quantity",
        first_failure(rules).alias("first_failure"),
    )


def write_by_year(orders: DataFrame, target: str) -> DataFrame:
    """Write every order once, partitioned by order year (null years in their
    own partition), replacing the whole target; return rows per year as read
    back from what was written."""
    spark = orders.sparkSession
    with_year = orders.withColumn("year", F.year("o_orderdate").cast("long"))
    writer = with_year.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("year").parquet(target)
    written = spark.read.parquet(target)
    return written.groupBy(F.col("year").cast("long").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------- queries over a data folder


def customer_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free customer keys in name order."""
    return customer_keys(read_table(spark, data_dir, "customer"))


def top_customers_by_order_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest distinct customer spend totals per order year, with ties."""
    return top_customers(read_table(spark, data_dir, "orders"))


def lineitem_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate rule violations on lineitem as counts."""
    return lineitem_report(read_table(spark, data_dir, "lineitem"))


def orders_partitioned_by_year(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Orders written partitioned by year; rows per written year."""
    return write_by_year(read_table(spark, data_dir, "orders"), target or work_dir(spark, "orders_by_year"))


# ------------------------------------------- reference SQL (DuckDB dialect)

CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT c_custkey, CAST(row_number() OVER (ORDER BY c_name NULLS LAST, c_custkey) AS BIGINT) AS customer_sk
FROM customer"""

TOP_CUSTOMERS_BY_ORDER_YEAR_SQL = """
WITH t AS (SELECT CAST(year(o_orderdate) AS BIGINT) AS year, o_custkey,
                  CAST(coalesce(sum(CAST(round(o_totalprice * 100) AS BIGINT)), 0) AS BIGINT) AS spend_cents
           FROM orders WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY spend_cents DESC) AS BIGINT) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10"""

LINEITEM_GATE_REPORT_SQL = """
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) FILTER (WHERE l_orderkey IS NULL) AS BIGINT) AS null_orderkey,
         CAST(count(*) FILTER (WHERE l_shipdate IS NULL) AS BIGINT) AS null_shipdate,
         CAST(count(*) FILTER (WHERE year(l_shipdate) < 1992 OR year(l_shipdate) > 2026) AS BIGINT)
           AS ship_year_out_of_range,
         CAST(count(*) FILTER (WHERE l_quantity < 0) AS BIGINT) AS negative_quantity
  FROM lineitem)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN null_orderkey > 0 THEN 'null_orderkey'
               WHEN null_shipdate > 0 THEN 'null_shipdate' WHEN ship_year_out_of_range > 0 THEN 'ship_year_out_of_range'
               WHEN negative_quantity > 0 THEN 'negative_quantity' END AS first_failure
FROM c"""

ORDERS_PARTITIONED_BY_YEAR_SQL = """
SELECT CAST(year(o_orderdate) AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS rows FROM orders GROUP BY ALL"""
