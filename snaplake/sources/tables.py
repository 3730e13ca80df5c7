"""Reading named Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table lazily; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
