"""Snapshot-scoped storage: ``<root>/snapshot_date=<D>/`` directories.

Every layer keeps full snapshots side by side. Writing a snapshot replaces
that snapshot's directory only (a static overwrite of exactly that path), so
other dates are never touched and a rerun leaves a single copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.paths import SNAPSHOT_PREFIX

SNAPSHOT_COLUMN = SNAPSHOT_PREFIX.removesuffix("=")
SUCCESS_MARKER = "_SUCCESS"


def snapshot_dir(root: str, date: str) -> str:
    """Directory of snapshot ``date`` under a table root."""
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{date}"


def write_snapshot(df: DataFrame, root: str, date: str) -> str:
    """Write unpartitioned Parquet as snapshot ``date``, replacing only it.

    The rows are staged and take the old snapshot's place when all are
    written, so a write that fails leaves the old snapshot as it was.
    """
    path = snapshot_dir(root, date)
    written = Observation()
    staged = df.observe(written, F.count(F.lit(1)).alias("rows")).withColumn(SNAPSHOT_COLUMN, F.lit(date))
    writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(SNAPSHOT_COLUMN).parquet(root)
    if not written.get["rows"]:
        # Without rows there is no partition to replace: leave an empty table.
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Write a new folder with a directory per value of ``by``, and return the
    rows as written.

    An existing folder is never replaced: a new version of a table gets a folder
    of its own, so readers of the old one aren't disturbed and no stale values
    survive. A rebalance (not a plain repartition by value) lets adaptive
    execution split a hot value over several tasks and merge small ones.
    """
    df.hint("rebalance", *by).write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[f"`{c.replace('`', '``')}`" for c in df.columns])


def read_snapshot(spark: SparkSession, root: str, date: str, schema: StructType | None = None) -> DataFrame:
    """Read one snapshot directory."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snapshot_dir(root, date))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a directory (a table of part files)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def directory_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and bytes of every file that lies directly in a directory, hidden
    and empty ones included."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [(f.getPath().getName(), f.getLen()) for f in listed if f.isFile()]
