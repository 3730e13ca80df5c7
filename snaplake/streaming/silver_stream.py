"""Turn newly landed CSV files into silver snapshots, continuously.

Each micro-batch of landed files is stored under its batch id and snapshot
(replays overwrite their own copy); files under non-ISO snapshot directories
are ignored. Every valid ISO snapshot the batch touched is then
rebuilt in full from all of its files seen so far (the newest copy of each
path), through the batch silver job, and its outcome is recorded: published,
or the rule that failed. A failing snapshot writes nothing, and the final
table holds only snapshots whose latest outcome is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.paths import iso_date, snapshot_of_path
from ..operators.columns import ColumnError
from ..operators.quality import QualityError
from ..plans.landing import CSV_COLUMNS, CsvReadError, silver_from_csv
from ..session import work_dir
from .common import run_available, stream_table

SNAPSHOT = "snapshot_date"
FAILURES = (QualityError, CsvReadError, ColumnError)


def latest_copies(files: DataFrame) -> DataFrame:
    """The newest landed copy of every path (one window group per path)."""
    w = Window.partitionBy("path").orderBy(F.col("modification_time").desc(), F.col("batch_id").desc())
    return files.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "batch_id")


def run_silver_stream(
    landed_stream: DataFrame, silver_root: str, work: str, checkpoint: str, as_of: str | None = None
) -> DataFrame:
    spark = landed_stream.sparkSession
    seen_root, status_root = f"{work}/landed", f"{work}/status"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tagged = batch.withColumn("__snapshot", iso_date(snapshot_of_path(F.col("path"))).cast("string"))
        tagged = tagged.where(F.col("__snapshot").isNotNull())
        dates = sorted(r["__snapshot"] for r in tagged.select("__snapshot").distinct().collect())
        if not dates:
            return
        # Stored by batch (replays overwrite their own copy) and by snapshot,
        # so each rebuild reads only its snapshot's files.
        tagged.write.mode("overwrite").partitionBy("__snapshot").parquet(f"{seen_root}/batch_id={batch_id}")
        seen = (
            session.read.option("basePath", seen_root)
            .parquet(seen_root)
            .where(F.col("__snapshot").cast("string").isin(dates))
            .drop("__snapshot")
        )
        files = latest_copies(seen)
        outcomes = []
        for d in dates:
            try:
                silver_from_csv(files, silver_root, d, as_of)
                outcomes.append((d, "published", None))
            except FAILURES as err:
                outcomes.append((d, "failed", str(err)))
        status = session.createDataFrame(outcomes, "snapshot_date string, status string, reason string")
        (
            status.repartition(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT)
            .parquet(status_root)
        )

    q = (
        landed_stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return published_silver(spark, silver_root, status_root)


def published_silver(spark: SparkSession, silver_root: str, status_root: str) -> DataFrame:
    """All rows of snapshots whose latest outcome is published, tagged with
    the snapshot date; columns a snapshot lacks are null."""
    status = spark.read.parquet(status_root).where(F.col("status") == "published")
    ok = status.select(F.col(SNAPSHOT).cast("date").alias(SNAPSHOT))
    if ok.isEmpty():
        types = ("string" if c in ("country", "iso_code", "continent") else "long" if c == "year" else "double" for c in CSV_COLUMNS)
        names = ["country", "year", *(c for c in CSV_COLUMNS if c not in ("country", "year"))]
        kinds = dict(zip(CSV_COLUMNS, types, strict=True))
        return spark.createDataFrame([], ", ".join([f"{SNAPSHOT} date", *(f"{c} {kinds[c]}" for c in names)]))
    rows = spark.read.option("mergeSchema", "true").parquet(silver_root).withColumn(
        SNAPSHOT, F.col(SNAPSHOT).cast("date")
    )
    rows = rows.join(ok, SNAPSHOT, "left_semi")
    cols = [F.col(c) if c in rows.columns else F.lit(None).cast("string" if c in ("country", "iso_code", "continent") else "double").alias(c)
            for c in CSV_COLUMNS if c != "year"]
    return rows.select(SNAPSHOT, cols[0], F.col("year").cast("long").alias("year"), *cols[1:])


def silver_stream_from_landing(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Silver snapshots kept current from ``landed_files`` read as a stream."""
    base = work_dir(spark, "silver-stream")
    stream = stream_table(spark, data_dir, "landed_files")
    return run_silver_stream(stream, f"{base}/silver", f"{base}/work", f"{base}/checkpoint", as_of)
