"""Keep gold current as silver rows arrive.

Each micro-batch is first stored under its batch id and snapshot (a replayed
batch overwrites its own copy, so a restart never duplicates rows); then
every snapshot the batch touched is rebuilt and republished from all of its
rows seen so far, read back by partition pruning, through the same
publishing code as the batch backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.publish import GLOBAL, publish_snapshots, read_published
from ..session import work_dir
from .common import run_available, stream_table

SNAPSHOT = "snapshot_date"


def run_gold_stream(silver_stream: DataFrame, gold_root: str, seen_root: str, checkpoint: str) -> DataFrame:
    """Drain available silver rows, republishing touched snapshots; return the
    yearly global totals of every published snapshot."""
    spark = silver_stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dates = [r[SNAPSHOT] for r in batch.select(SNAPSHOT).distinct().collect()]
        if not dates:
            return
        # Stored by batch (a replay overwrites its own copy) and by snapshot,
        # so the rebuild below reads only the touched snapshots' directories.
        batch.write.mode("overwrite").partitionBy(SNAPSHOT).parquet(f"{seen_root}/batch_id={batch_id}")
        session = batch.sparkSession
        seen = (
            session.read.option("basePath", seen_root)
            .parquet(seen_root)
            .where(F.col(SNAPSHOT).isin(dates))
            .drop("batch_id")
            .withColumn(SNAPSHOT, F.col(SNAPSHOT).cast("date"))
        )
        publish_snapshots(seen, gold_root)

    q = (
        silver_stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return global_totals(spark, gold_root)


def global_totals(spark: SparkSession, gold_root: str) -> DataFrame:
    """Yearly global totals of every published gold snapshot."""
    return read_published(spark, gold_root, GLOBAL)


def gold_stream_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold kept current from ``emission_snapshots`` read as a stream."""
    base = work_dir(spark, "gold-stream")
    stream = stream_table(spark, data_dir, "emission_snapshots")
    return run_gold_stream(stream, f"{base}/gold", f"{base}/seen", f"{base}/checkpoint")
