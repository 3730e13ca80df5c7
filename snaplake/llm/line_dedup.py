"""Removing lines that many documents share.

The corpus arrives in batches. Each batch counts, per line hash, the
documents that hold the line, leaves out the hashes already known to be
common (an anti-join with the settled runs), and adds the rest as a run
sorted by hash. When a level has collected ``FAN_OUT`` runs they are merged
into one run of the next level, and hashes that reach the limit settle.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ROW, WHITE_SPACE, ascii_lower, numbered, stored

MIN_DOCUMENTS = 10
BATCHES = 4
FAN_OUT = 2


def text_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """128-bit hash of a line's key: outer white space stripped, A-Z lower-cased.
    Null for a line without a key."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(key != "", F.md5(ascii_lower(key)))


def _sorted_run(counts: DataFrame) -> DataFrame:
    return stored(counts.repartition("line").sortWithinPartitions("line"), "line-run")


@dataclass
class LineRuns:
    """Runs of (line, documents) by level, and the settled runs: lines found
    in at least ``min_documents`` documents."""

    min_documents: int = MIN_DOCUMENTS
    levels: dict[int, list[DataFrame]] = field(default_factory=dict)
    settled: list[DataFrame] = field(default_factory=list)

    def add(self, counts: DataFrame) -> None:
        """Add one batch's (line, documents), then compact full levels."""
        for run in self.settled:
            counts = counts.join(run.hint("merge"), "line", "left_anti")
        self.levels.setdefault(0, []).append(_sorted_run(counts))
        level = 0
        while len(self.levels[level]) >= FAN_OUT:
            self._merge(self.levels.pop(level), level + 1)
            level += 1

    def _merge(self, runs: list[DataFrame], level: int) -> None:
        merged = reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("documents").alias("documents"))
        merged = _sorted_run(merged)
        self.settled.append(merged.where(F.col("documents") >= self.min_documents).select("line"))
        self.levels.setdefault(level, []).append(merged.where(F.col("documents") < self.min_documents))

    def common(self) -> DataFrame:
        """Every line of at least ``min_documents`` documents so far, once."""
        rest = [run for runs in self.levels.values() for run in runs]
        self.levels = {}
        if rest:
            self._merge(rest, max(1, len(rest)))
        return reduce(DataFrame.unionByName, self.settled).distinct()


def drop_common_lines(rows: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Drop every line that at least ``min_documents`` documents hold.

    ``rows`` are numbered documents (``__row``, ``doc_id``, ``text``). A line
    repeated within a document counts once for it. Lines without a key stay.
    Returns per row the ``kept`` text, ``n_lines`` and ``n_dropped``. Rows that
    repeat an id are documents of their own, an empty table gives no rows, and
    other columns are not read, whatever their names.
    """
    rows = rows.select(ROW, "doc_id", "text")
    hashes = stored(
        rows.select(
            ROW,
            F.transform(text_lines(F.col("text")), line_hash).alias("lines"),
            F.pmod(F.xxhash64(ROW), F.lit(batches)).alias("batch"),
        ),
        "line-hashes",
    )
    runs = LineRuns(min_documents)
    for batch in range(batches):
        lines = hashes.where(F.col("batch") == batch).select(F.explode(F.array_distinct("lines")).alias("line"))
        runs.add(lines.where("line IS NOT NULL").groupBy(F.unhex("line").alias("line")).agg(F.count(F.lit(1)).alias("documents")))
    dropped = (
        hashes.select(ROW, F.posexplode("lines").alias("at", "line"))
        .where("line IS NOT NULL")
        .withColumn("line", F.unhex("line"))
        .join(runs.common(), "line", "left_semi")
        .groupBy(ROW)
        .agg(F.collect_list("at").alias("dropped"))
    )
    lines = text_lines(F.col("text"))
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    kept = F.array_join(F.transform(places, lambda i: F.get(F.col("all_lines"), i)), "\n")
    return (
        rows.join(dropped, ROW, "left")
        .withColumn("all_lines", lines)
        .select(
            ROW,
            "doc_id",
            F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept"),
            F.size("all_lines").cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        )
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_common_lines(numbered(docs, "line-documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
