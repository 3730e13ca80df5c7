"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept. All but the last return the
columns of ``documents``; the last returns a row for every time that the mix
takes a document, with the repetition's number in ``epoch``.

    corpus_pipeline.run(spark, "/path/to/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import decontaminate, exact_dedup, mixing, ngram_join, toxicity
from snaplake.llm.common import ROW, numbered, stored
from snaplake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half, learnt from the table of labels."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    rows = numbered(docs, "exact-documents")
    copies = exact_dedup.exact_copies(rows.select(ROW, "doc_id", exact_dedup.text_digest(F.col("text")).alias("digest")))
    return rows.join(copies.where("kept").select(ROW), ROW, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_each(numbered(docs, "near-documents")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows = numbered(docs, "clean-documents")
    return decontaminate.clean_documents(rows, read_table(spark, data_dir, "benchmark")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them. ``epoch`` replaces a column of
    that name."""
    rows = numbered(docs, "mix-documents")
    sizes = stored(rows.select(ROW, "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-rows")
    taken = mixing.mix(sizes).where("repeats > 0").select(ROW, F.col("repeats").alias("__repeats"))
    epochs = F.explode(F.sequence(F.lit(1).cast("long"), F.col("__repeats"))).alias("epoch")
    return rows.join(taken, ROW).select(*[c for c in docs.columns if c != "epoch"], epochs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
