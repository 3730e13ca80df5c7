"""Drawing documents that resemble a target corpus.

A text is described by its runs of one to three words, hashed into buckets.
How much likelier a bucket is in the target than in the documents gives each
document a weight. The highest weights win, after noise that makes the draw
follow the weights instead of taking the same kind of text only.

Runs of words come from one overlapped regular expression: after separators
are collapsed to single spaces, a match at every word spans the word and the
two after it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import surrogate_keys
from ..sources.tables import read_table
from .common import stored
from .word_hashes import LETTERS_AND_DIGITS, LOWER

BUCKETS = 10_000
PERCENT, LEAST_WORDS, SEED = 5, 20, "42"
# A-Z become a-z, and every byte that is no part of a word becomes a space.
SEPARATED = bytes(c if LETTERS_AND_DIGITS[c] else 0x20 for c in LOWER)
WORDS = regex.compile(rb"(?<![^ ])([^ ]++)( [^ ]++)?+( [^ ]++)?+")


def buckets_of(text: str | None, n_buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words in a text, and the bucket of each run of one to three.

    A run's checksum continues that of the run without its last word.
    """
    collapsed = b" ".join((text or "").encode().translate(SEPARATED).split())
    sums, words = [], 0
    for match in WORDS.finditer(collapsed, overlapped=True):
        first, second, third = match.groups()
        words += 1
        sums.append(total := crc32(first))
        if second:
            sums.append(total := crc32(second, total))
            if third:
                sums.append(crc32(third, total))
    return words, np.array(sums, dtype=np.int64) % n_buckets


def _scanned(texts: DataFrame, name: str, n_buckets: int) -> DataFrame:
    """``id``, number of words and buckets (packed numbers) of every text,
    stored so that texts are scanned once."""
    kind = np.uint16 if n_buckets <= 1 << 16 else np.uint32

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [buckets_of(text.as_py(), n_buckets) for text in batch.column("text")]
            columns = [batch.column("id"), pa.array([n for n, _ in found], pa.int64())]
            columns.append(pa.array([b.astype(kind).tobytes() for _, b in found], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "buckets"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, buckets binary"
    return stored(texts.mapInArrow(scan, schema), name)


def _totals(scanned: DataFrame, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs; one number per bucket reaches the driver."""
    kind = np.uint16 if n_buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                seen += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=n_buckets)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    totals = np.zeros(n_buckets, dtype=np.int64)
    counts = scanned.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counts.collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the
    target, rounded down, with one added to every count."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    ratios = ((t + 1) * (all_source + n) / ((s + 1) * (all_target + n)) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def draw_like_target(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = PERCENT, least_words: int = LEAST_WORDS,
    seed: str = SEED, n_buckets: int = BUCKETS,
) -> DataFrame:
    """Weigh documents by their likeness to ``target`` and draw the best.

    Both tables have a column ``text``; other columns are not read. Returns
    the key, ``n_features``, ``weight``, ``score`` and, for the drawn ones,
    ``rank`` from 1. ``percent`` of the documents with ``least_words`` words or
    more are drawn, and ties go to the smaller key. Null and empty texts have
    weight 0. Rows that repeat a key are weighed separately but get the same
    noise; a null key counts as an empty one. With an empty target, every
    bucket's gain comes from the documents alone.
    """
    scanned = _scanned(docs.select(F.col(f"`{key}`").alias("id"), "text"), "word-buckets", n_buckets)
    wanted = _scanned(target.select(F.lit(0).alias("id"), "text"), "target-buckets", n_buckets)
    gains = bucket_gains(_totals(scanned, n_buckets), _totals(wanted, n_buckets))
    kind = np.uint16 if n_buckets <= 1 << 16 else np.uint32

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(packed.as_buffer(), kind) for packed in batch.column("buckets")]
            columns = [batch.column("id"), batch.column("n_words"), pa.array([len(b) for b in own], pa.int64())]
            columns.append(pa.array([int(gains[b].sum()) for b in own], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    schema = f"id {scanned.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    weighed = scanned.mapInArrow(weigh, schema)
    weighed = stored(weighed.withColumn("score", F.col("weight") + noise), "weighed")
    long_enough = F.col("n_words") >= least_words
    drawn = weighed.where(long_enough).count() * percent // 100
    ranked = surrogate_keys(weighed, [long_enough.desc(), F.col("score").desc(), F.col("id").asc_nulls_last()], "rank")
    rank = F.when(long_enough & (F.col("rank") <= drawn), F.col("rank"))
    return ranked.select(F.col("id").alias(key), "n_features", "weight", "score", rank.alias("rank"))


def draw_documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and those drawn."""
    return draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
