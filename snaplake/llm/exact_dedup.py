"""Exact deduplication through a minimal perfect hash of known digests.

Every distinct SHA-256 digest of the history owns one slot of a hash table
without gaps. A slot holds the whole digest and the locator of the document
that stays, so a lookup that lands on a slot compares all 32 bytes before it
counts as a repeat. Digests outside the history are grouped among themselves.

The table is built in shards. Digests fall into small buckets, and a bucket
stores one number, its pilot, that sends all its digests to free slots; a
bucket with a single digest stores its slot directly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ROW, numbered, shuffle_partitions, stored

SHARD_KEYS = 20_000
BUCKET_KEYS = 2
MASK = (1 << 31) - 1
PILOT_STEP = 1_640_531_527

SLOTS_SCHEMA = (
    "shard long, bucket long, pilot long, shard_keys long, heads_bucket boolean, slot long, "
    "digest string, keep_id long, keep_row long, group_size long"
)


@dataclass(frozen=True)
class DigestIndex:
    """A perfect hash table: ``slots`` has a row per digest, ``shards`` and
    ``buckets`` (per shard) are the moduli that a lookup needs."""

    slots: DataFrame
    shards: int
    buckets: int


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, in hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _word(digest: Column, k: int) -> Column:
    """The digest's ``k``-th group of 32 bits, as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def _place(start: np.ndarray, step: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """Slots of the digests of a bucket (rows) under each pilot (columns)."""
    mixed = (start[:, None] & MASK) ^ (pilots[None, :] * PILOT_STEP & MASK)
    return ((mixed * ((step[:, None] & MASK) | 1)) >> 20) % n


def _fill_shard(keys: pd.DataFrame) -> pd.DataFrame:
    """Give every digest of one shard a slot of its own, from 0 without gaps."""
    keys = keys.sort_values("digest", ignore_index=True)
    n = len(keys)
    start = np.array([int(d[16:24], 16) for d in keys["digest"]], dtype=np.int64)
    step = np.array([int(d[24:32], 16) for d in keys["digest"]], dtype=np.int64)
    order = np.argsort(keys["bucket"].to_numpy(), kind="stable")
    _, first, sizes = np.unique(keys["bucket"].to_numpy()[order], return_index=True, return_counts=True)
    free = np.ones(n, dtype=bool)
    slot, pilot, heads = np.empty(n, np.int64), np.empty(n, np.int64), np.zeros(n, bool)
    heads[order[first]] = True
    for b in np.argsort(-sizes, kind="stable"):
        own = order[first[b] : first[b] + sizes[b]]
        if len(own) == 1:
            break
        at = 0
        while True:
            pilots = np.arange(at, at + 128)
            places = _place(start[own], step[own], pilots, n)
            ordered = np.sort(places, axis=0)
            fits = free[places].all(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
            if fits.any():
                hit = int(np.argmax(fits))
                slot[own], pilot[own] = places[:, hit], at + hit
                free[places[:, hit]] = False
                break
            at += 128
    alone = order[first[sizes == 1]]
    slot[alone] = np.flatnonzero(free)
    pilot[alone] = -1 - slot[alone]
    return keys.assign(slot=slot, pilot=pilot, heads_bucket=heads, shard_keys=n)[
        [c.split()[0] for c in SLOTS_SCHEMA.split(", ")]
    ]


def group_digests(rows: DataFrame) -> DataFrame:
    """Per distinct digest: the row that stays (largest ``doc_id``, null below
    all others, then largest row number) and the number of rows."""
    return (
        rows.groupBy("digest")
        .agg(F.max(F.struct("doc_id", ROW)).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("keep.doc_id").alias("keep_id"), F.col(f"keep.{ROW}").alias("keep_row"), "group_size")
    )


def build_index(groups: DataFrame) -> DigestIndex:
    """Hash table over ``groups`` (distinct digests, see ``group_digests``)."""
    groups = stored(groups, "digests")
    shards = max(groups.count() // SHARD_KEYS + 1, shuffle_partitions(groups.sparkSession))
    buckets = max(1, groups.count() // (shards * BUCKET_KEYS))
    keyed = groups.withColumn("shard", _word(F.col("digest"), 0) % shards).withColumn(
        "bucket", _word(F.col("digest"), 1) % buckets
    )
    slots = stored(keyed.groupBy("shard").applyInPandas(_fill_shard, SLOTS_SCHEMA), "digest-slots")
    return DigestIndex(slots, shards, buckets)


def match_index(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``keep_id``, ``keep_row`` and ``group_size`` to rows with a digest.

    Rows whose digest fills its slot byte for byte belong to that slot's
    group. All others are new: they are grouped by digest among themselves.
    """
    digest = F.col("digest")
    pilots = index.slots.where("heads_bucket").select("shard", "bucket", "pilot", "shard_keys")
    mixed = (_word(digest, 2).bitwiseAND(MASK)).bitwiseXOR((F.col("pilot") * PILOT_STEP).bitwiseAND(MASK))
    hashed = F.shiftright(mixed * _word(digest, 3).bitwiseAND(MASK).bitwiseOR(1), 20) % F.col("shard_keys")
    placed = (
        rows.withColumn("shard", _word(digest, 0) % index.shards)
        .withColumn("bucket", _word(digest, 1) % index.buckets)
        .join(pilots, ["shard", "bucket"], "left")
        .withColumn("slot", F.when(F.col("pilot") < 0, -1 - F.col("pilot")).otherwise(hashed))
        .drop("bucket", "pilot", "shard_keys")
    )
    filled = index.slots.select(
        "shard", "slot", F.col("digest").alias("slot_digest"), "keep_id", "keep_row", "group_size"
    )
    found = placed.join(filled, ["shard", "slot"], "left")
    known = F.col("slot_digest").eqNullSafe(digest)
    out = [ROW, "doc_id", "digest", "keep_id", "keep_row", "group_size"]
    new = found.where(~known).select(ROW, "doc_id", "digest")
    return found.where(known).select(out).unionByName(new.join(group_digests(new), "digest").select(out))


def exact_copies(rows: DataFrame) -> DataFrame:
    """Group equal texts of numbered rows (``__row``, ``doc_id``, ``digest``).

    Of equal texts, the row with the largest ``doc_id`` stays; a null id is
    the smallest, and of rows that repeat an id the last numbered one stays.
    Returns every row with its group's ``keep_id``, ``group_size`` and whether
    it is ``kept``. An empty table gives an empty result.
    """
    copies = match_index(rows, build_index(group_digests(rows)))
    return copies.withColumn("kept", F.col(ROW) == F.col("keep_row"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the equal document that stays."""
    docs = read_table(spark, data_dir, "documents")
    rows = numbered(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digest-rows")
    return exact_copies(rows).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
