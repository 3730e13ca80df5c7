"""Linking documents that share most of their word sequences.

A document is the set of its distinct five-word shingles; two documents link
at a Jaccard similarity of 0.8 or more. Equal sets are one class from the
start. Other candidates meet in tiles: documents that agree on a band of
min-hashes. Within a tile, sizes are sorted so that each set meets only sets
within the size band that the threshold allows. Bitmaps of hashed shingles
bound the overlap from above by their differing bits, and only pairs that
pass are intersected exactly.

A band agrees with probability similarity**5, so a pair at 0.8 misses all 64
bands in about one of 10**11 cases, at every corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ROW, numbered, stored
from .components import connected_components
from .word_hashes import BASE, NOT_WHITE_SPACE, hash_words, mixed, shards, text_bytes

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_HASHES = 64, 5
# Most near copies agree on one of the first bands, and tiles whose documents
# are linked already are not compared again.
FIRST_BANDS = 8
TILE_SHINGLES = 1_500_000
BITS_PER_SHINGLE = 8
CHUNK = 1 << 17

_random = np.random.default_rng(29)
FLIPS = _random.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32)
FACTORS = _random.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after the other,
    and the texts' offsets in them."""
    words, starts = hash_words(data, offsets, NOT_WHITE_SPACE)
    sizes = np.diff(starts)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = starts[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = starts[text + 1] - first
    total = np.zeros(len(first), np.uint64)
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    for k in range(SHINGLE_WORDS):
        total = total * BASE + np.where(left > k, padded[first + k], np.uint64(k))
    hashes = mixed(total)
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint16 if len(sizes) < 1 << 16 else np.int64), kind="stable")]
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], np.searchsorted(text[fresh], np.arange(len(sizes) + 1))


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One key per band for each set (rows); sets must not be empty."""
    low = np.empty((len(starts) - 1, BANDS * BAND_HASHES), np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    at = 0
    while at < len(starts) - 1:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK, side="right")) - 1)
        part, begins = short[starts[at] : starts[end]], starts[at:end] - starts[at]
        for k in range(BANDS * BAND_HASHES):
            low[at:end, k] = np.minimum.reduceat((part ^ FLIPS[k]) * FACTORS[k], begins)
        at = end
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(low), BANDS)).copy()
    for k in range(BAND_HASHES):
        keys = mixed(keys * BASE + low[:, k::BAND_HASHES][:, :BANDS])
    return keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit digest and band keys of each document's set."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in shards(offsets):
            hashes, starts = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            size = np.diff(starts)
            full = np.flatnonzero(size)
            digest = np.zeros((2, b - a), np.uint64)
            keys: list[np.ndarray | None] = [None] * (b - a)
            if len(full):
                for k, values in enumerate((hashes, mixed(hashes ^ BASE))):
                    digest[k, full] = np.add.reduceat(values, starts[full])
                for i, own in zip(full, band_keys(hashes, np.append(starts[full], len(hashes))).view(np.int64), strict=True):
                    keys[i] = own
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(n).slice(a, b - a) for n in (ROW, "doc_id")],
                    pa.array(size.astype(np.int64)),
                    *[pa.array(d.view(np.int64)) for d in digest],
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=[ROW, "doc_id", "n_shingles", "d1", "d2", "keys"],
            )


def _set_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in shards(offsets):
            hashes, starts = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            sets = [hashes[x:y].tobytes() for x, y in zip(starts, starts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(ROW).slice(a, b - a), pa.array(sets, pa.binary())], names=[ROW, "shingles"])


def links_within(rows: np.ndarray, groups: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the groups of a tile, as far as its pairs are similar.
    Every pair of documents in different groups is tested, or its groups have
    been joined by another pair."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, group = sizes[order], np.unique(groups[order], return_inverse=True)[1]
    bits = 1 << max(6, int(sizes[-1] * BITS_PER_SHINGLE - 1).bit_length())
    while bits > 4096 and bits // 8 * len(sets) > 64 << 20:
        bits //= 2
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for i, s in enumerate(order):
        places = (sets[s] & np.uint64(bits - 1)).astype(np.int64)
        flags = np.zeros(bits, dtype=bool)
        flags[places] = True
        maps[i] = np.packbits(flags)
    maps = maps.view(np.uint64)
    found = []
    for i in range(len(sets)):
        end = np.searchsorted(sizes, sizes[i] * 100 // PERCENT, side="right")
        others = i + 1 + np.flatnonzero(group[i + 1 : end] != group[i])
        if not len(others):
            continue
        differ = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[others] + sizes[i]
        # Sets differ in as many shingles as their bitmaps in bits, at least.
        likely = (100 + PERCENT) * (both - differ) >= 2 * PERCENT * both
        for j in others[likely][np.argsort(differ[likely], kind="stable")]:
            if group[j] == group[i]:
                continue
            large, small = sets[order[j]], sets[order[i]]
            place = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int(np.count_nonzero(large[place] == small))
            if 100 * common >= PERCENT * (sizes[i] + sizes[j] - common):
                found.append((int(rows[order[i]]), int(rows[order[j]])))
                group[group == group[j]] = group[i]
    return found


def _link_tile(tile: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
    return pd.DataFrame(links_within(tile[ROW].to_numpy(), tile["label"].to_numpy(), sets), columns=["a", "b"], dtype="int64")


def _tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Tiles of rows that share a key, where not all are linked already."""
    members = members.join(labels.withColumnRenamed("node", ROW), ROW, "left").withColumn("label", F.coalesce("label", ROW))
    open_keys = (
        members.groupBy("key")
        .agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.sum("n_shingles").alias("shingles"),
            F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64(ROW)).alias("digest"),
        )
        .where("low < high")
        .groupBy("members", "digest", "shingles")  # the same documents often meet under several keys
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("shingles") / TILE_SHINGLES).cast("int").alias("parts"))
    )
    # A large tile is cut in parts, and every two parts meet in a tile.
    part = F.pmod(F.xxhash64(F.lit(3), ROW), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return (
        members.join(open_keys, "key")
        .select("key", ROW, "label", part.alias("part"), other)
        .select("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), ROW, "label")
    )


def near_copies(rows: DataFrame) -> DataFrame:
    """Group numbered documents (``__row``, ``doc_id``, ``text``) by links.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased. A document of fewer than five words has them all as its one
    shingle; one without words has none and links with nothing. Returns each
    row with ``n_shingles``, the ``component`` (a row number) and its smallest
    ``component_id`` (a ``doc_id``, null only if all are). Ids are whole numbers
    or texts; rows that repeat one are linked like any others. An empty table
    gives no rows, and other columns are not read.
    """
    schema = f"{ROW} long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_shingles long, d1 long, d2 long, keys array<long>"
    texts = rows.select(ROW, "doc_id", "text")
    sets = stored(texts.mapInArrow(_describe, schema), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("d1", "d2", "n_shingles").agg(F.min(ROW).alias("first"))
    classes = stored(classes, "set-classes")
    keys = sets.join(classes.select(F.col("first").alias(ROW)), ROW, "left_semi").select(
        ROW, "n_shingles", F.posexplode("keys").alias("band", "key")
    )
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(keys.join(shared, "key", "left_semi"), "shared-bands")
    # The rows to compare grow with the corpus, so they are never broadcast.
    wanted = rows.select(ROW, "text").join(members.select(ROW).distinct().hint("merge"), ROW).select(ROW, "text")
    shingles = stored(wanted.mapInArrow(_set_bytes, f"{ROW} long, shingles binary"), "compared-sets")
    links, labels = None, classes.sparkSession.createDataFrame([], "node long, label long")
    for bands in (F.col("band") < FIRST_BANDS, F.col("band") >= FIRST_BANDS):
        tiles = _tiles(members.where(bands), labels).join(shingles, ROW)
        new = stored(tiles.groupBy("key", "x", "y").applyInPandas(_link_tile, "a long, b long"), "near-links")
        links = new if links is None else links.unionByName(new)
        labels = connected_components(links)
    placed = (
        sets.drop("keys")
        .join(classes, ["d1", "d2", "n_shingles"], "left")
        .withColumn("node", F.coalesce("first", ROW))
        .join(labels, "node", "left")
        .select(ROW, "doc_id", "n_shingles", F.coalesce("label", "node").alias("component"))
    )
    placed = stored(placed, "near-copies")
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component")


def one_of_each(rows: DataFrame) -> DataFrame:
    """Numbered documents with one row of each group: the component's own row."""
    kept = near_copies(rows).where(F.col(ROW) == F.col("component"))
    return rows.join(kept.select(ROW), ROW, "left_semi")


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copies(numbered(docs, "near-documents")).select("doc_id", "n_shingles", "component_id")
