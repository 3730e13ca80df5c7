"""Removing long passages that occur earlier in the corpus.

A byte goes if a 100-byte string around it also starts earlier: in a document
with a smaller id, or further up in the same one. Equal strings are brought
together by their anchor, the gram with the least hash inside them, so what
has to be compared meets in one shard, and texts are never compared shard by
shard. Neighbouring strings with one anchor travel as one stretch. Stretches
that are equal as a whole need no more than their first place. Where an
anchor has different surroundings, these are sorted in a suffix array per
shard (Larsson and Sadakane's refinement), in which equal strings are
neighbours with a common prefix of 100 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ROW, numbered, shuffle_partitions, stored
from .decontaminate import sorted_suffixes
from .word_hashes import BASE, BYTE_CODES, mixed, shards, text_bytes

LENGTH = 100
GRAM = 24
SHARD_BYTES = 128 << 10
CONTEXT_BYTES = 4 << 20
LAST_ID = (1 << 63) - 1
# A string reaches this far beyond its anchor on one side at least.
SIDE = (LENGTH - GRAM) // 2

# ``at`` packs a first start and a number of starts, in this order.
COUNT_BITS = 7
STRETCH_SCHEMA = "row long, doc long, at long, gram long, content long, sides int"
# Undoes a multiplication by BASE, modulo 2**64.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _range_hashes(total: np.ndarray, back: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range, from the running sum over the whole buffer.
    ``back`` takes a range's powers back to those at the buffer's beginning,
    so equal bytes have equal hashes wherever they are."""
    return mixed((total[end] - total[first]) * back[first])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All strings of ``LENGTH`` bytes of the texts, in runs that share their
    anchor: text, first start in the text, number of starts, hashes of the
    anchor and of the whole run, and 16 bits each for the anchor with the bytes
    before and after it (0 where the run doesn't reach so far)."""
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 6
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = data
    eight = np.ndarray((n,), "<u8", padded, strides=(1,)).copy()
    grams = np.zeros(n - GRAM + 1, np.uint64)
    for k in range(0, GRAM, 8):
        grams += eight[k : k + len(grams)] * BYTE_CODES[k]
    grams ^= grams >> np.uint64(32)
    grams *= BASE
    least = grams & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(grams), dtype=np.uint64)
    width, reach = LENGTH - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = least.astype(np.uint32)
    fresh = np.ones(len(anchor), dtype=bool)
    np.not_equal(anchor[1:], anchor[:-1], out=fresh[1:])
    fresh[offsets[:-1][offsets[:-1] < len(anchor)]] = True
    first = np.flatnonzero(fresh)
    text = np.searchsorted(offsets, first, side="right") - 1
    end = np.minimum(np.append(first[1:], len(anchor)), offsets[text + 1] - LENGTH + 1)
    whole = end > first
    text, first, strings = text[whole], first[whole], (end - first)[whole]
    anchor, end = anchor[first].astype(np.int64), first + strings + LENGTH - 1

    back = np.cumprod(np.full(n, INVERSE))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * np.cumprod(np.full(n, BASE)), out=total[1:])
    content = _range_hashes(total, back, first, end).view(np.int64)
    before = _range_hashes(total, back, np.maximum(anchor - SIDE, 0), anchor + GRAM)
    after = _range_hashes(total, back, anchor, np.minimum(anchor + GRAM + SIDE, n))
    before, after = (side >> np.uint64(48) | np.uint64(1) for side in (before, after))
    before[first > anchor - SIDE] = 0
    after[end < anchor + GRAM + SIDE] = 0
    sides = (before << np.uint64(16) | after).astype(np.uint32).view(np.int32)
    return text, first - offsets[text], strings, grams[anchor].view(np.int64), content, sides


def _packed(first: np.ndarray, strings: np.ndarray) -> np.ndarray:
    return first << COUNT_BITS | strings


def _unpacked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First start and number of starts."""
    return at >> COUNT_BITS, at & (1 << COUNT_BITS) - 1


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        row, doc = (batch.column(c).to_numpy() for c in ("row", "doc"))
        for a, b in shards(offsets, SHARD_BYTES):
            text, first, strings, *hashes = stretches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            columns = (row[a + text], doc[a + text], _packed(first, strings), *hashes)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "doc", "at", "gram", "content", "sides"])


def _listed(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row of every listed value, and the values."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()), lists.flatten()


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are to be compared."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        of, wanted = _listed(batch.column("wanted"))
        at, gram = (wanted.field(c) for c in ("at", "gram"))
        first, strings = _unpacked(at.to_numpy())
        begin = offsets[of] + first
        pieces = [data[a:b].tobytes() for a, b in zip(begin, begin + strings + LENGTH - 1, strict=True)]
        row, doc = (batch.column(c).take(pa.array(of)) for c in ("row", "doc"))
        columns = [row, doc, at, gram, pa.array(pieces, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "doc", "at", "gram", "bytes"])


def repeated_strings(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces in order of their place in the corpus: (piece, start) of every
    string of ``LENGTH`` bytes that an earlier piece holds, or the same one
    further up."""
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    tokens = np.zeros(int((sizes + 1).sum()) + LENGTH, np.uint16)
    for begin, piece in zip(begins, pieces, strict=True):
        tokens[begin : begin + len(piece)] = np.frombuffer(piece, np.uint8).astype(np.uint16) + 1
    # Seven bytes of 9 bits, for the end of a piece sorts before all bytes.
    packed = np.zeros(len(tokens) - 6, np.int64)
    for k in range(7):
        packed = packed << 9 | tokens[k : k + len(packed)]
    order = sorted_suffixes(packed[: int((sizes + 1).sum())], LENGTH, known=7)
    piece = np.searchsorted(begins, order, side="right") - 1
    order = order[order - begins[piece] <= sizes[piece] - LENGTH]
    view = np.lib.stride_tricks.sliding_window_view(tokens, LENGTH)
    equal = np.zeros(len(order), dtype=bool)
    for at in range(1, len(order), 50_000):
        own = order[at : at + 50_000]
        equal[at : at + len(own)] = (view[own] == view[order[at - 1 : at - 1 + len(own)]]).all(axis=1)
    group = np.cumsum(~equal)
    by_place = np.lexsort((order, group))
    later = order[by_place[1:][group[by_place][1:] == group[by_place][:-1]]]
    piece = np.searchsorted(begins, later, side="right") - 1
    return piece, later - begins[piece]


def _compare_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates(["row", "at"]).sort_values(["doc", "row", "at"], ignore_index=True)
    piece, start = repeated_strings(list(rows["bytes"]))
    order = np.lexsort((start, piece))
    piece, start = piece[order], start[order]
    fresh = np.ones(len(piece), dtype=bool)
    fresh[1:] = (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1)
    runs = np.flatnonzero(fresh)
    first = _unpacked(rows["at"].to_numpy()[piece[runs]])[0] + start[runs]
    at = _packed(first, np.diff(runs, append=len(piece)))
    return pd.DataFrame({"row": rows["row"].to_numpy()[piece[runs]], "at": at})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes of all repeated strings."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        of, repeated = _listed(batch.column("repeated"))
        first, strings = _unpacked(repeated.to_numpy())
        begin = offsets[of] + first
        edge = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + strings + LENGTH - 1, minlength=len(data) + 1)
        gone = np.cumsum(edge[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        opens[inner] = gone[inner]
        removed, spans = (np.diff(np.append(0, np.cumsum(flags))[offsets]) for flags in (gone, opens))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
        columns = [batch.column("row"), pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every repeated string of 100 bytes out of ``docs`` (``doc_id``, a
    whole number, and ``text``). Other columns are not read.

    Returns per document ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    of removed bytes) and ``kept``, the remaining bytes, or null where nothing
    was removed. Null and empty texts have none. A null id counts as the last.
    Different texts with one id are documents of their own, and so is every row
    without an id. Rows that repeat both id and text are one document and share
    its result.
    """
    rows = numbered(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "numbered-texts")
    n_bytes, digest = F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256")
    described = rows.select(F.col(ROW).alias("row"), "doc_id", n_bytes, digest)
    document = F.min("row").over(Window.partitionBy("doc_id", "text_sha256"))
    again = described.where((F.col("n_bytes") >= LENGTH) & F.col("doc_id").isNotNull()).select("row", document.alias("document"))
    again = stored(again.where("row <> document"), "repeated-rows")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc")
    texts = rows.where(F.octet_length("text") >= LENGTH).select(F.col(ROW).alias("row"), doc, "text").join(again, "row", "left_anti")
    found = texts.mapInArrow(_stretch_rows, STRETCH_SCHEMA)
    often = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    shared = stored(found.join(often, "gram", "left_semi"), "shared-stretches")
    place = F.struct("doc", "row", "at")
    firsts = stored(
        shared.groupBy("gram", "content").agg(F.min(place).alias("place"), F.max("sides").alias("sides")), "first-stretches"
    )
    # Different stretches share a string only if they agree on one side of the anchor.
    before = F.col("sides").bitwiseAND(-1 << 16)
    after = F.col("sides").bitwiseAND((1 << 16) - 1)
    sides = firsts.select("place.row", "place.at", "gram", F.explode(F.array(before, after)).alias("side")).where("side <> 0")
    several = sides.groupBy("gram", "side").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    compared = stored(sides.join(several, ["gram", "side"], "left_semi").select("row", "at", "gram").distinct(), "compared-stretches")
    later = shared.select("doc", "row", "at", "gram", "content").join(firsts.select("gram", "content", "place"), ["gram", "content"])
    later = stored(later.where(place != F.col("place")).select("row", "at"), "later-stretches")
    wanted = compared.groupBy("row").agg(F.collect_list(F.struct("at", "gram")).alias("wanted"))
    touched = wanted.join(later.select("row").distinct(), "row", "full_outer")
    affected = stored(texts.join(touched, "row"), "affected-texts")
    pieces = affected.where("wanted IS NOT NULL")
    pieces = pieces.mapInArrow(_surroundings, "row long, doc long, at long, gram long, bytes binary")
    size = compared.count() * 2 * LENGTH
    parts = max(shuffle_partitions(docs.sparkSession), size // CONTEXT_BYTES + 1)
    partly = (
        pieces.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(parts)))
        .groupBy("shard")
        .applyInPandas(_compare_shard, "row long, at long")
    )
    repeated = later.unionByName(partly).groupBy("row").agg(F.collect_list("at").alias("repeated"))
    cut = affected.select("row", "text").join(repeated, "row").mapInArrow(_cut, "row long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    by_document = described.join(again, "row", "left").withColumn("row", F.coalesce("document", "row"))
    return by_document.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"), "kept", "text_sha256"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of it without repeated passages."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    kept = F.coalesce(F.sha2("kept", 256), F.col("text_sha256"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", kept.alias("kept_sha256"))
