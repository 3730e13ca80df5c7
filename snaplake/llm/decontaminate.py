"""Finding benchmark passages in training documents with suffix arrays.

Documents are read in shards of a few megabytes. The suffixes of a shard's
words are sorted as far as a window is long, by doubling: groups of suffixes
with equal beginnings are refined by the rank of what follows. Every suffix of
every benchmark item is then located by binary search. Neighbouring hits join
into longest verbatim matches, with their places in item and document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ROW, numbered
from .word_hashes import LETTERS_AND_DIGITS, hash_words, shards, text_bytes

WINDOW = 10
# Benchmark text that one pass over the documents searches for; more text
# takes more passes.
PASS_BYTES = 16 << 20

FOUND_SCHEMA = (
    "n_words long, hits array<struct<first:long,end:long>>, items array<string>, "
    "longest struct<words:long,at:long,item:string,item_at:long>"
)


def sorted_suffixes(tokens: np.ndarray, depth: int, known: int = 1) -> np.ndarray:
    """Start positions of all suffixes, in the order of their first ``depth``
    tokens at least. A token may itself stand for the ``known`` tokens from its
    place on."""
    order = np.argsort(tokens, kind="stable")
    n = len(tokens)
    value = tokens[order]
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = value[1:] != value[:-1]
    rank = np.zeros(n + 1, dtype=np.int64)
    while True:
        # A group's rank is the position after its first suffix; 0 is past the end.
        rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(1, n + 1), 0))
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        at = np.flatnonzero(tied)
        if known >= depth or not len(at):
            return order
        suffix = order[at]
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + known, n)]
        by_key = np.argsort(key, kind="stable")
        order[at], key = suffix[by_key], key[by_key]
        fresh[at[1:]] |= key[1:] != key[:-1]
        known *= 2


def _first_not_before(tokens: np.ndarray, order: np.ndarray, queries: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all queries at once: the first suffix that doesn't
    sort before the query or, with ``after``, that sorts after all its matches."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order), np.int64)
    padded = np.append(tokens, np.zeros(queries.shape[1], tokens.dtype))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        start = order[np.minimum(middle, len(order) - 1)]
        before, tied = np.zeros(len(queries), bool), open_.copy()
        for k in range(queries.shape[1]):
            own = np.flatnonzero(tied & (k < sizes))
            if not len(own):
                break
            word = padded[start[own] + k]
            before[own] = word < queries[own, k]
            tied[own] = word == queries[own, k]
        if after:
            before |= tied
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


@dataclass(frozen=True)
class TestSuffixes:
    """Windows of all items: their words (rows filled up with 0), sizes, item
    numbers and names (None where an item has none) and places in the items."""

    words: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray
    items: np.ndarray
    at: np.ndarray


def test_suffixes(names: list[str | None], texts: pa.Array, window: int) -> TestSuffixes:
    """Every suffix of each item that fills a window. A shorter item has one
    window of all its words, an item without words has none."""
    data, offsets = text_bytes(texts)
    hashes, starts = hash_words(data, offsets, LETTERS_AND_DIGITS)
    rows, sizes, numbers, items, at = [], [], [], [], []
    for n, name in enumerate(names):
        own = hashes[starts[n] : starts[n + 1]]
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            rows.append(np.pad(own[k : k + size], (0, window - size)))
            sizes.append(size)
            numbers.append(n)
            items.append(name)
            at.append(k)
    words = np.array(rows, dtype=np.uint64).reshape(-1, window)
    return TestSuffixes(
        words, np.array(sizes, np.int64), np.array(numbers, np.int64), np.array(items, dtype=object), np.array(at, np.int64)
    )


def _search(tokens: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``tokens`` of all occurrences, and the window found there."""
    order = sorted_suffixes(tokens, tests.words.shape[1])
    low = _first_not_before(tokens, order, tests.words, tests.sizes, after=False)
    high = _first_not_before(tokens, order, tests.words, tests.sizes, after=True)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return order[np.repeat(low, count) + within], which


def _runs(values: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of runs in which ``values`` rise by at most 1 and
    the other arrays stay equal."""
    breaks = np.diff(values) > 1
    for x in same:
        breaks |= x[1:] != x[:-1]
    cut = np.flatnonzero(breaks)
    return np.concatenate(([0], cut + 1)), np.concatenate((cut, [len(values) - 1]))


def _describe(place: np.ndarray, which: np.ndarray, tests: TestSuffixes) -> dict:
    """Hit stretches, items and longest match of one document."""
    ends = place + tests.sizes[which]
    hit = np.unique(np.concatenate([np.arange(a, b) for a, b in set(zip(place.tolist(), ends.tolist(), strict=True))]))
    first, last = _runs(hit)
    number, shift = tests.numbers[which], place - tests.at[which]
    order = np.lexsort((place, shift, number))
    a, b = _runs(place[order], shift[order], number[order])
    words = ends[order][b] - place[order][a]
    # Of equally long matches, one with a named item, by name and place.
    names = tests.items[which]
    longest = order[a[words == words.max()]]
    start = min(longest, key=lambda k: (names[k] is None, names[k] or "", shift[k], place[k]))
    return {
        "hits": [{"first": int(x), "end": int(y) + 1} for x, y in zip(hit[first], hit[last], strict=True)],
        "items": sorted(set(names) - {None}),
        "longest": {
            "words": int(words.max()), "at": int(place[start]), "item": names[start],
            "item_at": int(tests.at[which[start]]),
        },
    }


def _searcher(tests: TestSuffixes, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            n_words, found = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
            for a, b in shards(offsets):
                hashes, starts = hash_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], LETTERS_AND_DIGITS)
                n_words[a:b] = np.diff(starts)
                if not len(hashes) or not len(tests.items):
                    continue
                # A 0 after each text keeps matches inside documents.
                place, which = _search(np.insert(hashes, starts[1:], 0), tests)
                if not len(place):
                    continue
                begins = starts[:-1] + np.arange(b - a)
                doc = np.searchsorted(begins, place, side="right") - 1
                order = np.argsort(doc, kind="stable")
                docs, first = np.unique(doc[order], return_index=True)
                for d, own in zip(docs, np.split(order, first[1:]), strict=True):
                    found[a + d] = _describe(place[own] - begins[d], which[own], tests)
            rows = [{"n_words": int(n), **(x or {"hits": [], "items": [], "longest": None})} for n, x in zip(n_words, found, strict=True)]
            fields = pa.schema([f for f in schema if f.name in ("n_words", "hits", "items", "longest")])
            new = pa.Table.from_pylist(rows, schema=fields)
            kept = [batch.column(f.name) for f in schema if f.name not in fields.names]
            yield from pa.Table.from_arrays([*kept, *new.columns], schema=schema).to_batches()

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Find every window of ``window`` benchmark words in the documents.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    ``benchmark`` has ``item_id`` and ``text``; null and empty texts have no
    words on either side. Returns per document ``n_words``, the hit stretches
    of words (``hits``), the ``items`` found and the ``longest`` match. Documents
    may lack or share a ``key``; each has a row of its own. Items without an id
    are searched like all others, but ``items`` can't name them.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    source = docs.select(key, "text")
    if passes > 1 and key != ROW:
        source = numbered(source, "searched-documents")
    document = source.drop("text")
    schema = StructType([*document.schema, *StructType.fromDDL(FOUND_SCHEMA)])
    results = []
    for n in range(passes):
        item = F.xxhash64("item_id", F.when(F.col("item_id").isNull(), F.col("text")))
        part = benchmark.where(F.pmod(item, F.lit(passes)) == n)
        items = part.select(F.col("item_id").cast("string").alias("item"), "text").collect()
        tests = test_suffixes([r.item for r in items], pa.array([r.text for r in items], pa.string()), window)
        results.append(source.mapInArrow(_searcher(tests, to_arrow_schema(schema)), schema))
    if passes == 1:
        return results[0]
    # Of equally long matches, the one that a single pass would name.
    longest = F.col("longest")
    place = F.struct(-longest["words"], longest["item"].isNull(), longest["item"], longest["at"] - longest["item_at"], longest["at"])
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy(document.columns)
        .agg(
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.min_by("longest", F.when(longest.isNotNull(), place)).alias("longest"),
        )
        .select(key, *StructType.fromDDL(FOUND_SCHEMA).names)
    )


def hit_words(hits: Column) -> Column:
    """Number of distinct words in stretches that may overlap."""
    words = F.flatten(F.transform(hits, lambda h: F.sequence(h["first"], h["end"] - 1)))
    return F.size(F.array_distinct(words)).cast("long")


def clean_documents(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Numbered documents without those that hold a benchmark window."""
    affected = find_passages(rows, benchmark, ROW).where(F.size("hits") > 0)
    return rows.join(affected.select(ROW), ROW, "left_anti")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words and items of the benchmark found in it."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = hit_words(F.col("hits"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("longest.words").alias("longest_match"),
        F.col("longest.item").alias("longest_item"),
    )
