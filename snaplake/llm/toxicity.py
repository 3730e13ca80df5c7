"""Toxic documents and the sentences that make them so.

Labels exist for documents only, so sentences are learnt as instances of a
bag: each gets a probability from the words in it, a document's score is the
noisy-or of its sentences, and the fit maximizes the likelihood of the
document labels. A document is then toxic because of sentences that can be
named.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .word_hashes import LOWER, byte_set, hash_beginnings, hash_pairs, hash_words, shards, text_bytes, word_places

# The fit reads about so many labelled documents and bytes of text at most,
# chosen by a hash.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 16_000, 128 << 20
# The fit runs on the driver, so it looks at less text at a time than scoring.
FIT_BYTES = 1 << 20
FEATURE_BITS = 20
LENGTHS = (4, 5, 6)
# Twice the log-likelihood ratio from which a feature counts as telling.
TELLING = 12.0
STEPS, RATE, PENALTY = 400, 0.1, 2e-4
LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))
SENTENCE_ENDS = byte_set((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
# The ends of sentences in Chinese and Japanese: full stop, exclamation and
# question mark.
WIDE_ENDS = tuple(np.frombuffer(mark.encode(), np.uint8) for mark in "\u3002\uff01\uff1f")

SCORE_SCHEMA = "score double, offending array<struct<first:long,end:long,score:double>>"


@dataclass(frozen=True)
class Model:
    """Weights of hashed features, the bias of a sentence without any, and
    the score of every document if there was nothing to learn from."""

    weights: np.ndarray
    bias: float
    constant: float | None = None


@dataclass
class Sentences:
    """Telling features of the sentences of some texts. ``text`` and the byte
    range tell where a sentence is."""

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray


def _sigmoid(z: np.ndarray | float) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(z)))


def split_sentences(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> Sentences:
    """Sentences of the texts, and the features (of ``wanted``) in each: whole
    words, how they begin, and pairs of characters in scripts without spaces.
    A text has one sentence at least."""
    data = LOWER[data]
    ends = np.flatnonzero(SENTENCE_ENDS[data]) + 1
    for a, b, c in WIDE_ENDS:
        ends = np.union1d(ends, np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)) + 3)
    first = np.unique(np.concatenate([offsets[:-1], ends[ends < len(data)]]))
    text = np.searchsorted(offsets, first, side="right") - 1
    empty = np.setdiff1d(np.arange(len(offsets) - 1), text)
    first, text = np.concatenate([first, offsets[empty]]), np.concatenate([text, empty])
    order = np.lexsort((first, text))
    first, text = first[order], text[order]
    end = np.minimum(np.append(first[1:], len(data)), offsets[text + 1])
    starts, sizes = word_places(data, offsets, LETTERS)
    of_word = np.searchsorted(first, starts, side="right") - 1
    pairs, places = hash_pairs(data)
    of_pair = np.searchsorted(first, places, side="right") - 1
    inside = places + 3 < end[of_pair]
    hashes = [(of_word, hashed) for _, hashed in hash_beginnings(data, starts, sizes, LENGTHS)]
    hashes += [(of_word, hash_words(data, offsets, LETTERS)[0]), (of_pair[inside], pairs[inside])]
    sentences, features = [], []
    for sentence, hashed in hashes:
        slot = (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keep = np.arange(len(slot)) if wanted is None else np.flatnonzero(wanted[slot])
        sentences.append(sentence[keep])
        features.append(slot[keep])
    return Sentences(text, first, end, np.concatenate(sentences), np.concatenate(features))


def _telling_features(data: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Flags of the features that toxic documents hold far more often."""
    seen = np.zeros((2, 1 << FEATURE_BITS))
    for a, b in shards(offsets, FIT_BYTES):
        found = split_sentences(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        pairs = np.unique((found.text[found.sentence] << FEATURE_BITS) | found.feature)
        of = toxic[a + (pairs >> FEATURE_BITS)]
        for k in (0, 1):
            seen[k] += np.bincount(pairs[of == k] & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS)
    share = toxic.mean()
    total = seen.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(s > 0, s * np.log(s / (total * p)), 0.0) for s, p in ((seen[1], share), (seen[0], 1 - share))]
    return (seen[1] > total * share) & (2 * (parts[0] + parts[1]) >= TELLING)


def fit(texts: pa.Array | pa.ChunkedArray, toxic: np.ndarray) -> Model:
    """Learn from documents and their labels (0 or 1)."""
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return Model(np.zeros(1 << FEATURE_BITS), 0.0, float(toxic.mean()) if len(toxic) else 0.0)
    data, offsets = text_bytes(texts)
    wanted = _telling_features(data, offsets, toxic)
    rest, bags, feature, docs = np.zeros(len(toxic)), [], [], []
    for a, b in shards(offsets, FIT_BYTES):
        found = split_sentences(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], wanted)
        used, bag = np.unique(found.sentence, return_inverse=True)
        rest[a:b] = np.bincount(found.text, minlength=b - a) - np.bincount(found.text[used], minlength=b - a)
        bags.append(bag + sum(map(len, docs)))
        feature.append(found.feature)
        docs.append(a + found.text[used])
    bag, doc = np.concatenate(bags), np.concatenate(docs)
    names, column = np.unique(np.concatenate(feature), return_inverse=True)
    # The last parameter is the bias. Adam on the mean log-likelihood.
    theta = np.append(np.full(len(names), 1.0), -6.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        z = theta[-1] + np.bincount(bag, theta[column], minlength=len(doc))
        p, p0 = _sigmoid(z), _sigmoid(theta[-1])
        clean = np.bincount(doc, np.logaddexp(0, z), minlength=len(toxic)) + rest * np.logaddexp(0, theta[-1])
        chance = -np.expm1(-clean)
        pull = np.where(toxic == 1, (1 - chance) / np.maximum(chance, 1e-9), -1.0) / len(toxic)
        by_bag = pull[doc] * p
        slope = np.append(np.bincount(column, by_bag[bag], minlength=len(names)), by_bag.sum() + (pull * rest).sum() * p0)
        slope[:-1] -= PENALTY * theta[:-1] / max(1, len(names))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[names] = theta[:-1]
    return Model(weights, float(theta[-1]))


def score_texts(texts: pa.Array | pa.ChunkedArray, model: Model) -> tuple[np.ndarray, list[list[dict]]]:
    """Document scores, and the sentences that are likelier toxic than not, as
    ranges of code points."""
    data, offsets = text_bytes(texts)
    scores, offending = np.zeros(len(offsets) - 1), [[] for _ in range(len(offsets) - 1)]
    if model.constant is not None:
        return np.full(len(scores), model.constant), offending
    wanted = model.weights != 0
    for a, b in shards(offsets):
        own = data[offsets[a] : offsets[b]]
        found = split_sentences(own, offsets[a : b + 1] - offsets[a], wanted)
        z = model.bias + np.bincount(found.sentence, model.weights[found.feature], minlength=len(found.text))
        scores[a:b] = -np.expm1(-np.bincount(found.text, np.logaddexp(0, z), minlength=b - a))
        for s in np.flatnonzero(z >= 0):
            begin = offsets[a + found.text[s]] - offsets[a]
            before, inside = own[begin : found.first[s]], own[found.first[s] : found.end[s]]
            at = int(np.count_nonzero((before & 0xC0) != 0x80))
            size = int(np.count_nonzero((inside & 0xC0) != 0x80))
            offending[a + found.text[s]].append({"first": at, "end": at + size, "score": float(_sigmoid(z[s]))})
    return np.clip(scores, 0.0, 1.0), offending


def train(docs: DataFrame, labels: DataFrame, bound: int = SAMPLE_DOCUMENTS, bytes_bound: int = SAMPLE_BYTES) -> Model:
    """Fit on labelled documents: all, or about ``bound`` chosen by a hash, and
    fewer if their texts exceed ``bytes_bound``. Texts are read whole; one that
    alone takes over a sixteenth of that bound is left out.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out, and so
    are labels without a document.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").alias("__toxic"))
    part = min(1.0, bound / max(1, labels.count()))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20))
    texts = docs.select("doc_id", "text").join(F.broadcast(labels.where(place < part * (1 << 20))), "doc_id")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    texts = texts.where(size <= bytes_bound // 16)
    part *= min(1.0, bytes_bound / max(1, texts.agg(F.sum(size)).first()[0] or 0))
    sample = texts.where(place < part * (1 << 20)).select("text", "__toxic").toArrow()
    return fit(sample["text"], sample["__toxic"].to_numpy().astype(np.int64))


def _scorer(model: Model, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = score_texts(batch.column("text"), model)
            new = [pa.array(scores), pa.array(offending, schema.field("offending").type)]
            yield pa.RecordBatch.from_arrays([batch.column(schema.names[0]), *new], schema=schema)

    return score


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """``score`` (0 to 1) and the ``offending`` sentences of every document.
    Null and empty texts count as one sentence without words."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType([docs.schema[key], *StructType.fromDDL(SCORE_SCHEMA)])
    return docs.select(key, "text").mapInArrow(_scorer(model, to_arrow_schema(schema)), schema)


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that score below one half, all columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column("text"), model)[0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_documents(docs, train(docs, labels.where(~held_out())))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
