"""Near copies against all pairs of small tables."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm import ngram_join
from snaplake.llm.common import numbered
from snaplake.llm.components import connected_components

from .rows import SCHEMA, documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    ids = {c: min((r[0] for r, x in zip(rows, label) if x == c and r[0] is not None), default=None) for c in set(label)}
    return sorted(((r[0], len(s), ids[c]) for r, s, c in zip(rows, sets, label)), key=str)


def family(seed, copies):
    """A text and copies with ever more changed words, from far above to below 0.8."""
    rng, words = random.Random(seed), prose(seed, 150).split()
    out = [" ".join(words)]
    for i in range(copies):
        changed = list(words)
        for _ in range(i % 7):
            changed[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        out.append(" ".join(changed))
    return out


@pytest.mark.parametrize("tile_shingles", [1_500_000, 2_000])
def test_components(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", tile_shingles)
    rows = [(i, t) for i, t, *_ in documents()] + [(100 + i, t) for i, t in enumerate(family(1, 40) + family(2, 5) + family(3, 20))]
    docs = numbered(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    got = ngram_join.near_copies(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == plain_components(rows)


def test_one_document_of_each_group_stays(spark):
    docs = numbered(spark.createDataFrame(documents(), SCHEMA))
    kept = ngram_join.one_of_each(docs)
    groups = ngram_join.near_copies(docs).select("component").distinct().count()
    assert sorted(kept.columns) == sorted(docs.columns) and kept.count() == groups
    assert ngram_join.near_copies(docs.limit(0)).count() == 0


def test_bands_agree_as_often_as_similarity_says():
    rng = np.random.default_rng(1)
    same = []
    for _ in range(60):
        common, a, b = (np.sort(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (160, 20, 20))
        sets = [np.sort(np.concatenate([common, x])) for x in (a, b)]
        keys = ngram_join.band_keys(np.concatenate(sets), np.array([0, 180, 360]))
        same.append((keys[0] == keys[1]).mean())
    assert 0.8**5 - 0.05 < np.mean(same) < 0.8**5 + 0.05 and min(same) > 0.05


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.label for r in got.collect()} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 103), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).where(F.lit(True)).count() == 0


def test_ids_may_be_texts(spark):
    texts = {"b": prose(1, 90), "a": prose(1, 90) + " end", "c": prose(2, 9), None: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.near_copies(numbered(docs)).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", None: None}
