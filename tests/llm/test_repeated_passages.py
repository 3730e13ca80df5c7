"""Repeated passages against a scan of every 100-byte string."""

import random

import numpy as np

from snaplake.llm import suffix_dedup

from .rows import documents, prose


def plain_result(rows):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, kept))
    return out


def test_every_repeated_string_goes(spark):
    rng = random.Random(4)
    rows = list({(i, t): None for i, t, *_ in documents()})
    text = prose(50, 400)
    for i in range(60):
        a, b = sorted(rng.randrange(len(text)) for _ in range(2))
        own = "".join(rng.choice("abcdefé ") for _ in range(rng.randrange(60)))
        rows.append((100 + i, own + text[a:b] + own[:9] + text[b : b + 150]))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = suffix_dedup.remove_repeats(docs).collect()
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in got]
    expected = [(*r[:4], r[4] if r[2] else None) for r in plain_result(rows)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_repeated_and_empty_rows(spark):
    a, b = prose(1, 50), prose(2, 50)
    docs = spark.createDataFrame([(1, a), (1, a), (1, b), (None, a), (2, "")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in suffix_dedup.remove_repeats(docs).collect())
    assert got == [(0, len(a.encode())), (1, 0), (1, 0), (1, 0), (2, 0)]
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_rows_that_lack_or_share_an_id_keep_their_own_text(spark):
    passage = prose(3, 30)
    rows = [(i % 2 * 7 or None, f"{prose(1000 + i, 4)} {passage} {prose(5000 + i, 4 + i % 9)}") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in suffix_dedup.remove_repeats(docs).collect()]
    expected = [(*r[:4], r[4] if r[2] else None) for r in plain_result(rows)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_equal_texts_without_an_id_are_repeats(spark):
    text = prose(8, 50)
    docs = spark.createDataFrame([(None, text)] * 3, "doc_id long, text string")
    size = len(text.encode())
    assert sorted(r.n_removed for r in suffix_dedup.remove_repeats(docs).collect()) == [0, size, size]


def test_a_passage_has_the_same_hashes_wherever_it_stands():
    letters = np.random.default_rng(5).integers(97, 123, 1500, dtype=np.uint8)
    passage, before = letters[:1000], letters[1000:]
    alone = suffix_dedup.stretches(passage, np.array([0, 1000]))
    _, first, *hashes = suffix_dedup.stretches(np.concatenate([before, passage]), np.array([0, 500, 1500]))
    second = slice(len(first) - len(alone[0]), None)
    for ours, theirs in zip(alone[1:], (first, *hashes), strict=True):
        assert ours.tolist() == theirs[second].tolist()
