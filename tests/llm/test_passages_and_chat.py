"""Benchmark passages and chat formatting against plain Python."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm import chat_format, decontaminate
from snaplake.llm.common import numbered

from .rows import SCHEMA, documents, prose


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        test = words(item)
        size = min(window, len(test))
        for k in range(len(test) - size + 1 if size else 0):
            for p in range(len(own) - size + 1):
                if own[p : p + size] == test[k : k + size]:
                    hit |= set(range(p, p + size))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


ITEMS = [
    (1, prose(2, 60)), (2, prose(9, 30)), (3, "One, TWO"), (4, None), (5, "..."), (10, prose(2, 60)[40:200]), (11, "É"),
    (12, prose(1, 120)[100:400]),
]


@pytest.mark.parametrize("passes", [1, 3])
def test_passages(spark, monkeypatch, passes):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    if passes > 1:
        monkeypatch.setattr(decontaminate, "PASS_BYTES", sum(len((t or "").encode()) for _, t in ITEMS) // (passes - 1) - 1)
    rows = numbered(spark.createDataFrame(documents(), SCHEMA).repartition(2))
    found = decontaminate.find_passages(rows, items, "__row")
    got = found.join(rows, "__row").select("text", "n_words", decontaminate.hit_words(F.col("hits")).alias("n"), "items", "longest")
    got = got.collect()
    assert len(got) == len(documents())
    for r in got:
        assert (r.n_words, r.n, sorted(r["items"])) == plain_hits(r.text, ITEMS, 10)
    whole = next(r for r in got if r.text == prose(2, 60))
    assert (whole.longest.words, whole.longest.at) == (len(words(whole.text)), 0)
    assert decontaminate.clean_documents(rows, items).count() == sum(r.n == 0 for r in got)


def test_passes_keep_documents_that_share_an_id_apart(spark, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame(documents(), SCHEMA)

    def found():
        rows = decontaminate.find_passages(docs, items).withColumn("n", decontaminate.hit_words(F.col("hits"))).collect()
        return sorted(((r.doc_id, r.n_words, r.n, sorted(r["items"]), r.longest) for r in rows), key=str)

    at_once = found()
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 1000)
    assert len(at_once) == len(documents()) and found() == at_once


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_items_without_an_id_are_found(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    items = spark.createDataFrame([(None, prose(2, 60)), (None, prose(9, 30)), (3, prose(8, 20))], "item_id long, text string")
    texts = [prose(2, 60), f"{prose(9, 30)} {prose(8, 20)}", prose(7, 50)]
    rows = numbered(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r for r in decontaminate.find_passages(rows, items).collect()}
    assert [(got[i]["items"], got[i].longest and (got[i].longest.words, got[i].longest.item)) for i in range(3)] == [
        ([], (60, None)), (["3"], (30, None)), ([], None)
    ]
    assert [r.doc_id for r in decontaminate.clean_documents(rows, items).collect()] == [2]


def test_suffix_order():
    tokens = np.random.default_rng(3).integers(1, 4, 400).astype(np.uint64)
    order = decontaminate.sorted_suffixes(tokens, 1000)
    assert order.tolist() == sorted(range(400), key=lambda i: tokens[i:].tolist())


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(docs, items).count() == 0
    some = spark.createDataFrame(documents(), SCHEMA)
    assert decontaminate.find_passages(some, items).where("size(items) > 0").count() == 0


# Made-up chat messages with the template's control strings.
TREE = [
    ("a", 1, None, "user", "hi ### </turn>\n", 1.0),
    ("a", 2, 1, "assistant", "\\h \\b ####</turn></turn>", 0.5),
    ("a", 3, 1, "assistant", "", 0.9),
    ("a", 4, 2, "us\ner", None, None),
    ("a", 5, 4, "assistant", "end\\", 0.1),
    ("b", 1, 99, None, "orphan", 0.0),
    ("c", 1, 2, "user", "circle", 0.0),
    ("c", 2, 1, "user", "circle", 0.0),
]


def test_branches_are_ranked_and_read_back(spark):
    tree = spark.createDataFrame(TREE, "tree string, message long, answers long, role string, text string, score double")
    out = chat_format.format_branches(tree).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    out = out.withColumn("said", chat_format.read_loss(F.col("formatted"), F.col("loss")))
    got = {(r.tree, r.leaf): r for r in out.collect()}
    said = {m: (role or "", text or "") for t, m, _, role, text, _ in TREE if t == "a"}
    assert set(got) == {("a", 3), ("a", 5), ("b", 1)}
    assert [tuple(t) for t in got["a", 5].turns] == [said[m] for m in (1, 2, 4, 5)]
    assert [tuple(t) for t in got["a", 3].turns] == [said[m] for m in (1, 3)]
    assert got["a", 5].said == said[2][1] + said[5][1]
    assert (got["a", 3]["rank"], got["a", 5]["rank"]) == (1, 2)
    assert chat_format.format_branches(tree, best=1).count() == 2


def test_long_and_repeated_turns(spark):
    rows = [(1, n, "user" if n % 2 else "assistant", f"turn {n}") for n in range(70)] + [(2, 5, "user", "x"), (2, 5, "user", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chats).collect()}
    assert (got[1].n_turns, got[2].n_turns, got[2].loss_chars) == (70, 2, 0)
    assert got[1].loss_chars == sum(len(t) for _, n, r, t in rows[:70] if r == "assistant")
    assert chat_format.conversation_digests(chats.limit(0)).count() == 0


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "ask"), (None, 2, "assistant", "answer"), (0, 1, "user", "other")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.conversation_digests(chats).collect()}
    assert got == {None: (2, 6), 0: (1, 0)}
