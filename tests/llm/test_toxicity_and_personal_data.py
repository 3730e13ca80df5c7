"""Toxicity on held-out documents, personal data against plain patterns."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from snaplake.llm import personal_data, toxicity
from snaplake.sources.tables import read_table

from .rows import SCHEMA, documents, prose


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    # Made-up documents; "blorp" stands for an insult.
    rng, rows = random.Random(1), []
    for i in range(600):
        sentences = [prose(rng.randrange(10**6), 8).capitalize() for _ in range(rng.randrange(1, 9))]
        toxic = i % 4 == 0
        if toxic:
            sentences.insert(rng.randrange(len(sentences) + 1), f"É {prose(i, 3)} blorp{rng.choice(['', 'ing'])} {prose(i + 1, 2)}")
        rows.append((i, ". ".join(sentences) + ".", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    got = toxicity.score_documents(table, model).join(table, "doc_id").where("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in got) >= 0.98 * len(got)
    for r in got:
        if r.toxic and r.score >= 0.5:
            assert any("blorp" in r.text[s.first : s.end] for s in r.offending)
    kept = toxicity.without_toxic(table, model)
    assert kept.schema == table.schema and 440 <= kept.count() <= 460


@pytest.mark.parametrize(
    ("plain", "insult"),
    [("неприкосновенность", "неприкосновенщина"), ("今日は天気がとても良いです。", "今日は罵倒語がとても良いです。"), ("x" * 40 + "good", "x" * 40 + "bad")],
)
def test_whole_words_tell_toxic_documents(spark, plain, insult):
    # Made-up documents that differ behind the 16th byte of a word, or inside
    # a sentence without spaces.
    rows = [(i, f"{prose(i, 6)}. {insult if i % 3 == 0 else plain} {prose(i + 1, 4)}", int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 200").select("doc_id", "toxic"))
    got = toxicity.score_documents(table, model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in got)


def test_sample_is_bounded_in_bytes(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: seen.append(sum(len(t.as_py()) for t in texts)))
    table = spark.createDataFrame([(i, "a" * 100, 0) for i in range(2000)] + [(2000, "b" * 9000, 1)], "doc_id long, text string, toxic int")
    toxicity.train(table, table.select("doc_id", "toxic"), bytes_bound=20_000)
    assert 12_000 < seen[0] < 28_000


def test_held_out_accuracy_on_documents(spark, data_root):
    got = toxicity.score_toxicity(spark, os.path.join(data_root, "sf0.1"))
    labels = read_table(spark, os.path.join(data_root, "sf0.1"), "labels")
    r = got.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("found")).collect()
    found = {x.toxic: x.found for x in r}
    assert found[1] > 0.85 and found[0] < 0.02


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    for labels in ([], [(5, 1)], [(9, None), (None, 1), (777, 0)], [(1, 0), (9, 1), (17, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        got = toxicity.score_documents(docs, model).collect()
        assert len(got) == len(documents()) and all(0 <= r.score <= 1 for r in got)


def plain_spans(text):
    found = []
    for n, (kind, pattern) in enumerate([
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": kind == "ip" and all(re.fullmatch("0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})", p) for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and total % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), n, m.end()))
    return sorted(found)


# Made-up personal data.
PERSONAL = [
    "a@b.c_d@e.f,g@h i.j@k.l.m@n.o.p", "1.2.3.4.5.6.7.8 256.1.1.1 999.1.2.3.4 0001.02.3.255", "@x.y a@ b@c d@e..f é@é.com",
    "4111 1111 1111 1111-4111-1111-1111-1111", "4111111111111111 378282246310005 5555555555554444x", "+1 (547) 555-0128. +12 +1((((((2 +1 234 567 890 123 456 78",
    "mail" * 500 + "@" + "x.y" * 90, "0" * 5000 + "1.2.3.4", "1.2.3." + "9" * 5000, "1." + "0" * 5000 + "2.3.4",
]


@pytest.mark.parametrize("text", PERSONAL)
def test_strict_forms(text):
    assert personal_data.strict_spans(text) == plain_spans(text)


def test_random_texts_match_plain_patterns():
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choice("11234 .-+@@ab(é") for _ in range(rng.randrange(60)))
        assert personal_data.strict_spans(text) == plain_spans(text), text


def test_context_finds_values_of_another_form(spark):
    # Made-up numbers; the last ones fail the check digit.
    cards = ["4111111111111111", "5555555555554444", "378282246310005", "4012888888881881", "5105105105105100", "30569309025904", "6011111111111117"]
    texts = [f"{prose(i, 5)}, my card number: {c} thanks" for i, c in enumerate(cards)]
    texts += ["Again my card number 4111111111111112 ok", "the tracking code 4111111111111113 ok", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [len(got[i].strict) for i in range(len(texts))] == [1] * len(cards) + [0] * 4
    assert [(s.kind, texts[7][s.first : s.end]) for s in got[7].learnt] == [("card", "4111111111111112")]
    assert all(not got[i].learnt for i in got if i != 7)


def test_values_are_found_deep_inside_tokens_and_after_long_words():
    # Made-up values; the addresses' last part is too large.
    deep = "x/" * 90 + "my,addr/10.20.30.400"
    assert [(deep[m["first"] : m["end"]], m["pattern"]) for m in personal_data.mentions(deep, [])] == [("10.20.30.400", "my addr")]
    long = "Donau" + "dampf" * 30
    for text in (f"{long} number: 10.20.30.400", f"see {long}: 10.20.30.400"):
        (m,) = personal_data.mentions(text, [])
        assert m["pattern"] == text.rsplit(" ", 1)[0].rstrip(":").lower()
    slow = "a1b2@" * 40_000 + "-" * 40_000 + "12" * 40_000
    assert personal_data.mentions(slow, personal_data.strict_spans(slow)) is not None


def test_personal_data_of_odd_rows(spark):
    assert personal_data.find_personal_data(spark.createDataFrame(documents(), SCHEMA)).count() == len(documents())
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_personal_data_of_whole_table(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    got = personal_data.scan_documents_for_personal_data(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = plain_spans(texts[r.doc_id])
        joined = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in spans) for n in range(4)]
    assert sum(r.n_email for r in got) > 0 and sum(r.n_card for r in got) > 0
