"""Clusters, quality rules and draws by likeness against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaplake.llm import centroid_clusters, importance, quality_rules
from snaplake.sources.tables import read_table

from .rows import SCHEMA, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ------------------------------------------------------------ quality rules


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def assert_measured(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        n, chars, symbols, lines, repeated = plain_measures(texts[r["at"]])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        base = n < 20 or 100 * repeated > 30 * n
        assert base == bool({"few words", "repeated passages"} & set(r.broken_limits))


def test_measures_of_odd_texts(spark):
    passage = prose(3, 9)
    texts = [t for _, t, *_ in documents()] + [
        " ".join([passage] * 5), f"{passage} x {passage}", f"{passage}\n\n{passage}\v{passage[5:]}", "a " * 7, "a " * 8, "a " * 9,
        "*** <b>#1</b> | 50% &amp;\nsame\nsame \nsame", "   x " * 30,
    ]
    rows = [(i, t, -1, "clash", [0]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "at int, text string, n_words int, doc string, words array<int>")
    measured = quality_rules.measure(docs)
    assert measured.columns[:4] == ["at", "text", "doc", "words"]
    assert_measured(quality_rules.apply_limits(measured).collect(), texts)
    assert quality_rules.measure(docs.limit(0)).count() == 0


def test_random_repeats_are_counted(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    assert_measured(quality_rules.apply_limits(quality_rules.measure(docs)).collect(), texts)


def test_limits_agree_with_quality_labels(spark, sf001):
    judged = quality_rules.check_document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id")
    counts = {r.quality: (r["all"], r["passed"]) for r in judged.groupBy("quality").agg(F.count("*").alias("all"), F.count_if("kept").alias("passed")).collect()}
    assert counts[1][1] > 0.9 * counts[1][0] and counts[0][1] < 0.1 * counts[0][0]
    assert judged.where("kept").count() == counts[0][1] + counts[1][1]


# ------------------------------------------------------------ clusters


def plain_clusters(rows, clusters, rounds, size):
    def usable(v):
        return v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)

    points = [(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows if usable(v)]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"2:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    places = [p for _, p in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(places))

    for _ in range(rounds):
        members = [[] for _ in places]
        for _, v in points:
            members[nearest(v)[1]].append(v)
        places = [tuple(sum(x) // len(m) for x in zip(*m)) if m else c for m, c in zip(members, places)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in points), places


@pytest.mark.parametrize(("size", "clusters", "rounds", "spread"), [(3, 6, 5, 1.0), (2, 4, 9, 0.02), (8, 1, 2, 3.0), (2, 9, 3, 90_000.0)])
def test_clusters_match_comparing_everything(spark, size, clusters, rounds, spread):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(i % 5, 1) * spread for _ in range(size)]) for i in range(700)]
    rows += [(i, [0.5] * size) for i in range(700, 1000)]
    rows += [(1, [1.0] * size), (1, [1.0] * size), (None, [2.0] * size), (2000, None), (2001, []), (2002, [1.0] * (size + 1))]
    rows += [(2003 + i, [x] + [0.0] * (size - 1)) for i, x in enumerate([None, math.nan, math.inf, -math.inf])]
    table = spark.createDataFrame([(*r, "clash", 7) for r in rows], "vec_id long, embedding array<double>, cluster string, block int")
    found, centroids = centroid_clusters.cluster_vectors(table.repartition(3), clusters=clusters, rounds=rounds, size=size)
    expected, places = plain_clusters(rows, clusters, rounds, size)
    assert [tuple(p) for p in centroids.places.tolist()] == places
    assert Counter(map(tuple, found.collect())) == expected


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.25, 1.0]), (2, [-0.25, 1.0])], "vec_id long, embedding array<float>")
    found, centroids = centroid_clusters.cluster_vectors(table, size=2)
    assert len(centroids.places) == 2 and {r.distance for r in found.collect()} == {0}
    assert centroid_clusters.cluster_vectors(table.limit(0), size=2)[0].count() == 0


def test_clusters_of_whole_table(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, sf001, "embeddings").collect()]
    expected, places = plain_clusters(rows, 40, 5, 64)
    got = centroid_clusters.cluster_embeddings(spark, sf001).collect()
    assert Counter((r.vec_id, r.cluster, r.distance) for r in got) == expected
    spread = Counter()
    for (_, c, d), n in expected.items():
        spread[c] += d * n
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (spread[r.cluster], sum(spread.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()


# ------------------------------------------------------------ likeness


def plain_draw(docs, target):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]

    own, wanted = [(i, *features(t)) for i, t in docs], [f for t in target for f in features(t)[1]]
    s, t = Counter(f for _, _, found in own for f in found), Counter(wanted)
    all_s, all_t = sum(s.values()), len(wanted)
    rows = []
    for i, n, found in own:
        weight = sum(math.floor(1000 * math.log((t[f] + 1) * (all_s + 10000) / ((s[f] + 1) * (all_t + 10000)))) for f in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = {id(r): n for n, r in enumerate(order[: 5 * len(order) // 100], 1)}
    return Counter((r[0], *r[2:], drawn.get(id(r))) for r in rows)


def test_draw_matches_plain_python(spark, sf001):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    target = [r.text for r in read_table(spark, sf001, "benchmark").collect()]
    got = importance.draw_documents_like_benchmark(spark, sf001)
    assert Counter(map(tuple, got.collect())) == plain_draw(docs, target)


def test_draw_from_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1) for r in documents()], SCHEMA + ", rank int")
    target = spark.createDataFrame([(None,), ("",), (prose(1, 50),)], "text string")
    for wanted in (target, target.limit(0)):
        expected = plain_draw([(r[0], r[1]) for r in documents()], [r.text for r in wanted.collect()])
        assert Counter(map(tuple, importance.draw_like_target(docs.repartition(3), wanted).collect())) == expected
    assert importance.draw_like_target(docs.limit(0), target).count() == 0
