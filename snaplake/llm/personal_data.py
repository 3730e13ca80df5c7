"""Finding personal data by its form and by what stands before it.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers. These seed a bootstrap: the words before a seed are a lexical
pattern, patterns and the values they introduce form a graph, and confidence
passes from values to patterns and back. Patterns that stay trustworthy then
mark further values that the strict forms miss, such as a card number with a
typing error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ROW, stored

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern counts from this confidence, and from so many distinct seeds.
CONFIDENCE, LEAST_SEEDS = 0.8, 5
PRIOR = 1.0

LOCAL_PART = "".join(map(chr, range(48, 58))) + "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits: it would have started before.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What may be an identifier: a stretch of its characters with five digits or an at sign.
CANDIDATE = re.compile(r"[\w.+(-][\w.%+()@-]*(?:[ -][0-9]{2,}[0-9-]*)*", re.ASCII)
STRETCH = frozenset(LOCAL_PART + "()@")

SPAN = "struct<first:long,kind_no:int,kind:string,end:long>"
MENTION = "struct<kind:string,first:long,end:long,pattern:string,value:string>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap, in one pass from one at sign to the next."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if size else None
        if match:
            yield at - size, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def _is_byte(digits: str) -> bool:
    """Whether digits, leading zeros allowed, name a number up to 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all values in a strict form, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(_is_byte(p) for p in m.groups())]
    for m in CARD.finditer(text):
        if len(m[0]) > 13:
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _word_before(text: str, at: int, gap: int) -> tuple[int, int]:
    """Where the whole word before ``at`` is, at most ``gap`` characters away;
    empty if there is none."""
    end = at
    while end > 0 and at - end < gap and not (text[end - 1].isalnum() or text[end - 1] == "_"):
        end -= 1
    begin = end
    while begin > 0 and text[begin - 1].isalpha():
        begin -= 1
    return begin, end


def words_before(text: str, at: int) -> str | None:
    """The two words that introduce a value, lower-cased."""
    second, end = _word_before(text, at, 4)
    first, first_end = _word_before(text, second, 3)
    if second == end or first == first_end or first_end == second:
        return None
    return f"{text[first:first_end]} {text[second:end]}".lower()


DIGITS = re.compile(r"[0-9][^\s]{0,3}[0-9]|@")


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Values with the two words before them: the strict ones with their kind,
    and other stretches that may be identifiers without."""
    places = [(a, b, KINDS[k]) for a, k, b in spans]
    taken = sorted((a, b) for a, _, b in spans)
    at = begin = seen = 0
    for near in DIGITS.finditer(text):
        if near.start() < at:
            continue
        # Back to where the stretch begins, but never over the same text twice.
        low, back = max(at, seen), near.start()
        while back > low and text[back - 1] in STRETCH:
            back -= 1
        if back > seen or at >= seen:
            begin = back
        seen = near.start()
        m = CANDIDATE.match(text, begin)
        if not m:
            continue
        at = m.end()
        if sum(map(str.isdigit, m[0])) >= 5 or "@" in m[0]:
            places.append((m.start(), m.end(), None))
    out, last = [], 0
    places.sort(key=lambda p: (p[0], p[2] is None))
    for a, b, kind in places:
        if kind is None:
            while last < len(taken) and taken[last][1] <= a:
                last += 1
            if last < len(taken) and taken[last][0] < b:
                continue
        pattern = words_before(text, a)
        if pattern:
            out.append({"kind": kind, "first": a, "end": b, "pattern": pattern, "value": text[a:b].lower()})
    return out


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans, near = [], []
        for text in batch["text"]:
            text = text or ""
            own = strict_spans(text)
            spans.append([{"first": a, "kind_no": k, "kind": KINDS[k], "end": b} for a, k, b in own])
            near.append(mentions(text, own))
        yield batch.drop(columns="text").assign(strict=spans, mentions=near)


def trusted_patterns(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns (``pattern``, ``kind``) that reliably introduce one kind.

    ``links`` has a row per distinct ``pattern`` and ``value``, with the
    value's ``kind`` if it is a seed. A pattern's confidence in a kind is the
    share of its values' trust in it, with a prior against rare patterns; an
    unknown value's trust is the noisy-or of its patterns' confidence.
    """
    links = stored(links, "pattern-links")
    size = links.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"))
    seeds = links.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    support = links.where("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds"))
    unknown = links.where("kind IS NULL").select("pattern", "value")
    trust = seeds
    for _ in range(rounds):
        confidence = (
            links.select("pattern", "value")
            .join(trust, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("trust").alias("trust"))
            .join(size, "pattern")
            .select("pattern", "kind", (F.col("trust") / (F.col("values") + PRIOR)).alias("confidence"))
        )
        confidence = stored(confidence, "pattern-confidence")
        doubt = F.sum(F.log1p(-F.least(F.col("confidence"), F.lit(0.999))))
        derived = unknown.join(confidence, "pattern").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("trust"))
        trust = seeds.unionByName(derived)
    good = confidence.join(support, ["pattern", "kind"]).where(
        (F.col("confidence") >= CONFIDENCE) & (F.col("seeds") >= LEAST_SEEDS)
    )
    return good.groupBy("pattern").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))


def find_personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Strict spans of every document and those ``learnt`` from context, as
    arrays of (first, kind number, kind, end) in code points, in order.

    Null and empty texts have none. Rows that repeat a key stay separate.
    """
    schema = f"{ROW} long, {key} {docs.schema[key].dataType.simpleString()}, strict array<{SPAN}>, mentions array<{MENTION}>"
    read = stored(docs.select(F.monotonically_increasing_id().alias(ROW), key, "text").mapInPandas(_read, schema), "mentions")
    near = read.select(ROW, F.explode("mentions").alias("m")).select(ROW, "m.*")
    patterns = trusted_patterns(near.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    learnt = (
        near.where("kind IS NULL")
        .drop("kind")
        .join(patterns, "pattern")
        .groupBy(ROW)
        .agg(F.array_sort(F.collect_list(F.struct("first", number.alias("kind_no"), "kind", "end"))).alias("learnt"))
    )
    none = F.array().cast(f"array<{SPAN}>")
    return read.join(learnt, ROW, "left").select(key, "strict", F.coalesce("learnt", none).alias("learnt"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")


def scan_documents_for_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data in its text."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.col("strict.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(F.col("strict")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("strict", "learnt"))).alias("spans"),
    )
