"""Quality rules for documents: a table of limits compiled into a projection.

Every document is measured once: its words, symbols, stop words, marks and
repeated lines and passages. Each limit bounds one measure, or its percentage
of another, and all limits become one Spark projection of plain comparisons.
Nothing is shuffled, and nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
MARKS = "[!?]"
# The commonest words of English, German, French and Spanish.
STOP_WORDS = "the of and to in der die und den de la le et les que el en y".split()

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_marks", "n_stop_words", "n_capital_runs",
)


@dataclass(frozen=True)
class Limit:
    """Bounds of a measure, both allowed. With ``per``, the measure counts in
    percent of that other measure."""

    name: str
    measure: str
    per: str | None = None
    least: int | None = None
    most: int | None = None

    def broken(self) -> Column:
        value, unit = F.col(self.measure), F.lit(1)
        if self.per:
            value, unit = value * 100, F.col(self.per)
        low = value < F.lit(self.least) * unit if self.least is not None else F.lit(False)
        high = value > F.lit(self.most) * unit if self.most is not None else F.lit(False)
        return low | high


# Too short, or mostly the same passage again: no document passes with these.
BASE_LIMITS = (
    Limit("few words", "n_words", least=20),
    Limit("repeated passages", "n_repeat_words", per="n_words", most=30),
)
LIMITS = (
    *BASE_LIMITS,
    Limit("word length", "word_chars", per="n_words", least=200, most=1200),
    Limit("symbols", "n_symbols", per="n_words", most=10),
    Limit("exclamations", "n_marks", per="n_words", most=30),
    Limit("capitals", "n_capital_runs", per="n_words", most=50),
    Limit("stop words", "n_stop_words", per="n_words", least=3),
    Limit("repeated lines", "n_dup_lines", per="n_lines", most=50),
)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _with_later(hashes: Column, distance: int) -> Column:
    """Each hash mixed with the one ``distance`` places later."""
    later = F.slice(hashes, distance + 1, F.greatest(F.size(hashes) - distance, F.lit(0)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def _covered(places: Column) -> Column:
    """Number of words in windows that start at ``places``, in rising order."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        places,
        start,
        lambda seen, at: F.struct(
            (seen["words"] + WINDOW - F.greatest(seen["end"] - at, F.lit(0))).alias("words"), (at + WINDOW).alias("end")
        ),
        lambda seen: seen["words"],
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES``; columns of these names are
    replaced, all others stay.

    Words are runs of characters other than ASCII white space. Windows of
    eight words are compared by 64-bit hashes within their document. A null
    text counts as an empty one, of which every measure is 0.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.struct(*others).alias("doc"), whole.alias("text"))
    words, n = F.col("words"), F.size("words")
    rows = rows.select("doc", "text", F.regexp_extract_all("text", F.lit(f"[^{SPACE}]+"), 0).alias("words"))
    rows = rows.select(
        "doc",
        "text",
        n.cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"),
    )
    # Hashes of two, four and eight words from each word on.
    for distance in (1, 2, 4):
        rows = rows.withColumn("hashes", _with_later(F.col("hashes"), distance))
    rows = rows.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.col("n_words").cast("int") - WINDOW + 1, F.lit(0))))
    # Only documents with a repeated window sort their windows.
    sorted_windows = F.sort_array(F.arrays_zip(F.col("hashes").alias("hash"), F.sequence(F.lit(0), F.size("hashes") - 1).alias("at")))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    rows = rows.withColumn("windows", F.when(repeats, sorted_windows)).drop("hashes")
    windows = F.col("windows")

    def twice(window: Column, i: Column) -> Column:
        before, after = F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
        return window["hash"].eqNullSafe(before) | window["hash"].eqNullSafe(after)

    places = F.sort_array(F.transform(F.filter(windows, twice), lambda w: w["at"]))
    stop = rf"[{SPACE}](?:{'|'.join(STOP_WORDS)})(?=[{SPACE}.,])"
    measures = F.struct(
        "n_words",
        "word_chars",
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(places), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _count(F.col("text"), MARKS).alias("n_marks"),
        _count(F.col("text"), stop).alias("n_stop_words"),
        _count(F.col("text"), r"\p{Lu}{2,}").alias("n_capital_runs"),
    )
    # As output of a generator, the measures are computed once. A filter on
    # them would otherwise move below them and repeat all the work.
    return rows.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in MEASURES], F.inline_outer(F.array(measures)))


def apply_limits(measured: DataFrame, limits: Sequence[Limit] = LIMITS) -> DataFrame:
    """Add ``broken_limits``, the names of the limits that a document breaks."""
    broken = [F.when(limit.broken(), F.lit(limit.name)) for limit in limits]
    return measured.withColumn("broken_limits", F.array_compact(F.array(F.lit(None).cast("string"), *broken)))


def check_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measures and whether it is worth keeping."""
    judged = apply_limits(measure(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    base = F.arrays_overlap("broken_limits", F.array(*[F.lit(limit.name) for limit in BASE_LIMITS]))
    return judged.select(
        "doc_id", *MEASURES[:5], base.alias("base_failed"), (F.size("broken_limits") == 0).alias("kept"), "broken_limits"
    )
