"""Scanning every version of every file for secrets, each content once.

Versions are addressed by the SHA-256 of their content (their blob). A ledger
records which rule, in which version, has seen which blob, so a run reads only
the texts with unseen pairs, whatever the number of paths that hold them.
Findings are then joined back to all paths. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets. With ``group`` and ``least``, a
    match counts only if that group has so many characters."""

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

LEDGER_SCHEMA = "blob string, kind string, version int, found_at long, found_end long"


def content_address(text: Column) -> Column:
    """SHA-256 of a text in hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule) -> Column:
    """Per match of ``rule``: the length of the text before it (since the last
    match), its own length and the length of the group that decides."""
    pattern = F.lit(rule.pattern)
    between = F.split("text", rule.pattern, -1)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    decides = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else whole
    return F.when(
        F.size(between) > 1,
        F.transform(
            F.arrays_zip(F.slice(between, 1, F.size(between) - 1).alias("a"), whole.alias("b"), decides.alias("c")),
            lambda m: F.struct(
                F.char_length(m["a"]).alias("gap"),
                F.char_length(m["b"]).alias("size"),
                (F.char_length(m["c"]) >= rule.least).alias("holds"),
            ),
        ),
    )


def _scan(texts: DataFrame, rule: Rule) -> DataFrame:
    """Spans (code points, end exclusive) of a rule's matches in ``texts``."""
    so_far = Window.partitionBy("blob").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        texts.select("blob", _matches(rule).alias("matches"))
        .select("blob", F.posexplode("matches").alias("n", "m"))
        .withColumn("found_end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far))
        .where("m.holds")
        .select(
            "blob",
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.version).alias("version"),
            (F.col("found_end") - F.col("m.size")).alias("found_at"),
            "found_end",
        )
    )


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger has not seen, extend it and return it whole.

    ``versions`` has ``path``, ``blob`` and ``text``; one path of each blob is
    read. ``ledger`` is a folder of Parquet files, made on the first run. A
    scanned pair of blob and rule version has one row without a span, besides
    a row for each finding.
    """
    spark = versions.sparkSession
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    unseen = (
        versions.groupBy("blob")
        .agg(F.min(F.struct("path")).alias("first"))
        .select("blob", "first.path", F.explode(wanted).alias("rule"))
        .select("blob", "path", "rule.kind", "rule.version")
        .join(known.select("blob", "kind", "version").distinct(), ["blob", "kind", "version"], "left_anti")
    )
    work = work_dir(spark, "unseen-blobs")
    unseen.write.parquet(work)
    unseen = spark.read.schema(unseen.schema).parquet(work)
    todo = unseen.groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds"))
    one_text = (
        versions.join(
            todo.select(F.col("blob").alias("b"), F.col("path").alias("p"), "kinds"),
            (F.col("blob") == F.col("b")) & F.col("path").eqNullSafe(F.col("p")),
        )
        .select("blob", F.coalesce("text", F.lit("")).alias("text"), "kinds")
    )
    found = [_scan(one_text.where(F.array_contains("kinds", r.kind)), r) for r in rules]
    seen = unseen.select(
        "blob", "kind", "version", F.lit(None).cast("long").alias("found_at"), F.lit(None).cast("long").alias("found_end")
    )
    # A blob whose path repeats would be read once per repetition.
    reduce(DataFrame.unionByName, found).distinct().unionByName(seen).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def new_ledger(spark: SparkSession) -> str:
    """An empty ledger in the session's shared folder."""
    path = work_dir(spark, "blob-ledger")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(path)
    return path


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every version with its blob's findings under the current rules, as an
    array of (start, kind number, kind, end) in order; empty without any."""
    current = F.create_map(*[x for n, r in enumerate(rules) for x in (F.lit(f"{r.kind} {r.version}"), F.lit(n))])
    by_blob = (
        ledger.where("found_at IS NOT NULL")
        .withColumn("kind_no", F.try_element_at(current, F.concat_ws(" ", "kind", "version")))
        .where("kind_no IS NOT NULL")
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("found_at", "kind_no", "kind", "found_end"))).alias("findings"))
    )
    empty = F.array().cast("array<struct<found_at:bigint,kind_no:int,kind:string,found_end:bigint>>")
    return versions.join(by_blob, "blob", "left").withColumn("findings", F.coalesce("findings", empty))


def span_list(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["found_at"], x["found_end"])), ",")


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the secrets found in its text."""
    docs = read_table(spark, data_dir, "documents")
    versions = docs.select(F.col("doc_id").alias("path"), content_address(F.col("text")).alias("blob"), "text")
    ledger = scan_new_blobs(versions, new_ledger(spark))
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    kinds = F.col("findings.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return findings_by_path(versions.drop("text"), ledger).select(
        F.col("path").alias("doc_id"), *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )
