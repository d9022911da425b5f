"""Secret scans over every version of every file, each distinct content scanned once per rule set.

A version's content is addressed by its SHA-256 hash. The ledger holds the findings
of each (content, rule set) pair scanned so far; a run scans only pairs that it
lacks, appends them, and joins findings back to all paths that ever held the
content. All work is done by built-in column functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.sources.workspace import run_dir


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds leftmost, non-overlapping matches; those whose ``group`` is shorter than ``least`` are dropped.

    A text without a match of ``hint``, a plain string or a cheaper pattern, is not searched.
    """

    kind: str
    pattern: str
    hint: str
    group: int = 0
    least: int = 0


NAMES = "password|passwd|secret|token|api_?key"
RULES = (
    SecretRule("assign", rf"(?i)({NAMES})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", rf"(?i)(?:{NAMES})[\"']?\x20*[:=]", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}", "[0-9a-f]{24}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", "PRIVATE KEY-----"),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}", "gh[pousr]_"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", "eyJ"),
)

_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of one rule's matches in code points, end exclusive.

    The lengths of the parts between matches and of the matches give their places.
    """
    parts = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    valued = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    sizes = F.arrays_zip(parts.alias("gap"), F.transform(whole, F.char_length).alias("size"), F.transform(valued, F.char_length).alias("value"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + item["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(item["value"] >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    # the last part has no match after it, so its sizes are null
    matched = F.filter(sizes, lambda item: item["size"].isNotNull())
    none = F.array().cast(_SPANS)
    spans = F.aggregate(matched, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(rule.hint), spans).otherwise(none)


def rule_set_name(rules: tuple[SecretRule, ...]) -> str:
    """The name under which the ledger keeps what these rules find; it changes with any of them."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def scan(contents: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``blob``, ``rule_set`` and the sorted ``spans`` of all rules for each content (``blob``, ``text``)."""
    found = F.concat(*(rule_spans(F.col("text"), rule, rank) for rank, rule in enumerate(rules)))
    return contents.select("blob", F.lit(rule_set_name(rules)).alias("rule_set"), F.array_sort(found).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Bring the ledger folder up to date with ``versions`` and return each version with its ``spans``.

    ``versions`` has ``text`` and any columns that name a version, such as a path
    and a commit; they are returned beside ``blob`` and ``spans``. A null text counts
    as empty. Repeated versions are all returned. The ledger may not exist yet; a run
    that finds nothing new appends nothing. Two runs at once may both append a content;
    it then counts once.
    """
    rule_set = rule_set_name(rules)
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    addressed = versions.withColumns({"text": text, "blob": F.unhex(F.sha2(text, 256))})
    contents = addressed.groupBy("blob").agg(F.first("text").alias("text"))
    known = _ledger(spark, ledger)
    if known is not None:
        contents = contents.join(known.filter(F.col("rule_set") == rule_set), "blob", "left_anti")
    scan(contents, rules).write.mode("append").parquet(ledger)
    findings = _ledger(spark, ledger).filter(F.col("rule_set") == rule_set).groupBy("blob").agg(F.first("spans").alias("spans"))
    return addressed.drop("text").join(findings, "blob")


def _ledger(spark, location: str) -> DataFrame | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
        return None
    return spark.read.schema(f"blob binary, rule_set string, spans {_SPANS}").parquet(location)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def secret_digest(docs: DataFrame, base_kinds: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Per document: counts of the base kinds, a hash of their spans, and all spans as text, from a fresh ledger."""
    found = scan_versions(docs.select("doc_id", "text"), run_dir(docs.sparkSession, "secret-ledger"))
    spans = F.col("spans")
    counts = [F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(spans, *base_kinds)), 256).alias("base_sha256"), joined(spans).alias("spans"))
