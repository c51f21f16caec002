"""Find secrets in every version of every file, scanning each distinct content once per rule.

Contents are addressed by digest. A ledger records which rules, by version,
have seen which content, and what they found. A run scans only the pairs of
content and rule version that the ledger lacks, appends the outcome, and joins
the findings back to all rows that hold the content. Changing one rule's
pattern gives that rule a new version, and only that rule runs again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.contents import content_digest, distinct_contents, open_store, with_outcomes
from cohortline.llm.text import packed
from cohortline.plans.common import load
from cohortline.session import run_folder


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``; those whose group ``value_group`` has under ``min_length`` characters are dropped.

    ``pattern`` must not match the empty string or the control character U+0001.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        definition = f"{self.kind}\n{self.pattern}\n{self.value_group}\n{self.min_length}"
        return hashlib.sha256(definition.encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]+", min_length=24),
)
# Formats with a fixed prefix or frame, which the general rules miss or cover only in part.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    SecretRule("url_password", r"[a-z][a-z0-9+.-]{1,15}://[^\s:/@]*+:[^\s:/@]{3,}+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

FINDINGS = "array<struct<start: int, place: int, end: int, kind: string, rule: string>>"
LEDGER = f"digest binary, rules array<string>, findings {FINDINGS}"
_MARK = "\x01"


def rule_spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Leftmost non-overlapping matches of one rule, as structs of ``LEDGER``'s findings.

    Matches are framed by a mark in one pass over the text, so the pieces
    between marks are, in turn, gap, match, gap and so on; positions are sums of
    their lengths in code points. A mark already in the text is swapped for
    another control character of the same length first.

    Appending to an array copies it. Pieces are therefore gone through in blocks
    of about the square root of their number, and each block's matches are then
    moved to where the block starts.
    """
    framed = F.regexp_replace(F.translate(text, _MARK, "\x02"), f"({rule.pattern})", f"{_MARK}$1{_MARK}")

    def value(match: Column) -> Column:
        return F.regexp_extract(match, rule.pattern, rule.value_group) if rule.value_group else match

    nothing = F.array().cast("array<struct<start: int, end: int>>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))

    def step(state: Column, piece: Column, is_match: Column) -> Column:
        end = state["at"] + F.length(piece)
        found = F.when(
            is_match & (F.length(value(piece)) >= rule.min_length),
            F.concat(state["found"], F.array(F.struct(state["at"].alias("start"), end.alias("end")))),
        ).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    pieces = F.transform(F.split(framed, _MARK), lambda p, i: F.struct(p.alias("text"), (i % 2 == 1).alias("is_match")))

    def append_block(state: Column, block: Column) -> Column:
        moved = F.transform(
            block["found"], lambda f: F.struct((f["start"] + state["at"]).alias("start"), (f["end"] + state["at"]).alias("end"))
        )
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], moved).alias("found"))

    def spans_of(pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        starts = F.sequence(F.lit(1), F.size(pieces), size)
        blocks = F.transform(
            starts, lambda i: F.aggregate(F.slice(pieces, i, size), start, lambda s, p: step(s, p["text"], p["is_match"]))
        )
        return F.aggregate(blocks, start, append_block, lambda s: s["found"])

    # As an element of an array, the list of pieces is worked out once and not for every block.
    spans = F.flatten(F.transform(F.array(pieces), spans_of))
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(place).alias("place"),
            s["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.version).alias("rule"),
        ),
    )


def distinct_sorted(findings: Column) -> Column:
    """Findings in order, each once, by comparing neighbours only."""
    return F.flatten(
        F.transform(
            F.array(F.array_sort(findings)), lambda a: F.filter(a, lambda f, i: ~f.eqNullSafe(F.get(a, i - 1)))
        )
    )


def scan_new_contents(texts: DataFrame, ledger: str, rules: Sequence[SecretRule] = DEFAULT_RULES) -> DataFrame:
    """Scan what the ledger lacks and append it; return ``digest, findings`` for the given rules.

    Contents without findings are recorded too, so they are not scanned again.
    """
    spark = texts.sparkSession
    versions = F.array(*[F.lit(r.version) for r in rules])
    seen = open_store(spark, ledger, LEDGER).groupBy("digest").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    due = (
        distinct_contents(texts)
        .join(seen, "digest", "left")
        .withColumn("rules", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )
    nothing = F.array().cast(FINDINGS)
    found = [
        F.when(
            F.array_contains("rules", r.version) & F.col("text").rlike(r.pattern), rule_spans(F.col("text"), r, i)
        ).otherwise(nothing)
        for i, r in enumerate(rules)
    ]
    due.select("digest", "rules", F.concat(*found).alias("findings")).write.mode("append").parquet(ledger)
    wanted = F.filter(F.flatten(F.collect_list("findings")), lambda f: F.array_contains(versions, f["rule"]))
    return open_store(spark, ledger, LEDGER).groupBy("digest").agg(distinct_sorted(wanted).alias("findings"))


def find_secrets(files: DataFrame, ledger: str, rules: Sequence[SecretRule] = DEFAULT_RULES) -> DataFrame:
    """Each row of ``files`` as ``row`` with ``findings``, ordered by start and then by rule.

    ``files`` has a column ``text`` and any columns that name path and version.
    A null text counts as empty and has no findings; repeated rows each carry
    the findings of their content. Positions count code points; ends are
    exclusive.
    """
    found = scan_new_contents(files.select("text"), ledger, rules)
    return with_outcomes(packed(files, digest=content_digest(F.col("text"))), found)


def _joined(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts of the general rules, and all spans."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, run_folder(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["place"] < len(BASE_RULES))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[_count_of(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
    )
