"""Allow or block pages by their URL: explicit rules first, then a classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs. It catches hosts no rule
names, because words such as ``casino`` are recognised inside longer names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.labelled_sites import labelled_sites
from cohortline.llm.text import packed
from cohortline.plans.common import load

NGRAM_LENGTHS = (3, 4)
FEATURES = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a URL without ``://``.

    The host ends at the first ``/``, ``?`` or ``#`` after the first ``://``;
    the path runs from there to ``?``, ``#`` or the end.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct ``(rule, verdict)``; null if none fits."""
    by_length = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    fitting = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in by_length
    ]
    return F.coalesce(*fitting)


def _ngrams(value: Column, mark: str) -> Column:
    """Character n-grams of a value, marked with the part of the URL they come from."""

    def of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(value) - n + 1)
        grams = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(value, i, n)))
        return F.when(F.length(value) >= n, grams).otherwise(F.array().cast("array<string>"))

    return reduce(F.concat, [of(n) for n in NGRAM_LENGTHS])


def _features(host: Column, path: Column) -> Column:
    return F.concat(_ngrams(host, "host:"), _ngrams(path, "path:"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table ``(url, blocked)``."""
    return spark.createDataFrame(labelled_sites(), "kind string, url string, blocked double").drop("kind")


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table ``(url, blocked)``."""
    host, path = host_and_path(F.col("url"))
    grams = labelled.select("blocked", _features(host, path).alias("grams"))
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="blocked", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(grams)


def judge_urls(
    pages: DataFrame, model: PipelineModel, rules: Sequence[UrlRule] = DEFAULT_RULES, threshold: float = 0.7
) -> DataFrame:
    """Each row of ``pages`` as ``row`` with ``host``, ``path``, ``rule``, ``p_blocked`` and ``verdict``.

    A fitting rule decides; otherwise the URL is blocked when the classifier's
    probability exceeds ``threshold``, which is set above a half because a good
    page lost is worse than a bad one let through to the later filters. Null and malformed URLs have empty host
    and path and are left to the classifier, which has no evidence against
    them. Repeated rows get the same verdict.
    """
    host, path = host_and_path(F.col("url"))
    parts = packed(pages, url=F.col("url")).select("row", host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("grams", _features(F.col("host"), F.col("path"))))
    matched = longest_rule(F.col("host"), F.col("path"), rules)
    blocked = vector_to_array("probability")[1]
    return scored.select("row", "host", "path", matched.alias("matched"), blocked.alias("p_blocked")).select(
        "row",
        "host",
        "path",
        F.col("matched.rule").alias("rule"),
        "p_blocked",
        F.coalesce("matched.verdict", F.when(F.col("p_blocked") > threshold, "block").otherwise("allow")).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, train_url_classifier(labelled_urls(spark)))
    return judged.select(F.col("row.page_id").alias("page_id"), "host", "path", "rule", "verdict", "p_blocked")
