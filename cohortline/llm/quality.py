"""Text quality from rules that vote, weighed by how reliable each rule proves to be.

Each rule looks at one measure of a text and votes *good*, *bad* or abstains.
No rule decides alone. Expectation-maximisation over the vote patterns of the
whole corpus estimates, without any labels, how often each rule votes *bad* on
bad and on good texts; the posterior probability of being good then combines
the votes of a text.

Votes take few values, so the corpus is first counted by vote pattern. The
pattern table has at most ``3 ** len(RULES)`` rows however large the corpus is,
and every iteration is one aggregation over it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.text import BLANKS, packed, words
from cohortline.operators.joins import materialize
from cohortline.plans.common import load

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
KEEP_PROBABILITY = 0.5
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Votes *bad* at ``bad_from`` or more of ``measure``, *good* at ``good_to`` or less, else abstains."""

    measure: str
    good_to: float
    bad_from: float


# Shares are per word (symbols, letters) or per line; measures are made by ``with_measures``.
RULES = (
    Rule("symbols_per_word", 0.02, 0.1),
    Rule("other_character_share", 0.07, 0.1),
    Rule("repeated_share", 0.02, 0.2),
    Rule("duplicate_line_share", 0.05, 0.3),
    Rule("capital_share", 0.15, 0.4),
    Rule("exclamations_per_word", 0.02, 0.2),
    Rule("odd_word_length", 0.0, 1.0),
)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(word_array: Column, hashes: Column) -> Column:
    """Words covered by windows whose content occurs at least twice in the text."""

    def covered(ordered: Column) -> Column:
        # ``ordered`` holds (window hash, position) in order, so equal windows are neighbours.
        repeats = F.filter(
            ordered,
            lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]),
        )
        positions = F.array_sort(F.transform(repeats, lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).cast("bigint").alias("total"))
        return F.aggregate(
            positions,
            start,
            lambda acc, p: F.struct(
                p.alias("last"), (acc["total"] + F.least(F.lit(WINDOW_WORDS), p - acc["last"])).alias("total")
            ),
            lambda acc: acc["total"],
        )

    tagged = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # A one-element array hands the sorted windows to the expression as a value, so they are sorted once.
    counted = F.transform(F.array(tagged), covered)[0]
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), counted).otherwise(F.lit(0).cast("bigint"))


def with_counts(packed_texts: DataFrame) -> DataFrame:
    """Add the counts every rule is built on to rows ``(row, text)``.

    ``n_words``; ``word_chars``, the characters inside words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside five-word windows that occur at least
    twice in the text. All are 0 for a null or empty text. Window contents are
    compared by 64-bit hash within one text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = packed_texts.select("row", text.alias("text"), words(text).alias("words"))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW_WORDS)]),
    )
    hashed = split.select(
        "row",
        "text",
        "words",
        F.when(F.size("words") >= WINDOW_WORDS, windows).otherwise(F.array().cast("array<bigint>")).alias("hashes"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0).alias("lines"),
    )
    letters_digits = F.length(F.regexp_replace("text", r"[^\p{L}\p{M}\p{N}]+", ""))
    return hashed.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        _without(F.col("text"), BLANKS).cast("bigint").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("hashes")).alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        letters_digits.cast("bigint").alias("n_letters_digits"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("bigint").alias("n_capitals"),
        (F.length("text") - _without(F.col("text"), "!")).cast("bigint").alias("n_exclamations"),
    )


def _per(count: str, total: str) -> Column:
    return F.coalesce(F.col(count) / F.nullif(F.col(total), F.lit(0)), F.lit(0.0))


def measures() -> dict[str, Column]:
    """The measures named by ``RULES``, from the counts of a text."""
    mean_length = _per("word_chars", "n_words")
    return {
        "symbols_per_word": _per("n_symbols", "n_words"),
        "repeated_share": _per("n_repeat_words", "n_words"),
        "duplicate_line_share": _per("n_dup_lines", "n_lines"),
        "other_character_share": F.when(F.col("word_chars") > 0, 1 - _per("n_letters_digits", "word_chars")).otherwise(0.0),
        "capital_share": _per("n_capitals", "n_letters_digits"),
        "exclamations_per_word": _per("n_exclamations", "n_words"),
        "odd_word_length": F.when((mean_length < 2.5) | (mean_length > 20), 1.0).otherwise(0.0),
    }


def votes() -> Column:
    """One letter per rule: ``b`` bad, ``g`` good, ``-`` abstains."""
    of = measures()
    return F.concat(
        *[
            F.when(of[r.measure] >= r.bad_from, "b").when(of[r.measure] <= r.good_to, "g").otherwise("-")
            for r in RULES
        ]
    )


def _log_odds_good(good_share: float, bad_given_good: list[float], bad_given_bad: list[float]) -> Column:
    """Log odds of a good text from its votes; an abstaining rule adds nothing."""
    terms = [F.lit(math.log(good_share / (1 - good_share)))]
    for i, (g, b) in enumerate(zip(bad_given_good, bad_given_bad), start=1):
        vote = F.substring("votes", i, 1)
        terms.append(
            F.when(vote == "b", math.log(g / b)).when(vote == "g", math.log((1 - g) / (1 - b))).otherwise(0.0)
        )
    return reduce(lambda x, y: x + y, terms)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def estimate_rules(patterns: DataFrame, rounds: int = 20, tolerance: float = 1e-3) -> Column:
    """Posterior probability of a good text, fitted on rows ``(votes, n)``.

    Starts from the assumption that a text with any *bad* vote is rather bad,
    then alternates between the posterior of each pattern and the rules' error
    rates. Rates stay inside (0.001, 0.999), so no single vote is ever final.
    An empty corpus keeps the starting rates.
    """
    share, on_good, on_bad = 0.9, [0.02] * len(RULES), [0.4] * len(RULES)
    posterior = F.when(F.instr("votes", "b") > 0, 0.2).otherwise(0.95)
    single_votes = patterns.select("votes", "n", F.posexplode(F.split("votes", "")).alias("rule", "vote"))
    for _ in range(rounds):
        sums = single_votes.groupBy("rule", "vote").agg(
            F.sum(F.col("n") * posterior).alias("good"), F.sum(F.col("n") * (1 - posterior)).alias("bad")
        )
        by_vote = {(r["rule"], r["vote"]): r for r in sums.collect()}
        if not by_vote:
            break

        def total(side: str, rule: int, letters: str) -> float:
            return sum(by_vote[rule, v][side] for v in letters if (rule, v) in by_vote)

        def rate(side: str, rule: int) -> float:
            # One pseudo-count on either side keeps rates defined for rules that always abstain.
            return min(0.999, max(0.001, (total(side, rule, "b") + 0.5) / (total(side, rule, "bg") + 1)))

        before = [share, *on_good, *on_bad]
        good, bad = total("good", 0, "bg-"), total("bad", 0, "bg-")
        share = min(0.999, max(0.001, good / (good + bad)))
        on_good = [rate("good", i) for i in range(len(RULES))]
        on_bad = [max(rate("bad", i), on_good[i]) for i in range(len(RULES))]
        posterior = _probability(_log_odds_good(share, on_good, on_bad))
        if max(abs(a - b) for a, b in zip(before, [share, *on_good, *on_bad])) < tolerance:
            break
    return _probability(_log_odds_good(share, on_good, on_bad))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` with its counts, votes and verdict.

    ``base_failed`` marks texts under ten words, or with over a fifth of their
    words in repeated five-word windows; ``p_good`` is the posterior quality
    probability; ``kept`` needs ``p_good`` of a half or more and no failed
    base check. Null and empty texts count as zero words and are not kept.
    Repeated rows are judged alike; an empty table gives an empty result.

    The counted rows are written once to the checkpoint folder, because both
    the estimate and the verdict read them.
    """
    counted = materialize(with_counts(packed(docs, text=docs[text])).withColumn("votes", votes()))
    patterns = materialize(counted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    judged = counted.withColumns({"base_failed": failed, "p_good": estimate_rules(patterns)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP_PROBABILITY))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, votes and keep decision for every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        "votes",
    )
