"""Small document tables for tests. All texts are made up."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size bigint"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


def documents(spark, texts):
    """Documents 0, 1, ... with the given texts, and columns named like the operators' own."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "r", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, and fully repeated rows."""
    long = " ".join(words(1, 30_000))
    plain = " ".join(words(2, 60))
    rows = [
        (None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
        (1, "", "en", "a", 0, "r", 1),
        (2, " \n\t ", None, "a", 0, "r", 1),
        (3, long, "en", None, len(long), "r", 1),
        (4, plain, "fr", "b", 9, "r", 1),
        (4, plain, "fr", "b", 9, "r", 1),
        (5, plain, "en", "b", 9, None, None),
        (None, plain, "en", "b", 9, None, None),
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
