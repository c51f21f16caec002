"""Word BPE coding, importance resampling and the source audit against plain versions, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortline.llm import divergence, merge_rounds, resampling
from cohortline.llm.encoding import tokenizer_definition
from text_frames import DOCUMENTS, odd_documents, words


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition(name=merge_rounds.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(definition):
    library = Tokenizer.from_buffer(definition)
    library.no_padding()
    library.no_truncation()
    return library


def mixed_texts(seed, n):
    letters = list("aaabeimnstIMST .,'\n\t\x1c\x85\xa0 12２éÉ漢字İσΣ<|>-́\U0001f600")
    parts = [*letters, "<|endoftext|>", "<|startoftext|>", "'s", "the", "ing"]
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(n)]


def test_ids_and_texts_equal_the_librarys(definition, tokenizer):
    texts = ["", None, " ", "aaaa aaaaa", *mixed_texts(5, 4000)]
    coder, found = merge_rounds.coder(definition), []
    for ids, ends in coder.encode(pa.array(texts)):
        runs = [ids[a:b].tolist() for a, b in zip([0, *ends], ends)]
        found += zip(runs, coder.decode(ids, ends).to_pylist(), strict=True)
    for text, (ids, decoded) in zip(texts, found, strict=True):
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_a_very_long_word_is_encoded_whole(definition, tokenizer):
    rng = random.Random(3)
    word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000))
    [(ids, _)] = merge_rounds.coder(definition).encode(pa.array([word]))
    assert ids.tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_runs_of_words_fall_into_their_buckets():
    texts = ["", *mixed_texts(1, 500), "A b-c9", ""]
    found, n_words, n_runs = resampling.WordRuns().buckets(texts)
    end = 0
    for text, n, runs in zip(texts, n_words, n_runs, strict=True):
        plain = plain_words(text)
        expected = [crc32(run.encode()) % 10_000 for run in plain_runs(plain)]
        start, end = end, end + runs
        assert n == len(plain) and sorted(found[start:end].tolist()) == sorted(expected)


def plain_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def plain_runs(found):
    return [" ".join(found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1)]


def plain_sample(docs, target, percent):
    def buckets(text):
        return [crc32(run.encode()) % 10_000 for run in plain_runs(plain_words(text))]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in (docs.values(), target))
    n_s, n_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(10_000)]
    rows = {}
    for key, text in docs.items():
        weight = sum(gain[b] for b in buckets(text))
        drawn = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows[key] = (len(buckets(text)), weight, weight + noise)
    long = sorted((k for k in rows if len(plain_words(docs[k])) >= 20), key=lambda k: (-rows[k][2], k))
    ranks = {k: i for i, k in enumerate(long[: len(long) * percent // 100], start=1)}
    return {k: (*row, ranks.get(k)) for k, row in rows.items()}


def test_sample_equals_a_plain_one(spark):
    texts = {i: " ".join(words(i, 5 + i % 40)) for i in range(300)} | {300: None, 301: ""}
    target = [" ".join(words(i, 30)) for i in range(0, 300, 9)]
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(docs, wanted, percent=20).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_sample(texts, target, 20)
    assert sum(r.rank is not None for r in found) > 20


def plain_audit(rows, least, top):
    def difference(p, q):
        return (p - q) * (p - q) // q

    in_docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        in_docs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    found = set()
    for lang, sources in counts.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least]

        def shares(group):
            total = sum(group[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (group[t] + 1) // total for t in kept}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(difference(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-difference(own[s][t], whole[t]), t) for t in kept if sources[s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(items, start=1)}
    return found


@pytest.mark.parametrize("partitions", [1, 7])
def test_audit_equals_sums_over_all_terms(spark, partitions):
    rng = random.Random(8)
    vocabulary = words(1, 150) + ["Ñu", "ñu", "漢字"]
    rows = [
        (rng.choice(["en", "fr", None]), f"s{min(rng.randint(0, 9), 5)}", " ".join(rng.choices(vocabulary[: rng.randint(3, 150)], k=rng.randint(0, 30))))
        for _ in range(400)
    ]
    rows += [("de", "a", "one"), ("de", "b", None), ("it", None, "x x x"), ("en", "silent", "123 456")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(partitions)
    found = [tuple(r) for r in divergence.audit_sources(docs, top_terms=10).collect()]
    expected = plain_audit(rows, 3, 10)
    assert len(found) == len(expected) and set(found) == expected


def test_odd_and_empty_tables(spark, definition):
    odd, empty = odd_documents(spark), spark.createDataFrame([], DOCUMENTS)
    packed = F.struct("*").alias("row")
    coded = merge_rounds.encode_and_decode(odd.select(packed, "text"), definition)
    assert coded.count() == 9 and coded.where("size(ids) = 0").count() == 4
    assert merge_rounds.encode_and_decode(empty.select(packed, "text"), definition).isEmpty()
    sampled = resampling.resample(odd, odd, percent=50)
    assert sampled.count() == 9 and sampled.where("rank IS NOT NULL").count() == 2
    assert sampled.where("rank IS NOT NULL").agg(F.max("rank")).first()[0] == 2
    assert resampling.resample(empty, odd).isEmpty() and resampling.resample(odd, empty).count() == 9
    # French has a single source, so there is nothing to compare it with.
    audited = divergence.audit_sources(odd, least_documents=2)
    assert audited.where("lang = 'fr'").count() == audited.where("lang = 'fr' AND part = 'term'").count()
    assert divergence.audit_sources(empty).isEmpty()
