"""Byte-pair encoding of many words at once, and decoding.

For BPE tokenizers that drop white space and mark the end of each word. The
tokenizer's own library normalises texts and splits them into words; the merges
run here. The symbols of many distinct words lie in one flat array. Each round
looks up all neighbouring pairs in the sorted pairs of the merge table and
merges every word's lowest-ranked one, so a batch takes about as many rounds as
its longest word needs, however many words it has.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.encoding import ColumnEncoder, tokenizer_definition
from cohortline.plans.common import load

WORD_TOKENIZER = "word_bpe_49k.json"
_NO_RANK = np.iinfo(np.int32).max

_coders: dict[bytes, "WordCoder"] = {}


class MergeTable:
    """Merges of a BPE model: sorted pairs of symbol ids, with each pair's rank and the symbol it becomes."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocabulary[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], dtype=np.int64)
        self._size = max(vocabulary.values()) + 1
        keys = left * self._size + right
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._ranks = order.astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)

    def apply(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words as far as possible: symbols and their words, in the order given.

        ``words`` numbers the word of each symbol and never falls.
        """
        done = []
        while len(symbols):
            keys = symbols[:-1] * self._size + symbols[1:]
            places = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            mergeable = (self._keys[places] == keys) & (words[:-1] == words[1:])
            # The last symbol has no pair.
            ranks = np.append(np.where(mergeable, self._ranks[places], _NO_RANK), _NO_RANK)
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            lengths = np.diff(starts, append=len(words))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            finished = lowest == _NO_RANK
            done.append((symbols[finished], words[finished]))
            chosen = (ranks == lowest) & ~finished
            # Of overlapping pairs, as in "aaa", every second one merges, from the left.
            at = np.flatnonzero(chosen)
            follows = np.diff(at, prepend=-2) == 1
            run_starts = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run_starts) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = self._merged[ranks[at]]
            kept = ~finished
            kept[at + 1] = False
            symbols, words = symbols[kept], words[kept]
        if done:
            symbols, words = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]


class WordCoder(ColumnEncoder):
    """Encodes text columns with a word-wise BPE tokenizer, given as the bytes of its JSON file, and decodes ids."""

    def __init__(self, definition: bytes):
        super().__init__(definition)
        model = json.loads(definition)["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self._merges = MergeTable(vocabulary, model["merges"])
        # Characters that some merge brings together. Words fall apart at all others, which keeps long words short.
        self._meet = np.zeros((512, 512), dtype=bool)
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._meet[ord(left[-1]), ord(right[0])] = True
        # Symbol ids by code point: inside a word, and at its end.
        letters = {ord(c): i for c, i in vocabulary.items() if len(c) == 1}
        self._inner = np.zeros(max(letters) + 1, dtype=np.int64)
        self._last = self._inner.copy()
        for code, symbol in letters.items():
            self._inner[code] = symbol
            self._last[code] = vocabulary.get(chr(code) + suffix, symbol)
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        size = self._tokenizer.get_vocab_size()
        self._tokens = pa.array([self._tokenizer.id_to_token(i) or "" for i in range(size)], pa.large_string())

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, a part of a text that holds whole words."""
        if not self._special:
            return self._encode_plain(pieces)
        # The library finds special strings before it does anything else. Cut there, every second part is one.
        cut = {p: self._special_pattern.split(p) for p in pieces if any(s in p for s in self._special)}
        plain = list(dict.fromkeys(chain([p for p in pieces if p not in cut], *[parts[::2] for parts in cut.values()])))
        ids = dict(zip(plain, self._encode_plain(plain)))
        for piece, parts in cut.items():
            parts[::2] = [ids[p] for p in parts[::2]]
            parts[1::2] = [np.array([self._tokenizer.token_to_id(p)], "<u4").tobytes() for p in parts[1::2]]
            ids[piece] = b"".join(parts)
        return [ids[p] for p in pieces]

    def _encode_plain(self, pieces: list[str]) -> list[bytes]:
        normalize = self._tokenizer.normalizer.normalize_str
        texts = [p.lower() if p.isascii() else normalize(p) for p in pieces]
        ends = np.cumsum([len(t) + 1 for t in texts])
        found = self._tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(texts))
        numbers: dict[str, int] = {}
        used = np.array([numbers.setdefault(word, len(numbers)) for word, _ in found], dtype=np.int64)
        piece_of = np.searchsorted(ends, np.array([span[0] for _, span in found], dtype=np.int64), side="right")
        ids, word_ends = self._encode_words(list(numbers))
        content = ids.astype("<u4").tobytes()
        bounds = [0, *(word_ends * 4).tolist()]
        encoded = [content[a:b] for a, b in zip(bounds, bounds[1:])]
        firsts = np.searchsorted(piece_of, np.arange(len(pieces) + 1)).tolist()
        in_order = used.tolist()
        return [b"".join([encoded[w] for w in in_order[a:b]]) for a, b in zip(firsts, firsts[1:])]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, and where each one's ids end."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self._inner[codes]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self._last[codes[ends - 1]]
        apart = np.ones(len(codes), dtype=bool)
        apart[1:] = ~self._meet[codes[:-1], codes[1:]]
        apart[(ends - lengths)] = True
        starts = np.flatnonzero(apart)
        ids, of = self._merges.apply(symbols, np.cumsum(apart) - 1)
        return ids, np.searchsorted(starts[of], ends)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of consecutive runs of ids: their tokens joined by one space, special ones included.

        That is how the library decodes for tokenizers that define no decoder.
        """
        runs = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), self._tokens.take(pa.array(ids)))
        return pc.binary_join(runs, pa.scalar(" ", runs.type.value_type))


def coder(definition: bytes) -> WordCoder:
    """This worker process's coder for a tokenizer definition."""
    if definition not in _coders:
        _coders[definition] = WordCoder(definition)
    return _coders[definition]


def encode_and_decode(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Each row ``(row, text)`` as ``row`` with the ``ids`` of its text and the text ``decoded`` from them.

    Ids are those of the tokenizer's own library without added special tokens;
    special strings inside a text get their ids. A null or blank text has no
    ids and decodes to an empty text. Every row is kept, repeated ones too, and
    texts are taken whole; a word without any break takes one round per merge
    it needs.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = coder(tokenizer)
        for batch in batches:
            first = 0
            for ids, ends in words.encode(batch.column("text")):
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids.astype(np.int32)))
                rows = batch.column("row").slice(first, len(ends))
                decoded = words.decode(ids, ends).cast(pa.string())
                yield pa.RecordBatch.from_arrays([rows, lists, decoded], names=["row", "ids", "decoded"])
                first += len(ends)

    result = docs.select("row", F.array().cast("array<int>").alias("ids"), F.lit("").alias("decoded"))
    return docs.select("row", "text").mapInArrow(coded, result.schema)


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word tokens of every document, with digests of its ids and of the text decoded from them."""
    docs = load(spark, data_dir, "documents").select(F.struct("doc_id").alias("row"), "text")
    return encode_and_decode(docs, tokenizer_definition(name=WORD_TOKENIZER)).select(
        "row.doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
