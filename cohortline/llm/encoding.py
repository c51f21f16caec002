"""Token ids of whole text columns, inside Spark tasks.

A byte-level BPE tokenizer splits a text before it merges anything. It never
joins a character to white space after it, nor a letter to a comma or full stop
after it. A text can therefore be cut at these places and its pieces encoded on
their own, with the same ids. Pieces repeat far more often than texts do, so
each batch is reduced to its distinct pieces, and each worker process remembers
the ids of those it has seen.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bounds on a worker's memory: bytes of text encoded at once, pieces remembered and their length.
_BATCH_BYTES = 8 << 20
_MOST_REMEMBERED = 600_000
_LONGEST_REMEMBERED = 48
# Pieces joined into one text for the tokenizer.
_JOINED = 1000

_SPACE, _LINE_FEED, _COMMA, _FULL_STOP = 32, 10, 44, 46

_encoders: dict[bytes, "ColumnEncoder"] = {}


def _after_other_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space other than space and line feed.

    These are the control characters 9 to 13 and 28 to 31, and Unicode's wide,
    narrow and no-break spaces in their UTF-8 form.
    """
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    control = ((one >= 9) & (one <= 13) & (one != _LINE_FEED)) | ((one >= 28) & (one <= 31))
    latin = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    general = (three == 0xE2) & ((two == 0x80) | (two == 0x81))
    return control | latin | general | (three == 0xE1) | ((three == 0xE3) & (two == 0x80) & (one == 0x80))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes before which the text may be cut."""
    blank = (data == _SPACE) | (data == _LINE_FEED)
    starts = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    starts = starts[~_after_other_space(data, starts)]
    lower = data | 32
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    stops = np.flatnonzero(((data[1:] == _COMMA) | (data[1:] == _FULL_STOP)) & letter[:-1]) + 1
    return np.concatenate([starts, stops])


class ColumnEncoder:
    """Encodes text columns with a tokenizer given as the bytes of its JSON file."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added = self._tokenizer.get_added_tokens_decoder()
        self._special = [t.content for t in added.values()]
        plain = [(i, t.content) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.normalized)]
        self._mark_id, self._mark = plain[0] if plain else (None, "")
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.

        A tokenizer first cuts a text at its special strings, so pieces joined
        by one are encoded independently. That takes half the time of encoding
        them one by one, which is left for tokenizers without such a string and
        for pieces that contain one.
        """
        alone = [p for p in pieces if not self._mark or not p or any(s in p for s in self._special)]
        ids = dict(zip(alone, (np.asarray(self._tokenizer.encode(p, add_special_tokens=False).ids, "<u4") for p in alone)))
        joined = [p for p in pieces if p not in ids] if ids else pieces
        runs = [joined[i : i + _JOINED] for i in range(0, len(joined), _JOINED)]
        texts = [self._mark.join([*run, ""]) for run in runs]
        encoded = [np.asarray(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.concatenate(encoded) if encoded else np.empty(0, "<u4")
        ends = np.flatnonzero(flat == self._mark_id) * 4
        content, starts = flat.tobytes(), [0, *(ends[:-1] + 4).tolist()]
        found = dict(zip(joined, [content[a:b] for a, b in zip(starts, ends.tolist())]))
        return [found[p] if p in found else ids[p].tobytes() for p in pieces]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces. What was not needed for a while is forgotten first."""
        recent, older = self._recent, self._older
        missing = [p for p in pieces if p not in recent and p not in older]
        fresh = dict(zip(missing, self._encode(missing)))
        ids = [recent.get(p) or older.get(p) or fresh[p] for p in pieces]
        if len(recent) > _MOST_REMEMBERED // 2:
            self._older, self._recent = recent, {}
        self._recent.update((p, i) for p, i in zip(pieces, ids) if len(p) <= _LONGEST_REMEMBERED)
        return ids

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs of consecutive texts as ``(ids, ends)``: all their ids, and where each text's ids end.

        Ids are unsigned 32-bit integers. A null text has no ids.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BATCH_BYTES, side="right")) - 1)
            yield self._encode_run(texts, offsets[first : last + 1])
            first = last

    def _encode_run(self, texts: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        bounds = offsets - offsets[0]
        if not len(data):
            return np.empty(0, dtype="<u4"), np.zeros(len(bounds) - 1, dtype=np.int64)
        is_edge = np.zeros(len(data) + 1, dtype=bool)
        is_edge[bounds] = True
        if not self._cuts_special(data):
            is_edge[_cuts(data)] = True
        edges = np.flatnonzero(is_edge)
        pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
        distinct = pieces.dictionary_encode()
        ids = self._ids_of(distinct.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        which = distinct.indices.to_numpy()
        counts = lengths[which]
        ends = np.cumsum(counts)
        # For each piece in text order, the place of its ids in ``flat``, then one step per id.
        shift = np.repeat((np.cumsum(lengths) - lengths)[which] - (ends - counts), counts)
        pieces_before = np.searchsorted(edges, bounds[1:])
        return flat[shift + np.arange(len(shift))], np.concatenate([[0], ends])[pieces_before]

    def _cuts_special(self, data: np.ndarray) -> bool:
        """Whether a special string that contains a place to cut may occur in the text."""
        risky = [s.encode() for s in self._special if len(_cuts(np.frombuffer(s.encode(), dtype=np.uint8)))]
        whole = data.tobytes() if risky else b""
        return any(s in whole for s in risky)


def encoder(definition: bytes) -> ColumnEncoder:
    """This worker process's encoder for a tokenizer definition."""
    if definition not in _encoders:
        _encoders[definition] = ColumnEncoder(definition)
    return _encoders[definition]


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> bytes:
    """Contents of a tokenizer file in ``folder``, by default the folder named by ``TOKENIZER_DIR``.

    It is read once where the job is started and travels to the tasks with
    their code, so executors need no access to the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
