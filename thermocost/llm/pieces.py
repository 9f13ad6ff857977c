"""Tokenizing long corpora piece by piece.

Byte-level and word-level tokenizers never merge across the start of a word, so
a text can be cut in front of every single space and its pieces tokenized one at
a time. Pieces are found and hashed with numpy; what a piece gives is worked out
once and remembered by its 64-bit hash. Texts in which a space meets more white
space are tokenized whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from .wordhash import hash_words, text_bytes

KEPT_PIECES = 2_000_000  # what a Python worker remembers; later pieces are tokenized each time
SLICE_BYTES = 4 << 20
_FIRST = np.uint64(0x5851F42D4C957F2D)  # tells a text's first piece, which has no space in front
_WHOLE = -2


def tokenizer_json(path: str | None, default: str) -> str:
    """The tokenizer file's text, for sending to the executors; ``path`` defaults to one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(json: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about SLICE_BYTES with their places, so that memory does not follow the batch size."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cut = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(texts)]
    yield from ((a, texts.slice(a, b - a)) for a, b in zip(cut[:-1], cut[1:], strict=True) if b > a)


class _Slots:
    """An open-addressing table from nonzero 64-bit hashes to numbers."""

    def __init__(self, size: int):
        self.keys, self.codes = np.zeros(size, np.uint64), np.zeros(size, np.int32)

    def find(self, h: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        out, todo, mask = np.full(len(h), -1, np.int64), np.arange(len(h)), np.uint64(len(self.keys) - 1)
        slot = h & mask
        while len(todo):
            key = self.keys[slot]
            hit = key == h[todo]
            out[todo[hit]] = self.codes[slot[hit]]
            more = ~hit & (key != 0)
            todo, slot = todo[more], (slot[more] + np.uint64(1)) & mask
        return out

    def add(self, h: np.ndarray, codes: np.ndarray) -> None:
        """Add distinct new hashes."""
        mask = np.uint64(len(self.keys) - 1)
        slot = h & mask
        while len(h):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = h[free]
            placed = self.keys[slot] == h
            self.codes[slot[placed]] = codes[placed]
            h, codes, slot = h[~placed], codes[~placed], (slot[~placed] + np.uint64(1)) & mask


class Pieces:
    """Cuts texts into pieces and numbers these; subclasses work out what a piece gives."""

    def __init__(self, kept: int | None = None):
        self.kept = kept or KEPT_PIECES
        self.slots = _Slots(1 << (2 * self.kept - 1).bit_length())
        self.known = 0

    def learn(self, pieces: list[str]) -> None:
        """Append what each of ``pieces`` gives."""
        raise NotImplementedError

    def forget(self, known: int) -> None:
        """Keep what the first ``known`` pieces give."""
        raise NotImplementedError

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all pieces in order, and where each text's begin; valid until the next call."""
        self.forget(self.known)
        raw, at = text_bytes(texts)
        words = hash_words(texts, b" ", fold=False)
        h, begins, bounds = words.hashes, words.begins, words.bounds
        some = np.flatnonzero(bounds[1:] > bounds[:-1])
        first = bounds[some][begins[bounds[some]] == at[some]]
        h[first] ^= _FIRST
        h[h == 0] = 1
        code = self.slots.find(h)
        missing = np.flatnonzero(code == -1)
        next_code = self.known
        if len(missing):
            new, place, back = np.unique(h[missing], return_index=True, return_inverse=True)
            place = missing[place]
            leads = np.isin(place, first)
            strings = [("" if lead else " ") + raw[a : a + n].tobytes().decode() for a, n, lead in zip(begins[place].tolist(), words.lengths[place].tolist(), leads.tolist(), strict=True)]
            cut = np.array([not s[:1] == " " or not s[1].isspace() for s in strings])
            codes = np.full(len(new), _WHOLE, np.int64)
            codes[cut] = next_code + np.arange(cut.sum())
            self.learn([s for s, c in zip(strings, cut.tolist(), strict=True) if c])
            next_code += int(cut.sum())
            code[missing] = codes[back]
            keep = codes < self.kept
            self.slots.add(new[keep & cut], codes[keep & cut])
            self.known = min(next_code, max(self.known, self.kept))
        # A space that no piece follows, or more white space after one: the whole text counts as one piece.
        spaces = np.diff(np.searchsorted(np.flatnonzero(raw == 0x20), at))
        leading = np.zeros(len(texts), np.int64)
        leading[np.searchsorted(bounds, first, side="right") - 1] = 1
        whole = spaces != np.diff(bounds) - leading
        whole[np.searchsorted(bounds, np.flatnonzero(code == _WHOLE), side="right") - 1] = True
        if whole.any():
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            cut, whole = ~whole[text], np.flatnonzero(whole)
            self.learn([texts[i].as_py() for i in whole.tolist()])
            code, text = np.append(code[cut], next_code + np.arange(len(whole))), np.append(text[cut], whole)
            order = np.argsort(text, kind="stable")
            code, bounds = code[order], np.searchsorted(text[order], np.arange(len(texts) + 1))
        return code, bounds


class PieceEncoder(Pieces):
    """Token ids of whole texts, equal to those of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    _made: dict[int, PieceEncoder] = {}

    def __init__(self, json: str, kept: int | None = None):
        super().__init__(kept)
        self.tokenizer = load_tokenizer(json)
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)
        self.count = 0

    @classmethod
    def of(cls, json: str) -> PieceEncoder:
        """This worker's encoder for ``json``."""
        if hash(json) not in cls._made:
            cls._made[hash(json)] = cls(json)
        return cls._made[hash(json)]

    def learn(self, pieces: list[str]) -> None:
        for a in range(0, len(pieces), 20_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces[a : a + 20_000], add_special_tokens=False)]
            ends = self.ends[self.count] + np.cumsum([len(x) for x in found])
            while len(self.ids) < ends[-1]:
                self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
            while len(self.ends) <= self.count + len(found):
                self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
            self.ids[self.ends[self.count] : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1] - self.ends[self.count]))
            self.ends[self.count + 1 : self.count + 1 + len(found)] = ends
            self.count += len(found)

    def forget(self, known: int) -> None:
        self.count = known

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin. Null: empty; ``end_id`` closes every text."""
        code, bounds = self.look_up(texts)
        begin, size = self.ends[code], self.ends[code + 1] - self.ends[code]
        stop = np.concatenate((np.zeros(1, np.int64), np.cumsum(size)))
        at = stop[bounds]
        if end_id is None:
            return self.ids[np.repeat(begin - stop[:-1], size) + np.arange(stop[-1])], at
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        ids = np.full(stop[-1] + len(texts), end_id, np.uint32)
        place = np.arange(stop[-1]) + np.repeat(text, size)
        ids[place] = self.ids[np.repeat(begin - stop[:-1], size) + np.arange(stop[-1])]
        return ids, at + np.arange(len(texts) + 1)
