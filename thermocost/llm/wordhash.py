"""Vectorised hashing of the words and word shingles of a batch of texts.

Texts arrive as Arrow string arrays; words are found and hashed on the UTF-8
bytes with numpy, without a Python object per word. A word is a maximal run of
bytes that are not separators; A-Z count as a-z. Hashes are 64-bit and do not
depend on the process, the batch or the position of the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE[_LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown as needed."""

    up = _powers(_BASE, 1024)
    down = _powers(pow(_BASE, -1, 1 << 64), 1024)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """Words of several texts: ``hashes[bounds[i]:bounds[i + 1]]`` are text i's, in order.

    ``begins`` are the words' places in the bytes of all texts together.
    """

    hashes: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _slices(raw: np.ndarray, separator: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into slices of about SLICE_BYTES that no word crosses."""
    start = 0
    while start < len(raw):
        stop = start + SLICE_BYTES
        while stop < len(raw):
            found = np.flatnonzero(separator[raw[stop : stop + SLICE_BYTES]])
            text = np.searchsorted(begins, stop)
            limit = begins[text] if text < len(begins) else len(raw)
            stop = min(limit, stop + int(found[0]) if len(found) else stop + SLICE_BYTES)
            if len(found) or stop == limit:
                break
        stop = min(stop, len(raw))
        yield start, stop
        start = stop


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = True) -> Words:
    """Hash every word of every text; a null or empty text has no words. ``fold``: A-Z count as a-z."""
    raw, at = text_bytes(texts)
    separator = np.zeros(256, bool)
    separator[list(separators)] = True
    hashes, lengths, places = [], [], []
    for start, stop in _slices(raw, separator, at):
        part = raw[start:stop]
        inside = ~separator[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[0] = edge[-1] = True
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[at[np.searchsorted(at, start) : np.searchsorted(at, stop)] - start] = True
        edges = np.flatnonzero(edge)
        word = inside[edges[:-1]]
        begin, end = edges[:-1][word], edges[1:][word]
        up, down = _Powers.upto(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((_BYTE_LOWER if fold else _BYTE)[part] * up, out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * down[begin]))
        lengths.append(end - begin)
        places.append(begin + start)
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64))
    begins = np.concatenate(places)
    return Words(np.concatenate(hashes), begins, np.concatenate(lengths), np.searchsorted(begins, at))


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``width``-word shingles; a shorter text is one shingle, no words none."""
    h, k = words.hashes, np.uint64(_BASE)
    rolled = h[: max(0, len(h) - width + 1)].copy()
    for i in range(1, width):
        rolled *= k
        rolled += h[i : len(h) - width + 1 + i]
    rolled = mix(rolled)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= width:
            s = np.sort(rolled[a : b - width + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) > 1 else s
        elif b > a:
            short = np.array([b - a], np.uint64)
            for x in h[a:b]:
                short = short * k + x
            yield mix(short)
        else:
            yield h[:0]
