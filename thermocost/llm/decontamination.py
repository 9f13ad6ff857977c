"""Finding and removing benchmark passages in training documents.

Texts are compared as sequences of lower-cased words of letters and digits. A
benchmark item is the set of its windows of ``WIDTH`` words; a shorter item is
one window. Windows are hashed and broadcast in sets of bounded size. Documents
are read once for each set (one, for all but huge benchmarks): every window of a
document is looked up in a table of hash bits, and the few that are found there
are compared word by word.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path
from .pieces import text_slices
from .wordhash import Words, hash_words, mix, text_bytes

WIDTH = 10
SET_WORDS = 1_000_000  # about the most benchmark words that are broadcast at once
PIECE_WORDS = 1_000  # longer items are cut, with overlaps, so that sets can be balanced
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "stop", "words")]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _windows(hashes: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For 1 to ``width`` words: a hash of the window that begins at each place and fits."""
    rolled = hashes
    for n in range(1, width + 1):
        if n > 1:
            rolled = rolled[:-1] * _FACTOR + hashes[n - 1 :]
        if not len(rolled):
            return
        yield n, mix(rolled + np.uint64(n))


class _Texts:
    """The words of several texts, to compare by hash or as they are."""

    def __init__(self, texts: pa.Array):
        self.words: Words = hash_words(texts, SEPARATORS)
        raw, self.begins = text_bytes(texts)
        self.raw = raw.tobytes()

    def window(self, first: int, n: int) -> bytes:
        """``n`` lower-cased words with single spaces."""
        begins, lengths = self.words.begins[first : first + n].tolist(), self.words.lengths[first : first + n].tolist()
        return b" ".join([self.raw[b : b + size] for b, size in zip(begins, lengths, strict=True)]).translate(_LOWER)


class PassageSet:
    """Windows of benchmark pieces ``(text, item_id)``, found by hash and confirmed by their words."""

    def __init__(self, pieces: pa.Table, width: int = WIDTH):
        self.width = width
        self.source = _Texts(pieces.column("text").combine_chunks() if len(pieces) else pa.array([], pa.string()))
        bounds, ids = self.source.words.bounds, pieces.column("item_id").to_pylist()
        piece, sizes = np.repeat(np.arange(len(ids)), np.diff(bounds)), np.minimum(np.diff(bounds), width)
        hashes, firsts, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, rolled in _windows(self.source.words.hashes, width):
            first = np.arange(len(rolled))
            own = (sizes[piece[first]] == n) & (piece[first] == piece[first + n - 1])
            hashes.append(rolled[own])
            firsts.append(first[own])
            lengths.append(np.full(own.sum(), n))
        hashes, firsts, lengths = map(np.concatenate, (hashes, firsts, lengths))
        order = np.argsort(hashes, kind="stable")
        self.owners: list[frozenset] = []  # each distinct set of items once
        number: dict[frozenset, int] = {}
        kept, owner = [], []
        edges = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0, [True]))).tolist() if len(order) else []
        for a, z in zip(edges[:-1], edges[1:], strict=True):
            same: dict[bytes, tuple[int, set]] = {}
            for i in order[a:z].tolist():
                text = self.source.window(firsts[i], lengths[i]) if z - a > 1 else b""
                same.setdefault(text, (i, set()))[1].add(ids[piece[firsts[i]]])
            for i, items in same.values():
                items = frozenset(items)
                if items not in number:
                    number[items] = len(self.owners)
                    self.owners.append(items)
                kept.append(i)
                owner.append(number[items])
        self.hashes, self.firsts, self.lengths, self.owner = hashes[kept], firsts[kept], lengths[kept], owner
        self.bits = max(16, len(kept).bit_length() + 5)
        self.table = np.zeros(1 << self.bits, bool)
        self.table[self.hashes >> np.uint64(64 - self.bits)] = True

    def _items(self, found: int, wanted: np.uint64, text: bytes) -> frozenset | None:
        while found < len(self.hashes) and self.hashes[found] == wanted:
            if self.source.window(self.firsts[found], self.lengths[found]) == text:
                return self.owners[self.owner[found]]
            found += 1
        return None

    def search(self, texts: pa.Array) -> Iterator[tuple[int, list[dict], frozenset]]:
        """Each text's number of words, the merged spans of its windows (places of bytes), and their items."""
        source = _Texts(texts)
        words, bounds = source.words, source.words.bounds
        change = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set[frozenset]] = {}
        for n, hashes in _windows(words.hashes, self.width):
            if not (self.lengths == n).any():
                continue
            first = np.flatnonzero(self.table[hashes >> np.uint64(64 - self.bits)])
            at = np.searchsorted(self.hashes, hashes[first])
            text = np.searchsorted(bounds, first, "right") - 1
            sure = (self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes[first]) & (first + n <= bounds[text + 1])
            for i, found, t in zip(first[sure].tolist(), at[sure].tolist(), text[sure].tolist(), strict=True):
                owners = self._items(found, hashes[i], source.window(i, n))
                if owners is not None:
                    change[i] += 1
                    change[i + n] -= 1
                    items.setdefault(t, set()).add(owners)
        hit = np.cumsum(change[:-1]) > 0
        for text, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if text not in items:
                yield b - a, [], frozenset()
                continue
            edge = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0]))))
            starts, lasts = words.begins[a + edge[::2]], a + edge[1::2] - 1
            stops = words.begins[lasts] + words.lengths[lasts]
            spans = np.stack((starts - source.begins[text], stops - source.begins[text], edge[1::2] - edge[::2]), 1)
            yield b - a, [dict(zip(("start", "stop", "words"), s, strict=True)) for s in spans.tolist()], frozenset().union(*items[text])


def _item_pieces(benchmark: DataFrame, width: int) -> DataFrame:
    """Items as ``(item_id, text, words)``, long ones cut into pieces that share ``width - 1`` words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, texts in text_slices(b.column(1)):
                source, rows = _Texts(texts), []
                for item, a, z in zip(b.column(0).slice(start, len(texts)).to_pylist(), source.words.bounds[:-1].tolist(), source.words.bounds[1:].tolist(), strict=True):
                    for first in range(a, max(a + 1, z - width + 1), PIECE_WORDS) if z > a else ():
                        n = min(PIECE_WORDS + width - 1, z - first)
                        rows.append((item, source.window(first, n).decode(), n))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))], ["item_id", "text", "words"])

    return benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(cut, "item_id string, text string, words long")


def _merged(spans: list[dict], more: list[dict], text: bytes) -> list[dict]:
    """Spans of two searches of one text, with overlapping ones made one."""
    out: list[dict] = []
    for s in sorted(spans + more, key=lambda s: (s["start"], s["stop"])):
        if out and s["start"] < out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], s["stop"])
        else:
            out.append(dict(s))
    for s in out:
        s["words"] = len(hash_words(pa.array([text[s["start"] : s["stop"]].decode()]), SEPARATORS).hashes)
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, set_words: int = SET_WORDS) -> DataFrame:
    """Look for windows of ``benchmark (item_id, text)`` in every whole text of ``docs (text, row)``.

    Returns ``text``, ``row`` as it came and ``found``: the text's number of
    words, the spans that benchmark windows cover (bytes from start to stop, and
    the words in them) and the distinct items they belong to. Null texts have no
    words. An item without an id marks words but is not listed. Repeated rows
    stay. With an empty benchmark nothing is found.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "benchmark-pieces")
    _item_pieces(benchmark, width).write.parquet(path)
    pieces = spark.read.parquet(path)
    sets = max(1, math.ceil((pieces.agg(F.sum("words")).first()[0] or 0) / set_words))
    nothing = F.lit(None).cast(FOUND).alias("found")
    found = docs.select(F.col("text").cast("string"), "row", nothing)
    for number in range(sets):
        own = pieces.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(sets)) == number).select("item_id", "text")
        passages = spark.sparkContext.broadcast(PassageSet(own.toArrow(), width))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for start, texts in text_slices(b.column(0)):
                    earlier, rows = b.column(2).slice(start, len(texts)), []
                    known = earlier.to_pylist() if earlier.null_count < len(earlier) else None
                    for i, (n, spans, items) in enumerate(passages.value.search(texts)):
                        if known:
                            items = items.union(known[i]["items"])
                            spans = _merged(known[i]["spans"], spans, texts[i].as_py().encode()) if spans and known[i]["spans"] else spans or known[i]["spans"]
                        rows.append({"n_words": n, "spans": spans, "items": sorted(i for i in items if i is not None)})
                    yield pa.RecordBatch.from_arrays([texts, b.column(1).slice(start, len(texts)), pa.array(rows, b.schema.field("found").type)], ["text", "row", "found"])

        found = found.mapInArrow(search, found.schema)
        if number + 1 < sets:
            path = scratch_path(spark, "searched-documents")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, set_words: int = SET_WORDS) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: doc_id, n_words, spans and items; see ``find_passages``."""
    rows = docs.select("text", F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("row"))
    return find_passages(rows, benchmark, width, set_words).select("row.doc_id", "found.*")


def without_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, width: int = WIDTH, set_words: int = SET_WORDS) -> DataFrame:
    """``docs`` without benchmark passages: their spans are cut out, or with ``whole_documents`` the documents dropped.

    The columns stay as they are, whatever their names; where nothing is cut, so does the text.
    """
    found = find_passages(docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), benchmark, width, set_words)
    if whole_documents:
        return found.where(F.size("found.spans") == 0).select("row.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, spans = b.column(0).to_pylist(), pc.struct_field(b.column(2), "spans").to_pylist()
            for i, own in enumerate(spans):
                if own:
                    raw, ends = texts[i].encode(), [0, *(s["stop"] for s in own)]
                    texts[i] = b"".join(raw[a:z] for a, z in zip(ends, [*(s["start"] for s in own), len(raw)], strict=True)).decode()
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *b.columns[1:]], b.schema.names)

    cleaned = found.mapInArrow(cut, found.schema)
    return cleaned.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table under ``root``.

    Returns doc_id, n_words, n_hit (words inside passages), n_items, the SHA-256
    of the comma-joined items, and whether any word was hit.
    """
    found = benchmark_overlap(spark.read.parquet(os.path.join(root, "documents.parquet")), spark.read.parquet(os.path.join(root, "benchmark.parquet")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
