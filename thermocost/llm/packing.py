"""Packing documents into training sequences by Karmarkar-Karp differencing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pieces import PieceEncoder, text_slices, tokenizer_json

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
WINDOW = 2048
LONGEST_PIECE = 512  # of what is left of a document after its full windows
WINDOWS = 64  # balanced together
SPARE = 6  # tokens a window leaves free, so that near-equal windows stay within capacity


def balance(sizes: list[int], capacity: int) -> list[list[int]]:
    """Divide pieces into as few near-equal windows of at most ``capacity`` as differencing finds.

    Every piece starts as a partition of its own, with all other windows empty.
    The two partitions with the largest imbalance are merged, the fullest windows
    of one with the emptiest of the other, until one is left. If its fullest
    window exceeds the capacity, the window count rises by one.
    """
    if any(s > capacity for s in sizes):
        raise ValueError("a piece exceeds the capacity")
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        # An entry has the windows that are not empty, fullest first; the others hold nothing.
        heap = [(-s if k > 1 else 0, i, [(s, [i])]) for i, s in enumerate(sizes)]
        heapify(heap)
        turn = len(heap)
        while len(heap) > 1:
            (_, _, a), (_, _, b) = heappop(heap), heappop(heap)
            free = k - len(a)
            joined = a + b[:free]
            # What finds no empty window meets the other's emptiest first.
            for n, (s, items) in enumerate(b[free:], 1):
                t, own = a[-n]
                joined[len(a) - n] = (t + s, own + items)
            joined.sort(key=lambda w: -w[0])
            least = joined[-1][0] if len(joined) == k else 0
            heappush(heap, (least - joined[0][0], turn, joined))
            turn += 1
        windows = heap[0][2] if heap else []
        if not windows or windows[0][0] <= capacity:
            return [items for _, items in windows]
        k += 1


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pack ``docs (doc_id, text)`` into sequences of at most ``window`` tokens; one row per piece.

    A document is its text's ids and ``end_id`` (null text: ``end_id`` alone). Its
    full windows become sequences of their own, and the rest goes in short pieces
    to windows that are balanced together. Returns doc_id, start (its document's
    ids before the piece), length, ids_crc32 (ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset in the sequence and, if asked for,
    ``ids``. Partitions are packed independently, without a shuffle. Null and
    repeated ids are packed like others; other columns are ignored.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, TOKENIZER))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    room = (window - SPARE if window > 8 * SPARE else window) * WINDOWS
    longest = min(LONGEST_PIECE, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(source.value)
        sequence = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        waiting: list[tuple] = []  # pieces: document, start, ids, tokens of the document
        held = 0

        def place(piece: tuple, offset: int) -> None:
            doc, start, ids, total = piece
            out.append((doc, start, len(ids), zlib.crc32(ids), total, sequence, offset, *[ids.view("<i4")] * with_ids))

        def settle() -> None:
            nonlocal sequence, waiting, held
            for items in balance([len(p[2]) for p in waiting], window):
                offset = 0
                for i in items:
                    place(waiting[i], offset)
                    offset += len(waiting[i][2])
                sequence += 1
            waiting, held = [], 0

        def rows() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(c, pa.list_(pa.int32())) for c in columns[7:]], names)

        for b in batches:
            for first, texts in text_slices(b.column(1)):
                found, at = encoder.encode(texts, end_id)
                found = found.astype("<u4")
                for doc, a, z in zip(b.column(0).slice(first, len(texts)).to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                    start = a
                    while z - start >= window:
                        place((doc, start - a, found[start : start + window], z - a), 0)
                        sequence += 1
                        start += window
                    while start < z:
                        stop = min(z, start + longest, start + room - held)
                        waiting.append((doc, start - a, found[start:stop], z - a))
                        held, start = held + stop - start, stop
                        if held == room:
                            settle()
                if out:
                    yield rows()
        if waiting:
            settle()
            yield rows()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the ``documents`` table under ``root``."""
    return pack_documents(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
