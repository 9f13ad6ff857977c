"""Token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pieces import Pieces, load_tokenizer, text_slices, tokenizer_json

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 512
_BITS = 20  # of a token id, and of a place in a word


class MergeCounter(Pieces):
    """Counts the tokens of texts for a byte-level BPE vocabulary.

    A word starts as a linked list of bytes. A heap holds its adjacent pairs by
    merge rank; the lowest is merged until none is left. The count is the number
    of bytes less the number of merges.
    """

    _made: dict[int, MergeCounter] = {}

    def __init__(self, source: str, kept: int | None = None):
        super().__init__(kept)
        spec = json.loads(source)
        if spec["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]) or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        self.split = load_tokenizer(source).pre_tokenizer.pre_tokenize_str
        vocabulary = spec["model"]["vocab"]
        self.symbol = {c: i for c, i in vocabulary.items() if len(c) == 1}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        # A pair's rank and, in the low bits, what the pair becomes.
        self.merge = {vocabulary[a] << _BITS | vocabulary[b]: rank << _BITS | vocabulary[a + b] for rank, (a, b) in reversed(list(enumerate(merges)))}
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.values, self.count = np.zeros(1 << 16, np.int64), 0

    @classmethod
    def of(cls, source: str) -> MergeCounter:
        """This worker's counter for ``source``."""
        if hash(source) not in cls._made:
            cls._made[hash(source)] = cls(source)
        return cls._made[hash(source)]

    def word(self, symbols: str) -> int:
        """Tokens of one word, given in the vocabulary's characters for bytes."""
        n, merge = len(symbols), self.merge
        token = [self.symbol[c] for c in symbols]
        heap = [m << _BITS * 2 | i for i in range(n - 1) if (m := merge.get(token[i] << _BITS | token[i + 1])) is not None]
        if not heap:
            return n
        heapify(heap)
        after, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
        low, place = (1 << _BITS) - 1, (1 << _BITS * 2) - 1
        while heap:
            top = heappop(heap)
            i, m = top & place, top >> _BITS * 2
            j = after[i]
            if j >= n or token[i] < 0 or merge.get(token[i] << _BITS | token[j]) != m:
                continue  # one of the two has been merged meanwhile
            token[i], token[j] = m & low, -1
            k = after[i] = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if (m := merge.get(token[i] << _BITS | token[k])) is not None:
                    heappush(heap, m << _BITS * 2 | i)
            h = before[i]
            if h >= 0 and (m := merge.get(token[h] << _BITS | token[i])) is not None:
                heappush(heap, m << _BITS * 2 | h)
        return left

    def tokens(self, text: str) -> int:
        """Tokens of a text; special strings in it count as one each."""
        parts = self.special.split(text) if self.special and "<" in text else [text]
        return len(parts) - 1 + sum(self.word(w) for part in parts if part for w, _ in self.split(part))

    def learn(self, pieces: list[str]) -> None:
        while len(self.values) < self.count + len(pieces):
            self.values = np.concatenate((self.values, np.zeros_like(self.values)))
        self.values[self.count : self.count + len(pieces)] = [self.tokens(p) for p in pieces]
        self.count += len(pieces)

    def forget(self, known: int) -> None:
        self.count = known

    def totals(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text (null: 0)."""
        code, bounds = self.look_up(texts)
        return np.diff(np.concatenate((np.zeros(1, np.int64), np.cumsum(self.values[code])))[bounds])


def count_tokens(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: n_bytes in UTF-8, n_tokens and whether they exceed ``max_tokens``.

    Whole texts count, without begin, end or added tokens. A null text is empty
    and has 0 of both. Repeated rows and null ids stay; other columns are ignored.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, TOKENIZER))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter.of(source.value)
        for b in batches:
            for start, texts in text_slices(b.column(1)):
                n = counter.totals(texts)
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([b.column(0).slice(start, len(texts)), size, pa.array(n), pa.array(n > max_tokens)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the ``documents`` table under ``root``."""
    return count_tokens(spark.read.parquet(os.path.join(root, "documents.parquet")))
