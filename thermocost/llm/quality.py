"""Quality of documents: gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .boosting import fit_trees
from .labelled import FIT_ROWS, SURE, fitting_rows, fold
from .pieces import text_slices
from .wordhash import hash_words, shingle_sets, text_bytes

FOLDS, HELD_OUT = 4, 2
# Kinds of bytes whose share is a statistic; all others count as letters.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'-", b"!?", b"|", b"#$%&*@^~+=_\\/<>", b"()[]{}\"`", bytes(range(128, 256)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; a null or empty text has zeros."""
    raw, at = text_bytes(texts)
    kind = np.zeros(256, np.int64)
    for i, members in enumerate(KINDS, 1):
        kind[list(members)] = i
    n, size = len(texts), np.diff(at)
    width = len(KINDS) + 1
    counts = np.bincount(np.repeat(np.arange(n) * width, size) + kind[raw], minlength=n * width).reshape(n, width)
    words, lines = hash_words(texts), hash_words(texts, b"\n")
    repeats = np.zeros((n, 4))
    for i, (a, b, c, d, grams) in enumerate(zip(words.bounds[:-1], words.bounds[1:], lines.bounds[:-1], lines.bounds[1:], shingle_sets(words, 3), strict=True)):
        if b > a:
            own = np.sort(words.hashes[a:b])
            begin = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            repeats[i] = len(begin) / (b - a), np.diff(begin, append=b - a).max() / (b - a), len(grams) / max(1, b - a - 2), len(np.unique(lines.hashes[c:d])) / max(1, d - c)
    number = np.diff(words.bounds)
    length = np.concatenate(([0], np.cumsum(words.lengths)))[words.bounds]
    return np.column_stack((counts / np.maximum(1, size)[:, None], repeats, np.log1p(number), np.diff(length) / np.maximum(1, number), np.diff(lines.bounds) / np.maximum(1, number)))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every row of ``docs (doc_id, text)`` for quality: doc_id, held_out, score, predicted.

    The trees are fitted on at most ``fit_rows`` rows of ``labels (doc_id,
    quality)`` outside the held-out fold and see nothing but the text. Null texts
    count as empty and get a score too; rows without an id are never held out.
    Without usable labels, all scores are 0.5.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "text-statistics")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, texts in text_slices(b.column(1)):
                yield pa.RecordBatch.from_arrays([b.column(0).slice(start, len(texts)), pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))], ["doc_id", "statistics"])

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, statistics array<double>").write.parquet(path)
    measured = spark.read.parquet(path)
    rows = fitting_rows(measured, labels, "quality", folds, held_out, fit_rows).toPandas()
    width = len(text_statistics(pa.array([""]))[0])
    model = spark.sparkContext.broadcast(fit_trees(np.array(rows["statistics"].tolist()).reshape(-1, width), rows["quality"].to_numpy(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = model.value.score(b.column(1).flatten().to_numpy().reshape(-1, width))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found)], ["doc_id", "score"])

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= SURE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the ``documents`` table under ``root``, learnt from its ``labels``."""
    root = root.rstrip("/")
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
