"""Labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000  # the most labelled documents that a classifier is fitted on
SURE = 0.7  # the least score of a predicted 1


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a doc_id belongs to (null: null)."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def fitting_rows(docs: DataFrame, labels: DataFrame, target: str, folds: int, held_out: int, limit: int = FIT_ROWS) -> DataFrame:
    """At most ``limit`` documents with their label as ``target``, none of them in the held-out fold.

    Rows without an id or a label of 0 or 1 are left out. Which documents are
    used depends on a hash of their ids alone.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(target).cast("int").alias(target)).where(F.col(target).isin(0, 1) & (fold(folds) != held_out))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.join(F.broadcast(chosen), "doc_id")
