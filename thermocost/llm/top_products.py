"""Exact top-k search by inner product over norm buckets.

Vectors are ordered by length and cut into buckets. The longest ones are
searched first and give every query a score that its result must reach. Divided
by the lengths of the query and of a bucket's longest vector, that score is the
cosine a candidate in the bucket needs. Buckets beyond cosine 1 are skipped. In
the others, a low cosine prunes by length alone and a high one by the query's
largest coordinate. Exact products decide about what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import with_position
from ..session import scratch_path

K = 20
QUERY_STEP = 20
SCALE = 64
BUCKET = 4096  # vectors in a bucket
QUERIES = 512  # queries in a block
STEEP = 0.6  # the least cosine at which a coordinate prunes better than length
LAST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Vectors as floor(scale * x), longest first: position, vec_id, values, norm.

    Vectors that are null, empty or hold null or non-finite components are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = vectors.where(x.isNotNull() & (F.size(x) > 0) & finite).select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("values"))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("values", F.lit(0.0), lambda s, v: s + v * v)))
    return with_position(rows, [F.col("norm").desc(), F.col("vec_id"), F.xxhash64("values")], "position", "long")


def _packed(rows: DataFrame, block: str) -> DataFrame:
    """One row per ``block``: positions, ids and values of its vectors, longest first, and its longest norm."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        values = table.column("values").to_pylist()
        width = max(map(len, values))
        matrix = np.zeros((len(values), width))
        for i, v in enumerate(values):
            matrix[i, : len(v)] = v
        least = table.column("least").to_numpy()
        norm = table.column("norm").to_numpy()
        reach = float(np.min(np.divide(least, norm, out=np.where(least > 0, np.inf, -np.inf), where=norm > 0)))
        columns = [table.column("position").to_numpy(), table.column("vec_id").fill_null(LAST).to_numpy(), norm, least, matrix]
        return pa.table({block: table.column(block)[:1], "longest": [float(norm.max())], "reach": [reach], "width": [width], **{k: [c.tobytes()] for k, c in zip(("positions", "ids", "norms", "leasts", "matrix"), columns, strict=True)}})

    schema = f"{block} long, longest double, reach double, width long, positions binary, ids binary, norms binary, leasts binary, matrix binary"
    return rows.select(block, "position", "vec_id", "norm", "least", "values").groupBy(block).applyInArrow(pack, schema)


def _unpacked(row: dict) -> tuple[np.ndarray, ...]:
    kinds = {"positions": np.int64, "ids": np.int64, "norms": np.float64, "leasts": np.float64}
    return (*(np.frombuffer(row[c], k) for c, k in kinds.items()), np.frombuffer(row["matrix"], np.float64).reshape(-1, row["width"]))


def search_bucket(queries: tuple[np.ndarray, ...], bucket: tuple[np.ndarray, ...], k: int) -> list[tuple[int, int, int, int]]:
    """The best ``k`` of a bucket for each query, as (query position, query id, id, score), if they reach its least score."""
    at, names, lengths, leasts, asked = queries
    places, ids, norms, _, held = bucket
    width = min(asked.shape[1], held.shape[1])
    asked, held = asked[:, :width], held[:, :width]
    out = []

    def keep(q: int, chosen: np.ndarray, scores: np.ndarray) -> None:
        fit = (scores >= leasts[q]) & (places[chosen] != at[q])
        chosen, scores = chosen[fit], scores[fit]
        if len(scores) > k:
            fit = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            chosen, scores = chosen[fit], scores[fit]
        best = np.lexsort((ids[chosen], -scores))[:k]
        out.extend((int(at[q]), int(names[q]), int(ids[chosen[i]]), int(scores[i])) for i in best)

    # What a candidate's length must be, with room for rounding.
    need = np.divide(leasts, lengths, out=np.where(leasts > 0, np.inf, -np.inf), where=lengths > 0) * (1 - 1e-9)
    cosine = need / max(norms[0], 1e-300)
    by_length = np.flatnonzero(cosine < STEEP)
    if len(by_length):
        stop = int(np.searchsorted(-norms, -need[by_length].min(), side="right")) if need[by_length].min() > 0 else len(norms)
        products = asked[by_length] @ held[:stop].T
        for q, scores in zip(by_length.tolist(), products, strict=True):
            keep(q, np.arange(stop), scores)
    for q in np.flatnonzero((cosine >= STEEP) & (cosine <= 1)).tolist():
        stop = int(np.searchsorted(-norms, -need[q], side="right"))
        focus = int(np.argmax(np.abs(asked[q])))
        own = asked[q, focus] / lengths[q]
        spread = np.sqrt(max(0.0, (1 - cosine[q] ** 2) * (1 - own**2))) + 1e-9
        share = held[:stop, focus] / norms[:stop]
        # Within the angle that the cosine allows, the coordinate stays near the query's, or beyond it if the query points that way.
        low = -1.0 if -own >= cosine[q] else own * cosine[q] - spread
        high = 1.0 if own >= cosine[q] else own * cosine[q] + spread
        chosen = np.flatnonzero((share >= low) & (share <= high))
        keep(q, chosen, held[chosen] @ asked[q])
    return out


def _searched(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Search each pair of a query block and a bucket in ``queries (block, bucket, ...)``."""

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [hit for q in asked.to_pylist() for b in held.to_pylist() for hit in search_bucket(_unpacked(q), _unpacked(b), k)]
        columns = np.array(found, np.int64).reshape(-1, 4).T
        return pa.table(dict(zip(("position", "query_id", "vec_id", "score"), columns, strict=True)))

    spark, path = queries.sparkSession, scratch_path(queries.sparkSession, "queries")
    queries.write.parquet(path)
    queries, pairs = spark.read.parquet(path), spark.read.parquet(path).select("block", "bucket").join(buckets, "bucket")
    return queries.groupBy("block", "bucket").cogroup(pairs.groupBy("block", "bucket")).applyInArrow(run, "position long, query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, k: int = K, step: int = QUERY_STEP, scale: int = SCALE, bucket: int = BUCKET) -> DataFrame:
    """The ``k`` best other rows for every row whose vec_id is divisible by ``step``.

    ``vectors`` needs ``vec_id`` and ``embedding``. Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id, null last. Rows that
    repeat a query's vec_id are candidates for it and, as queries, have results
    of their own. Vectors of unequal length are compared on the coordinates that
    both have.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    ranked = whole_vectors(vectors, scale).withColumn("bucket", F.expr(f"(position - 1) div {bucket}"))
    ranked.write.parquet(path)
    ranked = spark.read.parquet(path)
    buckets_path = scratch_path(spark, "vector-buckets")
    _packed(ranked.withColumn("least", F.lit(float("-inf"))), "bucket").write.parquet(buckets_path)
    buckets = spark.read.parquet(buckets_path)
    queries = ranked.where(F.col("vec_id") % step == 0).withColumn("block", F.expr(f"position div {step * QUERIES}"))
    first = _packed(queries.withColumn("least", F.lit(float("-inf"))), "block").withColumn("bucket", F.lit(0).cast("long"))
    path = scratch_path(spark, "first-products")
    _searched(first, buckets, k).write.parquet(path)
    found = spark.read.parquet(path)
    leasts = found.groupBy("position").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    known = queries.join(leasts, "position", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    others = buckets.where("bucket > 0").select("bucket", "longest")
    last = others.agg(F.max("bucket")).first()[0]
    if last:
        asked = _packed(known, "block").withColumnRenamed("longest", "_longest").withColumn("bucket", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(last).cast("long"))))
        asked = asked.join(others, "bucket").where(F.col("reach") * (1 - 1e-9) <= F.col("longest")).drop("_longest")
        found = found.unionByName(_searched(asked, buckets, k))
    order = Window.partitionBy("position").orderBy(F.col("score").desc(), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.when(F.col("vec_id") != LAST, F.col("vec_id")).alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Best inner products within the ``embeddings`` table under ``root``."""
    return top_products(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
