"""Mixing sources to target weights by hash thresholds.

Documents are taken in the order of a hash, so a source's mix is what lies below
one threshold, a larger budget always contains a smaller one, and nothing is
sorted. The threshold comes from histograms of words by source and hash bucket:
a running sum finds the bucket in which the budget ends, and only that bucket is
looked at more closely, down to a single hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .rows import whole_row

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words of the mix per word of the input
MOST_REPEATS = 2
BUCKET_BITS = (12, 12, 40)
BROADCAST_SOURCES = 50_000


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_size`` in words, ``_source`` (comparable, null last) and ``_hash`` (0 to 2**64, as signed long)."""
    return docs.withColumns({
        "_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_source": F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name")),
        "_hash": F.xxhash64("doc_id", F.col("text").cast("string")),
    })


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: ``_source``, source_size, target.

    Sources in code-point order weigh ``weights`` in turn and divide ``share`` of
    all words. No target exceeds ``most`` times its source; the excess goes to
    the others by weight. That leaves one level, words per weight, at which the
    sources with the least room are full: it is found with running sums over the
    table of sources, which has a row for each.
    """
    full = Window.orderBy("room", "_source")
    table = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    table = table.withColumn("turn", (F.row_number().over(Window.orderBy("_source")) - 1) % len(weights))
    table = table.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") + 1).cast("int")))
    table = table.withColumn("room", F.lit(float(most)) * F.col("source_size") / F.col("weight"))
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    spent = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    weight = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = table.withColumn("level", (share * F.sum("source_size").over(everything) - spent) / weight)
    # The first source that does not fill up at the level left for it and all after it sets the level.
    level = F.coalesce(F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "_source", "level"))).over(everything)["level"], F.lit(float("inf")))
    return table.select("_source", "source_size", F.least(level * F.col("weight"), most * F.col("source_size").cast("double")).alias("target"))


def mix_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's mix ends.

    Adds to ``targets``: ``whole``, how often every document is taken; ``_end``,
    the hash below which documents are taken once more; ``_part`` of the
    ``_tied`` words at that very hash.
    """
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    ends = targets.withColumn("whole", whole.cast("long")).withColumn("_left", words - F.col("whole") * F.col("source_size")).withColumn("_above", F.lit(0).cast("long"))
    shift = 64
    for bits in BUCKET_BITS:
        shift -= bits
        bucket = F.shiftrightunsigned(F.col("_hash"), shift) if shift else F.col("_hash")
        inside = sizes
        if shift + bits < 64:
            inside = sizes.join(_small(ends.select("_source", "_above")), "_source").where(F.shiftrightunsigned("_hash", shift + bits) == F.col("_above")).drop("_above")
        histogram = inside.groupBy("_source", bucket.alias("_bucket")).agg(F.sum("_size").alias("_words"))
        # Hashes count as unsigned: negative ones come after the others.
        order = Window.partitionBy("_source").orderBy(F.col("_bucket") < 0, "_bucket")
        summed = histogram.withColumn("_until", F.sum("_words").over(order))
        found = summed.join(_small(ends.select("_source", "_left")), "_source").where("_until > _left")
        found = found.groupBy("_source").agg(F.min(F.struct("_until", "_bucket", "_words")).alias("b"))
        ends = ends.drop("_above").join(found, "_source", "left").select(*[c for c in ends.columns if c not in ("_above", "_left", "_tied")], F.col("b._bucket").alias("_above"), (F.col("_left") - F.coalesce(F.col("b._until") - F.col("b._words"), F.lit(0))).alias("_left"), F.col("b._words").alias("_tied")).checkpoint()
    return ends.withColumnsRenamed({"_above": "_end", "_left": "_part"})


def _small(sources: DataFrame) -> DataFrame:
    """A table of sources, broadcast if it is known to be small; else the join shuffles."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def taken_words(sizes: DataFrame, ends: DataFrame) -> DataFrame:
    """``sizes`` with source_size, target and ``taken``, the words that the mix takes from each document."""
    flip = F.lit(-(1 << 63)).cast("long")
    below = F.col("_hash").bitwiseXOR(flip) < F.col("_end").bitwiseXOR(flip)
    part = F.when(F.col("_tied") > 0, F.floor(F.col("_size").cast("decimal(38,0)") * F.col("_part") / F.col("_tied"))).otherwise(0).cast("long")
    more = F.when(F.col("_end").isNull(), 0).when(below, F.col("_size")).when(F.col("_hash") == F.col("_end"), part).otherwise(0)
    return sizes.join(_small(ends), "_source").withColumn("taken", (F.col("whole") * F.col("_size") + more).cast("long")).drop("whole", "_end", "_part", "_tied")


def mix_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measure ``docs (doc_id, text, source)``; returns their sizes and each source's thresholds.

    Every source ends within a word of its target: the document at the threshold
    is taken in part. A null text has no words; a null source is one like any
    other. Rows that repeat in full share a hash and divide what is left evenly.
    """
    path = scratch_path(docs.sparkSession, "mix-sizes")
    measured(docs.select("doc_id", "text", "source")).select(F.col("doc_id").cast("long"), "_size", "_source", "_hash").write.parquet(path)
    sizes = docs.sparkSession.read.parquet(path)
    return sizes, mix_thresholds(sizes, source_targets(sizes).checkpoint())


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document's row repeats as often as the mix takes it.

    The document that the mix takes in part is in it whole or not at all, whichever
    leaves its source nearer the target: within half of that document.
    """
    _, ends = mix_documents(docs)
    rows = taken_words(measured(docs.select(whole_row(docs), "doc_id", "text", "source")), ends)
    copies = F.when(F.col("_size") > 0, F.round(F.col("taken") / F.col("_size"))).otherwise(0).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document of the ``documents`` table under ``root``."""
    sizes, ends = mix_documents(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
    return taken_words(sizes, ends).select("doc_id", F.col("_size").alias("size"), "source_size", "target", "taken")
