"""Exact deduplication as a stateful stream.

Two texts are equal when they are identical without white space. A first query
signs every landed document; a second one keeps, for each digest and without
expiry, how many documents had it and which one stays. That state lives on disk
(RocksDB) and in the stream's checkpoint, so a later run reads only new files.
When a digest was met more than once, the full texts are compared.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .rows import whole_row

# Keyed state on disk. Without preallocated files, many small partitions take little space. A task closes
# its store once it has committed, so that an executor holds as many at a time as it has cores, not one for each partition.
# Checkpoint files are renamed through Hadoop's FileSystem: on local disks, its FileContext starts a process for each of them.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.maintenanceInterval": "5s",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}
DIGEST_DIGITS = 64


def squeezed(text: str | Column) -> Column:
    """The text without white space (null: empty)."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+", "")


@contextmanager
def _stream_settings(spark: SparkSession):
    before = {name: spark.conf.get(name, None) for name in STREAM_SETTINGS}
    for name, value in STREAM_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _locator() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def update_signatures(spark: SparkSession, source: str, store: str, digits: int = DIGEST_DIGITS) -> None:
    """Sign the documents that have landed under ``source`` since the last call, and fold them into the state."""
    # Streams take folders or patterns; this pattern fits the source alone, be it a file or a folder.
    landed = spark.readStream.schema(spark.read.parquet(source).schema).parquet(f"{source[:-1]}[{source[-1]}]")
    signed = landed.select(F.col("doc_id").cast("long"), F.sha2(squeezed("text"), 256).alias("sha256"), F.coalesce(F.length("text"), F.lit(0)).alias("points"), *_locator())
    with _stream_settings(spark):
        signed.writeStream.format("parquet").option("checkpointLocation", f"{store}/log/signatures").trigger(availableNow=True).start(f"{store}/signatures").awaitTermination()
    signatures = spark.read.parquet(f"{store}/signatures")
    best = F.min(F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row"))
    state = (
        spark.readStream.schema(signatures.schema)
        .parquet(f"{store}/signatures")
        .groupBy(F.substring("sha256", 1, digits).alias("digest"))
        .agg(F.count("*").alias("group_size"), best.alias("best"))
    )

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store}/groups/batch={batch}")

    with _stream_settings(spark):
        query = state.writeStream.outputMode("update").option("checkpointLocation", f"{store}/log/groups").trigger(availableNow=True).foreachBatch(save).start()
        query.awaitTermination()


def duplicate_groups(spark: SparkSession, source: str, store: str, digits: int = DIGEST_DIGITS) -> DataFrame:
    """Every signed document with the one that stays for it: doc_id, keep_id, group_size, kept, text_sha256, file, row.

    Of equal texts the one with most code points stays, then the smallest
    doc_id (null last), then the first in the files. A null text is empty.
    """
    signed = spark.read.parquet(f"{store}/signatures").withColumn("digest", F.substring("sha256", 1, digits))
    groups = spark.read.parquet(f"{store}/groups").groupBy("digest").agg(F.max_by(F.struct("group_size", "best"), "batch").alias("g")).select("digest", "g.*")
    # Only texts whose digest was met again are read once more. Their smallest and largest text suffice to see whether all are equal.
    hits = signed.join(groups.where("group_size > 1").select("digest"), "digest", "left_semi").select("digest", "file", "row")
    content = spark.read.parquet(source).select("text", *_locator()).join(hits.hint("shuffle_hash"), ["file", "row"]).select("digest", squeezed("text").alias("squeezed"))
    clashes = content.groupBy("digest").agg(F.min("squeezed").alias("a"), F.max("squeezed").alias("z")).where("a <> z").select("digest").checkpoint()
    columns = ["doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("file") == F.col("best.file")) & (F.col("row") == F.col("best.row")), F.col("sha256").alias("text_sha256"), "file", "row"]
    names = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "file", "row"]
    if clashes.isEmpty():
        return signed.join(groups, "digest").select(*columns).toDF(*names)
    # Different texts share a digest: their groups are formed anew by the text itself.
    texts = spark.read.parquet(source).select("text", *_locator()).join(signed.join(clashes, "digest", "left_semi"), ["file", "row"]).withColumn("squeezed", squeezed("text"))
    order = F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")
    regrouped = texts.groupBy("squeezed").agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
    apart = texts.join(regrouped, "squeezed").select(*columns).toDF(*names)
    return signed.join(clashes, "digest", "left_anti").join(groups, "digest").select(*columns).toDF(*names).unionByName(apart)


def exact_duplicates(spark: SparkSession, source: str, digits: int = DIGEST_DIGITS) -> DataFrame:
    """Deduplicate the Parquet documents under ``source`` with a new state store; see ``duplicate_groups``."""
    store = scratch_path(spark, "exact-duplicates")
    update_signatures(spark, source, store, digits)
    return duplicate_groups(spark, source, store, digits)


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one of the documents with equal texts; columns stay as they are."""
    spark = docs.sparkSession
    landed = scratch_path(spark, "landed-documents")
    docs.write.parquet(landed)
    dropped = exact_duplicates(spark, landed).where("not kept").select("file", "row")
    found = spark.read.parquet(landed)
    at = F.struct(*_locator()).alias("at")
    return found.select(whole_row(found), at).join(dropped.select(F.struct("file", "row").alias("at")).hint("shuffle_hash"), "at", "left_anti").select("row.*")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table under ``root``."""
    return exact_duplicates(spark, f"{root.rstrip('/')}/documents.parquet").drop("file", "row")
