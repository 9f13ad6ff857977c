"""Token ids in flat binary files with 64-bit offsets, and reading them back.

A corpus is a set of shards in ascending doc_id order. Shard files hold

* ``.ids``: all token ids, little-endian, 16 bits wide if the vocabulary allows, else 32;
* ``.offsets``: where each document's ids begin in the shard and where the last end, 64 bits;
* ``.docs``: the doc_ids, 64 bits; the first ``null_docs`` of them stand for null.

The manifest (a Parquet table beside them) has a row per shard. It names the
files of the task attempt that succeeded, so that a lost executor's leftovers
are never read, and gives the shard's ``base``: all ids before it, a prefix sum.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .pieces import PieceEncoder, text_slices, tokenizer_json

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Where a shared path leads: a mounted folder, or a store that pyarrow reaches."""
    if path.startswith("file:") or ":" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _open(path: str) -> np.ndarray:
    """A file's bytes: memory-mapped where the folder is mounted, else read."""
    store, name = _file_system(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, np.uint8, "r") if os.path.getsize(name) else np.zeros(0, np.uint8)
    with store.open_input_file(name) as f:
        return np.frombuffer(f.read_buffer(), np.uint8)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into shards under the shared ``folder``; returns the manifest.

    Every text gets ``end_id`` appended; a null text is empty. Null ids come
    first, repeated ids follow each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(tokenizer_json(tokenizer, TOKENIZER))
    store, name = _file_system(folder)
    store.create_dir(name, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(source.value)
        width = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        store, _ = _file_system(folder)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}"
        ids = {kind: store.open_output_stream(_file_system(f"{path}.{kind}")[1]) for kind in ("ids", "offsets", "docs")}
        total, docs, nulls = 0, 0, 0
        ids["offsets"].write(np.zeros(1, "<i8").tobytes())
        for b in batches:
            for start, texts in text_slices(b.column(1)):
                found, at = encoder.encode(texts, end_id)
                ids["ids"].write(found.astype(width).tobytes())
                ids["offsets"].write((at[1:] + total).astype("<i8").tobytes())
                own = b.column(0).slice(start, len(texts))
                ids["docs"].write(own.fill_null(0).to_numpy().astype("<i8").tobytes())
                total, docs, nulls = total + int(at[-1]), docs + len(texts), nulls + own.null_count
        for f in ids.values():
            f.close()
        if docs:
            row = {"shard": shard, "path": path, "id_bytes": width.itemsize, "docs": docs, "null_docs": nulls, "tokens": total}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int64()), ("path", pa.string()), ("id_bytes", pa.int64()), ("docs", pa.int64()), ("null_docs", pa.int64()), ("tokens", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ordered.mapInArrow(write, "shard long, path string, id_bytes long, docs long, null_docs long, tokens long").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards under ``folder`` with the number of ids before each (one row per shard, so one task sums them)."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, with_ids: bool = False) -> DataFrame:
    """Documents from the shards of ``manifest``: doc_id, start, n_tokens, ids_crc32 and, if asked for, ``ids``.

    ``start`` counts all ids before the document; the checksum is over its ids
    as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for b in batches for row in b.to_pylist()):
            ids = _open(f"{shard['path']}.ids").view(f"<u{shard['id_bytes']}")
            at, docs = _open(f"{shard['path']}.offsets").view("<i8"), _open(f"{shard['path']}.docs").view("<i8")
            for i in range(0, len(docs), 2000):
                own, own_docs = at[i : i + 2001], docs[i : i + 2000]
                texts = [ids[a:b].astype("<u4") for a, b in zip(own[:-1].tolist(), own[1:].tolist(), strict=True)]
                columns = [
                    pa.array(own_docs, pa.int64(), mask=np.arange(i, i + len(own_docs)) < shard["null_docs"]),
                    pa.array(own[:-1] + shard["base"]),
                    pa.array(np.diff(own)),
                    pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([t.astype(np.int32) for t in texts], pa.list_(pa.int32()))] if with_ids else columns, [*names, "ids"] if with_ids else names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    # As many partitions as shards, or adaptive execution would merge the small manifest into one.
    return manifest.repartitionByRange(max(1, manifest.count()), "shard").mapInArrow(read, schema)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``documents`` table under ``root`` as token files and read them back."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    return read_token_files(write_token_files(docs, scratch_path(spark, "token-files")))
