"""Near-duplicate documents: Jaccard join on word shingles by T-occurrence search.

Two documents link when their sets of distinct word shingles overlap by at
least ``percent`` of their union; linked documents form components. The join is
exact up to collisions of 64-bit hashes and never lists all pairs of a group:

1. Documents with equal sets collapse into one node.
2. Prefix counts: of two linked nodes, the smallest hashes of either contain a
   known number of common shingles. Nodes with fewer shared ones drop out.
3. The remaining sets learn how many documents hold each of their shingles.
   Nodes whose shared shingles cannot reach the overlap drop out; the others
   are grouped by their rarest shared shingles, which linked nodes have in common.
4. In each group, a T-occurrence search over inverted lists finds the links
   between documents that are not yet connected.

Lists of frequent shingles are pre-aggregated by batch and large groups are
split into chunks, so no task holds all documents of a hot passage or group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .components import connected_components
from .rows import whole_row
from .wordhash import hash_words, shingle_sets

WIDTH = 5
PERCENT = 75
GROUP_NODES = 4096  # nodes that one search task holds
PART_SHINGLES = 2_000_000  # shingles that one counting task holds
PREFIX_PARTS = 256  # the fewest parts of the prefix counts; each part reports a node once, so few parts would report less of it
BLOCK_SHINGLES = 500_000


def _overlap(n: int, percent: int) -> int:
    """The least overlap that a set of ``n`` needs with any set it links to."""
    return (n * percent + 99) // 100


def _set_key(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1])))


def _arrays(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: doc_id, row_key, n_shingles and ``node``, equal for equal sets (null: empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [(len(s), _set_key(s) if len(s) else None) for s in shingle_sets(hash_words(b.column(2)), width)]
            size, node = pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), size, node], ["doc_id", "row_key", "n_shingles", "node"])

    return _rows(docs).mapInArrow(run, "doc_id long, row_key long, n_shingles long, node long")


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("string"))


def _shared_in_prefix(docs: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """Per node: how many shingles of its prefix other nodes have in theirs, or more."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for turn, b in enumerate(batches):
            grams, keys, sizes = [], [], []
            for s in shingle_sets(hash_words(b.column(0)), width):
                if len(s) and (key := _set_key(s)) not in seen:
                    seen.add(key)
                    grams.append(s[: len(s) - _overlap(len(s), percent) + 1 + len(s) // 8])
                    keys.append(key)
                    sizes.append(len(grams[-1]))
            if not keys:
                continue
            h, node = np.concatenate(grams), np.repeat(np.array(keys, np.int64), sizes)
            place = ((h >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | (h & np.uint64(0xFFFFFFFE))
            order = np.argsort(place)
            place, node = place[order], node[order]
            begin = _runs(place)
            length = np.diff(begin, append=len(place))
            # A shingle that several nodes of the batch share is settled here; one marked posting tells the other batches.
            own, count = np.unique(node[np.repeat(length > 1, length)], return_counts=True)
            place, node = place[begin] | (length > 1).astype(np.uint64), node[begin]
            part = (place >> np.uint64(32)).astype(np.int32)
            cut = np.append(_runs(part), len(part))
            tag = place.astype(np.uint32)
            out = [(int(part[i]), tag[i:j].tobytes(), node[i:j].tobytes(), b"", b"") for i, j in zip(cut[:-1], cut[1:], strict=True)]
            out.append((turn % parts, b"", b"", own.tobytes(), count.astype(np.int64).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int32()) for i, c in enumerate(zip(*out, strict=True))], ["part", "tags", "nodes", "own", "counts"])

    def meet(table: pa.Table) -> pa.Table:
        tag, node = _arrays(table, "tags", np.uint32), _arrays(table, "nodes", np.int64)
        order = np.argsort(tag >> np.uint32(1))
        tag, node = tag[order], node[order]
        begin = _runs(tag >> np.uint32(1))
        length = np.diff(begin, append=len(tag))
        shared = np.minimum.reduceat(node, begin) != np.maximum.reduceat(node, begin) if len(begin) else np.zeros(0, bool)
        found, count = np.unique(node[np.repeat(shared, length) & (tag & np.uint32(1) == 0)], return_counts=True)
        found, count = np.append(found, _arrays(table, "own", np.int64)), np.append(count, _arrays(table, "counts", np.int64))
        return pa.table({"node": found, "shared": count.astype(np.int64)})

    blocks = docs.select(F.col("text").cast("string")).mapInArrow(post, "part int, tags binary, nodes binary, own binary, counts binary")
    return blocks.groupBy("part").applyInArrow(meet, "node long, shared long").groupBy("node").agg(F.sum("shared").alias("shared"))


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """The shingle sets of ``rows (node, text)``, packed into blocks of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, turn = TaskContext.get().partitionId() << 32, 0
        names = ["block", "nodes", "sizes", "grams"]

        def pack() -> pa.RecordBatch:
            values = [base + turn, np.array(nodes, np.int64).tobytes(), np.array([len(s) for s in sets], np.int64).tobytes(), np.concatenate(sets).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

        nodes, sets, held = [], [], 0
        for b in batches:
            for node, s in zip(b.column(0).to_pylist(), shingle_sets(hash_words(b.column(1)), width), strict=True):
                nodes.append(node)
                sets.append(s)
                held += len(s)
                if held >= BLOCK_SHINGLES:
                    yield pack()
                    nodes, sets, held, turn = [], [], 0, turn + 1
        if nodes:
            yield pack()

    return rows.mapInArrow(run, "block long, nodes binary, sizes binary, grams binary")


def _with_rare_shingles(blocks: DataFrame, percent: int, parts: int) -> DataFrame:
    """Nodes whose shared shingles can reach the overlap, with those and the rarest of them.

    Each block sends its distinct shingles with their counts and gets back the
    number of nodes that hold them, so the traffic for a shingle is bounded by
    the number of blocks, however many nodes hold it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, grams in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                h, n = np.unique(np.frombuffer(grams, np.uint64), return_counts=True)
                part = (h % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                h, n, part = h[order], n[order].astype(np.int64), part[order]
                cut = np.append(_runs(part), len(part))
                spans = list(zip(cut[:-1], cut[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part[i]) for i, _ in spans], pa.int32()), pa.array([block] * len(spans), pa.int64()), pa.array([h[i:j].tobytes() for i, j in spans], pa.binary()), pa.array([n[i:j].tobytes() for i, j in spans], pa.binary())],
                    ["part", "block", "grams", "counts"],
                )

    def reply(table: pa.Table) -> pa.Table:
        h, n = _arrays(table, "grams", np.uint64), _arrays(table, "counts", np.int64)
        block = np.repeat(table.column("block").to_numpy(), [len(x) // 8 for x in table.column("grams").to_pylist()])
        order = np.argsort(h)
        h, n, block = h[order], n[order], block[order]
        begin = _runs(h)
        total = np.repeat(np.add.reduceat(n, begin), np.diff(begin, append=len(h)))
        h, total, block = h[total > 1], total[total > 1], block[total > 1]
        order = np.argsort(block, kind="stable")
        h, total, block = h[order], total[order], block[order]
        cut = np.append(_runs(block), len(block))
        spans = list(zip(cut[:-1], cut[1:], strict=True))
        return pa.table({"block": pa.array([int(block[i]) for i, _ in spans], pa.int64()), "grams": pa.array([h[i:j].tobytes() for i, j in spans], pa.binary()), "holders": pa.array([total[i:j].tobytes() for i, j in spans], pa.binary())})

    def choose(replies: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        known, holders = _arrays(replies, "grams", np.uint64), _arrays(replies, "holders", np.int64)
        order = np.argsort(known)
        known, holders = known[order], holders[order]
        nodes, sizes, grams = (_arrays(block, c, k) for c, k in (("nodes", np.int64), ("sizes", np.int64), ("grams", np.uint64)))
        ends = np.cumsum(sizes)
        for node, n, end in zip(nodes.tolist(), sizes.tolist(), ends.tolist(), strict=True):
            own = grams[end - n : end]
            at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
            shared = known[at] == own if len(known) else np.zeros(n, bool)
            own, held = own[shared], holders[at[shared]] if len(known) else holders
            spare = len(own) - _overlap(n, percent)
            if spare >= 0 and len(own):
                rare = own[np.lexsort((own, held))[: spare + 1]]
                out.append((node, n, float(held.mean()), own.tobytes(), rare.view(np.int64).tolist()))
        names = {"node": pa.int64(), "n": pa.int64(), "spread": pa.float64(), "grams": pa.binary(), "rare": pa.list_(pa.int64())}
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        return pa.table({k: pa.array(c, t) for (k, t), c in zip(names.items(), columns, strict=True)})

    posted = blocks.select("block", "grams").mapInArrow(count, "part int, block long, grams binary, counts binary")
    replies = posted.groupBy("part").applyInArrow(reply, "block long, grams binary, holders binary")
    return replies.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(choose, "node long, n long, spread double, grams binary, rare array<long>")


def find_links(nodes: np.ndarray, sizes: np.ndarray, grams: list[np.ndarray], queries: np.ndarray, spread: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect ``queries`` with all documents they reach, without those inside a component.

    For a query that needs overlap T, its L longest inverted lists are put
    aside. Documents found T - L times or more in a merge of the others are
    looked up in the long ones by binary search.
    """
    root = list(range(len(nodes)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []

    def link(i: int, j: int) -> None:
        root[max(find(i), find(j))] = min(find(i), find(j))
        links.append((int(nodes[i]), int(nodes[j])))

    doc = np.repeat(np.arange(len(nodes)), [len(g) for g in grams])
    values, inverse, held = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    ends = np.cumsum(held)
    lists = np.split(doc[np.argsort(inverse, kind="stable")], ends[:-1])
    bounds = np.cumsum([0, *(len(g) for g in grams)])
    # The document with the most widespread shingles is the likeliest centre; what links to it needs no search among itself.
    hub = int(np.argmax(spread))
    common = np.bincount(doc[np.isin(inverse, inverse[bounds[hub] : bounds[hub + 1]])], minlength=len(nodes))
    for i in np.flatnonzero(100 * common >= percent * (sizes + sizes[hub] - common)).tolist():
        if i != hub:
            link(i, hub)
    # Only where every document asks, those that are not connected with the centre find what links to a skipped one.
    all_ask = bool(queries.all())
    for q in np.flatnonzero(queries).tolist():
        if all_ask and find(q) == find(hub):
            continue
        own = inverse[bounds[q] : bounds[q + 1]]
        own = own[np.argsort(held[own], kind="stable")]
        least = _overlap(int(sizes[q]), percent)
        if len(own) < least:
            continue
        aside = min(least - 1, int(least / (0.0085 * np.log2(held[own[-1]] + 1) + 1)))
        short, long = own[: len(own) - aside], own[len(own) - aside :]
        merged = np.sort(np.concatenate([lists[i] for i in short]), kind="stable")
        begin = _runs(merged)
        times = np.diff(begin, append=len(merged))
        found = merged[begin]
        fit = (times >= least - aside) & (found != q) & (100 * np.minimum(sizes[found], sizes[q]) >= percent * np.maximum(sizes[found], sizes[q]))
        found, times = found[fit], times[fit]
        for i in long:
            at = np.searchsorted(lists[i], found)
            times = times + (lists[i][np.minimum(at, len(lists[i]) - 1)] == found)
        for y in found[100 * times >= percent * (sizes[found] + sizes[q] - times)].tolist():
            if find(y) != find(q):
                link(q, y)
    return links


def _search(tasks: DataFrame, percent: int) -> DataFrame:
    """Links within each task of ``tasks (task, query, node, n, spread, grams)``."""

    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        columns = [table.column(c).to_numpy() for c in ("node", "n", "query", "spread")]
        links = find_links(columns[0], columns[1], sets, columns[2], columns[3], percent)
        return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})

    return tasks.select("task", "query", "node", "n", "spread", "grams").groupBy("task").applyInArrow(run, "u long, v long")


def _links(live: DataFrame, percent: int, group_nodes: int) -> DataFrame:
    """Links that connect the components of ``live``, found group by group."""
    spark = live.sparkSession
    held = live.select("node", F.explode("rare").alias("gram"))
    first = held.groupBy("gram").agg(F.min("node").alias("v"), F.max("node").alias("other")).where("v <> other")
    edges = held.join(first, "gram").select(F.col("node").alias("u"), "v")
    groups = connected_components(edges).withColumnsRenamed({"vertex": "node", "component": "grp"})
    counts = groups.groupBy("grp").agg(F.ceil(F.count("*") / group_nodes).alias("chunks"))
    path = scratch_path(spark, "near-groups")
    grouped = live.drop("rare").join(groups, "node").join(counts, "grp").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
    grouped.write.parquet(path)
    grouped = spark.read.parquet(path)
    task = F.struct("grp", "chunk", F.lit(-1).cast("long").alias("other")).alias("task")
    chunks = grouped.select(task, F.lit(True).alias("query"), "node", "n", "spread", "grams")
    large = grouped.where("chunks > 1")
    if large.isEmpty():
        return _search(chunks, percent)
    # Every chunk of a large group also gets the group's centre, which connects most of it.
    centre = large.groupBy("grp").agg(F.max_by("node", F.struct("spread", "node")).alias("node"))
    copies = large.join(centre, ["grp", "node"]).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    path = scratch_path(spark, "near-links")
    _search(chunks.unionByName(copies.select(task, F.lit(True).alias("query"), "node", "n", "spread", "grams")), percent).write.parquet(path)
    links = spark.read.parquet(path)
    # What is not connected with the centre yet is searched in all other chunks of its group.
    part = connected_components(links).withColumnsRenamed({"vertex": "node"})
    main = centre.join(part, "node", "left").select("grp", F.coalesce("component", "node").alias("main"))
    rest = large.join(part, "node", "left").join(main, "grp").where(F.coalesce("component", "node") != F.col("main")).select(*large.columns)
    total = rest.groupBy("grp").agg(F.ceil(F.count("*") / group_nodes).alias("rests"))
    rest = rest.join(total, "grp").withColumn("other", F.pmod(F.xxhash64("node", F.lit(1)), "rests"))
    asked = rest.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    index = large.join(total, "grp").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1)))
    pair = F.struct("grp", "chunk", "other").alias("task")
    columns = ["node", "n", "spread", "grams"]
    more = asked.select(pair, F.lit(True).alias("query"), *columns).unionByName(index.select(pair, F.lit(False).alias("query"), *columns))
    return links.unionByName(_search(more, percent))


def labelled(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, group_nodes: int = GROUP_NODES) -> DataFrame:
    """Per row of ``docs``: doc_id, row_key, n_shingles and ``component``, equal for linked documents (null: empty set)."""
    spark = docs.sparkSession
    path = scratch_path(spark, "near-fingerprints")
    fingerprints(docs, width).write.parquet(path)
    prints = spark.read.parquet(path)
    total = prints.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_SHINGLES)
    shared = _shared_in_prefix(docs, width, percent, max(parts, PREFIX_PARTS))
    nodes = prints.where("node is not null").groupBy("node").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"))
    least = F.expr(f"1 + ((n * {percent} + 99) div 100) div 8")
    kept = nodes.join(shared, "node").where(F.col("shared") >= least).select("node", "row_key")
    path = scratch_path(spark, "near-sets")
    _blocks(_rows(docs).select("row_key", "text").join(kept, "row_key").select("node", "text"), width).write.parquet(path)
    live_path = scratch_path(spark, "near-live")
    _with_rare_shingles(spark.read.parquet(path), percent, parts).write.parquet(live_path)
    labels = connected_components(_links(spark.read.parquet(live_path), percent, group_nodes))
    return prints.join(labels, prints.node == labels.vertex, "left").select("doc_id", "row_key", "n_shingles", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, group_nodes: int = GROUP_NODES) -> DataFrame:
    """Component of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per row ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``,
    the smallest doc_id reachable by links, its own included. Texts shorter than
    ``width`` words count as one shingle; null, empty and blank texts have none
    and link with nothing. Rows with a null doc_id take part; they get the
    component's id if it has one and null otherwise. Repeated rows stay.
    """
    rows = labelled(docs, width, percent, group_nodes)
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest doc_id; columns stay as they are.

    Documents without words all stay. Rows that repeat in full count as one document.
    """
    path = scratch_path(docs.sparkSession, "near-components")
    labelled(docs, width, percent).where("component is not null").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))["row_key"]
    kept = rows.groupBy("component").agg(first.alias("kept"))
    dropped = rows.join(kept, "component").where("row_key <> kept").select("row_key").distinct()
    return docs.select(whole_row(docs), F.xxhash64("doc_id", "text").alias("row_key")).join(dropped.hint("shuffle_hash"), "row_key", "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
