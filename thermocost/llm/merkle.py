"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The documents of a group (their language) are the leaves of a tree in which
every ``FANOUT`` nodes in a row have one parent; the groups' roots are the leaves
of a last tree. The leaves are cut into aligned blocks. Each block works out its
own subtree, then the blocks learn the rest by butterfly exchange: in every round
the blocks of ``FANOUT`` neighbouring subtrees swap their roots, each with those
that stand at the same place in the other subtrees, and all of them hash the
parent. After the last round every block knows the root and the siblings on its
way up, and nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import with_group_position, with_position
from ..session import scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
BLOCK_LEVELS = 4  # a block holds FANOUT ** BLOCK_LEVELS leaves
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields one after another: each its length in bytes, a colon and its value, or ``-`` if null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to, given the digests left and right of it on every level."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _in_order(block: pa.Table) -> pa.Table:
    return block.take(np.argsort(block.column("place").to_numpy()))


def _block_roots(placed: DataFrame, block_levels: int) -> DataFrame:
    """Per block its subtree's root, and ``alone``, the root it has if it is its tree's only block."""

    def run(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        levels = [_in_order(block).column("leaf").to_pylist()]
        while len(levels) <= block_levels:
            levels.append(_parents(levels[-1]))
        alone = next(nodes[0] for nodes in levels if len(nodes) == 1)
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "node": [levels[-1][0]], "alone": [alone]})

    return placed.select("tree", "block", "place", "leaf").groupBy("tree", "block").applyInArrow(run, "tree string, block long, node string, alone string")


def _levels_above(blocks: int) -> int:
    """Rounds until ``blocks`` nodes have one ancestor."""
    rounds = 0
    while FANOUT**rounds < blocks:
        rounds += 1
    return rounds


def butterfly(blocks: DataFrame) -> DataFrame:
    """Give each row of ``blocks (tree, block, blocks, node)`` its tree's root as ``node``, and the ``proof`` up to it.

    ``block`` counts from 0 within the tree and ``blocks`` is their number. Each
    round swaps at most ``FANOUT`` rows with one another. Where the last subtree
    is not full, its blocks also stand in for the missing ones.
    """
    found = blocks.withColumn("proof", F.array().cast(PROOF))
    for done in range(_levels_above(blocks.agg(F.max("blocks")).first()[0] or 0)):
        width = FANOUT**done  # of the subtrees whose roots are swapped
        subtree, place = F.floor(F.col("block") / width), F.col("block") % width
        last = F.floor((F.col("blocks") - 1) / width)
        missing = (subtree == last) & (last % FANOUT > 0)
        places = F.when(missing, F.sequence(place, F.lit(width - 1).cast("long"), F.col("blocks") - last * width)).otherwise(F.array(place))
        sent = found.withColumns({"subtree": subtree, "last": last, "own": place, "places": places}).withColumn("place", F.explode("places"))
        partners = Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "place")
        met = sent.withColumn("met", F.array_sort(F.collect_list(F.struct("subtree", "node")).over(partners))).where("place = own")
        left = F.array_join(F.transform(F.filter("met", lambda m: m["subtree"] < F.col("subtree")), lambda m: m["node"]), "")
        right = F.array_join(F.transform(F.filter("met", lambda m: m["subtree"] > F.col("subtree")), lambda m: m["node"]), "")
        step = met.withColumns({"left": left, "right": right})
        above = F.sha2(F.concat("left", "node", "right"), 256)
        found = step.select(
            "tree", "block", "blocks",
            F.when(F.col("last") > 0, above).otherwise(F.col("node")).alias("node"),
            F.when(F.col("last") > 0, F.concat("proof", F.array(F.struct("left", "right")))).otherwise(F.col("proof")).alias("proof"),
        )
    return found


def _proofs_within(placed: DataFrame, blocks: DataFrame, block_levels: int) -> DataFrame:
    """Each leaf's proof: through its block's subtree, then as its block's."""

    def run(key: tuple[pa.Scalar, ...], leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves, above = _in_order(leaves), block.to_pylist()[0]
        n, nodes = len(leaves), leaves.column("leaf").to_pylist()
        lefts, rights, level = [], [], 0
        while level < block_levels and (above["blocks"] > 1 or len(nodes) > 1):
            runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
            ancestor = pa.array(np.arange(n) // FANOUT**level)
            lefts.append(pa.array(["".join(r[:j]) for r in runs for j in range(len(r))]).take(ancestor))
            rights.append(pa.array(["".join(r[j + 1 :]) for r in runs for j in range(len(r))]).take(ancestor))
            nodes, level = _parents(nodes), level + 1
        for s in above["proof"]:
            lefts.append(pa.array([s["left"]]).take(pa.array(np.zeros(n, np.int64))))
            rights.append(pa.array([s["right"]]).take(pa.array(np.zeros(n, np.int64))))
        steps = len(lefts)
        # Level after level, turned into leaf after leaf.
        turn = pa.array((np.arange(steps) * n + np.arange(n)[:, None]).ravel())
        left, right = (pa.concat_arrays([pa.array([], pa.string()), *side]).take(turn) for side in (lefts, rights))
        proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * steps), pa.StructArray.from_arrays([left, right], ["left", "right"]))
        same = {c: pa.array([above[c]] * n, pa.string()) for c in ("subroot", "root")}
        return pa.table({"row": leaves.column("row"), "leaf": leaves.column("leaf"), "proof": proof, **same})

    kept = placed.schema["row"].dataType.simpleString()
    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(run, f"row {kept}, leaf string, proof {PROOF}, subroot string, root string")


def merkle_proofs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), fields: tuple[str, ...] = FIELDS, group: str = "lang", order: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The columns ``keep`` of every document with its leaf, proof, its group's ``subroot`` and the dataset's ``root``.

    The leaf is the digest of ``fields``; ``fold`` leads from it to the root by the
    proof. Groups come in the order of their bytes, null first; within one, leaves
    come by ``order`` (nulls first), then by their digest, so repeated rows give the
    same root in any order. Only ids and digests are shuffled, never texts. An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    leaves, placed_at, blocks_at, tops_at = (scratch_path(spark, f"merkle-{n}") for n in ("leaves", "places", "blocks", "tops"))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    docs.select(tree, F.col(order).alias("order"), leaf_digest(*fields).alias("leaf"), F.struct(*keep).alias("row")).write.parquet(leaves)
    by = [F.asc_nulls_first("order"), F.col("leaf"), F.xxhash64("row")]
    placed = with_group_position(spark.read.parquet(leaves), ["tree"], by, "place", "long")
    place = F.col("place") - 1
    placed.select("tree", F.floor(place / FANOUT**block_levels).alias("block"), place.alias("place"), "leaf", "row").write.parquet(placed_at)
    placed = spark.read.parquet(placed_at)

    blocks = _block_roots(placed, block_levels)
    sizes = placed.groupBy("tree").agg((F.max("block") + 1).alias("blocks"))
    sized = blocks.join(sizes, "tree").select("tree", "block", "blocks", F.when(F.col("blocks") == 1, F.col("alone")).otherwise(F.col("node")).alias("node"))
    sized.write.parquet(blocks_at)
    butterfly(spark.read.parquet(blocks_at)).write.parquet(tops_at)
    below = spark.read.parquet(tops_at)

    groups = with_position(below.where("block = 0").select("tree", "node"), [F.col("tree")], "block", "long").withColumn("block", F.col("block") - 1)
    trees = groups.select(F.lit("").alias("tree"), "block", F.lit(groups.count()).cast("long").alias("blocks"), "node")
    tops = butterfly(trees).select("block", F.col("node").alias("root"), F.col("proof").alias("top"))
    roots = groups.join(tops, "block").select("tree", "root", "top")
    known = below.join(roots, "tree").select("tree", "block", "blocks", F.concat("proof", "top").alias("proof"), F.col("node").alias("subroot"), "root")
    return _proofs_within(placed, known, block_levels).select("row.*", "leaf", "proof", "subroot", "root")


def siblings_digest(proof: str) -> Column:
    """SHA-256 of all digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def verified_documents(docs: DataFrame, received: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check texts that arrived elsewhere, in column ``received``, against the manifest of ``docs``.

    Returns doc_id, leaf, subroot, root, the digest of the siblings, the root that
    the received text leads to with them, and whether it is the manifest's.
    """
    arrived = leaf_digest(*[received if f == "text" else f for f in FIELDS]).alias("received_leaf")
    proofs = merkle_proofs(docs.select(*FIELDS, arrived), keep=("doc_id", "received_leaf"), block_levels=block_levels)
    found = proofs.select("doc_id", "leaf", "subroot", "root", siblings_digest("proof").alias("proof_sha256"), fold("received_leaf", "proof").alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
