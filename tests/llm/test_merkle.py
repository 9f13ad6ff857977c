"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from thermocost.llm.merkle import fold, merkle_proofs, siblings_digest, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grown(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings on all levels."""
    siblings, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for own, i in zip(siblings, at):
            own += nodes[i - i % 8 : i] + nodes[i + 1 : i - i % 8 + 8]
        nodes, at = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], siblings


@pytest.mark.parametrize(("count", "block_levels"), [(1, 4), (9, 4), (600, 1), (600, 4)])
def test_proofs_match_a_plain_tree(spark, count, block_levels):
    rng = random.Random(count)
    rows = [(i - 3 if i else None, rng.choice(["s", None]), rng.choice(["de", "de", "de", "de", None, "", "ö", "z"]), i, rng.choice([None, "", f"Text {i} é"])) for i in range(count)]
    rows = [(*r, r[4] if i % 5 else "changed", "x") for i, r in enumerate(rows)]
    found = verified_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), "received", block_levels=block_levels).collect()
    groups: dict = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: grown([leaf(r) for r in groups[g]]) for g in order}
    root, tops = grown([trees[g][0] for g in order])
    expected = {r[0]: (leaf(r), trees[g][0], root, digest(*own, *top), leaf(r[:4] + r[5:6]) == leaf(r)) for g, top in zip(order, tops) for r, own in zip(groups[g], trees[g][1])}
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == expected
    assert all((r.folded_root == root) == r.verified for r in found)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a", None, None)] * 20 + [(None, None, None, None, None, None, None)] * 9, SCHEMA)
    roots = {merkle_proofs(docs.repartition(n)).select("root").distinct().collect()[0][0] for n in (1, 5)}
    assert len(roots) == 1
    proofs = merkle_proofs(docs)
    assert proofs.where(fold("leaf", "proof") == F.col("root")).count() == 29
    assert proofs.select(siblings_digest("proof")).distinct().count() > 1
    assert merkle_proofs(docs.limit(0)).collect() == []
