"""Exact and near-duplicates and source mixing against plain-Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermocost.llm import exact_duplicates, mixing, near_duplicates

SCHEMA = "doc_id long, text string, source string, node string, _row string"


def made_up_rows() -> list[tuple]:
    """Invented texts: near and exact copies, a shared passage, short, blank, empty and null ones, repeated rows."""
    rng = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts = [None, "", "  \n", "One", "one", "two words", "ÄÖ two\tthree four", "äö two three four"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(8, 120))
        texts.append(" ".join(base) + " " + passage)
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(("  " if rng.random() < 0.3 else " ").join(copy) + " " + passage)
    rows = [(i, t, None if i % 7 == 0 else "s%d" % (i % 4), "x", "y") for i, t in enumerate(texts)]
    return rows + rows[10:14] + [(None, texts[9], "s1", "x", "y")]


def components(rows: list[tuple]) -> Counter:
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = defaultdict(list)
    for i, row in enumerate(rows):
        if row[0] is not None:
            smallest[find(i)].append(row[0])
    return Counter((row[0], len(sets[i]), min(smallest[find(i)], default=None)) for i, row in enumerate(rows))


@pytest.mark.parametrize("group_nodes", [4096, 3])
def test_near_duplicates(spark, group_nodes):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = near_duplicates.near_duplicates(docs, group_nodes=group_nodes)
    assert Counter(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == components(rows)


def revised(rng: random.Random, times: int) -> list[list[str]]:
    """A text and its versions, each with two more words replaced, so that only neighbours link."""
    versions = [["w%d" % rng.randrange(10**9) for _ in range(100)]]
    for i in range(times):
        versions.append(list(versions[-1]))
        for place in (14 * i + 3, 14 * i + 10):
            versions[-1][place % 98] = "v%d" % rng.randrange(10**9)
    return versions


def test_near_duplicates_connected_by_single_links(spark):
    # Invented texts: long chains of versions, and pairs of families that only the versions between them connect.
    rng, texts = random.Random(3), []
    for _ in range(20):
        texts += revised(rng, 14)
        bridge = revised(rng, 4)
        texts += bridge + [[*end[:-1], "x%d" % i] for end in (bridge[0], bridge[-1]) for i in range(6)]
    rng.shuffle(texts)
    rows = [(i, " ".join(t), "s", "x", "y") for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), group_nodes=5)
    assert Counter(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == components(rows)


def test_links_to_documents_that_do_not_ask():
    # The second links with both others, which do not link with each other; the first is the centre.
    grams = [np.arange(i, i + 100, dtype=np.uint64) for i in (0, 10, 20)]
    columns = np.arange(3), np.full(3, 100), grams, np.array([True, True, False]), np.array([3.0, 2.0, 1.0])
    assert {frozenset(pair) for pair in near_duplicates.find_links(*columns, 75)} == {frozenset((0, 1)), frozenset((1, 2))}


def test_near_duplicates_of_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert near_duplicates.without_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("digits", [64, 1])
def test_exact_duplicates(spark, tmp_path, digits):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/docs")
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", row[1] or "")].append(row)
    expected = Counter()
    for text, members in groups.items():
        keep = min(members, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))[0]
        expected.update((r[0], keep, len(members), hashlib.sha256(text.encode()).hexdigest()) for r in members)
    found = exact_duplicates.exact_duplicates(spark, f"{tmp_path}/docs", digits)
    assert Counter(map(tuple, found.select("doc_id", "keep_id", "group_size", "text_sha256").collect())) == expected
    assert found.where("kept").count() == len(groups)


def test_state_stores_are_closed_once_committed(spark, tmp_path):
    stores = spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore
    stores.stop()  # what other streams of this session have left open
    spark.createDataFrame(made_up_rows(), SCHEMA).write.parquet(f"{tmp_path}/docs")
    exact_duplicates.update_signatures(spark, f"{tmp_path}/docs", f"{tmp_path}/store")
    assert not stores.isMaintenanceRunning()


def test_state_takes_up_new_files(spark, tmp_path):
    source, store = f"{tmp_path}/docs", f"{tmp_path}/store"
    for text in ("a b", "ab", "c"):
        spark.createDataFrame([(len(text), text)], "doc_id long, text string").write.mode("append").parquet(source)
        exact_duplicates.update_signatures(spark, source, store)
    found = exact_duplicates.duplicate_groups(spark, source, store)
    assert sorted(map(tuple, found.select("doc_id", "keep_id", "group_size", "kept").collect())) == [(1, 1, 1, True), (2, 3, 2, False), (3, 3, 2, True)]


def test_mix_meets_its_targets(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes, ends = mixing.mix_documents(docs)
    taken = mixing.taken_words(sizes, ends)
    total = taken.groupBy("_source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert len(total) == 5
    # Rows that repeat in full divide their part and may lose a word each.
    assert all(abs(t["taken"] - t["target"]) <= 3 and t["target"] <= 2 * t["size"] for t in total)
    assert sum(t["target"] for t in total) == pytest.approx(1.5 * sum(t["size"] for t in total))
    assert taken.where("taken > 2 * _size or taken < 0").isEmpty()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    # Whole documents only, as often as leaves each source nearest its target.
    known, taken_of = Counter(rows), taken.select("doc_id", "_size", "taken").distinct().collect()
    times = Counter(map(tuple, mixed.collect()))
    assert set(times) <= set(known)
    expected = {(r["doc_id"], int(r["taken"] / r["_size"] + 0.5)) for r in taken_of if r["_size"]}
    assert {(row[0], n // known[row]) for row, n in times.items()} == {e for e in expected if e[1]}


def plain_targets(sizes: dict, share: float = 1.5, most: int = 2) -> dict:
    """Targets by sharing out again and again what full sources leave over."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, free = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and free:
        part = left / sum(weight[s] for s in free)
        for s in free:
            target[s] += part * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        free = {s for s in free if target[s] < most * sizes[s]}
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(8)
    for _ in range(3):
        sizes = {s: rng.choice([1, 5, 40, 300, 2000]) for s in (None, "a", "B", "é", "zz", "c", "d")}
        rows = [(i, " ".join(["w"] * n), s, "x", "y") for i, (s, n) in enumerate(sizes.items())]
        found = mixing.source_targets(mixing.measured(spark.createDataFrame(rows, SCHEMA))).collect()
        expected = plain_targets(sizes)
        for r in found:
            assert r["target"] == pytest.approx(expected[None if r["_source"]["none"] else r["_source"]["name"]])


def test_mix_of_nothing(spark):
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mixed_documents(spark.createDataFrame([(1, None, "s", "x", "y")], SCHEMA)).count() == 0


def test_streams_rename_their_files_without_starting_processes(spark, tmp_path, monkeypatch):
    name, seen, start = "spark.sql.streaming.checkpointFileManagerClass", [], DataStreamWriter.start
    before = spark.conf.get(name, None)
    monkeypatch.setattr(DataStreamWriter, "start", lambda self, *a, **k: seen.append(spark.conf.get(name, "")) or start(self, *a, **k))
    spark.createDataFrame([(1, "a b"), (2, "ab")], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    assert {r["keep_id"] for r in exact_duplicates.exact_duplicates(spark, f"{tmp_path}/docs").collect()} == {1}
    assert [s.rpartition(".")[2] for s in seen] == ["FileSystemBasedCheckpointFileManager"] * 2
    assert spark.conf.get(name, None) == before
