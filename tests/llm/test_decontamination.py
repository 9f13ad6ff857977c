"""Benchmark passages against a search with Python's own words and sets."""

from __future__ import annotations

import random
import re

import pytest

from thermocost.llm.decontamination import benchmark_overlap, without_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up() -> tuple[list[tuple], list[tuple]]:
    """Invented items and documents: passages at the edges, short items, shared windows, repeated rows, nulls."""
    rng = random.Random(6)
    vocabulary = [f"Wort{i}ö" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(10, 40)))) for i in range(12)]
    items += [(20, "Short, item!"), (21, "Short item"), (22, ""), (23, None), (24, "..."), (25, items[3][1]), (26, items[3][1] + " and more"), items[5]]
    docs = [None, "", "short", "a SHORT item here", "short item", items[0][1].upper().replace("Ö", "ö"), "x" * 70_000]
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 50))
        if rng.random() < 0.6:
            part = (rng.choice(items)[1] or "").split(" ")
            at, start = rng.randint(0, len(text)), rng.randint(0, 8)
            text[at:at] = part[start : start + rng.randint(5, 30)]
        docs.append(rng.choice([" ", ", ", "-\n"]).join(text))
    rows = [(i, t, "a", "b") for i, t in enumerate(docs)]
    return items, rows + rows[8:12] + [(None, docs[5], None, None)]


@pytest.mark.parametrize("set_words", [1_000_000, 150])
def test_hits_match_plain_search(spark, set_words):
    items, docs = made_up()
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    expected = []
    for doc_id, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, spans string, n_words string").repartition(3)
    rows = benchmark_overlap(frame, spark.createDataFrame(items, "item_id long, text string"), set_words=set_words).collect()
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_words, sum(s.words for s in r.spans), r["items"])) for r in rows)
    assert sum(bool(e[2]) for e in expected) > 20


def test_passages_are_cut_and_other_columns_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before, {item.upper()}! After é.", "x", "y"), (2, "Clean  text.", "x", None), (3, None, "z", "y")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, found string, row string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(map(tuple, without_passages(frame, benchmark).collect())) == [(1, "Before, ! After é.", "x", "y"), *docs[1:]]
    assert sorted(map(tuple, without_passages(frame, benchmark, whole_documents=True).collect())) == docs[1:]
    nothing = benchmark.limit(0)
    assert sorted(map(tuple, without_passages(frame, nothing).collect())) == docs
    assert without_passages(frame.limit(0), benchmark).collect() == []
