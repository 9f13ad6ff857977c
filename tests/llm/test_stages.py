"""Filtering stages and the corpus pipeline on rows with columns of any name. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermocost.llm import exact_duplicates, mixing, near_duplicates, toxicity

EXTRA = ("_row", "row_key", "score", "taken", "_size", "target", "whole", "_at", "row", "_source", "component")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)


def made_up_documents() -> tuple[list[tuple], list[tuple]]:
    """Documents of which every fourth insults, with exact and near copies, blank ones and nulls; and their labels."""
    rng, texts, labels = random.Random(2), [], []
    for i in range(120):
        words = [f"word{rng.randrange(500)}" for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = "scoundrel"
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    texts += [texts[1] + " ", texts[2].replace(" ", "  "), texts[3] + " more", None, "", "word1"]
    return [(i, t, "en", f"s{i % 3}", len(t or ""), *(f"{c}{i}" for c in EXTRA)) for i, t in enumerate(texts)], labels


@pytest.fixture(scope="module")
def tables(spark):
    rows, labels = made_up_documents()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_stages_keep_columns_and_clean_rows(tables):
    rows, docs, labels = tables
    clean = {r[0] for r in rows if "scoundrel" not in (r[1] or "")}
    kept = {
        "toxicity": (toxicity.without_toxic(docs, labels), clean),
        "exact": (exact_duplicates.without_exact_duplicates(docs), {r[0] for r in rows} - {1, 2, 124}),
        "near": (near_duplicates.without_near_duplicates(docs), {r[0] for r in rows} - {120, 121, 122}),
    }
    for name, (found, expected) in kept.items():
        found = found.collect()
        assert {tuple(r) for r in found} <= set(rows), name
        ids = {r["doc_id"] for r in found}
        assert len(ids) == len(found) and ids == expected, (name, ids ^ expected)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)


def test_pipeline_packs_what_the_stages_keep(spark, tables, tmp_path, monkeypatch):
    rows, docs, labels = tables
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "pack", lambda spark, docs, root: docs)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("packing", corpus_pipeline.pack)])
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} <= {r for r in rows if r[1] and "scoundrel" not in r[1]}
    assert found.select("text").distinct().count() == found.select(F.trim("text")).distinct().count() > 50
