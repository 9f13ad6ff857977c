"""Classifiers on held-out rows, exact search against brute force, and surrogates."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from thermocost.llm import quality, surrogates, top_products, toxicity


@pytest.mark.parametrize(("score", "target", "least"), [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_dir, score, target, least):
    root = f"{data_dir}/sf0.01"
    found = score(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = found.where("held_out").join(labels, "doc_id").selectExpr(f"avg(int(predicted = {target}))").first()[0]
    assert held_out >= least


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_scores_of_odd_rows(spark, score):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (1, "word " * 3000, "x"), (1, "word", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1), (2, 7, 0)], "doc_id long, quality int, toxic int")
    scores = [r["score"] for r in score(docs, labels).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert score(docs.limit(0), labels).count() == 0


def test_top_products(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * rng.lognormal(0, 1.2) + rng.normal(size=8) * 0.1).tolist()) for i in range(400)]
    rows += rows[:25] + [(None, rows[3][1]), (500, None), (520, [1.0, None]), (540, [float("nan")] * 8), (560, [0.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    kept = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    ids, matrix = np.array([top_products.LAST if i is None else i for i, _ in kept]), np.array([v for _, v in kept])
    expected = Counter()
    for n, (i, v) in enumerate(kept):
        if i is not None and i % 20 == 0:
            products = matrix @ v
            best = [j for j in np.lexsort((ids, -products)) if j != n][:20]
            expected.update((i, r, None if ids[j] == top_products.LAST else int(ids[j]), int(products[j])) for r, j in enumerate(best, 1))
    assert Counter(map(tuple, top_products.top_products(vectors, bucket=64).collect())) == expected
    assert top_products.top_products(vectors.limit(0)).count() == 0


# Personal data below is made up for the test.
TEXTS = [
    "Write to jo.doe@mail.example.com or JO.DOE@mail.example.com, or call +1 (974) 555-3436.",
    "+1 974-555-3436 is the same number, 4283648832092189 4000000000000002 two cards, 12.34.56.78 an address.",
    "Mrs. Anna Schmidt, Herr Иван Петров; version 2.0.1 of 2024-01-05 stays.",
    None,
    "",
]


def test_surrogates(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_entities string")
    rows = sorted(surrogates.replace_personal_data(docs, "key").collect(), key=lambda r: r["doc_id"])
    text = [r["text"] for r in rows]
    assert [r["n_entities"] for r in rows] == [3, 4, 2, 0, 0]
    assert text[3] is None and text[4] == "" and text[2].endswith("; version 2.0.1 of 2024-01-05 stays.")
    assert not re.search("doe|3436|4283648832092189|12.34.56.78|Schmidt|Петров", text[0] + text[1] + text[2])
    small, large = re.findall(r"\S+@\S+\.com", text[0])
    assert small.split("@")[0] == large.split("@")[0].lower() and large.split("@")[0].isupper()
    assert re.sub(r"\D", "", text[0]) == re.sub(r"\D", "", text[1].split(" is")[0])
    assert re.search(r"Mrs\. [A-Z][a-z]{2}a [A-Z][a-z]+, Herr [А-Я][а-я]+", text[2])


def test_surrogates_differ(spark):
    # With one digit to choose, most first attempts coincide or hit another entity.
    values = [f"+1 {i}00-00-00" for i in range(3)]
    entities = spark.createDataFrame([(v, v) for v in values], "entity string, value string").select(surrogates.identity(surrogates.F.col("value")).alias("entity"), "value")
    again = {r["entity"]: r["attempt"] for r in surrogates._attempts(entities, "k").collect()}
    rows = entities.collect()
    new = spark.createDataFrame([(r["value"], again.get(r["entity"], 0)) for r in rows], "v string, a int").select(surrogates.surrogate(surrogates.F.col("v"), surrogates.F.col("a"), "k")).collect()
    assert len({r[0] for r in new}) == len(values)


def test_short_names_have_surrogates(spark):
    # Made-up persons: more surnames of two letters than there are others of that length.
    names = [a + b for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    docs = spark.createDataFrame([(i, f"Mr {n} came.") for i, n in enumerate(names)], "doc_id long, text string")
    new = {re.fullmatch(r"Mr (\w+) came\.", r["text"])[1] for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert len(new) == len(names) and not new & set(names)


def test_whole_names_are_replaced(spark):
    # Made-up persons.
    texts = ["Mr McDonald's car", "Frau Meyer-Schulz kam", "Mrs Anna Maria Schmidt left", "Mrs Schmidt and Mr O'Brien left", "Herr von Berg kam", "Herr Dr. J.R. Weber und Frau Berg"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(surrogates.replace_personal_data(docs, "key").collect(), key=lambda r: r["doc_id"])
    new = [r["text"] for r in rows]
    assert [r["n_entities"] for r in rows] == [1, 1, 1, 2, 1, 2]
    assert not re.search("Donald|Meyer|Schulz|Anna|Maria|Schmidt|Brien|Berg|Weber", " ".join(new))
    assert re.fullmatch(r"Mr \w+'s car", new[0]) and re.fullmatch(r"Frau \w+-\w+ kam", new[1])
    assert new[2].split()[3] == new[3].split()[1] and new[4].split()[2] == new[5].split()[-1]


# Made-up persons, addresses and document numbers: what must go, and the text around it.
PERSONAL = [
    ("{} lives at the harbour.", "Anna Schmidt"),
    ("Then {} called.", "José de la Cruz"),
    ("Gestern kam {} an.", "Hans-Peter Müller"),
    ("Server {} is down.", "2001:db8:85a3::8a2e:370:7334"),
    ("Server {} is down.", "fe80:0:0:0:202:b3ff:fe1e:8329"),
    ("Server {} is down.", "10.20.30.40"),
    ("Her passport number {} expired.", "X1234567"),
    ("Reisepass C01X00T47 und DNI {} liegen bei.", "12345678Z"),
    ("We met {} there.", "Don Juan García"),
]
IMPERSONAL = [
    "Thank you, Mr President, for Don Quixote.",
    "Update to version 1.2.3.4 or v1.2.3.4 now.",
    "Call std::move at 12:30:45, ratio 1:2:3, or abc::def.",
    "Anna called Peter about the General Public License.",
    "A passport costs 40 euros, 300.400.500.600 is no address.",
]


def test_personal_data_is_found_and_nothing_else(spark):
    texts = [around.format(entity) for around, entity in PERSONAL] + IMPERSONAL
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r["text"] for r in sorted(surrogates.replace_personal_data(docs, "key").collect(), key=lambda r: r["doc_id"])]
    for (around, entity), text in zip(PERSONAL, new):
        start, end = around.split("{}")
        assert text.endswith(end) and not set(re.split("[ :-]+", entity)) & set(re.split("[ :.-]+", text)) - {"", "de", "la", "Don", "0"}, text
        assert len(text) == len(around.format(entity)) or "10.20" in entity
    assert new[len(PERSONAL):] == IMPERSONAL


def test_names_agree_with_and_without_title(spark):
    docs = spark.createDataFrame([(0, "Mrs Anna Schmidt left."), (1, "Anna Schmidt left.")], "doc_id long, text string")
    titled, plain = (r["text"] for r in sorted(surrogates.replace_personal_data(docs, "key").collect(), key=lambda r: r["doc_id"]))
    assert titled == f"Mrs {plain}" and plain.split()[0].endswith("a")
