"""Toxic documents: a convolutional text classifier in numpy.

Words are hashed twice and looked up in two embedding tables. Filters over one,
two and three words slide over the whole text, the largest answer of each is
kept, and a linear layer turns these into a score. What counts as toxic is
calibrated for each language, which is told from the text's function words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .labelled import SURE, fitting_rows, fold
from .pieces import text_slices
from .rows import unused_name
from .wordhash import NOT_LETTERS, hash_words

FOLDS, HELD_OUT = 3, 1
FIT_ROWS = 6_000  # the most labelled texts that the one fitting task holds
LEAST_LABELS = 20  # toxic ones and clean ones, for a limit of a language's own
STEP, FARTHEST = 0.02, 20  # of the histogram of answers that limits are set by
BITS = 18  # of an embedding table's size
WIDTHS, FILTERS, HALF = (1, 2, 3), 4, 4  # words under a filter; filters of each width; numbers a table gives for a word
# Function words that tell the languages apart.
FUNCTION_WORDS = (
    ("the", "and", "of", "to", "is", "that", "with", "was"),
    ("der", "die", "und", "den", "das", "von", "mit", "nicht"),
    ("les", "des", "et", "est", "du", "une", "dans", "pour"),
    ("el", "los", "las", "del", "y", "una", "por", "con"),
)


def _function_hashes() -> tuple[np.ndarray, np.ndarray]:
    found = [hash_words(pa.array([" ".join(words)])).hashes for words in FUNCTION_WORDS]
    hashes, language = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
    order = np.argsort(hashes)
    return hashes[order], language[order]


class ToxicityModel:
    """Fitted on word hashes; picklable, about 8 MB."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.tables = (rng.normal(0, 0.02, (2, (1 << BITS) + 1, HALF))).astype(np.float32)
        self.tables[:, -1] = 0  # stands for no word
        self.filters = [rng.normal(0, 0.1, (w, 2 * HALF, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[0, [0, HALF]] = 0.5  # the first number of either table starts as the word's evidence
        self.out, self.bias = np.full(len(WIDTHS) * FILTERS, 0.2), -2.0
        self.limits = np.zeros(len(FUNCTION_WORDS) + 1)
        self.function_words = _function_hashes()

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Table places of all words, two empty ones after each text; where the texts begin; their languages."""
        words = hash_words(texts, NOT_LETTERS)
        text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        places = np.full((2, len(text) + 2 * len(texts)), 1 << BITS, np.int32)
        at = np.arange(len(text)) + 2 * text
        places[0, at], places[1, at] = words.hashes >> np.uint64(64 - BITS), words.hashes & np.uint64((1 << BITS) - 1)
        known, language = self.function_words
        found = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        hit = known[found] == words.hashes
        kinds = len(FUNCTION_WORDS)
        votes = np.bincount(text[hit] * kinds + language[found[hit]], minlength=len(texts) * kinds).reshape(-1, kinds)
        return places, words.bounds[:-1] + 2 * np.arange(len(texts)), np.where(votes.max(1) > 0, votes.argmax(1), kinds)

    def answers(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' embeddings, and every filter's answer at every word."""
        vectors = np.hstack((self.tables[0][places[0]], self.tables[1][places[1]]))
        out = np.empty((len(vectors), len(WIDTHS) * FILTERS), np.float32)
        for n, f in enumerate(self.filters):
            own = vectors @ f[0]
            for j in range(1, len(f)):
                own[:-j] += vectors[j:] @ f[j]
            out[:, n * FILTERS : (n + 1) * FILTERS] = own
        return vectors, out

    def raw(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds before calibration, and languages."""
        places, begins, language = self.read(texts)
        _, answers = self.answers(places)
        return np.maximum(np.maximum.reduceat(answers, begins, axis=0), 0) @ self.out + self.bias, language

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text; SURE is the calibrated limit of its language."""
        raw, language = self.raw(texts)
        return 1 / (1 + np.exp(-np.clip(raw - self.limits[language] + np.log(SURE / (1 - SURE)), -50, 50)))

    def fit(self, texts: pa.Array, y: np.ndarray, epochs: int = 6, rate: float = 0.05, batch: int = 32) -> ToxicityModel:
        """Fit to ``texts`` with labels ``y``; without both labels, nothing is toxic."""
        if len(np.unique(y)) < 2:
            self.limits[:] = 50
            return self
        # Few texts at a time, to bound the memory.
        parts = [texts.slice(i, 200) for i in range(0, len(texts), 200)]
        read = [self.read(part) for part in parts]
        docs = [p[:, a:b] for p, begins, _ in read for a, b in zip(begins, [*begins[1:], p.shape[1]], strict=True)]
        self._start(docs, y)
        rng = np.random.default_rng(1)
        weight = np.where(y == 1, min(5.0, (y == 0).sum() / (y == 1).sum()), 1.0)
        for _ in range(epochs):
            order = rng.permutation(len(docs))
            for i in range(0, len(order), batch):
                self._step([docs[j] for j in order[i : i + batch]], y[order[i : i + batch]], weight[order[i : i + batch]], rate)
        return self

    def _start(self, docs: list[np.ndarray], y: np.ndarray) -> None:
        """Start each word's first number with how surely it occurs in more toxic than clean texts."""
        toxic, clean = (y == 1).sum(), (y == 0).sum()
        for half in (0, 1):
            seen = np.zeros((2, (1 << BITS) + 1))
            for d, label in zip(docs, y.astype(int).tolist(), strict=True):
                seen[label, np.unique(d[half])] += 1
            p = (seen.sum(0) + 0.5) / (len(y) + 1)
            surely = (seen[1] / toxic - seen[0] / clean) / np.sqrt(p * (1 - np.minimum(p, 0.999)) * (1 / toxic + 1 / clean))
            self.tables[half, :-1, 0] += np.clip(surely[:-1] / 4 - 0.5, 0, 3)

    def _step(self, docs: list[np.ndarray], y: np.ndarray, weight: np.ndarray, rate: float) -> None:
        places = np.hstack(docs)
        vectors, answers = self.answers(places)
        ends = np.cumsum([d.shape[1] for d in docs])
        top = np.array([a + answers[a:b].argmax(0) for a, b in zip([0, *ends[:-1]], ends, strict=True)])
        pooled = np.maximum(np.take_along_axis(answers, top, 0), 0)
        error = weight * (1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -50, 50))) - y) / len(y)
        back = error[:, None] * self.out * (pooled > 0)
        self.out -= rate * (pooled.T @ error)
        self.bias -= rate * error.sum()
        for n, f in enumerate(self.filters):
            for j in range(len(f)):
                for c in range(FILTERS):
                    at = np.minimum(top[:, n * FILTERS + c] + j, len(vectors) - 1)
                    slope = back[:, n * FILTERS + c, None]
                    change = (slope * f[j, :, c]).astype(np.float32) * rate
                    f[j, :, c] -= rate * (slope * vectors[at]).sum(0)
                    np.subtract.at(self.tables[0], places[0, at], change[:, :HALF])
                    np.subtract.at(self.tables[1], places[1, at], change[:, HALF:])
        self.tables[:, -1] = 0

    def calibrate(self, language: np.ndarray, raw: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> ToxicityModel:
        """Set each language's limit where most labels come out right, given how many texts of either label have each ``raw``."""

        def limit(own: np.ndarray) -> float:
            order = np.argsort(raw[own], kind="stable")
            r, t, c = raw[own][order], toxic[own][order], clean[own][order]
            # Errors if everything from place i on is called toxic.
            errors = np.concatenate(([0], np.cumsum(t))) + np.concatenate((np.cumsum(c[::-1])[::-1], [0]))
            edges = np.concatenate(([r[0] - 1], (r[1:] + r[:-1]) / 2, [r[-1] + 1]))
            return float(np.median(edges[errors == errors.min()]))

        if toxic.sum() and clean.sum():
            self.limits[:] = limit(np.ones(len(raw), bool))
        for k in range(len(self.limits)):
            own = language == k
            if min(toxic[own].sum(), clean[own].sum()) >= LEAST_LABELS:
                self.limits[k] = limit(own)
        return self


def fitted_model(texts: DataFrame, labels: DataFrame, folds: int, held_out: int, fit_rows: int) -> ToxicityModel:
    """Fit a classifier in one task on a bounded sample, then calibrate it on all labelled ``texts (doc_id, text)``.

    Nothing but the model and a histogram of its answers reaches the driver.
    """
    order = F.xxhash64("doc_id", "text")
    rows = fitting_rows(texts, labels, "toxic", folds, held_out, fit_rows).repartition(1).sortWithinPartitions(order, "text").select("text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())])).combine_chunks()
        text = sample.column("text").chunk(0) if len(sample) else pa.array([], pa.string())
        model = ToxicityModel().fit(text, sample.column("toxic").to_numpy().astype(float))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = rows.mapInArrow(fit, "model binary").first()
    model = pickle.loads(found["model"]) if found else ToxicityModel().fit(pa.array([], pa.string()), np.zeros(0))
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, part in text_slices(b.column(1)):
                raw, language = sent.value.raw(part)
                step = np.round(np.clip(raw, -FARTHEST, FARTHEST) / STEP).astype(np.int64)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(start, len(part)), pa.array(language.astype(np.int64)), pa.array(step)], ["doc_id", "language", "step"])

    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1) & (fold(folds) != held_out)).dropDuplicates(["doc_id"])
    answers = texts.mapInArrow(answer, "doc_id long, language long, step long").join(known, "doc_id")
    counts = answers.groupBy("language", "step").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    language, step, toxic, clean = (c.to_numpy() for c in counts.toArrow().columns)
    return model.calibrate(language, step * STEP, toxic, clean)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT, fit_rows: int = FIT_ROWS, name: str = "score") -> DataFrame:
    """``docs`` with ``name``, how likely the whole text is toxic.

    The classifier is fitted on at most ``fit_rows`` rows of ``labels (doc_id,
    toxic)`` outside the held-out fold and sees nothing but the text. Its limits
    are calibrated on all such rows; a language with fewer than LEAST_LABELS toxic
    or clean ones takes the limit of all languages together. Null texts count as
    empty and get a score too. Without usable labels no score reaches the limit.
    All columns of ``docs`` stay, but for one called ``name``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = docs.sparkSession.sparkContext.broadcast(fitted_model(texts, labels, folds, held_out, fit_rows))
    kept = docs.drop(name)
    place = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [model.value.score(part) for _, part in text_slices(b.column(place))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.concatenate(found) if found else np.zeros(0))], [*b.schema.names, name])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(name, DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score reaches the limit; columns stay as they are."""
    name = unused_name(docs, "score")
    return score_toxicity(docs, labels, name=name).where(F.col(name) < SURE).drop(name)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the ``documents`` table under ``root``, learnt from its ``labels``: doc_id, held_out, score, predicted."""
    root = root.rstrip("/")
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score", (F.col("score") >= SURE).cast("int").alias("predicted"))
