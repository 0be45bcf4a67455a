"""Finds toxic documents with a chain of linear classifiers.

The chain predicts one category after another.  Each linear model sees a
document's words and the probabilities of all earlier categories; in training
those are out-of-fold predictions, so that a later model meets them as
uncertain as they will be on new documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.words import bounded_sample, read, texts

#: Categories in chain order: columns of the labels and the value that counts as a yes.
CATEGORIES = {"low_quality": ("quality", 0), "toxic": ("toxic", 1)}
#: Labelled documents to learn from at most; they are picked by a hash of the id.
TRAINING_DOCUMENTS = 8_000
FOLDS = 3
#: A word counts through its beginnings, which inflected forms and compounds share.
STEMS = (4, 5)
#: A stem takes part if it is this much more, or less, frequent in documents of the category than chance allows (chi-squared).
LEAST_STRENGTH = 30
MOST_STEMS = 4_000

LETTERS = re.compile(r"[^\W\d_]+")


def stems(text: bytes) -> set[str]:
    """Beginnings of a text's words, in lower case."""
    words = set(LETTERS.findall(text.decode().lower()))
    return {w[:n] for w in words for n in STEMS}


@dataclass
class LinearModel:
    """Logistic regression on the presence of stems and on earlier categories' probabilities."""

    weights: dict[str, float]
    earlier: np.ndarray
    bias: float

    def predict(self, found: list[set[str]], earlier: np.ndarray) -> np.ndarray:
        get = self.weights.get
        return sigmoid(np.array([sum([get(s, 0.0) for s in f]) for f in found]) + earlier @ self.earlier + self.bias)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit_weights(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, y: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all stems, and of ``earlier`` and the bias, from the ``used`` rows (1 or 0)."""
    width = int(columns.max(initial=-1)) + 1
    seen, yes = np.bincount(columns, used[rows], width), np.bincount(columns, (used * y)[rows], width)
    usual = seen * (used @ y) / max(1, used.sum())
    strength = (yes - usual) ** 2 / np.maximum(usual, 1e-9)
    chosen = np.argsort(-strength, kind="stable")[:MOST_STEMS]
    chosen = chosen[strength[chosen] >= LEAST_STRENGTH]
    place = np.full(width, -1)
    place[chosen] = np.arange(len(chosen))
    held = place[columns] >= 0
    rows, columns = rows[held], place[columns[held]]
    others = np.column_stack([earlier, np.ones(len(y))])
    weights, moments = np.zeros(len(chosen) + others.shape[1]), 1e-8
    for _ in range(200):
        z = np.bincount(rows, weights[columns], len(y)) + others @ weights[len(chosen):]
        error = used * (sigmoid(z) - y) / max(1, used.sum())
        slope = np.concatenate([np.bincount(columns, error[rows], len(chosen)), others.T @ error]) + 1e-5 * weights
        moments = moments + slope ** 2
        weights -= 0.3 * slope / np.sqrt(moments)
    stem_weights = np.zeros(width)
    stem_weights[chosen] = weights[:len(chosen)]
    return stem_weights, weights[len(chosen):]


def fit_chain(sample: Iterable[bytes], labels: np.ndarray) -> list[LinearModel]:
    """A model for each column of ``labels``, in order, learned from the texts of ``sample``."""
    vocabulary: dict[str, int] = {}
    found = [np.array([vocabulary.setdefault(s, len(vocabulary)) for s in sorted(stems(text))], np.int32) for text in sample]
    columns = np.concatenate([np.zeros(0, np.int32), *found])
    rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
    earlier, chain = np.zeros((len(found), 0)), []
    fold = np.arange(len(found)) % FOLDS
    for y in labels.T:
        weights, others = fit_weights(rows, columns, earlier, y, np.ones(len(y)))
        chain.append(LinearModel({s: float(weights[i]) for s, i in vocabulary.items() if weights[i]}, others[:-1], float(others[-1])))
        unseen = np.zeros(len(found))
        for k in range(FOLDS):
            weights, others = fit_weights(rows, columns, earlier, y, (fold != k).astype(float))
            z = np.bincount(rows, weights[columns], len(found)) + earlier @ others[:-1] + others[-1]
            unseen[fold == k] = sigmoid(z)[fold == k]
        earlier = np.column_stack([earlier, unseen])
    return chain


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> list[LinearModel]:
    """The chain for ``CATEGORIES``, learned from at most ``most`` documents that have labels.

    Labels that are null or name an absent document are ignored.
    """
    known = labels.select(F.col("doc_id").alias("id"), *[(F.col(c) == v).cast("double").alias(k) for k, (c, v) in CATEGORIES.items()]).dropna()
    picked = bounded_sample(known, "id", most).dropDuplicates(["id"])
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
              .select("id", "text", *CATEGORIES).toArrow().sort_by("id"))
    return fit_chain((t for chunk in sample.column("text").chunks for t in texts(chunk)), np.column_stack([sample.column(c).to_numpy() for c in CATEGORIES]))


def toxicity(docs: DataFrame, chain: list[LinearModel]) -> DataFrame:
    """``row`` (the whole input row) with the probability of each category.

    A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches):
        for batch in batches:
            found = [stems(t) for t in texts(batch.column("text"))]
            earlier = np.zeros((len(found), 0))
            for model in shared.value:
                earlier = np.column_stack([earlier, model.predict(found, earlier)])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, earlier.T.copy())], ["row", *CATEGORIES])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, " + ", ".join(f"{c} double" for c in CATEGORIES))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are more likely toxic than not."""
    return toxicity(docs, learn_toxicity(docs, labels)).where("toxic <= 0.5").select("row.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each category for all documents, and whether a document is rejected as toxic."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity(docs, learn_toxicity(docs, read(spark, tables_dir, "labels")))
    return scored.select("row.doc_id", *[F.col(c).alias(f"{c}_probability") for c in CATEGORIES], (F.col("toxic") > 0.5).alias("toxic"))
