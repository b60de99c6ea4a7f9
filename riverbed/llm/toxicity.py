"""Toxicity as an expected severity, from an ordinal regression on the words of a text.

Severity has ordered grades: 0 for a clean text, then one more for each of ``GRADE_STEPS`` that the
number of its telling words reaches.  The regression is a cumulative-link model: one weight per
feature is shared by all grades, and each step from a grade to the next has a threshold of its own.
The expected severity is the sum of the chances of exceeding each grade.

Features are whole words and their first letters, which also catches inflected and joined words.
Those that labelled toxic texts hold far more often than clean ones are kept.  The model is fitted on at
most ``SAMPLE`` labelled texts, chosen by a hash of their id; scoring reads every word of every text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.pretokens import Cache
from riverbed.session import configure
from riverbed.tables import read_table

SAMPLE = 20_000
FEATURES = 512
STEMS = (4, 5)
LEAST_TEXTS = 5
LEAST_RATIO = 8
GRADE_STEPS = (1, 4, 8)
EDGES = ".,;:!?\"'()[]{}<>«»„“”‘’¿¡*#%$&|_-/"


def word_features(token: str) -> tuple[str, ...]:
    """A word without the punctuation around it, and its first letters followed by a hyphen."""
    word = token.strip(EDGES)
    return (word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)) if word else ()


@F.arrow_udf(T.ArrayType(T.StringType()))
def distinct_features(texts: pa.Array) -> pa.Array:
    found = [sorted(set(chain.from_iterable(map(word_features, set((t.as_py() or "").lower().split()))))) for t in texts]
    return pa.array(found, pa.list_(pa.string()))


@dataclass(frozen=True)
class Model:
    """Weights of the features, and the thresholds between grades."""

    features: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    thresholds: tuple[float, ...] = ()

    def severity(self, counts: dict[int, int]) -> float:
        score = sum(self.weights[feature] * np.log1p(n) for feature, n in counts.items())
        return float(sum(1 / (1 + np.exp(limit - score)) for limit in self.thresholds))


class FeatureCounter:
    """Counts a text's words by the features of a model that they hold."""

    def __init__(self, features: tuple[str, ...]):
        place = {feature: n for n, feature in enumerate(features)}
        self.found = Cache(lambda token: tuple(place[f] for f in word_features(token) if f in place))

    def count(self, text: str | None) -> Counter:
        return Counter(chain.from_iterable(map(self.found.__getitem__, (text or "").lower().split())))


def telling_features(sample: DataFrame, text: str) -> tuple[str, ...]:
    """Features held by at least ``LEAST_RATIO`` times the share of toxic texts as of clean ones, the commonest first."""
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    held = (sample.select("toxic", F.explode(distinct_features(text)).alias("feature")).groupBy("feature")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    best = held.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).orderBy(F.desc("toxic"), "feature")
    return tuple(row["feature"] for row in best.limit(FEATURES).collect())


def fit_grades(counts: np.ndarray, grades: np.ndarray, steps: int = 1500, rate: float = 0.03,
               shrink: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, found by gradient steps with momentum (Adam).

    Equal rows, such as those of all texts without any feature, are taken once with their number.
    """
    rows, repeats = np.unique(np.column_stack([grades, counts]), axis=0, return_counts=True)
    grades, counts, share = rows[:, 0].astype(int), np.log1p(rows[:, 1:]), repeats / repeats.sum()
    top = len(GRADE_STEPS)
    values = np.zeros(counts.shape[1] + top)
    values[-top:] = [1.0, *[0.5] * (top - 1)]
    slope, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:-top], values[-top:]
        limits = np.cumsum([gaps[0], *np.exp(gaps[1:])])
        score = counts @ weights
        below = np.where(grades > 0, 1 / (1 + np.exp(np.clip(score - limits[grades - 1], -30, 30))), 0.0)
        upto = np.where(grades < top, 1 / (1 + np.exp(np.clip(score - limits[grades % top], -30, 30))), 1.0)
        chance = np.maximum(upto - below, 1e-9)
        by_limit = np.zeros(top)
        np.add.at(by_limit, grades % top, np.where(grades < top, share * upto * (1 - upto) / chance, 0))
        np.add.at(by_limit, grades - 1, np.where(grades > 0, -share * below * (1 - below) / chance, 0))
        by_gap = np.cumsum(by_limit[::-1])[::-1] * np.array([1.0, *np.exp(gaps[1:])])
        gradient = np.concatenate([counts.T @ (share * (below + upto - 1)), by_gap])
        gradient[:-top] -= shrink * weights
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        values += rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return values[:-top], np.cumsum([values[-top], *np.exp(values[1 - top:])])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Fit the model on labelled documents; ``labels`` has doc_id and toxic (0 or 1)."""
    chosen = (labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    features = telling_features(sample, "text")
    if not features:
        return Model()

    @F.arrow_udf("array<int>")
    def held(texts: pa.Array) -> pa.Array:
        counter = FeatureCounter(features)
        return pa.array([list(counter.count(t.as_py()).elements()) for t in texts], pa.list_(pa.int32()))

    rows = sample.select("toxic", held("text").alias("held")).collect()
    counts = np.zeros((len(rows), len(features)), np.float32)
    for values, row in zip(counts, rows):
        np.add.at(values, row["held"], 1)
    whole = np.array([not feature.endswith("-") for feature in features])
    marks = np.maximum(counts[:, whole].sum(axis=1), counts[:, ~whole].max(axis=1, initial=0))
    toxic = np.array([row["toxic"] for row in rows])
    grades = np.where(toxic == 1, np.maximum(1, np.searchsorted(GRADE_STEPS, marks, side="right")), 0)
    weights, thresholds = fit_grades(counts, grades)
    return Model(features, tuple(weights.tolist()), tuple(thresholds.tolist()))


def severity(text: str, model: Model) -> Column:
    """Expected severity of a text column, from 0 to the number of ``GRADE_STEPS``; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        counter = FeatureCounter(model.features)
        return pa.array([model.severity(counter.count(t.as_py())) for t in texts], pa.float64())

    return score(text)


def score_documents(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, severity, and toxic where severity rounds to 1 or more."""
    scored = docs.select(F.col(doc_id).alias("doc_id"), severity(text, model).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of all documents, by a model fitted on the labelled ones."""
    docs = read_table(configure(spark), folder, "documents")
    return score_documents(docs, fit(docs, read_table(spark, folder, "labels")))
