"""A quality classifier that learns from good documents and unlabelled text alone.

Nobody labels bad web text well, but good documents are easy to name. Positive-unlabelled
learning uses just those: the risk over negatives is that over unlabelled text less the
share that positives contribute, and it is never let below zero (the non-negative
estimator), which keeps a flexible model from declaring all unlabelled text bad. The share
of good documents in the unlabelled text (the class prior) is estimated first: where a
plain model scores highest there is hardly any bad text, so there the ratio of unlabelled
to positive documents is the prior.

The model adds up one weight per measure and range of values. Measures are of the text
only: length, word length, capitals, digits, symbols, punctuation, distinct words, repeated
passages and repeated lines.

The model is fitted on samples of at most ``MAX_POSITIVES`` positives and about
``MAX_UNLABELLED`` unlabelled documents; every document is scored. Null texts count as
empty; empty texts get a score like any other. Repeated ids each get a score. Without
positives the score is the neutral 0.5. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.quality_rules import dup_lines, repeat_words
from carelake.llm.words import hash_memo, slices, texts, word_hashes

MAX_POSITIVES = 20_000
MAX_UNLABELLED = 40_000
RANGES = 16
STEPS = 300


def measures(text: bytes, memo) -> list[float]:
    """What the model knows about a text."""
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    capitals, small = chars[65:91].sum(), chars[97:123].sum()
    return [
        np.log1p(len(words)), len(text) / n, capitals / max(1, capitals + small),
        chars[48:58].sum() / size, chars[[35, 36, 37, 38, 42, 60, 62, 124]].sum() / n,
        chars[[33, 63]].sum() / n, chars[[44, 46, 58, 59]].sum() / n, chars[10] / n,
        len(set(words)) / n, repeat_words(word_hashes(text, memo)) / n, dup_lines(text) / (chars[10] + 1),
        chars[0x80:].sum() / size,
    ]


@dataclass
class QualityModel:
    """Weights per measure and range of values; ``prior`` is the estimated share of good text."""

    edges: list[np.ndarray]
    weights: np.ndarray
    bias: float
    prior: float

    def ranges(self, table: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, table.T)], 1)

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability that a document is good."""
        raw = self.bias + self.weights[np.arange(len(self.edges)), self.ranges(table)].sum(1)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _fit(model: QualityModel, positives: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> None:
    """Minimise the non-negative risk, or without a prior tell positives from unlabelled."""
    sides = [model.ranges(positives), model.ranges(unlabelled)]
    n_measures = len(model.edges)
    moments = np.zeros((2, n_measures, RANGES + 1))
    bias_moments = np.zeros(2)
    places = np.arange(n_measures)
    for step in range(1, STEPS + 1):
        good, mixed = (1 / (1 + np.exp(-np.clip(model.bias + model.weights[places, s].sum(1), -30, 30))) for s in sides)
        if prior is None:
            pulls = [(good - 1) / len(good), mixed / len(mixed)]
        else:
            negative_risk = (-np.log1p(-np.minimum(mixed, 1 - 1e-12)).mean()
                             + prior * np.log1p(-np.minimum(good, 1 - 1e-12)).mean())
            if negative_risk >= 0:
                pulls = [prior * (good - 1 - good) / len(good), mixed / len(mixed)]
            else:
                pulls = [prior * good / len(good), -mixed / len(mixed)]
        slope = 1e-4 * model.weights
        for side, pull in zip(sides, pulls):
            for k in places:
                slope[k] += np.bincount(side[:, k], pull, RANGES + 1)
        bias_slope = sum(p.sum() for p in pulls)
        for value, moment in ((slope, moments), (bias_slope, bias_moments)):
            moment[0] = 0.9 * moment[0] + 0.1 * value
            moment[1] = 0.99 * moment[1] + 0.01 * value ** 2
        scale = [1 - 0.9 ** step, 1 - 0.99 ** step]
        model.weights -= 0.05 * moments[0] / scale[0] / (np.sqrt(moments[1] / scale[1]) + 1e-8)
        model.bias -= 0.05 * bias_moments[0] / scale[0] / (np.sqrt(bias_moments[1] / scale[1]) + 1e-8)


def estimated_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """The least ratio of unlabelled to positive documents above any score limit.

    Limits leave at least half of the positives, so that chance does not set the result.
    """
    limits = np.quantile(positive_scores, np.linspace(0, 0.5, 51))
    above = lambda scores: np.array([(scores >= limit).mean() for limit in limits])
    return float(np.clip((above(unlabelled_scores) / above(positive_scores)).min(), 0.01, 0.99))


def fit_quality(docs: DataFrame, positives: DataFrame) -> QualityModel | None:
    """Fit the model; ``positives`` has the ``doc_id`` of good documents."""
    chosen = (positives.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(MAX_POSITIVES)
              .withColumn("positive", F.lit(True)))
    share = min(1.0, MAX_UNLABELLED / max(1, docs.count()))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
              .withColumn("unlabelled", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(share * 1e6))
              .where("positive or unlabelled"))
    names = [f"m{k}" for k in range(len(measures(b"", hash_memo())))]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = hash_memo()
        for batch in slices(batches):
            table = np.array([measures(t, memo) for t in texts(batch)], np.float64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive"), batch.column("unlabelled"), *map(pa.array, table.T)],
                ["positive", "unlabelled", *names])

    rows = sample.mapInArrow(measured, ", ".join(
        ["positive boolean", "unlabelled boolean", *(f"{n} double" for n in names)])).toPandas()
    table = rows[names].to_numpy()
    good = table[rows["positive"].eq(True).to_numpy()]
    mixed = table[rows["unlabelled"].to_numpy(bool)]
    if not len(good) or not len(mixed):
        return None
    ranges = int(np.clip(len(good) // 50, 4, RANGES - 2))
    steps = [0.01, *np.linspace(0, 1, ranges)[1:-1], 0.99]
    edges = [np.unique(np.quantile(column, steps)) for column in table.T]
    blank = lambda: np.zeros((len(names), RANGES + 1))
    first = QualityModel(edges, blank(), 0.0, 0.5)
    _fit(first, good, mixed, None)
    prior = estimated_prior(first.score(good), first.score(mixed))
    model = QualityModel(edges, blank(), 0.0, prior)
    _fit(model, good, mixed, prior)
    return model


def score_quality(docs: DataFrame, positives: DataFrame) -> DataFrame:
    """The probability (``score``) that each document is good."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, positives))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = hash_memo()
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            table = np.array([measures(t, memo) for t in texts(batch)])
            scores = model.value.score(table) if model.value else np.full(len(table), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
