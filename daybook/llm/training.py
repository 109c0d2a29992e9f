"""Bounded sampling of training data and probability calibration of raw scores."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, xxhash64

from daybook.llm.frames import column, clean_text_column
from daybook.sources.workspace import freeze

_RIDGE = 0.01
_NEWTON_STEPS = 50
_LOGISTIC_SHARE = 0.02


def sample_by_hash(df: DataFrame, limit: int, n_rows: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows out of ``n_rows`` by lowest ``draw``, a 64-bit hash.

    Hashes too high to be selected are filtered out first. Otherwise every partition would send
    its own top ``limit`` rows to the single task that merges them.
    """
    candidates = df.filter(_hash_prefilter(limit, n_rows)).distinct()
    return candidates.orderBy("draw", *df.drop("draw").columns).limit(limit)


def sample_texts(docs: DataFrame, text: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct full texts by hash into a ``text`` column."""
    texts = docs.select(column(text).alias("text")).withColumn("draw", xxhash64("text"))
    candidates = freeze(texts.filter(_hash_prefilter(limit, docs.count())).distinct())
    sampled_hashes = candidates.select("draw").orderBy("draw").limit(limit)
    return freeze(
        candidates.join(broadcast(sampled_hashes), "draw", "semi").drop("draw")
    )


def _hash_prefilter(limit: int, n_rows: int) -> Column:
    return col("draw") <= min(
        2**63 - 1, -(2**63) + 2**64 * (2 * limit + 100) // max(n_rows, 1)
    )


def sample_per_class(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    per_class: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Take a stratified sample of up to ``per_class`` documents per label, by id hash.

    Returns ``draw`` (the hash), ``label``, ``text`` and ``weight``, the number of labelled
    documents each row represents. Labels other than 0 and 1 and rows with a null id are ignored.
    Ids are deduplicated, keeping the highest label.
    """
    valid_labels = (
        labels.select(
            column(id_column).alias("id"), column(label).try_cast("int").alias("label")
        )
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("id"))
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    negatives, positives = (
        sample_by_hash(
            valid_labels.filter(col("label") == value), per_class, total
        ).withColumn("weight", lit(max(1.0, total / per_class)))
        for value, total in [(0, class_counts.get(0, 0)), (1, class_counts.get(1, 0))]
    )
    texts = docs.select(column(id_column).alias("id"), column(text).alias("text"))
    sampled = texts.join(broadcast(negatives.union(positives)), "id")
    deduplicated = sampled.groupBy("draw", "label", "weight").agg(
        F.min(clean_text_column("text")).alias("text")
    )
    return freeze(deduplicated)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Calibration(NamedTuple):
    """A logistic curve that maps a raw score to the probability of label 1."""

    slope: float = 0.0
    intercept: float = 0.0

    def of_column(self, scores: Column) -> Column:
        """Return the calibrated probability as a Spark expression."""
        return 1 / (1 + exp(-(scores * self.slope + self.intercept)))

    def of_array(self, scores: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities as a NumPy array, for use within a task."""
        return sigmoid(scores * self.slope + self.intercept)


def fit_calibration(samples: Sequence[Sequence[float]]) -> Calibration:
    """Fit Platt scaling on (raw score, label, weight) rows.

    Light L2 regularisation keeps the coefficients finite when the classes are separable or one is
    missing. With empty input, every probability is 0.5.
    """
    if not len(samples):
        return Calibration()
    scores, labels, weights = np.array(sorted(map(tuple, samples)), float).T
    weights = weights / weights.min()
    mean = scores.mean()
    std = scores.std() if np.ptp(scores) else 1.0
    features = np.column_stack([(scores - mean) / std, np.ones(len(scores))])

    def compute_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE / 2 * coefs @ coefs
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + _RIDGE * coefs
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - step * step_size for step_size in (1, 0.5, 0.1, 0.01, 0)),
            key=compute_loss,
        )
    slope = coefs[0] / std
    return Calibration(float(slope), float(coefs[1] - slope * mean))


class IsotonicCurve(NamedTuple):
    """A monotonically increasing curve that maps a raw score to the probability of label 1.

    Interpolates the observed ``rates`` between the ``knots``. The rates depend only on score order,
    so outliers cannot flatten the curve. A small logistic component is blended in to break ties
    where the rates are constant.
    """

    knots: Sequence[float] = (0.0,)
    rates: Sequence[float] = (0.5,)
    logistic: Calibration = Calibration()

    def of_array(self, scores: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities as a NumPy array, for use within a task."""
        interpolated = np.interp(scores, self.knots, self.rates)
        return interpolated + _LOGISTIC_SHARE * (
            self.logistic.of_array(scores) - interpolated
        )


def fit_isotonic(samples: Sequence[Sequence[float]]) -> IsotonicCurve:
    """Fit isotonic regression on (raw score, label, weight) rows by pooling adjacent violators."""
    if not len(samples):
        return IsotonicCurve()
    pools = []
    for score, label, weight in sorted(
        map(tuple, samples), key=lambda row: (row[0], -row[1], row[2])
    ):
        pool = weight * np.array([score, label, 1.0])
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    knots, rates = zip(*[(pool[:2] / pool[2]).tolist() for pool in pools])
    return IsotonicCurve(knots, rates, fit_calibration(samples))
