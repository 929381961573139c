"""Toxicity scores learned from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.llm.text_arrays import character_ngrams

BITS = 20
SIZES = (5,)
SHORT = 1000  # distinct n-grams up to which a text's length doesn't matter


def held_ngrams(text: str | None) -> np.ndarray:
    """The distinct n-grams of a text, ascending; none for null."""
    held = np.zeros(0, np.int64)
    for part in character_ngrams(text or "", SIZES, BITS):
        held = np.union1d(held, part)
    return held


def length_scale(n_ngrams: int) -> float:
    """What each n-gram counts in a text with so many: chance ones add up with length, and their spread by its root."""
    return max(1.0, n_ngrams / SHORT) ** -0.5


@dataclass
class ToxicityModel:
    """A logistic model of which character n-grams a text holds; most have no weight."""
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        held = held_ngrams(text)
        return float(1 / (1 + np.exp(-np.clip(self.weights[held].sum() * length_scale(len(held)) + self.bias, -50, 50))))


def fit_non_negative_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05,
                        l2: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk of positive and unlabelled rows.

    The risk of negatives is that of the unlabelled rows less ``prior`` times
    that of the positives taken as negatives. Where this difference is negative,
    which no true risk can be, the step goes up it instead of down.
    """
    theta = np.zeros(positive.shape[1] + 1, np.float32)
    theta[-1] = -1
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def risk(rows: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        """Mean logistic loss if all rows had this sign, and its gradient."""
        margin = np.clip(sign * (rows @ theta[:-1] + theta[-1]), -50, 50)
        slope = -sign / (1 + np.exp(margin))
        return float(np.logaddexp(0, -margin).mean()), np.append(slope @ rows, slope.sum()) / len(rows)

    for step in range(1, steps + 1):
        _, as_positive = risk(positive, 1)
        p_loss, p_slope = risk(positive, -1)
        u_loss, u_slope = risk(unlabelled, -1)
        negatives = u_slope - prior * p_slope
        gradient = prior * as_positive + negatives if u_loss >= prior * p_loss else -negatives
        gradient[:-1] += l2 * theta[:-1]
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient ** 2 - second)
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                       max_positive: int = 2000, max_unlabelled: int = 4000, max_features: int = 2048,
                       min_contrast: float = 6.0, seed: int = 7) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks as toxic (1) and from any texts without a look at their labels.

    The model is fitted on at most ``max_positive`` toxic and ``max_unlabelled``
    random texts; these may be toxic, as the correction of the risk expects them
    to hold the usual share, which comes from all labels. Features
    are the n-grams that toxic texts hold more often by ``min_contrast`` standard
    errors. A text with several labels is toxic if one of them says so. Without
    toxic texts every score is about 0.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull()).groupBy(key).agg(F.max(toxic).alias("_toxic"))
    n, n_toxic = marks.agg(F.count("*"), F.coalesce(F.sum(F.col("_toxic").cast("long")), F.lit(0))).first()
    empty = ToxicityModel(np.zeros(1 << BITS, np.float32), -50.0)
    if not n_toxic:
        return empty
    chosen = marks.where((F.col("_toxic") == 1) & (F.rand(seed) < 0.9 * max_positive / n_toxic)).limit(max_positive).select(key, F.lit(True).alias("_positive"))
    rate = 0.9 * max_unlabelled / max(docs.select(key).count(), 1)

    def features(texts: pa.Array) -> pa.Array:
        return pa.array([held_ngrams(value.as_py()).astype(np.int32).tobytes() for value in texts], pa.binary())

    rows = docs.select(key, text).join(F.broadcast(chosen), key, "left") \
        .select(text, F.coalesce("_positive", F.lit(False)).alias("positive"), (F.rand(seed + 1) < rate).alias("unlabelled")) \
        .where("positive OR unlabelled").limit(max_positive + max_unlabelled) \
        .select("positive", "unlabelled", F.arrow_udf(features, "binary").asNondeterministic()(F.col(text)).alias("used")).toPandas()
    sets = {flag: [np.frombuffer(x, np.int32) for x in rows["used"][rows[kind]]] for flag, kind in ((True, "positive"), (False, "unlabelled"))}
    if not all(sets.values()):
        return empty
    n_rows = {flag: len(own) for flag, own in sets.items()}
    n_held = {flag: np.bincount(np.concatenate(own), minlength=1 << BITS) for flag, own in sets.items()}
    pooled = (n_held[True] + n_held[False] + 1) / (sum(n_rows.values()) + 2)
    contrast = (n_held[True] / n_rows[True] - n_held[False] / n_rows[False]) / np.sqrt(pooled * (1 - pooled) * (1 / n_rows[True] + 1 / n_rows[False]))
    features_used = np.argsort(-contrast)[:max_features]
    features_used = np.sort(features_used[contrast[features_used] > min_contrast])
    place = np.full(1 << BITS, -1, np.int32)
    place[features_used] = np.arange(len(features_used))

    def matrix(own: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(own), len(features_used)), np.float32)
        for row, used in zip(out, own):
            at = place[used]
            row[at[at >= 0]] = length_scale(len(used))
        return out

    found, bias = fit_non_negative_pu(matrix(sets[True]), matrix(sets[False]), min(max(n_toxic / n, 0.001), 0.9))
    empty.weights[features_used] = found
    return ToxicityModel(empty.weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that the whole text is toxic; null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(value.as_py()) for value in texts], pa.float64())

    return docs.withColumn(into, F.arrow_udf(score, "double").asNondeterministic()(F.col(text)))
