"""Language identification by a sparse softmax regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.llm.text_arrays import character_ngrams

BITS = 15
SIZES = (1, 2, 3)
UNKNOWN = "und"


def _frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets that a whole text uses, and their dampened counts."""
    counts = np.zeros(1 << BITS, np.int64)
    for part in character_ngrams(text, SIZES, BITS):
        counts += np.bincount(part, minlength=1 << BITS)
    used = np.flatnonzero(counts)
    return used, np.log1p(counts[used])


def _weighted(used: np.ndarray, frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = frequencies * idf[used]
    return values / (np.linalg.norm(values) or 1.0)


class FtrlSoftmax:
    """Multinomial logistic regression trained row by row: follow the regularized leader, elastic net."""

    def __init__(self, classes: int, features: int, rate: float = 0.5, l1: float = 0.002, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums = np.zeros((classes, features))
        self.squares = np.zeros((classes, features))

    def weights(self, used: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[:, used]
        pulled = np.sign(sums) * self.l1 - sums
        return np.where(np.abs(sums) > self.l1, pulled / ((1 + np.sqrt(self.squares[:, used])) / self.rate + self.l2), 0.0)

    def learn(self, used: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(used)
        error = softmax(weights @ values)
        error[label] -= 1
        gradient = error[:, None] * values
        before = self.squares[:, used]
        after = before + gradient ** 2
        self.sums[:, used] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[:, used] = after


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages:
            return UNKNOWN, 0.0
        used, frequencies = _frequencies(text)
        chances = softmax(self.weights[:, used] @ _weighted(used, frequencies, self.idf) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many use each bucket; each task sends at most one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found[_frequencies(value.as_py() or "")[0]] += 1
                found[-1] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros((1 << BITS) + 1, np.int64)
    found[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return int(found[-1]), found[:-1]


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", max_train_docs: int = 4000,
                       epochs: int = 3, seed: int = 7) -> LanguageModel:
    """Learn from texts and their non-null languages.

    Document frequencies cover every row. The regression is fitted on a random
    sample of at most ``max_train_docs`` labelled rows, as many of each language
    as there are; every fifth of them only sets the temperature that calibrates
    the scores. Without any labelled text the model knows no language.
    """
    n, found = _document_frequencies(docs, text)
    idf = np.log((1 + n) / (1 + found)) + 1
    labelled = docs.select(text, F.col(lang).alias("_lang")).where(F.col("_lang").isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {row["_lang"]: row["count"] for row in labelled.groupBy("_lang").count().orderBy(F.desc("count"), "_lang").limit(max_train_docs // 4).collect()}
    if not counts:
        return LanguageModel([], idf, np.zeros((0, 1 << BITS)))
    share = 0.9 * max_train_docs / len(counts)
    rates = F.create_map(*[F.lit(x) for k, v in counts.items() for x in (k, max(share, 4.0) / v)])

    def features(texts: pa.Array) -> pa.Array:
        rows = [_frequencies(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays([pa.array([used.astype(np.int32).tobytes() for used, _ in rows], pa.binary()),
                                           pa.array([f.astype(np.float32).tobytes() for _, f in rows], pa.binary())], ["used", "frequencies"])

    chosen = labelled.where(F.rand(seed) < rates[F.col("_lang")]).limit(max_train_docs)
    rows = chosen.select("_lang", F.arrow_udf(features, "used binary, frequencies binary")(F.col(text)).alias("f")) \
        .select("_lang", "f.used", "f.frequencies").toPandas().sample(frac=1, random_state=seed)
    languages = sorted(rows["_lang"].unique())
    examples = []
    for label, used, frequencies in rows.itertuples(index=False):
        used = np.frombuffer(used, np.int32)
        examples.append((used, _weighted(used, np.frombuffer(frequencies, np.float32), idf), languages.index(label)))
    held, train = examples[::5], [x for i, x in enumerate(examples) if i % 5] or examples
    learner = FtrlSoftmax(len(languages), 1 << BITS)
    for _ in range(epochs):
        for example in train:
            learner.learn(*example)
    model = LanguageModel(languages, idf, learner.weights())
    logits = np.array([model.weights[:, used] @ values for used, values, _ in held])
    labels = np.array([label for _, _, label in held])

    def loss(temperature: float) -> float:
        return -float(np.log(softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12).mean())

    model.temperature = min(np.logspace(-1.5, 1.5, 61), key=loss)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct: ``lang_pred`` and its calibrated probability ``score``.

    The whole text counts. A text that is null or has no letter gets ``und`` and
    score 0. Only the text is looked at, so repeated texts get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        found = [known.predict(value.as_py()) if value.is_valid else (UNKNOWN, 0.0) for value in texts]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                          ["lang_pred", "score"])

    letters = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return docs.withColumn(into, F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(letters))
