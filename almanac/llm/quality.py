"""A quality classifier learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.frames import documents, fold, labels, share
from almanac.llm.measures import counts

FEATURES = 8
# Documents of each kind that the classifier is fitted on, about.
SAMPLE = 8_000
THRESHOLD = 0.3


def features(text: str | None) -> list[float]:
    """Length, word length, and the shares of symbols, repeats, capitals, calls and digits."""
    words, chars, symbols, lines, repeats = counts(text)
    if not words:
        return [0.0] * FEATURES
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    capitals = np.count_nonzero(raw - np.uint8(65) < 26)
    digits = np.count_nonzero(raw - np.uint8(48) < 10)
    shares = [chars / words, symbols / words, repeats / words, lines / words, capitals / chars, text.count("!") / words, digits / chars]
    return [float(np.log1p(words)), *shares]


def _features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([features(text.as_py()) for text in texts], pa.list_(pa.float64()))


class Classifier:
    """An additive logistic model: each feature is coded by the knots that it exceeds."""

    def __init__(self, knots: np.ndarray, weights: np.ndarray):
        self.knots, self.weights = knots, weights

    @staticmethod
    def code(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
        steps = (x[:, :, None] > knots[None]).reshape(len(x), -1)
        return np.concatenate([steps, np.ones((len(x), 1))], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.code(x, self.knots) @ self.weights, -40, 40)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, decay: float = 1e-3) -> Classifier:
    """Minimises the non-negative unbiased risk of positive and unlabelled examples.

    With logistic loss l, the risk is ``prior * E_p[l(f)] + max(0, E_u[l(-f)] -
    prior * E_p[l(-f)])``. The second part estimates the loss on negatives;
    where a step makes it negative, which is overfitting, the step goes back.
    """
    levels = np.quantile(np.concatenate([positive, unlabelled]), np.linspace(0.02, 0.98, 17), axis=0).T
    p, u = Classifier.code(positive, levels), Classifier.code(unlabelled, levels)
    weights = np.zeros(p.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        fp, fu = np.clip(p @ weights, -40, 40), np.clip(u @ weights, -40, 40)
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        of_negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        slope = -of_negative if negative < 0 else of_negative - prior * (p.T @ (1 - sp)) / len(p)
        slope = slope + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Classifier(levels, weights)


def train(docs: DataFrame, marked: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """Learns from documents marked ``quality`` 1 in ``marked`` and from documents at large.

    The class prior is the share of 1 among all marks. Both samples are picked
    by hash and hold about ``sample`` documents. Without a good document there
    is no classifier.
    """
    marks = marked.where("quality is not null").agg(F.count(F.lit(1)).alias("n"), F.sum("quality").alias("good")).first()
    total = docs.count()
    if not marks["good"] or not total:
        return None
    good = marked.where("quality = 1").where(share("doc_id") < min(1.0, sample / marks["good"])).select("doc_id").distinct()
    picked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left_semi")
    at_large = docs.where(share("doc_id", F.lit("at large")) < min(1.0, sample / total))
    columns = [np.array([row[0] for row in part.select(F.arrow_udf(_features, "array<double>")(F.col("text").cast("string"))).collect()]) for part in (picked, at_large)]
    if not len(columns[0]) or not len(columns[1]):
        return None
    return fit(*columns, prior=min(marks["good"] / marks["n"], 0.99))


def score(text: Column, classifier: Classifier | None) -> Column:
    """How likely a whole ``text`` is of good quality, from 0 to 1; 0.5 without a classifier.

    Missing and empty texts are scored by the same model, as texts without words.
    """
    if classifier is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.array([features(text.as_py()) for text in texts]).reshape(-1, FEATURES)
            yield pa.array(classifier.scores(x))

    return scores(text)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; the labels of one fold in five are held out."""
    docs, marked = documents(spark, folder), labels(spark, folder)
    classifier = train(docs, marked.where(fold("doc_id", 5) != 0))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score(F.col("text").cast("string"), classifier).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
