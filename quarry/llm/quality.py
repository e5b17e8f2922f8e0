"""Quality classifier learnt from trusted positives and unlabelled text.

Positive-unlabelled learning: a small network minimises the non-negative unbiased risk, in which
the loss on unlabelled text as negatives is corrected by the share of positives it must hold (the
class prior), and never falls below zero. Negative labels serve for the estimate of the prior
alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import held_out, labelled_sample, sized, written
from quarry.sources.tables import read_table

#: At most so many labelled documents of each class, and twice as many unlabelled ones, are fitted.
SAMPLE = 3000
THRESHOLD = 0.3
HIDDEN = 16
STEPS = 600

#: Bytes counted on their own; the others are counted by kind.
SYMBOLS = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n",
         bytes(range(128, 256)))


def features(text: str) -> np.ndarray:
    """Square roots of the shares of symbols and kinds of letters, word length and repetition."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [counts[s] for s in SYMBOLS] + [counts[list(kind)].sum() for kind in KINDS]
    words = data.split()
    n = max(1, len(words))
    repeated = sum(map(eq, words, words[1:])) / n
    variety = np.log1p(len(set(words))) / np.log1p(n)
    return np.array([*np.sqrt(np.array(shares) / max(1, len(data))), np.log1p(len(data) / n), repeated, variety,
                     np.log1p(n) / 10])


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"features": [features(t).tolist() for t in batch["text"]], "label": batch["label"]})


class Network:
    """One hidden layer; the output is a log-odds."""

    def __init__(self, inputs: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 0.02
        self.weights = [rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def log_odds(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3], hidden

    def gradient(self, x: np.ndarray, hidden: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        back = slope[:, None] * self.weights[2] * (1 - hidden ** 2)
        return [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Network:
    """Minimises prior * E_p[loss(+)] + max(0, E_u[loss(-)] - prior * E_p[loss(-)]).

    The loss is logistic. While the second term is negative, its gradient is reversed, so that
    the fit returns to where the estimate makes sense.
    """
    net = Network(np.vstack([positive, unlabelled]))
    p, u = net.scaled(positive), net.scaled(unlabelled)
    first = [np.zeros_like(w) for w in net.weights]
    second = [np.zeros_like(w) for w in net.weights]
    for step in range(1, STEPS + 1):
        (zp, hp), (zu, hu) = net.log_odds(p), net.log_odds(u)
        sp, su = sigmoid(zp), sigmoid(zu)
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        side = 1 if negative_risk >= 0 else -1
        on_p = (prior * (sp - 1) * (side > 0) - side * prior * sp) / len(p)
        grads = zip(net.gradient(p, hp, on_p), net.gradient(u, hu, side * su / len(u)))
        for w, m, v, (a, b) in zip(net.weights, first, second, grads):
            g = a + b + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Fits on a bounded sample; None if there is no positive label or no other text.

    The class prior is the share of positives among the labelled documents that may be learnt.
    """
    share = labels.where(~held_out()).agg(F.avg(F.col("quality").cast("double"))).first()[0]
    positives = labelled_sample(docs, labels, "quality", sample).where("label = 1")
    others = docs.where(F.col("text").isNotNull() & ~held_out()).select("doc_id") \
        .orderBy(F.xxhash64("doc_id", F.lit("unlabelled")), "doc_id").limit(2 * sample)
    unlabelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(others), "doc_id") \
        .select("text", F.lit(-1).alias("label"))
    rows = positives.unionByName(unlabelled).mapInPandas(_features, "features array<double>, label int").toPandas()
    known = rows["label"] == 1
    if not known.any() or known.all():
        return None
    x = np.array(rows["features"].tolist())
    return fit_positive_unlabelled(x[known], x[~known], min(0.98, max(0.02, share)))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    The score is the estimated probability of good quality from the whole text; a null text is
    scored as empty. Without any positive label every score is 0.5. Only ``doc_id`` and ``text``
    are read; rows that repeat an id are scored one by one.
    """
    net = train(docs, labels, sample)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.full(len(batch), 0.5)
            if net is not None and len(batch):
                out = sigmoid(net.log_odds(net.scaled(np.array([features(t) for t in batch["text"]])))[0])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": out,
                                "predicted": (out >= threshold).astype("int32")})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out().alias("held_out"))
    return texts.mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    rejected = written(quality_scores(docs, labels).where("predicted = 0").select("doc_id"), "rejected")
    return docs.join(sized(rejected), "doc_id", "left_anti")
