"""Toxicity classifier: a convolutional network over hashed words, trained in numpy.

Words and their beginnings are hashed to embeddings, which are added up; filters of several widths
slide over them, and the largest response of each filter feeds a logistic output. The decision threshold is calibrated for each
language, which is told from a text's function words; scores are shifted so that it lies at 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import held_out, labelled_sample
from quarry.llm.quality import sigmoid
from quarry.sources.tables import read_table

#: At most so many labelled documents of each class are fitted.
SAMPLE = 1500
BUCKETS = 1 << 20
SIZE = 4
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 2
RATE = 0.02
#: Standard errors by which chance alone may make a word look toxic.
NOISE = 4
THRESHOLD = 0.5

#: Frequent function words of each language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for was with",
    "de": "der die und den das ist von mit ein zu",
    "fr": "le la les et des est du une pour dans",
    "es": "el los que las una por del con para se",
}
#: Longer words also count by their first so many bytes, so that inflected and joined forms of a
#: word are known too.
BEGINNINGS = (5, 6, 7)
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def word_buckets(text: str) -> np.ndarray:
    """Embedding rows of each word, in lower case and without symbols; the first is the word's own.

    Row 0 stands for nothing and pads the end.
    """
    words = text.encode("utf-8", "surrogatepass").lower().translate(LETTERS_ONLY).split()
    rows = np.zeros((len(words) + max(WIDTHS), 1 + len(BEGINNINGS)), np.int32)
    rows[:len(words), 0] = np.fromiter(map(crc32, words), np.uint32, len(words)) % (BUCKETS - 1) + 1
    for n, size in enumerate(BEGINNINGS, 1):
        hashes = np.fromiter([crc32(w[:size], size) if len(w) > size else 0 for w in words], np.uint32, len(words))
        rows[:len(words), n] = np.where(hashes > 0, hashes % (BUCKETS - 1) + 1, 0)
    return rows


LANGUAGE = np.zeros((BUCKETS, len(FUNCTION_WORDS)), np.float32)
for _n, _words in enumerate(FUNCTION_WORDS.values()):
    for _word in _words.split():
        LANGUAGE[word_buckets(_word)[0, 0], _n] = 1


def language(rows: np.ndarray) -> int:
    """Index of the language whose function words are most frequent; 0 without any."""
    return int(LANGUAGE[rows[:, 0]].sum(0).argmax())


class TextFilter:
    """Embeddings, filters and output weights."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 0):
        """The first embedding value starts as how far the word's documents are more often toxic
        than chance explains, and every filter starts by looking at it in one place."""
        rng = np.random.default_rng(seed)
        held, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for rows, label in zip(texts, labels):
            seen = np.unique(rows)
            held[seen] += 1
            toxic[seen] += label
        share = labels.mean()
        uneven = (toxic - held * share) / np.sqrt(held * share * (1 - share) + 1)
        self.embeddings = rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
        self.embeddings[:, 0] = np.clip(uneven - NOISE, 0, 8) / 4
        self.embeddings[0] = 0
        self.filters = [rng.normal(0, 0.05, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        for kernel in self.filters:
            for n in range(FILTERS):
                kernel[n % len(kernel), 0, n] += 1
        self.output = np.full(FILTERS * len(WIDTHS), 1 / FILTERS)
        self.bias = -1.0
        self.shifts = np.zeros(len(FUNCTION_WORDS))

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter over the whole text, and where it was."""
        values, places = [], []
        embedded = self.embeddings[rows].sum(1)
        n = max(1, len(rows) - max(WIDTHS))
        for kernel in self.filters:
            response = sum(embedded[k:n + k] @ part for k, part in enumerate(kernel))
            places.append(response.argmax(0))
            values.append(response.max(0))
        return np.concatenate(values), places

    def log_odds(self, rows: np.ndarray) -> float:
        return float(self.pooled(rows)[0] @ self.output + self.bias)

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> None:
        """Gradient steps on one text at a time; only the places of the maxima carry gradient."""
        rng = np.random.default_rng(seed)
        for epoch in range(EPOCHS):
            self.fit_output(np.array([self.pooled(rows)[0] for rows in texts]), labels)
            for i in rng.permutation(len(texts)):
                rows = texts[i]
                values, places = self.pooled(rows)
                error = sigmoid(values @ self.output + self.bias) - labels[i]
                back = np.clip(error * self.output, -1, 1).reshape(len(WIDTHS), FILTERS)
                for kernel, at, slope in zip(self.filters, places, back):
                    for k in range(len(kernel)):
                        words = rows[at + k]
                        change = slope[:, None] * kernel[k].T
                        kernel[k] -= RATE * (self.embeddings[words].sum(1) * slope[:, None]).T
                        np.subtract.at(self.embeddings, words, RATE * change[:, None, :])
                self.embeddings[0] = 0
        self.fit_output(np.array([self.pooled(rows)[0] for rows in texts]), labels)

    def fit_output(self, values: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression on the pooled responses, by Newton steps with a ridge."""
        x = np.column_stack([values, np.ones(len(values))])
        ridge = np.append(np.full(values.shape[1], 1.0), 1e-3)
        w = np.zeros(x.shape[1])
        for _ in range(15):
            p = sigmoid(x @ w)
            slope = x.T @ (p - labels) + ridge * w
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
            w -= step / max(1.0, np.abs(x @ step).max() / 4)
        self.output, self.bias = w[:-1], w[-1]

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Per language, the log-odds threshold with the fewest errors on both classes alike.

        Languages with fewer than 20 texts of either class use the threshold of all.
        """
        odds = np.array([self.log_odds(rows) for rows in texts])
        spoken = np.array([language(rows) for rows in texts])

        def threshold(mine: np.ndarray) -> float:
            cuts = np.sort(odds[mine])
            cuts = np.concatenate([[cuts[0] - 1], (cuts[1:] + cuts[:-1]) / 2, [cuts[-1] + 1]])
            toxic, clean = np.sort(odds[mine & (labels == 1)]), np.sort(odds[mine & (labels == 0)])
            errors = (np.searchsorted(toxic, cuts) / max(1, len(toxic))
                      + 1 - np.searchsorted(clean, cuts) / max(1, len(clean)))
            best = cuts[errors <= errors.min() + 1e-12]
            return float((best[0] + best[-1]) / 2)

        self.shifts[:] = threshold(np.ones(len(texts), bool))
        for n in range(len(self.shifts)):
            mine = spoken == n
            if min(labels[mine].sum(), (1 - labels[mine]).sum()) >= 20:
                self.shifts[n] = threshold(mine)

    def score(self, text: str) -> float:
        rows = word_buckets(text)
        return float(sigmoid(self.log_odds(rows) - self.shifts[language(rows)]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> TextFilter | None:
    """Fits on a bounded sample, a quarter of it kept for the thresholds; None without both
    classes."""
    rows = labelled_sample(docs, labels, "toxic", sample).toPandas()
    if rows["label"].nunique() < 2:
        return None
    rows = rows.sort_values(["label", "text"], ignore_index=True)
    texts, known = [word_buckets(t) for t in rows["text"]], rows["label"].to_numpy(float)
    kept = np.arange(len(texts)) % 4 == 0
    part = lambda mask: [t for t, m in zip(texts, mask) if m]
    net = TextFilter(part(~kept), known[~kept])
    net.fit(part(~kept), known[~kept])
    net.calibrate(part(kept), known[kept])
    return net


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    The score grows with the probability that the whole text is toxic; a null text is scored as
    empty. Without labels of both classes every score is 0. Only ``doc_id`` and ``text`` are
    read; rows that repeat an id are scored one by one.
    """
    net = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.array([net.value.score(t) if net.value else 0.0 for t in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": out,
                                "predicted": (out >= threshold).astype("int32")})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out().alias("held_out"))
    return texts.mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
