"""Text quality from positive and unlabelled examples.

A small neural network scores how a text is written: its mix of characters,
word lengths and repetition.  It learns from trusted good texts and unlabelled
ones.  The unlabelled texts hold good ones too, in a share that is estimated
beforehand, so the risk on bad texts is the risk of calling unlabelled texts
good, less what the good ones among them add.  That difference can't be
negative.  When it is, the network has begun to learn its examples by heart,
and the step goes the other way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.rows import schema_with, small_batches
from cadenza.llm.tokens import texts_of

SAMPLE_TEXTS = 20_000  # unlabelled texts to learn from, about, and at most as many good ones
HIDDEN = 32
STEPS = 3000

_KINDS = [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]  # ASCII marks, each on its own


def describe(text: str) -> np.ndarray:
    """Numbers about a whole text, most of them shares."""
    data = text.encode()
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n, total = max(1, len(words)), max(1, len(data))
    kinds = Counter(words)
    top = kinds.most_common(1)[0][1] if words else 0
    shares = [*count[_KINDS], count[0x61:0x7B].sum(), count[0x41:0x5B].sum(), count[0x30:0x3A].sum(), count[0x80:].sum(),
              count[0x0A]]
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lines = re.split(r"\n+", text)
    return np.array([*np.sqrt(np.array(shares) / total), len(data) / n / 10, np.log1p(len(words)) / 5, len(kinds) / n, top / n,
                     repeats / n, len(set(lines)) / len(lines), not words], np.float32)


class QualityModel:
    """One hidden layer over standardised text numbers; its output is the log odds of a good text."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
        width = good.shape[1]
        self.weights = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        good, unlabelled = self._scaled(good), self._scaled(unlabelled)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            a, b = (x[rng.integers(0, len(x), 256)] for x in (good, unlabelled))
            x = np.concatenate([a, b])
            hidden, odds = self._forward(x)
            chance = 1 / (1 + np.exp(-odds))
            as_bad = np.logaddexp(0, odds)  # the loss of calling each text bad
            on_good = np.concatenate([prior * (chance[:256] - 1), np.zeros(256)]) / 256
            on_bad = np.concatenate([-prior * chance[:256], chance[256:]]) / 256
            slope = on_good + on_bad if as_bad[256:].mean() >= prior * as_bad[:256].mean() else -on_bad
            back = np.outer(slope, self.weights[2]) * (1 - hidden ** 2)
            slopes = [x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
            rate = 0.01 * (1 - step / (STEPS + 1))
            for w, g, m, v in zip(self.weights, slopes, first, second):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden, np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward(self._scaled(x))[1]))


def sampling(documents: DataFrame, sample: int) -> Column:
    """A condition that about ``sample`` of the documents meet, the same ones in every run, by a hash of doc_id."""
    share = min(1.0, sample / max(1, documents.count()))
    return F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 30)) <= int(share * (1 << 30))


def _described(texts: DataFrame, sample: int) -> np.ndarray:
    """The numbers of about ``sample`` of the texts."""
    chance = sampling(texts, sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([describe(x) for x in texts_of(batch.column(0))], pa.list_(pa.float32()))], ["x"])

    rows = texts.filter(chance).select("text").transform(small_batches).mapInArrow(scan, "x array<float>").toArrow()
    width = len(describe(""))
    return np.array(rows.column("x").combine_chunks().flatten()).reshape(-1, width)


def learn(good: DataFrame, unlabelled: DataFrame, prior: float, sample: int = SAMPLE_TEXTS) -> QualityModel | None:
    """A model from good texts, unlabelled texts and the share of good ones among the latter.

    Both tables need doc_id and text; ``sample`` bounds what is used of each.
    None if either is empty.
    """
    a, b = _described(good, sample), _described(unlabelled, sample)
    return QualityModel(a, b, prior) if len(a) and len(b) else None


def rate(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents with score, the probability that the text is good, in place of a column of this name.

    Null text counts as empty.  Without a model, every score is 0.5.
    """
    kept = documents.drop("score").withColumn("text", F.col("text").cast("string"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            scores = model.score(np.array([describe(x) for x in texts])) if model and texts else np.full(len(texts), 0.5)
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return kept.transform(small_batches).mapInArrow(scan, schema_with(kept, "score double"))
