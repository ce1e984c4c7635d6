"""The main text of web pages, from a recurrent network that labels every text block.

Each block is a vector: the tags and names above it, the words in it, its length
and its share of links.  A long short-term memory reads the blocks of a page
from the first to the last, another one backwards, and both together decide for
every block whether it is part of the article.  So the whole page counts.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.layouts import TELLING, USUAL_WORDS, made_up_page
from cadenza.llm.markup import Block, blocks
from cadenza.llm.rows import schema_with, small_batches
from cadenza.llm.tokens import texts_of

PATH_SLOTS, WORD_SLOTS, NUMBERS = 288, 64, 5
WIDTH = PATH_SLOTS + WORD_SLOTS + NUMBERS
HIDDEN = 24
TRAINING_PAGES, ROUNDS, TOGETHER = 3000, 12, 32

_slots: dict[tuple[str, int], int] = {}


def _slot(name: str, slots: int) -> int:
    key = (name, slots)
    if key not in _slots:
        if len(_slots) > 200_000:
            _slots.clear()
        _slots[key] = zlib.crc32(name.encode()) % slots
    return _slots[key]


def _vectors(page: list[Block]) -> np.ndarray:
    out = np.zeros((len(page), WIDTH), np.float32)
    for row, block in zip(out, page):
        for depth, entry in enumerate(reversed(block.path)):
            for name in re.split(r"[\s_-]+", entry):
                row[_slot(name if name in TELLING else "", PATH_SLOTS)] += 1 / (1 + 0.3 * depth)
        words = block.text.lower().split()
        for word in words:
            word = word.strip(".,;:!?")
            row[PATH_SLOTS + _slot(word if word in USUAL_WORDS else "", WORD_SLOTS)] += 1
        row[PATH_SLOTS:-NUMBERS] /= max(1, np.linalg.norm(row[PATH_SLOTS:-NUMBERS]))
        size = len(block.text)
        row[-NUMBERS:] = (np.log1p(size) / 5, min(1, block.linked / size), block.text[-1] in ".!?", len(words) < 4, 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Memory:
    """A long short-term memory over padded sequences (steps, pages, width)."""

    def __init__(self, rng: np.random.Generator):
        self.weights = [rng.normal(0, 0.1, (WIDTH + HIDDEN, 4 * HIDDEN)), np.zeros(4 * HIDDEN)]
        self.weights[1][:HIDDEN] = 1

    def run(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        steps, pages, _ = x.shape
        into = x @ self.weights[0][:WIDTH] + self.weights[1]
        state, cell = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
        out, self.kept = np.empty((steps, pages, HIDDEN)), []
        for t in range(steps):
            gates = into[t] + state @ self.weights[0][WIDTH:]
            forget, write, show = (_sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell = cell, forget * cell + write * new
            seen = np.tanh(cell)
            if keep:
                self.kept.append((state, before, forget, write, show, new, seen))
            state = show * seen
            out[t] = state
        return out

    def slopes(self, x: np.ndarray, back: np.ndarray) -> list[np.ndarray]:
        on_gates = np.empty((*x.shape[:2], 4 * HIDDEN))
        on_recurrent = np.zeros((HIDDEN, 4 * HIDDEN))
        on_state, on_cell = np.zeros(back.shape[1:]), np.zeros(back.shape[1:])
        for t in range(len(x) - 1, -1, -1):
            state, before, forget, write, show, new, seen = self.kept[t]
            on_state = on_state + back[t]
            on_cell = on_cell + on_state * show * (1 - seen ** 2)
            on_gates[t] = np.concatenate([on_cell * before * forget * (1 - forget), on_cell * new * write * (1 - write),
                                          on_state * seen * show * (1 - show), on_cell * write * (1 - new ** 2)], axis=1)
            on_recurrent += state.T @ on_gates[t]
            on_state, on_cell = on_gates[t] @ self.weights[0][WIDTH:].T, on_cell * forget
        flat = on_gates.reshape(-1, 4 * HIDDEN)
        return [np.concatenate([x.reshape(-1, WIDTH).T @ flat, on_recurrent]), flat.sum(axis=0)]


class BlockLabeller:
    """Scores the blocks of pages; above 0 means article."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.ahead, self.behind = _Memory(rng), _Memory(rng)
        self.last = [rng.normal(0, 0.1, 2 * HIDDEN), np.zeros(1)]

    def _padded(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The pages as one array, and for each page the order that reverses its blocks only."""
        steps = max(map(len, pages))
        x, turned = np.zeros((steps, len(pages), WIDTH), np.float32), np.tile(np.arange(steps)[:, None], (1, len(pages)))
        for i, page in enumerate(pages):
            x[:len(page), i] = page
            turned[:len(page), i] = np.arange(len(page) - 1, -1, -1)
        return x, turned

    def score(self, pages: list[np.ndarray], keep: bool = False) -> np.ndarray:
        self.x, self.turned = self._padded(pages)
        column = np.arange(len(pages))
        self.both = np.concatenate([self.ahead.run(self.x, keep),
                                    self.behind.run(self.x[self.turned, column], keep)[self.turned, column]], axis=2)
        return self.both @ self.last[0] + self.last[1]

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = ROUNDS, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        weights = [*self.ahead.weights, *self.behind.weights, *self.last]
        first, second, sums = ([np.zeros_like(w) for w in weights] for _ in range(3))
        step, total = 0, rounds * -(-len(pages) // TOGETHER)
        for turn in range(rounds):
            by_length = sorted(rng.permutation(len(pages)), key=lambda i: len(pages[i]) // 8)
            groups = [by_length[i:i + TOGETHER] for i in range(0, len(pages), TOGETHER)]
            for g in rng.permutation(len(groups)):
                group = groups[g]
                scores, column = self.score([pages[i] for i in group], keep=True), np.arange(len(group))
                slope = np.zeros(scores.shape)
                for j, i in enumerate(group):
                    n = len(labels[i])
                    slope[:n, j] = (_sigmoid(scores[:n, j]) - labels[i]) / n / len(group)
                back = slope[:, :, None] * self.last[0]
                slopes = [*self.ahead.slopes(self.x, back[:, :, :HIDDEN]),
                          *self.behind.slopes(self.x[self.turned, column], back[:, :, HIDDEN:][self.turned, column]),
                          np.einsum("tp,tph->h", slope, self.both), slope.sum(keepdims=True)[0]]
                step += 1
                for w, s, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (s - m)
                    v += 0.01 * (s * s - v)
                    w -= 0.01 * (1 - step / (total + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
                if turn >= rounds // 2:  # the mean of the later steps depends less on single pages
                    for w, s in zip(weights, sums):
                        s += w / len(groups) / (rounds - rounds // 2)
        for w, s in zip(weights, sums):
            w[:] = s


@cache
def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 1) -> BlockLabeller:
    """A labeller that has learnt from invented pages; the same one each time."""
    rng, vectors, labels = random.Random(seed), [], []
    while len(vectors) < pages:
        page, known = made_up_page(rng)
        found = blocks(page)
        if len(found) == len(known):
            vectors.append(_vectors(found))
            labels.append(np.array(known, float))
    labeller = BlockLabeller()
    labeller.learn(vectors, labels)
    labeller.x = labeller.both = labeller.turned = None
    labeller.ahead.kept = labeller.behind.kept = []
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """The article of every page, its blocks joined by single spaces."""
    found = [blocks(x) for x in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if found[i]), key=lambda i: len(found[i]))
    while order:
        size = max(1, min(256, 20_000 // len(found[order[-1]])))  # few long pages or many short ones
        group, order = order[-size:], order[:-size]
        scores = labeller.score([_vectors(found[i]) for i in group])
        for j, i in enumerate(group):
            out[i] = " ".join(b.text for b, s in zip(found[i], scores[:, j]) if s > 0)
    return out


def extract(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """The pages with text, the main text of ``html``, in place of a column of this name.

    A null or empty page, and one without an article, gives an empty text.
    All other columns stay.
    """
    labeller = labeller or trained_labeller()
    kept = pages.drop("text").withColumn("html", F.col("html").cast("string"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = main_texts(texts_of(part.column("html")), labeller)
                columns = dict(zip(part.schema.names, part.columns)) | {"text": pa.array(texts, pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    return kept.transform(small_batches).mapInArrow(scan, schema_with(kept, "text string"))
