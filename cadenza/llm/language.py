"""Language of texts by prediction by partial matching.

Every language has a tree of byte contexts with the counts of the bytes that
followed them.  A byte costs -log2 of its share in the longest context of up to
ORDER bytes that has seen it.  Each longer context that hasn't costs its escape
probability first, which is the number of different bytes seen there against
all bytes seen (method C).  A text belongs to the language that codes it in the
fewest bits.

Contexts begin at the white space before a word at the earliest, so the cost of
a word doesn't depend on its neighbours.  The counts never change after
learning.  Each distinct word is therefore costed once in a process, and a
text's exact code length is the sum over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.rows import schema_with, small_batches
from cadenza.llm.tokens import texts_of
from cadenza.llm.words import ranges, text_slices

ORDER = 4
UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 500  # labelled texts that each language is learnt from, about
STRANGER = 1.5  # a text of another language takes this many times the bits a byte of the oddest text learnt from
MAX_WORDS = 300_000  # distinct words whose costs a process remembers at a time


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of the words, and the space after each: the last ORDER + 1 bytes as one
    number, how many bytes of context there are, and the word."""
    size = np.array([len(w) + 1 for w in words])
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    place = ranges(np.ones(len(words), np.int64), size)
    word = np.repeat(np.arange(len(words)), size)
    gram = np.zeros(len(place), np.uint64)
    for back in range(min(ORDER, len(data) - 1), -1, -1):
        at = np.maximum(np.arange(1, len(data)) - back, 0)
        gram = gram << np.uint64(8) | data[at]
    return gram, np.minimum(place, ORDER).astype(np.int8), word


def _cut(gram: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of context and the byte itself."""
    return gram & np.uint64((1 << 8 * (order + 1)) - 1)


def _find(sorted_: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_, keys), len(sorted_) - 1)
    return at, sorted_[at] == keys


class LanguageModel:
    """Context trees of several languages, kept as tables over the contexts of all of them."""

    def __init__(self, words: dict[str, Counter]):
        self.languages = sorted(words)
        self.limit = np.inf  # bits a byte that a text of one of the languages takes at most
        n = len(self.languages)
        seen = []
        for language in self.languages:
            gram, context, word = _grams(list(words[language]))
            seen.append((gram, context, np.array(list(words[language].values()))[word]))
        self.keys, self.costs, self.contexts, self.escapes = [], [], [], []
        for order in range(ORDER + 1):
            parts = []
            for gram, context, weight in seen:
                keys, at = np.unique(_cut(gram[context >= order], order), return_inverse=True)
                parts.append((keys, np.bincount(at, weight[context >= order], len(keys))))
            keys = np.unique(np.concatenate([x[0] for x in parts] + [np.arange(256, dtype=np.uint64)] * (order == 0)))
            contexts, inside = np.unique(keys >> np.uint64(8), return_inverse=True)
            costs, escapes = np.empty((len(keys), n)), np.zeros((len(contexts), n))
            for j, (own, count) in enumerate(parts):
                number = np.zeros(len(keys))
                number[np.searchsorted(keys, own)] = count
                total = np.bincount(inside, number, len(contexts))
                kinds = np.bincount(inside, number > 0, len(contexts))
                known = total > 0
                escapes[known, j] = np.log2((total + kinds)[known] / kinds[known])
                if order:
                    less = self.costs[-1][np.searchsorted(self.keys[-1], _cut(keys, order - 1)), j]
                else:
                    less = np.full(len(keys), 8.0)
                with np.errstate(divide="ignore", invalid="ignore"):
                    costs[:, j] = np.where(number > 0, np.log2((total + kinds)[inside]) - np.log2(number),
                                           escapes[inside, j] + less)
            self.keys.append(keys)
            self.costs.append(costs)
            self.contexts.append(contexts)
            self.escapes.append(escapes)

    def bits(self, words: list[bytes]) -> np.ndarray:
        """The code length of each word (and the space after it) in every language."""
        gram, context, word = _grams(words)
        out = np.zeros((len(gram), len(self.languages)))
        left = np.arange(len(gram))
        for order in range(ORDER, -1, -1):
            now = left[context[left] >= order]
            key = _cut(gram[now], order)
            at, found = _find(self.keys[order], key)
            out[now[found]] += self.costs[order][at[found]]
            missed = now[~found]
            at, known = _find(self.contexts[order], key[~found] >> np.uint64(8))
            out[missed[known]] += self.escapes[order][at[known]]
            left = np.concatenate([left[context[left] < order], missed])
        return np.add.reduceat(out, np.searchsorted(word, np.arange(len(words))))


class _Costs:
    """Code lengths of whole texts, with each distinct word costed once."""

    def __init__(self, model: LanguageModel):
        self.model, self.place, self.rows = model, {}, np.zeros((0, len(model.languages)), np.float32)

    def texts(self, texts: list[str]) -> np.ndarray:
        split = [x.encode().lower().split() for x in texts]
        new = list(set().union(*split) - self.place.keys())
        if len(self.place) + len(new) > MAX_WORDS:
            self.place, self.rows = {}, self.rows[:0]
            new = list(set().union(*split))
        if new:
            self.place |= zip(new, range(len(self.rows), len(self.rows) + len(new)))
            self.rows = np.concatenate([self.rows, self.model.bits(new).astype(np.float32)])
        size = np.array([len(x) for x in split])
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64, int(size.sum()))
        out = np.zeros((len(texts), self.rows.shape[1]))
        full = np.flatnonzero(size)
        if len(full):
            out[full] = np.add.reduceat(self.rows[at], (np.cumsum(size) - size)[full], dtype=np.float64)
        return out


def _sizes(texts: list[str]) -> np.ndarray:
    return np.array([len(x.encode()) + 1 for x in texts])


def learn(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """The context trees of every language in ``labelled`` (doc_id, text, lang), or None if it has no usable row.

    About ``texts_per_language`` texts of each language are used, picked by hash.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).dropna(subset=["text", "lang"])
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    if not counts:
        return None
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, texts_per_language / n))) for k, n in counts.items()))
    sample = labelled.filter(chance <= share[F.col("lang")]).select("text", "lang").toArrow().to_pydict()
    words: dict[str, Counter] = {}
    for text, language in zip(sample["text"], sample["lang"]):
        words.setdefault(language, Counter()).update(text.encode().lower().split())
    words = {k: v for k, v in words.items() if v}
    if not words:
        return None
    model = LanguageModel(words)
    rate = _Costs(model).texts(sample["text"]).min(axis=1) / _sizes(sample["text"])
    model.limit = STRANGER * max((x for x, text in zip(rate, sample["text"]) if len(text) >= 100), default=np.inf)
    return model


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents with lang_pred, score and familiar, in place of columns of these names.

    ``score`` is the probability of the language, if all are equally likely
    before the text is read.  It compares the known languages only, so
    ``familiar`` tells whether the text can be in one of them at all.  A text that is null or has no letter gets
    ``und``, 0 and false, as does every text without a model.  Ties go to the first
    language in order.
    """
    kept = documents.drop("lang_pred", "score", "familiar").withColumn("text", F.col("text").cast("string"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = _Costs(model) if model else None
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = texts_of(part.column("text"))
                found, scores, familiar = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
                if costs:
                    bits = costs.texts(texts)
                    best = bits.argmin(axis=1)
                    chance = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                    near = bits.min(axis=1) <= model.limit * _sizes(texts)
                    for i, text in enumerate(texts):
                        if any(map(str.isalpha, text)):
                            found[i], scores[i], familiar[i] = model.languages[best[i]], chance[i], near[i]
                yield pa.record_batch([*part.columns, pa.array(found, pa.string()), pa.array(scores), pa.array(familiar)],
                                      [*part.schema.names, "lang_pred", "score", "familiar"])

    return kept.transform(small_batches).mapInArrow(predict, schema_with(kept, "lang_pred string, score double, familiar boolean"))
