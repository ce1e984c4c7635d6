"""Mixes of sources: targets, copies and shards."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cadenza.llm import mixing


def test_targets_share_what_is_above_the_limit():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    # 1,010 x 5/8 is more than 3 x 10, so the rest is shared 2 to 1; then 3 x 200 is the limit of the second.
    assert mixing.target_sizes([10, 200, 800], [5, 2, 1]) == pytest.approx([30, 600, 380])
    assert mixing.target_sizes([0, 0], [5, 2]) == [0, 0]
    assert mixing.target_sizes([], []) == []


def test_tree_hands_out_every_block_once():
    quotas = np.array([1000, 0, 37, 5])
    split = mixing.split_quotas(quotas, 13, np.random.default_rng(1))
    assert split.shape == (13, 4) and split.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(split.sum(axis=1)) <= 1


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choices(["a", "b", "é", None], [6, 1, 2, 1])[0], int(rng.lognormvariate(4, 1)), "mine") for i in range(4000)]
    rows += [(5000, "b", None, "mine"), (5001, "b", 0, "mine"), (7, "a", 10, "again")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    mixed = mixing.mix(documents, shards=7)
    got = mixed.collect()
    assert len(got) == len(rows) and mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    taken, sizes, targets = Counter(), Counter(), {}
    for r in got:
        assert len(r.copies) <= 3 and len({c.turn for c in r.copies}) == len(r.copies)
        taken[r.source] += len(r.copies) * (r["size"] or 0)
        sizes[r.source] += r["size"] or 0
        targets[r.source] = r.target
    order = ["a", "b", "é", None]
    assert [targets[s] for s in order] == pytest.approx(mixing.target_sizes([sizes[s] for s in order], [5, 2, 1, 5]))
    assert all(abs(taken[s] - targets[s]) <= 0.001 * sizes[s] + 2 for s in order)
    again = mixing.mix(documents.repartition(5), shards=7).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))

    parts = mixing.shuffled(mixed, shards=7).rdd.glom().collect()
    shares = defaultdict(Counter)
    for part in parts:
        assert len({r.shard for r in part}) <= 1
        for r in part:
            shares[r.shard][r.source] += 1
    assert sum(sum(c.values()) for c in shares.values()) == sum(len(r.copies) for r in got)
    assert len(shares) == 7 and all(c["a"] > c["b"] for c in shares.values())


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, size long")).collect() == []


def test_words_are_separated_by_ascii_white_space(spark):
    rows = [(None,), ("",), (" a\tb\x0bc d \n",), ("x" * 100_000,)]
    assert [r[0] for r in spark.createDataFrame(rows, "text string").select(mixing.word_count("text")).collect()] == [0, 0, 3, 1]
