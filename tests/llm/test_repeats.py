"""Removal of repeated passages against a plain search over all windows."""

import random
from collections import Counter

import pytest

from cadenza.llm.repeats import remove_repeats


def by_hand(rows, window):
    split = [(x or "").encode().split() for _, x in rows]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for (doc, _), words in zip(rows, split):
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1
                for j in range(i, i + window)}
        out.append((doc, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return sorted(out, key=str)


def made_up_rows(seed, window):
    """Invented word salad with shared passages, copies and odd white space."""
    rng = random.Random(seed)
    words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(30)] + ["é", " ", " x", "ß"]
    text = lambda n: rng.choice([" ", "\n", " \t "]).join(rng.choice(words) for _ in range(n))
    shared = [text(window + rng.randint(-1, 9)) for _ in range(4)]
    rows = [(i, " ".join([text(rng.randint(0, 20)), *rng.sample(shared, rng.randint(0, 2)), text(rng.randint(0, 30))]))
            for i in range(60)]
    return rows + [(100, None), (101, ""), (102, " \n"), (103, text(window)), (104, rows[3][1]), (105, rows[3][1]),
                   (105, rows[3][1]), (106, "z " * 400), (107, text(3000)), (None, shared[0])]


@pytest.mark.parametrize("window", [8, 35])
def test_equals_plain_search(spark, window):
    rows = made_up_rows(window, window)
    documents = spark.createDataFrame([(a, b, 7, "x") for a, b in rows], "doc_id long, text string, n_words int, word string")
    got = remove_repeats(documents.repartition(5), window)
    found = sorted(((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").encode().decode("latin-1").split(None)).encode("latin-1").decode()
                     if (r.text or "").isascii() else b" ".join((r.text or "").encode().split()).decode()) for r in got.collect()), key=str)
    assert found == by_hand(rows, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
