"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from cadenza.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def by_hand(documents, items, k):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    full = [c for _, c in counts if c]
    number, length = len(full), sum(sum(c.values()) for c in full)
    df = Counter(t for c in full for t in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms_of(text))
    rows = []
    for item_id, terms in wanted.items():
        found = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if t in c)
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        rows += [(item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return rows


def test_search_equals_scoring_everything(spark):
    rng = random.Random(8)
    words = [[f"{a}{i}" for i in range(300)] for a in ("x", "É", "Qu")]
    draw = lambda lang, n: " ".join(rng.choices(words[lang], [1 / (i + 1) for i in range(300)], k=n))
    documents = [(i, draw(i % 3, int(rng.lognormvariate(3, 1)) + 1)) for i in range(1500)]
    documents += [(2000 + i, documents[5][1]) for i in range(120)]  # ties beyond the length of a ranking
    documents += [(3000, None), (3001, ""), (3002, " ?! "), (None, documents[5][1]), (7, documents[7][1]), (3003, draw(0, 50_000))]
    items = [(i, draw(i % 3, 30)) for i in range(40)] + [(50, documents[5][1]), (51, None), (52, "!"), (53, "unheardof"), (3, "x1 É2"), (3, "x1 É2")]
    table = spark.createDataFrame([(*d, "mine") for d in documents], "doc_id long, text string, score string").repartition(6)
    got = search(table, spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(documents, items, 20))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert search(none, items).collect() == []
    some = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert search(some, items.limit(0)).collect() == []
    assert [tuple(r) for r in search(some, items).collect()] == by_hand([(1, "some words")], [("a", "some words")], 50)
