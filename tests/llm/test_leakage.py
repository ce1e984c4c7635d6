"""Benchmark passages in documents against a plain search."""

import random
import re

from cadenza.llm.leakage import find_leaks, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(rows, items, span=10):
    out = []
    for doc, text in rows:
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            theirs = words(passage)
            width = min(span, len(theirs))
            known = {tuple(theirs[i:i + width]) for i in range(len(theirs) - width + 1)} if theirs else set()
            at = [i for i in range(len(own) - width + 1) if tuple(own[i:i + width]) in known]
            hit |= {j for i in at for j in range(i, i + width)}
            if at and item is not None:
                ids.add(str(item))
        out.append((doc, len(own), len(hit), sorted(ids), bool(hit)))
    return sorted(out, key=str)


def test_equals_plain_search(spark):
    rng = random.Random(5)  # invented words
    vocabulary = ["alpha", "Beta", "g4mma", "é", "DELTA", "x", "y", "zz"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([4, 9, 10, 14, 25]))) for i in range(12)]
    items += [(12, None), (13, "..."), (None, text(12)), (3, items[5][1]), (10, items[5][1])]
    rows = [(i, " ".join([text(rng.randint(0, 15)), rng.choice(items)[1] or "", text(rng.randint(0, 15))])) for i in range(50)]
    rows += [(60, None), (61, ""), (62, "?!"), (63, text(4000)), (64, rows[1][1]), (64, rows[1][1]), (None, rows[2][1])]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, width int").repartition(4)
    benchmark = spark.createDataFrame([(*r, "q") for r in items], "item_id long, text string, doc_id string")
    got = find_leaks(documents, benchmark)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()), key=str) == by_hand(rows, items)
    kept = remove_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted((str(r.doc_id) for r in kept.collect())) == sorted(str(r[0]) for r in by_hand(rows, items) if not r[4])


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_leaks(documents, benchmark).collect()] == [0]
    assert find_leaks(documents.limit(0), documents.toDF("item_id", "text")).collect() == []
