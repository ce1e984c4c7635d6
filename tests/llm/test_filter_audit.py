"""The audit of filter orders against applying the filters one after the other."""

import random
from collections import defaultdict
from itertools import permutations

from cadenza.llm import filter_audit

NAMES = ["short", "repetitive", "capitals", "marks", "copied"]


def by_hand(rows):
    """Apply every order to every part, one filter at a time."""
    parts = defaultdict(list)
    for part, fails, good, toxic in rows:
        parts[part or ""].append((fails, good, toxic))
    report, value = {}, defaultdict(int)
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = [d for d in docs if f in d[0]]
                value[part, f] += len(gone)
                report[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(d[0] == {f} for d in docs),
                    sum(d[1] is True for d in gone), sum(d[2] is True for d in gone)]
    return {k: (*v, value[k[0], k[1][k[2] - 1]]) for k, v in report.items()}


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["en", "de", "", None]), {f for f in "ABCDE" if rng.random() < 0.3}, rng.choice([True, False, None]),
             rng.choice([True, False, None])) for _ in range(400)] + [("fr", set(), True, False)]
    table = spark.createDataFrame([(p, *[f in fails for f in "ABCDE"], g, t) for p, fails, g, t in rows],
                                  "part string, " + ", ".join(f"{n} boolean" for n in NAMES) + ", good boolean, toxic boolean")
    got = filter_audit.audit_filters(table.repartition(5), NAMES).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == by_hand(rows)
    assert len(got) == 4 * 600
    assert filter_audit.audit_filters(table.limit(0), NAMES).collect() == []


def test_counts_beyond_32_bits_do_not_run_over():
    total = filter_audit.counters(0b0100001, 5) * 10 ** 12
    table = filter_audit._report("x", total, 5).to_pylist()
    first = next(r for r in table if r["filter_order"] == "BCDEA" and r["step"] == 5)
    assert first == {"part": "x", "filter_order": "BCDEA", "step": 5, "kept": 0, "removed": 10 ** 12, "redundant": 0,
                     "unique_fails": 10 ** 12, "good_lost": 10 ** 12, "toxic_lost": 0, "shapley": 120 * 10 ** 12}


def test_failures_of_texts(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(1, "en", None), (2, "en", ""), (3, "en", long), (4, "de", long), (5, "en", " a  a\ta b "), (6, "en", "ABC " + "x" * 96),
            (7, "en", "ABCD " + "x" * 95), (8, "en", "100%"), (9, None, "A é"), (None, "en", long), (0, "en", "x " * 50_000)]
    found = filter_audit.mark_copies(filter_audit.text_failures(spark.createDataFrame(rows, "doc_id int, lang string, text string")))
    letters = {r.doc_id: "".join(c for c, n in zip("ABCDE", NAMES) if r[n]) for r in found.collect()}
    assert letters == {1: "A", 2: "AE", 3: "", 4: "E", 5: "A", 6: "A", 7: "AC", 8: "AD", 9: "AC", None: "", 0: "B"}
