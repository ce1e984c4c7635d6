"""Language, quality, page text and neighbour search: held-out accuracy, brute force and odd rows."""

import random
from collections import Counter

import numpy as np
import pytest

from cadenza.llm import extraction, language, neighbours, quality
from cadenza.llm.layouts import made_up_page
from cadenza.llm.markup import blocks


def plain_bits(word, counts):
    """Code length of a word and the space after it, straight from the definition."""
    from math import log2

    seen, stream, total = Counter(), b" " + word + b" ", 0.0
    for w, n in counts.items():
        s = b" " + w + b" "
        for i in range(1, len(s)):
            for k in range(min(i, language.ORDER) + 1):
                seen[s[i - k:i], s[i:i + 1]] += n
    for i in range(1, len(stream)):
        for k in range(min(i, language.ORDER), -1, -1):
            here = {b: n for (c, b), n in seen.items() if c == stream[i - k:i]}
            if stream[i:i + 1] in here:
                total -= log2(here[stream[i:i + 1]] / (sum(here.values()) + len(here)))
                break
            if here:
                total -= log2(len(here) / (sum(here.values()) + len(here)))
        else:
            total += 8
    return total


def test_code_lengths_follow_their_definition():
    counts = {"a": Counter({b"the": 5, b"then": 2, b"heath": 1}), "b": Counter({b"der": 4, "ünde".encode(): 1})}
    words = [b"the", b"th", b"zzz", b"dern", "ü".encode(), b"heatherthen", b"x"]
    found = language.LanguageModel(counts).bits(words)
    assert found == pytest.approx(np.array([[plain_bits(w, counts[x]) for x in "ab"] for w in words]))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)  # invented words
    sounds = {"xx": ["th", "er", "ou", "a"], "yy": ["sch", "ung", "ei", "a"]}
    text = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=4)) for _ in range(n))
    rows = [(i, text(x := rng.choice(["xx", "yy"]), 60), x) for i in range(200)]
    model = language.learn(spark.createDataFrame([*rows[:100], (1, None, "xx"), (2, "x", None)], "doc_id long, text string, lang string"))
    odd = [(300, None, "xx"), (301, "", "xx"), (302, "12 -", "xx"), (303, text("yy", 30_000), "yy")]
    documents = spark.createDataFrame([(*r, 9) for r in rows[100:] + odd], "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in language.identify(documents, model).collect()}
    assert all(got[i].lang_pred == x for i, _, x in [*rows[100:], odd[3]])
    assert [got[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify(documents, language.learn(documents.limit(0))).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)  # invented texts
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(80)).capitalize() + "."
    bad = lambda: " ".join(["BUY!!" if rng.random() < 0.5 else "NOW$$" for _ in range(60)])
    rows = [(i, good() if i % 4 else bad(), int(i % 4 > 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn(table.filter("doc_id < 400 and quality = 1"), table.filter("doc_id < 400"), 0.75)
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0)], "doc_id long, text string, quality int")
    got = quality.rate(table.filter("doc_id >= 400").unionByName(odd), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in got if r.doc_id < 900]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    assert quality.learn(table.limit(0), table, 0.5) is None


def test_blocks_of_broken_markup():
    page = ("<p>a &amp; b<b>c<br>d<p class='x y'>e <a href='>'>f</a><script>'</p>'</script> g<!-- <p> --><ul><li>h<li>i</ul>"
            "1 < 2 &am<div")
    assert [b.text for b in blocks(page)] == ["a & bc d", "e f g", "h", "i", "1 < 2 &am"]
    assert blocks("") == [] and [b.path for b in blocks("<p class='x y'>e")] == [("p x y",)]


def test_text_after_tags_that_only_look_hidden():
    for tag in ("<svg-icon name='x'></svg-icon>", "<title-bar></title-bar>", "<select-menu>", "<svg/>", "<svg class='x' />",
                "<svg\nviewBox='0 0 1 1'/>"):
        page = f"<header>{tag}</header><p>a</p><svg><path d='M0'/><text>no</text></svg><p>b</p>"
        assert [b.text for b in blocks(page)] == ["a", "b"], tag
    assert [b.text for b in blocks("<title>no</title><svg width='1'>no</svg><p>a</p>")] == ["a"]


def test_articles_of_unseen_layouts(spark):
    labeller, rng, right, total = extraction.trained_labeller(), random.Random(77), 0, 0
    pages = [made_up_page(rng) for _ in range(200)]
    want = [" ".join(b.text for b, x in zip(blocks(page), known) if x) for page, known in pages]
    table = spark.createDataFrame([(i, p[0], "t") for i, p in enumerate(pages)] + [(300, None, "t"), (301, "", "t"), (302, "<p>", "t")],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extraction.extract(table, labeller).collect()}
    assert [got[i] for i in (300, 301, 302)] == [""] * 3
    assert np.mean([got[i] == x for i, x in enumerate(want)]) > 0.9


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(6000, 16)) * rng.uniform(0.5, 2, (6000, 1))
    data[100:140] = data[7]
    rows = [(i, x.tolist(), 1) for i, x in enumerate(data)]
    odd = [(7000, None, 1), (7020, [0.0] * 16, 1), (7040, [float("nan")] * 16, 1), (7060, [None] + [1.0] * 15, 1), (7080, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert got.keys() == set(range(0, 6000, 20))
    hits = 0
    for i, found in got.items():
        assert list(sorted(found)) == list(range(1, 11))
        score = (data * data[i]).sum(axis=1)
        assert all(s == pytest.approx(score[v]) for v, s in found.values())
        score[i] = -np.inf
        hits += len({v for v, _ in found.values()} & {*np.lexsort([np.arange(6000), -score])[:10].tolist()})
    assert hits / len(got) / 10 > 0.9
    few = neighbours.nearest(table.filter("vec_id < 4"), table.filter("vec_id = 0"), 10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert neighbours.nearest(table.limit(0), table.limit(0)).collect() == []
