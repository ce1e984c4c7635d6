"""SimHash fingerprints and near-duplicate groups against plain definitions."""

import random

import xxhash

from cadenza.llm.fingerprints import close_links, near_duplicates, simhash
from cadenza.operators.graph import components


def plain_simhash(text, size=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints, distance):
    """The smallest id of each group, from comparing all pairs."""
    top = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= distance and top[j] < top[i]:
                    top[i], changed = top[j], True
    return top


def test_simhash_follows_its_definition():
    rng = random.Random(1)
    texts = ["", " \n", "One", "two words", "É É é", "a b c d", *(" ".join(rng.choices("aA bB cC é d".split(), k=k)) for k in (5, 50, 700))]
    assert [simhash(x) for x in texts] == [plain_simhash(x) for x in texts]


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices(["w%d" % k for k in range(300)], k=120)) for _ in range(25)]
    rows = [(i, base[i % 25] + " end" * (i // 25)) for i in range(80)] + [(90, None), (91, ""), (92, base[0]), (92, base[0])]
    documents = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, fingerprint int").repartition(6)
    got = near_duplicates(documents).collect()
    assert len(got) == len(rows)
    want = groups_by_hand({i: plain_simhash(t or "") for i, t in rows}, 4)
    assert {r.doc_id: r.component_id for r in got} == want


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for x in list(prints):
        for _ in range(3):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(x)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = close_links(spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long"))
    found = {r.node: r.component for r in components(links).collect()}
    want = groups_by_hand({signed(x): x for x in prints}, 4)
    assert {x: found.get(x, x) for x in want} == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
