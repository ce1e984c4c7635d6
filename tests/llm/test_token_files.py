"""Entropy-coded token files: exact round trips."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadenza.llm import token_files
from cadenza.llm.entropy import Coder, frequencies
from cadenza.llm.tokens import encoder, tokenizer_path


@pytest.mark.parametrize("n", [1, 2, 255, 257, 70_000, 600_001])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 49_000)
    coder = Coder(frequencies(np.bincount(ids, minlength=49_408)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    with pytest.raises(ValueError):
        coder.decode(block[:-1] + bytes([block[-1] ^ 1]))


def test_files_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 1000)
    monkeypatch.setattr(token_files, "BLOCK", 700)
    monkeypatch.setattr(token_files, "GROUP", 3)
    rng = random.Random(3)
    rows = [(i * 7 % 101, " ".join(rng.choices(["one", "Zwei,", "été", "qzx9"], k=rng.choice([0, 5, 90])))) for i in range(101)]
    rows += [(500, None), (501, "word " * 2000), (502, ""), (None, "x")]
    documents = spark.createDataFrame([(*r, 2) for r in rows], "doc_id long, text string, start int").repartition(4)
    path = tokenizer_path("word_bpe_49k.json")
    got = token_files.token_file_round_trip(documents, path, 1).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    for doc, text in sorted(rows, key=lambda x: (x[0] is not None, x[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        r = found[doc]
        assert (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (start, len(ids), zlib.crc32(ids), ids.tobytes())
        start += len(ids)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.token_file_round_trip(documents, tokenizer_path("word_bpe_49k.json"), 1).collect() == []


def test_ids_equal_those_of_the_tokenizer():
    # Scripts, marks, white space and special tokens in every mix; a lower-case dotted I ends in a mark.
    parts = [*"abXY09,.;:!?|$%&*#)('\"-_/\\<>[]", *"éßİıŁñΣςДяकिتعא漢字かｶ한ก็", "\u0301", "\u0307", "\u200d", "\u3000", "\xa0", " ", "\t", "\r", "\x00",
             "😀", "'s", "'ll", "<|endoftext|>", "<|", "ﬁ", "²", "½", "٣", "ǅ"]
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices(parts, k=rng.choice([1, 2, 3, 5]))) for _ in range(rng.randint(1, 4))) for _ in range(5000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        fast, plain = encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        for text in [*texts, "x İ, y", "one\ntwo", "a <|endoftext|> b"]:
            assert fast.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)
