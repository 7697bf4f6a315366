"""Encoding by merge ranks against the tokenizer library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from featsieve.llm import rank_merging
from featsieve.llm.rows import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def lines():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(lines):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=rank_merging.read_ranks(lines), special_tokens={})


def test_ids_equal_the_library_on_random_texts(lines, library, monkeypatch):
    rng = random.Random(1)
    signs = "ab c  \n\t.,'sdé日本　\x1c\x85՘࢏\U00033000१½🎉"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(30))) for _ in range(5000)]
    for limit in (300_000, 10):  # also when hardly anything is remembered
        monkeypatch.setattr(rank_merging, "REMEMBERED", limit)
        encoder = rank_merging.RankEncoder(rank_merging.read_ranks(lines))
        for at in range(0, len(texts), 100):
            part = texts[at : at + 100]
            assert [x.tolist() for x in encoder.encode(part)] == library.encode_ordinary_batch(part)


def test_lower_ranks_that_appear_while_merging_come_first():
    # made-up ranks: "abc" was learned before "ab", so it must be merged before the next "ab"
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"ab": 257, b"ca": 255 + 3, b"bca": 259, b"aa": 260}
    own = tiktoken.Encoding("small", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    pieces = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 40))) for _ in range(2000)]
    ids = rank_merging.Merger(ranks).ids([p.encode() for p in pieces])
    assert [np.frombuffer(x, "<i4").tolist() for x in ids] == [own.encode_ordinary(p) for p in pieces]


def test_tables_round_trip_with_odd_rows(spark, lines, library):
    rng = random.Random(3)
    long_piece = "".join(rng.choice("abcdefgh") for _ in range(200_000))
    texts = [None, "", " ", "one two", "one two", "don't <|endoftext|>  stop ", "a" * 50_000, long_piece, "word " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    rows = rank_merging.decode_ids(rank_merging.encode_texts(docs, lines), lines).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and row.decoded.decode() == text
    assert rank_merging.encode_texts(docs.limit(0), lines).count() == 0
