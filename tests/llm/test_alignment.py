"""Token alignment against comparing all tokens. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featsieve.llm import alignment
from featsieve.llm.bpe import token_bytes
from featsieve.llm.rows import tokenizer_content
from featsieve.llm.sparse import Sparse

TEXTS = ["The cat sat.", None, "", " ", "  a  b \n\n c ", "don't <|endoftext|> <s> stop", "Été à Paris, Σας.", "日本語 テスト🎉", "xyz" * 2000, "word the " * 500, "a▁b", "The cat sat.", "\x00\x1c\x85!", "unbelievably antidisestablishmentarianism", "ﬁ Å"]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    for shape in ((5, 7, 4), (1, 1, 1), (0, 3, 2), (3, 0, 2)):
        a, b = rng.integers(0, 3, shape[:2]), rng.integers(0, 3, shape[1:])
        x, y = (Sparse.of(*np.nonzero(m), m[np.nonzero(m)], *m.shape) for m in (a, b))
        for found, wanted in ((x.times(y), a @ b), (x.transposed(), a.T)):
            dense = np.zeros(wanted.shape, np.int64)
            dense[found.rows, found.columns] = found.values
            assert (dense == wanted).all()


def brute_force(texts):
    """Per text: ids of each group, and the linked pairs."""
    definition = tokenizer_content("byte_bpe_50k.json").decode()
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=tokenizer_content("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    bytes_a, bytes_b = token_bytes(definition), alignment.piece_bytes(b)
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        data = [b"".join(side[i] for i in own) for side, own in zip((bytes_a, bytes_b), ids)]
        if not text or data != [(" " + text).encode()] * 2:
            yield [], Counter(), (0, 0)
            continue
        ends = [np.cumsum([len(side[i]) for i in own]).tolist() for side, own in zip((bytes_a, bytes_b), ids)]
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, e in zip(own, side) if start < e <= cut] for own, side in zip(ids, ends)))
            start = cut
        yield groups, Counter((x, y) for g in groups for x in g[0] for y in g[1]), tuple(map(len, ids))


@pytest.mark.parametrize("broadcast_pairs", [0, 1_000_000])
def test_alignment_equals_comparing_all_tokens(spark, broadcast_pairs, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    model = tokenizer_content("piece_bpe_32k.model")
    definition = tokenizer_content("byte_bpe_50k.json").decode()
    aligned = alignment.align_texts(docs, definition, model).withColumn("row", F.col("doc_id")).checkpoint()
    support = {r.row: r for r in alignment.link_support(aligned, alignment.pair_counts(aligned), broadcast_pairs).collect()}
    wanted = list(brute_force(TEXTS))
    documents = Counter(pair for _, links, _ in wanted for pair in links)
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(n, best.get(x, 0))
    for row in aligned.collect():
        groups, links, sizes = wanted[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (*sizes, len(groups))
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert {divmod(p, alignment.SIDE): n for p, n in zip(row.pairs, row.times)} == links
        if links:
            found = support[row.doc_id]
            assert found.n_links == links.total() and found.count_sum == sum(n * documents[p] for p, n in links.items())
            assert found.n_best == sum(n for p, n in links.items() if documents[p] == best[p[0]])
        else:
            assert row.doc_id not in support
    assert [t for t, w in zip(TEXTS, wanted) if not w[1]] == [None, "", "a▁b"]
    assert alignment.align_texts(docs.limit(0), definition, model).count() == 0
