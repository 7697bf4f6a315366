"""The corpus pipeline from documents to packed pieces. All texts and labels are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from featsieve.llm import language
from featsieve.llm.rows import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3).checkpoint()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays_though_ids_repeat(spark, stage):
    docs = documents(spark, [(1, "first text of all"), (1, "another one altogether"), (2, "first text of all"), (3, "number three is here"), (3, "number three is here"), (None, "no id at all here"), (None, "no id at all here"), (None, None)])
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "another one altogether", "first text of all", "no id at all here", "number three is here"]
    assert stage(spark, docs.limit(0), "").count() == 0


def test_run_from_documents_to_pieces(spark, tmp_path):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("wa", "the", "stro", "mi") for b in ("ter", "re", "ng", "nd", "lk")]
    rows = [(i, " ".join(rng.choice(words, 40))) for i in range(60)]
    rows += [(100, rows[5][1]), (101, "½ ② 3"), (102, None), (103, "Привет всем"), *((i, " ".join(rng.choice(words, 30)) + " poison venom" * 5) for i in range(200, 260))]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i >= 200)) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    own, text = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json")), dict(rows)
    assert {p.doc_id for p in pieces} == set(range(60)) - {5} | {100}
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == own.encode(text[p.doc_id], add_special_tokens=False).ids + [1]


def test_run_on_empty_tables(spark, tmp_path):
    documents(spark, [(1, "x")]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_signs_are_no_words_and_unknown_scripts_no_evidence(spark):
    docs = spark.createDataFrame([(i, "the cat and the dog were here", "en") for i in range(30)] + [(i, "le chat et le chien sont ici", "fr") for i in range(30, 60)], "doc_id long, text string, lang string")
    label = language.text_labeller(language.train(docs))
    found = label(["½ ②", "the ½ cat", "Привет всем", "Привет the cat and dog"])
    assert [(lang, score > 0) for lang, score, _ in found] == [("und", False), ("en", True), (found[2][0], False), ("en", True)]
    assert found[2][0] in ("en", "fr")
