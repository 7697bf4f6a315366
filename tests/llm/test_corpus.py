"""Corpus operators against brute force, round trips and small planted cases. All texts, labels
and pages here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from featsieve.llm import bpe, code_search, exact_dedup, language, lexicon, packing, sharding, simhash, toxicity, training_order, wrappers
from featsieve.llm.components import connected_components
from featsieve.llm.rows import tokenizer_file, without_rows

TEXTS = ["The cat sat.", "the CAT sat.", None, "", " a  b \n\n c", "don't <|endoftext|> stop", "Été à Paris, Σας.", "日本語 テスト", "x" * 5000, "word " * 3000, "the cat sat.", "\x1c\x85!", "one"]
SCHEMA = "doc_id long, text string, source string, lang string, slot int, n int"

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 2}", "en", i, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library(name: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(tokenizer_file(name))


def test_encoding_equals_the_tokenizer_and_decodes_back(docs, empty):
    definition, own = tokenizer_file("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    for words in (0, 100):
        got = {r.doc_id: r for r in bpe.decode_tokens(bpe.encode_texts(docs, definition, lexicon_words=words), definition).collect()}
        for i, text in enumerate(TEXTS):
            ids = own.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
            assert got[i].text == own.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(empty, definition).count() == 0


def test_lexicon_shares_endings_and_finds_only_its_words(tmp_path):
    entries = {w.encode(): np.array([i, i + 1][: 1 + i % 2], "<u4").tobytes() for i, w in enumerate(["walking", "talking", "talk", "walk", "é"])}
    lexicon.compile_lexicon(entries, str(tmp_path / "a"))
    found = lexicon.Lexicon(str(tmp_path / "a"))
    assert found.find([*entries, b"wal", b"walkings", b""]) == [*entries.values(), None, None, None]
    assert len(found.edges) < sum(map(len, {"walking", "talking", "é"}))


def test_training_order_is_a_permutation_and_round_trips(spark, docs, tmp_path):
    for n in (1, 2, 5, 1000):
        slots = training_order.permuted(np.arange(n), n, key=3)
        assert sorted(slots) == list(range(n))
        assert (training_order.permuted(slots, n, 3, inverse=True) == np.arange(n)).all()
    path, ranks = str(tmp_path / "shards"), tokenizer_file("byte_bpe_50k.tiktoken")
    n = training_order.write_training_order(docs, ranks, 50256, path, key=3, length=16, shard_sequences=10)
    rows = training_order.read_shards(spark, path, length=16).toPandas()
    assert sorted(rows.slot) == list(range(n)) and (rows.slot == rows.shard * 10 + rows.position).all()
    rows = rows.iloc[np.argsort(training_order.permuted(rows.slot.to_numpy(), n, 3, inverse=True))]
    stream = np.frombuffer(b"".join(rows.tokens), "<u2")
    plain = training_order.byte_encoding(ranks)
    wanted = sorted(tuple(plain.encode(t or "", disallowed_special=())) for t in TEXTS)
    ends = np.flatnonzero(stream == 50256)
    assert sorted(tuple(s[s != 50256].tolist()) for s in np.split(stream, ends + 1)[:-1]) == wanted


def test_fingerprint_groups_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 40)
    prints = np.unique([b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (6, 2))])
    nodes = spark.createDataFrame([(int(p),) for p in prints], "fp long").checkpoint()
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    root = np.arange(len(prints))
    for _ in prints:
        root = np.where(near, root, len(prints)).min(1)
    for crowded in (1000, 1):  # 1: all by masks
        found = dict(connected_components(simhash.near_links(nodes, 2, crowded)).collect())
        assert [found.get(int(p), int(p)) for p in prints] == [int(prints[r]) for r in root]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[2].fp == got[3].fp == 0 and got[3].component_id == 2
    assert got[10].component_id == got[1].component_id == 0 and got[12].component_id == 12
    assert simhash.near_duplicates(empty).count() == 0


def test_exact_groups_keep_the_largest_id(docs, empty):
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs).collect()}
    assert {i for i in (0, 1, 10) if got[i].kept} == {10} and got[0].group_size == 3 and got[0].keep_id == 10
    assert (got[2].keep_id, got[2].kept, got[3].kept, got[6].group_size) == (3, False, True, 1)
    assert exact_dedup.duplicate_groups(empty).count() == 0
    assert without_rows(docs, exact_dedup.duplicate_groups(docs).where("NOT kept")).columns == docs.columns


def test_shards_follow_the_source_mixture(spark, monkeypatch, empty):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else f"s{i % 5}" if i % 7 else None) for i in range(1003)], "doc_id long, source string")
    for together in (50_000, 20):  # 20: many buckets
        monkeypatch.setattr(sharding, "RANKED_TOGETHER", together)
        got = sharding.interleave(rows, 8).toPandas()
        sizes = got.groupby("shard").slot.agg(["size", "max", "nunique"])
        assert len(got) == 1003 and set(sizes["size"]) == {125, 126} and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
        hot = got[got.source == "hot"].groupby("shard").size()
        assert hot.max() - hot.min() <= 4
    assert sharding.interleave(empty.select("doc_id", "source"), 8).count() == 0


def test_packing_keeps_every_token_under_all_limits(docs, empty):
    definition, own = tokenizer_file("word_bpe_49k.json"), library("word_bpe_49k.json")
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=60)
    got = packing.pack_pieces(packing.cut_documents(docs, definition, 1, limits).checkpoint(), limits).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = got[got.doc_id == i].sort_values("start")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    sequences = got.sort_values("offset").groupby("sequence_id")
    assert sequences.length.sum().max() <= 64 and sequences.size().max() <= 3 and sequences.loss_tokens.sum().max() <= 60
    assert (got.sort_values("offset").groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    assert packing.pack_pieces(packing.cut_documents(empty, definition, 1).checkpoint()).count() == 0


def test_toxicity_learns_words_from_labels(spark, docs, empty):
    rng = np.random.default_rng(0)
    words = ["river", "stone", "cloud", "green", "paper", "light", "train", "music"]
    rows = [(i, " ".join([*rng.choice(words, 20), *(["grumblefool"] if i % 3 == 0 else [])]), i % 3 == 0) for i in range(600)]
    known = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train(known, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(known, model).collect()}
    held = [(scores[i] >= 0.7) == y for i, _, y in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean(held) == 1
    assert all(0 <= r.score <= 1 for r in toxicity.score_texts(docs, model).collect())
    assert toxicity.drop_toxic(docs, model).columns == docs.columns and toxicity.drop_toxic(known, model).count() == 400
    assert toxicity.train(empty, labels).intercept < 0


def test_language_of_mixed_and_odd_texts(spark, docs, empty):
    parts = {"xx": "dra gol mir tan", "yy": "elu ova ite sua", "ru": "мир дом лес"}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(parts[lang].split(), 30)), lang) for i, lang in enumerate(list(parts) * 60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = [(0, "dra gol mir " * 9 + "elu ova sua " * 5), (1, "дом лес"), (2, "12 !"), (3, None)]
    got = {r.doc_id: r for r in language.label_spans(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()}
    assert [(s.lang, s.words) for s in got[0].spans] == [("xx", 27), ("yy", 15)] and got[0].lang_pred == "xx"
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["ru", "und", "und"]
    assert language.label_spans(docs, model).count() == len(TEXTS)
    assert language.label_spans(docs, language.train(empty)).where("lang_pred = 'und'").count() == len(TEXTS)


def test_best_path_equals_plain_dynamic_programming():
    rng = np.random.default_rng(0)
    for _ in range(500):
        scores = np.repeat(rng.normal(size=(rng.integers(1, 12), 3)) * rng.choice([1, 3, 6]), rng.integers(1, 4), 0)
        path, best = language.best_path(scores, 4.0), np.zeros(3)
        for own in scores:
            best = np.maximum(best, best.max() - 4) + own
        assert np.isclose(scores[np.arange(len(scores)), path].sum() - 4 * (np.diff(path) != 0).sum(), best.max())


def test_main_text_leaves_out_what_is_not_the_article(spark):
    def page(i: int, region: str) -> str:
        return (f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><a href='/'>Menu</a></nav><div class='cookie-notice'>Accept</div>"
                f"<{region}><h1>Title &amp; {i}</h1><p>One <b>two</b>\n three {i}<p>Four<br>five {i}<script>x='</p>'</script></{region}>"
                f"<div class=comments><p>Reader {i}</p></div><p>All rights kept</p><form><p>Mail</p></form><footer>End</footer>")
    rows = [(i, "http://a.test/x", page(i, "article")) for i in range(12)] + [(i, "http://b.test/", page(i, "div")) for i in range(20, 32)]
    rows += [(50, None, None), (51, "http://a.test/y", ""), (52, "bad url", "plain & text")]
    got = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    for i in [*range(12), *range(20, 32)]:
        assert got[i] == f"Title & {i}\n\nOne two three {i}\n\nFour five {i}"
    assert (got[50], got[51], got[52]) == ("", "", "plain & text")


def test_main_text_fills_the_slots_of_the_host_template(spark):
    def page(i: int) -> str:
        return f"<body><div class=ad>Buy {i}</div><p>Lead {i}</p><article><h1>Title {i}</h1><p>Text {i}</p><p>More on our site</p></article><div>End {i}</div><div>All rights kept</div>"
    long = "".join(f"<p>{k} {'word ' * 60}</p>" for k in range(9))
    rows = [(i, "http://two.test/", page(i)) for i in (1, 2)] + [(i, "http://same.test/", page(3)) for i in (3, 4)]
    rows += [(i, "http://versions.test/", f"<article><h1>Version {i}</h1>{long}</article>") for i in (5, 6)]
    got = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert all(got[i] == f"Lead {i}\n\nTitle {i}\n\nText {i}\n\nEnd {i}" for i in (1, 2))
    assert got[3] == got[4] == "Title 3\n\nText 3\n\nMore on our site"
    assert all(got[i].startswith(f"Version {i}\n\n0 word") and got[i].count("\n\n") == 9 for i in (5, 6))


def test_class_words_do_not_set_the_article_apart(spark):
    def page(i: int, before: str, after: str) -> str:
        return f"<html class=no-banner><body class='has-sidebar'><div class=ad>Buy {i}</div>{before}<h1>Title {i}</h1><p>Text {i}</p>{after}<div class=comments><article class=comment>Hi {i}</article></div></body></html>"
    kinds = [("<article class='post no-comments'>", "</article>"), ("<div class='with-sidebar'><main role=main class=search>", "</main></div>"), ("<form id=form><article>", "</article></form>"), ("<div class='post no-comments'>", "</div>")]
    rows = [(10 * k + i, f"http://{k}{i * single}.test/", page(i, *kind)) for single in (0, 1) for k, kind in enumerate(kinds, 4 * single) for i in (1, 2)]
    rows += [(100 + i, "http://once.test/", f"<div>Text {i}</div>" + "<div class=notice>Only here</div>" * (i == 1)) for i in (1, 2)]
    got = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert {i: t for i, t in got.items() if i < 100} == {i: f"Title {i % 10}\n\nText {i % 10}" for i in got if i < 100}
    assert (got[101], got[102]) == ("Text 1\n\nOnly here", "Text 2")


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    codes = np.concatenate([rng.integers(-(1 << 62), 1 << 62, 300), np.full(100, 7)])
    table = spark.createDataFrame([*((i, int(c)) for i, c in enumerate(codes)), (900, None)], "id long, code long")
    got = code_search.nearest(table, table.where("id % 50 = 0"), k=5, block_codes=100, block_queries=4).toPandas()
    assert set(got.query_id) == set(range(0, 400, 50))
    for q, rows in got.sort_values("rank").groupby("query_id"):
        distance = np.bitwise_count((codes ^ codes[q]).view(np.uint64))
        best = np.lexsort((np.arange(400), distance))[:5]
        assert rows.id.tolist() == best.tolist() and rows.distance.tolist() == distance[best].tolist()


def test_codes_cover_all_places_of_wide_vectors(spark):
    signs = np.random.default_rng(3).choice([-1.0, 1.0], (200, 100))
    signs[:, :64] = 1.0
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(signs)), (900, None)], "id long, vector array<double>")
    table = table.select("id", code_search.sign_code(code_search.F.col("vector")).alias("code"))
    got = code_search.nearest(table, table.where("id % 50 = 0"), k=5, block_codes=60).toPandas()
    assert set(got.query_id) == {0, 50, 100, 150}
    for q, rows in got.sort_values("rank").groupby("query_id"):
        distance = (signs != signs[q]).sum(1)
        best = np.lexsort((np.arange(200), distance))[:5]
        assert rows.id.tolist() == best.tolist() and rows.distance.tolist() == distance[best].tolist()


def test_text_digest_lowers_ascii_only(spark):
    got = exact_dedup.duplicate_groups(spark.createDataFrame([(1, "ÀB"), (2, "Àb"), (3, "àb")], "doc_id long, text string"), carry={"digest": exact_dedup.F.sha2("text", 256)}).collect()
    assert {r.doc_id: (r.keep_id, r.digest) for r in got} == {1: (2, hashlib.sha256("Àb".encode()).hexdigest()), 2: (2, hashlib.sha256("Àb".encode()).hexdigest()), 3: (3, hashlib.sha256("àb".encode()).hexdigest())}


def test_main_text_of_deeply_nested_and_badly_quoted_pages(spark):
    pages = {
        "deep": "<div>" * 5000 + "<p>Down here.</p>" + "</div>" * 5000 + "<p>Up again.</p>",
        "open": "<div>" * 5000 + "Never closed.",
        "stray": "<p title='It's'>Hello",
        "unclosed": "<p title=\"It>Hello",
        "sign": "<p title='a > b' lang=en>Hello",
    }
    rows = [(i, f"http://{host}.example/", page) for i, (host, page) in enumerate(pages.items())]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found)] == ["Down here.\n\nUp again.", "Never closed.", "Hello", "Hello", "Hello"]
