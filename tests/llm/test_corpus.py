"""Corpus operators against brute force, round trips and the token libraries.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from sensorspark.llm import blocks, byte_pairs, minhash, packing, page_text, quality, token_files, toxicity, vector_dedup, vector_search, vocabularies, warc

ODD = [None, "", " ", "a  b\n \nc", "idiot", "É" * 40, "<|endoftext|> x", "漢字 かな\t12", "word " * 5000, "a b", "a b"]


@pytest.fixture()
def documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def _write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_archives_return_every_payload(spark, scratch_dir):
    pages = [(1, "http://a", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (-6, "u", "é" * 60)]
    _write(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir, "pages")
    found = {r["page_id"]: r for r in warc.archive_pages(spark, scratch_dir).collect()}
    for page_id, _, text in pages:
        payload = (text or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {2: 1}
    assert all(r["intact"] for r in found.values())


def test_reader_reports_damage():
    record = warc.record_bytes("urn:x", "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    good, bad = zlib.compress(record, wbits=31), zlib.compress(record.replace(b"payload\r\n\r\n", b"paXload\r\n\r\n"), wbits=31)
    assert [r["intact"] for r in warc.records(good + bad + good + b"\0")] == [True, False, True]


def test_byte_pairs_equal_tiktoken(documents):
    import tiktoken

    ranks = vocabularies.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    table = vocabularies.token_bytes(ranks)
    plain = tiktoken.Encoding("t", pat_str=vocabularies.SPLIT_PATTERN, mergeable_ranks={b: i for i, b in enumerate(table)}, special_tokens={})
    encoded = byte_pairs.encode_texts(documents, lambda: vocabularies.rank_encoder(ranks), block_bytes=100)
    rows = byte_pairs.decode_ids(encoded, ranks).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_packing_is_gapless_and_tight(documents):
    rows = packing.pack_documents(documents, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    groups = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == groups.cumsum() - rows["length"]).all()
    assert groups.sum().max() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 1
    assert set(rows["doc_id"]) == set(range(len(ODD)))


def test_packed_sequences_hold_the_token_ids(documents):
    encode = vocabularies.byte_encoder(vocabularies.tokenizer_file("byte_bpe_50k.json"))
    whole = packing.token_pieces(documents, lambda: encode, 2, 10**6).toPandas().set_index("doc_id")["ids"]
    rows = packing.pack_documents(documents, capacity=64).toPandas().sort_values(["doc_id", "piece"])
    assert (rows["ids"].map(len) == 4 * rows["length"]).all()
    assert rows.groupby("doc_id")["ids"].agg(lambda v: b"".join(map(bytes, v))).to_dict() == whole.map(bytes).to_dict()


def test_token_files_hold_the_library_ids(spark, documents, scratch_dir):
    from tokenizers import Tokenizer

    _write(documents, scratch_dir, "documents")
    plain = Tokenizer.from_file(vocabularies.tokenizer_file("word_bpe_49k.json"))
    plain.encode_special_tokens = True
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in ODD]
    rows = token_files.token_file_index(spark, scratch_dir).orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, ids)])
    assert [tuple(r) for r in rows] == [(i, starts[i], len(v), zlib.crc32(np.array(v, "<u4"))) for i, v in enumerate(ids)]


@pytest.mark.parametrize(("n", "high"), [(0, 5), (1, 9), (700, 3), (700, 10**9)])
def test_elias_fano_selects_every_value(n, high):
    values = np.sort(np.random.default_rng(n).integers(-5, high, n))
    found, rest = token_files.EliasFano.read(memoryview(token_files.EliasFano.of(values).to_bytes() + b"x"))
    assert bytes(rest) == b"x"
    assert found.values().tolist() == [found.select(i) for i in range(n)] == values.tolist()


def test_only_texts_that_may_be_compared_are_moved(spark):
    ids = spark.range(-5000, 5000, numPartitions=4)
    wanted = ids.filter("id % 100 = 0").selectExpr("id AS other")
    kept = {r["id"] for r in blocks.possible_matches(ids, "id", wanted).collect()}
    assert kept >= set(range(-5000, 5000, 100)) and len(kept) < 110
    # a map with too little room keeps more rows and loses none
    assert {r["id"] for r in blocks.possible_matches(ids, "id", wanted, words=2).collect()} >= kept
    assert blocks.possible_matches(ids, "id", wanted.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", "one two", "ONE two", "one"]
    for _ in range(12):
        words = rng.integers(0, 10**6, 120).astype(str)
        for changes in (0, 0, 1, 4, 12):
            copy = words.copy()
            copy[rng.integers(0, 120, changes)] = "new"
            texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = minhash.near_duplicates(df, 3, 85, block_rows=2).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), c) for s, c in zip(sets, component)]


def test_repeated_rows_are_one_document(spark):
    a, b, c = ("one two three four five six", "red green blue black white grey", "up down left right in out")
    rows = [(7, a), (7, a), (7, b), (3, b), (9, c), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_first_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, b), (7, a), (9, c), (9, None)], key=str)


def _vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 32))
    rows = np.concatenate([base, base[:40] + rng.normal(size=(40, 32)) * 0.05, base[:5]])
    data = [(i, v.tolist(), i % 2 if i < 150 else (i - 150) % 2) for i, v in enumerate(rows)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [1.0], 1), (904, rows[0].tolist(), None)]
    return rows, [d[2] for d in data], spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")


def test_vector_links_equal_brute_force(spark):
    rows, labels, df = _vectors(spark)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    found = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(df, block_rows=3).collect()}
    assert [found[i] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i] == 0 for i in range(900, 905))


def test_search_recall_and_scores(spark):
    rows, _, df = _vectors(spark)
    df = df.filter("vec_id < 904")
    found = vector_search.search(df, df.filter("vec_id % 10 = 0"), k=10).toPandas()
    hits = 0
    for q, group in found.groupby("query_id"):
        scores = rows @ rows[q]
        scores[q] = -np.inf
        hits += len(set(group["vec_id"]) & set(np.argsort(-scores)[:10]))
        assert np.allclose(group.sort_values("rank")["score"], scores[group.sort_values("rank")["vec_id"]])
    assert hits >= 0.9 * len(found)


def test_search_is_complete_beside_copies_and_in_small_tables(spark):
    rng = np.random.default_rng(8)
    copies = np.repeat(rng.normal(size=(20, 32)), 40, axis=0) + rng.normal(size=(800, 32)) * 0.01
    for rows, asked in ((np.concatenate([rng.normal(size=(400, 32)), copies]), 100), (rng.normal(size=(21, 32)), 21)):
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
        found = vector_search.search(df, df.filter(f"vec_id < {asked}")).toPandas().groupby("query_id")["vec_id"].agg(set)
        for q in range(asked):
            scores = rows @ rows[q]
            scores[q] = -np.inf
            assert found[q] == set(np.argsort(-scores)[:20].tolist())


def test_main_text_leaves_out_the_rest():
    page = """<body><nav>Menu</nav><div class="cookie-notice">We use cookies.</div><article><h1>Tea &amp; <b>to</b>ast</h1>
    <p>One, two.<p>Three<br>four.<script>"</p>"</script><div class="comments"><p>Bad.</div></article><aside>More</aside><footer>End</footer>"""
    assert page_text.main_text(page) == "Tea & toast One, two. Three four."
    assert page_text.main_text("") == page_text.main_text("<nav>x</nav>") == ""


LONG = "Rain fell on the hills, and the river rose by noon. " * 6


def test_paths_choose_the_article_without_article_tags():
    page = f"<body><div><ul><li><a>Home</a><li><a>News</a></ul></div><div><section><h2>Rain</h2><p>{LONG}</p><ul><li>One</ul></section></div><div><span>Imprint</span></div>"
    assert page_text.main_text(page) == f"Rain {LONG}One"


def test_split_and_nested_articles_are_whole():
    split = f"<body><nav>Menu</nav><article><h2>One</h2><p>{LONG}</p></article><article><h2>Two</h2><p>{LONG}{LONG}</p></article>"
    assert page_text.main_text(split) == f"One {LONG}Two {LONG}{LONG}".strip()
    nested = f"<body><nav>Menu</nav><main><h1>Title</h1><p>Lead.</p><article><p>{LONG}</p></article></main><footer>End</footer>"
    assert page_text.main_text(nested) == f"Title Lead. {LONG}".strip()


@pytest.mark.parametrize("wrapper", ["form", "div class='has-sidebar'"])
def test_wrappers_of_a_page_are_no_asides(wrapper):
    inner = f"<nav>Menu</nav><article><h1>Title</h1><p>{LONG}</p></article><button>Send</button><div class='sidebar'>More</div>"
    assert page_text.main_text(f"<body><{wrapper}>{inner}</{wrapper.split()[0]}><footer>End</footer>") == f"Title {LONG}".strip()
    comments = f"<body><article><h1>Title</h1><p>{LONG}</p></article><div class='comments'><p>{LONG * 3}</p></div>"
    assert page_text.main_text(comments) == f"Title {LONG}".strip()


def test_classifiers_on_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    for query, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.toxic_documents, "toxic", 0.93)):
        rows = query(spark, f"{data_root}/sf0.01").filter("held_out").join(labels, "doc_id").toPandas()
        assert (rows["predicted"] == rows[label]).mean() >= least


@pytest.mark.parametrize("known", [[], [(i, 0, 1) for i in range(9)], [(i, 1, 0) for i in range(9)], [(900, 0, 1), (901, 1, 0)]], ids=["none", "bad", "good", "unmatched"])
def test_without_labels_of_both_classes_no_document_is_rejected(spark, scratch_dir, known):
    texts = [f"Rain fell on hill {i}, and river {i * 7} rose." for i in range(9)]
    _write(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), scratch_dir, "documents")
    _write(spark.createDataFrame(known, "doc_id long, quality int, toxic int"), scratch_dir, "labels")
    assert {r["predicted"] for r in quality.document_quality(spark, scratch_dir).collect()} == {1}
    assert {r["predicted"] for r in toxicity.toxic_documents(spark, scratch_dir).collect()} == {0}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(range(9))


def test_broken_markup_takes_linear_time():
    for piece in ("<a ", '<a "', "<!x ", "<a '\""):
        start = time.perf_counter()
        page_text.main_text(piece * 100_000)
        assert time.perf_counter() - start < 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none).count() == minhash.near_duplicates(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_duplicate_vectors(vectors).count() == vector_search.search(vectors, vectors).count() == 0
