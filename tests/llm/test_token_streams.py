"""The streaming encoder and the token alignment against the token libraries.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorspark.llm import pair_transducer, token_alignment, vocabularies

ODD = [
    None, "", " ", "  ", " a", "a  b", "a\n b", "a \nb", "x\t \n  y", "▁ a", "a▁b", "<s> </s> <0x41>", "<|endoftext|> q", "q <|endoftext|><|endoftext|>",
    "漢字 かな 😀😀", "é" * 3000, "aaaa" * 400, "12 34,567.89", "\x00 x", "\x1c \x85 y", "= = == ===", "a b", "a b", "word " * 5000, " " * 50 + "x",
]


@pytest.fixture(scope="module")
def files():
    return vocabularies.tokenizer_file("byte_bpe_50k.json"), vocabularies.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def merges(files):
    return pair_transducer.MergeList(files[0])


@pytest.fixture(scope="module")
def library(files):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(files[0])


@pytest.fixture()
def documents(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, ids int")


def test_streamed_ids_and_texts_equal_the_library(documents, files, library):
    rows = pair_transducer.decode_ids(pair_transducer.encode_texts(documents, files[0]), files[0]).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        ids = library.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (len(ids), ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False) == (ODD[r["doc_id"]] or "")


@settings(max_examples=60, deadline=None)
@given(st.text("aeinrst", min_size=300, max_size=3000), st.lists(st.integers(1, 700), min_size=1, max_size=20), st.integers(1, 900))
def test_tokens_leave_the_window_only_when_final(merges, library, word, steps, extra):
    machine = pair_transducer.Transducer(merges)
    machine.window = merges.lookahead + extra
    data, out, at, longest = word.encode(), [], 0, 0
    for step in itertools.cycle(steps):
        out += machine.feed(data[at : at + step])
        longest, at = max(longest, len(machine.held)), at + step
        if at >= len(data):
            break
    assert longest <= 2 * machine.window
    assert out + machine.finish() == library.encode(word, add_special_tokens=False).ids


def test_broken_characters_decode_as_in_the_library(merges, library):
    machine, rng = pair_transducer.TextMachine(merges.bytes_of), np.random.default_rng(3)
    for _ in range(300):
        ids = rng.integers(0, 50257, 20)
        assert machine.text(ids, part=3) == library.decode(ids.tolist(), skip_special_tokens=False)


def _groups(text, library, pieces):
    """Groups of ids between common ends, found by comparing all ends."""
    symbols, sides = vocabularies.byte_symbols(), []
    a = library.encode(" " + text, add_special_tokens=False).ids
    sides.append([(i, bytes(map(symbols.__getitem__, library.id_to_token(i)))) for i in a])
    name = pieces.id_to_piece
    sides.append([(i, bytes([int(name(i)[3:5], 16)]) if pieces.is_byte(i) else name(i).replace("▁", " ").encode()) for i in pieces.encode(text)])
    if not text or any(b"".join(b for _, b in side) != (" " + text).encode() for side in sides):
        return []
    ends = [np.cumsum([len(b) for _, b in side]) for side in sides]
    both = np.intersect1d(*ends)
    cut = [np.split([i for i, _ in side], np.searchsorted(e, both[:-1]) + 1) for side, e in zip(sides, ends)]
    return [(x.tolist(), y.tolist()) for x, y in zip(*cut)]


def test_alignment_equals_brute_force(documents, files, library):
    import sentencepiece

    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    groups = [_groups(t or "", library, pieces) for t in ODD]
    library.encode_special_tokens = False
    links = [Counter(p for x, y in g for p in itertools.product(x, y)) for g in groups]
    held, most = Counter(p for c in links for p in c), defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = []
    for i, (g, c) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        sums = sum(c.values()), sum(n for p, n in c.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in c.items())
        want.append((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), *sums, hashlib.sha256(text.encode()).hexdigest() if g else ""))
    rows = token_alignment.align_documents(documents, *files, block_chars=60).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == want


@given(st.lists(st.integers(1, 40), min_size=1), st.lists(st.integers(1, 40), min_size=1))
def test_common_ends_of_any_offsets(a, b):
    a, b = sorted({*a, 41}), sorted({*b, 41})
    at_a, at_b = token_alignment.common_ends(a, b)
    assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted(set(a) & set(b))


def test_empty_tables(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pair_transducer.decode_ids(pair_transducer.encode_texts(none, files[0]), files[0]).count() == 0
    assert token_alignment.align_documents(none, *files).count() == 0
