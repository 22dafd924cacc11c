"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizations cover the same bytes. Offsets where a token ends in both
cut them into groups, and every token of a group is linked with every token of
the other tokenization in it. Groups of one token each are the rule, and they
come in stretches. Within such a stretch the ends of both tokenizations are
equal at a constant shift between their indices, so stretches are jumped by
comparing runs of doubling length; the irregular group that ends a stretch is
resolved token by token, and the shift is updated.

No token of either vocabulary spans a single space between two words, so the
distinct words of a block of texts are laid out as one stretch of bytes and
aligned once. Texts are put together from the groups of their words. How many
documents hold a pair of ids linked is counted over all blocks, and each block
receives the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.llm import vocabularies
from sensorspark.llm.blocks import by_key, slices
from sensorspark.llm.word_numbers import gather
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_LOOSE = re.compile(r"\s\s|^\s|\s$")


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens at which both tokenizations end together. ``a``
    and ``b`` hold the ascending end offsets of all tokens; the last is equal."""
    starts, stops, shifts = [], [], []
    i, j, n = 0, 0, len(a)
    while i < n:
        # an irregular group: follow the token that ends first, up to a common end
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        shift = j - i
        starts.append(i)
        shifts.append(shift)
        # a stretch of one-to-one groups: double the run while the ends agree
        i, run = i + 1, 1
        while i < n and a[i : i + run] == b[i + shift : i + shift + run]:
            i, run = i + run, 2 * run
        while run > 1:
            run //= 2
            if i < n and a[i : i + run] == b[i + shift : i + shift + run]:
                i += run
        i = min(i, n)
        stops.append(i)
        j = i + shift
    first, sizes = np.array(starts, np.int64), np.array(stops, np.int64) - np.array(starts, np.int64)
    in_a = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    return in_a, in_a + np.repeat(np.array(shifts, np.int64), sizes)


class Tokenizers:
    """Ids of words by a byte-level vocabulary and by a sentencepiece model, and
    the bytes of each id. Each word has a space before it."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        encode = vocabularies.byte_encoder(byte_level)
        self.encode = (lambda words: encode([" " + w for w in words]), lambda words: self.model.encode(words, num_threads=1))
        tables = vocabularies.id_bytes(byte_level), [self._piece_bytes(i) for i in range(self.model.get_piece_size())]
        self.lengths = [np.fromiter(map(len, t), np.int64, len(t)) for t in tables]
        self.starts = [np.cumsum(n) - n for n in self.lengths]
        self.signed = [f"{i}{sign}" for i in range(max(map(len, tables))) for sign in ",|;"]
        self.pools = [np.frombuffer(b"".join(t), np.uint8) for t in tables]

    def _piece_bytes(self, i: int) -> bytes:
        name = self.model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()

    def ids(self, words: list[str], side: int, step: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
        """All ids of one side, and the word of each."""
        flat, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), step):
            found = self.encode[side](words[at : at + step])
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            flat.append(np.fromiter(chain.from_iterable(found), np.int64, int(sizes[-1].sum())))
        return np.concatenate(flat), np.repeat(np.arange(len(words)), np.concatenate(sizes))

    def both(self, words: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Ids and words of both sides, without the words of which the sides
        don't hold the same bytes, and whether a word is whole. The byte level
        always gives back a word's own bytes."""
        sides = [self.ids(words, side) for side in (0, 1)]
        sizes = [np.bincount(word, n[ids], len(words)) for (ids, word), n in zip(sides, self.lengths)]
        whole = sizes[0] == sizes[1]
        sides = [(ids[whole[word]], word[whole[word]]) for ids, word in sides]
        data = [gather(p, s[ids], n[ids]) for (ids, _), p, s, n in zip(sides, self.pools, self.starts, self.lengths)]
        differ = np.flatnonzero(data[0] != data[1])
        if len(differ):
            whole[np.repeat(sides[0][1], self.lengths[0][sides[0][0]])[differ]] = False
            sides = [(ids[whole[word]], word[whole[word]]) for ids, word in sides]
        return sides, whole


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else np.zeros(0, np.int64)


def _products(first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """For rows ``(group, value, count)`` sorted by group, all combinations of
    a group's first and second values: row numbers in both."""
    groups = 1 + max(first[0].max(initial=-1), second[0].max(initial=-1))
    sizes = np.bincount(second[0], minlength=groups)
    starts = np.cumsum(sizes) - sizes
    times = sizes[first[0]]
    return np.repeat(np.arange(len(first[0])), times), gather(np.arange(len(second[0])), starts[first[0]], times)


@dataclass
class AlignedWords:
    """Alignment of distinct words. ``groups`` describes the groups of each, as
    ``a1,a2|b1;`` with the ids of both sides. ``pairs`` are the distinct linked
    id pairs as ``a << 32 | b``. Word i has the entries ``first[i]:first[i + 1]``
    of ``pair`` (numbers of pairs) and ``times`` (how often it holds each)."""

    sizes: np.ndarray
    groups: list[str]
    pairs: np.ndarray
    first: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def align_words(words: list[str], tokenizers: Tokenizers) -> AlignedWords:
    """``sizes`` has a row per word: A tokens, B tokens, groups, links, and
    whether it has an alignment at all."""
    ((a_ids, a_word), (b_ids, b_word)), whole = tokenizers.both(words)
    ends = [np.cumsum(n[ids]).tolist() for n, ids in zip(tokenizers.lengths, (a_ids, b_ids))]
    a_last, b_last = common_ends(*ends)
    a_group, b_group = np.searchsorted(a_last, np.arange(len(a_ids))), np.searchsorted(b_last, np.arange(len(b_ids)))
    word_of = a_word[a_last]
    n_links = np.bincount(a_group, minlength=len(a_last)) * np.bincount(b_group, minlength=len(a_last))

    # equal ids of a group are counted before they are paired
    sides = []
    for group, ids in ((a_group, a_ids), (b_group, b_ids)):
        key, times = _counted(group << 32 | ids, np.ones(len(ids), np.int64))
        sides.append((key >> 32, key & 0xFFFFFFFF, times))
    at_a, at_b = _products(*sides)
    pairs, pair = np.unique(sides[0][1][at_a] << 32 | sides[1][1][at_b], return_inverse=True)
    key, times = _counted(word_of[sides[0][0][at_a]] * max(1, len(pairs)) + pair, sides[0][2][at_a] * sides[1][2][at_b])
    word, pair = np.divmod(key, max(1, len(pairs)))

    # all tokens in the order of the groups' description, each with the sign that follows it
    place = np.concatenate([2 * a_group, 2 * b_group + 1])
    order = np.argsort(place, kind="stable")
    place = place[order]
    sign = np.where(np.diff(place, append=-1) == 0, 0, 1 + place % 2)
    text = list(map(tokenizers.signed.__getitem__, (3 * np.concatenate([a_ids, b_ids])[order] + sign).tolist()))
    sizes = [np.bincount(w, minlength=len(words)) for w in (a_word, b_word, word_of)]
    cuts = [0, *np.cumsum(sizes[0] + sizes[1]).tolist()]
    links = np.zeros(len(words), np.int64)
    np.add.at(links, word_of, n_links)
    groups = ["".join(text[i:j]) for i, j in zip(cuts, cuts[1:])]
    return AlignedWords(np.column_stack([*sizes, links, whole]).astype(np.int64), groups, pairs, np.searchsorted(word, np.arange(len(words) + 1)), pair, times)


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_BLOCKS = f"block long, doc_id long, {', '.join(f'{c} long' for c in _SIZES)}, groups_sha256 string, pair array<int>, times array<long>, a array<int>, b array<int>, documents array<long>"


def _list(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def _block_rows(block: int, ids: list[int], numbers: list[np.ndarray], words: AlignedWords) -> Iterator[pa.RecordBatch]:
    """A row per document with its links, and one with the pairs of the block."""
    held = np.zeros(len(words.pairs), np.int64)
    step, no_list = 512, pa.array([None] * 512, pa.list_(pa.int32()))
    for at in range(0, len(ids), step):
        part = numbers[at : at + step]
        flat = np.concatenate(part)
        doc = np.repeat(np.arange(len(part)), list(map(len, part)))
        bad = np.bincount(doc, words.sizes[flat, 4] == 0, len(part)) > 0
        bad |= np.fromiter(map(len, part), np.int64, len(part)) == 0
        digests = ["" if b else hashlib.sha256("".join(map(words.groups.__getitem__, n.tolist()))[:-1].encode()).hexdigest() for n, b in zip(part, bad)]
        flat, doc = flat[~bad[doc]], doc[~bad[doc]]
        sizes = [pa.array(np.bincount(doc, words.sizes[flat, c], len(part)).astype(np.int64)) for c in range(4)]
        key, repeats = _counted(doc * max(1, len(words.sizes)) + flat, np.ones(len(flat), np.int64))
        doc, word = np.divmod(key, max(1, len(words.sizes)))
        n = np.diff(words.first)[word]
        key = np.repeat(doc, n) * max(1, len(words.pairs)) + gather(words.pair, words.first[word], n)
        key, times = _counted(key, np.repeat(repeats, n) * gather(words.times, words.first[word], n))
        doc, pair = np.divmod(key, max(1, len(words.pairs)))
        held += np.bincount(pair, minlength=len(held))
        n = np.bincount(doc, minlength=len(part))
        none = no_list.slice(0, len(part))
        columns = [pa.array(np.full(len(part), block)), pa.array(ids[at : at + step], pa.int64()), *sizes, pa.array(digests)]
        yield pa.RecordBatch.from_arrays([*columns, _list(pair, n, pa.int32()), _list(times, n, pa.int64()), none, none, none.cast(pa.list_(pa.int64()))], _names())
    used = np.flatnonzero(held)
    nothing = [pa.array([None], t) for t in (*[pa.int64()] * 5, pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()))]
    lists = [_list(v, np.array([len(used)]), t) for v, t in ((words.pairs[used] >> 32, pa.int32()), (words.pairs[used] & 0xFFFFFFFF, pa.int32()), (held[used], pa.int64()))]
    nothing[6] = _list(used, np.array([len(used)]), pa.int32())
    yield pa.RecordBatch.from_arrays([pa.array([block]), *nothing, *lists], _names())


def _names() -> list[str]:
    return [c.split()[0] for c in _BLOCKS.split(", ")]


def aligned_blocks(documents: DataFrame, byte_level: str, pieces: str, block_chars: int) -> DataFrame:
    """Rows of documents, and a row without ``doc_id`` per block, which says in
    how many documents of the block each pair is linked."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(byte_level, pieces)
        block, size, words, ids, numbers = TaskContext.get().partitionId() << 32, 0, _Numbers(), [], []
        for part in slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                cut = (_BETWEEN_WORDS.split(text) if _LOOSE.search(text) else text.split(" ")) if text else []
                ids.append(doc_id)
                numbers.append(np.fromiter(map(words.__getitem__, cut), np.int64, len(cut)))
                size += len(text or "")
            if size >= block_chars:
                yield from _block_rows(block, ids, numbers, align_words(list(words), tokenizers))
                block, size, words, ids, numbers = block + 1, 0, _Numbers(), [], []
        if ids:
            yield from _block_rows(block, ids, numbers, align_words(list(words), tokenizers))

    return documents.select("doc_id", "text").mapInArrow(align, _BLOCKS)


def _scored(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sums the counts of each document's links, by the counts of its block."""
    counts = block.filter(pc.is_valid(block.column("n"))).select(["number", "n", "best"]).combine_chunks()
    number = counts.column("number").to_numpy()
    n, best = np.zeros(1 + number.max(initial=-1), np.int64), np.zeros(1 + number.max(initial=-1), np.int64)
    n[number], best[number] = counts.column("n").to_numpy(), counts.column("best").to_numpy(zero_copy_only=False)
    documents = block.filter(pc.is_null(block.column("n")))
    for rows in documents.to_batches(max_chunksize=1024):
        pair, times = rows.column("pair").flatten().to_numpy(), rows.column("times").flatten().to_numpy()
        sums = []
        for value in (best, n):
            ends = np.concatenate([[0], np.cumsum(value[pair] * times)])
            cuts = np.concatenate([[0], np.cumsum(rows.column("pair").value_lengths().to_numpy())])
            sums.append(pa.array(np.diff(ends[cuts])))
        kept = ["doc_id", *_SIZES]
        yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *sums, rows.column("groups_sha256")], [*kept, "n_best", "count_sum", "groups_sha256"])


def align_documents(documents: DataFrame, byte_level: str, pieces: str, block_chars: int = 4 << 20) -> DataFrame:
    """Alignment of the tokens of ``documents(doc_id, text)``: ``n_a, n_b,
    n_groups, n_links``, the links whose pair is the most frequent of its A id
    (``n_best``, ties included), the summed counts of all links (``count_sum``)
    and a digest of the groups.

    A pair's count is the number of rows that hold it linked, so repeated rows
    count each. Null and empty texts, and texts that a vocabulary can't give
    back byte by byte, have no tokens: zeros and an empty digest. Other columns
    play no part."""
    ws = Workspace(documents.sparkSession)
    blocks = ws.materialize("aligned", aligned_blocks(documents, byte_level, pieces, block_chars))
    # each pair appears once per block, so a frequent pair is no hot key
    held = blocks.filter(F.col("doc_id").isNull() & F.col("a").isNotNull()).select("block", F.explode(F.arrays_zip("pair", "a", "b", "documents")).alias("p"))
    held = held.select("block", F.col("p.pair").alias("number"), "p.a", "p.b", "p.documents")
    counts = held.groupBy("a", "b").agg(F.sum("documents").alias("n"))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))
    found = held.join(counts, ["a", "b"]).select("block", "number", "n", "best")
    aligned = blocks.filter(F.col("a").isNull()).select("block", "doc_id", *_SIZES, "groups_sha256", "pair", "times")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return by_key(aligned.unionByName(found, allowMissingColumns=True), ["block"], _scored, schema)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary align on every whole text of
    ``documents``."""
    byte_level, pieces = (vocabularies.tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(spark.read.parquet(table_path(data_dir, "documents")), byte_level, pieces)
