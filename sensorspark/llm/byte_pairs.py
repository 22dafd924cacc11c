"""Byte pair encoding of a whole corpus in which each distinct word is encoded
once, and decoding of the ids.

Texts are cut into words with their positions. The distinct words of a block
of texts travel to the task that is in charge of their hash; equal words of
all blocks meet there and are encoded once. Their ids travel back to the
block, where the texts are put together by position. What moves is a block's
distinct words and a compact list of word numbers per text, never a row per
word, and a very frequent word has one entry per block.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm import vocabularies
from sensorspark.llm.blocks import by_key, slices
from sensorspark.llm.word_numbers import WordNumbers, gather
from sensorspark.sources.tables import table_path

_MOVED = pa.schema(
    [
        ("task", pa.int64()),
        ("block", pa.int64()),
        ("part", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.binary()),
        ("numbers", pa.binary()),
        ("words", pa.binary()),
        ("ids", pa.binary()),
    ]
)
_MOVED_SQL = "task long, block long, part int, doc_ids array<long>, counts binary, numbers binary, words binary, ids binary"


def _row(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], _MOVED)


def _pack(numbers: np.ndarray) -> bytes:
    """Compresses numbers of which most are small: one byte up to 191, and
    three more in separate planes for larger ones."""
    n = numbers.astype(np.uint32)
    large = n >= 192
    rest = n[large] - np.uint32(192)
    first = n.astype(np.uint8)
    first[large] = 192 + rest % 64
    planes = (rest // 64).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return zlib.compress(first.tobytes() + planes.T.tobytes(), 1)


def _planes(values: bytes) -> bytes:
    """Compresses 32-bit integers byte by byte: all lowest bytes first."""
    return zlib.compress(np.frombuffer(values, np.uint8).reshape(-1, 4).T.tobytes())


def _whole(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _join(words: list[str]) -> bytes:
    """Compresses words, separated by a byte that UTF-8 never uses."""
    return zlib.compress(b"\xff".join(w.encode() for w in words))


def _unpack(data: bytes, count: int) -> np.ndarray:
    raw = np.frombuffer(zlib.decompress(data), np.uint8)
    n = raw[:count].astype(np.int64)
    planes = raw[count:].reshape(3, -1).astype(np.int64)
    n[n >= 192] += 64 * (planes[0] | planes[1] << 8 | planes[2] << 16)
    return n


def _cut(block_bytes: int, tasks: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of word numbers per run of texts, and rows of distinct words per
    block and task in charge. The most frequent words have the lowest numbers."""

    def block_rows(block: int, words: WordNumbers, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        often = sum((np.bincount(numbers, minlength=len(words)) for _, _, numbers in held), np.zeros(len(words), np.int64))
        order = np.argsort(-often, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        for part, (doc_ids, counts, numbers) in enumerate(held):
            yield _row(task=-1 - block, block=block, part=part, doc_ids=doc_ids, counts=counts.tobytes(), numbers=_pack(rank[numbers]))
        texts = words.since(0)
        texts = [texts[i] for i in order]
        task = np.fromiter((zlib.crc32(w.encode()) % tasks for w in texts), np.int64, len(texts))
        by_task = np.argsort(task, kind="stable")
        for numbers in np.split(by_task, np.flatnonzero(np.diff(task[by_task])) + 1) if len(texts) else ():
            steps = _pack(np.diff(numbers, prepend=0))
            yield _row(task=int(task[numbers[0]]), block=block, part=-1, numbers=steps, words=_join([texts[i] for i in numbers]))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, words, held = TaskContext.get().partitionId() << 32, 0, WordNumbers(), []
        for piece in slices(batches, "text"):
            texts = [t or "" for t in piece.column("text").to_pylist()]
            numbers, counts = words.of(texts)
            held.append((piece.column("doc_id").to_pylist(), counts, numbers))
            size += sum(map(len, texts))
            if size >= block_bytes:
                yield from block_rows(block, words, held)
                block, size, words, held = block + 1, 0, WordNumbers(), []
        if held:
            yield from block_rows(block, words, held)

    return cut


def _encode(load: Callable[[], vocabularies.Encode], keep: int = 300_000) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces words by their ids; rows of texts pass as they are."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, known = load(), {}
        for batch in batches:
            for i, joined in enumerate(batch.column("words").to_pylist()):
                if joined is None:
                    yield batch.slice(i, 1)
                    continue
                words = [w.decode() for w in zlib.decompress(joined).split(b"\xff")]
                if len(known) > keep:
                    known = {}
                new = [w for w in words if w not in known]
                known.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in to_ids(new))))
                ids = [known[w] for w in words]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                row = batch.slice(i, 1)
                yield _row(
                    task=0, block=row.column("block")[0].as_py(), part=-1, numbers=row.column("numbers")[0].as_py(),
                    counts=_planes(lengths.astype("<u4").tobytes()), ids=_planes(b"".join(ids)),
                )

    return encode


def _assemble(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """The ids of each text of a block, from the ids of its words."""
    rows = block.select(["part", "doc_ids", "counts", "numbers", "ids"]).to_pylist()
    words = [(_whole(r["counts"]).astype(np.int64), r) for r in rows if r["part"] < 0]
    numbers = np.concatenate([np.cumsum(_unpack(r["numbers"], len(n))) for n, r in words])
    lengths = np.concatenate([n for n, _ in words])
    pool = np.concatenate([_whole(r["ids"]) for _, r in words])
    starts_of, lengths_of = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    starts_of[numbers], lengths_of[numbers] = np.cumsum(lengths) - lengths, lengths
    for r in rows:
        if r["part"] >= 0:
            counts = np.frombuffer(r["counts"], np.int64)
            at = _unpack(r["numbers"], int(counts.sum()))
            ids = gather(pool, starts_of[at], lengths_of[at])
            ends = np.concatenate([[0], np.cumsum(lengths_of[at])])[np.concatenate([[0], np.cumsum(counts)])]
            values = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([pa.array(r["doc_ids"], pa.int64()), pa.array(np.diff(ends), pa.int64()), values], ["doc_id", "n_tokens", "ids"])


def encode_texts(documents: DataFrame, load: Callable[[], vocabularies.Encode], block_bytes: int = 16 << 20) -> DataFrame:
    """``doc_id, n_tokens, ids`` of ``documents(doc_id, text)``; ``ids`` are
    little-endian unsigned 32-bit integers. ``load`` makes the word encoder
    inside a task. A null text has no ids; repeated rows each give a row."""
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = documents.select("doc_id", "text").mapInArrow(_cut(block_bytes, tasks), _MOVED_SQL)
    encoded = moved.repartition("task").mapInArrow(_encode(load), _MOVED_SQL)
    return by_key(encoded, ["block"], _assemble, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes of ``ids``, by a join of each id with the
    token table of the rank file. The table is as large as the vocabulary, so
    every task holds it."""
    names = encoded.columns

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabularies.token_bytes(rank_file)
        pool = np.frombuffer(b"".join(table), np.uint8)
        lengths = np.fromiter(map(len, table), np.int64, len(table))
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = (np.frombuffer(v.as_buffer(), "<u4") for v in part.column("ids"))
                texts = [gather(pool, starts[i], lengths[i]).tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{schema}, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every whole text of ``documents`` with the multilingual
    byte-level vocabulary, decodes the ids again, and returns the number of
    tokens and the SHA-256 of the ids and of the decoded bytes per document."""
    ranks = vocabularies.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    encoded = encode_texts(documents, lambda: vocabularies.rank_encoder(ranks))
    return decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
