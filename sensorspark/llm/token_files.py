"""Token id files: all ids of a run of documents in one array, with the
document boundaries and document ids in Elias-Fano form.

Elias-Fano stores n ascending values below u in about 2 + log2(u / n) bits
each: the low bits as they are, the high bits as gaps in unary. The position of
every 256th one in the unary part is noted, so any boundary is found by
reading a few bytes, without a table of 64-bit offsets.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.llm import vocabularies
from sensorspark.llm.binary_files import read_files, write_files
from sensorspark.llm.blocks import slices
from sensorspark.llm.word_numbers import TextEncoder
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

_EVERY = 256
_MAGIC = b"TOKENEF1"
#: magic, order of the file, documents, ids, bytes per id, documents without an id
_HEAD = "<8sqqqBq"
_LIST = "<qqBq"


@dataclass
class EliasFano:
    """An ascending sequence of integers."""

    base: int
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        base = int(values[0]) if len(values) else 0
        v = (values.astype(np.int64) - base).astype(np.uint64)
        span = int(v[-1]) + 1 if len(v) else 1
        low_bits = max(0, (span // max(1, len(v))).bit_length() - 1)
        bits = (v[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(v))
        unary = np.zeros(int(ones[-1]) + 1 if len(v) else 0, np.uint8)
        unary[ones] = 1
        return cls(base, len(v), low_bits, np.packbits(bits.astype(np.uint8).ravel()), np.packbits(unary), ones[::_EVERY].astype(np.uint32))

    def _lows(self, first: int, last: int) -> np.ndarray:
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[a // 8 : -(-b // 8)])[a % 8 : a % 8 + b - a].reshape(last - first, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value, read from the nearest mark before it."""
        mark = int(self.marks[i // _EVERY])
        end = int(self.marks[i // _EVERY + 1]) + 1 if i // _EVERY + 1 < len(self.marks) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[mark // 8 : -(-end // 8)])[mark % 8 :])
        high = mark + int(ones[i % _EVERY]) - i
        return self.base + (high << self.low_bits) + int(self._lows(i, i + 1)[0])

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.count)
        return self.base + (high << self.low_bits) + self._lows(0, self.count)

    def to_bytes(self) -> bytes:
        head = struct.pack(_LIST, self.base, self.count, self.low_bits, len(self.high))
        return b"".join([head, self.low.tobytes(), self.high.tobytes(), self.marks.astype("<u4").tobytes()])

    @classmethod
    def read(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """The sequence at the start of ``data``, and what follows it."""
        base, count, low_bits, high = struct.unpack_from(_LIST, data)
        sizes = [-(-count * low_bits // 8), high, 4 * -(-count // _EVERY)]
        at = struct.calcsize(_LIST) + np.cumsum([0, *sizes])
        low, high_part, marks = (data[a:b] for a, b in zip(at, at[1:]))
        return cls(base, count, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high_part, np.uint8), np.frombuffer(marks, "<u4")), data[at[-1] :]


def file_bytes(order: int, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray, id_bytes: int) -> bytes:
    """A token file; documents without an id come first."""
    unnamed = sum(d is None for d in doc_ids)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    head = struct.pack(_HEAD, _MAGIC, order, len(doc_ids), len(ids), id_bytes, unnamed)
    return b"".join([head, EliasFano.of(np.array(doc_ids[unnamed:], np.int64)).to_bytes(), EliasFano.of(bounds).to_bytes(), ids.astype(f"<u{id_bytes}").tobytes()])


@dataclass
class TokenFile:
    """A token file in memory; ``document(i)`` reads one document's ids."""

    order: int
    unnamed: int
    names: EliasFano
    bounds: EliasFano
    ids: np.ndarray

    @classmethod
    def read(cls, content: bytes) -> TokenFile:
        data = memoryview(content)
        magic, order, _, n_ids, id_bytes, unnamed = struct.unpack_from(_HEAD, data)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        names, rest = EliasFano.read(data[struct.calcsize(_HEAD) :])
        bounds, rest = EliasFano.read(rest)
        return cls(order, unnamed, names, bounds, np.frombuffer(rest, f"<u{id_bytes}", n_ids))

    def doc_ids(self) -> list[int | None]:
        return [None] * self.unnamed + self.names.values().tolist()

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.bounds.select(i) : self.bounds.select(i + 1)]


def write_token_files(
    documents: DataFrame, path: str, load: Callable[[], vocabularies.Encode], end_id: int, vocabulary: int, file_ids: int = 8 << 20
) -> None:
    """Encodes ``documents(doc_id, text)``, ends each document with ``end_id``
    and writes the ids in ascending order of ``doc_id``, in files of about
    ``file_ids`` ids. A null text is empty."""
    id_bytes = 2 if vocabulary <= 1 << 16 else 4

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, order = TextEncoder(load()), TaskContext.get().partitionId() << 32
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        size = 0

        def file() -> pa.RecordBatch:
            content = file_bytes(order, names, np.concatenate(lengths), np.concatenate(ids), id_bytes)
            return pa.RecordBatch.from_pydict({"content": [content]})

        for piece in slices(batches, "text"):
            flat, counts = encoder.ids([t or "" for t in piece.column("text").to_pylist()])
            ids.append(np.insert(flat, np.cumsum(counts), end_id).astype(f"<u{id_bytes}"))
            lengths.append(counts + 1)
            names.extend(piece.column("doc_id").to_pylist())
            size += len(ids[-1])
            if size >= file_ids:
                yield file()
                names, ids, lengths, size, order = [], [], [], 0, order + 1
        if names:
            yield file()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_files(ordered.mapInArrow(pack, "content binary"), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, place, doc_id, start, n_tokens, ids_crc32`` per document:
    ``file`` orders the files, ``start`` counts from the file's first id, and
    the checksum is that of the ids as little-endian unsigned 32-bit integers."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                f = TokenFile.read(content.as_buffer())
                bounds = f.bounds.values()
                sums = [zlib.crc32(f.ids[a:b].astype("<u4")) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                columns = [np.full(len(sums), f.order), np.arange(len(sums)), pa.array(f.doc_ids(), pa.int64()), bounds[:-1], np.diff(bounds), np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["file", "place", "doc_id", "start", "n_tokens", "ids_crc32"])

    schema = "file long, place long, doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_files(spark, path).select("content").mapInArrow(unpack, schema)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of every whole text of ``documents`` (lower-case
    vocabulary, end id 1) to token files, and returns from these files each
    document's place in the whole sequence, its length and its checksum."""
    ws = Workspace(spark)
    vocabulary = vocabularies.tokenizer_file("word_bpe_49k.json")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_files(documents, ws.path("tokens"), lambda: vocabularies.word_end_encoder(vocabulary), end_id=1, vocabulary=49_408)
    found = ws.materialize("index", read_token_files(spark, ws.path("tokens")))
    # one row per file, so this running sum over all files is small
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return found.join(files, "file").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
