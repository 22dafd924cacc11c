"""Packing token sequences of a fixed capacity by best fit.

Lengths are whole numbers up to the capacity, so documents of one length are
interchangeable, and so are gaps of one size. The supersteps of best fit work
on such runs: documents are sorted by length and numbered within it, longest
first; each run looks for its successor, the smallest gap it fits into; the
documents of lowest rank get the gaps there are; the gaps shrink; what is left
looks for the next successor or opens new sequences. The runs of all
supersteps together say where the n-th document of each length goes, and every
task places its own documents by them. The Spark driver sees one count per
length, never a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.llm import vocabularies
from sensorspark.llm.blocks import slices
from sensorspark.llm.word_numbers import TextEncoder
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows ``length, rank, sequence, offset``: from ``rank`` on, the pieces of
    ``length`` go to consecutive sequences from ``sequence`` on, at ``offset``.
    ``counts`` holds the number of pieces per length from 1 to ``capacity``."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = heappop(gaps[gap])
            taken = min(n, left)
            placed.append((length, rank, first, capacity - gap))
            if taken < n:
                heappush(gaps[gap], (first + taken, n - taken))
            if gap > length:
                heappush(gaps[gap - length], (first, taken))
            rank, left = rank + taken, left - taken
    return np.array(placed, np.int64).reshape(-1, 4)


def widened(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Turns 16-bit ``ids`` into 32-bit ones."""
    ids = batch.column("ids")
    ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
    flat = np.frombuffer(ids.buffers()[2], np.uint8)[ends[0] : ends[-1]].view("<u2").astype("<u4")
    wide = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer((ends - ends[0]) * 2), pa.py_buffer(flat)])
    return batch.set_column(batch.schema.get_field_index("ids"), "ids", wide)


def pack(pieces: DataFrame, capacity: int, lane_rows: int = 50_000, restore: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, which hold a
    ``length`` from 1 to ``capacity``. ``pieces`` is read several times, so it
    should be a written table.

    Pieces of one length are numbered in lanes of about ``lane_rows`` rows, so
    a length that a large part of the pieces shares is spread over many tasks.
    ``restore`` is applied to the pieces after they have moved, so they can
    travel in a shorter form.
    """
    by_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = best_fit_runs(by_length, capacity)
    lanes = 1 + sum(by_length.values()) // lane_rows
    keys = [c for c in pieces.columns if c != "length"]
    laned = pieces.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(lanes)))
    earlier = Window.partitionBy("length").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    sizes = laned.groupBy("length", "_lane").count()
    bases = sizes.select("length", "_lane", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy("length", "_lane").orderBy(*keys)) - 1
    ranked = laned.withColumn("_rank", within).join(bases, ["length", "_lane"]).withColumn("_rank", F.col("_base") + F.col("_rank"))
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    stride = 1 + max(by_length.values(), default=0)
    starts, names = runs[:, 0] * stride + runs[:, 1], pieces.columns

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = restore(batch) if restore else batch
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            run = runs[np.searchsorted(starts, length * stride + rank, side="right") - 1]
            placed = [pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *placed], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def token_pieces(documents: DataFrame, load: Callable[[], vocabularies.Encode], end_id: int, capacity: int, id_bytes: int = 4) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of ``documents(doc_id, text)``.

    A document's ids end with ``end_id``; a null text has only that. Documents
    of more than ``capacity`` ids are cut, and the first piece takes what is
    over. ``ids`` are little-endian unsigned integers of ``id_bytes`` bytes."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(load())
        for part in slices(batches, "text"):
            flat, counts = encoder.ids([t or "" for t in part.column("text").to_pylist()])
            flat, sizes = np.insert(flat, np.cumsum(counts), end_id), counts + 1
            if flat.max() >= 256**id_bytes:
                raise ValueError(f"token id {flat.max()} needs more than {id_bytes} bytes")
            flat = flat.astype(f"<u{id_bytes}")
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[doc], capacity)
            ends = np.concatenate([[0], np.cumsum(length)]) * id_bytes
            ids = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
            doc_id = part.column("doc_id").take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), ids], ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(documents: DataFrame, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Packs whole texts of ``documents(doc_id, text)`` into sequences of at
    most ``capacity`` tokens of the byte-level vocabulary. One row per piece:
    its place in the document, length, token ids, and its sequence and offset
    there. Texts that are null count as empty."""
    ws = Workspace(documents.sparkSession)
    vocabulary = vocabularies.tokenizer_file("byte_bpe_50k.json")
    pieces = token_pieces(documents, lambda: vocabularies.byte_encoder(vocabulary), end_id, capacity, id_bytes=2)
    return pack(ws.materialize("pieces", pieces), capacity, lane_rows=10_000, restore=widened)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 1024 tokens, with the
    CRC-32 of each piece's ids instead of the ids."""
    packed = pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
