"""Moving Arrow data through tasks in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose ``text`` values hold about
    ``max_bytes``; a longer value is a slice of its own."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        if not len(column):
            continue
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        start = 0
        while start < len(column):
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), len(column))
            yield batch.slice(start, stop - start)
            start = stop


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups consecutive rows with equal ``keys``. The caller bounds a
    group's size; the input has to be sorted by the keys within partitions."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def by_key(df: DataFrame, keys: list[str], run: Callable[[pa.Table], Iterable[pa.RecordBatch]], schema: str | StructType, order: tuple[str, ...] = ()) -> DataFrame:
    """Applies ``run`` to each group of equal ``keys`` in one sorted pass per
    partition, without the set-up time of a separate Python call per group."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, keys):
            yield from run(group)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(apply, schema)


def pair_blocks(df: DataFrame, keys: list[str], row_id: str, sizes: DataFrame, block_rows: int) -> DataFrame:
    """Splits large groups for comparison of all their pairs in bounded tasks.

    ``sizes`` holds ``n`` per group. A group of up to ``block_rows`` rows is
    one task. A larger one is cut into blocks, and each pair of blocks meets in
    a task of its own: ``block`` is the row's block, ``lo`` and ``hi`` name the
    pair. No pair of rows is left out.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block_rows))).cast("int")
    cut = df.join(sizes, keys).withColumn("_parts", parts)
    cut = cut.withColumn("block", F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return cut.select("*", F.least("block", "_other").alias("lo"), F.greatest("block", "_other").alias("hi")).drop("n", "_parts", "_other")


def possible_matches(df: DataFrame, key: str, wanted: DataFrame, words: int = 1 << 19) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in the one column of ``wanted``:
    all that are, and few others. A join that follows then moves only these.

    The wanted keys are bits of a map of at most ``words`` 64-bit words, which
    every task gets whole. With more keys than the map has room for, more other
    rows stay, but no wanted one is lost.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(64 * words))
    bit = lambda column: (place(column) % 64).cast("int")
    word = lambda column: F.floor(place(column) / 64).alias("_word")
    marks = wanted.select(word(wanted.columns[0]), F.call_function("shiftleft", F.lit(1).cast("long"), bit(wanted.columns[0])).alias("_bit"))
    marks = marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    near = df.withColumn("_word", word(key)).join(F.broadcast(marks), "_word")
    return near.filter(F.getbit("_bits", bit(key)) == 1).select(*df.columns)
