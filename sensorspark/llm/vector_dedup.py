"""Near-duplicate vectors by iterative quantisation.

A rotation is learnt so that the signs of the rotated coordinates are balanced
and close to the coordinates themselves. The signs are a binary code. Vectors
at a small angle differ in few bits, so some group of 8 bits is equal in both;
each group is the key of a table. Vectors that meet in a table are compared by
the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.blocks import by_key, pair_blocks
from sensorspark.llm.components import connected_components
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

KEY_BITS = 8


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_rotation(units: np.ndarray, steps: int = 40, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The centre and the rotation of iterative quantisation: alternately takes
    the signs of the rotated vectors and the rotation that brings the vectors
    closest to them."""
    centre = units.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov((units - centre).T) if len(units) > 1 else np.eye(units.shape[1]))
    projected = (units - centre) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (u @ v).T
    return centre, axes @ turn


def table_bits(dimensions: int, tables: int, seed: int = 11) -> np.ndarray:
    """The bits of each table's key. The first tables divide the code; more
    tables divide other orders of it."""
    rng, rows = np.random.default_rng(seed), []
    width = min(KEY_BITS, dimensions)
    while len(rows) < tables:
        order = np.arange(dimensions) if not rows else rng.permutation(dimensions)
        rows.extend(order[: dimensions // width * width].reshape(-1, width))
    return np.array(rows[:tables])


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has only finite components, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.filter(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _compare(rows: pa.Table, least: float) -> Iterator[pa.RecordBatch]:
    """Per vector of a bucket's block the number of vectors linked here first,
    and a link to the smallest id that its links reach within the block."""
    table, same = rows.column("table")[0].as_py(), rows.column("lo")[0] == rows.column("hi")[0]
    ids, copies, block = (rows.column(c).to_numpy() for c in ("id", "copies", "block"))
    units, keys = unit_rows(matrix(rows.column("embedding"))), matrix(rows.column("keys"))
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    if not same:
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    a, b = a[new], b[new]
    if not len(a):
        return
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    np.add.at(links, a, copies[b])
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        if (lower == root).all():
            break
        root = lower
    some = links > 0
    yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, root)], ["id", "links", "root"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, tables: int = 12, sample: int = 10_000, block_rows: int = 2000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of ``vectors(vec_id, embedding,
    label)``.

    Vectors of one label are linked from ``cosine`` on. The rotation is learnt
    on up to ``sample`` vectors; all vectors are in the tables. With a cosine
    of 0.98 a code of 64 bits differs in about 4, and a pair shares none of 12
    keys in about 1 of 1,000 cases. Vectors that are null, zero, not finite or
    of an unusual length, or have no label, are linked with nothing. Equal
    vectors are one class, compared once.
    """
    ws = Workspace(vectors.sparkSession)
    valid = valid_vectors(vectors.filter("label is not null").select("vec_id", "label", "embedding"))
    lengths = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if lengths is None:
        return alone
    usual = valid.filter(F.size("embedding") == lengths["n"]).withColumn("digest", F.sha2(F.to_binary(F.concat_ws(",", "embedding"), F.lit("utf-8")), 256))
    seen = usual.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").toArrow()
    centre, turn = fit_rotation(unit_rows(matrix(seen.column("embedding"))))
    bits = table_bits(len(centre), tables)

    classes = ws.materialize("classes", usual.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = (unit_rows(matrix(batch.column("embedding"))) - centre) @ turn >= 0
                keys = signs[:, bits] @ (1 << np.arange(bits.shape[1]))
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, len(bits), dtype=np.int32), keys.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    firsts = usual.join(classes.select(F.col("id").alias("vec_id"), "copies"), "vec_id").dropDuplicates(["vec_id"])
    firsts = firsts.select(F.col("vec_id").alias("id"), "copies", "label", "embedding")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in firsts.schema.fields)
    coded = ws.materialize("coded", firsts.mapInArrow(code, f"{schema}, keys array<int>"))
    placed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    sizes = ws.materialize("sizes", placed.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1"))
    pairs = by_key(pair_blocks(placed, bucket, "id", sizes, block_rows), [*bucket, "lo", "hi"], lambda rows: _compare(rows, cosine), "id long, links long, root long")
    pairs = ws.materialize("links", pairs)
    found = connected_components(pairs.select(F.col("id").alias("a"), F.col("root").alias("b")), ws, "components")

    links = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    result = classes.join(links, "id", "left").join(found, "id", "left")
    result = ws.materialize("result", result.select("label", "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    member = usual.select("vec_id", "label", "digest").join(result, ["label", "digest"])
    member = member.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    rest = alone.join(usual.select("vec_id"), "vec_id", "left_anti")
    return member.union(rest)


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates of the ``embeddings`` table: vectors of one label with a
    cosine of at least 0.98."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
