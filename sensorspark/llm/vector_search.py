"""Nearest neighbours by multiprobe hashing with p-stable projections.

For the largest inner product all vectors get one more component that brings
them to equal length, and queries are scaled to it; the nearest vector is then
the one at the smallest distance. Each table cuts a few Gaussian projections
into cells. A query knows with what probability a neighbour lies in each cell
and visits the cells in that order, until the probabilities add up to the
wanted success. How close its neighbours are at least, it knows from a sample.
What the tables find is merged and ranked by the exact inner product of the
original vectors. A query that found less than the sample alone holds is
compared with all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.blocks import by_key
from sensorspark.llm.vector_dedup import matrix, valid_vectors
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

_FOUND = "query_id long, ids array<long>, scores array<double>"


@dataclass
class StableTables:
    """``projections`` per table; cell boundaries are ``width`` apart, moved by
    ``shift``; the outermost of ``cells`` cells per projection are open."""

    projections: np.ndarray
    shift: np.ndarray
    width: float
    cells: int
    longest: float

    @classmethod
    def draw(cls, dimensions: int, longest: float, tables: int, projections: int, cells: int = 4, width: float = 0.7, seed: int = 3) -> StableTables:
        rng = np.random.default_rng(seed)
        shift = rng.uniform(-0.5, 0.5, (tables, projections)) * width
        return cls(rng.normal(size=(tables, projections, dimensions + 1)), shift, width, cells, longest)

    def _project(self, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        scaled = np.column_stack([vectors, extra]) / self.longest
        return np.einsum("tpd,nd->ntp", self.projections, scaled)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        cell = np.floor((self._project(vectors, rest) + self.shift) / self.width).astype(np.int64) + self.cells // 2
        return np.clip(cell, 0, self.cells - 1) @ self.cells ** np.arange(self.shift.shape[1])

    def chances(self, queries: np.ndarray, closeness: np.ndarray) -> np.ndarray:
        """The probability of each bucket of each table to hold a vector whose
        cosine with the query is the query's ``closeness``."""
        length = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        at = self._project(queries / length * self.longest, np.zeros(len(queries))) * closeness[:, None, None]
        edges = (np.arange(1, self.cells) - self.cells // 2) * self.width
        z = (edges - self.shift[None, :, :, None] - at[..., None]) / np.sqrt(np.maximum(1e-6, 1 - closeness**2))[:, None, None, None]
        below = 0.5 * (1 + np.tanh(math.sqrt(2 / math.pi) * (z + 0.044715 * z**3)))
        ends = [np.zeros_like(below[..., :1]), below, np.ones_like(below[..., :1])]
        cell = np.diff(np.concatenate(ends, axis=-1), axis=-1)
        out = cell[:, :, 0]
        for p in range(1, cell.shape[2]):
            out = (cell[:, :, p, :, None] * out[:, :, None, :]).reshape(len(queries), cell.shape[1], -1)
        return out


def visited(chances: np.ndarray, success: float) -> np.ndarray:
    """Marks the buckets that are visited: the likeliest ones first, until
    ``success`` is reached in each table."""
    order = np.argsort(-chances, axis=-1, kind="stable")
    ranked = np.take_along_axis(chances, order, axis=-1)
    before = np.cumsum(ranked, axis=-1) - ranked
    out = np.zeros(chances.shape, bool)
    np.put_along_axis(out, order, before < success, axis=-1)
    return out


def nearest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _search(rows: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    ids, query, vectors = rows.column("id").to_numpy(), rows.column("query").to_numpy(), matrix(rows.column("embedding"))
    x, x_ids, q, q_ids = vectors[~query], ids[~query], vectors[query], ids[query]
    if not len(x) or not len(q):
        return
    found: list[tuple] = []
    for at in range(0, len(q), 256):
        rough = q[at : at + 256] @ x.T
        least = np.partition(rough, max(0, len(x) - k - 1), axis=1)[:, max(0, len(x) - k - 1)]
        for i, (line, low) in enumerate(zip(rough, least), at):
            near = np.flatnonzero((line >= low - 1e-9 * (1 + abs(low))) & (x_ids != q_ids[i]))
            # products of matrices may differ in the last digit for equal vectors, this sum doesn't
            scores = (x[near] * q[i]).sum(axis=1)
            best = nearest(x_ids[near], scores, k)
            found.append((q_ids[i], x_ids[near][best], scores[best]))
    types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["query_id", "ids", "scores"])


def _merge(rows: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    ids, scores = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "scores"))
    ids, first = np.unique(ids, return_index=True)
    best = nearest(ids, scores[first], k)
    n = len(best)
    columns = [np.full(n, rows.column("query_id")[0].as_py()), np.arange(1, n + 1, dtype=np.int32), ids[best], scores[first][best]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 2, projections: int = 3, success: float = 0.97, sample: int = 5000, block_rows: int = 4000) -> DataFrame:
    """``query_id, rank, vec_id, score``: per query the ``k`` vectors found with
    the largest inner product, without the query itself, ties to the smaller id.

    Both inputs hold ``vec_id, embedding``. How close a query's neighbours are
    at least is taken from ``sample`` vectors; all vectors are indexed. Vectors
    that are null, zero, not finite or of an unusual length take no part.
    """
    ws = Workspace(vectors.sparkSession)
    valid, asked = (valid_vectors(df.select("vec_id", "embedding")) for df in (vectors, queries))
    usual = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid, asked = (df.filter(F.size("embedding") == usual["n"]) for df in (valid, asked))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = math.sqrt(valid.agg(F.max(squares)).first()[0]) * (1 + 1e-9)
    seen = valid.orderBy(F.xxhash64("vec_id")).limit(max(sample, k + 1)).toArrow()
    seen_ids, seen = seen.column("vec_id").to_numpy(), matrix(seen.column("embedding"))
    index = StableTables.draw(usual["n"], longest, tables, projections)
    each = 1 - (1 - success) ** (1 / tables)

    def expected(queries: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many neighbours each query has at least, up to ``k``, and the
        score that the last of them reaches at least."""
        scores = np.where(ids[:, None] == seen_ids, -np.inf, queries @ seen.T)
        n = np.minimum(k, np.isfinite(scores).sum(axis=1))
        ranked = -np.sort(-scores, axis=1)
        return n, ranked[np.arange(len(n)), np.maximum(n, 1) - 1]

    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                n, least = expected(matrix(part.column("embedding")), part.column("vec_id").to_numpy())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(n), pa.array(least)], ["vec_id", "embedding", "n", "least"])

    def place(query: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    part = batch.slice(at, 512)
                    rows = matrix(part.column("embedding"))
                    if query:
                        closeness = part.column("least").to_numpy() / longest / np.sqrt((rows**2).sum(axis=1))
                        row, table, key = np.nonzero(visited(index.chances(rows, np.clip(closeness, 0, 0.999)), each))
                    else:
                        keys = index.keys(rows)
                        row, table, key = np.repeat(np.arange(len(keys)), tables), np.tile(np.arange(tables), len(keys)), keys.ravel()
                    took = part.select(["vec_id", "embedding"]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(table.astype(np.int32)), pa.array(key), pa.array(np.full(len(row), query)), *took.columns], ["table", "key", "query", "id", "embedding"])

        return run

    schema = f"table int, key long, query boolean, id long, embedding {valid.schema['embedding'].dataType.simpleString()}"
    placed = ws.materialize("index", valid.mapInArrow(place(False), schema))
    sizes = placed.groupBy("table", "key").agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("parts"))
    sizes = ws.materialize("sizes", sizes)
    stored = placed.join(sizes, ["table", "key"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    asked = ws.materialize("queries", asked.mapInArrow(expect, f"vec_id long, embedding {asked.schema['embedding'].dataType.simpleString()}, n long, least double"))

    def look_up(stored: DataFrame, probes: DataFrame) -> DataFrame:
        probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        found = by_key(stored.unionByName(probes), ["table", "key", "part"], lambda rows: _search(rows, k), _FOUND)
        return by_key(found, ["query_id"], lambda rows: _merge(rows, k), "query_id long, rank int, vec_id long, score double")

    found = ws.materialize("found", look_up(stored, asked.mapInArrow(place(True), schema).join(sizes, ["table", "key"])))
    reached = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("found"), F.min("score").alias("last"))
    short = F.coalesce("found", F.lit(0)) < F.col("n")
    short |= F.col("last") < F.col("least") - 1e-9 * (1 + F.abs("least"))
    lacking = ws.materialize("lacking", asked.join(reached, "vec_id", "left").filter(short).select(F.lit(True).alias("query"), F.col("vec_id").alias("id"), "embedding"))
    if lacking.isEmpty():
        return found
    # every vector is in one bucket of the first table
    more = look_up(stored.filter("table = 0"), lacking.crossJoin(F.broadcast(sizes.filter("table = 0"))))
    return found.join(lacking.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(more)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector of ``embeddings``."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return search(vectors, vectors.filter("vec_id % 20 = 0"))
