"""Short codes of vectors: each vector is cut into parts, and a part is replaced
by the index of the nearest entry of that part's codebook.

Codebooks are learned by repeated assignment and averaging. Parts are grouped
into metric trees by the anchors hierarchy: within a block of vectors, anchors
are chosen that lie far apart, each owning the parts nearest to it; from these
balls in the middle, a tree grows downwards by the same step and upwards by
joining the two balls with the smallest common one. A ball knows its centre,
radius, number of parts and their sum. In each round a ball receives the list
of entries that may be nearest to its parts, drops those that can't be, and
hands the rest down. Once a single entry is left, it owns the whole ball, and
the ball's sum and count are added without looking at its parts.

All components are whole numbers, so sums and distances are exact and the
result depends neither on the order of rows nor on how they are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

_FAR = np.iinfo(np.int64).max


def squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=-1)


@dataclass
class Ball:
    """Parts with row numbers ``rows``; ``radius2`` is the largest squared
    distance of one of them from ``center``."""

    rows: np.ndarray
    center: np.ndarray
    radius2: int
    children: tuple[Ball, ...] = ()


def _around(points: np.ndarray, rows: np.ndarray, center: np.ndarray, children: tuple[Ball, ...] = ()) -> Ball:
    return Ball(rows, center, int(squares(points[rows] - center).max()), children)


def anchor_balls(points: np.ndarray, rows: np.ndarray) -> list[Ball]:
    """About as many balls as the root of the number of rows. The next anchor
    is the part that lies furthest from its own, and takes what is nearer to it."""
    anchors = [rows[0]]
    owner, gap = np.zeros(len(rows), int), squares(points[rows] - points[rows[0]])
    while len(anchors) < len(rows) ** 0.5 and gap.max() > 0:
        new = rows[int(gap.argmax())]
        apart = squares(points[anchors] - points[new])
        # a part that is nearer to its anchor than half the way to the new one stays
        maybe = np.flatnonzero(4 * gap > apart[owner])
        to_new = squares(points[rows[maybe]] - points[new])
        taken = to_new < gap[maybe]
        owner[maybe[taken]], gap[maybe[taken]] = len(anchors), to_new[taken]
        anchors.append(new)
    return [_around(points, rows[owner == i], points[a]) for i, a in enumerate(anchors)]


def joined(points: np.ndarray, balls: list[Ball]) -> Ball:
    """Joins two balls at a time, those with the smallest common ball first."""
    centers = np.array([b.center for b in balls], float)
    radius = np.sqrt([b.radius2 for b in balls])
    size = np.sqrt(((centers[:, None] - centers) ** 2).sum(-1)) + radius[:, None] + radius
    np.fill_diagonal(size, np.inf)
    balls = list(balls)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(size.argmin()), len(size))
        rows = np.concatenate([balls[i].rows, balls[j].rows])
        balls[i] = _around(points, rows, points[rows].sum(axis=0) // len(rows), (balls[i], balls[j]))
        centers[i], radius[i] = balls[i].center, balls[i].radius2 ** 0.5
        size[j], size[:, j] = np.inf, np.inf
        new = np.sqrt(((centers - centers[i]) ** 2).sum(-1)) + radius + radius[i]
        size[i], size[:, i] = np.where(np.isinf(size[i]), np.inf, new), np.where(np.isinf(size[i]), np.inf, new)
        top = balls[i]
    return top if len(balls) > 1 else balls[0]


def metric_tree(points: np.ndarray, rows: np.ndarray, leaf: int) -> Ball:
    balls = anchor_balls(points, rows)
    if len(balls) == 1:
        return balls[0]
    return joined(points, [metric_tree(points, b.rows, leaf) if len(b.rows) > leaf and b.radius2 else b for b in balls])


def forest_row(vectors: np.ndarray, parts: int, leaf: int) -> dict[str, np.ndarray]:
    """One tree per part of the vectors, flattened: a ball's parts are the rows
    ``first`` to ``last`` of ``points``, which are in tree order."""
    n, width = len(vectors), vectors.shape[1] // parts
    out: dict[str, list] = {k: [] for k in ("part", "first", "last", "left", "right", "radius2", "centers", "sums", "order", "points")}
    for part in range(parts):
        points = vectors[:, part * width : (part + 1) * width]
        waiting, at = [(metric_tree(points, np.arange(n), leaf), part * n, -1)], 0
        while waiting:
            ball, first, parent = waiting.pop()
            here = len(out["part"])
            if parent >= 0:
                side = "left" if out["left"][parent] < 0 else "right"
                out[side][parent] = here
            for k, v in (("part", part), ("first", first), ("last", first + len(ball.rows)), ("left", -1), ("right", -1), ("radius2", ball.radius2)):
                out[k].append(v)
            out["centers"].append(ball.center)
            out["sums"].append(points[ball.rows].sum(axis=0))
            if ball.children:
                a, b = ball.children
                waiting += [(b, first + len(a.rows), here), (a, first, here)]
            else:
                out["order"].append(ball.rows)
                out["points"].append(points[ball.rows])
                at += len(ball.rows)
    flat = {k: np.concatenate(v, axis=None) for k, v in out.items()}
    return {k: v.astype(np.int64) for k, v in flat.items()}


class Forest:
    """The trees of one block, and the search for the owners of their balls."""

    def __init__(self, row: dict[str, np.ndarray], parts: int):
        self.__dict__.update(row)
        width = len(self.centers) // max(1, len(self.part))
        self.centers, self.sums = self.centers.reshape(len(self.part), width), self.sums.reshape(len(self.part), width)
        self.points = self.points.reshape(len(self.order), width)
        self.roots = np.flatnonzero(np.diff(self.part, prepend=-1))
        self.rows = len(self.order) // parts

    def owners(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls with the entry that owns each, and single parts with theirs;
        together these are all parts. Of equally near entries the first counts."""
        balls, lists = self.roots, np.ones((len(self.roots), codebooks.shape[1]), bool)
        whole, single = [], []
        while len(balls):
            part = self.part[balls]
            gap = self._distances(self.centers[balls], part, lists, codebooks)
            best = gap.argmin(axis=1)
            gap = gap - gap[np.arange(len(balls)), best][:, None]
            between = squares(codebooks[part] - codebooks[part, best][:, None]).astype(float)
            # further than the best entry from every point of the ball, with room for rounding
            worse = gap > 2 * np.sqrt(between * self.radius2[balls][:, None].astype(float)) * (1 + 1e-9) + 1
            worse |= (between == 0) & (np.arange(lists.shape[1]) != best[:, None])
            lists = lists & ~worse
            owned = lists.sum(axis=1) == 1
            whole.append((balls[owned], best[owned]))
            open_leaf = ~owned & (self.left[balls] < 0)
            if open_leaf.any():
                sizes = (self.last - self.first)[balls[open_leaf]]
                at = np.arange(sizes.sum()) + np.repeat(self.first[balls[open_leaf]] - np.cumsum(sizes) + sizes, sizes)
                gap = self._distances(self.points[at], np.repeat(part[open_leaf], sizes), np.repeat(lists[open_leaf], sizes, axis=0), codebooks)
                single.append((at, gap.argmin(axis=1)))
            inner = ~owned & ~open_leaf
            balls, lists = np.concatenate([self.left[balls[inner]], self.right[balls[inner]]]), np.concatenate([lists[inner]] * 2)
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        return *(np.concatenate(c) for c in zip(none, *whole)), *(np.concatenate(c) for c in zip(none, *single))

    @staticmethod
    def _distances(points: np.ndarray, part: np.ndarray, lists: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
        """Squared distances to the entries on each point's list."""
        out = np.full(lists.shape, _FAR)
        point, entry = np.nonzero(lists)
        out[point, entry] = squares(points[point] - codebooks[part[point], entry])
        return out

    def totals(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the parts that each entry of each part owns."""
        count, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        balls, ball_entry, at, entry = self.owners(codebooks)
        part = at // max(1, self.rows)
        np.add.at(count, (self.part[balls], ball_entry), (self.last - self.first)[balls])
        np.add.at(total, (self.part[balls], ball_entry), self.sums[balls])
        np.add.at(count, (part, entry), 1)
        np.add.at(total, (part, entry), self.points[at])
        return count, total

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector the entry of each part, and the summed squared distance."""
        balls, ball_entry, at, entry = self.owners(codebooks)
        code = np.zeros(len(self.order), np.int64)
        for first, last, e in zip(self.first[balls], self.last[balls], ball_entry):
            code[first:last] = e
        code[at] = entry
        part = np.repeat(np.arange(len(codebooks)), self.rows)
        gap = squares(self.points - codebooks[part, code])
        out, error = np.zeros((self.rows, len(codebooks)), np.uint8), np.zeros(self.rows, np.int64)
        out[self.order, part] = code
        np.add.at(error, self.order, gap)
        return out, error


_TREE = ("part", "first", "last", "left", "right", "radius2", "centers", "sums", "order", "points")


def _whole_numbers(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``, filled up with zeros to equal parts."""
    x = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1) * scale)
    if x.size and np.abs(x).max() * (4 * x.shape[1]) ** 0.5 >= 2.0**31:
        raise ValueError("a vector component is too large for exact 64-bit distances")
    return np.pad(x.astype(np.int64), ((0, 0), (0, -x.shape[1] % parts)))


def build_trees(vectors: DataFrame, parts: int, scale: int, block_rows: int, leaf: int) -> DataFrame:
    """One row per block of up to ``block_rows`` vectors of one length."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}

        def block(length: int) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held.pop(length)).combine_chunks()
            row = forest_row(_whole_numbers(rows.column("embedding").chunk(0), scale, parts), parts, leaf)
            lists = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(c).chunk(0)) for c in ("vec_id", "label")]
            trees = [pa.ListArray.from_arrays(pa.array([0, len(row[k])], pa.int32()), pa.array(row[k])) for k in _TREE]
            return pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), *lists, *trees], ["length", "vec_id", "label", *_TREE])

        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                while rows.num_rows:
                    free = block_rows - sum(b.num_rows for b in held.get(length, ()))
                    held.setdefault(length, []).append(rows.slice(0, free))
                    rows = rows.slice(free)
                    if rows.num_rows or sum(b.num_rows for b in held[length]) == block_rows:
                        yield block(length)
        for length in list(held):
            yield block(length)

    label = vectors.schema["label"].dataType.simpleString()
    trees = ", ".join(f"{k} array<long>" for k in _TREE)
    return vectors.mapInArrow(build, f"length int, vec_id array<long>, label array<{label}>, {trees}")


def _forests(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, int, Forest]]:
    for i, length in enumerate(batch.column("length").to_pylist()):
        yield i, length, Forest({k: batch.column(k)[i].values.to_numpy() for k in _TREE}, parts)


def _refined(trees: DataFrame, codebooks: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Codebooks of the next round. The Spark driver receives one number per
    codebook component, whatever the number of vectors."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((*c.shape[:2], c.shape[2] + 1), np.int64) for k, c in codebooks.items()}
        for batch in batches:
            for _, length, forest in _forests(batch, len(codebooks[batch.column("length")[0].as_py()])):
                count, total = forest.totals(codebooks[length])
                sums[length] += np.concatenate([count[..., None], total], axis=-1)
        for length, s in sums.items():
            at = np.flatnonzero(s)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), length, np.int32)), pa.array(at), pa.array(s.ravel()[at])], ["length", "place", "value"])

    found = trees.mapInArrow(add, "length int, place long, value long").groupBy("length", "place").agg(F.sum("value").alias("value"))
    sums = {k: np.zeros((*c.shape[:2], c.shape[2] + 1), np.int64) for k, c in codebooks.items()}
    for r in found.collect():
        sums[r["length"]].reshape(-1)[r["place"]] = r["value"]
    return {k: np.where(s[..., :1] > 0, s[..., 1:] // np.maximum(1, s[..., :1]), codebooks[k]) for k, s in sums.items()}


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, block_rows: int = 2048, leaf: int = 64) -> DataFrame:
    """Codes of ``vectors(vec_id, embedding, label)``: ``vec_id, label, code,
    error, codebooks_sha256``, where ``code`` has one byte per part.

    A component x counts as ``floor(scale * x)``. Rows whose vector is null or
    holds null or non-finite components are left out; repeated rows each count.
    A codebook starts as the parts of the ``entries`` smallest ``vec_id``, or of
    all if there are fewer. Vectors of another length have codebooks of their
    own, and zeros fill up a length that ``parts`` doesn't divide. No vectors
    give no rows. Components of about 2**26 and more raise an error."""
    ws = Workspace(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col("embedding").isNotNull() & finite).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    kept = kept.withColumn("length", F.size("embedding"))
    codebooks = {}
    for (length,) in kept.select("length").distinct().collect():
        first = kept.filter(F.col("length") == length).orderBy("vec_id", "embedding").limit(entries).select("embedding").collect()
        start = _whole_numbers(pa.array([r[0] for r in first], pa.list_(pa.float64())), scale, parts)
        codebooks[length] = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    trees = ws.materialize("trees", build_trees(kept, parts, scale, block_rows, leaf))
    for _ in range(rounds if codebooks else 0):
        codebooks = _refined(trees, codebooks)
    digests = {k: hashlib.sha256(",".join(map(str, c.ravel().tolist())).encode()).hexdigest() for k, c in codebooks.items()}

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, length, forest in _forests(batch, parts):
                code, error = forest.codes(codebooks[length])
                ids, labels = (batch.column(c)[i].values for c in ("vec_id", "label"))
                code = pa.array([c.tobytes() for c in code], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, labels, code, pa.array(error), pa.array([digests[length]] * len(error))], ["vec_id", "label", "code", "error", "codebooks_sha256"])

    label = kept.schema["label"].dataType.simpleString()
    return trees.mapInArrow(encode, f"vec_id long, label {label}, code binary, error long, codebooks_sha256 string")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` in hexadecimal digits, with each vector's
    error and the summed error of all vectors with the same label."""
    coded = compress(spark.read.parquet(table_path(data_dir, "embeddings")))
    coded = Workspace(spark).materialize("codes", coded)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256"
    )
