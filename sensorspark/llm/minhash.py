"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles. Of each of 128 hash functions the
smallest value over the set is taken. Bands of these minima give candidates;
two low bits of every minimum, packed into four integers, then estimate their
similarity by counting equal bits, corrected for bits that are equal by
chance; and pairs that may reach the threshold are confirmed on the full sets.

Work never grows with the square of a group of copies. Equal sets are one
class from the start. A bucket first compares its members with its smallest
one only, which links nearly all of a group. Then only members of a bucket
that are still in different components are compared with each other, in
blocks of bounded size, so that no link between components is lost. Their
signatures meet first, and texts are moved only for possible partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm.blocks import by_key, possible_matches, slices
from sensorspark.llm.components import connected_components
from sensorspark.llm.text_bytes import Powers, find_words, mix
from sensorspark.llm.word_numbers import gather
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

#: Hash functions, and bits kept of each minimum.
HASHES, BITS = 128, 2
_LONGS = HASHES * BITS // 64
_ODD_BITS = 0x5555555555555555
#: Shingles per document that a task is laid out for; longer ones make smaller blocks.
BLOCK_SHINGLES = 2000


def band_rows(similarity: float, missed: float = 1e-4) -> int:
    """Most minima per band with which a pair at the threshold shares no band
    with a probability of at most ``missed``."""
    return max(r for r in range(1, 17) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= missed)


def least_equal(similarity: float) -> int:
    """How many kept values of a pair at the threshold are equal at least, but
    for 5.5 standard deviations. Unequal minima agree in their low bits with a
    chance of 1 in ``2**BITS``."""
    p = similarity + (1 - similarity) / 2**BITS
    return math.floor(HASHES * p - 5.5 * math.sqrt(HASHES * p * (1 - p)))


def shingle_sets(texts: pa.Array, size: int, powers: Powers) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words. Fewer
    words are one shingle as a whole; a text without words has none."""
    words = find_words(texts, powers)
    hashes = words.hashes()
    weights = mix(np.arange(1, size + 1, dtype=np.uint64))
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for j in range(size):
        runs += hashes[j : j + len(runs)] * (weights[j] | np.uint64(1))
    runs = mix(runs)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= size or a == b:
            yield np.unique(runs[a : max(a, b - size + 1)])
        else:
            yield mix(np.array([(hashes[a:b] * (weights[: b - a] | np.uint64(1))).sum() + np.uint64(b - a)], np.uint64))


def signatures(documents: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands, bits``; equal sets have equal
    ``set_a, set_b``."""
    rows = band_rows(similarity)
    bands = HASHES // rows

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        factors = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)) | np.uint64(1)
        shift = (np.arange(32, dtype=np.uint64) * np.uint64(BITS))[None, :]
        for part in slices(batches, "text"):
            sizes, ids = [], []
            least = np.full((part.num_rows, HASHES), np.iinfo(np.uint64).max, np.uint64)
            for i, hashes in enumerate(shingle_sets(part.column("text"), shingle, powers)):
                sizes.append(len(hashes))
                ids.append((mix(hashes).sum(dtype=np.uint64), mix(hashes ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)))
                for at in range(0, len(hashes), 512):
                    np.minimum(least[i], (hashes[at : at + 512, None] * factors).min(axis=0), out=least[i])
            least = mix(least)
            weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
            keys = mix((least[:, : bands * rows].reshape(-1, bands, rows) * weights).sum(axis=2, dtype=np.uint64))
            kept = ((least & np.uint64(2**BITS - 1)).reshape(-1, _LONGS, 32) << shift).sum(axis=2, dtype=np.uint64)
            lists = lambda m: pa.ListArray.from_arrays(np.arange(0, m.size + 1, m.shape[1], dtype=np.int32), m.view(np.int64).ravel())
            sets = np.array(ids, np.uint64).reshape(-1, 2).view(np.int64)
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets[:, 0]), pa.array(sets[:, 1]), lists(keys), lists(kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def _equal_values(a: str, b: str) -> Column:
    """How many kept values of two signatures are equal."""
    unequal = F.lit(0)
    for i in range(_LONGS):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        unequal += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_ODD_BITS)))
    return F.lit(HASHES) - unequal


def confirm(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs(a, part, b)`` whose full shingle sets share at least
    ``percent`` percent of their union.

    The pairs of one ``a`` are dealt to tasks by ``part``. The text of ``a`` goes
    once to each part and is followed there by those of its partners, of which
    a task holds one slice at a time.
    """

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held = Powers(), np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices([batch], "text"):
                linked = []
                same = pc.equal(part.column("a"), part.column("b")).to_pylist()
                for first, own in zip(same, shingle_sets(part.column("text"), shingle, powers)):
                    if first:
                        held = own
                    shared = 0 if first else len(np.intersect1d(held, own, assume_unique=True))
                    linked.append(not first and 100 * shared >= percent * (len(held) + len(own) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    firsts = pairs.select("a", "part").distinct().withColumn("b", F.col("a"))
    rows = pairs.select("a", "part", "b").union(firsts.select("a", "part", "b"))
    texts = possible_matches(texts, "doc_id", pairs.select("a").union(pairs.select("b")))
    rows = rows.join(texts.select(F.col("doc_id").alias("b"), "text"), "b").select("a", "part", "b", "text")
    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return rows.mapInArrow(check, "a long, b long")


def _meetings(placed: DataFrame, block_rows: int) -> DataFrame:
    """Deals the members of buckets that hold several components to tasks, so
    that all pairs from different components meet.

    Members of a bucket's largest component need not meet each other. They are
    cut into blocks numbered from -1 down, the others into blocks from 0 up, and
    ``lo`` and ``hi`` name the two blocks that meet in a task. So a large group
    of copies is moved once for each block of the others, not once for each
    block of its own. A small bucket is a single block.
    """
    groups = placed.groupBy("band", "key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    largest = F.max(F.struct("n", "component", "size")).alias("main")
    sums = groups.groupBy("band", "key").agg(F.count("*").alias("components"), F.sum("n").alias("n"), F.sum("size").alias("size"), largest)
    blocks = lambda n, size: F.greatest(F.ceil(n / F.lit(block_rows)), F.ceil(size / F.lit(block_rows * BLOCK_SHINGLES))).cast("int")
    single = blocks(F.col("n"), F.col("size")) == 1
    divided = sums.filter("components > 1").select(
        "band", "key", F.col("main.component").alias("main"),
        F.when(single, 0).otherwise(blocks(F.col("main.n"), F.col("main.size"))).alias("mains"),
        F.when(single, 1).otherwise(blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size"))).alias("others"),
    )
    of_main = (F.col("component") == F.col("main")) & (F.col("mains") > 0)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    rows = placed.join(divided, ["band", "key"]).withColumn("block", F.when(of_main, -1 - dealt("mains")).otherwise(dealt("others")))
    other = F.explode(F.sequence(F.when(of_main, 0).otherwise(-F.col("mains")), F.col("others") - 1))
    rows = rows.withColumn("other", other)
    return rows.select("band", "key", "id", "bits", "component", "block", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))


class _Bucket:
    """Signatures of the documents that meet in a pair of blocks of a bucket."""

    def __init__(self, rows: pa.Table, least: int) -> None:
        self.ids, self.component, self.block = (rows.column(c).to_numpy() for c in ("id", "component", "block"))
        self.band, self.same = rows.column("band")[0].as_py(), rows.column("lo")[0] == rows.column("hi")[0]
        flat = lambda name: rows.column(name).combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1)
        self.bits, self.bands, self.least = flat("bits").view(np.uint64), flat("bands"), least

    def partners(self, i: int, component: np.ndarray) -> np.ndarray:
        """Later rows of other components that may reach the threshold with row
        ``i`` and share no earlier band with it."""
        j = np.arange(i + 1, len(self.ids))
        j = j[(component[j] != component[i]) & (self.same | (self.block[j] != self.block[i]))]
        x = self.bits[j] ^ self.bits[i]
        j = j[HASHES - np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(_ODD_BITS)).sum(axis=1) >= self.least]
        return j[~(self.bands[j, : self.band] == self.bands[i, : self.band]).any(axis=1)]


def _with_partners(rows: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """The rows that have a possible partner, so that only their texts are moved."""
    bucket = _Bucket(rows, least)
    needed = np.zeros(len(bucket.ids), bool)
    for i in range(len(needed) - 1):
        j = bucket.partners(i, bucket.component)
        needed[j] = True
        needed[i] |= len(j) > 0
    if needed.any():
        yield from rows.filter(pa.array(needed)).to_batches()


def _links_across(rows: pa.Table, shingle: int, percent: int, least: int, powers: Powers) -> Iterator[pa.RecordBatch]:
    """Links between the components that meet in a pair of blocks of a bucket.

    Each pair of documents is compared on their full sets in the first band
    that they share, unless links found before have joined their components.
    """
    bucket = _Bucket(rows, least)
    ids, component = bucket.ids, bucket.component.copy()
    sets = [s for part in slices(rows.to_batches(), "text") for s in shingle_sets(part.column("text"), shingle, powers)]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark, found = np.zeros(len(known), bool), []
    for i in range(len(ids) - 1):
        j = bucket.partners(i, component)
        if not len(j):
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        mark[own] = True
        shared = np.add.reduceat(mark[gather(flat, starts[j], sizes[j])].astype(np.int64), np.cumsum(sizes[j]) - sizes[j])
        mark[own] = False
        for k in j[100 * shared >= percent * (sizes[i] + sizes[j] - shared)].tolist():
            if component[k] != component[i]:
                found.append((ids[i], ids[k]))
                component[component == component[k]] = component[i]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], pa.int64()) for n in (0, 1)], ["a", "b"])


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80, block_rows: int = 500) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of ``documents(doc_id, text)``.

    Words are lower-cased (A-Z) and separated by ASCII white space. Documents
    are linked if their sets share at least ``percent`` percent of their union;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the document with that id. Documents without words, or with a null text,
    stay alone. ``documents`` is read more than once.
    """
    ws = Workspace(documents.sparkSession)
    least = least_equal(percent / 100)
    signed = ws.materialize("signatures", signatures(documents, shingle, percent / 100))
    some = signed.filter("n_shingles > 0")
    classes = ws.materialize("classes", some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")))
    first = some.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    first = first.select(F.col("doc_id").alias("id"), "n_shingles", "bands", "bits")
    banded = first.select("id", "n_shingles", "bits", F.posexplode("bands").alias("band", "key"))
    buckets = ws.materialize("buckets", banded.groupBy("band", "key").agg(F.min("id").alias("center"), F.count("*").alias("n")).filter("n > 1"))
    shared = ws.materialize("shared", banded.join(buckets, ["band", "key"]))

    texts = documents.select("doc_id", "text")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / F.lit(block_rows))).cast("int").alias("part")
    spokes = shared.filter("id <> center").select(F.col("center").alias("a"), part, F.col("id").alias("b"), "bits")
    spokes = spokes.dropDuplicates(["a", "b"])
    centers = spokes.select("a", "part").distinct().join(first.select(F.col("id").alias("a"), F.col("bits").alias("center_bits")), "a")
    spokes = spokes.join(centers, ["a", "part"]).filter(_equal_values("bits", "center_bits") >= least)
    spokes = ws.materialize("spokes", spokes.select("a", "part", "b"))
    links = ws.materialize("links", confirm(spokes, texts, shingle, percent))
    joined = connected_components(links, ws, "spoke_components")

    placed = shared.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = ws.materialize("placed", placed.select("band", "key", "id", "n_shingles", "bits", "component"))
    members = _meetings(placed, block_rows).join(first.select("id", "bands"), "id")
    task = ["band", "key", "lo", "hi"]
    members = by_key(members, task, lambda rows: _with_partners(rows, least), members.schema)
    members = ws.materialize("members", members)
    members = members.join(possible_matches(texts, "doc_id", members.select("id")).withColumnRenamed("doc_id", "id"), "id")
    powers = Powers()
    across = lambda rows: _links_across(rows, shingle, percent, least, powers)
    more = by_key(members, task, across, "a long, b long")
    found = connected_components(links.union(more), ws, "components")

    component = classes.join(found, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = ws.materialize("class_components", component)
    out = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(component, ["set_a", "set_b"], "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates of the ``documents`` table: sets of three-word shingles
    that share at least 85 percent of their union."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), shingle=3, percent=85)
