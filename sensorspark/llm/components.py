"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sensorspark.sources.sinks import Workspace


def _star(links: DataFrame) -> DataFrame:
    """Per node the smaller of itself and its smallest neighbour."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(low.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """``id, component`` for every node of ``links(a, b)``, where ``component``
    is the smallest id that links lead to.

    Alternates large-star and small-star steps until the links no longer
    change. Every step writes its links to the shared folder, so a lost
    executor repeats one step at most, and nothing is collected but a count
    and a checksum.
    """

    def written(step: int, df: DataFrame) -> tuple[DataFrame, tuple]:
        seen = Observation(f"{name}_{step}")
        mark = F.bit_xor(F.xxhash64("a", "b")).alias("mark")
        df = ws.materialize(f"{name}_{step}", df.observe(seen, F.count(F.lit(1)).alias("n"), mark))
        return df, (seen.get["n"], seen.get["mark"])

    tidy = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    step = 0
    now, state = written(step, tidy)
    while state[0]:
        step += 1
        before = state
        now, state = written(step, _star(now))
        if state == before:
            break
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
