"""Window work on series that are too long for one task.

A series is cut into blocks of consecutive rows. Functions that look a few rows
back or ahead run within a block that also holds copies of its neighbours' edge
rows, and ranks are a row's rank in its block plus the rows of earlier blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def with_margins(df: DataFrame, position: Column, size: int, before: int, after: int) -> DataFrame:
    """Adds ``_block``, the number of a row's block of ``size`` positions, and
    copies of the ``before`` rows in front of each block and the ``after`` rows
    behind it. ``_own`` is false for the copies. ``position`` counts the rows of
    a series from 0 without gaps."""
    own = F.floor(position / size)
    first, last = F.greatest(F.lit(0), F.floor((position - after) / size)), F.floor((position + before) / size)
    cut = df.withColumn("_at", own).withColumn(BLOCK, F.explode(F.sequence(first, last)))
    return cut.withColumn("_own", F.col("_at") == F.col(BLOCK)).drop("_at")


def without_margins(df: DataFrame) -> DataFrame:
    """Drops the copies; ``_block`` stays."""
    return df.filter("_own").drop("_own")


def ranked(df: DataFrame, keys: Sequence[str], ts: str, rank: str, total: str) -> DataFrame:
    """Adds a row's rank in time order within its key, from 1, and the key's
    number of rows. ``_block`` has to ascend with ``ts``. The input is read
    twice, so it should be a written table."""
    sizes = df.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    # one row per block from here on
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias(total))
    within = F.row_number().over(Window.partitionBy(*keys, BLOCK).orderBy(ts))
    return df.withColumn(rank, within).join(sizes, [*keys, BLOCK]).withColumn(rank, F.col(rank) + F.col("_before")).drop("_before")
