"""Resampling, the rebased clock and time-bucket roll-ups."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorspark.functions.columns import nan_to_null
from sensorspark.schema import CHANNEL_RAW, CHANNELS, CONTEXT_MEANS, CONTEXT_RAW, REBASE_ORIGIN, STEP_SECONDS


def resample_wide(
    timed: DataFrame,
    keys: Sequence[str] = ("device_id",),
    ts: str = "timestamp_raw",
    every: str = "5 minutes",
    context: Sequence[str] = CONTEXT_RAW,
    context_names: Sequence[str] = CONTEXT_MEANS,
    channels: Sequence[str] = CHANNEL_RAW,
    channel_names: Sequence[str] = CHANNELS,
    bucket_col: str = "t5",
) -> DataFrame:
    """Means per key and epoch-aligned tumbling bucket, one column per measure.

    Aggregating the wide rows (before any unpivot) shuffles 1/14th of the
    cells of a long layout, and the partial aggregate combines each bucket's
    rows map-side. Means skip NULL and NaN; rows without a time are dropped;
    empty buckets are absent.
    """
    aggs = [F.avg(nan_to_null(c)).alias(n) for c, n in zip(context, context_names)]
    aggs += [F.avg(nan_to_null(c)).alias(n) for c, n in zip(channels, channel_names)]
    return (
        timed.filter(F.col(ts).isNotNull())
        .groupBy(*keys, F.window(ts, every).start.alias(bucket_col))
        .agg(*aggs)
    )


def rebase_time(
    df: DataFrame,
    keys: Sequence[str] = ("device_id",),
    ts: str = "t5",
    origin: datetime.datetime = REBASE_ORIGIN,
    step_s: int = STEP_SECONDS,
    out_col: str = "timestamp_norm",
) -> DataFrame:
    """Gives the k-th row of each key (from 0, in ``ts`` order) the time
    origin + k * step, closing all gaps of the real clock.

    One window per key, so the input is evaluated once. Use it on resampled
    rows, where a key holds at most the buckets of the covered period.
    """
    k = F.row_number().over(Window.partitionBy(*keys).orderBy(ts)) - 1
    return df.withColumn(out_col, F.timestamp_add("SECOND", k * step_s, F.lit(origin).cast("timestamp_ntz")))


def rollup_window(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    cols: Sequence[str],
    every: str = "25 minutes",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Unweighted means per key and tumbling window aligned to the UTC epoch,
    with the window's start and end."""
    names = list(names or [f"{c}_{every.split()[0]}m" for c in cols])
    return (
        df.groupBy(*keys, F.window(ts, every).alias("w"))
        .agg(*[F.avg(c).alias(n) for c, n in zip(cols, names)])
        .select(*keys, F.col("w.start").alias("t_start"), F.col("w.end").alias("t_end"), *names)
    )


def regular_grid(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value_cols: Sequence[str],
    step: str = "5 minutes",
) -> DataFrame:
    """Reindexes each key from its first to its last tick on a regular grid.

    Missing ticks become rows with NULL values and ``present = false``. The
    grid is generated per key from its bounds (one small aggregate) and joined
    back on (keys, tick); its size is that of the time span, not of the data.
    """
    bounds = df.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    grid = bounds.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step}"))).alias(ts)
    )
    present = df.select(*keys, ts, *value_cols).withColumn("present", F.lit(True))
    out = grid.join(present, [*keys, ts], "left")
    return out.select(*keys, ts, F.coalesce("present", F.lit(False)).alias("present"), *value_cols)
