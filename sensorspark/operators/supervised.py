"""Forecasting tables: next-step targets, lags, chronological splits and
sliding sequences, all with window functions per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorspark.operators import time_blocks

def _w(keys: Sequence[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def next_step_target(df: DataFrame, keys: Sequence[str], ts: str, col: str, out: str = "y_next", horizon: int = 1) -> DataFrame:
    """The series' value ``horizon`` rows later."""
    return df.withColumn(out, F.lead(col, horizon).over(_w(keys, ts)))


def lag_features(df: DataFrame, keys: Sequence[str], ts: str, col: str, lags: Sequence[int], prefix: str = "res_lag") -> DataFrame:
    """Values ``k`` rows earlier, one column per lag, in one window pass."""
    w = _w(keys, ts)
    return df.withColumns({f"{prefix}{k}": F.lag(col, k).over(w) for k in lags})


def chronological_split(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    train: float = 0.7,
    val_end: float = 0.9,
    out: str = "split",
    pos_col: str | None = None,
) -> DataFrame:
    """Rows numbered 1..n in time order per key: rank <= floor(train n) is
    train, <= floor(val_end n) val, the rest test; the products are taken in
    binary double (n = 90 gives 62 train rows). ``pos_col`` adds the 0-based
    position within the row's split. Rows with a ``_block`` are ranked block by
    block, so a long series is spread over many tasks."""
    if time_blocks.BLOCK in df.columns:
        tmp = time_blocks.ranked(df, keys, ts, "_rn", "_n").drop(time_blocks.BLOCK)
    else:
        tmp = df.withColumns({"_rn": F.row_number().over(_w(keys, ts)), "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys))})
    n = F.col("_n").cast("double")
    tmp = tmp.withColumns({"_a": F.floor(n * float(train)), "_b": F.floor(n * float(val_end))})
    split = F.when(F.col("_rn") <= F.col("_a"), "train").when(F.col("_rn") <= F.col("_b"), "val").otherwise("test")
    tmp = tmp.withColumn(out, split)
    if pos_col:
        start = F.when(F.col(out) == "train", 0).when(F.col(out) == "val", F.col("_a")).otherwise(F.col("_b"))
        tmp = tmp.withColumn(pos_col, (F.col("_rn") - 1 - start).cast("long"))
    return tmp.drop("_rn", "_n", "_a", "_b")


def sliding_sequences(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    inputs: Sequence[str],
    targets: Sequence[str],
    length: int = 144,
) -> DataFrame:
    """Windows of ``length`` consecutive rows per key, each paired with the
    targets of its last row.

    With rows at positions 0..m-1, the sample ending at row j (j = length-1 ..
    m-2) holds rows j-length+1..j; the last row of a key starts no sample, so
    a key yields max(0, m - length) samples. The frame is a bounded trailing
    window, so samples are built inside each key's sorted partition and
    never shuffled as a whole.
    """
    w = _w(keys, ts)
    row = F.array(*[F.col(c).cast("float") for c in inputs])
    frame = w.rowsBetween(-(length - 1), 0)
    pos = F.row_number().over(w) - 1
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    tmp = df.select(
        *keys,
        F.col(ts).alias("end_ts"),
        F.collect_list(row).over(frame).alias("x"),
        F.array(*[F.col(c).cast("float") for c in targets]).alias("y"),
        pos.alias("_pos"),
        m.alias("_m"),
    )
    keep = (F.col("_pos") >= length - 1) & (F.col("_pos") <= F.col("_m") - 2)
    return tmp.filter(keep).drop("_pos", "_m")
