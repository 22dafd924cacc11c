"""Long and wide layouts of channel data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorspark.functions.columns import sensor_number


def to_long(
    df: DataFrame,
    channels: Sequence[str],
    ids: Sequence[str],
    channel_col: str = "sensor_id",
    value_col: str = "res_mean",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per channel, repeating ``ids``; NULL values are kept.

    ``names`` gives the channel ids to emit (defaults to the column names).
    ``DataFrame.unpivot`` keeps NULL cells, unlike SQL ``UNPIVOT``.
    """
    names = list(names or channels)
    if list(names) != list(channels):
        df = df.select(*ids, *[F.col(c).alias(n) for c, n in zip(channels, names)])
    return df.unpivot(list(ids), list(names), channel_col, value_col)


def to_wide(
    df: DataFrame,
    keys: Sequence[str],
    channel_col: str,
    value_col: str,
    channels: Sequence[str],
) -> DataFrame:
    """One column per channel at each key; the channel list is given, so no
    extra job discovers pivot values. Cells must be unique per key."""
    return df.groupBy(*keys).pivot(channel_col, list(channels)).agg(F.max(value_col))


def select_series(df: DataFrame, ids: Sequence[str], cols: Sequence[str] | None = None, id_col: str = "sensor_id") -> DataFrame:
    """Rows of the named series, optionally projected; the filter is pushed to the scan."""
    out = df.filter(F.col(id_col).isin(list(ids)))
    return out.select(*cols) if cols else out


def natural_order(id_col: str = "sensor_id") -> Column:
    """Sort key of channel ids by their numeric suffix (R2 before R10)."""
    return sensor_number(id_col)


def ordered_head(df: DataFrame, by: Sequence[str | Column], n: int | None = None) -> DataFrame:
    """Ascending sort with an optional first-n preview (a top-n report)."""
    out = df.orderBy(*by)
    return out.limit(n) if n is not None else out
