"""The fleet's analytical queries over current reading rows.

Every statistic is one grouped aggregate with map-side partial combining;
per-board thresholds are computed first (one tiny aggregate) and joined back
on the board key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorspark.functions.columns import divider_resistance, nan_to_null, round_half_away, sensor_number
from sensorspark.schema import CHANNEL_RAW, CHANNELS


def max_threshold(df: DataFrame, keys: Sequence[str], col: str = "heater_v", fraction: float = 0.6) -> DataFrame:
    """Largest value per key (NaN ignored) and ``fraction`` of it."""
    m = F.max(nan_to_null(col))
    return df.groupBy(*keys).agg(m.alias(f"max_{col}")).withColumn("threshold", F.col(f"max_{col}") * fraction)


def high_heater_co(
    df: DataFrame,
    thresholds: DataFrame,
    keys: Sequence[str],
    gate: str = "heater_v",
    value: str = "co_ppm",
) -> DataFrame:
    """Count, total, mean and maximum of ``value`` over rows whose ``gate`` is
    strictly above the key's threshold. Keys without selected rows keep a
    row with count 0. A plain sum of samples, not a time integral."""
    joined = df.join(thresholds.select(*keys, "threshold"), list(keys))
    sel = nan_to_null(gate) > F.col("threshold")
    v = F.when(sel, nan_to_null(value))
    return joined.groupBy(*keys).agg(
        F.first("threshold").alias("threshold"),
        F.count_if(F.coalesce(sel, F.lit(False))).alias("n_rows"),
        F.sum(v).alias("total_co"),
        F.avg(v).alias("avg_co"),
        F.max(v).alias("max_co"),
    )


def channel_moments(
    df: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str] = CHANNEL_RAW,
    names: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Count, mean and population variance of every channel per key, in long
    form (keys, sensor_id, n, mean, m2) where m2 is the sum of squared
    deviations. One wide aggregate; the 14-fold unpivot happens afterwards on
    the aggregated rows only."""
    aggs = []
    for c, n in zip(channels, names):
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"{n}__n"), F.avg(v).alias(f"{n}__mean"), F.var_pop(v).alias(f"{n}__vp")]
    wide = df.groupBy(*keys).agg(*aggs)
    structs = [
        F.struct(
            F.lit(n).alias("sensor_id"),
            F.col(f"{n}__n").alias("n"),
            F.col(f"{n}__mean").alias("mean"),
            (F.col(f"{n}__vp") * F.col(f"{n}__n")).alias("m2"),
        )
        for n in names
    ]
    return wide.select(*keys, F.explode(F.array(*structs)).alias("s")).select(*keys, "s.*")


def channel_stats(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and sample variance (NULL below two values) per key and channel,
    with the channel's number for natural ordering."""
    return moments.select(
        *keys,
        "sensor_id",
        sensor_number("sensor_id").alias("sensor_n"),
        F.col("n").alias("n_values"),
        F.col("mean").alias("mean_res"),
        F.when(F.col("n") >= 2, F.col("m2") / (F.col("n") - 1)).alias("var_res"),
    )


def merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combines per-part (n, mean, m2) into per-key moments exactly
    (Chan et al.): mean = sum(n_i m_i) / N, m2 = sum(m2_i) + sum(n_i (m_i - mean)^2).

    ``n_parts`` counts the parts that have values. A key without any keeps its
    row, with counts of 0 and NULL moments."""
    tot = moments.groupBy(*keys).agg(
        F.sum("n").alias("_total"),
        F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("grand"),
        F.count_if(F.col("n") > 0).alias("n_parts"),
    )
    j = moments.join(tot, list(keys))
    return j.groupBy(*keys).agg(
        F.first("_total").alias("n"),
        F.first("grand").alias("mean"),
        (F.sum("m2") + F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2)).alias("m2"),
        F.first("n_parts").alias("n_parts"),
    )


def condition_share(df: DataFrame, keys: Sequence[str], predicate: Column, total: Column | None = None) -> DataFrame:
    """Rows matching ``predicate`` (NULL fails), rows counted by ``total``
    (all rows by default) and the percentage, in one pass; the percentage is
    NULL when nothing is counted."""
    tot = F.count(F.lit(1)) if total is None else F.count_if(total)
    agg = df.groupBy(*keys).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("n_match"), tot.alias("n_total"))
    return agg.withColumn("pct", F.try_divide(F.col("n_match") * 100.0, F.col("n_total").cast("double")))


def high_co_low_humidity(co: str = "co_ppm", rh: str = "humidity_rh", co_min: float = 10.0, rh_max: float = 30.0) -> Column:
    """CO strictly above 10 ppm and humidity strictly below 30 %; NaN fails."""
    return (nan_to_null(co) > co_min) & (nan_to_null(rh) < rh_max)


def max_resistance_by_voltage(
    df: DataFrame,
    keys: Sequence[str],
    v: str = "heater_v",
    decimals: int = 2,
    supply: float = 5.0,
    load: float = 1e6,
    count_name: str = "n_rows",
) -> DataFrame:
    """Maximum divider resistance per rounded voltage (and key).

    Voltages are rounded half away from zero to ``decimals``; zero volts is
    skipped, negative volts stay. The resistance derives from the voltage
    alone, so every row of a voltage has the same value.
    """
    vr = round_half_away(nan_to_null(v), decimals)
    rows = df.select(*keys, vr.alias("heater_v")).filter(F.col("heater_v").isNotNull() & (F.col("heater_v") != 0))
    rows = rows.withColumn("_r", divider_resistance("heater_v", supply, load))
    return rows.groupBy(*keys, "heater_v").agg(F.max("_r").alias("max_r"), F.count(F.lit(1)).alias(count_name))


def list_series(df: DataFrame, keys: Sequence[str] = ("device_id",), id_col: str = "sensor_id") -> DataFrame:
    """Distinct series ids per key, in natural channel order."""
    return df.select(*keys, id_col).distinct().orderBy(*keys, sensor_number(id_col))
