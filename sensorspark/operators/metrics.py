"""Forecast error metrics as grouped aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ("mae", "rmse", "mape", "r2")


def regression_metrics(
    df: DataFrame,
    keys: Sequence[str],
    y: str = "y",
    yhat: str = "yhat",
    eps: float = 1e-9,
    count_name: str = "n_test",
) -> DataFrame:
    """MAE, RMSE, MAPE (a fraction, denominator max(|y|, eps)) and R^2 with
    its denominator floored at eps, in one aggregate.

    The total sum of squares is n * var_pop(y), which Spark accumulates with
    a numerically stable merge instead of raw sums of squares.
    """
    e = F.col(yhat) - F.col(y)
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    return df.groupBy(*keys).agg(
        n.alias(count_name),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col(y)), F.lit(eps))).alias("mape"),
        (1 - sse / F.greatest(sst, F.lit(eps))).alias("r2"),
    )


def metrics_by_series(metrics: DataFrame, keys: Sequence[str], models: Sequence[str]) -> DataFrame:
    """Series as rows and ``<metric>_<model>`` as columns (a pivot on the
    known model list, so no extra job discovers its values)."""
    p = metrics.groupBy(*keys).pivot("model", list(models)).agg(*[F.first(m).alias(m) for m in METRICS])
    cols = [F.col(f"{mod}_{m}").alias(f"{m}_{mod}") for m in METRICS for mod in models]
    return p.select(*keys, *cols)


def metrics_summary(metrics: DataFrame, model_col: str = "model") -> DataFrame:
    """Mean and sample standard deviation of each metric across series."""
    aggs = [F.count(F.lit(1)).alias("n_series")]
    for m in METRICS:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    return metrics.groupBy(model_col).agg(*aggs)


def channel_errors(df: DataFrame, keys: Sequence[str], ts: str, ys: Sequence[str], yhats: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Long (keys, ts, sensor_id, y, yhat) rows from per-channel columns."""
    structs = [F.struct(F.lit(n).alias("sensor_id"), F.col(a).alias("y"), F.col(b).alias("yhat")) for a, b, n in zip(ys, yhats, names)]
    return df.select(*keys, ts, F.explode(F.array(*structs)).alias("_e")).select(*keys, ts, "_e.*")
