"""Distribution tables behind exploratory charts: box-plot numbers,
equal-width histograms and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def box_stats(df: DataFrame, keys: Sequence[str], value: str, whisker: float = 1.5) -> DataFrame:
    """Per key: interpolated quartiles, whiskers at the furthest values within
    ``whisker`` IQR of the box, and the number of values beyond them.

    Pass 1 computes exact quartiles per key; pass 2 joins them back (one row
    per key) and takes conditional extremes and counts.
    """
    vals = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    q = vals.groupBy(*keys).agg(F.percentile("_v", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - whisker * (F.col("q3") - F.col("q1")))
    q = q.withColumn("_hi", F.col("q3") + whisker * (F.col("q3") - F.col("q1")))
    j = vals.join(q, list(keys))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"),
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width counts per measure from its min to its max, all bins kept.

    Bin b covers [min + b w, min + (b + 1) w); the last bin also holds the
    maximum; a constant measure spans [v - 0.5, v + 0.5]. The bin index is
    computed arithmetically and corrected against the bin edges, so a value
    on an edge lands in the bin the edges define.
    """
    long = df.select(*cols).unpivot([], list(cols), "measure", "value").filter(F.col("value").isNotNull())
    rng = long.groupBy("measure").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    rng = rng.select(
        "measure",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # One row per measure: fixed by the column list, not by the data.
    j = long.join(F.broadcast(rng), "measure")
    b = F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int")
    j = j.withColumn("_b", b)
    j = j.withColumn(
        "_b",
        F.when(F.col("value") < F.col("_lo") + F.col("_b") * F.col("_w"), F.col("_b") - 1)
        .when(F.col("value") >= F.col("_lo") + (F.col("_b") + 1) * F.col("_w"), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    j = j.withColumn("bin", F.least(F.greatest(F.col("_b"), F.lit(0)), F.lit(bins - 1)))
    counts = j.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("measure", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["measure", "bin"], "left")
    return out.select(
        "measure",
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def pair_correlation(df: DataFrame, keys: Sequence[str], x: str, y: str, n_name: str, r_name: str) -> DataFrame:
    """Pearson correlation of the rows where both sides are present; NULL
    below two pairs or when a side is constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    r = F.try_divide(F.covar_pop(xs, ys), F.sqrt(vx) * F.sqrt(vy))
    return df.groupBy(*keys).agg(
        F.count_if(both).alias(n_name),
        F.when((F.count_if(both) >= 2) & (vx > 0) & (vy > 0), r).alias(r_name),
    )
