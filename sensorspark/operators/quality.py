"""Audit, cleaning, quantile bounds, winsorizing and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorspark.functions.rules import clean_predicate, invalid_flags, is_invalid


def null_counts(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Row count and NULL count per column, per key."""
    names = list(names or [f"null_{c}" for c in cols])
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(cols, names)]
    return df.groupBy(*keys).agg(*aggs)


def invalid_rows(df: DataFrame, with_flags: bool = True) -> DataFrame:
    """Rows that break an audit rule, with one boolean per rule."""
    out = df.filter(is_invalid())
    if with_flags:
        out = out.select("*", *[v.alias(k) for k, v in invalid_flags().items()])
    return out


def clean_ranges(df: DataFrame) -> DataFrame:
    """Rows whose measures all lie in their physical ranges (NULL fails)."""
    return df.filter(clean_predicate())


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows lacking any of the named values."""
    return df.dropna(subset=list(cols))


def _long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    vals = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    return vals.unpivot(list(keys), list(cols), "measure", "value").filter(F.col("value").isNotNull())


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = 10000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Approximate quantiles per key and measure in one pass.

    Each result is a value of the data whose rank is within ``n / accuracy``
    of ``p * n`` (Greenwald-Khanna summaries merged across partitions).
    Returns one row per key and measure with ``n`` and one column per prob.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    long = _long_values(df, cols, keys)
    q = F.percentile_approx("value", list(probs), accuracy)
    out = long.groupBy(*keys, "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*keys, "measure", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Exact lower quantiles: the smallest value v with at least p of the
    rows <= v (repeated values count with their multiplicity).

    Distributed selection without a global sort: an approximate pass gives,
    per measure and p, a bracket [a, b] that must contain the answer (its
    rank error is at most n / accuracy, and the bracket is widened by five
    times that). A second pass counts the values below a and ranks only the
    distinct values inside the bracket, about 10 n / accuracy at most, to pick
    the one that covers rank ceil(p * n). Returns (keys, measure, p, value).
    """
    margin = 5.0 / accuracy
    long = _long_values(df, cols, keys)
    lows = [max(p - margin, 0.0) for p in probs]
    highs = [min(p + margin, 1.0) for p in probs]
    summ = long.groupBy(*keys, "measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", lows + highs, accuracy).alias("_b"),
    )
    targets = []
    for i, p in enumerate(probs):
        frac = Fraction(p).limit_denominator(1_000_000)
        # ceil(p * n) in exact integer arithmetic, at least 1.
        rank = F.greatest(
            F.lit(1).cast("long"),
            F.floor((F.col("n") * frac.numerator + (frac.denominator - 1)) / F.lit(frac.denominator)),
        )
        targets.append(
            F.struct(
                F.lit(float(p)).alias("p"),
                rank.cast("long").alias("k"),
                F.col("_b")[i].alias("a"),
                F.col("_b")[len(probs) + i].alias("b"),
            )
        )
    # One row per key, measure and p: its size is fixed by the number of
    # keys and measures, never by the data.
    tgt = summ.select(*keys, "measure", F.explode(F.array(*targets)).alias("t")).select(*keys, "measure", "t.*")
    joined = long.join(F.broadcast(tgt) if not keys else tgt, [*keys, "measure"])
    below = joined.groupBy(*keys, "measure", "p").agg(F.count_if(F.col("value") < F.col("a")).alias("n_below"))
    inside = joined.filter(F.col("value").between(F.col("a"), F.col("b")))
    # Equal values are counted before they meet, so one that many rows share is
    # a single row here.
    counted = inside.groupBy(*keys, "measure", "p", "k", "value").agg(F.count(F.lit(1)).alias("c"))
    up_to = F.sum("c").over(Window.partitionBy(*keys, "measure", "p").orderBy("value"))
    ranked = counted.withColumn("r", up_to).join(below, [*keys, "measure", "p"])
    last = F.col("n_below") + F.col("r")
    picked = ranked.filter((last >= F.col("k")) & (last - F.col("c") < F.col("k")))
    return picked.select(*keys, "measure", "p", "value")


def quantile_bounds(
    df: DataFrame,
    cols: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
    rel_err: float | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Low and high quantile per measure as a table (measure, lo, hi).

    Exact by default; with ``rel_err`` the bounds come from one approximate
    pass whose rank error is at most ``rel_err * n``.
    """
    if rel_err is not None:
        acc = int(round(1.0 / rel_err))
        q = approx_quantiles(df, cols, [lower, upper], keys, accuracy=acc, names=["lo", "hi"])
        return q.select(*keys, "measure", "lo", "hi")
    q = exact_quantiles(df, cols, [lower, upper], keys)
    return q.groupBy(*keys, "measure").agg(
        F.max(F.when(F.col("p") == lower, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("p") == upper, F.col("value"))).alias("hi"),
    )


def winsorize(df: DataFrame, bounds: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Clamps each measure to its [lo, hi] from ``bounds`` (measure, lo, hi).

    The bounds enter as uncorrelated scalar subqueries: evaluated once and
    inlined, with no join. NULL stays NULL (unlike ``greatest``/``least``).
    """
    out = df
    for c in cols:
        sel = bounds.filter(F.col("measure") == c)
        lo = sel.select(F.max("lo")).scalar()
        hi = sel.select(F.max("hi")).scalar()
        v = F.col(c)
        out = out.withColumn(c, F.when(v < lo, lo).when(v > hi, hi).otherwise(v))
    return out


def sample_rows(df: DataFrame, key: Sequence[str], fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample: a row is kept when a 64-bit hash of the
    seed and its key, mapped to [0, 1), is below ``fraction``. The choice
    depends only on the key, never on partitioning, order or run."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    u = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.filter(u < fraction)
