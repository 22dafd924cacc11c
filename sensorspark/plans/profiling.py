"""Timeline and profile jobs: the wide timeline, its regular grid, per-tick
features, fills, dropout spans and the distribution tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.operators import features, profile, quality, timeline
from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.plans.series import winsorized
from sensorspark.schema import CHANNELS, CONTEXT_MEANS, WIDE_COLUMNS

FEATURE_COLUMNS = WIDE_COLUMNS + ["temp_diff", "heater_phase", "r_mean14", "co_roll_25m", "r_std14", "n_sensors"]
BOARD = ["device_id"]


def wide_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per board and tick: the five context means and one column per
    channel, written as the wide timeline table."""
    return SensorPipeline(spark, data_dir).wide_timeline()


def regular_grid_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each board's wide timeline on a regular 5-minute grid of real time from
    its first to its last bucket; missing buckets are all-NULL rows."""
    w = SensorPipeline(spark, data_dir).wide_timeline()
    return timeline.regular_grid(w, BOARD, "t5", CONTEXT_MEANS + CHANNELS)


def phase_medians(p: SensorPipeline) -> DataFrame:
    return features.median_of(p.wide_timeline(), BOARD, "heater_v_mean", "median_heater_v")


def heater_phase_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, the exact interpolated median of its heater voltage means."""
    return phase_medians(SensorPipeline(spark, data_dir))


def feature_table(p: SensorPipeline) -> DataFrame:
    """Per-tick features, computed with one window sort per board."""
    w = p.wide_timeline()
    f = features.first_difference(w, BOARD, "timestamp_norm", "temp_mean", "temp_diff")
    f = features.rolling_mean(f, BOARD, "timestamp_norm", "co_mean", "co_roll_25m", rows=5)
    # One median per board; boards are a fixed registry.
    f = features.heater_phase(f, F.broadcast(phase_medians(p)), BOARD)
    f = features.channel_features(f, CHANNELS)
    return p.ws.materialize("feature_timeline", f.select(*FEATURE_COLUMNS))


def feature_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick features of each board's timeline: temperature difference,
    heater phase, channel mean, spread and count, 5-row CO rolling mean."""
    return feature_table(SensorPipeline(spark, data_dir))


def outage_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks where no channel of a board reported, with their context."""
    f = feature_table(SensorPipeline(spark, data_dir)).filter(F.col("n_sensors") == 0)
    return f.select("device_id", "timestamp_norm", "t5", *CONTEXT_MEANS)


def segment_mean_vs_co_roll(spark: SparkSession, data_dir: str, start: int = 2000, stop: int = 2600) -> DataFrame:
    """Per board, rows ``start`` to ``stop - 1`` (after dropping rows missing
    either value) relating the channel mean to the CO rolling mean."""
    f = feature_table(SensorPipeline(spark, data_dir))
    f = quality.drop_incomplete(f.select("device_id", "timestamp_norm", "r_mean14", "co_roll_25m"), ["r_mean14", "co_roll_25m"])
    s = features.slice_rows(f, BOARD, "timestamp_norm", start, stop)
    return s.select("device_id", "pos", "timestamp_norm", "r_mean14", "co_roll_25m")


def filled_mean_series(p: SensorPipeline) -> DataFrame:
    f = feature_table(p).select("device_id", "timestamp_norm", "r_mean14")
    return features.interpolate_time(f, BOARD, "timestamp_norm", "r_mean14", "r_mean14_filled")


def interpolate_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each board's channel-mean series with gaps filled linearly in time."""
    return filled_mean_series(SensorPipeline(spark, data_dir))


def channel_dropout_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive missing buckets per channel series."""
    s = SensorPipeline(spark, data_dir).rebased_series()
    return features.null_spans(s, ["device_id", "sensor_id"], "t5", "res_mean")


def heater_phase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and heater phase: ticks and mean channel-mean resistance."""
    f = feature_table(SensorPipeline(spark, data_dir))
    return f.groupBy("device_id", "heater_phase").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.avg("r_mean14").alias("r_mean14_avg")
    )


def box_stats_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of resistance per board and channel over all
    winsorized rows."""
    w = winsorized(SensorPipeline(spark, data_dir))
    return profile.box_stats(w, ["device_id", "sensor_id"], "res_mean")


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of the CO, temperature and heater means over
    the winsorized rows, all boards and channels pooled."""
    w = winsorized(SensorPipeline(spark, data_dir))
    return profile.histogram(w, ["co_mean", "temp_mean", "heater_v_mean"], bins=30)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate resistance quantiles per board and channel with rank error
    at most 1e-4 * n, one pass with fixed memory per series."""
    s = SensorPipeline(spark, data_dir).rebased_series()
    q = quality.approx_quantiles(
        s, ["res_mean"], [0.01, 0.25, 0.5, 0.75, 0.99], ["device_id", "sensor_id"], accuracy=10000,
        names=["q01", "q25", "q50", "q75", "q99"],
    )
    return q.drop("measure")


def resistance_response_to_co(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and channel, correlation of resistance with CO and humidity
    over the winsorized rows."""
    w = winsorized(SensorPipeline(spark, data_dir))
    keys = ["device_id", "sensor_id"]
    co = profile.pair_correlation(w, keys, "res_mean", "co_mean", "n_co", "corr_co")
    rh = profile.pair_correlation(w, keys, "res_mean", "rh_mean", "n_rh", "corr_rh")
    return co.join(rh, keys, "full")
