"""Series jobs: resampling, the rebased clock, audit, cleaning, winsorizing
and the five fleet queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorspark.functions.columns import parse_number, sensor_number
from sensorspark.functions.rules import clean_predicate, is_invalid
from sensorspark.operators import analytics, quality, timeline
from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.schema import MEASURES, REBASED_COLUMNS, RESAMPLED_COLUMNS
from sensorspark.sources.landing import current_rows
from sensorspark.sources.sinks import gather_partitions, overwrite_partitions
from sensorspark.sources.text_logs import HEADER_PREFIX

SERIES_KEY = ["device_id", "sensor_id", "t5"]


def resample_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every board's readings as 5-minute means per channel, long form: all 14
    channels of each occupied bucket, context means equal across them."""
    p = SensorPipeline(spark, data_dir)
    return p.ws.materialize("resampled_series", p.resampled().select(*RESAMPLED_COLUMNS))


def rebase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel series on a gap-free 5-minute clock from 2025-09-01."""
    return SensorPipeline(spark, data_dir).rebased_series()


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channel series per board in natural channel order with bucket
    counts and time range."""
    s = SensorPipeline(spark, data_dir).resampled()
    agg = s.groupBy("device_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.count("res_mean").alias("n_present"),
        F.min("t5").alias("first_t5"),
        F.max("t5").alias("last_t5"),
    )
    out = agg.withColumn("sensor_n", sensor_number("sensor_id"))
    return out.select("device_id", "sensor_id", "sensor_n", "n_buckets", "n_present", "first_t5", "last_t5").orderBy(
        "device_id", "sensor_n"
    )


def audit(series: DataFrame) -> DataFrame:
    """Per board: rows, missing means per audited measure, invalid rows."""
    return series.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("co_mean").isNull()).alias("null_co"),
        F.count_if(F.col("rh_mean").isNull()).alias("null_rh"),
        F.count_if(F.col("temp_mean").isNull()).alias("null_temp"),
        F.count_if(F.col("heater_v_mean").isNull()).alias("null_heater"),
        F.count_if(F.col("res_mean").isNull()).alias("null_res"),
        F.count_if(is_invalid()).alias("n_invalid"),
    )


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing means and rule-breaking buckets of the resampled series, per board."""
    return audit(SensorPipeline(spark, data_dir).rebased_series())


def invalid_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled rows that break a validity rule, with one flag per rule."""
    return quality.invalid_rows(SensorPipeline(spark, data_dir).rebased_series())


def clean_series(p: SensorPipeline) -> DataFrame:
    return p.ws.materialize("clean_series", quality.clean_ranges(p.rebased_series()).select(*REBASED_COLUMNS))


def clean_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled rows whose means all lie in their physical ranges, written
    as the cleaned table."""
    return clean_series(SensorPipeline(spark, data_dir))


def exact_bounds(p: SensorPipeline) -> DataFrame:
    return p.ws.materialize("winsor_bounds", quality.quantile_bounds(clean_series(p), MEASURES, 0.01, 0.99))


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1 % and 99 % lower quantiles of the six measures over all cleaned rows."""
    return exact_bounds(SensorPipeline(spark, data_dir))


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1 % and 99 % bounds of the six measures with rank error at
    most 1e-4 * n: one pass, fixed memory, for fleet-scale data."""
    p = SensorPipeline(spark, data_dir)
    return quality.quantile_bounds(clean_series(p), MEASURES, 0.01, 0.99, rel_err=0.5e-4)


def winsorized(p: SensorPipeline) -> DataFrame:
    bounds = exact_bounds(p)
    w = quality.winsorize(clean_series(p), bounds, MEASURES)
    return p.ws.materialize("winsorized_series", w.select(*REBASED_COLUMNS))


def winsorize_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with each measure clamped to its exact pooled bounds; the
    table is written with the bounds beside it."""
    return winsorized(SensorPipeline(spark, data_dir))


def sampled(p: SensorPipeline, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return quality.sample_rows(winsorized(p), SERIES_KEY, fraction, seed)


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 20 % Bernoulli sample (seed 42) of the winsorized rows,
    decided by each row's key alone."""
    return sampled(SensorPipeline(spark, data_dir))


def scatter_points_r10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel R10's (CO, resistance) and (humidity, resistance) points from the
    profile sample."""
    s = sampled(SensorPipeline(spark, data_dir)).filter(F.col("sensor_id") == "R10")
    return s.select("device_id", "t5", "co_mean", "rh_mean", "res_mean")


# the five queries ---------------------------------------------------------------

def thresholds(p: SensorPipeline) -> DataFrame:
    # Repeated rows don't change a maximum.
    return analytics.max_threshold(p.latest, ["device_id"], "heater_v", 0.6)


def heater_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, the largest heater voltage of its current rows and 60 % of it."""
    return thresholds(SensorPipeline(spark, data_dir))


def high_heater_co_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query (i): total, mean and maximum CO over current rows whose heater
    voltage is strictly above the board's threshold."""
    p = SensorPipeline(spark, data_dir)
    # One threshold per board of a fixed registry: broadcasting it keeps a hot
    # board's rows out of a single join task.
    return analytics.high_heater_co(p.current, F.broadcast(thresholds(p)), ["device_id"])


def channel_mean_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query (ii): mean and sample variance of raw resistance per board and
    channel, in natural channel order."""
    p = SensorPipeline(spark, data_dir)
    m = analytics.channel_moments(p.current, ["device_id"])
    return analytics.channel_stats(m, ["device_id"]).orderBy("device_id", "sensor_n")


def site_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query (ii) per normalised site: per-board moments merged exactly."""
    p = SensorPipeline(spark, data_dir)
    m = analytics.channel_moments(p.current, ["device_id"])
    # Boards are a fixed registry, so the site map has a fixed size.
    m = m.join(F.broadcast(p.sites), "device_id")
    merged = analytics.merge_moments(m, ["site", "sensor_id"])
    return merged.select(
        "site",
        "sensor_id",
        F.col("n_parts").alias("n_boards"),
        F.col("n").alias("n_values"),
        F.col("mean").alias("mean_res"),
        F.when(F.col("n") >= 2, F.col("m2") / (F.col("n") - 1)).alias("var_res"),
    )


def current_text_lines(csv_lines: DataFrame) -> DataFrame:
    """Each file's latest text upload, each line once (copies are identical,
    so the line text joins the key and the de-duplication stays a hash
    aggregate)."""
    return current_rows(csv_lines, key=("upload_id", "line_no", "line"))


def humid_high_co_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query (iii) on text logs: per board, lines with CO > 10 ppm and humidity
    < 30 % among all non-header lines (unreadable ones included). A board with
    header lines only keeps a row with counts of 0 and a NULL share."""
    p = SensorPipeline(spark, data_dir)
    lines = current_text_lines(p.csv_lines)
    fields = F.split("line", ",", -1)
    lines = lines.select(
        "upload_id",
        (~F.col("line").startswith(HEADER_PREFIX)).alias("counted"),
        F.size(fields).alias("nf"),
        parse_number(F.try_element_at(fields, F.lit(2))).alias("co"),
        parse_number(F.try_element_at(fields, F.lit(3))).alias("rh"),
    )
    match = F.col("counted") & (F.col("nf") >= 3) & analytics.high_co_low_humidity("co", "rh")
    # Counted per upload first, so only one row per upload meets the manifest.
    per_upload = lines.groupBy("upload_id").agg(
        F.count_if(F.coalesce(match, F.lit(False))).alias("n_match"), F.count_if("counted").alias("n_total")
    )
    per_board = per_upload.join(p.uploads.select("upload_id", "device_id"), "upload_id").groupBy("device_id").agg(
        F.sum("n_match").alias("n_match"), F.sum("n_total").alias("n_total")
    )
    return per_board.select(
        "device_id", "n_match", "n_total", F.try_divide(F.col("n_match") * 100.0, F.col("n_total").cast("double")).alias("pct")
    )


def max_divider_resistance_by_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query (iv) on text logs: largest divider resistance per heater voltage
    rounded to two decimals, ascending."""
    p = SensorPipeline(spark, data_dir)
    lines = current_text_lines(p.csv_lines).filter(~F.col("line").startswith(HEADER_PREFIX))
    fields = F.split("line", ",", -1)
    v = F.when(F.size(fields) > 5, parse_number(F.try_element_at(fields, F.lit(6))))
    out = analytics.max_resistance_by_voltage(lines.select(v.alias("v")), [], "v", count_name="n_lines")
    return out.orderBy("heater_v")


def max_divider_resistance_by_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query (iv) on typed current rows, per board and rounded heater voltage."""
    p = SensorPipeline(spark, data_dir)
    return analytics.max_resistance_by_voltage(p.current, ["device_id"], "heater_v")


def condition_share_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query (iii) on typed current rows, per board."""
    p = SensorPipeline(spark, data_dir)
    out = analytics.condition_share(p.current, ["device_id"], analytics.high_co_low_humidity())
    return out.select("device_id", "n_match", "n_total", "pct")


def r10_window_25min_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query (v): per board, mean CO and humidity of channel R10's bucket means
    per 25-minute tumbling window of the rebased clock (epoch aligned)."""
    return r10_windows(SensorPipeline(spark, data_dir))


def r10_windows(p: SensorPipeline) -> DataFrame:
    s = p.rebased_series().filter(F.col("sensor_id") == "R10")
    return timeline.rollup_window(
        s, ["device_id"], "timestamp_norm", ["co_mean", "rh_mean"], "25 minutes", ["co_mean_25m", "rh_mean_25m"]
    )


def fleet_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised site: share of resampled rows that break a rule and share
    that pass cleaning."""
    p = SensorPipeline(spark, data_dir)
    s = p.rebased_series().join(F.broadcast(p.sites), "device_id")
    agg = s.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_invalid()).alias("n_invalid"),
        F.count_if(clean_predicate()).alias("n_clean"),
    )
    return agg.withColumns(
        {
            "invalid_pct": F.col("n_invalid") * 100.0 / F.col("n_rows"),
            "clean_pct": F.col("n_clean") * 100.0 / F.col("n_rows"),
        }
    )


def partitioned_series(series: DataFrame) -> DataFrame:
    return series.withColumn("day", F.to_date("t5")).select(
        "device_id", "day", *[c for c in REBASED_COLUMNS if c != "device_id"]
    )


def write_series_partitions(series: DataFrame, path: str, boards: DataFrame | None = None) -> None:
    """Writes the rebased series partitioned by board and UTC day.

    With ``boards`` (a frame of device ids whose data changed), only those
    boards' partitions are replaced. A board's rebased clock depends on its
    whole history, so all of a changed board's partitions are rewritten and
    every other partition stays as it was. A day that has lost all its rows
    is replaced by one row without a channel, which ``read_series_partitions``
    leaves out.
    """
    out = partitioned_series(series)
    if boards is not None:
        changed = boards.select("device_id").distinct()
        out = out.join(changed, "device_id", "left_semi")
        held = read_series_partitions(series.sparkSession, path, out.schema).select("device_id", "day").distinct()
        gone = held.join(changed, "device_id", "left_semi").join(out, ["device_id", "day"], "left_anti")
        # Read completely before the same table is written.
        gone = gone.checkpoint(eager=True)
        out = out.unionByName(gone, allowMissingColumns=True)
    overwrite_partitions(gather_partitions(out, ["device_id", "day"]), path, ["device_id", "day"])


def read_series_partitions(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The whole table that ``write_series_partitions`` keeps at ``path``. A
    table without rows has no files, so its ``schema`` has to be given."""
    table = (spark.read.schema(schema) if schema else spark.read).parquet(path).filter(F.col("sensor_id").isNotNull())
    return table.select("device_id", "day", *[c for c in REBASED_COLUMNS if c != "device_id"])


def write_partitioned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebased series written as a table partitioned by board and UTC
    date, read back whole."""
    p = SensorPipeline(spark, data_dir)
    path = p.ws.path("series_by_board_day")
    rebased = p.rebased_series()
    write_series_partitions(rebased, path)
    return read_series_partitions(spark, path, partitioned_series(rebased).schema)


def channel_baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline drift per board and channel: the least-squares slope of the
    5-minute resistance means against real time, in MOhm per day, with the
    number of buckets and the span in days. Metal-oxide channels drift as
    they age, so a large slope flags a channel for recalibration. One
    grouped aggregate of moments; NULL below two buckets or a zero span."""
    from sensorspark.functions.columns import seconds_between

    s = SensorPipeline(spark, data_dir).rebased_series().filter(F.col("res_mean").isNotNull())
    # Time from the series' first bucket keeps the moments well conditioned;
    # one row per series, boards x 14 at most.
    first = s.groupBy("device_id", "sensor_id").agg(F.min("t5").alias("_t0"))
    s = s.join(F.broadcast(first), ["device_id", "sensor_id"])
    s = s.withColumn("_d", seconds_between("_t0", "t5") / 86400.0)
    agg = s.groupBy("device_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.covar_pop("_d", "res_mean").alias("_c"),
        F.var_pop("_d").alias("_v"),
        (F.max("_d") - F.min("_d")).alias("span_days"),
    )
    slope = F.when((F.col("n_buckets") >= 2) & (F.col("_v") > 0), F.col("_c") / F.col("_v"))
    return agg.select("device_id", "sensor_id", "n_buckets", "span_days", slope.alias("slope_per_day"))
