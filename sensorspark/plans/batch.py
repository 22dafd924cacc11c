"""The project's single scheduled batch.

Runs every stage in order on one workspace, so each shared table (current
rows, resampled series, features, supervised table) is computed and written
once and re-read by the later stages: land, resample, audit, clean and
winsorize, the five queries, features, diagnostics, backtests and the
report. Returns one report row per written table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.operators import analytics, diagnostics, metrics
from sensorspark.plans import forecasting, landing, profiling, series
from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.sources.sinks import Workspace

REPORT_SCHEMA = "step int, stage string, table_name string, n_rows long, seconds double, location string"


def run_batch(spark: SparkSession, data_dir: str, workspace: Workspace | None = None, with_forest: bool = True) -> DataFrame:
    p = SensorPipeline(spark, data_dir, workspace)
    report = []

    def step(stage: str, name: str, build) -> DataFrame:
        t = time.perf_counter()
        df = build()
        if not p.ws.has(name):
            df = p.ws.materialize(name, df)
        n = df.count()
        report.append((len(report) + 1, stage, name, n, round(time.perf_counter() - t, 3), p.ws.path(name)))
        return df

    # land
    step("land", "current_readings", p.current_table)
    p.reuse_current_table()
    step("land", "text_readings", lambda: landing.parsed_text_rows(p.csv_lines, p.uploads))
    step("land", "quarantined_lines", lambda: landing.quarantined_lines(p.csv_lines))
    step("land", "late_uploads", lambda: landing.late_uploads(p.uploads))
    # resample
    step("resample", "rebased_series", p.rebased_series)
    # audit and clean
    step("audit", "quality_audit", lambda: series.audit(p.rebased_series()))
    step("clean", "clean_series", lambda: series.clean_series(p))
    step("clean", "winsor_bounds", lambda: series.exact_bounds(p))
    step("clean", "winsorized_series", lambda: series.winsorized(p))
    # the five queries
    thr = step("query", "heater_threshold", lambda: series.thresholds(p))
    step("query", "high_heater_co_total", lambda: analytics.high_heater_co(p.current, thr, ["device_id"]))
    step("query", "channel_mean_variance", lambda: analytics.channel_stats(analytics.channel_moments(p.current, ["device_id"]), ["device_id"]))
    step("query", "humid_high_co_share", lambda: series.humid_high_co_share(spark, data_dir))
    step("query", "max_divider_resistance_by_voltage", lambda: series.max_divider_resistance_by_voltage(spark, data_dir))
    step("query", "r10_window_25min_means", lambda: series.r10_windows(p))
    # features
    step("features", "feature_timeline", lambda: profiling.feature_table(p))
    step("features", "interpolated_mean_series", lambda: profiling.filled_mean_series(p))
    # diagnostics
    from sensorspark.plans import diagnosis

    step("diagnose", "acf_by_series", lambda: diagnosis.correlogram(p))
    step("diagnose", "significant_lags", lambda: diagnosis.lag_significance(p))
    step("diagnose", "adf_fixed_lag0", lambda: diagnostics.dickey_fuller(p.rebased_series(), ["device_id", "sensor_id"], "t5", "res_mean"))
    step("diagnose", "stl_decomposition", lambda: diagnosis.decomposition(p))
    step("diagnose", "stl_residual_diagnostics", lambda: diagnosis.residual_diagnostics(p))
    # backtest and report
    step("backtest", "supervised_table", lambda: forecasting.supervised_frame(p))
    lr = step("backtest", "linear_metrics", lambda: forecasting.linear_metrics(p))
    base = step("backtest", "persistence_metrics", lambda: forecasting.persistence_scores(p))
    both = lr.unionByName(base)
    if with_forest:
        _, pred = forecasting.forest_run(p)
        rf = metrics.regression_metrics(pred, ["device_id", "sensor_id"]).withColumn("model", F.lit("rf"))
        both = both.unionByName(step("backtest", "forest_metrics", lambda: rf.select(*forecasting.METRIC_COLUMNS)))
    step("report", "metrics_summary", lambda: metrics.metrics_summary(both))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def end_to_end_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch in order: land, resample, audit, clean, the five
    queries, features, diagnostics, backtests and the report; one row per
    written table with its size, time and location."""
    return run_batch(spark, data_dir)
