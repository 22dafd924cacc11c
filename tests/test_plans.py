"""Plan checks: SQL-expressible jobs stay in the JVM, filters and column
selections reach the scans, and raw rows are shuffled once."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from sensorspark.operators import timeline
from sensorspark.plans import landing, pipeline, series
from sensorspark.plans.pipeline import SensorPipeline


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        series.quality_audit,
        series.high_heater_co_total,
        series.channel_mean_variance,
        series.condition_share_typed,
        series.max_divider_resistance_by_board,
        series.humid_high_co_share,
        series.r10_window_25min_means,
        landing.run_inventory,
        landing.duplicate_rows_report,
    ],
)
def test_no_python_in_sql_jobs(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_current_rows_shuffle_raw_rows_once(spark, data_root):
    p = SensorPipeline(spark, f"{data_root}/sf0.001")
    text = p.current_plan()._jdf.queryExecution().executedPlan().toString()
    # The winner aggregate shuffles one row per upload and partition; the raw
    # rows meet at most one more exchange, the de-duplication reusing the
    # join partitioning when the join is not broadcast.
    assert text.count("Exchange hashpartitioning") <= 3
    assert "SinglePartition" not in text


def test_r10_filter_reaches_the_series_scan(spark, data_root):
    df = series.r10_window_25min_means(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "R10" in text
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line]
    assert scan and all("R1," not in line or "R10" in line for line in scan)


def test_threshold_join_is_broadcast(spark, data_root):
    text = plan_text(series.high_heater_co_total(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_rebased_series_reads_the_measures_once(spark, data_root):
    p = SensorPipeline(spark, f"{data_root}/sf0.001")
    text = plan_text(timeline.rebase_time(timeline.resample_wide(p.timed)))
    scans = [line for line in text.splitlines() if "FileScan" in line and "heater_v" in line]
    assert len(scans) == 1


def test_run_starts_are_parsed_once_per_file(spark, data_root, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("timestamp_ntz")
    def counted(path):
        parsed.add(1)
        return datetime.datetime(2024, 1, 1)

    monkeypatch.setattr(pipeline, "run_start", counted)
    p = SensorPipeline(spark, f"{data_root}/sf0.001")
    rows = p.timed.filter("timestamp_raw IS NOT NULL").collect()
    assert all(r["start_ts"] for r in rows)
    assert 0 < parsed.value <= p.readings.select("file").distinct().count() < len(rows)
