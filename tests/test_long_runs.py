"""Jobs that need long series, on the week-long soak runs: outages, segments,
rows after retirement and forecasts from sequences."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorspark.operators import quality
from sensorspark.plans import forecasting, landing, profiling
from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.plans.sql_reference import reference_sql
from sensorspark.schema import CHANNEL_RAW
from tests.frames import assert_same_rows
from tests.test_reference_sql import duck

JOBS = [
    landing.rows_after_retirement,
    profiling.outage_ticks,
    profiling.segment_mean_vs_co_roll,
    forecasting.persistence_channel_metrics,
    forecasting.persistence_baseline_rmse,
]


@pytest.fixture(scope="module")
def soak(data_root):
    """A landing folder with the soak runs as readings. Made up for the tests:
    all channels are silent for the first half hour of one file, and every board
    was retired in the middle of its run."""
    source, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    readings = pd.read_parquet(f"{source}/soak_readings.parquet")
    readings.loc[(readings.file == readings.file.min()) & (readings.time_s < 1800), CHANNEL_RAW] = None
    devices = pd.read_parquet(f"{source}/devices.parquet")
    devices["retired_at"] = pd.Timestamp("2025-02-07 12:00")
    readings.to_parquet(f"{folder}/readings.parquet", index=False, coerce_timestamps="us")
    devices.to_parquet(f"{folder}/devices.parquet", index=False, coerce_timestamps="us")
    for name in ("uploads", "csv_lines"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_matches_reference_sql_on_long_runs(spark, soak, job):
    actual = job(spark, soak).toPandas()
    assert len(actual) > 0
    assert_same_rows(actual, duck(soak, reference_sql()[job.__name__]))


def test_recurrent_forecasts_cover_the_persistence_rows(spark, soak):
    """Every test sequence is forecast once, for the values that the naive
    forecast is scored on."""
    p = SensorPipeline(spark, soak)
    _, pred = forecasting.gru_run(p, epochs=1)
    sequences = forecasting.sequence_frame(p).filter("split = 'test'")
    assert pred.count() == len(sequences.collect()) > 0
    keys = ["device_id", "timestamp_norm", "sensor_id"]
    model = forecasting.gru_errors(pred).withColumnRenamed("end_ts", "timestamp_norm").select(*keys, F.col("y").alias("ym"))
    naive = forecasting.persistence_rows(p)
    both = naive.join(model, keys, "full")
    wrong = both.filter(F.col("y").isNull() | F.col("ym").isNull() | (F.abs(F.col("y") - F.col("ym")) > 1e-4 * (1 + F.abs("y"))))
    assert both.count() == naive.count() and wrong.count() == 0


def test_exact_bounds_with_a_value_that_most_rows_share(spark):
    values = [0.0] * 5 + [1.0] * 990 + [7.0] * 15
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = quality.quantile_bounds(df, ["x"], 0.01, 0.99).first()
    assert (r.lo, r.hi) == (1.0, 7.0)
