"""Streaming jobs run to completion over the landed tables.

Each job runs its stream with an available-now trigger into a fresh run
folder (output, checkpoint and state under the workspace) and returns the
final table. Run the same functions of ``sensorspark.streaming`` with a
continuous trigger to serve a live landing zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.sources.tables import table_path
from sensorspark.streaming import landing_streams as ls
from sensorspark.schema import READING_COLUMNS


def _setup(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        from sensorspark.sources.sinks import shared_dir

        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def stream_parse_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text log lines parsed continuously into typed rows, exactly once."""
    p = SensorPipeline(spark, data_dir)
    target, ck = p.ws.path("stream_text_readings"), p.ws.path("stream_text_readings_checkpoint")
    ls.parse_text_stream(spark, table_path(data_dir, "csv_lines"), table_path(data_dir, "uploads"), target, ck)
    return ls.read_typed_rows(spark, target)


def upsert_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-readings table kept up to date by merging each landed
    upload by file."""
    _setup(spark)
    p = SensorPipeline(spark, data_dir)
    target, ck = p.ws.path("current_by_file"), p.ws.path("current_by_file_checkpoint")
    ls.upsert_current(spark, table_path(data_dir, "readings"), target, ck)
    typed = p.uploads.filter(F.col("format") == "typed")
    return ls.read_current(spark, target, p.readings.select(*READING_COLUMNS).schema, typed)


def _resample_paths(p: SensorPipeline) -> ls.ResampleStreamPaths:
    return ls.ResampleStreamPaths(
        partials=p.ws.path("stream_bucket_partials"),
        late=p.ws.path("stream_late_rows"),
        alerts=p.ws.path("stream_alerts"),
        checkpoint=p.ws.path("stream_resample_checkpoint"),
    )


def stream_resample_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute channel means maintained from the landing stream, rows more
    than 48 hours late excluded (and counted per board beside them)."""
    _setup(spark)
    p = SensorPipeline(spark, data_dir)
    paths = _resample_paths(p)
    ls.resample_stream(spark, table_path(data_dir, "readings"), paths)
    return ls.final_buckets(spark, paths.partials)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per streamed bucket whose final means break a validity rule;
    open buckets are flushed when the input is exhausted."""
    _setup(spark)
    p = SensorPipeline(spark, data_dir)
    paths = _resample_paths(p)
    ls.resample_stream(spark, table_path(data_dir, "readings"), paths)
    ls.raise_alerts(spark, paths, batch_id=-1, closed_before=None)
    return ls.read_alerts(spark, paths)


def stream_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-board counts of rows with CO above 10 ppm and humidity
    below 30 % over all streamed rows."""
    p = SensorPipeline(spark, data_dir)
    target, ck = p.ws.path("stream_condition_counts"), p.ws.path("stream_condition_checkpoint")
    ls.condition_stream(spark, table_path(data_dir, "readings"), target, ck)
    return ls.read_condition_counts(spark, target)
