"""Shared stages of the batch jobs.

Plan of the series chain (one full shuffle of raw rows):

    readings -> semi-join with each file's latest upload (broadcast or
    sort-merge by AQE) -> de-duplicate (upload_id, line_no) -> event time
    (narrow) -> wide 5-minute means per board with map-side partial
    aggregation -> one row_number per board for the rebased clock (a shuffle
    of bucket rows only) -> written once -> unpivot to 14 channel rows (narrow).

The resampled table is bounded by boards x buckets of the covered period,
whatever the number of raw rows, so windows per board or channel series
never hold more than one series' buckets.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.functions.columns import event_time, normalize_label, run_start
from sensorspark.operators import reshape, timeline
from sensorspark.schema import CHANNELS, CONTEXT_MEANS, READING_COLUMNS, REBASED_COLUMNS, WIDE_COLUMNS
from sensorspark.sources.landing import current_rows, latest_copies
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import read_landing


class SensorPipeline:
    """Stages of one run over the landing tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.ws = workspace or Workspace(spark)

    # landing tables -------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.data_dir, name)

    @property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    @property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @property
    def csv_lines(self) -> DataFrame:
        return self.table("csv_lines")

    @cached_property
    def sites(self) -> DataFrame:
        """Board -> normalised site label (a fixed registry of boards)."""
        return self.devices.select("device_id", normalize_label("site").alias("site"))

    # current rows ----------------------------------------------------------
    def current_plan(self) -> DataFrame:
        """Current rows as a lazy plan: each file's latest upload, each line once."""
        up = self.uploads.filter(F.col("format") == "typed")
        return current_rows(self.readings, uploads=up).select(*READING_COLUMNS)

    @cached_property
    def current(self) -> DataFrame:
        """Current rows as a lazy plan. They are as large as the landed data,
        so they are not written unless a job asks for the table
        (``current_table``); the bounded resampled table is what gets reused."""
        return self.current_plan()

    @cached_property
    def latest(self) -> DataFrame:
        """Rows of each file's latest upload with repeats: no de-duplication
        shuffle, for statistics that repeats don't change."""
        return latest_copies(self.readings, uploads=self.uploads.filter(F.col("format") == "typed"))

    def current_table(self) -> DataFrame:
        """The current table, written once per run and re-read."""
        return self.ws.materialize("current_readings", self.current_plan())

    def reuse_current_table(self) -> None:
        """Makes later stages read the written current table instead of
        recomputing current rows (for runs that write it anyway)."""
        self.__dict__["current"] = self.__dict__["latest"] = self.current_table()

    @cached_property
    def timed(self) -> DataFrame:
        """Current rows with run start and absolute event time. The start is
        parsed once per file, not once per row."""
        # One row per log file; written, as later filters on the time would otherwise parse every row's path again.
        starts = self.readings.select("file").distinct().withColumn("start_ts", run_start("file"))
        rows = self.current.join(F.broadcast(self.ws.materialize("run_starts", starts)), "file", "left")
        return rows.select(*self.current.columns, "start_ts", event_time("start_ts", "time_s").alias("timestamp_raw"))

    # resampled series ---------------------------------------------------------
    @cached_property
    def rebased_wide(self) -> DataFrame:
        """5-minute means per board and bucket, one column per channel, with the
        board's rebased clock; written once per run."""
        wide = timeline.resample_wide(self.timed)
        rebased = timeline.rebase_time(wide, keys=["device_id"], ts="t5")
        return self.ws.materialize("rebased_wide", rebased.select(*WIDE_COLUMNS))

    def resampled(self) -> DataFrame:
        """Long resampled series: one row per board, channel and bucket."""
        return self.rebased_series().drop("timestamp_norm")

    def rebased_series(self) -> DataFrame:
        """Long rebased series. Every channel has every bucket of its board, so
        the board-level clock is the clock of each of its channel series."""
        ids = ["device_id", "t5", *CONTEXT_MEANS, "timestamp_norm"]
        long = reshape.to_long(self.rebased_wide, CHANNELS, ids)
        return long.select(*REBASED_COLUMNS)

    def wide_timeline(self) -> DataFrame:
        """One row per board and tick with the context means and the channels."""
        return self.rebased_wide
