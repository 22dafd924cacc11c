"""Streaming landing jobs.

* ``parse_text_stream``  text lines -> typed rows, each line once
* ``upsert_current``     merges each newer upload of a file into a table in
                         fixed buckets of files, replacing the file's rows
* ``resample_stream``    5-minute means with a 48-hour lateness limit, kept
                         as per-batch partial sums; alerts for closed
                         buckets that break a validity rule
* ``condition_stream``   running per-board counts of the CO/humidity rule

All but the upsert count each line once, however late or often it lands. They
keep the line ranges that earlier batches delivered, one row per stretch of
lines, beside their output. Every batch writes to partitions of its own, so a
batch that is repeated after a failure replaces what it wrote before.
"""

from __future__ import annotations

import datetime
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sensorspark.functions.columns import event_time, nan_to_null, run_start
from sensorspark.functions.rules import invalid_flags, is_invalid
from sensorspark.operators.analytics import high_co_low_humidity
from sensorspark.schema import CHANNEL_RAW, CHANNELS, CONTEXT_MEANS, CONTEXT_RAW, LINE_FIELDS, READING_COLUMNS, RESAMPLED_COLUMNS
from sensorspark.sources.landing import current_rows, latest_copies
from sensorspark.sources.sinks import gather_partitions, overwrite_partitions
from sensorspark.sources.text_logs import classify_lines, parse_fields


def stream_source(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A parquet landing location read as a stream with the schema of what is
    there now. A directory is watched for new files; a single landed file
    is read through a glob that matches only itself (the file source needs
    a directory or a pattern)."""
    schema = spark.read.parquet(path).schema
    src = path
    if not path.endswith("/") and os.path.splitext(path)[1] == ".parquet":
        src = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(src)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _held(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; empty when nothing was written there yet."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


LINES_PER_BLOCK = 10_000


def first_arrivals(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int, owner: str = "file") -> DataFrame:
    """The batch's rows whose (``owner``, line_no) no earlier batch delivered,
    each line once, as its first arrival.

    Ranges of delivered lines are held per owner and block of lines, so a long
    file is spread over many tasks and the record grows with the blocks, not
    with the lines.
    """
    kind = batch.schema[owner].dataType.simpleString()
    schema = f"{owner} {kind}, block long, line_from long, line_to long, batch_id int"
    seen = _held(spark, seen_path, schema).filter(F.col("batch_id") < batch_id)
    seen = seen.select(F.col(owner).alias("_o"), F.col("block").alias("_b"), "line_from", "line_to")
    rows = batch.withColumn("block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    known = (F.col(owner) == F.col("_o")) & (F.col("block") == F.col("_b")) & F.col("line_no").between(F.col("line_from"), F.col("line_to"))
    order = Window.partitionBy(owner, "block", "line_no").orderBy("ingested_at", "upload_id")
    return rows.join(seen, known, "left_anti").withColumn("_n", F.row_number().over(order)).filter("_n = 1").drop("_n")


def record_lines(fresh: DataFrame, seen_path: str, batch_id: int, owner: str = "file") -> None:
    """Adds the lines of ``fresh`` (from ``first_arrivals``) to the record."""
    stretch = F.col("line_no") - F.row_number().over(Window.partitionBy(owner, "block").orderBy("line_no"))
    ranges = fresh.select(owner, "block", "line_no", stretch.alias("_s")).groupBy(owner, "block", "_s").agg(
        F.min("line_no").alias("line_from"), F.max("line_no").alias("line_to")
    )
    overwrite_partitions(ranges.drop("_s").withColumn("batch_id", F.lit(batch_id)), seen_path, ["batch_id"])


def _run(writer, once: bool = True):
    q = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        q.awaitTermination()
    return q


# text lines -> typed rows ----------------------------------------------------------

def parse_text_stream(
    spark: SparkSession,
    lines_path: str,
    uploads_path: str,
    target: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
):
    """Parses newly landed text lines into typed rows added to ``target``.

    Each (upload_id, line_no) adds one row. The manifest at ``uploads_path`` is
    read again for every batch, so uploads that land while the stream runs find
    their board. Read the table with ``read_typed_rows``.
    """
    seen = f"{target}_lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(spark, batch, seen, batch_id, "upload_id").persist()
        try:
            typed = parse_fields(classify_lines(fresh).filter(F.col("kind") == "data"))
            boards = spark.read.parquet(uploads_path).select("upload_id", "device_id")
            rows = typed.join(boards, "upload_id", "left").select(*READING_COLUMNS)
            overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), target, ["batch_id"])
            record_lines(fresh, seen, batch_id, "upload_id")
        finally:
            fresh.unpersist()

    s = stream_source(spark, lines_path, max_files)
    return _run(s.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once)


def read_typed_rows(spark: SparkSession, target: str) -> DataFrame:
    ids = "device_id long, upload_id long, file string, line_no long, ingested_at timestamp_ntz, "
    return _held(spark, target, ids + ", ".join(f"{c} double" for c in LINE_FIELDS)).select(*READING_COLUMNS)


# upsert of current readings ---------------------------------------------------------

def merge_uploads(spark: SparkSession, batch: DataFrame, target: str, buckets: int) -> None:
    """Merges one batch of landed rows into the current table at ``target``.

    The table is partitioned by a hash of the file into a fixed number of
    buckets, and only those the batch touches are read and replaced. Per file
    the newest upload stays, each line once, so repeating a batch changes
    nothing. The merged rows are checkpointed first: no plan reads what it
    overwrites.
    """
    bucket = F.pmod(F.xxhash64("file"), F.lit(buckets)).cast("int").alias("bucket")
    rows = batch.select(*READING_COLUMNS)
    touched = [r.bucket for r in rows.select(bucket).distinct().collect()]  # ``buckets`` numbers at most
    if _exists(spark, target):
        table = StructType([*rows.schema.fields, StructField("bucket", IntegerType())])
        held = _held(spark, target, table).filter(F.col("bucket").isin(touched))
        rows = rows.unionByName(held.drop("bucket"))
    merged = current_rows(rows).checkpoint(eager=True)
    overwrite_partitions(gather_partitions(merged.select("*", bucket), ["bucket"]), target, ["bucket"])


def upsert_current(
    spark: SparkSession,
    readings_path: str,
    target: str,
    checkpoint: str,
    max_files: int | None = 1000,
    once: bool = True,
    buckets: int = 64,
):
    """Keeps ``target`` equal to the current copy of every file as uploads
    land; restartable through the stream checkpoint. No lateness limit:
    uploads weeks late still replace older copies. ``buckets`` is fixed for the
    life of the table; choose it so that a bucket fits a few tasks."""
    s = stream_source(spark, readings_path, max_files)
    w = s.writeStream.foreachBatch(lambda df, _id: merge_uploads(spark, df, target, buckets))
    return _run(w.option("checkpointLocation", checkpoint), once)


def read_current(spark: SparkSession, target: str, schema, uploads: DataFrame | None = None) -> DataFrame:
    """The current table. With the ``uploads`` manifest, a file whose latest
    upload landed no rows has none here either."""
    table = _held(spark, target, schema).select(*READING_COLUMNS)
    return table if uploads is None else latest_copies(table, uploads=uploads)


# streaming resample, alerts and lateness --------------------------------------------

@dataclass
class ResampleStreamPaths:
    partials: str
    late: str
    alerts: str
    checkpoint: str

    @property
    def lines(self) -> str:
        """Record of the lines delivered so far."""
        return f"{self.partials}_lines"

    @property
    def clock(self) -> str:
        """Newest arrival of each batch."""
        return f"{self.partials}_clock"


ALERT_SCHEMA = (
    "device_id long, sensor_id string, t5 timestamp_ntz, rh_bad boolean, co_bad boolean, "
    "heater_bad boolean, res_bad boolean, batch_id int"
)
LATE_SCHEMA = "device_id long, n_late long, batch_id int"
PARTIAL_SCHEMA = "device_id long, t5 timestamp_ntz, n long, " + ", ".join(
    f"{m}__c long, {m}__s double" for m in CONTEXT_MEANS + CHANNELS
)


def _bucket_partials(rows: DataFrame) -> DataFrame:
    """Per (board, bucket): row count and per-measure value counts and sums."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c, name in list(zip(CONTEXT_RAW, CONTEXT_MEANS)) + list(zip(CHANNEL_RAW, CHANNELS)):
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"{name}__c"), F.sum(v).alias(f"{name}__s")]
    return rows.groupBy("device_id", "t5").agg(*aggs)


def final_buckets(spark: SparkSession, partials_path: str, since: datetime.datetime | None = None) -> DataFrame:
    """5-minute means per board, channel and bucket from all partial sums, of
    buckets that start at ``since`` or later."""
    p = _held(spark, partials_path, PARTIAL_SCHEMA)
    if since is not None:
        p = p.filter(F.col("t5") >= F.lit(since).cast("timestamp_ntz"))
    names = CONTEXT_MEANS + CHANNELS
    aggs = [F.try_divide(F.sum(f"{n}__s"), F.sum(f"{n}__c").cast("double")).alias(n) for n in names]
    wide = p.groupBy("device_id", "t5").agg(*aggs)
    long = wide.unpivot(["device_id", "t5", *CONTEXT_MEANS], CHANNELS, "sensor_id", "res_mean")
    return long.select(*RESAMPLED_COLUMNS)


def _alert_rows(buckets: DataFrame) -> DataFrame:
    flags = invalid_flags()
    return buckets.filter(is_invalid()).select("device_id", "sensor_id", "t5", *[v.alias(k) for k, v in flags.items()])


def resample_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: ResampleStreamPaths, lateness: datetime.timedelta) -> None:
    """One micro-batch: bucket partial sums and late-row counts are written
    to their batch partition (a replayed batch overwrites its own output),
    then buckets closed by the batch's arrival clock (bucket end + lateness
    before the newest arrival) get their alert, once."""
    # Persisted, as the fresh rows feed three outputs.
    b = first_arrivals(spark, batch, paths.lines, batch_id)
    b = b.select("device_id", "file", "block", "line_no", "t5", "_late", *CONTEXT_RAW, *CHANNEL_RAW).persist()
    try:
        accepted = b.filter(~F.col("_late"))
        overwrite_partitions(_bucket_partials(accepted).withColumn("batch_id", F.lit(batch_id)), paths.partials, ["batch_id"])
        late = b.filter(F.col("_late")).groupBy("device_id").agg(F.count(F.lit(1)).alias("n_late"))
        overwrite_partitions(late.withColumn("batch_id", F.lit(batch_id)), paths.late, ["batch_id"])
        record_lines(b, paths.lines, batch_id)
        oldest, clock = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    finally:
        b.unpersist()
    if clock is None:
        return
    clocks = _held(spark, paths.clock, "clock timestamp_ntz, batch_id int").filter(F.col("batch_id") < batch_id)
    before = clocks.agg(F.max("clock")).first()[0]
    # Older buckets were closed before and have no new rows in this batch.
    since = None if before is None else min(before, oldest) - lateness - datetime.timedelta(minutes=5)
    raise_alerts(spark, paths, batch_id, clock - lateness, since)
    row = spark.createDataFrame([(clock, batch_id)], "clock timestamp_ntz, batch_id int")
    overwrite_partitions(row, paths.clock, ["batch_id"])


def raise_alerts(spark: SparkSession, paths: ResampleStreamPaths, batch_id: int, closed_before, since=None) -> None:
    """Alerts for buckets whose end lies before ``closed_before`` (None: all
    buckets) and that have not alerted in an earlier batch. Buckets that start
    before ``since`` are not looked at again."""
    final = final_buckets(spark, paths.partials, since)
    if closed_before is not None:
        end = F.timestamp_add("MINUTE", F.lit(5), F.col("t5"))
        final = final.filter(end < F.lit(closed_before).cast("timestamp_ntz"))
    alerts = _alert_rows(final)
    seen = _held(spark, paths.alerts, ALERT_SCHEMA).filter(F.col("batch_id") != batch_id)
    alerts = alerts.join(seen.select("device_id", "sensor_id", "t5"), ["device_id", "sensor_id", "t5"], "left_anti")
    alerts = alerts.checkpoint(eager=True)
    overwrite_partitions(alerts.withColumn("batch_id", F.lit(batch_id)), paths.alerts, ["batch_id"])


def resample_stream(
    spark: SparkSession,
    readings_path: str,
    paths: ResampleStreamPaths,
    lateness_hours: float = 48.0,
    max_files: int | None = None,
    once: bool = True,
):
    """Maintains 5-minute means from the landing stream.

    A row is late when it arrives more than ``lateness_hours`` after the end
    of its bucket; late rows are only counted. Each (file, line_no) counts
    once, by its first arrival, as on time or as late.
    """
    lateness = datetime.timedelta(hours=lateness_hours)
    s = stream_source(spark, readings_path, max_files)
    s = s.withColumn("timestamp_raw", event_time(run_start("file"), "time_s")).filter(F.col("timestamp_raw").isNotNull())
    s = s.withColumn("t5", F.window("timestamp_raw", "5 minutes").start)
    limit = F.timestamp_add("SECOND", F.lit(int(lateness.total_seconds()) + 300), F.col("t5"))
    s = s.withColumn("_late", F.col("ingested_at") > limit)
    w = s.writeStream.foreachBatch(lambda df, i: resample_batch(spark, df, i, paths, lateness)).option(
        "checkpointLocation", paths.checkpoint
    )
    return _run(w, once)


def read_alerts(spark: SparkSession, paths: ResampleStreamPaths) -> DataFrame:
    cols = ["device_id", "sensor_id", "t5", "rh_bad", "co_bad", "heater_bad", "res_bad"]
    return _held(spark, paths.alerts, ALERT_SCHEMA).select(*cols)


def read_late_counts(spark: SparkSession, paths: ResampleStreamPaths) -> DataFrame:
    return _held(spark, paths.late, LATE_SCHEMA).groupBy("device_id").agg(F.sum("n_late").alias("n_late"))


# running condition counts --------------------------------------------------------------

def condition_stream(
    spark: SparkSession,
    readings_path: str,
    target: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
):
    """Running per-board counts of rows with CO > 10 ppm and humidity < 30 %.

    Each (file, line_no) counts once. A batch writes the counts of its new
    lines; their sum is the answer.
    """
    seen = f"{target}_lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("device_id", "file", "line_no", "ingested_at", "upload_id", "co_ppm", "humidity_rh")
        fresh = first_arrivals(spark, rows, seen, batch_id).persist()
        try:
            counts = fresh.groupBy("device_id").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.coalesce(high_co_low_humidity(), F.lit(False))).alias("n_match"),
            )
            overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id)), target, ["batch_id"])
            record_lines(fresh, seen, batch_id)
        finally:
            fresh.unpersist()

    s = stream_source(spark, readings_path, max_files)
    return _run(s.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once)


def read_condition_counts(spark: SparkSession, target: str) -> DataFrame:
    parts = _held(spark, target, "device_id long, n_rows long, n_match long, batch_id int")
    total = parts.groupBy("device_id").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_match").alias("n_match"))
    return total.withColumn("pct", F.col("n_match") * 100.0 / F.col("n_rows"))
