"""Landing jobs: current copies, text-log ingestion, reconciliation and
inventories of files, uploads and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.functions.columns import nan_to_null, run_start, seconds_between
from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.schema import CHANNEL_RAW, CHANNELS, READING_COLUMNS
from sensorspark.sources.landing import latest_uploads
from sensorspark.sources.text_logs import classify_lines, parse_fields

QUARANTINE_REASONS = ("short", "long", "bad_field")
#: Heater voltage from which a sensor is in its hot phase.
HIGH_HEATER_V = 0.55


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every landed file: the rows of its latest upload (latest
    arrival, then larger upload id), each (upload_id, line_no) once, all
    columns unchanged. Written as the current table of the run."""
    return SensorPipeline(spark, data_dir).current_table()


def run_starts(uploads: DataFrame) -> DataFrame:
    """Per distinct path: its board, parsed run start and number of uploads."""
    return uploads.groupBy("path").agg(
        F.max("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("n_uploads"),
    ).select("path", "device_id", run_start("path").alias("start_ts"), "n_uploads")


def run_start_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run start of every uploaded path from its first yyyyMMdd_HHmmss token;
    NULL when there is none or it is not a valid date and time."""
    return run_starts(SensorPipeline(spark, data_dir).uploads)


def timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows with their run start and absolute event time, truncated to
    milliseconds; NULL when the start or the elapsed time is missing."""
    return SensorPipeline(spark, data_dir).timed


# text logs -------------------------------------------------------------------

def distinct_lines(csv_lines: DataFrame) -> DataFrame:
    """Each (upload_id, line_no) once. Copies of a line are identical, so a
    distinct over the line's columns (a hash aggregate) keeps one."""
    return csv_lines.select("upload_id", "file", "line_no", "line", "ingested_at").distinct()


def parsed_text_rows(csv_lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Typed positional rows of all data lines of all uploads, tagged with the
    upload's board. Values depend only on each line's own text."""
    lines = classify_lines(distinct_lines(csv_lines)).filter(F.col("kind") == "data")
    typed = parse_fields(lines)
    boards = uploads.select("upload_id", "device_id")
    return typed.join(boards, "upload_id", "left").select(*READING_COLUMNS)


def skipped_line_counts(csv_lines: DataFrame) -> DataFrame:
    """Per upload, distinct lines skipped as header, blank or comment."""
    kinds = classify_lines(distinct_lines(csv_lines)).filter(F.col("kind") != "data")
    return kinds.groupBy("upload_id").pivot("kind", ["header", "blank", "comment"]).agg(F.count(F.lit(1))).na.fill(0)


def ingest_csv_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses landed text lines into typed reading rows by position and writes
    them partitioned by board and run date, with the per-upload counts of
    skipped header, blank and comment lines beside them."""
    p = SensorPipeline(spark, data_dir)
    rows = parsed_text_rows(p.csv_lines, p.uploads)
    staged = rows.withColumn("run_date", F.to_date(run_start("file")))
    written = p.ws.materialize("text_readings", staged, partition_by=["device_id", "run_date"])
    p.ws.materialize("text_skipped_lines", skipped_line_counts(p.csv_lines))
    return written.select(*READING_COLUMNS)


def quarantined_lines(csv_lines: DataFrame) -> DataFrame:
    """Lines that are not clean data lines, with the first reason that applies."""
    c = classify_lines(distinct_lines(csv_lines)).filter(F.col("reason").isNotNull())
    return c.select("upload_id", "line_no", "file", "reason", "n_fields", "line")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets text lines that cannot be read as a full reading aside in their own
    table, with the reason and field count, for inspection."""
    p = SensorPipeline(spark, data_dir)
    return p.ws.materialize("quarantined_lines", quarantined_lines(p.csv_lines))


def superseded_uploads(uploads: DataFrame) -> DataFrame:
    """Flags uploads of a path that a later one (arrival, then id) replaces."""
    w = Window.partitionBy("path")
    latest = F.max(F.struct("uploaded_at", "upload_id")).over(w)
    return uploads.withColumn("superseded", latest != F.struct("uploaded_at", "upload_id"))


def file_ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: landed rows or lines (repeats included), distinct lines,
    data lines, quarantined lines and whether a later upload superseded it."""
    p = SensorPipeline(spark, data_dir)
    per_line = p.readings.groupBy("upload_id", "line_no").agg(F.count(F.lit(1)).alias("c"))
    typed = per_line.groupBy("upload_id").agg(
        F.sum("c").alias("t_landed"), F.count(F.lit(1)).alias("t_distinct")
    )
    cl = classify_lines(p.csv_lines.select("upload_id", "line_no", "line"))
    text_line = cl.groupBy("upload_id", "line_no").agg(
        F.count(F.lit(1)).alias("c"), F.first("kind").alias("kind"), F.first("reason").alias("reason")
    )
    text = text_line.groupBy("upload_id").agg(
        F.sum("c").alias("x_landed"),
        F.count(F.lit(1)).alias("x_distinct"),
        F.count_if(F.col("kind") == "data").alias("x_data"),
        F.count_if(F.col("reason").isin(*QUARANTINE_REASONS)).alias("x_quarantined"),
    )
    up = superseded_uploads(p.uploads).join(typed, "upload_id", "left").join(text, "upload_id", "left")
    is_text = F.col("format") == "text"

    def pick(t: str, x: str):
        return F.coalesce(F.when(is_text, F.col(x)).otherwise(F.col(t)), F.lit(0)).cast("long")

    return up.select(
        "upload_id",
        "path",
        "format",
        pick("t_landed", "x_landed").alias("n_landed"),
        pick("t_distinct", "x_distinct").alias("n_distinct"),
        pick("t_distinct", "x_data").alias("n_data"),
        F.coalesce(F.when(is_text, F.col("x_quarantined")), F.lit(0)).cast("long").alias("n_quarantined"),
        "superseded",
    )


def late_uploads(uploads: DataFrame, limit_hours: float = 48.0) -> DataFrame:
    """Uploads that arrived more than ``limit_hours`` after their run start."""
    u = uploads.withColumn("start_ts", run_start("path")).filter(F.col("start_ts").isNotNull())
    delay = seconds_between("start_ts", "uploaded_at") / 3600.0
    u = u.withColumn("delay_hours", delay).filter(F.col("delay_hours") > limit_hours)
    return u.select("upload_id", "path", "device_id", "start_ts", "uploaded_at", "delay_hours")


def late_uploads_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that arrived more than two days after their run started."""
    return late_uploads(SensorPipeline(spark, data_dir).uploads)


def clock_resets(current: DataFrame) -> DataFrame:
    """Files whose elapsed time falls back mid-file: per file, the number of
    rows whose time is below the previous row's (by line number) and the
    first such line. A window per file: a file holds one run."""
    rows = current.select("file", "device_id", "line_no", nan_to_null("time_s").alias("t")).filter(F.col("t").isNotNull())
    w = Window.partitionBy("file").orderBy("line_no")
    rows = rows.withColumn("reset", F.col("t") < F.lag("t", 1).over(w))
    return rows.filter("reset").groupBy("file").agg(
        F.max("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("n_resets"),
        F.min("line_no").alias("first_reset_line"),
    )


def clock_reset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files whose logger clock restarted mid-file."""
    return clock_resets(SensorPipeline(spark, data_dir).current)


def heater_phases(timed: DataFrame, threshold: float = HIGH_HEATER_V) -> DataFrame:
    """Every file cut into maximal runs of rows with the heater at or above
    ``threshold`` and below it, with each channel's mean per run. Rows without a
    heater voltage are left out and end no run. A window per file: a file holds
    one run of the logger, and its rows stay where the window put them."""
    w = Window.partitionBy("file").orderBy("line_no")
    rows = timed.filter(F.col("heater_v").isNotNull() & ~F.isnan("heater_v"))
    rows = rows.withColumn("phase", F.when(F.col("heater_v") >= threshold, "high").otherwise("low"))
    rows = rows.withColumn("turn", (F.col("phase") != F.lag("phase", 1).over(w)).cast("long"))
    rows = rows.withColumn("phase_no", F.coalesce(F.sum("turn").over(w), F.lit(0)))
    means = {"co_avg": "co_ppm", "rh_avg": "humidity_rh", **dict(zip(CHANNELS, CHANNEL_RAW))}
    return rows.groupBy("file", "phase_no").agg(
        F.min("device_id").alias("device_id"),
        F.min("phase").alias("phase"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min_by("timestamp_raw", "line_no").alias("start_at"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(nan_to_null(raw)).alias(name) for name, raw in means.items()],
    )


def heater_phase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples of a temperature-modulated gas sensor: one row per heater
    phase of every current file with the mean of each channel, which 5-minute
    means would blur."""
    return heater_phases(SensorPipeline(spark, data_dir).timed)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board: all landed rows, exact duplicates, files, files landed by
    several uploads and distinct lines of superseded uploads."""
    p = SensorPipeline(spark, data_dir)
    r = p.readings
    up = p.uploads.filter(F.col("format") == "typed")
    winners = latest_uploads(r, uploads=up).withColumn("winner", F.lit(True))
    per_line = r.groupBy("device_id", "file", "upload_id", "line_no").agg(F.count(F.lit(1)).alias("c"))
    per_upload = per_line.groupBy("device_id", "file", "upload_id").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("lines")
    )
    per_upload = per_upload.join(winners, ["file", "upload_id"], "left")
    per_file = per_upload.groupBy("device_id", "file").agg(
        F.sum("rows").alias("rows"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("n_up"),
        F.sum(F.when(F.col("winner").isNull(), F.col("lines")).otherwise(0)).alias("superseded"),
    )
    return per_file.groupBy("device_id").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        (F.sum("rows") - F.sum("lines")).cast("long").alias("n_exact_dups"),
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("n_up") > 1).alias("n_reuploaded_files"),
        F.sum("superseded").cast("long").alias("n_superseded_rows"),
    )


def run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current log file: board, run start, rows, elapsed-time
    range and end time (start + largest elapsed time, milliseconds)."""
    from sensorspark.functions.columns import event_time

    cur = SensorPipeline(spark, data_dir).current
    agg = cur.groupBy("file").agg(
        F.max("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(nan_to_null("time_s")).alias("min_time_s"),
        F.max(nan_to_null("time_s")).alias("max_time_s"),
    )
    agg = agg.withColumn("start_ts", run_start("file"))
    agg = agg.withColumn("end_ts", event_time("start_ts", "max_time_s"))
    return agg.select("file", "device_id", "start_ts", "n_rows", "min_time_s", "max_time_s", "end_ts")


def rows_after_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards that logged rows after their registry retirement time."""
    p = SensorPipeline(spark, data_dir)
    retired = p.devices.filter(F.col("retired_at").isNotNull()).select("device_id", "retired_at")
    # The registry is fixed: more data never adds boards.
    j = p.timed.join(F.broadcast(retired), "device_id").filter(F.col("timestamp_raw") > F.col("retired_at"))
    return j.groupBy("device_id").agg(
        F.first("retired_at").alias("retired_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("timestamp_raw").alias("first_ts"),
        F.max("timestamp_raw").alias("last_ts"),
    )


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and UTC day: rows, distinct files and mean environment values."""
    t = SensorPipeline(spark, data_dir).timed.filter(F.col("timestamp_raw").isNotNull())
    return t.groupBy("device_id", F.to_date("timestamp_raw").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file").alias("n_files"),
        F.avg(nan_to_null("co_ppm")).alias("co_avg"),
        F.avg(nan_to_null("humidity_rh")).alias("rh_avg"),
        F.avg(nan_to_null("temp_c")).alias("temp_avg"),
    )
