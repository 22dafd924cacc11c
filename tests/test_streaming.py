"""Streaming jobs stopped and restarted part-way equal their batch
counterparts. Landed uploads arrive as separate files in arrival order."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorspark.plans import landing
from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.schema import CHANNEL_RAW, READING_COLUMNS
from sensorspark.sources.tables import read_landing
from sensorspark.streaming import landing_streams as ls
from tests.frames import assert_same_rows


def land_by_upload(spark, table, folder, first: int | None = None, skip: int = 0):
    """Writes the uploads of ``table`` as one parquet file each, in arrival
    order; returns the number of uploads."""
    ups = [r.upload_id for r in table.select("upload_id", "ingested_at").distinct().orderBy("ingested_at", "upload_id").collect()]
    pdf = table.toPandas()
    chosen = ups[skip : (first if first is not None else len(ups))]
    os.makedirs(folder, exist_ok=True)
    for i, u in enumerate(chosen, start=skip):
        pdf[pdf.upload_id == u].to_parquet(os.path.join(folder, f"upload-{i:05d}.parquet"), index=False, coerce_timestamps="us")
    return len(ups)


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_upsert_restart_equals_current_rows(spark, small, scratch_dir):
    readings = read_landing(spark, small, "readings")
    landing_dir, target, ck = f"{scratch_dir}/landing", f"{scratch_dir}/current", f"{scratch_dir}/ck"
    total = land_by_upload(spark, readings, landing_dir, first=10)
    ls.upsert_current(spark, landing_dir, target, ck, max_files=3)
    land_by_upload(spark, readings, landing_dir, skip=10)
    ls.upsert_current(spark, landing_dir, target, ck, max_files=3)
    ls.upsert_current(spark, landing_dir, target, ck, max_files=3)
    assert total > 10
    got = ls.read_current(spark, target, readings.select(*READING_COLUMNS).schema).toPandas()
    want = SensorPipeline(spark, small).current_plan().toPandas()
    assert_same_rows(got, want)


def test_text_stream_restart_equals_batch_ingest(spark, small, scratch_dir):
    lines = read_landing(spark, small, "csv_lines")
    uploads = read_landing(spark, small, "uploads")
    landing_dir, target, ck = f"{scratch_dir}/lines", f"{scratch_dir}/typed", f"{scratch_dir}/ck"
    land_by_upload(spark, lines, landing_dir, first=2)
    ls.parse_text_stream(spark, landing_dir, f"{small}/uploads.parquet", target, ck, max_files=1)
    land_by_upload(spark, lines, landing_dir, skip=2)
    ls.parse_text_stream(spark, landing_dir, f"{small}/uploads.parquet", target, ck, max_files=1)
    got = ls.read_typed_rows(spark, target).toPandas()
    want = landing.parsed_text_rows(lines, uploads).toPandas()
    assert_same_rows(got, want)


def test_condition_counts_restart(spark, small, scratch_dir):
    readings = read_landing(spark, small, "readings")
    landing_dir, target, ck = f"{scratch_dir}/landing", f"{scratch_dir}/counts", f"{scratch_dir}/ck"
    land_by_upload(spark, readings, landing_dir, first=8)
    ls.condition_stream(spark, landing_dir, target, ck, max_files=4)
    land_by_upload(spark, readings, landing_dir, skip=8)
    ls.condition_stream(spark, landing_dir, target, ck, max_files=4)
    got = ls.read_condition_counts(spark, target).toPandas()
    first = readings.dropDuplicates(["file", "line_no"])
    from sensorspark.operators.analytics import condition_share, high_co_low_humidity

    want = condition_share(first, ["device_id"], high_co_low_humidity()).select(
        "device_id", F.col("n_total").alias("n_rows"), "n_match", "pct"
    ).toPandas()
    assert_same_rows(got, want)


def test_resample_stream_restart_is_stable(spark, small, scratch_dir):
    readings = read_landing(spark, small, "readings")
    landing_dir = f"{scratch_dir}/landing"
    paths = ls.ResampleStreamPaths(*(f"{scratch_dir}/{n}" for n in ("partials", "late", "alerts", "ck")))
    land_by_upload(spark, readings, landing_dir, first=12)
    ls.resample_stream(spark, landing_dir, paths, max_files=4)
    land_by_upload(spark, readings, landing_dir, skip=12)
    ls.resample_stream(spark, landing_dir, paths, max_files=4)
    once = f"{scratch_dir}/once"
    p2 = ls.ResampleStreamPaths(*(f"{once}/{n}" for n in ("partials", "late", "alerts", "ck")))
    ls.resample_stream(spark, landing_dir, p2)
    assert_same_rows(ls.final_buckets(spark, paths.partials).toPandas(), ls.final_buckets(spark, p2.partials).toPandas())
    ls.raise_alerts(spark, paths, -1, None)
    alerts = ls.read_alerts(spark, paths)
    assert alerts.count() == alerts.dropDuplicates(["device_id", "sensor_id", "t5"]).count()


def made_up_reading(upload, line, arrived, co=1.0):
    """A reading made up for the tests, of a run that started on 1 May."""
    values = {"device_id": 1, "upload_id": upload, "file": "lab/b1/20240501_000000.csv", "line_no": line, "time_s": float(line)}
    values |= {"ingested_at": pd.Timestamp(arrived), "co_ppm": co, "humidity_rh": 20.0, "temp_c": 20.0, "flow_ml_min": 5.0, "heater_v": 0.9}
    return values | {c: 1.0 for c in CHANNEL_RAW}


def test_quiet_and_repeated_uploads_lose_and_repeat_nothing(spark, scratch_dir):
    """Line 4 first arrives ten days late. The second upload repeats lines 2
    and 3, which were on time and must not turn late. No batch alerts."""
    uploads = [
        [made_up_reading(1, n, "2024-05-01 01:00") for n in (2, 3)],
        [made_up_reading(2, n, "2024-05-11 01:00", co=99.0) for n in (2, 3, 4, 4)],
    ]
    folder = f"{scratch_dir}/landing"
    os.makedirs(folder)
    paths = ls.ResampleStreamPaths(*(f"{scratch_dir}/{n}" for n in ("partials", "late", "alerts", "ck")))
    for i, rows in enumerate(uploads):
        pd.DataFrame(rows).to_parquet(f"{folder}/{i}.parquet", index=False, coerce_timestamps="us")
        ls.resample_stream(spark, folder, paths, max_files=1)
    means = ls.final_buckets(spark, paths.partials).collect()
    assert {r.co_mean for r in means} == {1.0} and len(means) == 14
    assert [tuple(r) for r in ls.read_late_counts(spark, paths).collect()] == [(1, 1)]
    ls.raise_alerts(spark, paths, -1, None)
    assert ls.read_alerts(spark, paths).count() == 0


def test_text_lines_landed_newest_first_all_arrive(spark, small, scratch_dir):
    lines = read_landing(spark, small, "csv_lines")
    ups = [r.upload_id for r in lines.select("upload_id", "ingested_at").distinct().orderBy(F.desc("ingested_at")).collect()]
    folder, target = f"{scratch_dir}/lines", f"{scratch_dir}/typed"
    os.makedirs(folder)
    pdf = lines.toPandas()
    for i, u in enumerate(ups):
        pdf[pdf.upload_id == u].to_parquet(f"{folder}/{i:05d}.parquet", index=False, coerce_timestamps="us")
        os.utime(f"{folder}/{i:05d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    ls.parse_text_stream(spark, folder, f"{small}/uploads.parquet", target, f"{scratch_dir}/ck", max_files=1)
    want = landing.parsed_text_rows(lines, read_landing(spark, small, "uploads")).toPandas()
    assert_same_rows(ls.read_typed_rows(spark, target).toPandas(), want)


def test_partition_rewrite_touches_only_changed_boards(spark, small, scratch_dir):
    from sensorspark.plans.series import partitioned_series, write_series_partitions

    p = SensorPipeline(spark, small)
    series = p.rebased_series()
    path = f"{scratch_dir}/series"
    boards = [r.device_id for r in series.select("device_id").distinct().orderBy("device_id").limit(2).collect()]
    write_series_partitions(series, path)
    before = {f for f in os.listdir(path) if f.startswith("device_id=")}
    changed = spark.createDataFrame([(b,) for b in boards[:1]], "device_id long")
    write_series_partitions(series, path, boards=changed)
    after = spark.read.parquet(path)
    assert {f for f in os.listdir(path) if f.startswith("device_id=")} == before
    assert_same_rows(after.select(*partitioned_series(series).columns).toPandas(), partitioned_series(series).toPandas())


def test_partition_rewrite_drops_days_without_rows(spark, small, scratch_dir):
    from sensorspark.plans.series import read_series_partitions, write_series_partitions

    series = SensorPipeline(spark, small).rebased_series()
    path = f"{scratch_dir}/series"
    write_series_partitions(series, path)
    last = series.groupBy("device_id").agg(F.max(F.to_date("t5")).alias("d")).orderBy("device_id").first()
    shorter = series.filter((F.col("device_id") != last.device_id) | (F.to_date("t5") != F.lit(last.d)))
    write_series_partitions(shorter, path, boards=spark.createDataFrame([(last.device_id,)], "device_id long"))
    assert shorter.count() < series.count()
    assert read_series_partitions(spark, path).count() == shorter.count()


def test_current_table_keeps_its_partitions_and_honours_empty_uploads(spark, scratch_dir):
    """Files made up for the test: the table has as many folders for 30 files as
    it may have for any number, and an empty re-upload removes its file."""
    folder, target = f"{scratch_dir}/landing", f"{scratch_dir}/current"
    os.makedirs(folder)
    for n in range(30):
        row = made_up_reading(n, 2, "2024-05-01 01:00") | {"file": f"lab/b1/{n}.csv"}
        pd.DataFrame([row]).to_parquet(f"{folder}/{n:02d}.parquet", index=False, coerce_timestamps="us")
    ls.upsert_current(spark, folder, target, f"{scratch_dir}/ck", max_files=11, buckets=4)
    assert len([f for f in os.listdir(target) if f.startswith("bucket=")]) == 4
    schema = spark.read.parquet(folder).select(*READING_COLUMNS).schema
    assert ls.read_current(spark, target, schema).count() == 30
    manifest = pd.DataFrame({"path": ["lab/b1/7.csv"], "upload_id": [99], "uploaded_at": [pd.Timestamp("2024-05-02")]})
    uploads = spark.createDataFrame(manifest, "path string, upload_id long, uploaded_at timestamp_ntz")
    left = {r.file for r in ls.read_current(spark, target, schema, uploads).collect()}
    assert len(left) == 29 and "lab/b1/7.csv" not in left


def test_batches_alert_as_often_as_one_pass(spark, small, scratch_dir):
    readings = read_landing(spark, small, "readings")
    land_by_upload(spark, readings, f"{scratch_dir}/landing")
    alerts = []
    for name, max_files in (("many", 4), ("one", None)):
        paths = ls.ResampleStreamPaths(*(f"{scratch_dir}/{name}/{n}" for n in ("partials", "late", "alerts", "ck")))
        ls.resample_stream(spark, f"{scratch_dir}/landing", paths, max_files=max_files)
        alerts.append({(r.device_id, r.sensor_id, r.t5) for r in ls.read_alerts(spark, paths).collect()})
    assert alerts[0] and alerts[0] == alerts[1]
