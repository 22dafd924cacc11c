"""Hand-sized golden values on two short CSV runs.

The rows below are made up for the test: two files, start times in the file
names, R3..R14 hold the constants 3..14 and one R2 field is empty.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorspark.functions.columns import event_time, run_start
from sensorspark.operators import analytics, quality, reshape, timeline
from sensorspark.schema import CHANNELS, CONTEXT_MEANS
from sensorspark.sources.csv_logs import read_csv_logs

HEADER = "Time [s],CO,RH,T,Flow,Heater," + ",".join(f"S{i}" for i in range(1, 15))
FILE_A = [(0, 0, 50, 25, 240, 0.9, 10, 20), (150.5, 12, 25, 25, 240, 0.2, 14, None), (300, 10, 25, 26, 240, 0.9, 20, 30), (599.9999, 20, 30, 28, 240, 0, 22, 34)]
FILE_B = [(0, 15, 20, 24, 0, 0.5, 30, None), (300, 5, 120, 23, 240, 0.2, 40, 50)]


def _line(row):
    vals = ["" if v is None else str(v) for v in row] + [str(i) for i in range(3, 15)]
    return ",".join(vals)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    for name, rows in (("20200101_000000.csv", FILE_A), ("20200101_010000.csv", FILE_B)):
        (d / name).write_text("\n".join([HEADER] + [_line(r) for r in rows]) + "\n")
    df = read_csv_logs(spark, str(d))
    return df.withColumn("device_id", F.lit(1).cast("long"))


@pytest.fixture(scope="module")
def timed(raw):
    return raw.withColumn("start_ts", run_start("file")).withColumn("timestamp_raw", event_time("start_ts", "time_s"))


@pytest.fixture(scope="module")
def wide(timed):
    w = timeline.resample_wide(timed)
    return timeline.rebase_time(w, ["device_id"], "t5").orderBy("t5").cache()


@pytest.fixture(scope="module")
def long(wide):
    ids = ["device_id", "t5", *CONTEXT_MEANS, "timestamp_norm"]
    return reshape.to_long(wide, CHANNELS, ids)


def test_event_time_truncates_to_milliseconds(timed):
    rows = timed.filter(F.col("time_s") > 599).select("timestamp_raw").collect()
    assert rows[0][0] == dt.datetime(2020, 1, 1, 0, 9, 59, 999000)


def test_unpivot_keeps_every_channel_row(timed):
    ids = ["file", "time_s"]
    assert reshape.to_long(timed, [f"r{i}" for i in range(1, 15)], ids).count() == 84


def test_resample_buckets_and_means(wide, long):
    assert long.count() == 56
    got = [(r.t5.strftime("%H:%M"), r.R1, r.R2) for r in wide.collect()]
    assert got == [("00:00", 12.0, 20.0), ("00:05", 21.0, 32.0), ("01:00", 30.0, None), ("01:05", 40.0, 50.0)]


def test_rebased_clock_closes_gaps(wide):
    assert [r.timestamp_norm.strftime("%H:%M") for r in wide.collect()] == ["00:00", "00:05", "00:10", "00:15"]


def test_regular_grid_on_real_time(wide):
    g = timeline.regular_grid(wide, ["device_id"], "t5", ["R1"])
    assert g.count() == 14
    assert g.filter("present").count() == 4


def test_null_audit_and_rule_sets(long):
    nulls = quality.null_counts(long, ["res_mean"]).first()
    assert nulls["null_res_mean"] == 1
    assert quality.invalid_rows(long).count() == 14
    assert quality.clean_ranges(long).count() == 28


def test_query_i_heater_gate(raw):
    thr = analytics.max_threshold(raw, ["device_id"])
    r = analytics.high_heater_co(raw, thr, ["device_id"]).first()
    assert r.threshold == pytest.approx(0.54)
    assert (r.n_rows, r.total_co, r.avg_co, r.max_co) == (2, 10.0, 5.0, 10.0)


def test_query_ii_channel_stats(raw):
    st = analytics.channel_stats(analytics.channel_moments(raw, ["device_id"]), ["device_id"])
    got = {r.sensor_id: (r.mean_res, r.var_res) for r in st.collect()}
    assert got["R1"] == pytest.approx((22.666667, 119.466667), rel=1e-6)
    assert got["R2"] == pytest.approx((33.5, 155.666667), rel=1e-6)


def test_query_iii_condition_share(raw):
    r = analytics.condition_share(raw, ["device_id"], analytics.high_co_low_humidity()).first()
    assert (r.n_match, r.n_total) == (2, 6)


def test_query_iv_divider_resistance(raw):
    got = {r.heater_v: r.max_r for r in analytics.max_resistance_by_voltage(raw, []).collect()}
    assert sorted(got) == [0.2, 0.5, 0.9]
    assert got[0.2] == pytest.approx(24_000_000)
    assert got[0.5] == pytest.approx(9_000_000)
    assert got[0.9] == pytest.approx(4_555_555.56, rel=1e-9)


def test_query_v_tumbling_window(long):
    r10 = long.filter(F.col("sensor_id") == "R10")
    rows = timeline.rollup_window(r10, ["device_id"], "timestamp_norm", ["co_mean", "rh_mean"], "25 minutes").collect()
    assert len(rows) == 1
    assert rows[0].t_start == dt.datetime(2025, 8, 31, 23, 55)
    assert rows[0]["co_mean_25m"] == pytest.approx(10.25)
    assert rows[0]["rh_mean_25m"] == pytest.approx(51.25)
