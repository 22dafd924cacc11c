"""Edge cases of parsing, fills, splits, windows and distribution tables.
All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorspark.functions.columns import event_time, parse_number, run_start
from sensorspark.operators import analytics, profile, quality, supervised
from sensorspark.plans import forecasting, series
from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.schema import CONTEXT_MEANS, LAGS
from sensorspark.sources.csv_logs import read_csv_logs
from sensorspark.sources.text_logs import classify_lines, parse_fields

T0 = dt.datetime(2024, 1, 1)


def ticks(n, step_min=5):
    return [T0 + dt.timedelta(minutes=step_min * i) for i in range(n)]


def test_csv_scan_is_tolerant(spark, tmp_path):
    header = "Time," + ",".join(f"c{i}" for i in range(19))
    good = ",".join(str(i) for i in range(20))
    bad = "1,ERR," + ",".join("1" for _ in range(18))
    short = "2,3,4"
    long = "3," + ",".join(str(i) for i in range(1, 20)) + ",OK,extra"
    (tmp_path / "20240101_000000.csv").write_text("\n".join([header, good, bad, short, long]) + "\n")
    rows = read_csv_logs(spark, str(tmp_path)).orderBy("time_s").collect()
    assert len(rows) == 4
    assert rows[1].co_ppm is None
    assert rows[2].humidity_rh == 4.0 and rows[2].temp_c is None and rows[2].r14 is None
    assert rows[3].r14 == 19.0
    assert rows[0].file.endswith("20240101_000000.csv")


def test_run_start_parsing(spark):
    paths = [
        "site/SER/20240229_235959.csv",
        "site/SER/export_0000001c.csv",
        "site/SER/20241301_000000.csv",
        "site/SER/20240101_250000.csv",
        "reprocess_20240301_000000/site/20230101_010101.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(run_start("path")).collect()]
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59), None, None, None, dt.datetime(2024, 3, 1)]


def test_number_literals(spark):
    toks = ["1", " -2.5 ", "3e2", ".5", "5.", "nan", "ERR", "--", "", "#N/A", "1.2.3", "+7\r"]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [1.0, -2.5, 300.0, 0.5, 5.0, None, None, None, None, None, None, 7.0]


def test_line_classes_and_positional_fields(spark):
    lines = [
        ("Time,a,b", "header"),
        ("", "blank"),
        ("   \r", "blank"),
        ("#DIAG x", "comment"),
        ("1,2,3", "short"),
        (",".join(["1"] * 21), "long"),
        (",".join(["1"] * 19 + ["nan"]), "bad_field"),
        (",".join(["1"] * 19 + [""]), None),
    ]
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(lines)], "line_no long, line string")
    c = classify_lines(df).orderBy("line_no").collect()
    assert [r.reason for r in c] == [r for _, r in lines]
    typed = parse_fields(classify_lines(df).filter(F.col("line_no") == 4)).first()
    assert (typed.time_s, typed.co_ppm, typed.humidity_rh, typed.temp_c) == (1.0, 2.0, 3.0, None)


def test_condition_share_counts_unreadable_lines_in_total(spark):
    rows = [("1,12,25",), ("",), ("1,x,y",), ("1,20,10",), ("1,5",)]
    df = spark.createDataFrame(rows, "line string")
    f = F.split("line", ",", -1)
    d = df.select(F.size(f).alias("nf"), parse_number(F.try_element_at(f, F.lit(2))).alias("co"), parse_number(F.try_element_at(f, F.lit(3))).alias("rh"))
    r = analytics.condition_share(d, [], (F.col("nf") >= 3) & analytics.high_co_low_humidity("co", "rh")).first()
    assert (r.n_match, r.n_total) == (2, 5)
    assert r.pct == pytest.approx(40.0)
    empty = analytics.condition_share(d.limit(0), [], F.lit(True)).first()
    assert (empty.n_total, empty.pct) == (0, None)


@pytest.mark.parametrize("n,expected", [(90, (62, 19, 9)), (100, (70, 20, 10))])
def test_chronological_split_uses_binary_doubles(spark, n, expected):
    df = spark.createDataFrame([(1, t) for t in ticks(n)], "k int, ts timestamp_ntz")
    s = supervised.chronological_split(df, ["k"], "ts", pos_col="pos")
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert (counts["train"], counts["val"], counts["test"]) == expected
    assert s.filter("split = 'test'").agg(F.min("pos"), F.max("pos")).first() == (0, expected[2] - 1)


def test_sliding_sequences(spark):
    rows = [(1, t, float(i), float(i + 1)) for i, t in enumerate(ticks(5))]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v double, y double")
    out = supervised.sliding_sequences(df, ["k"], "ts", ["v"], ["y"], length=3).orderBy("end_ts").collect()
    assert [[x[0] for x in r.x] for r in out] == [[0.0, 1.0, 2.0], [1.0, 2.0, 3.0]]
    assert [r.y[0] for r in out] == [3.0, 4.0]


def test_box_stats(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 100)], "k int, v double")
    r = profile.box_stats(df, ["k"], "v").first()
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n_outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(float(v), 7.0) for v in range(5)], "a double, b double")
    h = profile.histogram(df, ["a", "b"], bins=2).orderBy("measure", "bin").collect()
    assert [(r.measure, r["count"]) for r in h] == [("a", 2), ("a", 3), ("b", 0), ("b", 5)]
    assert h[2].lo == pytest.approx(6.5) and h[3].hi == pytest.approx(7.5)


def test_exact_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.normal(size=3000), 2)  # many repeated values
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    b = quality.quantile_bounds(df, ["x"], 0.01, 0.99).first()
    s = np.sort(vals)
    n = len(s)
    assert b.lo == s[int(np.ceil(0.01 * n)) - 1]
    assert b.hi == s[int(np.ceil(0.99 * n)) - 1]
    a = quality.quantile_bounds(df, ["x"], 0.01, 0.99, rel_err=1e-4).first()
    for p, v in ((0.01, a.lo), (0.99, a.hi)):
        ranks = np.nonzero(s == v)[0] + 1
        assert np.min(np.abs(ranks - p * n)) <= 1e-4 * n + 1


def test_winsorize_clamps_and_keeps_nulls(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,), (9.0,)], "v double")
    bounds = spark.createDataFrame([("v", 2.0, 8.0)], "measure string, lo double, hi double")
    got = [r.v for r in quality.winsorize(df, bounds, ["v"]).collect()]
    assert got == [2.0, 5.0, None, 8.0]


def test_sample_depends_on_key_only(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = quality.sample_rows(df, ["k"], 0.2, 42)
    b = quality.sample_rows(df.repartition(7).orderBy(F.rand(1)), ["k"], 0.2, 42)
    ka = sorted(r.k for r in a.collect())
    assert ka == sorted(r.k for r in b.collect())
    n = 20000
    assert abs(len(ka) - 0.2 * n) <= 5 * (0.16 * n) ** 0.5


def test_board_with_header_lines_only_keeps_a_row(spark, scratch_dir):
    at = dt.datetime(2024, 1, 2)
    row = "1,12.5,20," + ",".join("1" for _ in range(17))
    lines = [(1, "a.csv", 1, "Time,CO"), (2, "b.csv", 1, "Time,CO"), (2, "b.csv", 2, row)]
    schema = "upload_id long, file string, line_no long, line string, ingested_at timestamp_ntz"
    spark.createDataFrame([(*r, at) for r in lines], schema).write.parquet(f"{scratch_dir}/csv_lines.parquet")
    spark.createDataFrame([(1, 10), (2, 20)], "upload_id long, device_id long").write.parquet(f"{scratch_dir}/uploads.parquet")
    got = series.humid_high_co_share(spark, scratch_dir).orderBy("device_id").collect()
    assert [tuple(r) for r in got] == [(10, 0, 0, None), (20, 1, 1, 100.0)]


def test_next_bucket_forecast_uses_the_latest_bucket(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = forecasting.forecast_next_bucket(spark, folder).toPandas()
    p = SensorPipeline(spark, folder)
    coefs = {(m.device_id, m.sensor_id): m for m in forecasting.linear_models(p).collect()}
    table = p.rebased_series().toPandas().sort_values("timestamp_norm")
    assert len(got) == len(coefs) > 0
    for r in got.itertuples():
        own = table[(table.device_id == r.device_id) & (table.sensor_id == r.sensor_id)]
        m, res = coefs[r.device_id, r.sensor_id], own.res_mean.to_numpy()
        x = [*own.iloc[-1][CONTEXT_MEANS], res[-1], *(res[-1 - k] for k in LAGS)]
        assert r.last_t5 == own.t5.iloc[-1]
        np.testing.assert_allclose(r.yhat, m.intercept + np.dot(m.coef, np.array(x, float)), rtol=1e-9)


def test_event_time_takes_the_logged_decimal(spark):
    df = spark.createDataFrame([(1.001,), (8.29,), (1.0009,), (float("nan"),), (None,)], "s double")
    got = [r[0] for r in df.select(event_time(F.lit(T0).cast("timestamp_ntz"), "s")).collect()]
    assert got == [T0 + dt.timedelta(milliseconds=m) for m in (1001, 8290, 1000)] + [None, None]
