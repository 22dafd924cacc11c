"""Known-answer tests of the numerical kernels and the model operators."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from sensorspark.kernels.unitroot import adf, mackinnon_p
from sensorspark.operators import metrics

T0 = dt.datetime(2024, 1, 1)


def test_mackinnon_p_at_critical_values():
    assert mackinnon_p(-3.43035) == pytest.approx(0.01, abs=5e-4)
    assert mackinnon_p(-2.86154) == pytest.approx(0.05, abs=5e-4)
    assert mackinnon_p(-2.56677) == pytest.approx(0.10, abs=1e-3)
    assert mackinnon_p(-20) == 0.0 and mackinnon_p(3) == 1.0


def test_adf_separates_ar1_from_random_walk():
    rng = np.random.default_rng(11)
    e = rng.standard_normal(5000)
    ar = np.zeros(5000)
    for i in range(1, 5000):
        ar[i] = 0.7 * ar[i - 1] + e[i]
    walk = np.cumsum(rng.standard_normal(2000))
    a, w = adf(ar), adf(walk)
    assert a["p_value"] < 0.01
    assert w["p_value"] > 0.05
    assert a["nobs"] == 5000 - a["used_lag"] - 1


def test_r2_floor_on_constant_labels(spark):
    df = spark.createDataFrame([(1, 2.0, 2.5)] * 3, "k int, y double, yhat double")
    r = metrics.regression_metrics(df, ["k"]).first()
    assert r.r2 == pytest.approx(1 - 0.75 / 1e-9)
    assert r.mape == pytest.approx(0.25)


KEYS = ["k", "split"]


def test_durbin_levinson_matches_direct_yule_walker_solves():
    from sensorspark.kernels.correlogram import durbin_levinson

    rng = np.random.default_rng(12)
    x = np.zeros(800)
    for i in range(2, 800):
        x[i] = 0.5 * x[i - 1] - 0.3 * x[i - 2] + rng.standard_normal()
    e = x - x.mean()
    r = np.array([np.sum(e[k:] * e[: len(e) - k]) / np.sum(e * e) for k in range(0, 21)])
    got = durbin_levinson(r[1:])
    for k in range(1, 21):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1 : k + 1])
        assert got[k - 1] == pytest.approx(phi[-1], abs=1e-10)


def test_linear_backtest_matches_numpy_least_squares(spark, data_root):
    from sensorspark.plans import forecasting
    from sensorspark.plans.pipeline import SensorPipeline
    from sensorspark.schema import MODEL_FEATURES

    p = SensorPipeline(spark, f"{data_root}/sf0.01")
    sup = forecasting.supervised_frame(p).toPandas()
    pred = forecasting.linear_scored(p).toPandas()
    checked = 0
    for (dev, sen), g in sup.groupby(["device_id", "sensor_id"]):
        train, test = g[g.split == "train"], g[g.split == "test"].sort_values("timestamp_norm")
        if len(train) < 12 or len(test) == 0:
            continue
        xtr = np.column_stack([np.ones(len(train)), train[MODEL_FEATURES].to_numpy()])
        if np.linalg.matrix_rank(xtr) < xtr.shape[1]:
            continue
        beta = np.linalg.lstsq(xtr, train["y_next"].to_numpy(), rcond=None)[0]
        want = np.column_stack([np.ones(len(test)), test[MODEL_FEATURES].to_numpy()]) @ beta
        got = pred[(pred.device_id == dev) & (pred.sensor_id == sen)].sort_values("timestamp_norm")["yhat"].to_numpy()
        assert np.allclose(got, want, rtol=1e-6, atol=1e-6)
        checked += 1
    assert checked > 0
