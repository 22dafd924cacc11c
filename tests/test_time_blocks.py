"""Blocks of a series give what one window over the whole series gives."""

from __future__ import annotations

import pytest

from sensorspark.plans import forecasting
from sensorspark.plans.pipeline import SensorPipeline
from tests.frames import assert_same_rows


@pytest.mark.parametrize("size", [2, 5])
def test_lags_targets_and_split_do_not_depend_on_blocks(spark, data_root, size):
    p = SensorPipeline(spark, f"{data_root}/sf0.001")
    whole = forecasting.supervised_frame(p, block_rows=10**9).toPandas()
    again = SensorPipeline(spark, p.data_dir)
    again.__dict__["rebased_wide"] = p.rebased_wide
    cut = forecasting.supervised_frame(again, block_rows=size)
    assert again.ws.materialize("supervised_rows", spark.createDataFrame([], "_block long")).distinct().count() > 3
    assert len(whole) > 0
    assert_same_rows(cut.toPandas(), whole)
