"""The end-to-end batch writes every stage's table once, in order."""

from __future__ import annotations

from sensorspark.plans.batch import run_batch
from sensorspark.sources.sinks import Workspace


def test_batch_report_lists_every_stage_in_order(spark, data_root, scratch_dir):
    ws = Workspace(spark, f"{scratch_dir}/batch")
    report = run_batch(spark, f"{data_root}/sf0.001", workspace=ws, with_forest=False).orderBy("step").collect()
    stages = [r.stage for r in report]
    order = ["land", "resample", "audit", "clean", "query", "features", "diagnose", "backtest", "report"]
    assert [s for s in order if s in stages] == order
    assert stages == sorted(stages, key=order.index)
    names = [r.table_name for r in report]
    assert len(names) == len(set(names))
    by_name = {r.table_name: r for r in report}
    assert by_name["current_readings"].n_rows > 0 and by_name["rebased_series"].n_rows > 0
    for r in report:
        assert spark.read.parquet(r.location).count() == r.n_rows
