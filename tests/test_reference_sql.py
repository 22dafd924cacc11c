"""Each job with reference SQL equals that SQL run by DuckDB over the same
landing tables, on a regular scale and on the copy with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import importlib

import duckdb
import pytest

from sensorspark.plans.sql_reference import reference_sql
from tests.frames import assert_same_rows

PLAN_MODULES = ["landing", "series", "profiling", "forecasting", "diagnosis", "streams"]


def job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"sensorspark.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("readings", "csv_lines", "uploads", "devices"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    actual = job(name)(spark, folder).toPandas()
    expected = duck(folder, reference_sql()[name])
    assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9)
