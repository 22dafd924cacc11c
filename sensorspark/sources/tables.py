"""Reading the landing tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("devices", "uploads", "readings", "csv_lines")


def table_path(data_dir: str, name: str) -> str:
    """Location of a landing table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landing table as a lazily scanned parquet relation, so that filters
    and column selections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
