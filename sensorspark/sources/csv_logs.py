"""Scan of CSV log files with a fixed positional schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorspark.schema import CONTEXT_RAW


def log_schema(n_channels: int = 14) -> T.StructType:
    """Elapsed seconds, five context measures and the channel resistances."""
    names = ["time_s"] + CONTEXT_RAW + [f"r{i}" for i in range(1, n_channels + 1)]
    return T.StructType([T.StructField(n, T.DoubleType(), True) for n in names])


def read_csv_logs(spark: SparkSession, paths: str | Sequence[str], n_channels: int = 14) -> DataFrame:
    """Reads CSV log files; the header line is skipped, never used for names.

    Non-numeric fields read as NULL, short rows are padded with NULL and extra
    fields are ignored. Each row is tagged with the file it came from.
    """
    reader = (
        spark.read.schema(log_schema(n_channels))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return with_source_file(df)


def with_source_file(df: DataFrame) -> DataFrame:
    """Adds ``file``, the full path of the file a row came from."""
    return df.withColumn("file", F.col("_metadata.file_path"))
