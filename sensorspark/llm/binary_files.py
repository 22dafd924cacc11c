"""Writing and reading many binary files through Spark.

Spark has a reader for binary files, but no writer. The text writer puts the
bytes of a value into a file as they are, followed by a separator, so one
value per file with a zero byte as separator gives a binary file with one
byte of padding. Spark's commit protocol then holds for these files too: a
task that ran twice leaves one copy, on any file system that Spark can write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(content: DataFrame, path: str) -> None:
    """Writes each value of the binary column ``content`` to a file of its own
    below ``path``. Values have to fit into a task's memory."""
    (
        content.select(F.col("content").cast("string").alias("value"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .text(path)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` of the files below ``path``; the padding is kept."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
