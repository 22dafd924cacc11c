"""Writing result tables.

Tables go to a run folder below the cluster's shared checkpoint location
(``spark.checkpoint.dir``), so that re-reading them cuts the lineage and
survives lost executors. Every run writes into a fresh folder of its own and
never deletes anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


class Workspace:
    """A run folder for the tables one job writes.

    ``root`` defaults to a new folder below the shared checkpoint location.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/sensorspark-{uuid.uuid4().hex}").rstrip("/")
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def materialize(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Writes ``df`` once as parquet table ``name`` and returns the re-read
        table; a second call with the same name returns the stored table. It is
        read with the schema of ``df``, as a table without rows may have no files."""
        if name not in self._written:
            write_table(df, self.path(name), partition_by=partition_by)
            self._written[name] = self.path(name)
        return self.spark.read.schema(df.schema).parquet(self._written[name]).select(*df.columns)

    def has(self, name: str) -> bool:
        return name in self._written


def gather_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Brings the rows of a table partition together before a partitioned write,
    so its number of files follows its size, not the number of tasks. Adaptive
    execution splits a large partition over several tasks again."""
    return df.hint("rebalance", *partition_by)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Persists a result table; by default refuses to replace existing data."""
    if partition_by:
        df = gather_partitions(df, partition_by)
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replaces only the partitions that ``df`` holds rows for; all other
    partitions of the table at ``path`` stay as they are."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )
