"""Prepares a training corpus from the ``documents`` table in four stages.

Each stage takes what the one before has kept, as a table that was written and
read again, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm import minhash, packing, quality, toxicity
from sensorspark.sources.sinks import Workspace
from sensorspark.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    rules = quality.learned_rules(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.add_statistics(docs).filter(rules.score() >= quality.ACCEPT).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject."""
    chain = toxicity.learned_chain(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.score_toxicity(docs, chain).filter(F.col("toxic") < toxicity.REJECT).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows that repeat a
    ``doc_id`` with the same text are one document; with another text they are
    documents of their own."""
    rows = docs.withColumn("_row", F.col("doc_id"))
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        # numbered in the order of doc_id, so the smallest one of a group is kept
        rows = docs.dropDuplicates(["doc_id", "text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        rows = Workspace(spark).materialize("rows", rows.withColumn("_row", F.monotonically_increasing_id()))
    found = minhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=5, percent=80)
    copies = found.filter("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences that the documents are packed into."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_first_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    ws = Workspace(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = ws.materialize(name, stage(spark, docs, sf_dir))
    return docs
