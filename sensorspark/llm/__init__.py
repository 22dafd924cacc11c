"""Preparing training corpora on Spark: archives, page text, tokenization,
quality and toxicity scores, near-duplicates, vector search and packing.

Each module holds one operator on DataFrames, and a thin query function of
``(spark, data_dir)`` that applies it to a whole table. Nothing outside this
subpackage imports it.
"""
