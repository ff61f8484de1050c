"""Prepares the ``documents`` of a folder for training, one stage after the other.

Every stage takes ``(spark, docs, folder)`` and returns documents; ``run`` stores what a
stage keeps as Parquet in the shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import benchmark_overlap, near_copies, repeated_text, source_mix, toxicity
from kestrel.session import run_path
from kestrel.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not count as toxic by a model fitted on the folder's ``labels``."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_copies.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that occur more than once."""
    return repeated_text.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's ``benchmark``."""
    return benchmark_overlap.without_benchmark(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its place in the mix of sources."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        stored = run_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
