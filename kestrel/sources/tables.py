"""Reading the crawled and loan tables from a folder of Parquet files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.functions.json import accept_repeated_keys


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Only the columns a plan uses are read: Parquet column and nested-field pruning
    apply because the schema is declared, not inferred.
    """
    accept_repeated_keys(spark)
    reader = spark.read
    ddl = schemas.TABLES.get(name)
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several tables of one folder, each with its declared schema."""
    return [read_table(spark, folder, n) for n in names]


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """The path by which a file stream reads a table, be it one file or a folder of part files.

    A table without any file is an error: a stream over it would end without a word.
    """
    if not read_table(spark, folder, name).inputFiles():
        raise FileNotFoundError(f"{table_path(folder, name)} holds no files")
    # Streams take a plain path for a folder; a pattern may also name a single file.
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def input_version(spark: SparkSession, folder: str, *names: str) -> str:
    """A key that changes when any file of the named tables is added, removed or replaced."""
    keys = []
    for name in names:
        files = read_table(spark, folder, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        row = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        keys.append(f"{name}:{row[0]}:{row[1]}")
    return hashlib.sha1("|".join([folder.rstrip("/"), *keys]).encode()).hexdigest()[:16]
