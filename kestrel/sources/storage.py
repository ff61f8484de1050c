"""Writers and readers of published results: JSON lines, catalog tables, JDBC tables."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.json import accept_repeated_keys, is_json_object


def json_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON lines with a declared schema (inference only when ``schema`` is None)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_scan_valid(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """Split JSON lines into ``(valid, corrupt)``.

    Lines are read as text and decoded with ``from_json``; a line is valid when it is
    one JSON object. ``corrupt`` keeps the raw ``line`` for quarantine. Reading text
    first avoids the inferred ``_corrupt_record`` column, which is absent from clean files.
    """
    accept_repeated_keys(spark)
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    tagged = lines.select("line", is_json_object(F.col("line")).alias("_ok"))
    valid = tagged.where("_ok").select(F.from_json("line", schema).alias("r")).select("r.*")
    corrupt = tagged.where(~F.col("_ok")).select("line")
    return valid, corrupt


def sql_over_views(spark: SparkSession, text: str, args: Mapping[str, object] | None = None,
                   **frames: DataFrame) -> DataFrame:
    """Name each frame as a temporary view and run ``text`` over them.

    ``args`` binds named parameters (``:name`` in the text), so values such as account
    ids are never pasted into SQL as text.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


def json_sink(df: DataFrame, path: str, mode: str = "error", partitions: int | None = None) -> None:
    """Write JSON lines. The default mode fails if ``path`` exists, so nothing is lost."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode(mode).json(path)


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create ``name`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def replace_serving_table(
    df: DataFrame,
    table: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    path: str | None = None,
) -> None:
    """Replace the contents of a serving table.

    With ``url`` the table lives in a SQL database reached over JDBC; name
    column types for its indexes in the ``createTableColumnTypes`` property. With ``path``
    each replacement is written to a new version folder below it and the catalog table
    is pointed there, so no earlier files are deleted. Otherwise Spark's managed table
    is overwritten.
    """
    if url:
        df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
    elif path:
        point_table_at(df.sparkSession, table, write_version(df, path, "parquet"), "parquet")
    else:
        df.write.mode("overwrite").saveAsTable(table)


def write_version(df: DataFrame, root: str, fmt: str) -> str:
    """Write ``df`` to a new version folder below ``root`` and return the folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).save(folder)
    return folder


def point_table_at(spark: SparkSession, table: str, folder: str, fmt: str, columns: str | None = None) -> None:
    """Make ``table`` read ``folder``: create it there, or move its location (a metadata change).

    Earlier versions stay where they are; readers switch to the new files at once.
    """
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        schema = f"({columns})" if columns else ""
        spark.sql(f"CREATE TABLE {table} {schema} USING {fmt} LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def read_serving_table(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a serving table back; filters on the result push down into the database."""
    if url:
        return spark.read.jdbc(url, table, properties=dict(properties or {}))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_and_verify(df: DataFrame, table: str, url: str | None = None,
                       properties: Mapping[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Replace ``table`` with ``df``, read it back and check the row count survived.

    ``df`` is persisted for the count and the write, so it is computed once. Returns
    ``df``: callers should pass a stored, immutable copy, because a frame over the
    serving table itself would go stale when the table is next replaced.
    """
    df = df.persist()
    expected = df.count()
    replace_serving_table(df, table, url, properties, path)
    df.unpersist()
    back = read_serving_table(df.sparkSession, table, url, properties)
    got = back.count()
    if got != expected:
        raise RuntimeError(f"serving table {table} holds {got} rows, expected {expected}")
    return df
