"""Idempotent, restartable table sinks for ``foreachBatch`` streams.

Result tables are partitioned by ``(generation, batch_id)``. A micro-batch writes its
rows with ``INSERT OVERWRITE ... PARTITION (generation = g, batch_id = n)``, so a batch
replayed after a failure replaces its own earlier output instead of adding to it.

A *generation* pairs one checkpoint folder with the table partitions written under
it. Generations are recorded in an append-only log; starting with ``replace=True``
opens a new generation (fresh checkpoint, no rows) rather than deleting anything, and
readers only see the newest generation. Columns inside the files keep the declared
layout order; the two partition columns live in the folder names.

Short batches leave many small partitions. ``merge_batches`` copies the committed ones
into a second table, one partition for many batches; readers take merged batches from
there and only later ones from the first table. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a result table."""

    columns: str  # DDL of the data columns, in file order
    using: str = "parquet"  # csv, orc, parquet, json
    options: tuple[tuple[str, str], ...] = ()
    bucket_by: str | None = None
    buckets: int = 1

    @property
    def names(self) -> list[str]:
        return [part.strip().split()[0] for part in self.columns.split(",")]


DELIMITED = dict(using="csv", options=(("sep", "\t"),))
MERGED = "_merged"
ROWS_PER_FILE = 1_000_000
MERGE_EVERY = 1_000  # batches


def create_result_table(spark: SparkSession, table: str, layout: TableLayout, location: str) -> None:
    """Create the table and the one for its merged batches if they are missing; existing rows are kept.

    When a table is registered anew over files written by an earlier session, its
    existing partitions are recovered into the catalog so that they stay visible.
    """
    for suffix in ("", MERGED):
        _create(spark, table + suffix, layout, location + suffix)


def _create(spark: SparkSession, table: str, layout: TableLayout, location: str) -> None:
    known = spark.catalog.tableExists(table)
    options = ""
    if layout.options:
        options = "OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in layout.options) + ")"
    clustered = f"CLUSTERED BY ({layout.bucket_by}) INTO {layout.buckets} BUCKETS" if layout.bucket_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({layout.columns}, generation STRING, batch_id BIGINT) "
        f"USING {layout.using} {options} PARTITIONED BY (generation, batch_id) {clustered} LOCATION '{location}'"
    )
    if not known:
        try:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        except Exception as exc:
            # A table whose folder does not exist yet has nothing to recover.
            if "FileNotFoundException" not in str(exc) and "does not exist" not in str(exc):
                raise


def overwrite_batch(df: DataFrame, table: str, layout: TableLayout, generation: str, batch_id: int) -> None:
    """Replace the ``(generation, batch_id)`` partition of ``table`` with ``df`` (even when empty)."""
    view = f"batch_{uuid.uuid4().hex}"
    df.select(*layout.names).createOrReplaceTempView(view)
    df.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (generation = '{generation}', batch_id = {int(batch_id)}) "
        f"SELECT {', '.join(layout.names)} FROM {view}"
    )
    df.sparkSession.catalog.dropTempView(view)


def sized(df: DataFrame, n_rows: int, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``df`` in as many partitions as ``n_rows`` rows need files."""
    return df.repartition(max(1, math.ceil(n_rows / rows_per_file)))


def merged_upto(spark: SparkSession, table: str, generation: str, before: int | None = None) -> int:
    """The last batch of the generation that is merged (of those ``before`` a batch), or -1."""
    partitions = spark.sql(f"SHOW PARTITIONS {table}{MERGED} PARTITION (generation = '{generation}')")
    ends = partitions.select(F.substring_index("partition", "=", -1).cast("bigint").alias("batch_id"))
    if before is not None:
        ends = ends.where(F.col("batch_id") < before)
    last = ends.agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def merge_batches(
    spark: SparkSession,
    table: str,
    layout: TableLayout,
    generation: str,
    upto: int,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Store the batches up to ``upto`` that are not merged yet as one partition of the merged table.

    All of them must be committed, so that none is replayed later. Merging the same
    batches again replaces the partition. It holds what ``fold`` makes of their rows, if given.
    """
    done = merged_upto(spark, table, generation, before=upto)
    own = F.col("generation") == generation
    rows = spark.table(table).where(own & (F.col("batch_id") > done) & (F.col("batch_id") <= upto))
    if fold is not None:
        rows = fold(rows)
    overwrite_batch(sized(rows, rows.count()), table + MERGED, layout, generation, upto)


class Generations:
    """Append-only log of ``(generation, started_at)`` below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = f"{self.root}/_generations"

    def active(self) -> str | None:
        try:
            log = self.spark.read.parquet(self.log)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        newest = log.orderBy(F.col("started_at").desc(), F.col("generation").desc()).limit(1).collect()
        return newest[0]["generation"] if newest else None

    def start_new(self) -> str:
        generation = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        row = [(generation, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, "generation string, started_at timestamp").coalesce(1).write.mode(
            "append"
        ).parquet(self.log)
        return generation

    def resolve(self, replace: bool) -> str:
        current = None if replace else self.active()
        return current or self.start_new()

    def checkpoint(self, generation: str) -> str:
        return f"{self.root}/checkpoints/{generation}"


def generation_rows(spark: SparkSession, table: str, generation: str) -> DataFrame:
    """The rows of one generation: merged batches, then the later ones."""
    for name in (table, table + MERGED):
        spark.catalog.refreshTable(name)
    done = merged_upto(spark, table, generation)
    own, batch = F.col("generation") == generation, F.col("batch_id")
    later = spark.table(table).where(own & (batch > done))
    if done < 0:
        return later
    return spark.table(table + MERGED).where(own & (batch <= done)).unionByName(later)


def read_generation(spark: SparkSession, table: str, generation: str | None, layout: TableLayout) -> DataFrame:
    """The rows of one generation in layout order (none when there is no generation yet)."""
    if generation is None:
        return spark.table(table).where(F.lit(False)).select(*layout.names)
    return generation_rows(spark, table, generation).select(*layout.names)
