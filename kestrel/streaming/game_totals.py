"""A speed layer for popularity: running per-game totals as library lines arrive.

A streaming aggregation keeps ``(owners, play_time)`` per game in the state store
(checkpointed, so totals survive restarts). Each micro-batch emits only the games it
changed (update mode) into a log table partitioned by batch, written by partition
overwrite so replays are idempotent. The current totals are the newest entry per game.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.catalog import catalog_dedupe
from kestrel.plans.popularity import library_plays
from kestrel.streaming.sinks import (
    MERGE_EVERY,
    Generations,
    TableLayout,
    create_result_table,
    generation_rows,
    merge_batches,
    overwrite_batch,
    sized,
)

TOTALS_LAYOUT = TableLayout("appid BIGINT, owners BIGINT, play_time BIGINT", using="parquet")


@dataclass
class GameTotalsStream:
    query: StreamingQuery
    table: str
    generation: str

    def totals(self, spark: SparkSession, catalog: DataFrame) -> DataFrame:
        return current_totals(spark, self.table, self.generation, catalog)


def start_game_totals(
    spark: SparkSession,
    libraries: DataFrame,
    database: str,
    root: str,
    replace: bool = False,
    trigger: dict | None = None,
    merge_every: int = MERGE_EVERY,
) -> GameTotalsStream:
    """Start the running-totals stream over streaming library lines.

    After every ``merge_every`` batches their part of the log is merged to one row per game.
    """
    table = f"{database}.game_totals_log"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    create_result_table(spark, table, TOTALS_LAYOUT, f"{root}/tables/game_totals_log")
    generations = Generations(spark, f"{root}/state/game_totals")
    generation = generations.resolve(replace)
    totals = library_plays(libraries).groupBy("appid").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("playtime_forever").alias("play_time")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("appid", "owners", F.coalesce("play_time", F.lit(0)).cast("bigint").alias("play_time")).persist()
        overwrite_batch(sized(updates, updates.count()), table, TOTALS_LAYOUT, generation, batch_id)
        updates.unpersist()
        if batch_id and batch_id % merge_every == 0:  # all earlier batches are committed
            merge_batches(spark, table, TOTALS_LAYOUT, generation, batch_id - 1, fold=newest_totals)

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", generations.checkpoint(generation))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
    return GameTotalsStream(query, table, generation)


def newest_totals(log: DataFrame) -> DataFrame:
    """The entry of the latest batch for each game."""
    newest = log.groupBy("appid").agg(F.max_by(F.struct("owners", "play_time"), "batch_id").alias("t"))
    return newest.select("appid", "t.owners", "t.play_time")


def current_totals(spark: SparkSession, table: str, generation: str, catalog: DataFrame) -> DataFrame:
    """Newest totals per game of one generation, named from the de-duplicated catalog."""
    latest = newest_totals(generation_rows(spark, table, generation))
    names = catalog_dedupe(catalog).select(F.col("steam_appid").alias("appid"), "name")
    return latest.join(names, "appid", "left").select("appid", "owners", "play_time", "name")
