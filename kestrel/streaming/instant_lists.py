"""Recommendations that are renewed as soon as an account's recently played games arrive.

A streaming aggregation keeps every account's set of played games in the state store, so
the order of lines, repeated lines and restarts make no difference. Each micro-batch works
out the lists of the accounts it changed from stored similarities between games, and writes
them to a log by partition overwrite. An account's current list is its newest entry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.catalog import catalog_dedupe
from kestrel.operators.interactions import explode_interactions, rank_per_user
from kestrel.plans.library import active_lines
from kestrel.plans.similar import SIMILAR_GAMES_SQL
from kestrel.streaming.sinks import MERGE_EVERY, Generations, TableLayout, create_result_table, generation_rows, merge_batches, overwrite_batch, sized

LISTS_LAYOUT = TableLayout("steamid STRING, games ARRAY<BIGINT>, scores ARRAY<DOUBLE>", using="parquet")


def lists_from_similar(accounts: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """``(steamid, games, scores)``: the ``k`` games most similar to those an account has played, best first.

    ``accounts`` has ``steamid`` and ``played`` (distinct games), ``similar`` has ``appid``,
    ``similar_appid`` and ``similarity``. A game's score is the sum of its similarities to the
    account's games, to nine decimals; ties go to the smaller id. Accounts for which nothing
    is left have empty lists.
    """
    own = accounts.select("steamid", F.explode("played").alias("appid"))
    offered = own.join(similar.select("appid", "similar_appid", "similarity"), "appid").groupBy("steamid", F.col("similar_appid").alias("game"))
    new = (offered.agg(F.round(F.sum("similarity"), 9).alias("score"))
           .join(own.withColumnRenamed("appid", "game"), ["steamid", "game"], "left_anti"))
    ranked = F.sort_array(F.collect_list(F.struct("rank", "game", "score")))
    lists = rank_per_user(new, "steamid", "score", "game", k).groupBy("steamid").agg(ranked.alias("r"))
    return accounts.select("steamid").join(lists, "steamid", "left").select(
        "steamid", F.coalesce("r.game", F.array().cast("array<bigint>")).alias("games"), F.coalesce("r.score", F.array().cast("array<double>")).alias("scores"))


def newest_lists(log: DataFrame) -> DataFrame:
    """The entry of the latest batch for each account."""
    newest = F.max_by(F.struct("games", "scores"), "batch_id").alias("l")
    return log.groupBy("steamid").agg(newest).select("steamid", "l.games", "l.scores")


@dataclass
class InstantListsStream:
    """A running (or finished) stream and its log of lists."""

    query: StreamingQuery
    table: str
    generation: str

    def current(self, spark: SparkSession, catalog: DataFrame) -> DataFrame:
        """``(user_id, rank, steam_appid, name, score)``; the name is null for uncatalogued games."""
        lists = newest_lists(generation_rows(spark, self.table, self.generation))
        flat = lists.select(F.col("steamid").alias("user_id"), F.posexplode(F.arrays_zip("games", "scores")).alias("at", "g"))
        names = catalog_dedupe(catalog).select("steam_appid", "name")
        return (flat.select("user_id", (F.col("at") + 1).cast("bigint").alias("rank"), F.col("g.games").alias("steam_appid"), F.col("g.scores").alias("score"))
                .join(names, "steam_appid", "left").select("user_id", "rank", "steam_appid", "name", "score"))


def start_instant_lists(
    spark: SparkSession,
    recent: DataFrame,
    similar: DataFrame,
    database: str,
    root: str,
    replace: bool = False,
    trigger: dict | None = None,
    merge_every: int = MERGE_EVERY,
) -> InstantListsStream:
    """Start the stream over ``recent`` games lines; it resumes from its checkpoint unless ``replace`` is set."""
    table = f"{database}.instant_lists_log"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    create_result_table(spark, table, LISTS_LAYOUT, f"{root}/tables/instant_lists_log")
    generations = Generations(spark, f"{root}/state/instant_lists")
    generation = generations.resolve(replace)
    plays = explode_interactions(active_lines(recent), ("steamid",), "games", ["appid", "playtime_forever"])
    played = plays.where("playtime_forever > 0 and appid is not null").groupBy("steamid").agg(F.collect_set("appid").alias("played"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()  # a second read would go through the state store again
        overwrite_batch(sized(lists_from_similar(changed, similar), changed.count()), table, LISTS_LAYOUT, generation, batch_id)
        changed.unpersist()
        if batch_id and batch_id % merge_every == 0:  # all earlier batches are committed
            merge_batches(spark, table, LISTS_LAYOUT, generation, batch_id - 1, fold=newest_lists)

    query = (
        played.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", generations.checkpoint(generation))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
    return InstantListsStream(query, table, generation)


STREAMING_RECOMMENDATIONS_SQL = f"""
WITH own AS (
  SELECT DISTINCT steamid, g.appid AS appid FROM (SELECT steamid, unnest(games) AS g FROM recent_games WHERE total_count <> 0) x
  WHERE g.appid IS NOT NULL AND g.playtime_forever > 0
),
scores AS (
  SELECT steamid, similar_appid, round(sum(similarity), 9) AS score FROM own JOIN ({SIMILAR_GAMES_SQL}) s USING (appid)
  WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.steamid = own.steamid AND o.appid = similar_appid) GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY steamid ORDER BY score DESC, similar_appid) AS rank FROM scores),
names AS (
  SELECT steam_appid, name FROM game_catalog
  QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY header_image DESC NULLS LAST, name DESC NULLS LAST) = 1
)
SELECT steamid AS user_id, rank, similar_appid AS steam_appid, name, score
FROM ranked LEFT JOIN names ON steam_appid = similar_appid WHERE rank <= 10
"""
