"""Recommendations by genre, which also reach games that nobody has played yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.catalog import catalog_dedupe
from kestrel.operators.interactions import item_totals
from kestrel.plans.popularity import library_plays


def game_genres(catalog: DataFrame) -> DataFrame:
    """``(appid, genres)``: the sorted distinct genre ids over all catalog lines of a game that has any."""
    flat = catalog.select(F.col("steam_appid").alias("appid"), F.explode("genres.id").alias("genre")).where("genre is not null")
    return flat.groupBy("appid").agg(F.sort_array(F.collect_set("genre")).alias("genres"))


def content_recommendations(owned: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` games, among those an account has on no line, whose genres fit its playtime best.

    ``score`` is the cosine between the playtime an account spent in each genre and the
    game's genres, to nine decimals. Ties go to the game played more by all, then to the
    smaller id. It is the same for all games of equal genres, so it is worked out for each
    distinct set of genres; of the best sets, an account then reads as many games as it
    needs to find ``k`` new ones. Accounts that never played a game of any genre have no row.
    Columns: user_id, rank, steam_appid, name, header_image, score.
    """
    genres = game_genres(catalog)
    plays = item_totals(library_plays(owned, ("steamid",)), "appid", "playtime_forever", by=("steamid",))
    totals = plays.groupBy("appid").agg(F.sum("play_time").alias("total"))

    by_fame = Window.partitionBy("genres").orderBy(F.coalesce("total", F.lit(0)).desc(), "appid")
    games = genres.join(totals, "appid", "left").select("genres", "appid", F.coalesce("total", F.lit(0)).alias("total"), F.row_number().over(by_fame).alias("place"))
    sets = genres.groupBy("genres").agg(F.count("*").alias("games"))

    placed = plays.join(genres, "appid")
    have = placed.groupBy("steamid", "genres").agg(F.count("*").alias("have"), F.sum("play_time").alias("play_time"))
    weights = have.select("steamid", "play_time", F.explode("genres").alias("genre")).groupBy("steamid", "genre").agg(F.sum("play_time").alias("weight"))
    # Each account's weights meet the sets by genre; the length of its profile comes along.
    length = F.sqrt(F.sum(F.col("weight").cast("double") * F.col("weight")).over(Window.partitionBy("steamid")))
    meeting = weights.withColumn("length", length).where("weight <> 0").join(sets.select("genres", "games", F.explode("genres").alias("genre")), "genre")
    fitting = meeting.groupBy("steamid", "genres", "games").agg(F.sum("weight").alias("dot"), F.max("weight").alias("best"), F.first("length").alias("length"))
    score = F.round(F.col("dot") / (F.col("length") * F.sqrt(F.size("genres"))), 9)
    scored = (fitting.where("best > 0").select("steamid", "genres", "games", score.alias("score")).join(have.drop("play_time"), ["steamid", "genres"], "left")
              .withColumn("have", F.coalesce("have", F.lit(0))))

    # Sets matter until better ones alone hold k new games.
    better = Window.partitionBy("steamid").orderBy(F.round(-F.col("score") * 1e9).cast("bigint")).rangeBetween(Window.unboundedPreceding, -1)
    needed = scored.withColumn("before", F.coalesce(F.sum(F.col("games") - F.col("have")).over(better), F.lit(0))).where(F.col("before") < k)
    offered = needed.join(games, "genres").where(F.col("place") <= F.col("have") + k).select("steamid", "appid", "score", "total")
    new = offered.join(plays.select("steamid", "appid"), ["steamid", "appid"], "left_anti")
    order = Window.partitionBy("steamid").orderBy(F.desc("score"), F.desc("total"), "appid")
    ranked = new.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    return (ranked.join(catalog_dedupe(catalog), F.col("appid") == F.col("steam_appid"))
            .select(F.col("steamid").alias("user_id"), "rank", "steam_appid", "name", "header_image", "score"))


CONTENT_RECOMMENDATIONS_SQL = """
WITH g AS (SELECT DISTINCT appid, e.id AS genre FROM (SELECT steam_appid AS appid, unnest(genres) AS e FROM game_catalog) x WHERE e.id IS NOT NULL),
sizes AS (SELECT appid, count(*) AS n FROM g GROUP BY appid),
plays AS (SELECT steamid, e.appid AS appid, e.playtime_forever AS t FROM (SELECT steamid, unnest(games) AS e FROM owned_games) x),
w AS (SELECT steamid, genre, coalesce(sum(t), 0) AS weight FROM plays JOIN g USING (appid) GROUP BY ALL),
norms AS (SELECT steamid, sqrt(sum(CAST(weight AS DOUBLE) * weight)) AS norm FROM w GROUP BY steamid),
scores AS (
  SELECT steamid, appid, round(CAST(sum(weight) AS DOUBLE) / (any_value(norm) * sqrt(any_value(n))), 9) AS score
  FROM w JOIN norms USING (steamid) JOIN g USING (genre) JOIN sizes USING (appid)
  GROUP BY steamid, appid HAVING max(weight) > 0
),
totals AS (SELECT appid, coalesce(sum(t), 0) AS total FROM plays GROUP BY appid),
ranked AS (
  SELECT s.steamid, s.appid, score, row_number() OVER (PARTITION BY s.steamid ORDER BY score DESC, coalesce(total, 0) DESC, s.appid) AS rank
  FROM scores s LEFT JOIN totals USING (appid)
  WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.steamid = s.steamid AND p.appid = s.appid)
),
names AS (
  SELECT steam_appid, name, header_image FROM game_catalog
  QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY header_image DESC NULLS LAST, name DESC NULLS LAST) = 1
)
SELECT steamid AS user_id, rank, steam_appid, name, header_image, score
FROM ranked JOIN names ON steam_appid = appid WHERE rank <= 10
"""
