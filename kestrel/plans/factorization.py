"""Implicit-feedback matrix factorisation over recent playtime (ALS).

The account dictionary maps 17-digit account ids to dense integers because ALS needs
32-bit user ids; the dictionary is stored beside the fitted model.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.catalog import attach_catalog
from kestrel.operators.dense_index import dense_index
from kestrel.operators.interactions import explode_interactions, rank_per_user
from kestrel.plans.library import active_lines, first_index

# Settings of the factor model: rank 10, 5 iterations, regularisation 0.01, alpha 0.01.
ALS_PARAMS = {"rank": 10, "maxIter": 5, "regParam": 0.01, "alpha": 0.01}
DEFAULT_SEED = 42


def user_index_rebuild(index: DataFrame) -> DataFrame:
    """One dense index 0..n-1 per distinct account, in first-discovery order."""
    first = index.groupBy("user_id").agg(F.min("user_idx").alias("_first"))
    return dense_index(first, ["_first"], "user_idx").select("user_idx", "user_id")


def training_triples(recent: DataFrame, index: DataFrame) -> DataFrame:
    """``(user_idx, appid, playtime_forever)`` for recently played games of active, indexed users.

    Lines with a null or zero ``total_count`` drop; accounts indexed twice use their
    smallest index; only positive playtimes are kept. Repeated lines repeat rows.
    """
    idx = first_index(index)
    lines = active_lines(recent)
    active = lines.join(idx, lines["steamid"] == idx["user_id"])
    plays = explode_interactions(active, ("user_idx",), "games", ["appid", "playtime_forever"])
    return plays.where(F.col("playtime_forever") > 0).select("user_idx", "appid", "playtime_forever")


def als_fit(triples: DataFrame, seed: int = DEFAULT_SEED, blocks: int | None = None, **params) -> ALSModel:
    """Fit implicit-feedback ALS with playtime as confidence.

    User and item factors are split into ``blocks`` blocks (default: the cluster's
    parallelism, at least 10), so each iteration spreads over all executors.
    """
    n = blocks or max(10, triples.sparkSession.sparkContext.defaultParallelism)
    settings = {"numUserBlocks": n, "numItemBlocks": n, **ALS_PARAMS, **params}
    als = ALS(
        userCol="user_idx",
        itemCol="appid",
        ratingCol="playtime_forever",
        implicitPrefs=True,
        coldStartStrategy="drop",
        seed=seed,
        **settings,
    )
    usable = triples.where(F.col("appid").isNotNull() & F.col("user_idx").isNotNull()).select(
        F.col("user_idx").cast("int").alias("user_idx"),
        F.col("appid").cast("int").alias("appid"),
        F.col("playtime_forever").cast("float").alias("playtime_forever"),
    )
    return als.fit(usable)


def als_recommend_all(model: ALSModel, n: int = 10) -> DataFrame:
    """``(user_idx, game_id, rank)``: every trained user's top ``n`` games.

    Spark's blocked top-k keeps at most ``n`` candidates per user per block; the final
    rank breaks score ties by game id.
    """
    recs = model.recommendForAllUsers(n)
    flat = recs.select("user_idx", F.inline("recommendations"))
    ranked = rank_per_user(flat, "user_idx", "rating", "appid", n)
    return ranked.select(
        F.col("user_idx").cast("bigint").alias("user_idx"),
        F.col("appid").cast("bigint").alias("game_id"),
        "rank",
    )


def als_recommend_users(model: ALSModel, users: DataFrame, n: int = 10) -> DataFrame:
    """``(user_idx, appid, rank, score)`` for the listed user indexes present in the model."""
    wanted = users.select(F.col(users.columns[0]).cast("int").alias("user_idx")).distinct()
    recs = model.recommendForUserSubset(wanted, n)
    flat = recs.select("user_idx", F.inline("recommendations"))
    ranked = rank_per_user(flat, "user_idx", "rating", "appid", n)
    return ranked.select(
        F.col("user_idx").cast("bigint").alias("user_idx"),
        F.col("appid").cast("bigint").alias("appid"),
        "rank",
        F.col("rating").cast("float").alias("score"),
    )


def decode_recommendations(ranked: DataFrame, index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Turn ``(user_idx, game_id, rank)`` into ``(user_id, rank, name, header_image, steam_appid)``.

    Uncatalogued games drop without refilling their ranks.
    """
    named = ranked.join(index, "user_idx").select("user_id", "rank", F.col("game_id").alias("appid"))
    return attach_catalog(named, catalog, item="appid", prefilter=False).select(
        "user_id", "rank", "name", "header_image", "steam_appid"
    )


TRAINING_TRIPLES_SQL = """
WITH i AS (SELECT user_id, min(user_idx) AS user_idx FROM user_index GROUP BY user_id)
SELECT i.user_idx, e.appid AS appid, e.playtime_forever AS playtime_forever
FROM (SELECT steamid, unnest(games) AS e FROM recent_games WHERE total_count IS NOT NULL AND total_count <> 0) r
JOIN i ON i.user_id = r.steamid
WHERE e.playtime_forever > 0
"""

USER_INDEX_REBUILD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_idx) - 1 AS BIGINT) AS user_idx, user_id
FROM (SELECT user_id, min(user_idx) AS first_idx FROM user_index GROUP BY user_id) u
"""
