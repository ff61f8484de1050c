"""Recommender jobs: each reads the crawled tables from a folder and publishes its result.

Every job takes ``(spark, folder)`` where ``folder`` holds ``<table>.parquet`` files,
and returns the result as a DataFrame. Files a job writes go to a fresh run folder
below ``spark.checkpoint.dir``; serving tables live in the ``kestrel_serving`` database.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.jobs.common import (
    GAME_TABLE,
    SERVING_FRIENDS,
    SERVING_GLOBAL,
    SERVING_HOLDOUT,
    SERVING_HYBRID,
    SERVING_PERSONAL,
    games_database,
    publish,
    served,
    table_location,
)
from kestrel.plans import catalog as catalog_plans
from kestrel.plans import factorization as fac
from kestrel.plans import library as lib
from kestrel.plans import popularity as pop
from kestrel.plans import content, holdout, hybrid, similar
from kestrel.session import run_path, work_path
from kestrel.sources.models import latest_model_path, record_model
from kestrel.sources.storage import json_sink
from kestrel.sources.tables import input_version, read_table, read_tables

# The tables that each serving table is made from.
GLOBAL_INPUTS = ("owned_games", "game_catalog")
FRIENDS_INPUTS = ("friend_lists", "owned_games", "game_catalog")
PERSONAL_INPUTS = ("recent_games", "user_index", "game_catalog")
HYBRID_INPUTS = ("owned_games", "recent_games", "friend_lists", "game_catalog", "user_index")
HOLDOUT_INPUTS = ("recent_games", "user_index")

RANKED_SCHEMA = "user_idx BIGINT, game_id BIGINT, rank BIGINT"
GLOBAL_SCHEMA = "rank BIGINT, steam_appid BIGINT, name STRING, header_image STRING, play_time BIGINT"


def global_popularity(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Publish the ten most-played games as JSON lines and as the global serving table."""
    owned, catalog = read_tables(spark, folder, "owned_games", "game_catalog")
    path = f"{run_path(spark, 'global_popularity')}/most_played"
    json_sink(pop.global_popularity(owned, catalog, k), path, partitions=1)
    result = spark.read.schema(GLOBAL_SCHEMA).json(path)
    return publish(spark, folder, result, SERVING_GLOBAL, GLOBAL_INPUTS).orderBy("rank")


def serve_global(spark: SparkSession, folder: str) -> DataFrame:
    """The published global list in rank order, as the dashboard shows it."""
    return served(spark, folder, SERVING_GLOBAL, GLOBAL_INPUTS, global_popularity).orderBy("rank")


def default_friend_user(friends: DataFrame, owned: DataFrame) -> DataFrame:
    """A one-row frame holding the smallest account that lists a friend with a crawled library."""
    listed = friends.select("steamid", F.explode("friends.steamid").alias("friend_id"))
    crawled = owned.where(F.size("games") > 0).select(F.col("steamid").alias("friend_id"))
    return listed.join(crawled, "friend_id", "left_semi").agg(F.min("steamid").alias("user_id"))


def friend_popularity(spark: SparkSession, folder: str, user: str | None = None, k: int = 10) -> DataFrame:
    """Friend-based top ten for one account (by default the smallest with crawled friends)."""
    friends, owned, catalog = read_tables(spark, folder, "friend_lists", "owned_games", "game_catalog")
    users = (
        spark.createDataFrame([(user,)], "user_id string") if user is not None
        else default_friend_user(friends, owned)
    )
    return pop.friend_popularity(friends, owned, catalog, users, k)


def friend_popularity_all(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Friend-based top-ten lists of every account, stored as Parquet and published as a serving table."""
    friends, owned, catalog = read_tables(spark, folder, "friend_lists", "owned_games", "game_catalog")
    path = f"{run_path(spark, 'friend_popularity_all')}/lists"
    pop.friend_popularity_all(friends, owned, catalog, k).write.parquet(path)
    stored = spark.read.parquet(path)
    return publish(spark, folder, stored, SERVING_FRIENDS, FRIENDS_INPUTS)


def game_owner_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per game: owners, active players, total playtime and catalog name."""
    return pop.game_owner_stats(*read_tables(spark, folder, "owned_games", "game_catalog"))


def similar_games(spark: SparkSession, folder: str) -> DataFrame:
    """For every game the ten games most often played by the same accounts."""
    return similar.similar_games(*read_tables(spark, folder, "owned_games", "game_catalog"))


def uncatalogued_games(spark: SparkSession, folder: str) -> DataFrame:
    """Owned or recently played games missing from the catalog."""
    return pop.uncatalogued_games(*read_tables(spark, folder, "owned_games", "recent_games", "game_catalog"))


def approx_game_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct owners per game."""
    return pop.approx_game_players(read_table(spark, folder, "owned_games"))


def approx_playtime_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile playtime per game."""
    return pop.approx_playtime_percentiles(read_table(spark, folder, "owned_games"))


def user_library_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: library lines, distinct games, games played, playtime."""
    return lib.user_library_stats(read_table(spark, folder, "owned_games"))


def friend_edges_all(spark: SparkSession, folder: str) -> DataFrame:
    """Directed friendship edges with the newest friend_since and a crawled flag."""
    return lib.friend_edges_all(*read_tables(spark, folder, "friend_lists", "owned_games"))


def friend_degree_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: friends, crawled friends, mutual friendships, followers."""
    return lib.friend_degree_stats(*read_tables(spark, folder, "friend_lists", "owned_games"))


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids on several lines, with how far the copies disagree."""
    return lib.catalog_conflicts(read_table(spark, folder, "game_catalog"))


def catalog_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One catalog line per game id."""
    return catalog_plans.catalog_dedupe(read_table(spark, folder, "game_catalog"))


def catalog_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the crawled catalog into the typed game table, replacing its contents."""
    games_database(spark)
    return catalog_plans.load_game_table(
        spark, read_table(spark, folder, "game_catalog"), GAME_TABLE, table_location(spark, GAME_TABLE)
    )


def user_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row of index, library and activity sizes."""
    return lib.user_count(spark, *read_tables(spark, folder, "user_index", "owned_games", "recent_games"))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts active in the last two weeks, with their index."""
    return lib.active_users(*read_tables(spark, folder, "recent_games", "user_index"))


def training_triples(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_idx, appid, playtime)`` triples the factor model trains on."""
    return fac.training_triples(*read_tables(spark, folder, "recent_games", "user_index"))


def user_index_rebuild(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Rebuild the account dictionary and store it where the factor model is kept."""
    rebuilt = fac.user_index_rebuild(read_table(spark, folder, "user_index"))
    target = model_dir or f"{run_path(spark, 'factor_model')}"
    rebuilt.write.parquet(f"{target}/user_index")
    return spark.read.parquet(f"{target}/user_index")


class FittedFactors:
    """A fitted factor model together with the dictionary it was trained with."""

    def __init__(self, model: ALSModel, index: DataFrame, path: str):
        self.model, self.index, self.path = model, index, path


FACTOR_MODEL = "factor_model"


def factor_registry(spark: SparkSession, folder: str) -> str:
    """The model registry folder for the tables in ``folder``."""
    return work_path(spark, "models", input_version(spark, folder, "recent_games", "user_index"))


def _load_factors(spark: SparkSession, path: str) -> FittedFactors:
    return FittedFactors(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/user_index"), path)


def fit_factor_model(spark: SparkSession, folder: str, seed: int = fac.DEFAULT_SEED) -> FittedFactors:
    """Fit ALS on the training triples, save model and account dictionary side by side,
    and record the pair in the model registry."""
    recent, index = read_tables(spark, folder, "recent_games", "user_index")
    model = fac.als_fit(fac.training_triples(recent, index), seed=seed)
    path = run_path(spark, FACTOR_MODEL)
    model.save(f"{path}/als")
    lib.first_index(index).write.parquet(f"{path}/user_index")
    record_model(spark, factor_registry(spark, folder), path, FACTOR_MODEL)
    return _load_factors(spark, path)


def factor_model(spark: SparkSession, folder: str) -> FittedFactors:
    """The newest registered factor model for ``folder``; fitted once if there is none."""
    path = latest_model_path(spark, factor_registry(spark, folder), FACTOR_MODEL)
    return _load_factors(spark, path) if path else fit_factor_model(spark, folder)


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the factor model; returns one summary row of the stored model."""
    fitted = fit_factor_model(spark, folder)
    return spark.range(1).select(
        F.lit(fitted.path).alias("model_path"),
        F.lit(fitted.model.rank).cast("bigint").alias("rank"),
        fitted.model.userFactors.agg(F.count(F.lit(1))).scalar().alias("users"),
        fitted.model.itemFactors.agg(F.count(F.lit(1))).scalar().alias("items"),
    )


def als_recommend_all(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Ranked top-ten game ids of every trained user, written as JSON lines for decoding."""
    fitted = factor_model(spark, folder)
    path = f"{run_path(spark, 'als_recommend_all')}/ranked"
    json_sink(fac.als_recommend_all(fitted.model, n), path)
    return spark.read.schema(RANKED_SCHEMA).json(path)


def als_recommend_users(spark: SparkSession, folder: str, users: list[int] | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` games with scores for the given user indexes.

    Without a list, the five smallest trained indexes plus one unknown index are asked.
    """
    fitted = factor_model(spark, folder)
    if users is not None:
        wanted = spark.createDataFrame([(int(u),) for u in users], "user_idx bigint")
    else:
        trained = fitted.model.userFactors.select(F.col("id").cast("bigint").alias("user_idx"))
        wanted = trained.orderBy("user_idx").limit(5).unionByName(spark.range(-1, 0).toDF("user_idx"))
    return fac.als_recommend_users(fitted.model, wanted, n)


def personal_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """ALS top ten per active user, decoded to account ids and catalog names, and published.

    The ranked ids are written as JSON lines and read back before decoding, which cuts
    the lineage of the expensive recommendation step.
    """
    fitted = fit_factor_model(spark, folder)
    ranked_path = f"{fitted.path}/ranked"
    json_sink(fac.als_recommend_all(fitted.model, n), ranked_path)
    ranked = spark.read.schema(RANKED_SCHEMA).json(ranked_path)
    catalog = read_table(spark, folder, "game_catalog")
    decoded = fac.decode_recommendations(ranked, fitted.index, catalog)
    final_path = f"{fitted.path}/personal"
    json_sink(decoded.orderBy("user_id", "rank"), final_path)
    published = spark.read.schema(
        "user_id STRING, rank BIGINT, name STRING, header_image STRING, steam_appid BIGINT"
    ).json(final_path)
    return publish(spark, folder, published, SERVING_PERSONAL, PERSONAL_INPUTS)


def hybrid_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten new games for every crawled account: personal choices, then friends', then everybody's; published."""
    *tables, _ = read_tables(spark, folder, *HYBRID_INPUTS)
    fitted = factor_model(spark, folder)
    path = f"{run_path(spark, 'hybrid_recommendations')}/lists"
    hybrid.hybrid_recommendations(*tables, fitted.index, fitted.model, k).write.parquet(path)
    return publish(spark, folder, spark.read.parquet(path), SERVING_HYBRID, HYBRID_INPUTS)


def recommendation_holdout(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Where the factor model and plain popularity rank a game hidden from them, for each user.

    The share of users whose game is found goes to a table of its own, for each ranking.
    """
    triples = training_triples(spark, folder)
    path = run_path(spark, "recommendation_holdout")
    parts = dict(zip(("hidden", "remaining"), holdout.hide_least_played(triples)))
    for name, part in parts.items():
        part.write.parquet(f"{path}/{name}")
    hidden, remaining = (spark.read.parquet(f"{path}/{name}") for name in parts)
    holdout.holdout_ranks(hidden, remaining, fac.als_fit, k).write.parquet(f"{path}/ranks")
    ranks = spark.read.parquet(f"{path}/ranks")
    publish(spark, folder, holdout.hit_shares(ranks), SERVING_HOLDOUT, HOLDOUT_INPUTS)
    return ranks


def content_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Unowned games whose genres fit an account's playtime, played by others or not."""
    return content.content_recommendations(*read_tables(spark, folder, "owned_games", "game_catalog"), k)


def serve_user(spark: SparkSession, folder: str, users: list[str] | None = None) -> DataFrame:
    """Published personal lists of the given accounts, ordered by account and rank.

    Without a list, the three smallest published accounts plus one unknown id are asked.
    """
    table = served(spark, folder, SERVING_PERSONAL, PERSONAL_INPUTS, personal_recommendations)
    if users is not None:
        wanted = spark.createDataFrame([(u,) for u in users], "user_id string")
    else:
        published = table.select("user_id").distinct().orderBy("user_id").limit(3)
        wanted = published.unionByName(spark.createDataFrame([("0",)], "user_id string"))
    return table.join(wanted.distinct(), "user_id", "left_semi").orderBy("user_id", "rank")


def serve_friends(spark: SparkSession, folder: str, users: list[str] | None = None) -> DataFrame:
    """Published friend-based lists of the given accounts, ordered by account and rank.

    Without a list, the three smallest published accounts plus one unknown id are asked.
    Accounts are matched as exact text; repeated ids count once.
    """
    table = served(spark, folder, SERVING_FRIENDS, FRIENDS_INPUTS, friend_popularity_all)
    if users is not None:
        wanted = spark.createDataFrame([(u,) for u in users], "user_id string")
    else:
        published = table.select("user_id").distinct().orderBy("user_id").limit(3)
        wanted = published.unionByName(spark.createDataFrame([("0",)], "user_id string"))
    return table.join(wanted.distinct(), "user_id", "left_semi").orderBy("user_id", "rank")
