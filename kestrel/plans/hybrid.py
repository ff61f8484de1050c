"""Ten new games for every account, filled up from several rankings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.catalog import catalog_dedupe
from kestrel.operators.interactions import explode_interactions, item_totals, rank_per_user
from kestrel.operators.unseen import popular_unseen, preferred_unseen
from kestrel.plans.popularity import friend_play_times, library_plays
from kestrel.session import ensure_checkpoint_dir


def known_games(owned: DataFrame, recent: DataFrame) -> DataFrame:
    """``(steamid, appid)``: every game on an account's library or recent-games lines, once."""
    on_shelf, lately = (explode_interactions(t, ("steamid",), "games", ["appid"]) for t in (owned, recent))
    return on_shelf.unionByName(lately).where("appid is not null").distinct()


def ordered_games(ranked: DataFrame, user: str, column: str) -> DataFrame:
    """``(steamid, column)``: each user's ranked games as an array, best first."""
    games = F.transform(F.sort_array(F.collect_list(F.struct("rank", "appid"))), lambda g: g["appid"])
    return ranked.groupBy(F.col(user).alias("steamid")).agg(games.alias(column))


def hybrid_recommendations(owned: DataFrame, recent: DataFrame, friends: DataFrame, catalog: DataFrame,
                           index: DataFrame, model: ALSModel, k: int = 10) -> DataFrame:
    """Up to ``k`` catalogued games for every account of ``owned`` that are on none of its lines.

    The factor ``model``'s choices come first, for accounts that it was trained on (``index``
    leads from ``user_id`` to its ``user_idx``), then the games that friends played most, then
    those played most by all. ``source`` names the first ranking that gave the game; ranks
    have no gaps. An account gets fewer games only if it has nearly all that anybody played.
    Columns: user_id, rank, source, steam_appid, name, header_image.
    """
    known = known_games(owned, recent)
    games = catalog_dedupe(catalog)
    listed = games.select(F.col("steam_appid").alias("appid"))
    accounts = owned.select("steamid").distinct().join(known.groupBy("steamid").agg(F.collect_set("appid").alias("seen")), "steamid", "left")

    trained = (model.userFactors.join(index.select(F.col("user_idx").alias("id"), F.col("user_id").alias("steamid")), "id")
               .join(accounts, "steamid").select(F.col("steamid").alias("user"), "features", "seen"))
    choices = model.itemFactors.join(listed, F.col("id") == F.col("appid"), "left_semi")
    personal = ordered_games(preferred_unseen(trained, choices, k), "user", "personal")
    ensure_checkpoint_dir(owned.sparkSession)
    begun = accounts.join(personal.checkpoint(), "steamid", "left")  # read twice, worked out once

    # Friends' libraries are only added up for accounts whose list is not full yet.
    short = begun.where(F.coalesce(F.size("personal"), F.lit(0)) < k).select("steamid")
    new = friend_play_times(friends, owned, short, games=listed, seen=begun.where("seen is not null").select("steamid", "seen"))
    by_friends = ordered_games(rank_per_user(new, "user_id", "play_time", "appid", k), "user_id", "friends")
    totals = item_totals(library_plays(owned), "appid", "playtime_forever").join(listed, "appid", "left_semi")
    filled = popular_unseen(begun.join(by_friends, "steamid", "left"), totals, k, "everybody")

    none = F.array().cast("array<bigint>")
    first, second = F.coalesce("personal", none), F.coalesce("friends", none)
    taken = F.slice(F.array_distinct(F.concat(first, second, "everybody")), 1, k)
    source = (F.when(F.array_contains("first", F.col("appid")), "personal")
              .when(F.array_contains("second", F.col("appid")), "friends").otherwise("global"))
    rows = filled.select("steamid", first.alias("first"), second.alias("second"), F.posexplode(taken).alias("at", "appid"))
    return (rows.select(F.col("steamid").alias("user_id"), (F.col("at") + 1).cast("bigint").alias("rank"), source.alias("source"), F.col("appid").alias("steam_appid"))
            .join(games, "steam_appid").select("user_id", "rank", "source", "steam_appid", "name", "header_image"))
