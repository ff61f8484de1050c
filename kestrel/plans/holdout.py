"""A test of the factor model: does its top ten find a game that was hidden from it?"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.interactions import item_totals
from kestrel.operators.unseen import popular_unseen, preferred_unseen


def hide_least_played(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(hidden, remaining)``: one ``(user_idx, hidden_appid)`` for every user of two or more
    games, the one played least (ties: the smaller id), and the triples of all other pairs."""
    usable = triples.where("appid is not null")
    played = usable.groupBy("user_idx", "appid").agg(F.sum("playtime_forever").alias("played"))
    hidden = (played.groupBy("user_idx").agg(F.min(F.struct("played", "appid")).alias("least"), F.count("*").alias("games"))
              .where("games >= 2").select("user_idx", F.col("least.appid").alias("hidden_appid")))
    pairs = hidden.withColumnRenamed("hidden_appid", "appid")
    return hidden, usable.join(pairs, ["user_idx", "appid"], "left_anti")


def holdout_ranks(hidden: DataFrame, remaining: DataFrame, fit: Callable[[DataFrame], ALSModel], k: int = 10) -> DataFrame:
    """``(user_idx, hidden_appid, personal_rank, popular_rank)``: where two rankings place the hidden game.

    Both rank the games of ``remaining`` that the user does not have there: by the model that
    ``fit`` makes of ``remaining``, and by total playtime. Ranks beyond ``k`` are null, also
    those of games that nobody else plays.
    """
    model = fit(remaining)
    own = remaining.groupBy("user_idx").agg(F.collect_set("appid").alias("seen"))
    asked = popular_unseen(hidden.join(own, "user_idx"), item_totals(remaining, "appid", "playtime_forever"), k)
    users = asked.join(model.userFactors, F.col("user_idx") == F.col("id")).select(F.col("user_idx").alias("user"), "features", "seen")
    personal = preferred_unseen(users, model.itemFactors, k).select(
        F.col("user").alias("user_idx"), F.col("appid").alias("hidden_appid"), F.col("rank").alias("personal_rank"))
    place = F.array_position("popular", F.col("hidden_appid"))
    return (asked.join(personal, ["user_idx", "hidden_appid"], "left")
            .select("user_idx", "hidden_appid", "personal_rank", F.nullif(place, F.lit(0)).cast("bigint").alias("popular_rank")))


def hit_shares(ranks: DataFrame) -> DataFrame:
    """One row: users with a hidden game, and the share of them for whom either ranking found it."""
    return ranks.agg(F.count("*").alias("users"), *((F.count(f"{r}_rank") / F.count("*")).alias(f"{r}_share") for r in ("personal", "popular")))
