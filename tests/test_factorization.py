"""Implicit ALS: invariants of the fitted model's recommendations."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.plans import factorization as fac
from kestrel.plans.catalog import catalog_dedupe
from kestrel.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    recent, index = read_table(spark, sf01, "recent_games"), read_table(spark, sf01, "user_index")
    triples = fac.training_triples(recent, index).persist()
    return triples, fac.als_fit(triples)


def test_recommend_all_invariants(fitted):
    triples, model = fitted
    recs = fac.als_recommend_all(model, 10).persist()
    items = triples.select("appid").distinct().count()
    users = {r[0] for r in triples.select("user_idx").distinct().collect()}
    per_user = recs.groupBy("user_idx").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.countDistinct("game_id").alias("games"),
    ).collect()
    assert {r.user_idx for r in per_user} == users
    for r in per_user:
        assert r.n == min(10, items) == r.games and (r.lo, r.hi) == (1, r.n)
    assert recs.join(triples.select(F.col("appid").alias("game_id")), "game_id", "left_anti").count() == 0


def test_recommend_users_scores(spark, fitted):
    triples, model = fitted
    wanted = triples.select("user_idx").distinct().orderBy("user_idx").limit(20).unionByName(
        spark.createDataFrame([(-5,)], "user_idx bigint"))
    recs = fac.als_recommend_users(model, wanted, 7)
    assert recs.where("user_idx = -5").count() == 0
    w = Window.partitionBy("user_idx").orderBy("rank")
    rising = recs.withColumn("prev", F.lag("score").over(w)).where(F.col("score") > F.col("prev"))
    assert rising.count() == 0
    users = model.userFactors.select(F.col("id").alias("user_idx"), F.col("features").alias("u"))
    items = model.itemFactors.select(F.col("id").alias("appid"), F.col("features").alias("v"))
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    checked = recs.join(users, "user_idx").join(items, "appid").select((F.abs(dot - F.col("score")) < 1e-4).alias("ok"))
    assert checked.where(~F.col("ok")).count() == 0 and checked.count() == recs.count()


def test_decoded_recommendations(spark, sf01, fitted):
    triples, model = fitted
    index, catalog = read_table(spark, sf01, "user_index"), read_table(spark, sf01, "game_catalog")
    decoded = fac.decode_recommendations(fac.als_recommend_all(model, 10), index, catalog).persist()
    assert decoded.groupBy("user_id", "rank").count().where("count > 1").count() == 0
    assert decoded.where((F.col("rank") < 1) | (F.col("rank") > 10)).count() == 0
    lines = catalog_dedupe(catalog).toDF("c_id", "c_name", "c_image")
    same = (
        (decoded["steam_appid"] == lines["c_id"]) & decoded["name"].eqNullSafe(lines["c_name"])
        & decoded["header_image"].eqNullSafe(lines["c_image"])
    )
    assert decoded.join(lines, same, "left_anti").count() == 0
    trained = triples.join(index, "user_idx").select("user_id").distinct()
    assert decoded.select("user_id").distinct().join(trained, "user_id", "left_anti").count() == 0


def test_planted_taste_clusters_are_recovered(spark):
    # Made-up play data: users 0-39 play only games 10-50, users 40-79 only games 60-100.
    rows = []
    for user in range(80):
        games = range(10, 60, 10) if user < 40 else range(60, 110, 10)
        for j, game in enumerate(games):
            if (user + j) % 5 != 0:  # each user leaves one of their cluster's games unplayed
                rows.append((user, game, 100 + 10 * j))
    triples = spark.createDataFrame(rows, "user_idx bigint, appid bigint, playtime_forever bigint")
    recs = fac.als_recommend_all(fac.als_fit(triples), 3).collect()
    own = sum(1 for r in recs if (r.user_idx < 40) == (r.game_id < 60))
    assert own / len(recs) >= 0.9
