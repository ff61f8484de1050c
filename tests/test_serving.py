"""Publishing to serving tables and reading them back the way the dashboard does."""

from __future__ import annotations

from kestrel.jobs import recommender as R
from kestrel.plans import popularity as pop
from kestrel.sources.tables import read_table
from tests.conftest import rows


def test_global_round_trip_in_rank_order(spark, sf01):
    served = R.serve_global(spark, sf01).collect()
    assert [r["rank"] for r in served] == sorted(r["rank"] for r in served)
    expected = pop.global_popularity(read_table(spark, sf01, "owned_games"), read_table(spark, sf01, "game_catalog"))
    assert rows(spark.createDataFrame(served)) == rows(expected)


def test_friend_lists_served_for_given_accounts(spark, sf01):
    everyone = R.friend_popularity_all(spark, sf01)
    some = [r[0] for r in everyone.select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    served = R.serve_friends(spark, sf01, users=some + some + ["no-such-account"]).collect()
    assert [(r.user_id, r.rank) for r in served] == sorted((r.user_id, r.rank) for r in served)
    assert rows(spark.createDataFrame(served)) == rows(everyone.where(everyone.user_id.isin(some)))


def test_personal_lists_served(spark, sf01):
    published = R.personal_recommendations(spark, sf01)
    some = [r[0] for r in published.select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    served = R.serve_user(spark, sf01, users=some).collect()
    assert {r.user_id for r in served} == set(some)
    assert [(r.user_id, r.rank) for r in served] == sorted((r.user_id, r.rank) for r in served)


def test_republishing_keeps_earlier_versions(spark, sf01, tmp_path):
    from kestrel.plans.catalog import load_game_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS versions_db LOCATION '{tmp_path}/db'")
    catalog = read_table(spark, sf01, "game_catalog")
    first = load_game_table(spark, catalog, "versions_db.games", str(tmp_path / "games")).count()
    second = load_game_table(spark, catalog, "versions_db.games", str(tmp_path / "games")).count()
    assert first == second == catalog.count()
    assert len([p for p in (tmp_path / "games").iterdir() if p.name.startswith("v-")]) == 2
    spark.sql("DROP DATABASE versions_db CASCADE")
