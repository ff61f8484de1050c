"""Recommender plans against their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.plans import catalog as cat
from kestrel.plans import factorization as fac
from kestrel.plans import library as lib
from kestrel.plans import popularity as pop
from kestrel.sources.tables import read_table
from tests.conftest import duck, rows, same_rows

FOLDERS = ["sf01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def t(spark, folder, name):
    return read_table(spark, folder, name)


def test_global_popularity(spark, folder):
    df = pop.global_popularity(t(spark, folder, "owned_games"), t(spark, folder, "game_catalog"))
    same_rows(df, duck(folder, pop.GLOBAL_POPULARITY_SQL))
    assert [c for c in df.columns] == ["rank", "steam_appid", "name", "header_image", "play_time"]


def test_friend_popularity_all(spark, folder):
    df = pop.friend_popularity_all(
        t(spark, folder, "friend_lists"), t(spark, folder, "owned_games"), t(spark, folder, "game_catalog")
    )
    same_rows(df, duck(folder, pop.FRIEND_POPULARITY_ALL_SQL))


def test_friend_popularity_single_user_law(spark, folder):
    friends, owned, catalog = (t(spark, folder, n) for n in ("friend_lists", "owned_games", "game_catalog"))
    everyone = pop.friend_popularity_all(friends, owned, catalog)
    user = everyone.agg(F.min("user_id")).first()[0]
    one = pop.friend_popularity(friends, owned, catalog, spark.createDataFrame([(user,)], "u string"))
    assert rows(one) == rows(everyone.where(F.col("user_id") == user))
    # Ids that differ only in the last digit never match.
    near = user[:-1] + str((int(user[-1]) + 1) % 10)
    other = pop.friend_popularity(friends, owned, catalog, spark.createDataFrame([(near,)], "u string"))
    assert rows(other) == rows(everyone.where(F.col("user_id") == near))


def test_game_owner_stats(spark, folder):
    df = pop.game_owner_stats(t(spark, folder, "owned_games"), t(spark, folder, "game_catalog"))
    same_rows(df, duck(folder, pop.GAME_OWNER_STATS_SQL))


def test_uncatalogued_games(spark, folder):
    df = pop.uncatalogued_games(
        t(spark, folder, "owned_games"), t(spark, folder, "recent_games"), t(spark, folder, "game_catalog")
    )
    same_rows(df, duck(folder, pop.UNCATALOGUED_GAMES_SQL))


def test_approx_game_players_within_error(spark, folder):
    df = pop.approx_game_players(t(spark, folder, "owned_games"))
    exact = dict(duck(folder, pop.APPROX_GAME_PLAYERS_EXACT_SQL))
    got = dict(rows(df))
    assert set(got) == set(exact)
    for appid, n in exact.items():
        assert abs(got[appid] - n) <= max(2, 0.05 * n)


def test_approx_playtime_percentiles_rank_bound(spark, folder):
    df = pop.approx_playtime_percentiles(t(spark, folder, "owned_games"))
    values = duck(folder, """
        SELECT e.appid, list(e.playtime_forever ORDER BY e.playtime_forever) FILTER (WHERE e.playtime_forever IS NOT NULL)
        FROM (SELECT unnest(games) AS e FROM owned_games) x WHERE e.appid IS NOT NULL GROUP BY e.appid""")
    got = {r[0]: r[1:] for r in rows(df)}
    assert set(got) == {v[0] for v in values}
    import math
    for appid, ordered in values:
        p50, p90 = got[appid]
        if not ordered:
            assert p50 is None and p90 is None
            continue
        n = len(ordered)
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_catalog_dedupe(spark, folder):
    df = cat.catalog_dedupe(t(spark, folder, "game_catalog"))
    same_rows(df, duck(folder, cat.CATALOG_DEDUPE_SQL))


def test_catalog_conflicts(spark, folder):
    same_rows(lib.catalog_conflicts(t(spark, folder, "game_catalog")), duck(folder, lib.CATALOG_CONFLICTS_SQL))


def test_user_library_stats(spark, folder):
    same_rows(lib.user_library_stats(t(spark, folder, "owned_games")), duck(folder, lib.USER_LIBRARY_STATS_SQL))


def test_friend_edges_all(spark, folder):
    df = lib.friend_edges_all(t(spark, folder, "friend_lists"), t(spark, folder, "owned_games"))
    same_rows(df, duck(folder, lib.FRIEND_EDGES_ALL_SQL))


def test_friend_degree_stats(spark, folder):
    df = lib.friend_degree_stats(t(spark, folder, "friend_lists"), t(spark, folder, "owned_games"))
    same_rows(df, duck(folder, lib.FRIEND_DEGREE_STATS_SQL))


def test_active_users(spark, folder):
    df = lib.active_users(t(spark, folder, "recent_games"), t(spark, folder, "user_index"))
    same_rows(df, duck(folder, lib.ACTIVE_USERS_SQL))


def test_user_count(spark, folder):
    df = lib.user_count(
        spark, t(spark, folder, "user_index"), t(spark, folder, "owned_games"), t(spark, folder, "recent_games")
    )
    same_rows(df, duck(folder, lib.USER_COUNT_SQL))


def test_training_triples(spark, folder):
    df = fac.training_triples(t(spark, folder, "recent_games"), t(spark, folder, "user_index"))
    same_rows(df, duck(folder, fac.TRAINING_TRIPLES_SQL))


def test_user_index_rebuild(spark, folder):
    df = fac.user_index_rebuild(t(spark, folder, "user_index"))
    same_rows(df, duck(folder, fac.USER_INDEX_REBUILD_SQL))


def test_user_index_rebuild_independent_of_partitioning(spark, sf01):
    index = t(spark, sf01, "user_index")
    a = rows(fac.user_index_rebuild(index.repartition(3)))
    b = rows(fac.user_index_rebuild(index.repartition(11)))
    assert a == b
    assert sorted(r[0] for r in a) == list(range(len(a)))


def test_catalog_table_load(spark, folder, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS games_test LOCATION '{tmp_path}/games_test'")
    table = "games_test.game_table"
    first = cat.load_game_table(spark, t(spark, folder, "game_catalog"), table)
    n = first.count()
    again = cat.load_game_table(spark, t(spark, folder, "game_catalog"), table)
    assert again.count() == n
    same_rows(again, duck(folder, cat.CATALOG_TABLE_LOAD_SQL))
    spark.sql("DROP DATABASE games_test CASCADE")


def test_friend_degree_edge_cases(spark):
    # Made-up friend lists: a repeated line, a self-listing, a one-way and a two-way friendship.
    friends = spark.createDataFrame(
        [("a", [("b", 1, "friend"), ("c", 2, "friend"), ("a", 3, "friend")]),
         ("a", [("b", 5, "friend")]),
         ("b", [("a", 1, "friend")]),
         ("d", None)],
        "steamid string, friends array<struct<steamid: string, friend_since: bigint, relationship: string>>",
    )
    owned = spark.createDataFrame([("b", 1, [(10, 5)])], "steamid string, game_count bigint, "
                                  "games array<struct<appid: bigint, playtime_forever: bigint>>")
    got = {r.steamid: tuple(r)[1:] for r in lib.friend_degree_stats(friends, owned).collect()}
    assert got == {"a": (3, 1, 2, 2), "b": (1, 0, 1, 1), "d": (0, 0, 0, 0)}


def test_user_library_stats_odd_lines(spark):
    # Made-up libraries: repeated lines, an empty and a null list, a null appid, null playtime.
    owned = spark.createDataFrame(
        [("a", 2, [(10, 5), (20, 0)]), ("a", 2, [(10, 7), (20, None)]), ("b", 0, []), ("b", None, None),
         ("c", 2, [(None, 9), (30, None)])],
        "steamid string, game_count bigint, games array<struct<appid: bigint, playtime_forever: bigint>>",
    )
    got = {r.steamid: tuple(r)[1:] for r in lib.user_library_stats(owned).collect()}
    assert got == {"a": (2, 2, 1, 7), "b": (2, 0, 0, 0), "c": (1, 1, 0, 0)}
