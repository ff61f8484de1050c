"""Physical-plan guards: no Python in relational plans, partitioned windows, single scans."""

from __future__ import annotations

import re

import pytest

from kestrel.plans import crawl as C
from kestrel.plans import factorization as fac
from kestrel.plans import library as lib
from kestrel.plans import loans as LN
from kestrel.plans import popularity as pop
from kestrel.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def frames(spark, sf01):
    def t(name):
        return read_table(spark, sf01, name)

    return {
        "global_popularity": pop.global_popularity(t("owned_games"), t("game_catalog")),
        "friend_popularity_all": pop.friend_popularity_all(t("friend_lists"), t("owned_games"), t("game_catalog")),
        "game_owner_stats": pop.game_owner_stats(t("owned_games"), t("game_catalog")),
        "user_library_stats": lib.user_library_stats(t("owned_games")),
        "friend_degree_stats": lib.friend_degree_stats(t("friend_lists"), t("owned_games")),
        "training_triples": fac.training_triples(t("recent_games"), t("user_index")),
        "clean_loans_integer": LN.clean_loans_integer(t("loan_messages")),
        "loan_rejects": LN.loan_rejects(t("loan_messages")),
        "repeated_loan_messages": LN.repeated_loan_messages(t("loan_messages")),
        "crawl_gaps": C.crawl_gaps(t("api_responses"), t("user_index")),
        "normalize_owned_games": C.normalize_owned_games(t("api_responses")),
    }


def test_no_python_in_relational_plans(frames):
    for name, df in frames.items():
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_per_user_windows_are_partitioned(frames):
    text = plan(frames["friend_popularity_all"])
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows and all("user_id" in w for w in windows)
    assert "WindowGroupLimit" in text


def scans(text: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", text))


def test_single_scans(frames):
    assert scans(plan(frames["global_popularity"]), "owned_games") == 1
    assert scans(plan(frames["user_library_stats"]), "owned_games") == 1
    assert 1 <= scans(plan(frames["friend_degree_stats"]), "friend_lists") <= 2
    assert scans(plan(frames["clean_loans_integer"]), "loan_messages") == 1


def test_loan_parse_stays_out_of_filters(frames):
    text = plan(frames["clean_loans_integer"])
    filters = [line for line in text.splitlines() if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)
    assert text.count("from_json") == 1


def friends_of(spark, listed: dict[str, list[str]]):
    rows = [(account, [(friend,) for friend in friends]) for account, friends in listed.items()]
    return spark.createDataFrame(rows, "steamid string, friends array<struct<steamid:string>>")


def libraries_of(spark, played: dict[str, dict[int, int]]):
    rows = [(account, list(games.items())) for account, games in played.items()]
    return spark.createDataFrame(rows, "steamid string, games array<struct<appid:bigint,playtime_forever:bigint>>")


def test_friends_libraries_are_shuffled_packed(frames):
    assert not re.search(r"hashpartitioning\(user_id#\d+, appid#", plan(frames["friend_popularity_all"]))


def test_tasks_grow_with_the_games_of_friends(spark, monkeypatch):
    monkeypatch.setattr(pop, "PAIRS_PER_TASK", 2)
    friends = friends_of(spark, {"a": ["b", "c"], "b": ["a", "c"], "c": ["a", "b"]})
    owned = libraries_of(spark, {name: {1: 5, 2: 7} for name in "abc"})
    times = pop.friend_play_times(friends, owned)
    assert re.search(r"hashpartitioning\(user_id#\d+, 6\)", plan(times))
    assert sorted(map(tuple, times.collect())) == [(name, game, time) for name in "abc" for game, time in ((1, 10), (2, 14))]


def test_friends_games_without_unwanted_ones(spark):
    friends = friends_of(spark, {"a": ["b", "b", "c"], "b": ["c"]})
    owned = libraries_of(spark, {"b": {1: 5, 2: 7, 3: 1}, "c": {1: 1, 4: 2, 9: 9}})
    seen = spark.createDataFrame([("a", [2]), ("b", [1, 7]), ("x", [4])], "steamid string, seen array<bigint>")
    games = spark.createDataFrame([(1,), (2,), (3,), (4,)], "appid bigint")
    times = pop.friend_play_times(friends, owned, games=games, seen=seen)
    assert sorted(map(tuple, times.collect())) == [("a", 1, 11), ("a", 3, 2), ("a", 4, 2), ("b", 4, 2)]


def test_repeated_texts_are_not_gathered(frames):
    assert "hashpartitioning(value#" not in plan(frames["repeated_loan_messages"])
