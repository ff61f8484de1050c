"""Refreshing libraries: equal to SQL, and no account is lost."""

from __future__ import annotations

from kestrel.jobs.common import LIBRARY_TABLE
from kestrel.jobs.crawl import library_refresh
from kestrel.plans.crawl import LIBRARY_REFRESH_SQL, refreshed_libraries
from kestrel.sources.tables import read_tables
from tests.conftest import duck, rows, same_rows


def test_refresh_equals_sql_and_is_stable(spark, sf01, odd):
    for folder in (sf01, odd):
        owned, replies = read_tables(spark, folder, "owned_games", "api_responses")
        refreshed = refreshed_libraries(owned, replies)
        same_rows(refreshed, duck(folder, LIBRARY_REFRESH_SQL))
        assert rows(refreshed_libraries(refreshed, replies)) == rows(refreshed)
        assert owned.join(refreshed, "steamid", "left_anti").count() == 0


def test_newest_usable_reply_wins(spark):
    owned = spark.createDataFrame([("1", 1, [(10, 5)]), ("1", 1, None), ("2", 0, []), ("01", 7, [])],
                                  "steamid string, game_count bigint, games array<struct<appid: bigint, playtime_forever: bigint>>")
    reply = '{"response": {"game_count": %d, "games": [{"appid": %d, "playtime_forever": 1}]}}'
    replies = spark.createDataFrame(  # made-up replies
        [(1, "1", reply % (1, 20), 10), (2, "1", reply % (1, 30), 10), (3, "1", "<html>", 20), (4, "3", reply % (1, 40), 1), (5, "2", "{}", 9)],
        "fetch_id bigint, requested_id string, body string, at bigint",
    ).selectExpr("fetch_id", "'owned_games' endpoint", "requested_id", "200L http_status", "body", "timestamp_seconds(at) fetched_at")
    got = {(r.steamid, r.game_count, tuple(g.appid for g in r.games)) for r in refreshed_libraries(owned, replies).collect()}
    assert got == {("1", 1, (30,)), ("2", 0, ()), ("01", 7, ()), ("3", 1, (40,))}


def test_stored_table_is_replaced_as_a_whole(spark, sf01, odd):
    first = rows(library_refresh(spark, odd))
    assert rows(spark.table(LIBRARY_TABLE)) == first
    second = library_refresh(spark, sf01)
    assert rows(spark.table(LIBRARY_TABLE)) == rows(second) != first
