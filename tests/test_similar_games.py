"""Similar games: equal to SQL over the tables, also when libraries are cut into chunks."""

from __future__ import annotations

import pyarrow as pa
import pytest

from kestrel.plans import similar
from kestrel.plans.similar import SIMILAR_GAMES_SQL, gathered, played_games, shared_players, similar_games
from kestrel.sources.tables import read_table, read_tables
from tests.conftest import duck, rows, same_rows


@pytest.mark.parametrize("chunk", [500, 7])
def test_similar_games_equal_sql(spark, sf01, odd, chunk):
    for folder in (sf01, odd):
        same_rows(similar_games(*read_tables(spark, folder, "owned_games", "game_catalog"), chunk=chunk), duck(folder, SIMILAR_GAMES_SQL))


def test_a_huge_library_counts_every_pair_once(spark):
    owned = spark.sql("SELECT '1' steamid, 0L game_count, transform(sequence(1L, 300L), i -> struct(i AS appid, i AS playtime_forever)) games")
    counted = shared_players(played_games(owned), chunk=16)
    assert rows(counted) == rows(spark.range(1, 301).toDF("a").crossJoin(spark.range(1, 301).toDF("b")).where("a < b").selectExpr("a", "b", "1L both"))


def test_no_libraries_give_no_rows(spark, sf01):
    owned, catalog = read_tables(spark, sf01, "owned_games", "game_catalog")
    assert similar_games(owned.limit(0), catalog).count() == 0
    assert similar_games(read_table(spark, sf01, "owned_games").where("games is null"), catalog).count() == 0


def test_pairs_dealt_to_many_parts_equal_sql(spark, sf01, monkeypatch):
    monkeypatch.setattr(similar, "PAIRS_IN_PART", 5_000)
    same_rows(similar_games(*read_tables(spark, sf01, "owned_games", "game_catalog")), duck(sf01, SIMILAR_GAMES_SQL))


def test_pairs_are_not_joined_with_their_players(spark, sf01):
    plan = similar_games(*read_tables(spark, sf01, "owned_games", "game_catalog"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1, "only the listed games are joined, with their names"


def test_rows_are_gathered_up_to_a_weight():
    batches = [pa.record_batch({"w": pa.array(w, pa.int64())}) for w in ([3, 3, 3], [9, 20], [], [1, 1], [1])]
    tables = [t["w"].to_pylist() for t in gathered(iter(batches), lambda b: b["w"].to_numpy(), 10)]
    assert tables == [[3, 3, 3], [9], [20], [1, 1, 1]]
