"""Lists renewed by a stream: equal to SQL over all lines, over several batches and a restart."""

from __future__ import annotations

from kestrel import schemas
from kestrel.plans.similar import similar_games
from kestrel.sources.tables import read_tables
from kestrel.streaming.instant_lists import STREAMING_RECOMMENDATIONS_SQL, lists_from_similar, start_instant_lists
from tests.conftest import duck, rows, same_rows


def test_lists_equal_sql_after_a_restart(spark, sf01, tmp_path):
    recent, owned, catalog = read_tables(spark, sf01, "recent_games", "owned_games", "game_catalog")
    similar = similar_games(owned, catalog).checkpoint()
    landing = str(tmp_path / "recent")
    for part in recent.randomSplit([1.0, 1.0, 1.0], seed=5):
        part.coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(schemas.RECENT_GAMES).option("maxFilesPerTrigger", "1").parquet(landing)
        stream = start_instant_lists(spark, source, similar, "lists_db", str(tmp_path / "state"), trigger={"availableNow": True}, merge_every=2)
        stream.query.awaitTermination()
    same_rows(stream.current(spark, catalog), duck(sf01, STREAMING_RECOMMENDATIONS_SQL))
    spark.sql("DROP DATABASE lists_db CASCADE")


def test_an_account_that_has_all_similar_games_gets_an_empty_list(spark):
    similar = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.5), (3, 1, 0.25)], "appid long, similar_appid long, similarity double")
    accounts = spark.createDataFrame([("a", [1, 2]), ("b", [2, 3]), ("c", [9])], "steamid string, played array<long>")
    assert rows(lists_from_similar(accounts, similar)) == [("a", (), ()), ("b", (1,), (0.75,)), ("c", (), ())]
