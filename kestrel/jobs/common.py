"""Helpers shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import work_path
from kestrel.sources.storage import ensure_database, publish_and_verify, read_serving_table
from kestrel.sources.tables import input_version

SERVING_DB = "kestrel_serving"
SERVING_GLOBAL = f"{SERVING_DB}.most_played_games"
SERVING_FRIENDS = f"{SERVING_DB}.friends_most_played"
SERVING_PERSONAL = f"{SERVING_DB}.personal_recommendations"
SERVING_HYBRID = f"{SERVING_DB}.recommendations"
SERVING_SIMILAR = f"{SERVING_DB}.similar_games"
SERVING_HOLDOUT = f"{SERVING_DB}.recommendation_hit_shares"

GAMES_DB = "kestrel_games"
GAME_TABLE = f"{GAMES_DB}.game_detail"
LIBRARY_TABLE = f"{GAMES_DB}.libraries"

DECISIONS_DB = "kestrel_decisions"

INPUT = "kestrel.input"  # the table property that tells what a serving table was made from


def serving_database(spark: SparkSession) -> None:
    """The database holding the serving tables, stored under the shared folder."""
    ensure_database(spark, SERVING_DB, work_path(spark, "warehouse", SERVING_DB))


def publish(spark: SparkSession, folder: str, df: DataFrame, table: str, inputs: tuple[str, ...]) -> DataFrame:
    """Replace serving ``table`` with ``df`` and note which state of its ``inputs`` it comes from."""
    serving_database(spark)
    publish_and_verify(df, table, path=table_location(spark, table))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{INPUT}' = '{input_version(spark, folder, *inputs)}')")
    return df


def served(spark: SparkSession, folder: str, table: str, inputs: tuple[str, ...], job) -> DataFrame:
    """Serving ``table``; ``job`` publishes it first only if it does not hold the present state of its inputs."""
    version = input_version(spark, folder, *inputs)
    known = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()} if spark.catalog.tableExists(table) else {}
    if known.get(INPUT) != version:
        job(spark, folder)
    return read_serving_table(spark, table)


def table_location(spark: SparkSession, table: str) -> str:
    """Where a job's catalog table keeps its files: ``<shared>/kestrel/tables/<db>/<name>``."""
    database, name = table.split(".")
    return work_path(spark, "tables", database, name)


def games_database(spark: SparkSession) -> None:
    """The database holding the typed game table, stored under the shared folder."""
    ensure_database(spark, GAMES_DB, work_path(spark, "warehouse", GAMES_DB))


def decisions_database(spark: SparkSession) -> None:
    """The database holding batch loan results, stored under the shared folder."""
    ensure_database(spark, DECISIONS_DB, work_path(spark, "warehouse", DECISIONS_DB))
