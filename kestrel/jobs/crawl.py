"""Crawl jobs: normalise raw replies, quarantine, plan re-crawls, discover accounts.

Each job takes ``(spark, folder)`` with ``<table>.parquet`` files in ``folder``. Accepted
lines and quarantined replies are written as JSON lines to a fresh run folder below
``spark.checkpoint.dir`` and read back, so downstream jobs consume the stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.jobs.common import LIBRARY_TABLE, games_database, table_location
from kestrel.plans import crawl as C
from kestrel.session import run_path
from kestrel.sources.storage import json_sink, point_table_at, write_version
from kestrel.sources.tables import read_table, read_tables

COMMUNITY_HOST = "https://community.example.test"
ENDPOINTS = {
    "normalize_owned_games": "owned_games", "normalize_friend_lists": "friend_list",
    "normalize_recent_games": "recent_games", "normalize_app_details": "app_details",
}
SUMMARY_ENDPOINT = "https://api.example.test/player/v2/?steamids="


def _stored(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = f"{run_path(spark, job)}/{name}"
    json_sink(df, path)
    return spark.read.schema(df.schema).json(path)


def _normalised(spark: SparkSession, folder: str, job: str, plan) -> DataFrame:
    """Store what ``plan`` accepts of its endpoint's replies, and the rest of them with a reason."""
    replies = read_table(spark, folder, "api_responses")
    responses = replies.where(F.col("endpoint") == ENDPOINTS[job])
    root = run_path(spark, job)
    json_sink(C.crawl_response_rejects(responses), f"{root}/rejects")
    accepted = plan(responses)
    json_sink(accepted, f"{root}/accepted")
    return spark.read.schema(accepted.schema).json(f"{root}/accepted")


def normalize_user_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per player-summary fetch (requested id when unusable), stored as JSON lines."""
    return _stored(spark, C.normalize_user_summaries(read_table(spark, folder, "api_responses")),
                   "normalize_user_summaries", "summaries")


def normalize_owned_games(spark: SparkSession, folder: str) -> DataFrame:
    """Library lines from owned-games replies; unusable replies quarantined with a reason."""
    return _normalised(spark, folder, "normalize_owned_games", C.normalize_owned_games)


def library_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored library table up to date with the replies of a re-crawl.

    The new lines are written beside the old ones, and the table is pointed at them once
    they are complete, so a failed job leaves the old table whole.
    """
    games_database(spark)
    refreshed = C.refreshed_libraries(*read_tables(spark, folder, "owned_games", "api_responses"))
    stored = write_version(refreshed, table_location(spark, LIBRARY_TABLE), "parquet")
    point_table_at(spark, LIBRARY_TABLE, stored, "parquet")
    return spark.read.parquet(stored)


def normalize_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Friend-list lines from friend-list replies; unusable replies quarantined with a reason."""
    return _normalised(spark, folder, "normalize_friend_lists", C.normalize_friend_lists)


def normalize_recent_games(spark: SparkSession, folder: str) -> DataFrame:
    """Recent-game lines from recently-played replies; unusable replies quarantined."""
    return _normalised(spark, folder, "normalize_recent_games", C.normalize_recent_games)


def normalize_app_details(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines from successful game-detail replies; the rest quarantined."""
    return _normalised(spark, folder, "normalize_app_details", C.normalize_app_details)


def crawl_response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replies the normalisers cannot use, with the first reason that applies."""
    return C.crawl_response_rejects(read_table(spark, folder, "api_responses"))


def crawl_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed accounts lacking a usable reply per account endpoint, to drive a re-crawl."""
    return C.crawl_gaps(read_table(spark, folder, "api_responses"), read_table(spark, folder, "user_index"))


def extract_profile_id(spark: SparkSession, folder: str) -> DataFrame:
    """The account id in each crawled page's script data (null when absent)."""
    return C.profile_ids(read_table(spark, folder, "crawl_pages"))


def extract_showcase_id(spark: SparkSession, folder: str) -> DataFrame:
    """The account id from each page's first usable showcase item (the earlier method)."""
    return C.showcase_ids(read_table(spark, folder, "crawl_pages"))


def extract_online_profiles(spark: SparkSession, folder: str, host: str = COMMUNITY_HOST) -> DataFrame:
    """Profile links of online and in-game members on each member-listing page."""
    from kestrel.operators.html_members import extract_online_profiles as members

    return members(read_table(spark, folder, "crawl_pages"), host)


def discover_users(spark: SparkSession, folder: str, host: str = COMMUNITY_HOST) -> DataFrame:
    """Index the accounts of online members and write the index as JSON lines."""
    return _stored(spark, C.discover_users(read_table(spark, folder, "crawl_pages"), host), "discover_users", "index")


def request_urls(spark: SparkSession, folder: str, prefix: str = SUMMARY_ENDPOINT) -> DataFrame:
    """One request address per indexed account for the next crawl."""
    return C.request_urls(read_table(spark, folder, "user_index"), prefix)
