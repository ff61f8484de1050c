"""Account-level statistics: libraries, friendships, activity, catalog quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.interactions import explode_interactions


def user_library_stats(owned: DataFrame) -> DataFrame:
    """Per account: library lines, distinct games, games played, playtime.

    Repeated lines of one account merge: each game counts once with the largest
    playtime seen for it. Accounts whose libraries are all null or empty get zeros.
    One scan: ``posexplode_outer`` keeps empty lines, and the first row of every line
    carries the line count, so lines and games come from the same two aggregations.
    """
    zipped = F.arrays_zip(F.col("games.appid").alias("appid"), F.col("games.playtime_forever").alias("pt"))
    flat = owned.select("steamid", F.posexplode_outer(zipped).alias("pos", "g"))
    per_game = flat.select(
        "steamid",
        F.col("g.appid").alias("appid"),
        F.col("g.pt").alias("pt"),
        (F.col("pos").isNull() | (F.col("pos") == 0)).cast("int").alias("line_start"),
    ).groupBy("steamid", "appid").agg(F.sum("line_start").alias("lines"), F.max("pt").alias("best"))
    game = F.col("appid").isNotNull()
    return per_game.groupBy("steamid").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.when(game, True)).cast("bigint").alias("games"),
        F.count(F.when(game & (F.col("best") > 0), True)).cast("bigint").alias("played"),
        F.coalesce(F.sum(F.when(game, F.col("best"))), F.lit(0)).cast("bigint").alias("play_time"),
    )


FRIEND_KEYS = 16


def friend_edges_all(friends: DataFrame, owned: DataFrame) -> DataFrame:
    """Directed friendship edges, one per distinct ``(steamid, friend_id)``.

    ``friend_since`` is the largest known value; ``crawled`` says whether the friend's
    library was crawled (a left join against the distinct crawled ids).
    """
    flat = friends.select("steamid", F.inline(F.arrays_zip(
        F.col("friends.steamid").alias("friend_id"), F.col("friends.friend_since").alias("friend_since")
    )))
    edges = flat.where(F.col("friend_id").isNotNull()).groupBy("steamid", "friend_id").agg(
        F.max("friend_since").alias("friend_since")
    )
    # A friend whom very many accounts list is spread over several keys, on which all ids are looked up.
    crawled = owned.select(F.col("steamid").alias("friend_id")).distinct().select(
        "friend_id", F.explode(F.sequence(F.lit(0), F.lit(FRIEND_KEYS - 1))).alias("_part"), F.lit(True).alias("crawled")
    )
    spread = edges.withColumn("_part", F.pmod(F.xxhash64("steamid"), F.lit(FRIEND_KEYS)).cast("int"))
    return spread.join(crawled, ["friend_id", "_part"], "left").select(
        "steamid", "friend_id", "friend_since", F.coalesce("crawled", F.lit(False)).alias("crawled")
    )


def friend_degree_stats(friends: DataFrame, owned: DataFrame) -> DataFrame:
    """Per friend-list owner: friends, crawled friends, mutual friendships, followers.

    The edge set is built once. Each edge is keyed by its unordered pair, so one
    aggregation finds which pairs are listed in both directions; every edge then
    contributes one row to each endpoint and a single aggregation per account yields
    all four counts. Hot accounts are combined map-side.
    """
    edges = friend_edges_all(friends, owned).select("steamid", "friend_id", "crawled")
    lo, hi = F.least("steamid", "friend_id"), F.greatest("steamid", "friend_id")
    # Listed both ways, or an account listing itself (which lists itself back).
    pairs = edges.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        ((F.count(F.lit(1)) == 2) | (F.first("steamid") == F.first("friend_id"))).alias("mutual"),
        F.collect_list(F.struct("steamid", "friend_id", "crawled")).alias("directions"),
    )
    directed = pairs.select("mutual", F.inline("directions"))
    one = F.lit(1)
    ends = directed.select(F.inline(F.array(
        F.struct(F.col("steamid").alias("account"), one.alias("out_edge"), F.col("crawled").cast("int").alias("crawled"),
                 F.col("mutual").cast("int").alias("mutual"), F.lit(0).alias("in_edge")),
        F.struct(F.col("friend_id").alias("account"), F.lit(0).alias("out_edge"), F.lit(0).alias("crawled"),
                 F.lit(0).alias("mutual"), one.alias("in_edge")),
    )))
    counts = ends.groupBy(F.col("account").alias("steamid")).agg(
        F.sum("out_edge").alias("friends"), F.sum("crawled").alias("crawled_friends"),
        F.sum("mutual").alias("mutual"), F.sum("in_edge").alias("followers"),
    )
    owners = friends.select("steamid").distinct()
    zero = F.lit(0)
    return owners.join(counts, "steamid", "left").select(
        "steamid",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("friends", "crawled_friends", "mutual", "followers")],
    )


def active_lines(recent: DataFrame) -> DataFrame:
    """Recent-games lines whose ``total_count`` is set and not 0."""
    return recent.where(F.col("total_count") != 0)


def first_index(index: DataFrame) -> DataFrame:
    """``(user_id, user_idx)`` with the smallest index of accounts discovered twice."""
    return index.groupBy("user_id").agg(F.min("user_idx").alias("user_idx"))


def active_users(recent: DataFrame, index: DataFrame) -> DataFrame:
    """Accounts that played in the last two weeks, with recent count, games played, index."""
    active = active_lines(recent).groupBy("steamid").agg(F.max("total_count").alias("recent_games"))
    played = (
        explode_interactions(recent, ("steamid",), "games", ["appid", "playtime_forever"])
        .where((F.col("playtime_forever") > 0) & F.col("appid").isNotNull())
        .groupBy("steamid")
        .agg(F.countDistinct("appid").alias("played"))
    )
    idx = first_index(index).withColumnRenamed("user_id", "steamid")
    return (
        active.join(played, "steamid", "left")
        .join(idx, "steamid", "left")
        .select("steamid", "recent_games", F.coalesce("played", F.lit(0)).cast("bigint").alias("played"), "user_idx")
    )


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog ids on two or more lines: copies, distinct images, distinct names."""
    return (
        catalog.groupBy("steam_appid")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("header_image").alias("images"),
            F.countDistinct("name").alias("names"),
        )
        .where(F.col("copies") >= 2)
    )


def user_count(spark: SparkSession, index: DataFrame, owned: DataFrame, recent: DataFrame) -> DataFrame:
    """One row of crawl sizes, each computed as a scalar subquery (no joins between them)."""
    metrics = {
        "index_rows": index.agg(F.count(F.lit(1))),
        "indexed_users": index.agg(F.countDistinct("user_id")),
        "library_lines": owned.agg(F.count(F.lit(1))),
        "library_users": owned.agg(F.countDistinct("steamid")),
        "active_users": active_lines(recent).agg(F.countDistinct("steamid")),
    }
    return spark.range(1).select(*[m.scalar().cast("bigint").alias(n) for n, m in metrics.items()])


# Reference SQL (DuckDB dialect).

USER_LIBRARY_STATS_SQL = """
WITH lines AS (SELECT steamid, count(*) AS lines FROM owned_games GROUP BY steamid),
g AS (
  SELECT steamid, e.appid AS appid, max(e.playtime_forever) AS best
  FROM (SELECT steamid, unnest(games) AS e FROM owned_games) x
  WHERE e.appid IS NOT NULL GROUP BY steamid, e.appid
),
u AS (
  SELECT steamid, count(*) AS games, count(*) FILTER (WHERE best > 0) AS played, sum(best) AS play_time
  FROM g GROUP BY steamid
)
SELECT l.steamid, l.lines, coalesce(u.games, 0) AS games, coalesce(u.played, 0) AS played,
       CAST(coalesce(u.play_time, 0) AS BIGINT) AS play_time
FROM lines l LEFT JOIN u ON u.steamid = l.steamid
"""

FRIEND_EDGES_ALL_SQL = """
WITH e AS (
  SELECT steamid, f.steamid AS friend_id, max(f.friend_since) AS friend_since
  FROM (SELECT steamid, unnest(friends) AS f FROM friend_lists) x
  WHERE f.steamid IS NOT NULL GROUP BY steamid, f.steamid
)
SELECT e.steamid, e.friend_id, e.friend_since,
       e.friend_id IN (SELECT steamid FROM owned_games) AS crawled
FROM e
"""

FRIEND_DEGREE_STATS_SQL = f"""
WITH e AS ({FRIEND_EDGES_ALL_SQL}),
owners AS (SELECT DISTINCT steamid FROM friend_lists)
SELECT o.steamid,
  (SELECT count(*) FROM e WHERE e.steamid = o.steamid) AS friends,
  (SELECT count(*) FROM e WHERE e.steamid = o.steamid AND e.crawled) AS crawled_friends,
  (SELECT count(*) FROM e WHERE e.steamid = o.steamid
     AND EXISTS (SELECT 1 FROM e r WHERE r.steamid = e.friend_id AND r.friend_id = e.steamid)) AS mutual,
  (SELECT count(*) FROM e WHERE e.friend_id = o.steamid) AS followers
FROM owners o
"""

ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT steamid, max(total_count) AS recent_games FROM recent_games
  WHERE total_count IS NOT NULL AND total_count <> 0 GROUP BY steamid
),
p AS (
  SELECT steamid, count(DISTINCT e.appid) AS played
  FROM (SELECT steamid, unnest(games) AS e FROM recent_games) x
  WHERE e.playtime_forever > 0 AND e.appid IS NOT NULL GROUP BY steamid
),
i AS (SELECT user_id, min(user_idx) AS user_idx FROM user_index GROUP BY user_id)
SELECT a.steamid, a.recent_games, coalesce(p.played, 0) AS played, i.user_idx
FROM a LEFT JOIN p ON p.steamid = a.steamid LEFT JOIN i ON i.user_id = a.steamid
"""

CATALOG_CONFLICTS_SQL = """
SELECT steam_appid, count(*) AS copies, count(DISTINCT header_image) AS images, count(DISTINCT name) AS names
FROM game_catalog GROUP BY steam_appid HAVING count(*) >= 2
"""

USER_COUNT_SQL = """
SELECT (SELECT count(*) FROM user_index) AS index_rows,
       (SELECT count(DISTINCT user_id) FROM user_index) AS indexed_users,
       (SELECT count(*) FROM owned_games) AS library_lines,
       (SELECT count(DISTINCT steamid) FROM owned_games) AS library_users,
       (SELECT count(DISTINCT steamid) FROM recent_games WHERE total_count IS NOT NULL AND total_count <> 0)
         AS active_users
"""
