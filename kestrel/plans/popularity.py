"""Popularity-based recommendations and per-game statistics over crawled libraries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.catalog import attach_catalog, catalog_dedupe
from kestrel.operators.interactions import explode_interactions, item_totals, rank_per_user, top_k

RANKED_COLUMNS = ["rank", "steam_appid", "name", "header_image", "play_time"]
PAIRS_PER_TASK = 1_000_000  # games of friends that a task adds up, in about 400 MB


def library_plays(owned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, appid, playtime_forever)`` for every library element with an ``appid``."""
    plays = explode_interactions(owned, keep, "games", ["appid", "playtime_forever"])
    return plays.where(F.col("appid").isNotNull())


def global_popularity(owned: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` games with the most total playtime over all libraries.

    Repeated library lines count again. Ranks 1..k are assigned *before* the catalog
    join, so a top game missing from the catalog leaves a gap instead of being
    replaced. Columns: rank, steam_appid, name, header_image, play_time.
    """
    totals = item_totals(library_plays(owned), "appid", "playtime_forever")
    ranked = top_k(totals, "play_time", "appid", k)
    # The ranked list (k rows) is broadcast and picks its catalog lines before the best of them is kept.
    lines = F.broadcast(ranked).join(catalog, F.col("appid") == F.col("steam_appid"))
    best = F.max(F.struct("header_image", "name")).alias("best")
    return lines.groupBy("rank", "steam_appid", "play_time").agg(best).select(
        "rank", "steam_appid", F.col("best.name").alias("name"), F.col("best.header_image").alias("header_image"), "play_time"
    )


def friend_edges(friends: DataFrame) -> DataFrame:
    """``(steamid, friend_id, listed)``: how many times each friend id is listed per account."""
    flat = friends.select("steamid", F.explode("friends.steamid").alias("friend_id"))
    return flat.where(F.col("friend_id").isNotNull()).groupBy("steamid", "friend_id").agg(
        F.count(F.lit(1)).alias("listed")
    )


def _expected_pairs(friends: DataFrame, owned: DataFrame) -> float:
    """About how many games all listed friends have together, if their libraries are of average size."""
    entries = friends.agg(F.sum(F.size("friends"))).first()[0]
    return (entries or 0) * (owned.agg(F.avg(F.size("games"))).first()[0] or 0)


def friend_play_times(
    friends: DataFrame,
    owned: DataFrame,
    users: DataFrame | None = None,
    games: DataFrame | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, appid, play_time)``: how long an account's friends played each game, added up.

    Every pair of a friend entry and a library line of that friend counts, so repeated
    lines and entries multiply. Both sides are pre-aggregated before the join: edges to
    ``(user, friend, times listed)`` and libraries to one row for each friend, with its games
    and their play times as arrays. A friend's library travels to the account in this packed
    form and is only unpacked there, where all that belongs to the account is added up
    without another shuffle. ``users`` (a one-column frame of account ids) restricts the
    result to those accounts, ``games`` (with ``appid``) to those games. ``seen`` has the
    games to leave out as an array for each ``steamid``.
    """
    if users is not None:
        wanted = users.select(F.col(users.columns[0]).alias("steamid")).distinct()
        friends = friends.join(wanted, "steamid", "left_semi")
    tasks = math.ceil(_expected_pairs(friends, owned) / PAIRS_PER_TASK)
    edges = friend_edges(friends)
    if users is not None:
        owned = owned.join(edges.select(F.col("friend_id").alias("steamid")).distinct(), "steamid", "left_semi")
    plays = library_plays(owned, ("steamid",)).groupBy("steamid", "appid").agg(F.sum("playtime_forever").alias("friend_play"))
    if games is not None:
        plays = plays.join(games, "appid", "left_semi")
    packed = F.collect_list(F.struct("appid", "friend_play"))
    libraries = plays.groupBy(F.col("steamid").alias("friend_id")).agg(packed.alias("g")).select(
        "friend_id", F.col("g.appid").alias("appids"), F.col("g.friend_play").alias("plays")
    )
    lists = edges.join(libraries, "friend_id").select(F.col("steamid").alias("user_id"), "listed", "appids", "plays")
    if seen is not None:  # travels along as a library that nobody listed
        unwanted = seen.select(F.col("steamid").alias("user_id"), F.lit(None).cast("bigint").alias("listed"), F.col("seen").alias("appids"))
        lists = lists.unionByName(unwanted.withColumn("plays", F.array().cast("array<bigint>")))
    pairs = lists.repartition(max(1, tasks), "user_id").select(
        "user_id", "listed", F.inline(F.arrays_zip(F.col("appids").alias("appid"), F.col("plays").alias("friend_play")))
    )
    if seen is None:
        return item_totals(pairs, "appid", "friend_play", by=("user_id",), weight=F.col("listed"))
    totals = pairs.groupBy("user_id", "appid").agg(
        F.coalesce(F.sum(F.col("friend_play") * F.col("listed")), F.lit(0)).cast("bigint").alias("play_time"),
        F.count(F.when(F.col("listed").isNull(), True)).alias("_seen"),
    )
    return totals.where("_seen = 0").drop("_seen")


def friend_popularity_all(
    friends: DataFrame,
    owned: DataFrame,
    catalog: DataFrame,
    k: int = 10,
    users: DataFrame | None = None,
) -> DataFrame:
    """Per account, the ``k`` games its friends played most, with catalog name and image.

    Play times are added up by :func:`friend_play_times`; ``users`` restricts the job to
    some accounts.
    """
    totals = friend_play_times(friends, owned, users)
    ranked = rank_per_user(totals, "user_id", "play_time", "appid", k)
    return attach_catalog(ranked, catalog, prefilter=False).select("user_id", *RANKED_COLUMNS)


def friend_popularity(friends: DataFrame, owned: DataFrame, catalog: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Friend-based top ``k`` for the given accounts (ids compared as exact text)."""
    return friend_popularity_all(friends, owned, catalog, k, users=users)


def game_owner_stats(owned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per game: owners (elements), players (playtime > 0), total playtime, catalog name."""
    stats = library_plays(owned).groupBy("appid").agg(
        F.count(F.lit(1)).alias("owners"),
        F.count(F.when(F.col("playtime_forever") > 0, True)).alias("players"),
        F.coalesce(F.sum("playtime_forever"), F.lit(0)).cast("bigint").alias("play_time"),
    )
    names = catalog_dedupe(catalog).select(F.col("steam_appid").alias("appid"), "name")
    return stats.join(names, "appid", "left").select("appid", "owners", "players", "play_time", "name")


def uncatalogued_games(owned: DataFrame, recent: DataFrame, catalog: DataFrame) -> DataFrame:
    """Games owned or recently played that the catalog lacks, with owners and playtime.

    Owned and recent elements are unioned and grouped once (one shuffle), then the
    catalog ids are removed with an anti-join.
    """
    owned_rows = library_plays(owned).select(
        "appid", F.lit(1).alias("owned"), "playtime_forever", F.lit(None).cast("string").alias("recent_name")
    )
    recent_rows = explode_interactions(recent, (), "games", ["appid", "name"]).where(F.col("appid").isNotNull())
    recent_rows = recent_rows.select(
        "appid", F.lit(0).alias("owned"), F.lit(None).cast("bigint").alias("playtime_forever"),
        F.col("name").alias("recent_name"),
    )
    stats = owned_rows.unionByName(recent_rows).groupBy("appid").agg(
        F.sum("owned").cast("bigint").alias("owners"),
        F.coalesce(F.sum("playtime_forever"), F.lit(0)).cast("bigint").alias("play_time"),
        F.min("recent_name").alias("recent_name"),
    )
    ids = catalog.select(F.col("steam_appid").alias("appid"))
    return stats.join(ids, "appid", "left_anti").select("appid", "owners", "play_time", "recent_name")


def approx_game_players(owned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per game (HyperLogLog++, combined map-side)."""
    return library_plays(owned, ("steamid",)).groupBy("appid").agg(
        F.approx_count_distinct("steamid", rsd).cast("bigint").alias("players")
    )


def approx_playtime_percentiles(owned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lifetime playtime per game."""
    q = F.percentile_approx("playtime_forever", [0.5, 0.9], accuracy)
    return library_plays(owned).groupBy("appid").agg(q.alias("q")).select(
        "appid", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


# Reference SQL (DuckDB dialect) stating what the queries above return.

_PLAYS_SQL = """
plays AS (
  SELECT e.appid AS appid, e.playtime_forever AS pt
  FROM (SELECT unnest(games) AS e FROM owned_games) x
  WHERE e.appid IS NOT NULL
),
cat AS (
  SELECT steam_appid, name, header_image FROM (
    SELECT steam_appid, name, header_image,
           row_number() OVER (PARTITION BY steam_appid
                              ORDER BY header_image DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM game_catalog) c
  WHERE rn = 1
)"""

GLOBAL_POPULARITY_SQL = f"""
WITH {_PLAYS_SQL},
totals AS (SELECT appid, CAST(coalesce(sum(pt), 0) AS BIGINT) AS play_time FROM plays GROUP BY appid),
top AS (
  SELECT appid, play_time, row_number() OVER (ORDER BY play_time DESC, appid ASC) AS rnk FROM totals
)
SELECT CAST(t.rnk AS BIGINT) AS rank, c.steam_appid, c.name, c.header_image, t.play_time
FROM top t JOIN cat c ON c.steam_appid = t.appid
WHERE t.rnk <= 10
"""

FRIEND_POPULARITY_ALL_SQL = f"""
WITH {_PLAYS_SQL},
edges AS (
  SELECT steamid, f.steamid AS friend_id
  FROM (SELECT steamid, unnest(friends) AS f FROM friend_lists) x
  WHERE f.steamid IS NOT NULL
),
lib AS (
  SELECT o.steamid, e.appid AS appid, e.playtime_forever AS pt
  FROM (SELECT steamid, unnest(games) AS e FROM owned_games) o
  WHERE e.appid IS NOT NULL
),
totals AS (
  SELECT d.steamid AS user_id, l.appid, CAST(coalesce(sum(l.pt), 0) AS BIGINT) AS play_time
  FROM edges d JOIN lib l ON l.steamid = d.friend_id
  GROUP BY d.steamid, l.appid
),
ranked AS (
  SELECT user_id, appid, play_time,
         row_number() OVER (PARTITION BY user_id ORDER BY play_time DESC, appid ASC) AS rnk
  FROM totals
)
SELECT r.user_id, CAST(r.rnk AS BIGINT) AS rank, c.steam_appid, c.name, c.header_image, r.play_time
FROM ranked r JOIN cat c ON c.steam_appid = r.appid
WHERE r.rnk <= 10
"""

# The single-account form: the account is the smallest friend-list owner with a crawled friend.
FRIEND_POPULARITY_SQL = f"""
SELECT * FROM ({FRIEND_POPULARITY_ALL_SQL}) a
WHERE a.user_id = (
  SELECT min(x.steamid) FROM (SELECT steamid, unnest(friends) AS f FROM friend_lists) x
  WHERE x.f.steamid IN (SELECT steamid FROM owned_games WHERE len(games) > 0)
)
"""

# Friend lists of the three smallest accounts that have one, as the serving read returns them.
SERVE_FRIENDS_SQL = f"""
WITH a AS ({FRIEND_POPULARITY_ALL_SQL})
SELECT * FROM a WHERE user_id IN (SELECT DISTINCT user_id FROM a ORDER BY user_id LIMIT 3)
"""

GAME_OWNER_STATS_SQL = f"""
WITH {_PLAYS_SQL}
SELECT p.appid, count(*) AS owners, count(*) FILTER (WHERE p.pt > 0) AS players,
       CAST(coalesce(sum(p.pt), 0) AS BIGINT) AS play_time, any_value(c.name) AS name
FROM plays p LEFT JOIN cat c ON c.steam_appid = p.appid
GROUP BY p.appid
"""

# The running totals, once every library line has streamed in.
STREAMING_GAME_TOTALS_SQL = f"""
SELECT appid, owners, play_time, name FROM ({GAME_OWNER_STATS_SQL}) s
"""

UNCATALOGUED_GAMES_SQL = """
WITH owned AS (
  SELECT e.appid AS appid, e.playtime_forever AS pt
  FROM (SELECT unnest(games) AS e FROM owned_games) x WHERE e.appid IS NOT NULL
),
recent AS (
  SELECT e.appid AS appid, e.name AS name
  FROM (SELECT unnest(games) AS e FROM recent_games) x WHERE e.appid IS NOT NULL
),
ids AS (SELECT appid FROM owned UNION SELECT appid FROM recent)
SELECT i.appid,
       (SELECT count(*) FROM owned o WHERE o.appid = i.appid) AS owners,
       CAST((SELECT coalesce(sum(o.pt), 0) FROM owned o WHERE o.appid = i.appid) AS BIGINT) AS play_time,
       (SELECT min(r.name) FROM recent r WHERE r.appid = i.appid) AS recent_name
FROM ids i
WHERE i.appid NOT IN (SELECT steam_appid FROM game_catalog)
"""

APPROX_GAME_PLAYERS_EXACT_SQL = """
SELECT e.appid AS appid, count(DISTINCT steamid) AS players
FROM (SELECT steamid, unnest(games) AS e FROM owned_games) x
WHERE e.appid IS NOT NULL
GROUP BY e.appid
"""
