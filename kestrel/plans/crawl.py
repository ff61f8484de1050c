"""Crawl plans: normalising raw API replies, quarantine, gaps, and user discovery.

Replies are decoded JVM-side with Spark's VARIANT type. Each endpoint's acceptance
rule is one boolean expression, shared by its normaliser, the quarantine and the
re-crawl report, so the three always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.functions.html import extract_profile_id, request_url, without_trailing_slash
from kestrel.operators.barrier import settle
from kestrel.operators.dense_index import dense_index
from kestrel.operators.html_members import extract_online_profiles

ACCOUNT_ENDPOINTS = ["player_summary", "owned_games", "friend_list", "recent_games"]
QUARANTINED_ENDPOINTS = ["owned_games", "friend_list", "recent_games", "app_details"]


def with_doc(responses: DataFrame) -> DataFrame:
    """Adds ``_v``: the body as a VARIANT when it is one valid JSON value, else null; parsed once a row."""
    return settle(responses.withColumn("_v", J.parse(F.col("body"))))


def _doc() -> Column:
    return F.col("_v")


def _player() -> Column:
    return J.member(_doc(), "$.response.players[0]")


def _accepted(endpoint: str) -> Column:
    v = _doc()
    if endpoint == "player_summary":
        return J.is_object(_player())
    if endpoint == "owned_games":
        return (
            J.is_object(J.member(v, "$.response"))
            & J.typed(v, "$.response.game_count", "bigint").isNotNull()
            & J.is_array(J.member(v, "$.response.games"))
        )
    if endpoint == "friend_list":
        return J.is_object(J.member(v, "$.friendslist")) & J.is_array(J.member(v, "$.friendslist.friends"))
    if endpoint == "recent_games":
        return J.is_object(J.member(v, "$.response")) & J.typed(v, "$.response.total_count", "bigint").isNotNull()
    if endpoint == "app_details":
        entry = _app_entry()
        success = J.typed(entry, "$.success", "boolean")
        return J.is_object(entry) & F.coalesce(success, F.lit(False)) & J.is_object(J.member(entry, "$.data"))
    raise ValueError(endpoint)


def _app_entry() -> Column:
    """The member of the reply object named exactly like the requested id."""
    return F.element_at(J.object_members(_doc()), F.col("requested_id"))


def accepted(endpoint: str) -> Column:
    """True when the endpoint's normaliser can use the reply (never null)."""
    return F.coalesce(_accepted(endpoint), F.lit(False))


def _items(path: str, fields: list[tuple[str, str]]) -> Column:
    items = J.array_items(_doc(), path)
    return F.transform(items, lambda e: F.struct(*[J.typed(e, f"$.{n}", t).alias(n) for n, t in fields]))


def normalize_user_summaries(responses: DataFrame) -> DataFrame:
    """One profile row per player-summary fetch; unusable replies fall back to the requested id."""
    r = with_doc(responses.where(F.col("endpoint") == "player_summary"))
    ok = accepted("player_summary")
    p = _player()

    def field(name: str, type_name: str) -> Column:
        return F.when(ok, J.typed(p, f"$.{name}", type_name)).alias(name)

    return r.select(
        "fetch_id",
        F.when(ok, J.typed(p, "$.steamid", "string")).otherwise(F.col("requested_id")).alias("steamid"),
        field("personaname", "string"), field("realname", "string"), field("profileurl", "string"),
        field("loccountrycode", "string"), field("personastate", "bigint"),
        field("communityvisibilitystate", "bigint"), field("timecreated", "bigint"), field("lastlogoff", "bigint"),
        field("gameid", "string"), field("gameextrainfo", "string"),
    )


def normalize_owned_games(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Library lines ``(*keep, fetch_id, steamid, game_count, games)`` from accepted replies."""
    r = with_doc(responses.where(F.col("endpoint") == "owned_games")).where(accepted("owned_games"))
    return r.select(
        *keep,
        "fetch_id",
        F.col("requested_id").alias("steamid"),
        J.typed(_doc(), "$.response.game_count", "bigint").alias("game_count"),
        _items("$.response.games", [("appid", "bigint"), ("playtime_forever", "bigint")]).alias("games"),
    )


def refreshed_libraries(owned: DataFrame, responses: DataFrame) -> DataFrame:
    """``owned`` with the lines of every re-crawled account replaced by its newest accepted reply.

    The newest reply has the latest ``fetched_at``, then the largest ``fetch_id``. Accounts
    that ``owned`` lacks are added, all other lines stay as they are. Replies are reduced to
    one for each account before they meet the libraries.
    """
    line = F.max_by(F.struct("game_count", "games"), F.struct("fetched_at", "fetch_id")).alias("line")
    newest = normalize_owned_games(responses, ("fetched_at",)).groupBy("steamid").agg(line).select("steamid", "line.*")
    kept = owned.select("steamid", "game_count", "games").join(newest.select("steamid"), "steamid", "left_anti")
    return kept.unionByName(newest)


def normalize_friend_lists(responses: DataFrame) -> DataFrame:
    """Friend-list lines ``(fetch_id, steamid, friends)`` from accepted replies."""
    r = with_doc(responses.where(F.col("endpoint") == "friend_list")).where(accepted("friend_list"))
    fields = [("steamid", "string"), ("friend_since", "bigint"), ("relationship", "string")]
    return r.select(
        "fetch_id", F.col("requested_id").alias("steamid"), _items("$.friendslist.friends", fields).alias("friends")
    )


RECENT_GAME_FIELDS = [
    ("appid", "bigint"), ("name", "string"), ("playtime_2weeks", "bigint"), ("playtime_forever", "bigint"),
    ("img_icon_url", "string"), ("img_logo_url", "string"),
]
RECENT_GAME_TYPE = "array<struct<" + ", ".join(f"{n}: {t}" for n, t in RECENT_GAME_FIELDS) + ">>"


def normalize_recent_games(responses: DataFrame) -> DataFrame:
    """Recent-game lines; a reply without a games array holds an empty list."""
    r = with_doc(responses.where(F.col("endpoint") == "recent_games")).where(accepted("recent_games"))
    games = F.coalesce(_items("$.response.games", RECENT_GAME_FIELDS), F.array().cast(RECENT_GAME_TYPE))
    return r.select(
        "fetch_id",
        F.col("requested_id").alias("steamid"),
        J.typed(_doc(), "$.response.total_count", "bigint").alias("total_count"),
        games.alias("games"),
    )


def normalize_app_details(responses: DataFrame) -> DataFrame:
    """Catalog lines from successful game-detail replies."""
    r = with_doc(responses.where(F.col("endpoint") == "app_details")).where(accepted("app_details"))
    data = J.member(_app_entry(), "$.data")
    return r.select(
        "fetch_id",
        J.typed(data, "$.steam_appid", "bigint").alias("steam_appid"),
        J.typed(data, "$.name", "string").alias("name"),
        J.typed(data, "$.type", "string").alias("type"),
        J.typed(data, "$.is_free", "boolean").alias("is_free"),
        J.typed(data, "$.header_image", "string").alias("header_image"),
        J.typed(data, "$.detailed_description", "string").alias("detailed_description"),
    )


def _usable_column() -> Column:
    endpoint = F.col("endpoint")
    out = None
    for name in ACCOUNT_ENDPOINTS + ["app_details"]:
        out = F.when(endpoint == name, accepted(name)) if out is None else out.when(endpoint == name, accepted(name))
    return F.coalesce(out, F.lit(False))


def crawl_response_rejects(responses: DataFrame) -> DataFrame:
    """Replies the library, friend, recent-games and game-detail normalisers reject, with a reason."""
    body = F.col("body")
    r = with_doc(responses.where(F.col("endpoint").isin(*QUARANTINED_ENDPOINTS)))
    r = r.withColumn("_usable", _usable_column())
    reason = (
        F.when(body.isNull() | (body == ""), F.lit("no_body"))
        .when(F.col("_v").isNull(), F.lit("bad_json"))
        .otherwise(F.lit("missing_field"))
    )
    return r.where(~F.col("_usable")).select("fetch_id", "endpoint", "requested_id", "http_status", reason.alias("reason"))


def crawl_gaps(responses: DataFrame, index: DataFrame) -> DataFrame:
    """Indexed accounts without a usable reply per account endpoint, with attempts and last status."""
    replies = with_doc(responses.where(F.col("endpoint").isin(*ACCOUNT_ENDPOINTS))).select(
        F.col("requested_id").alias("user_id"), "endpoint", "http_status", "fetched_at", "fetch_id",
        _usable_column().alias("usable"),
    )
    stats = replies.groupBy("user_id", "endpoint").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("usable").alias("any_usable"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
    )
    users = index.select("user_id").distinct().select(
        "user_id", F.explode(F.array(*[F.lit(e) for e in ACCOUNT_ENDPOINTS])).alias("endpoint")
    )
    joined = users.join(stats, ["user_id", "endpoint"], "left")
    return joined.where(~F.coalesce("any_usable", F.lit(False))).select(
        "user_id", "endpoint", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status"
    )


def profile_ids(pages: DataFrame) -> DataFrame:
    """``(page_id, steamid)`` for every crawled page."""
    return pages.select("page_id", extract_profile_id(F.col("html")).alias("steamid"))


def showcase_ids(pages: DataFrame) -> DataFrame:
    """``(page_id, steamid)`` from showcase item attributes for every crawled page."""
    from kestrel.functions.html import extract_showcase_id

    return pages.select("page_id", extract_showcase_id(F.col("html")).alias("steamid"))


def discover_users(pages: DataFrame, host: str) -> DataFrame:
    """Online members → their profile pages → account ids → a dense index by first appearance.

    Profile pages are reduced to ``(url, id of the smallest page_id)`` before the join,
    so page HTML is never shuffled. Members of all listing pages are kept with their
    duplicates until the ids are numbered.
    """
    members = extract_online_profiles(pages, host).select(
        "page_id", "position", without_trailing_slash(F.col("profile_url")).alias("link")
    )
    resolved = (
        pages.select(
            without_trailing_slash(F.col("url")).alias("link"),
            F.struct("page_id", extract_profile_id(F.col("html")).alias("steamid")).alias("page"),
        )
        .groupBy("link")
        .agg(F.min("page").alias("page"))
        .select("link", F.col("page.steamid").alias("user_id"))
    )
    found = members.join(resolved, "link").where(F.col("user_id").isNotNull())
    first = found.groupBy("user_id").agg(F.min(F.struct("page_id", "position")).alias("first"))
    ordered = first.select("user_id", F.col("first.page_id").alias("_p"), F.col("first.position").alias("_q"))
    return dense_index(ordered, ["_p", "_q"], "user_idx").select("user_idx", "user_id")


def union_shards(*shards: DataFrame) -> DataFrame:
    """The id lists of several crawl shards, one after another, duplicates kept."""
    out = shards[0]
    for shard in shards[1:]:
        out = out.unionByName(shard)
    return out


def request_urls(index: DataFrame, prefix: str) -> DataFrame:
    """One request address per distinct indexed account."""
    return index.select("user_id").distinct().select("user_id", request_url(prefix, F.col("user_id")).alias("url"))


# Reference SQL (DuckDB dialect).

EXTRACT_PROFILE_ID_SQL = """
SELECT page_id, nullif(regexp_extract(html, '"steamid":"([0-9]+)"', 1), '') AS steamid FROM crawl_pages
"""

REQUEST_URLS_SQL = """
SELECT DISTINCT user_id, 'https://api.example.test/player/v2/?steamids=' || user_id AS url FROM user_index
"""

# DuckDB's JSON reader accepts a comma before a closing bracket; strict JSON does not.
_REPLIES_SQL = """
r0 AS (
  SELECT *, coalesce(json_valid(body) AND NOT regexp_matches(body, ',\\s*[}\\]]'), false) AS valid FROM api_responses
),
r AS (
  SELECT *, CASE WHEN valid THEN body END AS doc FROM r0
),
u AS (
  SELECT *,
    CASE endpoint
      WHEN 'player_summary' THEN coalesce(json_type(doc, '$.response.players[0]') = 'OBJECT', false)
      WHEN 'owned_games' THEN coalesce(json_type(doc, '$.response') = 'OBJECT'
                                       AND json_type(doc, '$.response.game_count') IN ('BIGINT', 'UBIGINT')
                                       AND json_type(doc, '$.response.games') = 'ARRAY', false)
      WHEN 'friend_list' THEN coalesce(json_type(doc, '$.friendslist') = 'OBJECT'
                                       AND json_type(doc, '$.friendslist.friends') = 'ARRAY', false)
      WHEN 'recent_games' THEN coalesce(json_type(doc, '$.response') = 'OBJECT'
                                        AND json_type(doc, '$.response.total_count') IN ('BIGINT', 'UBIGINT'), false)
      WHEN 'app_details' THEN coalesce(
        json_type(json_extract(doc, '$."' || requested_id || '"')) = 'OBJECT'
        AND json_extract(doc, '$."' || requested_id || '".success') = 'true'
        AND json_type(json_extract(doc, '$."' || requested_id || '".data')) = 'OBJECT', false)
    END AS usable
  FROM r
)"""

CRAWL_RESPONSE_REJECTS_SQL = f"""
WITH {_REPLIES_SQL}
SELECT fetch_id, endpoint, requested_id, http_status,
       CASE WHEN body IS NULL OR body = '' THEN 'no_body' WHEN NOT valid THEN 'bad_json' ELSE 'missing_field' END
         AS reason
FROM u
WHERE endpoint IN ('owned_games', 'friend_list', 'recent_games', 'app_details') AND NOT usable
"""

CRAWL_GAPS_SQL = f"""
WITH {_REPLIES_SQL},
s AS (
  SELECT requested_id AS user_id, endpoint, count(*) AS attempts, bool_or(usable) AS any_usable,
         arg_max(http_status, (fetched_at, fetch_id)) AS last_status
  FROM u WHERE endpoint IN ('player_summary', 'owned_games', 'friend_list', 'recent_games')
  GROUP BY requested_id, endpoint
),
e AS (
  SELECT DISTINCT user_id, endpoint FROM user_index,
    (VALUES ('player_summary'), ('owned_games'), ('friend_list'), ('recent_games')) v(endpoint)
)
SELECT e.user_id, e.endpoint, coalesce(s.attempts, 0) AS attempts, s.last_status
FROM e LEFT JOIN s ON s.user_id = e.user_id AND s.endpoint = e.endpoint
WHERE NOT coalesce(s.any_usable, false)
"""

# The showcase rule over opening div tags: both class tokens and an a/b/c/d item; first match wins.
_ATTR = """coalesce(nullif(regexp_extract({t}, '(?i)\\s{a}\\s*=\\s*"([^"]*)"', 1), ''),
                   regexp_extract({t}, '(?i)\\s{a}\\s*=\\s*''([^'']*)''', 1))"""

EXTRACT_SHOWCASE_ID_SQL = f"""
WITH t AS (
  SELECT page_id, regexp_extract_all(html, '(?i)<div\\b[^>]*>') AS tags FROM crawl_pages
),
f AS (
  SELECT page_id, list_filter(tags, lambda x:
      list_contains(string_split_regex(trim({_ATTR.format(t='x', a='class')}), '\\s+'), 'showcase_slot')
      AND list_contains(string_split_regex(trim({_ATTR.format(t='x', a='class')}), '\\s+'), 'item_showcase_item')
      AND regexp_matches({_ATTR.format(t='x', a='data-economy-item')}, '[0-9]+/[0-9]+/[0-9]+/[0-9]+')
  ) AS usable
  FROM t
)
SELECT page_id,
       nullif(regexp_extract({_ATTR.format(t='usable[1]', a='data-economy-item')},
                             '([0-9]+)/([0-9]+)/([0-9]+)/([0-9]+)', 4), '') AS steamid
FROM f
"""


def _typed_sql(doc: str, path: str, kind: str) -> str:
    """DuckDB: the value at ``path`` when its JSON type is ``kind``, else NULL."""
    types = {"string": ("'VARCHAR'", "VARCHAR"), "bigint": ("'BIGINT', 'UBIGINT'", "BIGINT"),
             "boolean": ("'BOOLEAN'", "BOOLEAN")}[kind]
    value = f"json_extract_string({doc}, '{path}')" if kind == "string" else \
        f"CAST(json_extract({doc}, '{path}') AS {types[1]})"
    return f"CASE WHEN json_type({doc}, '{path}') IN ({types[0]}) THEN {value} END"


def _items_sql(doc: str, path: str, fields: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"{n} := {_typed_sql('e', '$.' + n, t)}" for n, t in fields)
    return f"list_transform(CAST(json_extract({doc}, '{path}') AS JSON[]), lambda e: struct_pack({parts}))"


NORMALIZE_USER_SUMMARIES_SQL = f"""
WITH {_REPLIES_SQL},
p AS (SELECT *, CASE WHEN usable THEN json_extract(doc, '$.response.players[0]') END AS pl
      FROM u WHERE endpoint = 'player_summary')
SELECT fetch_id, CASE WHEN usable THEN {_typed_sql('pl', '$.steamid', 'string')} ELSE requested_id END AS steamid,
  {', '.join(f"{_typed_sql('pl', '$.' + n, t)} AS {n}" for n, t in [
      ('personaname', 'string'), ('realname', 'string'), ('profileurl', 'string'), ('loccountrycode', 'string'),
      ('personastate', 'bigint'), ('communityvisibilitystate', 'bigint'), ('timecreated', 'bigint'),
      ('lastlogoff', 'bigint'), ('gameid', 'string'), ('gameextrainfo', 'string')])}
FROM p
"""

NORMALIZE_OWNED_GAMES_SQL = f"""
WITH {_REPLIES_SQL}
SELECT fetch_id, requested_id AS steamid, {_typed_sql('doc', '$.response.game_count', 'bigint')} AS game_count,
       {_items_sql('doc', '$.response.games', [('appid', 'bigint'), ('playtime_forever', 'bigint')])} AS games
FROM u WHERE endpoint = 'owned_games' AND usable
"""

LIBRARY_REFRESH_SQL = f"""
WITH newest AS (
  SELECT n.steamid, n.game_count, n.games FROM ({NORMALIZE_OWNED_GAMES_SQL}) n JOIN api_responses r ON r.fetch_id = n.fetch_id
  QUALIFY row_number() OVER (PARTITION BY n.steamid ORDER BY r.fetched_at DESC, r.fetch_id DESC) = 1
)
SELECT steamid, game_count, games FROM newest
UNION ALL SELECT steamid, game_count, games FROM owned_games WHERE steamid NOT IN (SELECT steamid FROM newest)
"""

NORMALIZE_FRIEND_LISTS_SQL = f"""
WITH {_REPLIES_SQL}
SELECT fetch_id, requested_id AS steamid,
       {_items_sql('doc', '$.friendslist.friends',
                   [('steamid', 'string'), ('friend_since', 'bigint'), ('relationship', 'string')])} AS friends
FROM u WHERE endpoint = 'friend_list' AND usable
"""

NORMALIZE_RECENT_GAMES_SQL = f"""
WITH {_REPLIES_SQL}
SELECT fetch_id, requested_id AS steamid, {_typed_sql('doc', '$.response.total_count', 'bigint')} AS total_count,
       CASE WHEN json_type(doc, '$.response.games') = 'ARRAY'
            THEN {_items_sql('doc', '$.response.games', RECENT_GAME_FIELDS)} ELSE [] END AS games
FROM u WHERE endpoint = 'recent_games' AND usable
"""

NORMALIZE_APP_DETAILS_SQL = f"""
WITH {_REPLIES_SQL},
d AS (SELECT *, json_extract(doc, '$."' || requested_id || '".data') AS data
      FROM u WHERE endpoint = 'app_details' AND usable)
SELECT fetch_id, {', '.join(f"{_typed_sql('data', '$.' + n, t)} AS {n}" for n, t in [
    ('steam_appid', 'bigint'), ('name', 'string'), ('type', 'string'), ('is_free', 'boolean'),
    ('header_image', 'string'), ('detailed_description', 'string')])}
FROM d
"""
