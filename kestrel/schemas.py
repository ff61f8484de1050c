"""Declared schemas (Spark DDL) of every input and output table.

Inputs are never inferred: a declared schema keeps types stable across files and lets
the Parquet and JSON readers prune nested columns.
"""

GAME_CATALOG = (
    "steam_appid BIGINT, name STRING, type STRING, required_age BIGINT, is_free BOOLEAN, "
    "header_image STRING, detailed_description STRING, developers ARRAY<STRING>, "
    "publishers ARRAY<STRING>, genres ARRAY<STRUCT<id: STRING, description: STRING>>, "
    "platforms STRUCT<windows: BOOLEAN, mac: BOOLEAN, linux: BOOLEAN>, "
    "price STRUCT<currency: STRING, initial: BIGINT, final: BIGINT, discount_percent: BIGINT>, "
    "release_date STRUCT<coming_soon: BOOLEAN, date: STRING>"
)

OWNED_GAMES = (
    "steamid STRING, game_count BIGINT, "
    "games ARRAY<STRUCT<appid: BIGINT, playtime_forever: BIGINT>>"
)

RECENT_GAMES = (
    "steamid STRING, total_count BIGINT, "
    "games ARRAY<STRUCT<appid: BIGINT, name: STRING, playtime_2weeks: BIGINT, "
    "playtime_forever: BIGINT, img_icon_url: STRING, img_logo_url: STRING>>"
)

FRIEND_LISTS = (
    "steamid STRING, "
    "friends ARRAY<STRUCT<steamid: STRING, friend_since: BIGINT, relationship: STRING>>"
)

USER_INDEX = "user_idx BIGINT, user_id STRING"

API_RESPONSES = (
    "fetch_id BIGINT, endpoint STRING, requested_id STRING, http_status BIGINT, "
    "body STRING, fetched_at TIMESTAMP"
)

CRAWL_PAGES = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING"

LOAN_MESSAGES = (
    "topic_partition INT, kafka_offset BIGINT, kafka_key STRING, value STRING, kafka_ts TIMESTAMP"
)

LOAN_HISTORY = (
    "loan_id BIGINT, member_id BIGINT, issue_d STRING, loan_amnt DOUBLE, funded_amnt DOUBLE, "
    "int_rate DOUBLE, term BIGINT, annual_inc DOUBLE, dti DOUBLE, bc_open_to_buy DOUBLE, "
    "bc_util DOUBLE, total_il_high_credit_limit DOUBLE, grade STRING, purpose STRING, "
    "addr_state STRING, home_ownership STRING, realized_return DOUBLE"
)

# The feature template has 180 DOUBLE columns whose names come from the table itself.
FEATURE_TEMPLATE = None

TABLES = {
    "game_catalog": GAME_CATALOG,
    "owned_games": OWNED_GAMES,
    "recent_games": RECENT_GAMES,
    "friend_lists": FRIEND_LISTS,
    "user_index": USER_INDEX,
    "api_responses": API_RESPONSES,
    "crawl_pages": CRAWL_PAGES,
    "loan_messages": LOAN_MESSAGES,
    "loan_history": LOAN_HISTORY,
    "feature_template": FEATURE_TEMPLATE,
}

# Typed, nested game table loaded from the crawled catalog.
GAME_TABLE = (
    "id INT, name STRING, is_free BOOLEAN, required_age TINYINT, developers ARRAY<STRING>, "
    "platforms STRUCT<windows: BOOLEAN, mac: BOOLEAN, linux: BOOLEAN>, "
    "price STRUCT<currency: STRING, initial: INT, final: INT, discount_percent: INT>, "
    "genres ARRAY<STRUCT<id: STRING, description: STRING>>"
)

# Result layouts of the two scoring streams.
DELIMITED_DECISION = "annual_inc INT, data FLOAT, funded_amnt INT, member_id INT, status STRING"
COLUMNAR_DECISION = "member_id INT, annual_inc INT, funded_amnt INT, data FLOAT, status STRING"
LOAN_REJECT = "topic_partition INT, kafka_offset BIGINT, path STRING, reason STRING"
