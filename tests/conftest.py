"""Shared fixtures: one local Spark session, the data folder, DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from kestrel.session import build_session

TABLES = [
    "game_catalog", "owned_games", "recent_games", "friend_lists", "user_index",
    "api_responses", "crawl_pages", "loan_messages", "loan_history", "feature_template",
]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="kestrel-tests-")  # one machine, so its folders are shared
    session = build_session("local[*]", "kestrel-tests", **conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with each table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def same_rows(df, expected: list[tuple]) -> None:
    got = rows(df)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
