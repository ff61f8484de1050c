"""Readers and writers: JSON lines with quarantine, SQL over named frames, shard unions."""

from __future__ import annotations

import pytest

from kestrel.plans.crawl import union_shards
from kestrel.sources.storage import json_scan, json_scan_valid, json_sink, sql_over_views
from tests.conftest import rows


def test_json_scan_valid_quarantines_bad_lines(spark, tmp_path):
    path = tmp_path / "lines.json"
    # Made-up lines: two good records, a truncated one and plain text.
    path.write_text('{"user_idx": 0, "user_id": "70000000000000001"}\n'
                    '{"user_idx": 1, "user_id": "70000000000000002"}\n'
                    '{"user_idx": 2, "user_id": "7000\n'
                    'not json\n')
    valid, corrupt = json_scan_valid(spark, str(path), "user_idx BIGINT, user_id STRING")
    assert rows(valid) == [(0, "70000000000000001"), (1, "70000000000000002")]
    assert sorted(r.line for r in corrupt.collect()) == ['not json', '{"user_idx": 2, "user_id": "7000']
    clean = tmp_path / "clean.json"
    clean.write_text('{"user_idx": 5, "user_id": "x"}\n')
    ok, bad = json_scan_valid(spark, str(clean), "user_idx BIGINT, user_id STRING")
    assert ok.count() == 1 and bad.count() == 0


def test_json_sink_refuses_to_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    out = str(tmp_path / "out")
    json_sink(df, out)
    assert rows(json_scan(spark, out, "k BIGINT, v STRING")) == [(1, "a")]
    with pytest.raises(Exception):
        json_sink(df, out)


def test_sql_over_views_binds_parameters(spark):
    friends = spark.createDataFrame([("70000000000000001", "70000000000000002"),
                                     ("70000000000000002", "70000000000000001")], "steamid string, friend_id string")
    out = sql_over_views(spark, "SELECT friend_id FROM f WHERE steamid = :user", {"user": "70000000000000001"}, f=friends)
    assert rows(out) == [("70000000000000002",)]


def test_union_shards_keeps_duplicates(spark):
    a = spark.createDataFrame([("1",), ("2",)], "user_id string")
    b = spark.createDataFrame([("2",), ("3",)], "user_id string")
    assert rows(union_shards(a, b)) == [("1",), ("2",), ("2",), ("3",)]
