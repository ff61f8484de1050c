"""Dense numbering: exactly 0..n-1 in order, whatever the partitioning or skew."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators.dense_index import dense_index


def numbered(df, order, partitions=None):
    return [tuple(r) for r in dense_index(df, order, "idx", partitions).orderBy("idx").collect()]


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert numbered(empty, ["k"]) == []
    one = spark.createDataFrame([(42,)], "k bigint")
    assert numbered(one, ["k"]) == [(42, 0)]


def test_skewed_keys_and_partition_counts(spark):
    # Most keys sit in one narrow range, a few are far apart.
    keys = list(range(10_000, 12_000)) + [1, 5, 10**12, 10**15]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7)
    expected = [(k, i) for i, k in enumerate(sorted(keys))]
    for parts in (1, 3, 16, 64):
        assert numbered(df, ["k"], parts) == expected


def test_composite_order(spark):
    rows = [(p, q, f"id{p}-{q}") for p in (3, 1, 2) for q in (2, 1)]
    df = spark.createDataFrame(rows, "p bigint, q bigint, id string")
    got = dense_index(df, ["p", "q"], "idx").orderBy("idx").select("id", "idx").collect()
    assert [r.id for r in got] == ["id1-1", "id1-2", "id2-1", "id2-2", "id3-1", "id3-2"]
    assert [r.idx for r in got] == list(range(6))
    assert dense_index(df, ["p", "q"], "idx").agg(F.countDistinct("idx")).first()[0] == 6
