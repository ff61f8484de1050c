"""The best games that somebody does not have yet, taken from complete rankings.

How far down a ranking one must read depends on how much of its top an account already
has. Both operators skip an account's games while they read, so no ranking is written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.interactions import rank_per_user

ITEMS_AT_ONCE = 500_000  # games whose factors are sent to the tasks together, about 20 MB
CELLS = 4_000_000  # scores worked out together in a task


def preferred_unseen(users: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``(user, appid, rating, rank)``: the ``k`` items that a factor model rates highest for each user.

    ``users`` has ``user`` (unique), ``features`` and ``seen``, the items to skip (null: none);
    ``items`` has ``id`` and ``features``. Ties go to the smaller id. Items are compared in
    blocks of bounded size, of which there is one unless the catalog is very large.
    """
    spark = users.sparkSession
    blocks = -(-items.count() // items_at_once)
    user_type = users.schema["user"].dataType.simpleString()
    found = spark.createDataFrame([], f"user {user_type}, appid bigint, rating float")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas().sort_values("id")
        held = spark.sparkContext.broadcast((rows["id"].to_numpy(np.int64), np.array(rows["features"].tolist(), np.float32).reshape(len(rows), -1)))

        def best(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            ids, factors = held.value
            step = max(1, CELLS // max(1, len(ids)))
            for batch in batches:
                for start in range(0, batch.num_rows if len(ids) else 0, step):
                    yield _best_of_block(batch.slice(start, step), ids, factors, k)

        found = found.unionByName(users.select("user", "features", "seen").mapInArrow(best, found.schema))
    return rank_per_user(found, "user", "rating", "appid", k)


def _best_of_block(users: pa.RecordBatch, ids: np.ndarray, factors: np.ndarray, k: int) -> pa.RecordBatch:
    scores = np.array(users["features"].to_pylist(), np.float32) @ factors.T
    counts, items, ratings = [], [], []
    for seen, row in zip(users["seen"].to_pylist(), scores):
        open_to = ~np.isin(ids, np.array(seen or [], np.int64))
        left, own = ids[open_to], row[open_to]
        if len(left) > k:  # all that reach the k-th best score, ties included
            reach = own >= np.partition(own, len(own) - k)[len(own) - k]
            left, own = left[reach], own[reach]
        order = np.argsort(-own, kind="stable")[:k]
        counts.append(len(order))
        items.append(left[order])
        ratings.append(own[order])
    owners = users["user"].take(pa.array(np.repeat(np.arange(len(counts)), counts)))
    return pa.RecordBatch.from_arrays([owners, pa.array(np.concatenate(items)), pa.array(np.concatenate(ratings))], ["user", "appid", "rating"])


def popular_unseen(accounts: DataFrame, totals: DataFrame, k: int = 10, column: str = "popular") -> DataFrame:
    """``accounts`` with the ``k`` games of greatest ``play_time`` that are not among its ``seen``, best first.

    ``totals`` has one row for each game (``appid``, ``play_time``), ties go to the smaller id.
    The ranking is one array of game ids, whose length is the number of games and does not
    grow with the accounts. An account reads it only as far as its own games can matter.
    """
    order = F.sort_array(F.collect_list(F.struct((-F.col("play_time")).alias("less"), "appid")))
    ranking = totals.agg(F.transform(order, lambda g: g["appid"])).scalar()
    seen = F.coalesce("seen", F.array().cast("array<bigint>"))
    return accounts.withColumn(column, F.slice(F.array_except(F.slice(ranking, F.lit(1), F.size(seen) + k), seen), 1, k))
