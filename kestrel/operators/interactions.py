"""User–item interaction operators: flatten nested libraries, total, rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_interactions(df: DataFrame, keep: Sequence[str], items: str, fields: Sequence[str]) -> DataFrame:
    """One row per element of the array column ``items``, with ``fields`` as columns.

    ``keep`` columns are carried along. Null and empty arrays give no rows. Only the
    listed struct fields are zipped, so the scan reads just those nested columns.
    """
    zipped = F.arrays_zip(*[F.col(f"{items}.{f}").alias(f) for f in fields])
    return df.select(*keep, F.inline(zipped))


def item_totals(
    df: DataFrame,
    item: str,
    strength: str,
    by: Sequence[str] = (),
    total: str = "play_time",
    weight: Column | None = None,
) -> DataFrame:
    """Sum ``strength`` per ``(*by, item)``; nulls are ignored and an all-null sum is 0.

    ``weight`` multiplies each row (e.g. how often an edge was listed). The sum is a
    partial + final hash aggregate, so skewed items are combined map-side.
    """
    value = F.col(strength) if weight is None else F.col(strength) * weight
    return (
        df.where(F.col(item).isNotNull())
        .groupBy(*by, item)
        .agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(total))
    )


def top_k(df: DataFrame, score: str, item: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``score`` (ties: smaller ``item`` first), ranked 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top k, so only k rows
    per task reach the final merge. The rank window then sees at most k rows.
    """
    best = df.orderBy(F.col(score).desc(), F.col(item).asc()).limit(k)
    order = Window.orderBy(F.col(score).desc(), F.col(item).asc())
    return best.withColumn(rank, F.row_number().over(order).cast("bigint"))


def rank_per_user(df: DataFrame, user: str, score: str, item: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """Each user's ``k`` best items ranked 1..k by falling ``score``, ties by ``item``.

    Partitioned by user, so the window runs in parallel; Spark inserts a
    per-partition group limit before the shuffle.
    """
    order = Window.partitionBy(user).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn(rank, F.row_number().over(order).cast("bigint")).where(F.col(rank) <= k)
