"""Running totals over a global order, without a task that sees a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, group: str, order: str, values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with each of ``values`` added up over the rows of its ``group`` up to this one, by ``order``.

    ``(group, order)`` must be unique. The rows are dealt to range partitions and added up
    within each; what the partitions before hold of the same group comes on top. Only these
    sums, one for each partition and group, are brought together.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the partition of a row is written down with it.
    dealt = df.repartitionByRange(n, group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("_part", group).agg(*(F.sum(v).alias(v) for v in values))
    before = sums.select("_part", group, *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    here = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = dealt.select(*(c for c in dealt.columns if c not in values), *(F.sum(v).over(here).alias(v) for v in values))
    total = {v: F.col(v) + F.col(f"_{v}") for v in values}
    return within.join(before, ["_part", group]).withColumns(total).select(*df.columns)
