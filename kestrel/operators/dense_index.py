"""Dense, gap-free numbering of rows in a global order without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir


def dense_index(df: DataFrame, order: Sequence[str], index_col: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 0..n-1 by ``order`` (which must be unique per row).

    A global ``row_number()`` would pull every row into one task. Instead the rows are
    range-partitioned on ``order``, sorted within each partition and checkpointed (so the
    sampled range bounds cannot change if a task is recomputed). One small job counts
    rows per partition — a list as long as the partition count — and each row's index
    is its partition's offset plus its position inside the partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"),
    )
    counts = dict(
        (r["_part"], r["count"]) for r in positioned.groupBy("_part").count().collect()
    )
    offsets, running = [], 0
    for part in range(ordered.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(part, 0)
    if not offsets:
        return positioned.drop("_part", "_pos").withColumn(index_col, F.lit(None).cast("bigint"))
    base = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    return positioned.withColumn(index_col, base + F.col("_pos")).drop("_part", "_pos")
