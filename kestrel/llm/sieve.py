"""A sieve of fixed size that keeps most rows without a partner out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB, however many keys there are
ROW_BITS = 1 << 15  # in one of Spark's bitmaps


def sifted(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``df`` with a column ``likely``: true wherever ``key`` is among the column of that name in ``keys``.

    It is also true for a few other rows, and for more of them the more keys there are, so a
    join must follow. Only the bitmap is broadcast. Null keys are never likely.
    """
    def place(of: DataFrame) -> Column:
        return F.pmod(F.xxhash64(of[key]), F.lit(BITS))

    bit = place(keys)
    rows = keys.where(keys[key].isNotNull()).select((F.floor(bit / ROW_BITS)).alias("_part"), (bit % ROW_BITS).alias("_bit"))
    maps = rows.groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    placed = df.withColumn("_place", place(df))
    joined = placed.join(F.broadcast(maps), F.floor(placed["_place"] / ROW_BITS) == maps["_part"], "left")
    byte = F.conv(F.hex(F.expr(f"substring(_map, int(_place % {ROW_BITS} div 8) + 1, 1)")), 16, 10).cast("bigint")
    set_bit = F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1
    return joined.select(*(F.col(f"`{c}`") for c in df.columns), (F.col(key).isNotNull() & F.coalesce(set_bit, F.lit(False))).alias("likely"))
