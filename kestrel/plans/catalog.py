"""Catalog plans: de-duplication and the typed, nested game table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.operators.catalog import catalog_dedupe
from kestrel.sources.storage import point_table_at, write_version

__all__ = ["catalog_dedupe", "game_table_rows", "load_game_table"]


def game_table_rows(catalog: DataFrame) -> DataFrame:
    """Catalog lines in the game-table layout: 32-bit ids and prices, 8-bit age.

    Values that do not fit the narrower types become null instead of failing the load.
    """
    price = F.col("price")
    return catalog.select(
        F.col("steam_appid").try_cast("int").alias("id"),
        "name",
        "is_free",
        F.col("required_age").try_cast("tinyint").alias("required_age"),
        "developers",
        "platforms",
        F.when(
            price.isNotNull(),
            F.struct(
                price["currency"].alias("currency"),
                price["initial"].try_cast("int").alias("initial"),
                price["final"].try_cast("int").alias("final"),
                price["discount_percent"].try_cast("int").alias("discount_percent"),
            ),
        ).alias("price"),
        "genres",
    )


def load_game_table(spark: SparkSession, catalog: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Create the JSON-backed game table if missing and replace its contents.

    Loading the same catalog twice leaves the same rows. With ``location`` each load is
    written to a new version folder below it and the table is pointed there (earlier
    versions are kept, nothing is deleted); without it the table is overwritten in place.
    """
    rows = game_table_rows(catalog)
    if location:
        point_table_at(spark, table, write_version(rows, location, "json"), "json", schemas.GAME_TABLE)
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schemas.GAME_TABLE}) USING json")
        rows.write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)
    return spark.table(table)


CATALOG_DEDUPE_SQL = """
SELECT steam_appid, name, header_image FROM (
  SELECT steam_appid, name, header_image,
         row_number() OVER (PARTITION BY steam_appid
                            ORDER BY header_image DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM game_catalog) c
WHERE rn = 1
"""

CATALOG_TABLE_LOAD_SQL = """
SELECT CAST(steam_appid AS INTEGER) AS id, name, is_free, CAST(required_age AS TINYINT) AS required_age,
       developers, platforms,
       CASE WHEN price IS NULL THEN NULL ELSE
         struct_pack(currency := price.currency, initial := CAST(price.initial AS INTEGER),
                     final := CAST(price.final AS INTEGER),
                     discount_percent := CAST(price.discount_percent AS INTEGER)) END AS price,
       genres
FROM game_catalog
"""
