"""Game catalog operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_dedupe(catalog: DataFrame) -> DataFrame:
    """One line per ``steam_appid``: the copy with the greatest ``(header_image, name)``.

    Struct ordering compares ``header_image`` first, then ``name``, as binary text with
    null lowest, so the choice does not depend on file order. ``distinct()`` would not
    do, because copies differ in image or name.
    """
    best = F.max(F.struct(F.col("header_image"), F.col("name"))).alias("best")
    return catalog.groupBy("steam_appid").agg(best).select(
        "steam_appid", F.col("best.name").alias("name"), F.col("best.header_image").alias("header_image")
    )


def attach_catalog(
    ranked: DataFrame, catalog: DataFrame, item: str = "appid", dedupe: bool = True, prefilter: bool = True
) -> DataFrame:
    """Inner-join ranked items to their catalog line, adding ``name`` and ``header_image``.

    Uncatalogued items drop out and leave their rank empty (ranks are never refilled).
    With ``prefilter`` (for short ranked lists) the catalog is first cut to the ranked
    ids with a semi-join, so only lines that can match are shuffled; long per-user
    lists skip it and join the whole de-duplicated catalog, a bounded dimension table
    that adaptive execution broadcasts when its measured size allows.
    ``dedupe=False`` keeps one row per catalog copy.
    """
    wanted = catalog
    if prefilter:
        ids = ranked.select(F.col(item).alias("steam_appid")).distinct()
        wanted = catalog.join(ids, "steam_appid", "left_semi")
    lines = catalog_dedupe(wanted) if dedupe else wanted.select("steam_appid", "name", "header_image")
    return ranked.join(lines, ranked[item] == lines["steam_appid"], "inner").drop(item)
