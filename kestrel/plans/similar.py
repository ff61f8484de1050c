"""Games played by the same accounts."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kestrel.operators.catalog import catalog_dedupe
from kestrel.operators.interactions import rank_per_user
from kestrel.plans.popularity import library_plays
from kestrel.session import ensure_checkpoint_dir

# Python workers receive this code with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK = 500
PAIRS_AT_ONCE = 8_000_000  # 64 MB for each array of them
PAIRS_IN_PART = 4_000_000  # on average, before those of equal games are added up
PAIR = ["a", "b", "both", "of_a", "of_b"]  # two games, the players of both, and those of each


def played_games(owned: DataFrame) -> DataFrame:
    """``(steamid, games)``: the distinct games that an account has played, in order.

    An array holds each game once at most, so it is bounded by the number of games.
    """
    plays = library_plays(owned, ("steamid",)).where("playtime_forever > 0")
    return plays.groupBy("steamid").agg(F.sort_array(F.collect_set("appid")).alias("games"))


def with_players(libraries: DataFrame) -> DataFrame:
    """``libraries`` with the number of ``players`` of each of their ``games``, in the same order."""
    plays = libraries.select("steamid", F.explode("games").alias("game"))
    players = plays.groupBy("game").agg(F.count("*").alias("players"))
    known = F.sort_array(F.collect_list(F.struct("game", "players"))).alias("known")
    return plays.join(players, "game").groupBy("steamid").agg(known).select("steamid", F.col("known.game").alias("games"), F.col("known.players").alias("players"))


def gathered(batches: Iterator[pa.RecordBatch], weight: Callable[[pa.RecordBatch], np.ndarray], limit: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables that weigh ``limit`` at most, or hold a single row."""
    parts, held = [], 0
    for batch in batches:
        ends, start = np.cumsum(weight(batch)), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + limit - held, side="right"))
            if stop <= start and not parts:
                stop = start + 1
            if stop > start:
                parts.append(batch.slice(start, stop - start))
                held += int(ends[stop - 1] - before)
                start = stop
            if start < batch.num_rows:
                yield pa.Table.from_batches(parts)
                parts, held = [], 0
    if parts:
        yield pa.Table.from_batches(parts)


def counted_pairs(table: pa.Table) -> tuple[np.ndarray, ...]:
    """``a, b, both, of_a, of_b``: in how many rows ``a`` is in ``left`` and ``b`` in ``right``, for ``a < b``, and their players.

    Both are in order; ``right`` equals ``left`` or holds greater games only.
    """
    columns = {c: table[c].combine_chunks() for c in table.column_names}
    left, right, of_left, of_right = (columns[c].flatten().to_numpy() for c in ("left", "right", "of_left", "of_right"))
    n_left, n_right = (columns[c].value_lengths().to_numpy().astype(np.int64) for c in ("left", "right"))
    from_left, from_right = np.cumsum(n_left) - n_left, np.cumsum(n_right) - n_right
    row = np.repeat(np.arange(len(n_left)), n_left)
    # Each game on the left meets those on the right from this place on.
    first = np.where((left[from_left] == right[from_right])[row], np.arange(len(left)) - from_left[row] + 1, 0)
    partners = n_right[row] - first
    games, where = np.unique(np.concatenate([left, right]), return_index=True)
    players = np.concatenate([of_left, of_right])[where]
    at = np.arange(partners.sum()) + np.repeat(from_right[row] + first - (np.cumsum(partners) - partners), partners)
    pairs = np.repeat(np.searchsorted(games, left) * len(games), partners) + np.searchsorted(games, right)[at]
    pairs.sort()
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    a, b = np.divmod(pairs[starts], len(games))
    return games[a], games[b], np.diff(starts, append=len(pairs)), players[a], players[b]


def packed_pairs(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts pairs and deals them to parts, one for every two of the ``blocks`` that games fall into.

    The pairs that are counted together go into one row for each part, as packed numbers.
    """
    def block(games: np.ndarray) -> np.ndarray:
        mixed = games.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, lambda b: b["left"].value_lengths().to_numpy().astype(np.int64) * b["right"].value_lengths().to_numpy(), PAIRS_AT_ONCE):
            columns = counted_pairs(table)
            one, other = block(columns[0]), block(columns[1])
            part = np.minimum(one, other) * blocks + np.maximum(one, other)
            order = np.argsort(part.astype(np.uint16) if blocks <= 256 else part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            stops = np.append(starts[1:], len(part))
            packed = [pa.array([v[i:j].tobytes() for i, j in zip(starts, stops)], pa.binary()) for v in (c[order] for c in columns)]
            yield pa.RecordBatch.from_arrays([pa.array(part[starts]), *packed], names=["part", *PAIR])

    return run


def added_up(part: pa.Table) -> pa.Table:
    """The pairs of one part, each once, with the sum of its counts."""
    a, b, both, of_a, of_b = (np.frombuffer(b"".join(part[c].to_pylist()), np.int64) for c in PAIR)
    games = np.unique(np.concatenate([a, b]))
    pairs = np.searchsorted(games, a) * len(games) + np.searchsorted(games, b)
    order = np.argsort(pairs)
    starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    first = order[starts]
    return pa.table([a[first], b[first], np.add.reduceat(both[order], starts), of_a[first], of_b[first]], names=PAIR)


def best_of_part(k: int) -> Callable[[pa.Table], pa.Table]:
    """Turns the pairs of one part into the ``k`` most similar games there for each game."""
    def run(part: pa.Table) -> pa.Table:
        a, b, both, of_a, of_b = (c.to_numpy() for c in added_up(part).columns)
        similarity = both / (of_a + of_b - both)
        game, other = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((other, -np.concatenate([similarity, similarity]), game))
        starts = np.flatnonzero(np.diff(game[order], prepend=game[order[0]] - 1))
        place = np.arange(len(game)) - np.repeat(starts, np.diff(starts, append=len(game)))
        kept = order[place < k]
        pair = kept % len(a)
        return pa.table([game[kept], other[kept], both[pair], similarity[pair]], names=["appid", "similar_appid", "both", "similarity"])

    return run


def pairs_by_part(libraries: DataFrame, chunk: int) -> GroupedData:
    """The pairs of games in ``libraries``, counted in the task that makes them and packed, by part.

    Only counts are shuffled. A library of more than ``chunk`` games would make a task of its
    own: it is cut into chunks, and the pairs of chunks are dealt to all tasks. There are more
    parts the more pairs there are, so a part stays small.
    """
    size = F.size("games")
    small = libraries.where((size > 0) & (size <= chunk)).select(F.col("games").alias("left"), F.col("games").alias("right"), F.col("players").alias("of_left"), F.col("players").alias("of_right"))
    numbered = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int")), lambda i: F.struct(
        i.alias("i"), F.slice("games", i * chunk + 1, F.lit(chunk)).alias("part"), F.slice("players", i * chunk + 1, F.lit(chunk)).alias("of")))
    large = (libraries.where(size > chunk).select("steamid", numbered.alias("parts")).select("steamid", "parts", F.inline("parts"))
             .select("steamid", "i", F.col("part").alias("left"), F.col("of").alias("of_left"), F.explode(F.slice("parts", F.col("i") + 1, F.size("parts"))).alias("other"))
             .select("steamid", "i", F.col("other.i").alias("j"), "left", F.col("other.part").alias("right"), "of_left", F.col("other.of").alias("of_right"))
             .repartition("steamid", "i", "j").select("left", "right", "of_left", "of_right"))
    n_pairs = libraries.agg(F.sum(size.cast("double") * size / 2)).first()[0] or 0
    blocks = math.ceil(math.sqrt(2 * n_pairs / PAIRS_IN_PART)) + 1
    return small.unionByName(large).mapInArrow(packed_pairs(blocks), "part bigint, " + ", ".join(f"{c} binary" for c in PAIR)).groupBy("part")


def shared_players(libraries: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``(a, b, both)``: how many of the ``libraries`` hold both games, for pairs with ``a < b``."""
    pairs = pairs_by_part(with_players(libraries), chunk)
    return pairs.applyInArrow(added_up, ", ".join(f"{c} bigint" for c in PAIR)).select("a", "b", "both")


def similar_games(owned: DataFrame, catalog: DataFrame, k: int = 10, chunk: int = CHUNK) -> DataFrame:
    """For every game the ``k`` most similar ones, by the share of their players who play both.

    ``similarity`` is the number of accounts that play both games divided by those that play
    at least one. Ties go to the smaller id. Games that share no player with another have
    no row; ``name`` is null for games missing from the catalog. Up to 67 million players a
    game, different shares never round to the same number.
    """
    ensure_checkpoint_dir(owned.sparkSession)
    libraries = with_players(played_games(owned)).checkpoint()
    best = pairs_by_part(libraries, chunk).applyInArrow(best_of_part(k), "appid bigint, similar_appid bigint, both bigint, similarity double")
    listed = rank_per_user(best, "appid", "similarity", "similar_appid", k)
    names = catalog_dedupe(catalog).select(F.col("steam_appid").alias("similar_appid"), "name")
    return listed.join(names, "similar_appid", "left").select("appid", "rank", "similar_appid", "name", "both", "similarity")


SIMILAR_GAMES_SQL = """
WITH plays AS (
  SELECT DISTINCT steamid, g.appid AS appid FROM (SELECT steamid, unnest(games) AS g FROM owned_games) x
  WHERE g.appid IS NOT NULL AND g.playtime_forever > 0
),
players AS (SELECT appid, count(*) AS n FROM plays GROUP BY appid),
pairs AS (
  SELECT p.appid AS appid, q.appid AS similar_appid, count(*) AS "both"
  FROM plays p JOIN plays q ON p.steamid = q.steamid AND p.appid <> q.appid GROUP BY 1, 2
),
ranked AS (
  SELECT pairs.*, "both" / (a.n + b.n - "both") AS similarity,
         row_number() OVER (PARTITION BY pairs.appid ORDER BY "both" / (a.n + b.n - "both") DESC, similar_appid) AS rank
  FROM pairs JOIN players a ON a.appid = pairs.appid JOIN players b ON b.appid = similar_appid
),
names AS (
  SELECT steam_appid, name FROM game_catalog
  QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY header_image DESC NULLS LAST, name DESC NULLS LAST) = 1
)
SELECT appid, rank, similar_appid, name, "both", similarity
FROM ranked LEFT JOIN names ON steam_appid = similar_appid WHERE rank <= 10
"""
