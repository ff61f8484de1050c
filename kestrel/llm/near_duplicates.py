"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from MinHash tables with tensored bands. Instead of a band of minhashes for
every table, two small collections of ``HALVES`` half keys are computed, and every pair of
one half key from each makes the key of a table: 96 minhashes serve 144 tables. Two
documents with 85 % of their shingles in common share a table with a probability of 0.9997.

Candidates are confirmed on their full shingle sets. Pairs that cannot pass are dropped
before: each document carries a bitmap of the parity of its shingles' hashes, and the bits
in which two bitmaps differ are a lower bound for the number of shingles that only one of
them has.

Documents with equal sets are one node from the start. In every table the nodes are compared
with the first of them, which joins most groups with one comparison for each member. What is
left are pairs of nodes that share a table but not a group; all of them are compared by
their bitmaps, in blocks, so that tables of any size are spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import chained, mixed
from kestrel.llm.components import components
from kestrel.llm.rows import add_columns, texts
from kestrel.session import ensure_checkpoint_dir
from kestrel.sources.tables import table_path

SHINGLE_WORDS = 5
PERCENT = 85
HALVES = 12  # half keys in each of the two collections
ROWS = 4  # minhashes in a half key
MAP_WORDS = 32  # 64-bit words in a bitmap
PIECE = 4096
BLOCK = 1000
MULTIPLIERS = mixed(np.arange(1, 2 * HALVES * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of the text's word shingles; of the whole text if it has fewer words."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    return np.unique(reduce(chained, (hashes[i:len(hashes) - size + 1 + i] for i in range(size)))) if size else hashes


def half_keys(found: np.ndarray) -> np.ndarray:
    """The half keys of a shingle set, those of the first collection before those of the second."""
    least = np.min([(found[i:i + PIECE, None] * MULTIPLIERS).min(axis=0) for i in range(0, len(found), PIECE)], axis=0)
    keys = np.repeat(np.arange(HALVES, dtype=np.uint64), 2).reshape(HALVES, 2).T.ravel()
    return reduce(chained, least.reshape(2 * HALVES, ROWS).T, keys)


def parity_map(found: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of shingles falls on it."""
    size = 64 * MAP_WORDS
    return np.packbits(np.bincount((found % np.uint64(size)).astype(np.int64), minlength=size).astype(np.uint8) & 1).view(np.int64)


def _described(batch: pa.RecordBatch, width: int) -> list[list]:
    out: list[list] = [[], [], [], [], []]
    for text in texts(batch, "text"):
        found = shingles(text, width)
        some = len(found) > 0
        keys = half_keys(found).view(np.int64) if some else np.zeros(0, np.int64)
        for column, value in zip(out, (len(found), xxhash.xxh3_128_digest(found.tobytes()) if some else None, keys[:HALVES], keys[HALVES:], parity_map(found) if some else None)):
            column.append(value)
    return out


def _coded(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, text_id, n_shingles, node, one, two, bits)``: ``node`` names the shingle set, null if empty."""
    read = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_id"), "text")
    return add_columns(read, "text", "n_shingles bigint, node binary, one array<bigint>, two array<bigint>, bits array<bigint>", lambda batch: _described(batch, width))


def _shared_tables(nodes: DataFrame) -> DataFrame:
    """``(key, size, leader, node)``: the nodes of every table that holds two or more, tables with the same nodes once."""
    halves = nodes.select("node", F.explode("one").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("times")).where("times > 1")
    some = halves.join(shared, "half", "left_semi").select("node").distinct()
    keys = F.flatten(F.transform("one", lambda a: F.transform("two", lambda b: F.xxhash64(a, b))))
    rows = nodes.join(some, "node", "left_semi").select("node", F.explode(keys).alias("key")).checkpoint()
    tables = (rows.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("leader"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
              .where("size > 1").groupBy("size", "leader", "x", "y").agg(F.min("key").alias("key")))
    return rows.join(tables.select("key", "size", "leader"), "key").select("key", "size", "leader", "node")


def _may_pass(percent: int) -> Column:
    """Whether the sizes and bitmaps of the nodes ``u`` and ``v`` leave room for the similarity."""
    differ = reduce(lambda a, b: a + b, (F.bit_count(F.col("u.bits")[i].bitwiseXOR(F.col("v.bits")[i])) for i in range(MAP_WORDS)))
    room = (100 - percent) * (F.col("u.n_shingles") + F.col("v.n_shingles"))
    return (F.abs(F.col("u.n_shingles") - F.col("v.n_shingles")) * (100 + percent) <= room) & (differ * (100 + percent) <= room)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(u, v)`` whose full shingle ``sets(node, found)`` are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("u"), F.col("found").alias("a")), "u")
            .join(sets.select(F.col("node").alias("v"), F.col("found").alias("b")), "v"))
    shared = F.size(F.array_intersect("a", "b")).cast("bigint")
    return both.where(shared * (100 + percent) >= percent * (F.size("a") + F.size("b"))).select("u", "v")


def _to_leaders(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of every node with the leaders of its tables that their bitmaps leave open."""
    pairs = members.where("node <> leader").select("leader", "node").distinct()
    u, v = (nodes.select(F.col("node").alias(name), F.struct("n_shingles", "bits").alias(side)) for name, side in (("leader", "u"), ("node", "v")))
    return pairs.join(u, "leader").join(v, "node").where(_may_pass(percent)).select(F.col("leader").alias("u"), F.col("node").alias("v"))


def _across_groups(members: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int, block: int) -> DataFrame:
    """Pairs of nodes that share a table but no group and that their bitmaps leave open."""
    labelled = members.select("key", "size", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed_tables = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    blocks = F.ceil(F.col("size") / block)
    rows = (labelled.join(mixed_tables, "key", "left_semi").join(nodes.select("node", "n_shingles", "bits"), "node")
            .select("key", F.struct("node", "root", "n_shingles", "bits").alias("it"), F.pmod(F.xxhash64("node"), blocks).alias("own"),
                    F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other")))
    left = rows.select("key", F.col("own").alias("i"), F.col("other").alias("j"), F.col("it").alias("u"))
    right = rows.select("key", F.col("other").alias("i"), F.col("own").alias("j"), F.col("it").alias("v"))
    near = left.join(right, ["key", "i", "j"]).where("u.node < v.node and u.root <> v.root").where(_may_pass(percent))
    return near.select(F.col("u.node").alias("u"), F.col("v.node").alias("v")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest ``doc_id`` that a document reaches over links.

    Two documents are linked when they have at least ``percent`` per cent of all their distinct
    shingles in common. A text of fewer words than a shingle is one shingle. Null texts and
    texts without words have none, are linked with nothing and name themselves. Documents
    without a ``doc_id`` belong to their group but cannot name it. Repeated rows give
    repeated rows. Tables of more than ``block`` nodes are compared in several tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    coded = _coded(docs, shingle_words).checkpoint()
    about = F.first(F.struct("text_id", "n_shingles", "one", "two", "bits")).alias("a")
    nodes = coded.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), about).select("node", "first_id", "a.*").checkpoint()
    members = _shared_tables(nodes).checkpoint()

    # Full sets are made for nodes that share a table, from one text of each.
    wanted = members.select("node").distinct().join(nodes.select("node", "text_id"), "node")
    read = docs.select(F.unhex(F.md5("text")).alias("text_id"), "text").join(wanted.select("text_id"), "text_id", "left_semi")
    chosen = read.groupBy("text_id").agg(F.first("text").alias("text")).join(wanted, "text_id").select("node", "text")
    sets = add_columns(chosen, "text", "found array<bigint>", lambda batch: [[shingles(t, shingle_words).view(np.int64) for t in texts(batch, "text")]]).checkpoint()

    links = _confirmed(_to_leaders(members, nodes, percent), sets, percent).checkpoint()
    more = _confirmed(_across_groups(members, nodes, components(links), percent, block), sets, percent)
    rooted = (nodes.select("node", "first_id").join(components(links.unionByName(more)), "node", "left")
              .select("node", "first_id", F.coalesce("root", "node").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("node", "component_id")
    return (coded.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document of the folder's ``documents`` table, and whether it is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
