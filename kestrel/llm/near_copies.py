"""Near-copies of documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when more than half of the text's word shingles
have it set in their XXH64 hash. Two fingerprints are linked when at most
``max_bits`` bits differ.

Links are found by the pigeonring principle. Cut into four segments of 16 bits laid on a
ring, two fingerprints that differ in at most three bits have a chain of neighbouring
segments whose cumulative difference stays within its share of three quarters of a bit a
segment: the first segment is equal, and the first two differ in one bit at most. The
first two segments of every chain are therefore used as the join key, with each single
flipped bit of the second one tried, and only pairs that pass the rest of the chain get
the full comparison. Copies collapse to one fingerprint before any join.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.rows import add_columns, packed, texts
from kestrel.session import ensure_checkpoint_dir
from kestrel.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 16
PIECE = 200_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; 0 when it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, PIECE):
        part = words[start:start + PIECE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, simhash)`` of every document; a null text has no words and gets 0."""
    return add_columns(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), "text", "simhash bigint",
                       lambda batch: [[simhash(t, shingle_words) for t in texts(batch, "text")]])


def _segment(code: Column, i: int) -> Column:
    return F.shiftrightunsigned(code, SEGMENT_BITS * (i % SEGMENTS)).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _in_chain(a: Column, b: Column, start: Column, max_bits: int) -> Column:
    """Whether the segments from ``start`` on keep every cumulative difference within its budget."""
    total, ok = F.lit(0), F.lit(True)
    for length in range(1, SEGMENTS + 1):
        shift = ((start + length - 1) % SEGMENTS * SEGMENT_BITS).cast("int")
        part = F.call_function("shiftrightunsigned", a.bitwiseXOR(b), shift).bitwiseAND((1 << SEGMENT_BITS) - 1)
        total = total + F.bit_count(part)
        ok = ok & (total * SEGMENTS <= length * max_bits)
    return ok


def links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``(u, v)`` of distinct ``simhash`` codes that differ in at most ``max_bits`` bits.

    ``max_bits`` may be 0 to 3: up to there a chain starts with an equal segment.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be between 0 and {SEGMENTS - 1}")
    code = F.col("simhash")
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << b).cast("bigint") for b in range(SEGMENT_BITS)))

    def chains(name: str, second) -> DataFrame:
        keys = F.concat(*(second(F.lit(i << 2 * SEGMENT_BITS).cast("bigint") + F.shiftleft(_segment(code, i), SEGMENT_BITS), _segment(code, i + 1)) for i in range(SEGMENTS)))
        return codes.select(code.alias(name), F.explode(keys).alias("chain"))

    stored = chains("u", lambda head, tail: F.array(head + tail))
    tried = chains("v", lambda head, tail: F.transform(flips, lambda flip: head + tail.bitwiseXOR(flip)))
    start = F.shiftright("chain", 2 * SEGMENT_BITS)
    u, v = F.col("u"), F.col("v")
    return (stored.join(tried, "chain").where(u < v).where(_in_chain(u, v, start, max_bits))
            .where(F.bit_count(u.bitwiseXOR(v)) <= max_bits).select("u", "v"))


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_hash, simhash, root, component_id)``: the smallest ``doc_id`` reachable over links.

    ``root`` is the smallest fingerprint of the group and tells groups apart even if they share an id.
    Texts without words share fingerprint 0 and are linked like any other. Documents
    without a ``doc_id`` belong to their group but cannot name it; a group without any id
    has a null ``component_id``. Repeated rows give repeated rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    coded = fingerprints(docs, shingle_words).checkpoint()
    codes = coded.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    named = (codes.join(components(links(codes, max_bits)), F.col("simhash") == F.col("node"), "left")
             .select("simhash", "first_id", F.coalesce("root", "simhash").alias("root")))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return coded.join(named.join(groups, "root").select("simhash", "root", "component_id"), "simhash").select(*coded.columns, "root", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest id stays, once.

    Where a group's smallest id stands on several different texts, the one with the
    smallest hash stays. Columns are those of ``docs``.
    """
    groups = near_copy_groups(docs, shingle_words, max_bits)
    first = (groups.groupBy("root", "component_id")
             .agg(F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("text_hash"))).alias("kept_hash"))
             .select(F.col("component_id").alias("kept_id"), "kept_hash"))
    rows = packed(docs, own_id="doc_id", own_hash=F.xxhash64("text"))
    kept = rows.join(first, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_hash") == F.col("kept_hash")), "left_semi")
    return kept.dropDuplicates(["own_id", "own_hash"]).select("row.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document of the folder's ``documents`` table."""
    groups = near_copy_groups(spark.read.parquet(table_path(folder, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
