"""Document fingerprints from improbable features.

A text's features are its windows of ``WINDOW`` bytes. Each has a collision entropy, known
from how many pairs of its bytes are equal; features are ranked by how rare their entropy
is in the whole corpus. A feature is selected when it is the rarest in at least ``POPULAR``
of the stretches of ``WINDOW`` neighbouring features that it lies in. Selected features go
into a chain of Bloom filters of fixed size. Two fingerprints are compared by the bits
their filters share beyond chance, as a share of the most they could have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import mixed, sliding_min
from kestrel.llm.rows import add_columns, slices, texts
from kestrel.sources.tables import table_path

WINDOW = 32
POPULAR = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
GAP = 2 * WINDOW
PAIRS = WINDOW * (WINDOW - 1) // 2 + 1  # possible numbers of equal pairs in a window
BLOCK_BYTES = 256 << 10


def _laid_out(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with gaps between them; where each starts, and how many features it has."""
    gap = bytes(GAP)
    data = np.frombuffer(gap + b"".join(t + gap for t in batch), np.uint8)
    lengths = np.array([len(t) for t in batch], np.int64)
    starts = np.cumsum(lengths + GAP) - lengths
    return data, starts, np.where(lengths > 0, np.maximum(1, lengths - WINDOW + 1), 0)


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For every window, how many pairs of its bytes are equal."""
    ahead, back = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = (data[:-distance] == data[distance:]).view(np.uint8)
        ahead[:-distance] += same
        back[distance:] += same
    # Moving on by one byte loses the pairs of the byte that leaves and gains those of the one that enters.
    change = back[WINDOW:].astype(np.int32) - ahead[:-WINDOW]
    return np.cumsum(np.concatenate(([back[:WINDOW].sum(dtype=np.int32)], change)))


def _features(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places of all features, text after text."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def blocks(batch: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of about ``BLOCK_BYTES``, which stay in a processor's cache."""
    block, size = [], 0
    for text in batch:
        block.append(text)
        size += len(text) + GAP
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def entropy_counts(docs: DataFrame) -> np.ndarray:
    """How many features of the whole corpus have each number of equal pairs."""
    def count(batch: pa.RecordBatch) -> list[list]:
        total = np.zeros(PAIRS, np.int64)
        for block in blocks(texts(batch, "text")):
            data, starts, counts = _laid_out(block)
            total += np.bincount(equal_pairs(data)[_features(starts, counts)], minlength=PAIRS)
        return [[total.tolist()] + [None] * (batch.num_rows - 1)]

    found = add_columns(docs.select("text"), "text", "counts array<bigint>", count)
    rows = found.select(F.posexplode("counts").alias("pairs", "n")).groupBy("pairs").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(PAIRS, np.int64)
    for r in rows:
        out[r.pairs] = r.n
    return out


def digests(batch: list[bytes], rank: np.ndarray) -> list[np.ndarray]:
    """The chain of filters of each text, one row of bytes a filter; no rows for an empty text.

    ``rank`` orders the numbers of equal pairs, rarest first.
    """
    out = []
    for block in blocks(batch):
        data, starts, counts = _laid_out(block)
        places = _features(starts, counts)
        order = np.full(len(data), np.iinfo(np.uint64).max, np.uint64)
        order[places] = rank[equal_pairs(data)[places]] << np.uint64(32) | places.astype(np.uint64)
        best = sliding_min(order, WINDOW)
        first = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1])))
        wins = np.diff(np.append(first, len(best)))
        best = best[first]
        chosen = (best[(wins >= POPULAR) & (best != np.iinfo(np.uint64).max)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        eight = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
        code = np.zeros(len(chosen), np.uint64)
        for part in range(0, WINDOW, 8):
            code = mixed(code * np.uint64(0x9E3779B97F4A7C15) + eight[chosen + part] + np.uint64(1))
        ends = chosen.searchsorted(starts + counts)
        begin = chosen.searchsorted(starts)
        for a, b in zip(begin.tolist(), ends.tolist()):
            bits = np.zeros((-(-(b - a) // FILTER_FEATURES), FILTER_BITS), bool)
            row = np.arange(b - a) // FILTER_FEATURES
            for i in range(HASHES):
                bits[row, (code[a:b] >> np.uint64(12 * i)) % np.uint64(FILTER_BITS)] = True
            out.append(np.packbits(bits, axis=1))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0, no more in common than by chance, to 1: each filter of the shorter chain against its best match."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    x, y = np.unpackbits(a, axis=1).astype(np.float32), np.unpackbits(b, axis=1).astype(np.float32)
    n, m = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    chance, most = n * m / FILTER_BITS, np.minimum(n, m)
    return float(np.clip((x @ y.T - chance) / np.maximum(most - chance, 1), 0, 1).max(axis=1).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def in_order(docs: DataFrame) -> DataFrame:
    """``(bin, follows, doc_id, text)``: documents in bins by ascending id, each bin followed by the next one's first row.

    Bins are sorted within partitions, so every document's successor is the next row. The
    last document is followed by the first. Ties go by a hash of the text; null ids come first.
    """
    spark = docs.sparkSession
    bins = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / bins for i in range(1, bins)], 0.1 / bins)))
    at = F.size(F.filter(F.lit(bounds or [0.0]), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    rows = docs.select(F.greatest(at, F.lit(0)).alias("own"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # One row for each bin.
    key = F.struct(F.col("doc_id").isNotNull().alias("a"), F.col("doc_id").alias("b"), F.col("text_hash").alias("c"))
    first = rows.groupBy("own").agg(F.min(key).alias("key")).orderBy("own").collect()
    heads = [(first[i - 1].own, r.key.b, r.key.c) for i, r in enumerate(first)]
    before = spark.createDataFrame(heads, "before int, head_id bigint, head_hash bigint")
    placed = rows.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("text_hash") == F.col("head_hash")), "left")
    both = F.array(F.struct(F.col("own").alias("bin"), F.lit(0).alias("follows")), F.struct(F.col("before").alias("bin"), F.lit(1).alias("follows")))
    spread = placed.select(F.explode(both).alias("p"), "doc_id", "text_hash", "text").where("p.bin is not null")
    return (spread.select("p.bin", "p.follows", "doc_id", "text_hash", "text").repartition("bin")
            .sortWithinPartitions("bin", "follows", "doc_id", "text_hash").drop("text_hash"))


RESULT = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compared(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited version of it and that of its successor.

    A null text is empty. Empty texts have an empty fingerprint and are alike.
    """
    counts = entropy_counts(docs)
    rank = np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64)

    def results(rows: list[tuple]) -> pa.RecordBatch:
        """Of consecutive rows; the last one only follows."""
        own = [(r[2], r[3]) for r, n in zip(rows, rows[1:]) if not r[1]]
        plain = [r[3] for r in rows[:len(own) + 1]]
        words = [t.decode() for t in plain]
        changed = [edited(a, b).encode() for a, b in zip(words, words[1:])]
        marks, new = digests(plain, rank), digests(changed, rank)
        text = lambda d: base64.b64encode(d.tobytes()).decode()
        return pa.RecordBatch.from_pylist([
            {"doc_id": key, "n_chars": len(words[i]), "edited_sha256": hashlib.sha256(changed[i]).hexdigest(), "fingerprint": text(marks[i]),
             "edited_fingerprint": text(new[i]), "near_edited": likeness(marks[i], new[i]), "near_next": likeness(marks[i], marks[i + 1])}
            for i, (key, _) in enumerate(own)], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                for row in zip(*(part[c].to_pylist() for c in ("bin", "follows", "doc_id")), texts(part, "text")):
                    if held and held[-1][0] != row[0]:
                        yield results(held)
                        held, size = [], 0
                    held.append(row)
                    size += len(row[3])
                    if size >= 4 * BLOCK_BYTES and len(held) > 1:
                        yield results(held)
                        held, size = [row], len(row[3])
        if held:
            yield results(held)

    return in_order(docs).mapInArrow(run, RESULT)


def text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of the folder, and how they react to an edit."""
    return compared(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
