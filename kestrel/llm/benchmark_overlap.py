"""Benchmark decontamination: test-set passages inside training documents.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
lower-cased. Every ``window_words`` consecutive words of a benchmark item form a window; an
item with fewer words is one window. The windows are searched for in every whole document
with the Wu-Manber multi-pattern method:

* texts and windows are written as words between single spaces, so a string match is a
  match of whole words;
* a shift table gives for the block of bytes that ends at a place how far the search may
  move on without missing a window, and most places are skipped;
* where the shift is zero, the windows whose leading part ends in that block are looked up
  by its hash and compared with the text directly.

The search advances through many pieces of text at once, so each step is one array
operation. Windows of very different length are searched separately, since the shortest
window bounds every shift.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.rows import add_columns, packed, texts
from kestrel.sources.tables import table_path

WINDOW_WORDS = 10
PATTERN_BYTES = 32 << 20
LANE = 2048
TABLE_BITS = 20

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def windows(item: list[bytes], size: int) -> Iterator[bytes]:
    """Each run of ``size`` words between spaces; all words if there are fewer, nothing if there are none."""
    for i in range(max(1, len(item) - size + 1) if item else 0):
        yield b" " + b" ".join(item[i:i + size]) + b" "


class ShiftTables:
    """Wu-Manber tables for patterns of at least ``shortest`` bytes."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.patterns = patterns
        self.shortest = min(map(len, patterns))
        self.block = min(8, max(2, self.shortest // 2))
        heads = np.frombuffer(b"".join(p[:self.shortest] for p in patterns), np.uint8).reshape(-1, self.shortest)
        places = self.shortest - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, places, np.uint8 if places < 256 else np.int64)
        for i in range(places):
            ends = self.hashes(np.ascontiguousarray(heads[:, i:i + self.block]))
            self.shift[ends] = np.minimum(self.shift[ends], places - 1 - i)
        self.buckets = defaultdict(list)
        for pattern, end in enumerate(ends.tolist()):  # of the last block of the leading part
            self.buckets[end].append(pattern)

    def hashes(self, blocks: np.ndarray) -> np.ndarray:
        code = np.zeros(len(blocks), np.uint64)
        for i in range(self.block):
            code |= blocks[:, i].astype(np.uint64) << np.uint64(8 * i)
        return self.slots(code)

    @staticmethod
    def slots(code: np.ndarray) -> np.ndarray:
        return ((code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """``(place, pattern)`` of every occurrence; patterns that begin alike are all compared."""
        last = len(text) - self.shortest
        if last < 0:
            return
        padded = np.frombuffer(text + bytes(8), np.uint8)
        eight = np.ndarray(len(text) + 1, np.uint64, padded, strides=(1,))  # the eight bytes from each place on
        mask = np.uint64((1 << 8 * self.block) - 1)
        places = np.arange(0, last + 1, LANE)
        stops = np.minimum(places + LANE, last + 1)
        while len(places):
            ends = self.slots(eight[places + (self.shortest - self.block)] & mask)
            shift = self.shift[ends]
            hit = shift == 0
            for place, end in zip(places[hit].tolist(), ends[hit].tolist()):
                for pattern in self.buckets.get(end, ()):
                    if text.startswith(self.patterns[pattern], place):
                        yield place, pattern
            places = places + np.maximum(shift, 1)
            going = places < stops
            places, stops = places[going], stops[going]


class Search:
    """The windows of a set of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, bytes]], size: int) -> None:
        owners = defaultdict(set)
        for item_id, text in items:
            for window in windows(words(text), size):
                owners[window].add(item_id)
        by_length = defaultdict(list)
        for window in owners:
            by_length[len(window).bit_length()].append(window)
        self.owners = dict(owners)
        self.tables = [ShiftTables(patterns) for patterns in by_length.values()]

    def hits(self, batch: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text: its words, the hit stretches as ``(first word, word after)``, and the items found."""
        split = [words(t) for t in batch]
        joined = [b" " + b" ".join(w) + b" " for w in split]
        starts = np.cumsum([0, *(len(t) + 1 for t in joined)])
        text = b"\n".join(joined)
        found = defaultdict(list)
        for table in self.tables:
            for place, pattern in table.find(text):
                found[int(starts.searchsorted(place, side="right")) - 1].append((place, table.patterns[pattern]))
        out = []
        for i, w in enumerate(split):
            stretches, items, at, before = [], set(), int(starts[i]), 0
            for place, window in sorted(found.get(i, ())):
                before += text.count(b" ", at, place)
                at = place
                stop = before + window.count(b" ") - 1
                items |= self.owners[window]
                if stretches and stretches[-1][1] >= before:
                    stretches[-1] = (stretches[-1][0], max(stretches[-1][1], stop))
                else:
                    stretches.append((before, stop))
            out.append((len(w), stretches, items))
        return out


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items, read one partition at a time and handed on in blocks of about ``limit`` bytes."""
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).toLocalIterator():
        text = row[1].encode()
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((row[0], text))
        size += len(text)
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """``(row, n_words, stretches, items)`` for every document.

    ``stretches`` lists ``[first word, word after]`` of the hit passages, ``items`` the ids
    of the items with a window in the document. The benchmark is broadcast in blocks of at
    most ``pattern_bytes`` of text, and every document is searched for each block. A null
    text has no words. Rows that repeat an ``item_id`` count as one item, items without an
    id as one item named by the empty string.
    """
    found = packed(docs, text="text")
    context = docs.sparkSession.sparkContext
    found = found.withColumns({"n_words": F.lit(0).cast("bigint"), "stretches": F.array().cast("array<array<bigint>>"), "items": F.array().cast("array<string>")})
    for block in _blocks(benchmark, pattern_bytes):
        search = context.broadcast(Search(block, window_words))

        def compute(batch: pa.RecordBatch, search=search) -> list[list]:
            hits = search.value.hits(texts(batch, "scanned"))
            return [[n for n, _, _ in hits], [list(map(list, s)) for _, s, _ in hits], [sorted(i) for _, _, i in hits]]

        more = add_columns(found.withColumn("scanned", F.col("text")), "scanned", "counted bigint, more_stretches array<array<bigint>>, more_items array<string>", compute)
        found = more.select("row", "text", F.col("counted").alias("n_words"), F.concat("stretches", "more_stretches").alias("stretches"),
                            F.array_union("items", "more_items").alias("items"))
    return found.drop("text")


def _n_hit(stretches):
    """Words in the union of ``[first, after]`` stretches."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(F.array_sort(stretches), start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s[1] - F.greatest(s[0], a["end"]))).alias("n"), F.greatest(a["end"], s[1]).alias("end")), lambda a: a["n"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of any benchmark item, with the columns of ``docs``."""
    return benchmark_hits(docs, benchmark, window_words).where(F.size("items") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document of the folder overlaps its ``benchmark`` table, and with which items."""
    docs, benchmark = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark"))
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark)
    return hits.select("row.doc_id", "n_words", _n_hit("stretches").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))
