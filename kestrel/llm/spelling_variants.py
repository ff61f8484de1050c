"""Groups words of a corpus with their misspellings.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Near words are found by pivotal grams. The bigrams of each word are ordered from rare to
frequent over the vocabulary. One edit touches at most one of two bigrams that don't
overlap, so of two such pivots one stands in the near word too, moved by one place at most.
With the pivots taken among the three rarest bigrams, it also is among the rarest of the
near word, unless that word's rarest bigrams end sooner in the order; then the same holds
the other way round. An edit before the end of the left pivot leaves all from the right pivot
on as it is, any other edit all up to the end of the left one. What lies on the other side is
cut in halves, of which one stays too. So words are joined by a pivot with all that stays
beside it, more than half of the word, and few pairs are left to work out the edit distance for.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
GRAM = 2
PREFIX = 3  # one edit destroys two neighbouring bigrams at most, so one of three stays


def vocabulary(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: words of at least ``min_length`` letters that occur ``min_count`` times or more in ``text``.

    A word is a longest row of Latin letters; only A-Z are lower-cased. Null and empty texts have none.
    """
    raw = docs.select(F.explode(F.split("text", f"[^{LETTERS}]+")).alias("raw")).where(F.length("raw") >= min_length)
    counted = raw.groupBy("raw").agg(F.count("*").alias("n"))
    return (counted.groupBy(F.translate("raw", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def pivots(grams: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of ``(place, weight)`` the two with the least total weight that do not overlap.

    Goes through the places in order and keeps the lightest gram that ends before each.
    """
    grams = sorted(grams)
    lightest, behind, best = None, 0, None
    for place, weight in grams:
        while grams[behind][0] + GRAM <= place:
            if lightest is None or grams[behind][1] < lightest[1]:
                lightest = grams[behind]
            behind += 1
        if lightest and (best is None or lightest[1] + weight < best[0]):
            best = lightest[1] + weight, [lightest, (place, weight)]
    return best[1]


def rare_grams(word: str, ranks: dict[str, int]) -> tuple[list[int], list[int], int]:
    """Places of the word's rarest bigrams, those of its pivots, and the rank at which its rarest end.

    Bigrams that equal the last of the rarest are among them, wherever they stand.
    """
    grams = sorted((ranks[word[i:i + GRAM]], i) for i in range(len(word) - GRAM + 1))
    last = grams[PREFIX - 1][0]
    return [i for rank, i in grams if rank <= last], [i for i, _ in pivots([(i, rank) for rank, i in grams[:PREFIX]])], last


def kept_ends(at: int, size: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """What one edit may leave of a word of ``size`` letters whose bigram at ``at`` stays.

    Each ``(left, right)`` is a number of letters at the start and at the end: first for edits
    after the bigram, in the later and in the earlier half of what follows it, then for edits
    before it, in the later and in the earlier half of what precedes it.
    """
    after, before = (at + GRAM + size) // 2, at // 2
    return [(after, 0), (at + GRAM, size - after)], [(before, size - at), (0, size - before)]


def end_key(word: str, size: int, left: int, right: int) -> str:
    """Names the first ``left`` and last ``right`` letters of ``word`` and the ``size`` of the word sought."""
    return f"{size} {left} {word[:left]}{word[len(word) - right:]}"


def held_keys(word: str, rare: list[int]) -> list[str]:
    """Keys under which a word is found by the pivots of others."""
    size = len(word)
    return list({end_key(word, size, *ends) for at in rare for side in kept_ends(at, size) for ends in side})


def sought_keys(word: str, pivot: list[int]) -> list[tuple[str, int, int]]:
    """``(key, first, stop)``: keys of the words near to ``word`` that differ from it first at a place from ``first`` up to ``stop``.

    No place is in two of these ranges for the same size, so every near word is found once.
    """
    first, second = pivot
    middle, keys = first + GRAM, []
    for size in range(len(word) - 1, len(word) + 2):
        (late, early), _ = kept_ends(first, size)
        _, (inner, outer) = kept_ends(second + size - len(word), size)
        ranges = ((late, late[0], size + 1), (early, middle, late[0]), (inner, inner[0], middle), (outer, 0, min(inner[0], middle)))
        keys += [(end_key(word, size, *ends), start, stop) for ends, start, stop in ranges if start < stop]
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every ordered pair of near words, once, among the distinct ``word`` of at least four letters.

    ``near_n`` is the near word's ``n``.
    """
    # There are at most 90 letters and so 8,100 bigrams, however many words.
    places = F.expr(f"transform(sequence(1, length(word) - {GRAM - 1}), i -> substring(word, i, {GRAM}))")
    counts = words.select(F.explode(places).alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = {r["gram"]: i for i, r in enumerate(counts)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, last = [], []
            for word in batch["word"].to_pylist():
                rare, _, end = rare_grams(word, ranks)
                keys.append(held_keys(word, rare))
                last.append(end)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(last, pa.int32()), pa.array(keys, pa.list_(pa.string()))],
                                             names=["word", "n", "last", "keys"])

    def sought(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, last, ends = [], [], [0]
            for word in batch["word"].to_pylist():
                _, pivot, end = rare_grams(word, ranks)
                keys += sought_keys(word, pivot)
                last.append(end)
                ends.append(len(keys))
            key, first, stop = zip(*keys) if keys else ((), (), ())
            ranges = pa.StructArray.from_arrays([pa.array(key, pa.string()), pa.array(first, pa.int32()), pa.array(stop, pa.int32())], names=["key", "first", "stop"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(last, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ranges)],
                                             names=["word", "n", "last", "keys"])

    counted = words.select("word", "n")
    indexed = (counted.mapInArrow(held, "word string, n bigint, last int, keys array<string>")
               .select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"), F.explode("keys").alias("key"))
               .select("near", "near_n", "near_last", F.xxhash64("key").alias("key")))
    asked = (counted.mapInArrow(sought, "word string, n bigint, last int, keys array<struct<key: string, first: int, stop: int>>")
             .select("word", "n", "last", F.inline("keys")).select("word", "n", "last", "first", "stop", F.xxhash64("key").alias("key")))
    pairs = (asked.join(indexed, "key").where("last < near_last or last = near_last and word < near")
             .where("left(word, first) = left(near, first) and left(word, stop) <> left(near, stop)")
             .where(F.levenshtein("word", "near", 1) == 1))
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word of the vocabulary of ``docs``.

    ``form`` is the most frequent near word, the first in code-point order of equal ones, if it
    occurs at least ``ratio`` times as often as the word; else it is null. ``root`` is where
    following the forms ends: the correct spelling that a misspelling belongs to, or the word
    itself. ``n_near`` counts all near words. An empty table has no words. ``min_length`` must be
    4 or more, so that a word has three bigrams, and ``ratio`` 2 or more, so that forms end.
    """
    if min_length < GRAM + PREFIX - 1 or ratio < 2:
        raise ValueError("min_length must be at least 4 and ratio at least 2")
    ensure_checkpoint_dir(docs.sparkSession)
    words = vocabulary(docs, min_length, min_count).checkpoint()
    best = (near_words(words)
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("top")))
    often = -F.col("top.order") >= ratio * F.col("n")
    table = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(often, F.col("top.near")).alias("form"), F.when(often, -F.col("top.order")).alias("form_n")).checkpoint()

    # Every step doubles the way that is followed; counts grow along it, so it ends.
    ways = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return table.join(ways.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
