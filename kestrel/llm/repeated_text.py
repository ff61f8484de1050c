"""Removal of long passages that occur more than once in a corpus.

A byte is removed when it lies in a string of ``width`` bytes that also starts anywhere
else in the corpus, the same text included. Strings never cross texts.

The corpus is parsed into phrases, as in prefix-free parsing. A rolling hash is taken of
every ``GRAM`` bytes; the smallest hash within a string of ``width`` bytes is the string's
trigger. Neighbouring strings with the same trigger form one phrase, so phrases overlap by
``width - 1`` bytes, every string lies in exactly one phrase, and equal strings have equal
triggers wherever they stand. The dictionary of distinct phrases is small for repetitive
text, and most strings are settled by phrases alone:

* a phrase that occurs again is repeated as a whole;
* a trigger that occurs once leaves nothing repeated.

What is left are distinct phrases that share a trigger: the edges of repeated passages.
Their suffixes are put in classes by a fingerprint of their first ``width`` bytes, each
counted as often as its phrase occurs in the corpus. Runs of ``RUN`` neighbouring suffixes
are compared as a whole first, and single suffixes only where a run is repeated in part.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import mixed, sliding_min
from kestrel.llm.rows import add_columns, texts
from kestrel.llm.sieve import sifted
from kestrel.session import ensure_checkpoint_dir
from kestrel.sources.tables import table_path

WIDTH = 400
GRAM = 128
SPACES = (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")
SPACE = re.compile(rb"\s")
PASSAGE_WORDS = 51
PASSAGE_BYTES = 240
RUN = 16
SEGMENT = 1 << 20
PLACE_BITS = np.uint64(21)  # holds a place within a segment
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd multipliers of the rolling hashes


@cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, and a random-looking number for each byte."""
    size = SEGMENT + 2 * WIDTH + 1

    def powers(b: int) -> np.ndarray:
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(base), powers(pow(base, -1, 1 << 64)), mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))


class RollingHash:
    """Hashes of any stretch of one text from a single pass over it."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]) -> None:
        power, self.inverse, values = _powers(base)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def every(self, width: int) -> np.ndarray:
        n = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches joined where they overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.concatenate(([True], starts[1:] > reach[:-1])) if len(starts) else np.zeros(0, bool)
    return starts[first], reach[np.concatenate((first[1:], [True]))] if len(starts) else reach


def parse(text: bytes, width: int, gram: int) -> dict[str, np.ndarray]:
    """The phrases of one text: trigger and its place, phrase hash, first place, length and occurrences.

    A phrase that the text itself repeats is listed once; where all its occurrences lie is
    given as stretches ``from`` and ``to``.
    """
    found = [[np.zeros(0, np.int64)] * 5]
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(0, len(data) - width + 1), SEGMENT):
        part = data[at:at + SEGMENT + width - 1]
        roll = RollingHash(part)
        hashes = roll.every(gram)
        ranked = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        triggers = (sliding_min(ranked, width - gram + 1) & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], triggers[1:] != triggers[:-1])))
        stops = np.concatenate((starts[1:], [len(triggers)])) + width - 1
        phrases = (roll.of(starts, stops) + (stops - starts).astype(np.uint64)).view(np.int64)
        found.append([hashes[triggers[starts]].view(np.int64), phrases, starts + at, stops + at, triggers[starts] - starts])
    trigger, phrase, start, stop, place = (np.concatenate([f[i] for f in found]) for i in range(5))
    phrase, first, of, times = np.unique(phrase, return_index=True, return_inverse=True, return_counts=True)
    again = times[of] > 1
    begin, end = merged(start[again], stop[again])
    return {"trigger": trigger[first], "phrase": phrase, "start": start[first], "length": (stop - start)[first],
            "place": place[first], "times": times, "from": begin, "to": end}


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))


PARSED = ("trigger", "phrase", "start", "length", "place", "times", "from", "to")


def _parsed(batch: pa.RecordBatch, width: int, gram: int) -> list[pa.Array]:
    rows = [parse(t, width, gram) for t in texts(batch, "text")]
    return [_lists([r[name] for r in rows]) for name in PARSED]


def _suffixes(batch: pa.RecordBatch, width: int, run: int) -> list[pa.Array]:
    """Runs of neighbouring suffixes of each phrase ``body``: what all of a run share, the whole run, and its ends.

    Runs are counted from the phrase's trigger, so they fall alike in all phrases that share it.
    With ``run`` 1 a run is one string of ``width`` bytes, and both hashes are of that string.
    """
    bodies, lists = texts(batch, "body"), [[], [], [], []]
    places = batch["place"].to_numpy()
    chosen = batch["runs"].to_pylist() if "runs" in batch.schema.names else [None] * len(bodies)
    for body, place, some in zip(bodies, places, chosen):
        data = np.frombuffer(body, np.uint8)
        n = len(data) - width + 1
        if some is None:
            low = np.unique(np.maximum(np.arange(place % run - run, n, run), 0))
            high = np.append(low[1:], n)
            full = place + (low - place) // run * run  # where the run would start if the phrase did not cut it
        else:
            low = full = np.concatenate([np.arange(*r) for r in some])
            high = low + 1
        roll = RollingHash(data)
        core = roll.of(full + run - 1, full + width)
        whole = roll.of(low, high + width - 1) if run > 1 else RollingHash(data, BASES[1]).of(low, high + width - 1)
        for out, values in zip(lists, (core.view(np.int64), whole.view(np.int64), low, high)):
            out.append(values)
    return [_lists(x) for x in lists]


def _counted(strings: DataFrame) -> DataFrame:
    """Of ``strings(core, whole, times, ...)``, those whose core occurs again.

    Adds ``total``, how often the whole string occurs, and ``mixed``, whether other strings have the same core.
    """
    cores = (strings.groupBy("core").agg(F.sum("times").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
             .where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")))
    cores = cores.checkpoint()
    again = sifted(strings, "core", cores).where("likely").drop("likely").join(cores, "core").checkpoint()
    return again.join(again.groupBy("core", "whole").agg(F.sum("times").alias("total")), ["core", "whole"])


def repeated_stretches(texts_by_id: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """``(text_id, stretches)``: for each distinct text, the stretches to remove as structs ``from, to``.

    ``texts_by_id(text_id, text)`` may hold copies of a text; they must share the
    ``text_id``. Stretches may overlap. Texts with nothing to remove have no row.
    """
    ensure_checkpoint_dir(texts_by_id.sparkSession)
    long_enough = texts_by_id.where(F.octet_length("text") >= width)
    parsed = add_columns(long_enough, "text", ", ".join(f"`{c}` array<bigint>" for c in PARSED), lambda batch: _parsed(batch, width, gram))
    # Copies of one text collapse before the shuffle.
    corpus = (parsed.groupBy("text_id").agg(F.count("*").alias("copies"), F.first(F.struct(*PARSED)).alias("p"))
              .select("text_id", "copies", "p.*").checkpoint())

    phrases = corpus.select("text_id", "copies", F.inline(F.arrays_zip(*PARSED[:6]))).select(
        "text_id", F.col("trigger").alias("core"), F.col("phrase").alias("whole"), "start", "length", "place",
        (F.col("times") * F.col("copies")).alias("times"))
    known = _counted(phrases).checkpoint()

    # The dictionary: one body of every phrase whose trigger also stands in other phrases.
    chosen = known.where("mixed").groupBy("core", "whole").agg(F.min(F.struct("text_id", "start", "length", "place", "total")).alias("p"))
    wanted = chosen.groupBy("p.text_id").agg(F.collect_list("p").alias("parts"))
    body = F.transform("parts", lambda p: F.struct(p["start"].alias("start"), p["place"].alias("place"), p["total"].alias("times"),
                                                   F.substring(F.col("text").cast("binary"), (p["start"] + 1).cast("int"), p["length"].cast("int")).alias("body")))
    wanted = wanted.checkpoint()
    holders = sifted(long_enough, "text_id", wanted).where("likely")
    dictionary = (holders.join(wanted, "text_id").select("text_id", F.inline(body))
                  .groupBy("text_id", "start").agg(F.first(F.struct("place", "times", "body")).alias("p")).select("text_id", "start", "p.*").checkpoint())

    def suffixes(phrases: DataFrame, run: int) -> DataFrame:
        columns = ("core", "whole", "low", "high")
        hashed = add_columns(phrases.drop("runs") if run > 1 else phrases, "body", ", ".join(f"{c} array<bigint>" for c in columns), lambda batch: _suffixes(batch, width, run))
        return hashed.select("text_id", "start", "times", F.inline(F.arrays_zip(*columns)))

    runs = _counted(suffixes(dictionary, RUN)).checkpoint()
    partly = runs.where("mixed").groupBy("text_id", "start").agg(F.collect_list(F.array("low", "high")).alias("runs"))
    single = suffixes(dictionary.join(partly, ["text_id", "start"]), 1)
    strings = _counted(single)

    def stretches(found: DataFrame, start, stop) -> DataFrame:
        return found.where("total > 1").select("text_id", start.alias("from"), stop.alias("to"))

    at = F.col("start")
    inner = [stretches(found.where("times = 1"), at + F.col("low"), at + F.col("high") + (width - 1)) for found in (runs, strings)]
    return (stretches(known, at, at + F.col("length")).unionByName(inner[0]).unionByName(inner[1])
            .unionByName(corpus.select("text_id", F.inline(F.arrays_zip("from", "to"))))
            .groupBy("text_id").agg(F.collect_list(F.struct("from", "to")).alias("stretches")))


def _joined(pieces: list[bytes]) -> bytes:
    """The pieces with a line break wherever words would run into each other."""
    out = pieces[:1]
    for before, piece in zip(pieces, pieces[1:]):
        out += [piece] if before[-1:].isspace() or piece[:1].isspace() else [b"\n", piece]
    return b"".join(out)


def _to_words(text: bytes, start: int, stop: int) -> tuple[int, int]:
    """A stretch without the parts of words at its ends; if it has no white space, without parts of characters."""
    first = SPACE.search(text, start, stop)
    if first is None:
        while start < stop and text[start] & 0xC0 == 0x80:
            start += 1
        while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
            stop -= 1
        return start, stop
    if start and not text[start - 1:start].isspace():
        start = first.start()
    if stop < len(text) and not text[stop:stop + 1].isspace():
        stop = 1 + max(text.rfind(space, start, stop) for space in SPACES)
    return start, stop


def _kept(batch: pa.RecordBatch, whole_words: bool, min_words: int) -> list[list]:
    out: list[list] = [[], [], [], []]
    for text, found in zip(texts(batch, "text"), batch["stretches"].to_pylist()):
        starts, stops = merged(np.array([s["from"] for s in found or []], np.int64), np.array([s["to"] for s in found or []], np.int64))
        if whole_words:
            cuts = [_to_words(text, a, b) for a, b in zip(starts.tolist(), stops.tolist())]
            cuts = [(a, b) for a, b in cuts if b > a and (not min_words or len(text[a:b].split()) >= min_words)]
        else:
            cuts = list(zip(starts.tolist(), stops.tolist()))
        edges = [0, *(edge for cut in cuts for edge in cut), len(text)]
        pieces = [text[a:b] for a, b in zip(edges[::2], edges[1::2]) if b > a]
        kept = _joined(pieces) if whole_words else b"".join(pieces)
        for column, value in zip(out, (len(text), len(text) - sum(map(len, pieces)), len(cuts), kept)):
            column.append(value)
    return out


def without_repeats(docs: DataFrame, width: int = WIDTH, whole_words: bool = False, min_words: int = 0) -> DataFrame:
    """``(row, text_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    ``row`` holds the other columns, ``kept`` the bytes that stay, joined; ``n_spans``
    counts the stretches cut out. With ``whole_words`` words of which only a part is repeated
    stay, as do stretches of fewer than ``min_words`` words, and a line break parts words that
    a cut would join. A null text is empty and has a null ``text_id``. Texts shorter than
    ``width`` bytes stay as they are; a longer text that stands in several rows is removed
    from each.
    """
    keyed = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text")).alias("row"), F.unhex(F.md5("text")).alias("text_id"), "text")
    found = repeated_stretches(keyed.select("text_id", "text"), width, width * GRAM // WIDTH).checkpoint()
    parts = sifted(keyed, "text_id", found)
    whole = parts.where("not likely").select("row", "text_id", "text", F.lit(None).cast(found.schema["stretches"].dataType).alias("stretches"))
    joined = parts.where("likely").join(found, "text_id", "left").select("row", "text_id", "text", "stretches")
    return add_columns(whole.unionByName(joined), "text",
                       "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", lambda batch: _kept(batch, whole_words, min_words)).drop("stretches")


def cut_repeats(docs: DataFrame, min_words: int = PASSAGE_WORDS, width: int = PASSAGE_BYTES) -> DataFrame:
    """``docs`` without passages of ``min_words`` words or more that stand elsewhere as well.

    Passages are found by their bytes, so ``width`` must not exceed the shortest of them.
    ``n_chars``, if there, is counted anew. Documents of which nothing is left are dropped;
    those that were empty before stay.
    """
    cut = without_repeats(docs, width, True, min_words).where("n_removed < n_bytes or n_bytes = 0")
    text = F.when(F.col("text_id").isNotNull(), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(text).cast("bigint")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return cut.select(*((changed[c] if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document of the folder's ``documents`` table."""
    cut = without_repeats(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
