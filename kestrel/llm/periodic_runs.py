"""Stretches of a text whose words repeat with a period.

A run is a stretch of words that has a smallest period ``q`` (words ``q`` apart are
identical), holds at least ``3 * q`` words and cannot be made longer on either side.

Runs are found with string synchronising sets, one for each scale ``t`` = 4, 8, 16 and so
on. A position belongs to the set of its scale when the smallest hash of the ``t``-word
strings that start within the next ``t`` words is the first or the last of them. That
depends on the next ``2 * t`` words only, so a run's positions recur with its period, and two
neighbouring positions with equal words behind them propose that period. Strings that are
themselves highly periodic are left out of the choice; they lie in runs of much smaller
periods, which earlier scales have found. Periods below 8 are found by comparing the words
with themselves a few places on. Every proposal is checked and extended word by word.

The documents of a slice are laid end to end with a word of its own between them, so one
pass over arrays serves them all and no run crosses a border.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrays import chained, mixed, sliding_min
from kestrel.llm.rows import add_columns

MIN_WORDS = 24
REPEATS = 3
FIRST_SCALE = 4


def _short_periods(words: np.ndarray, below: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs whose period is less than ``below``."""
    found, seen = [np.zeros((0, 3), np.int64)], np.zeros(0, np.int64)
    for period in range(1, min(below, len(words))):
        same = np.concatenate(([False], words[:-period] == words[period:], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        place = start * (len(words) + 1) + length
        new = (length >= REPEATS * period) & ~np.isin(place, seen)  # a smaller period has the same stretch
        seen = np.concatenate((seen, place[new]))
        found.append(np.column_stack((start, length, np.full(len(start), period)))[new])
    return np.concatenate(found)


def _matching(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal the word ``period`` places later."""
    total, size = 0, 64
    while True:
        low, high = (at + total, min(at + total + size, len(words) - period)) if step > 0 else (max(at - total - size + 1, 0), at - total + 1)
        if low >= high:
            return total
        differ = (words[low:high] != words[low + period:high + period])[::step]
        first = int(differ.argmax())
        if differ[first]:
            return total + first
        total, size = total + high - low, size * 4


def _proposed(names: np.ndarray, places: np.ndarray, low: int, high: int, context: int) -> np.ndarray:
    """Rows ``place, period`` from neighbouring places with equal names; one for each stretch they cover together."""
    order = np.argsort(names, kind="stable")
    names, places = names[order], places[order]
    period = places[1:] - places[:-1]
    fits = (names[1:] == names[:-1]) & (period >= low) & (period < high)
    place, period = places[:-1][fits], period[fits]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    first = np.concatenate(([True], (period[1:] != period[:-1]) | (place[1:] - place[:-1] > context)))[:len(place)]
    return np.column_stack((place[first], period[first]))


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in an array of word numbers, by start and period.

    ``longest`` is the length of the longest stretch that can hold a run.
    """
    longest = len(words) if longest is None else longest
    runs = _short_periods(words, 2 * FIRST_SCALE)
    scale, name = FIRST_SCALE, mixed(words.astype(np.uint64))
    for width in (1, 2):
        name = chained(name[:-width], name[width:])
    while 2 * REPEATS * scale <= longest:
        double = chained(name[:-scale], name[scale:])
        # Strings of this length within a run of a third of it or less take no part in the choice.
        tight = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] >= scale)]
        cover = np.zeros(len(name) + 1, np.int64)
        np.add.at(cover, tight[:, 0], 1)
        np.add.at(cover, tight[:, 0] + tight[:, 1] - scale + 1, -1)
        nothing = np.iinfo(np.uint64).max
        rank = np.where(np.cumsum(cover[:-1]) > 0, nothing, name)
        least = sliding_min(rank, scale + 1)
        places = np.flatnonzero((least != nothing) & ((least == rank[:-scale]) | (least == rank[scale:])))
        found = []
        for context, ahead, low, high in ((3 * scale, name, 2 * scale, 3 * scale), (4 * scale, double, 3 * scale, 4 * scale)):
            here = places[places + context <= len(words)]
            for place, period in _proposed(chained(double[here], ahead[here + 2 * scale]), here, low, high, context).tolist():
                before = _matching(words, place - 1, period, -1)
                length = before + _matching(words, place, period, 1) + period
                if length >= REPEATS * period:
                    found.append((place - before, length, period))
        if found:
            runs = np.concatenate((runs, np.unique(np.array(found, np.int64), axis=0)))
        scale, name = 2 * scale, double
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _periodic(batch: pa.RecordBatch, min_words: int) -> list[pa.Array]:
    """For each text: its number of words, starts, lengths and periods of its runs, and its words without the repeats."""
    split = pc.ascii_split_whitespace(pc.fill_null(batch["text"].cast(pa.string()), ""))
    flat, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(pc.binary_length(flat), 0)  # white space at the ends leaves empty words
    flat, owner = flat.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    counts = np.bincount(owner, minlength=batch.num_rows)
    ends = np.cumsum(counts)
    words = np.full(len(flat) + batch.num_rows, -1, np.int64)
    at = np.arange(len(flat)) + owner
    words[at] = flat.dictionary_encode().indices.to_numpy()
    words[ends + np.arange(batch.num_rows)] = -1 - np.arange(batch.num_rows)

    runs = find_runs(words, int(counts.max(initial=0)))
    runs = runs[runs[:, 1] >= min_words]
    start, length, period = runs.T
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    stays = np.cumsum(repeats)[at] == 0
    of = np.searchsorted(ends + np.arange(batch.num_rows), start, side="right")
    run_ends = np.cumsum([0, *np.bincount(of, minlength=batch.num_rows)])
    firsts = ends - counts + np.arange(batch.num_rows)

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), pa.array(values))

    kept_ends = np.cumsum([0, *np.bincount(owner[stays], minlength=batch.num_rows)])
    kept = pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), flat.filter(pa.array(stays)))
    return [pa.array(counts, pa.int64()), lists(start - firsts[of]), lists(length), lists(period), pc.binary_join(kept, " ")]


def with_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(row, n_words, runs, collapsed)`` for every document of ``docs``.

    ``row`` holds the given columns but ``text``, ``runs`` the runs of at least ``min_words``
    words as structs ``start, length, period`` by start and period, and ``collapsed`` the text
    with each run cut to its first period and single spaces between the words. Words are
    separated by ASCII white space. A null or empty text has no words, no runs and an empty
    ``collapsed``. Texts of any length are read whole; repeated rows give repeated rows.
    """
    others = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text"))
    found = add_columns(docs.select(others.alias("row"), "text"), "text", "n_words bigint, start array<bigint>, length array<bigint>, period array<bigint>, collapsed string",
                        lambda batch: _periodic(batch, min_words))
    return found.select("row", "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each document with its number of runs, its strongest run and digests of the outcome.

    The strongest run has the most repetitions, ``length / period``; of equal ones the first,
    then the one with the smallest period. ``exponent_milli`` is that number in thousandths,
    rounded down. ``runs_sha256`` covers a line ``start,length,period`` for every run,
    ``collapsed_sha256`` the text without its repeats. Documents without runs have nulls for
    the strongest one.
    """
    found = with_periodic_runs(docs.select("doc_id", "text"), min_words)
    strongest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", strongest).select(
        "row.doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
