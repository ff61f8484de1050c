"""URL filters: many wildcard rules tried at once on every address.

A rule is a glob over the canonical address, which is host and path: ``*`` stands for any
characters but ``/``, ``**`` for any characters at all. All rules are packed into the bits
of a few 64-bit words, one bit for each state between two characters, and simulated
together by a Shift-And automaton: one step shifts every state to the next one if the
character allows it, and keeps the states that stand on a wildcard.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.rows import add_columns, packed
from kestrel.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
NO_RULE = "allow"  # the verdict on addresses that no rule fits


class GlobAutomaton:
    """Multiword Shift-And masks of a list of globs."""

    def __init__(self, globs: list[str]) -> None:
        parts = [re.findall(r"\*\*|\*|[^*]", g) for g in globs]
        self.alphabet = np.array(sorted({ord(c) for p in parts for c in p if c[0] != "*"} | {ord("/")}), np.uint32)
        sizes = [1 + sum(c[0] != "*" for c in p) for p in parts]
        words = -(-sum(sizes) // 64)
        others = len(self.alphabet)  # the class of all characters that no glob names
        self.enter = np.zeros((others + 1, words), np.uint64)
        self.stay = np.zeros((others + 1, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.final = np.cumsum(sizes) - 1
        for part, end, size in zip(parts, self.final.tolist(), sizes):
            bit = end - size + 1
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
            for c in part:
                if c[0] != "*":
                    bit += 1
                mask = np.uint64(1 << bit % 64)
                if c == "**":
                    self.stay[:, bit // 64] |= mask
                elif c == "*":
                    self.stay[np.append(self.alphabet, 0) != ord("/"), bit // 64] |= mask
                else:
                    self.enter[self.alphabet.searchsorted(ord(c)), bit // 64] |= mask

    def matches(self, addresses: list[str]) -> np.ndarray:
        """A row for each address: which globs fit all of it."""
        order = np.argsort([-len(a) for a in addresses], kind="stable")
        lengths = np.array([len(addresses[i]) for i in order], np.int64)
        codes = np.frombuffer("".join(addresses[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = np.minimum(self.alphabet.searchsorted(codes), len(self.alphabet) - 1)
        classes = np.where(self.alphabet[classes] == codes, classes, len(self.alphabet))
        starts = np.cumsum(lengths) - lengths
        states = np.tile(self.start, (len(addresses), 1))
        for at in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -at, side="left"))  # addresses that have a character here
            now, seen = states[:live], classes[starts[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:live] = (moved & self.enter[seen]) | (now & self.stay[seen])
        found = np.empty((len(addresses), len(self.final)), bool)
        found[order] = (states[:, self.final // 64] >> (self.final % 64).astype(np.uint64)) & np.uint64(1)
        return found


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged(pages: DataFrame, rules: tuple[Rule, ...] = RULES, no_rule: str = NO_RULE) -> DataFrame:
    """``(row, host, path, rule, verdict)`` for every page.

    Of the rules that fit, the longest decides, the first of them if several are as long.
    Where none fits, as on a null address, ``rule`` is null and the verdict ``no_rule``.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([g for r in ranked for g in r.globs]) if ranked else None

    def compute(batch: pa.RecordBatch) -> list[list]:
        if automaton is None:
            return [[None] * batch.num_rows, [no_rule] * batch.num_rows]
        fits = automaton.matches(batch["address"].to_pylist()).reshape(batch.num_rows, -1, 2).any(axis=2)
        best = np.where(fits.any(axis=1), fits.argmax(axis=1), -1).tolist()
        return [[ranked[i].name if i >= 0 else None for i in best], [ranked[i].verdict if i >= 0 else no_rule for i in best]]

    parts = packed(pages, host=host_of(F.col("url")), path=path_of(F.col("url")))
    return add_columns(parts.withColumn("address", F.concat("host", "path")), "address", "rule string, verdict string", compute)


def url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page of the folder's ``pages`` table."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    return judged(pages).select("row.page_id", "host", "path", "rule", "verdict")
