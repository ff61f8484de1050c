"""Periodic runs, spelling variants and near-duplicates against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import near_duplicates, periodic_runs, spelling_variants

ODD = "doc_id bigint, text string, runs string, node string, start bigint, `row` string, `a.b` int"


@pytest.fixture(scope="module")
def odd_docs(table):
    """Null, empty and repeated texts and ids, in a table whose other columns are named like results."""
    texts = [None, "", " \t ", "x", "a b " * 20, "a b " * 20, "é é ß", "one two three four five six"]
    rows = [(i if i % 3 else None, t, "r", "n", 1, None, 2) for i, t in enumerate(texts)]
    return table([*rows, *rows[4:]], ODD)


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= 2 * period:
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def periodic_words(rng, limit):
    """Words with runs of many periods, also runs within the periods of others."""
    words = []
    while len(words) < limit:
        unit = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.choice((1, 2, 3, 5, 8, 13, 24, 40, 75)))]
        if rng.random() < 0.5:
            unit = [0] * rng.randint(1, 60) + [1] * rng.randint(1, 3)
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 4) + [2]
        words += (unit * 6)[:int(len(unit) * rng.uniform(1, 5))] + [rng.randrange(50) for _ in range(rng.randint(0, 4))]
    return words[:limit]


def test_runs_of_word_numbers_equal_brute_force():
    rng = random.Random(4)
    for _ in range(150):
        words = periodic_words(rng, rng.randint(0, 700))
        assert sorted(map(tuple, periodic_runs.find_runs(np.array(words, np.int64)).tolist())) == brute_runs(words)


def test_run_report_equals_brute_force(table):
    rng = random.Random(5)
    texts = [rng.choice((" ", "\n", " \t")).join(f"w{w}" for w in periodic_words(rng, rng.randint(0, 400))) for _ in range(60)]
    texts += [f" {texts[0]} ", None, "", "a " * 23, "a " * 24, "a a b " * 30_000]
    got = {r.doc_id: r for r in periodic_runs.run_report(table(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = sorted((r for r in brute_runs(words) if r[1] >= 24), key=lambda r: (r[0], r[2]))
        repeats = {w for s, n, p in runs for w in range(s + p, s + n)}
        kept = " ".join(w for at, w in enumerate(words) if at not in repeats)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        want = (i, len(runs), *top, 1000 * top[1] // top[2] if runs else None, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
        assert tuple(got[i]) == want
    assert tuple(got[len(texts) - 1])[1:6] == (1, 0, 90_000, 3, 30_000_000)


def test_runs_keep_other_columns(odd_docs):
    found = periodic_runs.with_periodic_runs(odd_docs)
    assert found.count() == 12 and found.select("row.runs", "row.`a.b`").distinct().count() == 1
    assert {r.collapsed for r in found.where("size(runs) > 0").collect()} == {"a b"}
    assert periodic_runs.run_report(odd_docs.limit(0)).count() == 0


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def test_spelling_variants_equal_brute_force(table):
    rng = random.Random(6)
    letters = "abé"
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(6, 9))) for _ in range(40)]
    counts = Counter({w: rng.choice((5, 30, 200)) for w in base})
    for word in base:
        for near in rng.sample(sorted(edits(word, letters)), 8):
            counts[near] += rng.randint(1, 9)
    counts |= {"aaabbbabab": 900, "aaabbbabaé": 90, "aaabbbabéé": 9}  # a misspelling of a misspelling
    stream = [w.upper() if rng.random() < 0.1 and "é" not in w else w for w in counts.elements()]
    rng.shuffle(stream)
    docs = table([(i, rng.choice((" ", "1", "-")).join(stream[i:i + 40])) for i in range(0, len(stream), 40)] + [(None, None), (1, "")], "doc_id bigint, text string")

    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: (edits(w, letters) - {w}) & known.keys() for w in known}
    form = {w: min(near[w], key=lambda x: (-known[x], x), default=None) for w in known}
    form = {w: f if f and known[f] >= 5 * known[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling_variants.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert got == {(w, n, len(near[w]), form[w], known.get(form[w]), root(w)) for w, n in known.items()}
    assert any(form[f] for f in form.values() if f), "a chain of forms is part of the test"


def test_words_that_share_little_more_than_a_bigram_are_not_compared():
    rng = random.Random(7)
    words = sorted({"qz" + "".join(rng.choice("abcdefgh") for _ in range(rng.randint(6, 8))) for _ in range(3000)})
    grams = Counter(w[i:i + 2] for w in words for i in range(len(w) - 1))
    ranks = {g: i for i, g in enumerate(["qz", *sorted(grams.keys() - {"qz"}, key=lambda g: (grams[g], g))])}
    rare = {w: spelling_variants.rare_grams(w, ranks) for w in words}
    holders = Counter(k for w in words for k in spelling_variants.held_keys(w, rare[w][0]))
    compared = sum(holders[k] for w in words for k, _, _ in spelling_variants.sought_keys(w, rare[w][1]))
    assert compared < 30 * len(words), "every word has the pivot qz at its start"


def test_spelling_variants_of_odd_tables(odd_docs):
    assert spelling_variants.spelling_variants(odd_docs).count() == 0
    assert spelling_variants.spelling_variants(odd_docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(odd_docs, min_length=3)


def shingle_set(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_groups(rows):
    sets = {shingle_set(t) for _, t in rows} - {frozenset()}
    root = {s: s for s in sets}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    ordered = sorted(sets, key=len)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if 100 * len(a & b) >= 85 * len(a | b):
                root[find(root[a])] = find(root[b])
    first = {}
    for i, t in rows:
        if i is not None and shingle_set(t):
            group = find(root[shingle_set(t)])
            first[group] = min(i, first.get(group, i))
    return sorted(((i, len(s), first.get(find(root[s])) if s else i) for i, t in rows for s in [shingle_set(t)]), key=repr)


def chains_of_copies(rng):
    """Texts edited again and again, so that ends of a chain are no longer similar, and exact copies."""
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(30, 400))]
        for _ in range(rng.randint(1, 15)):
            texts += [" ".join(words)] * rng.randint(1, 2)
            for _ in range(max(1, len(words) // rng.choice((70, 100, 300)))):
                words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
    return texts


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicates_equal_brute_force(table, block):
    rng = random.Random(7)
    texts = [*chains_of_copies(rng), None, None, "", "Some few words", "some FEW  words", "y " * 5000, "y " * 9000]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[0]), (None, None), (3, "an id that stands on another text as well")]
    rng.shuffle(rows)
    got = near_duplicates.near_duplicate_groups(table(rows, "doc_id bigint, text string"), block=block).collect()
    assert sorted(map(tuple, got), key=repr) == brute_groups(rows)


def test_near_duplicates_of_odd_tables(odd_docs):
    assert near_duplicates.near_duplicate_groups(odd_docs).count() == 12
    assert near_duplicates.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_bitmaps_never_rule_out_similar_sets():
    rng = np.random.default_rng(8)
    for size in (20, 300, 5000):
        one = rng.integers(0, 2**63, size, dtype=np.uint64)
        two = np.concatenate((one[size // 12:], rng.integers(0, 2**63, size // 15, dtype=np.uint64)))
        differ = np.bitwise_count((near_duplicates.parity_map(one) ^ near_duplicates.parity_map(two)).view(np.uint64)).sum()
        assert differ <= size // 12 + size // 15
