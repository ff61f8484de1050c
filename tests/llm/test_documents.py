"""Document operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import benchmark_overlap, near_copies, quality, repeated_text, source_mix, text_digests, toxicity

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, slot string, simhash string"
WORDS = "ab cde fgh éa ij klm nop qrs tu vwx yz one two six".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", ",", ".")) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near-copies, shared passages, a long periodic text, empty and null texts."""
    rng = random.Random(3)
    shared, out = prose(rng, 130), [None, "", " ", "x", "é" * 900, "ab " * 700]
    for i in range(40):
        own = prose(rng, rng.randint(1, 300))
        out += [own, own + " " + shared + f" {i}", own] if i % 3 else [own, own.replace("one", "two", 1)]
    return out


@pytest.fixture(scope="module")
def docs(table, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return table([*rows, rows[8], (None, None, None, None, None, None, None), (None, texts[9], None, None, None, None, None)], DOCUMENTS)


@pytest.fixture(scope="module")
def none(table):
    return table([], DOCUMENTS)


def test_repeated_text_equals_brute_force(docs, none):
    width = repeated_text.WIDTH
    rows = docs.collect()
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i:i + width] for t in data for i in range(len(t) - width + 1))
    want = []
    for r, t in zip(rows, data):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone[i:i + width] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((r.doc_id, len(t), len(t) - len(kept), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    got = [(r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeated_text.without_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    cut = repeated_text.cut_repeats(docs, 0, width)
    assert cut.columns == docs.columns
    assert all(r.text is None or r.n_chars == len(r.text) for r in cut.collect() if r.n_chars is not None)
    assert repeated_text.cut_repeats(none).count() == 0


def test_shared_passages_of_over_fifty_words_are_cut(table):
    rng = random.Random(14)
    words = [f"w{i}" for i in range(1000, 9999)]

    def own(n):
        return " ".join(rng.choice(words) for _ in range(n))

    long, short = own(51), own(45)
    assert 240 <= len(long) < repeated_text.WIDTH
    rows = [(i, f"{own(30)} {long if i % 4 == 0 else short if i % 4 == 1 else own(9)} {own(30)}", 0) for i in range(24)]
    got = {r.doc_id: r for r in repeated_text.cut_repeats(table(rows, "doc_id bigint, text string, n_chars bigint")).collect()}
    for i, text, _ in rows:
        if i % 4 == 0:
            before, after = text.split(long)
            assert got[i].text.split() == before.split() + after.split() and got[i].n_chars == len(got[i].text)
        else:
            assert got[i].text == text


def test_near_copies_equal_brute_force(docs, none):
    got = near_copies.near_copy_groups(docs).collect()
    codes = sorted({r.simhash for r in got})
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for i, a in enumerate(codes):
        for b in codes[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= near_copies.MAX_BITS:
                root[find(a)] = find(b)
    first = {}
    for r in got:
        if r.doc_id is not None:
            first[find(r.simhash)] = min(r.doc_id, first.get(find(r.simhash), r.doc_id))
    assert len(got) == docs.count()
    assert all(r.component_id == first.get(find(r.simhash)) for r in got)
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert near_copies.keep_one_of_each(none).count() == 0


def test_groups_that_share_an_id_keep_a_document_each(table):
    rng = random.Random(12)
    one, two, three = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(600)) for _ in range(3))
    near = next(t for i in range(1000) if 0 < (near_copies.simhash((t := f"{three} {i} more words").encode()) ^ near_copies.simhash(three.encode())).bit_count() <= 3)
    docs = table([(1, one), (2, one), (1, two), (3, two), (None, three), (None, near)], "doc_id bigint, text string")
    kept = near_copies.keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text in (three, near)) for r in kept) == [(0, True), (1, False), (1, False)]
    assert {one, two} < {r.text for r in kept}


def test_links_find_every_close_pair(table):
    rng = random.Random(1)
    codes = set()
    for _ in range(60):
        code = rng.getrandbits(64)
        codes |= {code, *(code ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(3))}
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {(r.u, r.v) for r in near_copies.links(table([(c,) for c in signed], "simhash bigint")).collect()} == want


def test_benchmark_hits_equal_brute_force(docs, none, table, texts):
    items = table([(1, texts[6]), (2, "Qrs"), (2, texts[8][:200]), (3, None), (None, "éa éa"), (4, "")], "item_id bigint, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = {}
    for r in items.collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add("" if r.item_id is None else str(r.item_id))
    want = []
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        want.append((r.doc_id, len(w), len(hit), sorted(found)))
    for limit in (benchmark_overlap.PATTERN_BYTES, 50):  # in one block, and in several
        hits = benchmark_overlap.benchmark_hits(docs, items, pattern_bytes=limit)
        got = hits.select("row.doc_id", "n_words", benchmark_overlap._n_hit("stretches").alias("n_hit"), "items").collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got), key=repr) == sorted(want, key=repr)
    assert benchmark_overlap.without_benchmark(docs, items.limit(0)).count() == docs.count()
    assert benchmark_overlap.without_benchmark(none, items).columns == docs.columns


def test_severity_follows_marked_words(table, docs, none):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        marks = rng.sample(("grr", "hiss", "boo", "pfui"), rng.randint(1, 4)) if i % 8 == 0 else []
        body = prose(rng, rng.randint(5, 80)).split(" ") + marks
        rng.shuffle(body)
        rows.append((i, " ".join(body), bool(marks)))
    labelled = table([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = table([(i, int(bad)) for i, _, bad in rows if i % 2 == 0] + [(None, 1), (1, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(labelled, labels)
    assert model.thresholds == sorted(model.thresholds)
    graded = {r.row.doc_id: r for r in toxicity.severities(labelled, model).collect()}
    assert sum(graded[i].toxic == bad for i, _, bad in rows) >= 0.98 * len(rows)
    assert toxicity.severities(docs, model).count() == docs.count()
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.without_toxic(none, labels).count() == 0


def test_rare_marking_words_count(table):
    rng = random.Random(8)
    lexicon = [f"grr{i}" for i in range(40)]  # each in 2.5 % of the toxic documents
    rows = [(i, f"{prose(rng, 30)} {lexicon[i // 4 % 40] if i % 4 == 0 else ''}") for i in range(1600)]
    docs = table([*rows, *((1600 + i, f"hiss {w}") for i, w in enumerate(lexicon))], "doc_id bigint, text string")
    labels = table([(i, int(i % 4 == 0)) for i in range(1600)], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert set(model.weights) == {w.encode() for w in lexicon}
    assert {r.row.doc_id for r in toxicity.severities(docs, model).where("toxic").collect()} == {*range(0, 1600, 4), *range(1600, 1640)}


def test_copies_give_words_no_evidence(table):
    rng = random.Random(10)
    copied = prose(rng, 30) + " harmless"
    docs = table([(i, copied if i < 50 else f"{prose(rng, 30)} {'grr' if i % 4 == 0 else ''}") for i in range(400)], "doc_id bigint, text string")
    labels = table([(i, int(i < 50 or i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    assert set(toxicity.fit_severity(docs, labels).weights) == {b"grr"}


def test_nothing_is_toxic_without_marking_words(table):
    rng = random.Random(6)
    docs = table([(i, prose(rng, 40)) for i in range(60)], "doc_id bigint, text string")
    labels = table([(i, int(i % 10 == 0)) for i in range(60)], "doc_id bigint, toxic int")
    assert toxicity.fit_severity(docs, labels).weights == {}
    assert toxicity.without_toxic(docs, labels).count() == 60


def test_texts_without_marking_words_are_never_toxic():
    severity, toxic = np.array([0.5] * 9 + [1.5]), np.array([True] * 8 + [False, True])
    assert 0.5 < toxicity.best_cut(severity, toxic, 0.5) < 1.5
    assert toxicity.best_cut(severity[:9], toxic[:9], 0.5) > 0.5


def test_quality_on_unseen_documents(table, docs, none):
    rng = random.Random(7)
    rows = [(i, prose(rng, 60) if i % 4 else "!!! ".join(rng.choice(WORDS).upper() for _ in range(60)), f"s{i % 5}", "en") for i in range(400)]
    own = table(rows, "doc_id bigint, text string, source string, lang string")
    labels = table([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    seen = quality.described(own)
    kept = {r.doc_id: r.keep for r in quality.scored(seen, quality.fit_quality(seen, labels)).collect()}
    assert sum(kept[i] == (i % 4 > 0) for i in range(200, 400)) >= 196
    for odd in (docs, none):
        assert quality.scored(quality.described(odd), quality.fit_quality(quality.described(odd), labels.limit(0))).count() == odd.count()


def test_classifiers_learn_from_documents_without_labels(table):
    """A source that no labelled document has: the page classifier only knows it from what the other one hands on."""
    rng = random.Random(8)
    rows = [(i, prose(rng, 60) if i % 2 else "!!! ".join(rng.choice(WORDS).upper() for _ in range(60)), ("good" if i % 2 else "bad") + ("" if i < 300 else " new"), "en") for i in range(3000)]
    seen = quality.described(table(rows, "doc_id bigint, text string, source string, lang string")).checkpoint()
    model = quality.fit_quality(seen, table([(i, i % 2) for i in range(300)], "doc_id bigint, quality int"))
    good, bad = (model.views[1].log_odds(np.array(quality.page(name, "en", 400))) for name in ("good new", "bad new"))
    assert good - bad > 1


def test_digests_follow_id_order(table, none, texts):
    rng = random.Random(9)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in text_digests.compared(table(rng.sample(rows, len(rows)), "doc_id bigint, text string")).collect()}
    marks = {}
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        t, after = t or "", after or ""
        cut = len(t) // 4
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - cut] + after[:cut]).encode()).hexdigest()
        assert marks.setdefault(t, got[i].fingerprint) == got[i].fingerprint
        if t == after:
            assert got[i].near_next == 1
    long = [r for r in got.values() if r.n_chars > 600 and r.near_next < 1]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.2
    assert text_digests.compared(none).count() == 0
    assert text_digests.compared(table([(None, None), (None, "a")], "doc_id bigint, text string")).count() == 2


def test_mix_stays_within_a_block_of_its_targets(docs, none, table):
    rows = table([(i, "big" if i % 3 else f"s{i % 9}") for i in range(3000)], "doc_id bigint, source string")
    weights = {"big": 5.0, "s0": 3.0, "s3": 1.0, "s6": 1.0}
    placed = sorted(source_mix.mix_sources(rows, weights).collect(), key=lambda r: (r.slot, r.place))
    assert len(placed) == 3000 == len({(r.slot, r.place) for r in placed})
    seen, blocks = Counter(), {r.slot: r.source for r in placed if r.on_target}
    assert sorted(blocks) == list(range(len(blocks))) and len(blocks) > 30
    for slot, source in sorted(blocks.items()):
        seen[source] += 1
        assert all(abs(seen[s] - (slot + 1) * w / 10) < 1 for s, w in weights.items())
    mixed = source_mix.mix_sources(docs)
    assert mixed.count() == docs.count() and mixed.columns.count("slot") == 1
    assert source_mix.mix_sources(none).count() == 0


def test_schedule_keeps_to_its_targets_at_any_length():
    weights = [1 / 3, *(0.1234567 / (i + 2) for i in range(18)), 2e-5]
    slots, run_out = source_mix.schedule(weights, [int(120_000 * w / sum(weights)) + 1 for w in weights])
    assert run_out > 100_000
    for w, own in zip(weights, slots):
        due, own = w / sum(weights), np.array([s for s in own if s < run_out])
        n = np.arange(len(own))
        assert (np.abs(n - own * due) < 1 + 1e-6).all() and (np.abs(n + 1 - (own + 1) * due) < 1 + 1e-6).all()
    every = np.concatenate(slots)
    assert len(np.unique(every)) == len(every)


def test_sources_without_a_queue_keep_their_weights(table):
    rows = table([(i, "big" if i % 2 else f"s{i % 6}") for i in range(6000)], "doc_id bigint, source string")
    weights = {"big": 10.0, "s0": 6.0, "s2": 3.0, "s4": 1.0}  # s0, s2 and s4 have the same number of documents
    placed = source_mix.mixed(rows, weights, largest_sources=1).select("row.*", "slot", "place", "on_target").collect()
    assert len(placed) == 6000 == len({(r.slot, r.place) for r in placed})
    seen, n = Counter(), 0
    for r in sorted((r for r in placed if r.on_target), key=lambda r: (r.slot, r.place)):
        seen[r.source] += 1
        n += 1
        assert all(abs(seen[s] - n * w / 20) <= source_mix.BLOCK_DOCUMENTS for s, w in weights.items())
    assert 3000 < n < 3500 and 950 < seen["s0"] <= 1000
