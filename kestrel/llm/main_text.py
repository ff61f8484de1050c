"""Main text of web pages by boosted trees over page elements.

Every block element of a page gets a probability that it holds main text. Elements are
then decoded as a hierarchy: an element may only be kept inside kept ones, and of all such
choices the most probable one is taken, so a paragraph never survives in a menu and an
article never loses its parents.

The trees are trained on the pages themselves. Pages that mark their article by its tag
show what is main text and what is not; each of them is also rebuilt in other layouts,
with its own words in menus, side columns, notices, forms and comments, so that the
classifier does not depend on one site's markup.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.page_tree import PURPOSES, Element, features, parse
from kestrel.llm.rows import add_columns, packed, texts
from kestrel.session import ensure_checkpoint_dir
from kestrel.sources.tables import table_path

TRAINING_PAGES = 200  # pages that the trees are fitted on, at most
LAYOUTS = 8  # further layouts of each of them
TREES, DEPTH = 20, 5

# Elements of the rebuilt layouts: the tag that says what it is, if there is one.
SEMANTIC = {"menu": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form"}


def _block(rng: random.Random, purpose: str, inner: str) -> str:
    """``inner`` in an element that tells its purpose by tag, class or id."""
    if purpose in SEMANTIC and rng.random() < 0.4:
        return f"<{SEMANTIC[purpose]}>{inner}</{SEMANTIC[purpose]}>"
    name = rng.choice(PURPOSES[purpose].split())
    name = rng.choice((name, f"{name}-{rng.choice(('box', 'area', 'wrap', 'inner', 'list'))}", f"site-{name}"))
    return f"<{(tag := rng.choice(('div', 'div', 'section')))} {rng.choice(('class', 'id'))}=\"{name}\">{inner}</{tag}>"


def _main_block(rng: random.Random, tag: str, text: str) -> str:
    """An article block as it is, or as a list, a quotation, or a heading and the rest."""
    form, sentences = rng.random(), text.split(". ")
    if tag == "p" and form < 0.12:
        return "<ul>" + "".join(f"<li data-main>{escape(s)}</li>" for s in sentences) + "</ul>"
    if tag == "p" and form < 0.3:
        heading = " ".join(sentences[0].split()[:rng.randint(1, 10)])
        return f"<h{(n := rng.randint(1, 4))} data-main>{escape(heading)}</h{n}>" + "".join(f"<p data-main>{escape(s)}</p>" for s in sentences[1:])
    if tag == "p" and form < 0.4:
        tag = rng.choice(("blockquote", "div"))
    return f"<{tag} data-main>{escape(text)}</{tag}>"


def relaid(blocks: list[tuple[str, str]], rng: random.Random) -> str:
    """A page with the given article blocks ``(tag, text)`` in a made-up layout; main text is marked ``data-main``."""
    words = " ".join(t for _, t in blocks).split() or ["-"]

    def some(low: int, high: int) -> str:
        start = rng.randrange(len(words))
        return escape(" ".join(words[start:start + rng.randint(low, high)]))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{some(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def paragraphs(n: int, low: int, high: int) -> str:
        return "".join(f"<p>{some(low, high)}</p>" if rng.random() < 0.7 else f"<div>{some(low, high)}</div>" for _ in range(n))

    make = {
        "menu": lambda: links(rng.randint(2, 9)), "head": lambda: rng.choice((some(1, 6), f"<h1>{some(1, 4)}</h1>", links(3))),
        "foot": lambda: "&copy; " + some(3, 20) + rng.choice(("", links(3))), "side": lambda: f"<h3>{some(1, 4)}</h3>" + rng.choice((links(5), paragraphs(2, 5, 40))),
        "notice": lambda: paragraphs(1, 4, 30), "advert": lambda: rng.choice((some(3, 25), paragraphs(1, 3, 25))),
        "form": lambda: f"<label>{some(1, 3)}</label><input><p>{some(1, 8)}</p>", "share": lambda: links(3),
        "comment": lambda: f"<h3>{some(1, 3)}</h3>" + "".join(f"<div>{paragraphs(rng.randint(1, 2), 3, 60)}</div>" for _ in range(rng.randint(1, 6))),
    }
    extra = {p: _block(rng, p, f()) for p, f in make.items() if rng.random() < 0.6}
    if rng.random() < 0.4:  # short articles, too
        blocks = blocks[:rng.randint(1, 4)]
    parts = [_main_block(rng, t, x) for t, x in blocks]
    for purpose in ("share", "advert", "notice", "side"):  # some of these stand in the midst of an article
        if purpose in extra and rng.random() < 0.4:
            parts.insert(rng.randint(1, len(parts)), extra.pop(purpose))
    body = "".join(parts)
    article = body if rng.random() < 0.15 else f"<div>{body}</div>" if rng.random() < 0.3 else _block(rng, "main", body)
    before = [extra.pop(p) for p in ("notice", "head", "menu", "advert", "side", "form") if p in extra and rng.random() < 0.7]
    page = "".join(before) + article + "".join(rng.sample(list(extra.values()), len(extra)))
    return f"<body>{f'<div>{page}</div>' if rng.random() < 0.5 else page}</body>"


def _examples(html: str, page_id: int) -> Iterator[list[Element]]:
    """The page and its further layouts; nothing for pages that do not mark their article."""
    elements = parse(html)
    blocks = [("h1" if elements[e.parent].tag == "h1" else "p", e.text) for e in elements if e.main and e.text]
    if not blocks:
        return
    yield elements
    rng = random.Random(page_id)
    for _ in range(LAYOUTS):
        yield parse(relaid(blocks, rng))


def _holds_main(elements: list[Element]) -> np.ndarray:
    """Whether there is main text in an element or below it."""
    found = np.array([e.main and bool(e.text) for e in elements])
    for i in range(len(elements) - 1, 0, -1):
        found[elements[i].parent] |= found[i]
    return found


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: per node its feature, threshold, children and value; a leaf is its own child."""

    nodes: np.ndarray
    children: np.ndarray
    roots: list[int]
    weights: list[float]

    @staticmethod
    def of(model: GBTClassificationModel) -> Trees:
        nodes, children, roots = [], [], []

        def read(lines: Iterator[str]) -> int:
            line, at = next(lines).strip(), len(nodes)
            nodes.append([0.0, 0.0, 0.0])
            children.append([at, at])
            if line.startswith("Predict"):
                nodes[at][2] = float(line.split(":")[1])
            else:
                feature, limit = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
                nodes[at][:2] = float(feature), float(limit)
                left = read(lines)
                next(lines)  # the matching "Else"
                children[at] = [left, read(lines)]
            return at

        for tree in model.trees:
            roots.append(read(iter(tree.toDebugString.strip().split("\n")[1:])))
        return Trees(np.array(nodes), np.array(children), roots, list(model.treeWeights))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root, weight in zip(self.roots, self.weights):
            at = np.full(len(x), root)
            for _ in range(DEPTH):
                at = self.children[at, (x[rows, self.nodes[at, 0].astype(np.int64)] > self.nodes[at, 1]).astype(np.int64)]
            total += weight * self.nodes[at, 2]
        return 2 * total


def decode(elements: list[Element], log_odds: np.ndarray) -> list[bool]:
    """The most probable choice of elements in which every kept element lies in kept ones."""
    keep = -np.logaddexp(0, -log_odds)
    drop = -np.logaddexp(0, log_odds)
    kept, dropped = keep.tolist(), drop.tolist()  # best totals of each subtree, by what happens to its root
    for i in range(len(elements) - 1, 0, -1):
        p = elements[i].parent
        kept[p] += max(kept[i], dropped[i])
        dropped[p] += dropped[i]
    out = [True] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        out[i] = out[e.parent] and kept[i] > dropped[i]
    return out


def fit_trees(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> Trees | None:
    """Fit on at most ``training_pages`` pages, chosen by a hash of their id; ``None`` if none marks its article."""
    ensure_checkpoint_dir(pages.sparkSession)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for page_id, html in zip(frame["page_id"], frame["html"]):
                for elements in _examples(html, int(page_id)):
                    yield pd.DataFrame({"features": list(features(elements)), "label": _holds_main(elements).astype(float)})

    # Only hashes are sorted; the few pages chosen by them are read afterwards.
    marked = pages.where("page_id is not null and html rlike '(?i)<(article|main)[ >]'").select("page_id", "html", F.xxhash64("page_id").alias("a"), F.xxhash64("html").alias("b"))
    picked = marked.select("a", "b").distinct().orderBy("a", "b").limit(training_pages)
    chosen = marked.join(F.broadcast(picked), ["a", "b"]).dropDuplicates(["a", "b"]).select("page_id", "html")
    examples = chosen.repartition(8).mapInPandas(rows, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label").checkpoint()
    if examples.select("label").distinct().count() < 2:
        return None
    return Trees.of(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(examples))


def main_text(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """``(row, text)``: the kept blocks of every page, one a line.

    White space within a block is one space. A null page is empty, and broken markup never
    fails the job. Without trees all blocks are kept. Pages of any length are read whole;
    repeated rows give repeated rows.
    """
    def compute(batch: pa.RecordBatch) -> list[list[str]]:
        trees_of = [parse(t.decode()) for t in texts(batch, "html")]
        if trees is None:
            return [["\n".join(e.text for e in elements if e.text) for elements in trees_of]]
        odds = trees.log_odds(np.concatenate([features(elements) for elements in trees_of]))
        ends = np.cumsum([0, *map(len, trees_of)])
        return [["\n".join(e.text for e, keep in zip(elements, decode(elements, odds[a:b])) if keep and e.text)
                 for elements, a, b in zip(trees_of, ends, ends[1:])]]

    return add_columns(packed(pages, html="html"), "html", "text string", compute)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder's ``pages`` table."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    found = main_text(pages.select("page_id", "url", "html"), fit_trees(pages))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))
