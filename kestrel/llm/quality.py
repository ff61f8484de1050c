"""Quality of documents by co-training two classifiers.

One classifier sees only a text's content, the other only what is known about the page:
its source, language and length. Both start from the labelled documents. In every round
each judges all other documents and hands those that it is surest about, with its own
verdict, to the other one as further training rows, as far as its verdicts are reliable on
labelled documents that it was not fitted on. At the end both are calibrated on held-out labels, and their
calibrated log-odds are combined by weights fitted there too.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.rows import add_columns, texts
from kestrel.session import ensure_checkpoint_dir
from kestrel.sources.tables import table_path

SAMPLE_ROWS = 20_000  # labelled rows that the classifiers are fitted on, about, and as many handed-on ones
ROUNDS = 4
HANDED_ON = 0.1  # share of all unlabelled documents that each classifier may label in a round
SEED = 7
RELIABLE = 0.95  # of a classifier's confident verdicts that must be right on held-out labels
VIEWS = ("content", "page")  # columns that hold what either classifier sees
SOURCES = 32  # bins of the hashed source name
RIDGE = 1.0

CONTENT = ("letters", "digits", "marks", "odd marks", "spaces", "upper case", "word length", "long words", "distinct words",
           "repeated neighbours", "commonest word", "distinct lines", "sentences", "log words")
CLASSES = np.zeros(256, np.int64)
for _i, _set in enumerate((b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"0123456789", b".,;:'\"()-", b"", b" \t\r\n\v\f", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")):
    CLASSES[list(_set)] = _i + 1
CLASSES[CLASSES == 0] = 4  # all other characters


def content(text: bytes) -> list[float]:
    """What the content classifier sees: the values named in ``CONTENT``, zeros for a text without words."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(CONTENT)
    counts = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=7)[1:]
    letters, digits, marks, other, spaces, upper = (counts / len(text)).tolist()
    distinct: dict[bytes, int] = {}
    for w in words:
        distinct[w] = distinct.get(w, 0) + 1
    lines, n = text.split(b"\n"), len(words)
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [letters, digits, marks, other, spaces, upper / (letters + upper + 0.01), len(text) / n / 10, sum(len(w) > 20 for w in words) / n,
            len(distinct) / n ** 0.8, same / n, max(distinct.values()) / n, len(set(lines)) / len(lines),
            min(1.0, 10 * text.count(b". ") / n), np.log1p(n).item() / 10]


def page(source: str | None, lang: str | None, n_bytes: int) -> list[float]:
    """What the page classifier sees: hashed source and language, and the size."""
    out = [0.0] * (SOURCES + 8 + 2)
    out[crc32((source or "").encode()) % SOURCES] = 1.0
    out[SOURCES + crc32((lang or "").encode()) % 8] = 1.0
    size = float(np.log1p(n_bytes)) / 10
    out[-2:] = [size, size * size]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the intercept last and free of the penalty."""
    x = np.column_stack((x, np.ones(len(x))))
    weights, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weights)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return weights


@dataclass(frozen=True)
class View:
    """One classifier: how its features are scaled, and their weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]

    def flat(self) -> tuple[np.ndarray, float]:
        """One weight for each feature as it is, and an intercept."""
        each = self.weights[:-1] / self.scale
        return each, float(self.weights[-1] - each @ self.mean)


def _fit_view(x: np.ndarray, y: np.ndarray) -> View:
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    return View(mean, scale, fit_logistic((x - mean) / scale, y))


def _weighted(values: str, weights: list[float]) -> Column:
    return reduce(add, (F.element_at(values, i + 1) * w for i, w in enumerate(weights)))


def _handed_on(views: tuple[View, View], held: tuple[np.ndarray, np.ndarray], truth: np.ndarray, pool: DataFrame, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each classifier, the training rows that the other one hands it.

    For either verdict, those of all documents in ``pool`` that a classifier is surest about
    count, in proportion to how common the verdict is, unless equally sure verdicts on the
    held-out rows were wrong too often. About ``most`` of them are drawn to be fitted on.
    """
    shares = [HANDED_ON * float((truth == verdict).mean()) for verdict in (0, 1)]
    odds = [_weighted(name, each.tolist()) + start for name, (each, start) in zip(VIEWS, (v.flat() for v in views))]
    limits = pool.agg(F.count("*").alias("n"), *(F.percentile_approx(o, [shares[0], 1 - shares[1]]).alias(v) for v, o in zip(VIEWS, odds))).first()
    handed = []
    for i, taught in enumerate(VIEWS):
        judge = 1 - i
        known, verdict, share = views[judge].log_odds(held[judge]), F.lit(None).cast("double"), 0.0
        for sure, limit in enumerate(limits[VIEWS[judge]] or []):
            alike = known >= limit if sure else known <= limit
            if shares[sure] and alike.sum() >= 5 and (truth[alike] == sure).mean() >= RELIABLE:
                verdict = F.when(odds[judge] >= limit if sure else odds[judge] <= limit, float(sure)).otherwise(verdict)
                share += shares[sure]
        if not share:
            handed.append((np.zeros((0, held[i].shape[1])), np.zeros(0)))
            continue
        drawn = F.rand(SEED) < most / max(1.0, share * limits["n"])
        rows = pool.select(taught, verdict.alias("verdict"), drawn.alias("drawn")).where("drawn and verdict is not null").toPandas()
        handed.append((_matrix(rows[taught], held[i].shape[1]), rows["verdict"].to_numpy(float)))
    return handed


def _matrix(rows, width: int) -> np.ndarray:
    return np.array(rows.tolist(), float).reshape(len(rows), width)


@dataclass(frozen=True)
class QualityModel:
    """Both classifiers and how their log-odds are combined."""

    views: tuple[View, View]
    mix: np.ndarray

    def flat(self) -> tuple[list[list[float]], float]:
        """The same model as one weight for each feature of either view, and an intercept."""
        weights, start = [], self.mix[-1]
        for (each, intercept), share in zip((v.flat() for v in self.views), self.mix):
            weights.append((share * each).tolist())
            start += share * intercept
        return weights, float(start)


def co_train(features: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pool: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Fit both classifiers on labelled rows and on what they hand each other of the unlabelled ``pool``.

    Every third labelled row is held out to judge and combine them.
    """
    out = np.arange(len(labels)) % 3 == 2
    truth, own, held = labels[out], labels[~out], tuple(x[out] for x in features)
    extra = [(np.zeros((0, x.shape[1])), np.zeros(0)) for x in features]
    for left in range(rounds, -1, -1):
        views = tuple(_fit_view(np.concatenate((x[~out], more)), np.concatenate((own, verdicts))) for x, (more, verdicts) in zip(features, extra))
        if left:
            extra = _handed_on(views, held, truth, pool, len(own))
    odds = np.column_stack([v.log_odds(x) for v, x in zip(views, held)])
    return QualityModel(views, fit_logistic(odds, truth, ridge=0.1))


def described(docs: DataFrame) -> DataFrame:
    """``(doc_id, content, page)``: what either classifier sees of every document. A null text is empty."""
    def compute(batch: pa.RecordBatch) -> list[list]:
        rows = texts(batch, "text")
        about = zip(batch["source"].to_pylist(), batch["lang"].to_pylist(), map(len, rows))
        return [[content(t) for t in rows], [page(*a) for a in about]]

    return add_columns(docs.select("doc_id", "source", "lang", "text"), "text", "content array<double>, page array<double>", compute).drop("source", "lang")


def fit_quality(described_docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Co-train on labelled documents and all others; ``None`` if the labels hold fewer than two verdicts.

    Of more than ``sample_rows`` labelled documents, about as many are drawn. Labels without
    an id or ``quality`` are left out; a document with several labels is good only if all say so.
    """
    ensure_checkpoint_dir(labels.sparkSession)
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = described_docs.join(marked, "doc_id", "left").select(*VIEWS, "quality").checkpoint()  # read in every round
    labelled = rows.where("quality is not null")
    known = labelled.where(F.rand(SEED) < sample_rows / max(1, labelled.count())).toPandas()
    y = (known["quality"] > 0).to_numpy(float)
    if len(y) < 6 or len(set(y[np.arange(len(y)) % 3 == 2])) < 2 or len(set(y[np.arange(len(y)) % 3 != 2])) < 2:
        return None
    features = tuple(_matrix(known[v], width) for v, width in zip(VIEWS, (len(CONTENT), SOURCES + 10)))
    return co_train(features, y, rows.where("quality is null"))


def scored(described_docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``(doc_id, quality, keep)``: the calibrated probability that a document is good; without a model 1."""
    if model is None:
        return described_docs.select("doc_id", F.lit(1.0).alias("quality"), F.lit(True).alias("keep"))
    (text, about), start = model.flat()
    odds = _weighted("content", text) + _weighted("page", about) + start
    return described_docs.select("doc_id", (1 / (1 + F.exp(-odds))).alias("quality")).select("*", (F.col("quality") >= 0.5).alias("keep"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of the folder, and whether to keep it."""
    ensure_checkpoint_dir(spark)
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    seen = described(docs).checkpoint()
    return scored(seen, fit_quality(seen, labels))
