"""Toxicity: expected severity of every document by ordinal regression.

A cumulative-link model grades documents from 0 (clean) upwards. All thresholds between
neighbouring grades share one weight for each word, so the probability of a grade above
``k`` is ``sigmoid(score - threshold[k])``, and the expected severity is the sum of these
probabilities. A document's score is the sum of the weights of the words it holds,
wherever they stand; how often they occur and how long the text is does not matter.
Every word whose counts mark toxic documents beyond chance gets a weight, however rare it
is; a ridge penalty keeps those with little to tell small.

Labels say only whether a document is toxic. Toxic ones are graded by how many of the
words that mark toxic documents they hold: 2 above the median, 1 otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.benchmark_overlap import words
from kestrel.llm.rows import add_columns, packed, texts
from kestrel.session import ensure_checkpoint_dir
from kestrel.sources.tables import table_path

LABELLED_ROWS = 20_000  # labelled documents that the model is fitted on, at most
LEAST_EVIDENCE = 20.0  # log-likelihood ratio; of a hundred thousand words about one gets there by chance
RIDGE = 0.1
GRADES = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class SeverityModel:
    """Word weights shared by all thresholds, the ordered thresholds, and the severity from which a text counts as toxic."""

    weights: dict[bytes, float]
    thresholds: list[float]
    cut: float

    def above(self, text: bytes) -> np.ndarray:
        """The probability that the text's grade is above 0, above 1, and so on."""
        score = sum(self.weights[w] for w in self.weights.keys() & set(words(text)))
        return _sigmoid(score - np.array(self.thresholds))


@dataclass(frozen=True)
class Marks:
    """Which documents hold which words: a sparse matrix of ones, at ``(rows[i], columns[i])``."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each document's words."""
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values of the documents that hold each word."""
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def _newton_step(marks: Marks, slope: np.ndarray, curve: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for the step by conjugate gradients, scaled by the diagonal; ``curve`` has a value for each document."""
    diagonal = marks.totals(curve) + ridge
    step, left = np.zeros(len(slope)), slope.copy()
    along = left / diagonal
    size = left @ along
    for _ in range(10 * len(slope)):
        if np.abs(left).max() <= 1e-6 * np.abs(slope).max():
            break
        bent = marks.totals(curve * marks.scores(along)) + ridge * along
        length = size / (along @ bent)
        step += length * along
        left -= length * bent
        scaled = left / diagonal
        before, size = size, left @ scaled
        along = scaled + size / before * along
    return step


def _thresholds(scores: np.ndarray, grades: np.ndarray, levels: int) -> np.ndarray:
    """For each grade but the last, the cut that makes as many documents exceed it as the labels say."""
    cuts = []
    for level in range(levels - 1):
        above, low, high = (grades > level).sum() + 0.5, scores.min() - 40, scores.max() + 40
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if _sigmoid(scores - middle).sum() > above else (low, middle)
        cuts.append(middle)
    return np.array(cuts)


def fit_cumulative_link(marks: Marks, grades: np.ndarray, levels: int = GRADES, ridge: float = RIDGE, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by Newton steps on the ridge-penalised likelihood of the grades."""
    weights = np.zeros(marks.shape[1])
    for _ in range(steps):
        scores = marks.scores(weights)
        cuts = np.concatenate(([-np.inf], _thresholds(scores, grades, levels), [np.inf]))
        below, up_to = (1 - _sigmoid(scores - cuts[grades + i]) for i in (0, 1))
        slope = -marks.totals(1 - below - up_to) - ridge * weights
        step = _newton_step(marks, slope, below * (1 - below) + up_to * (1 - up_to), ridge)
        weights += step * min(1, 2 / max(np.abs(step).max(initial=0), 1e-9))
        if np.abs(step).max(initial=0) < 1e-4:
            break
    return weights, _thresholds(marks.scores(weights), grades, levels)


def best_cut(severity: np.ndarray, toxic: np.ndarray, unmarked: float) -> float:
    """The severity from which on documents agree best with their labels, by F1; halfway to the next one below.

    ``unmarked`` is the severity of a text without any weighted word. Such a text never
    counts as toxic, so only greater severities can be the cut; without any, nothing does.
    """
    values, counts = np.unique(-severity, return_counts=True)
    above = int((-values > unmarked).sum())
    if not above:
        return float("inf")
    flagged = np.cumsum(counts)
    hits = np.cumsum(toxic[np.argsort(-severity, kind="stable")])[flagged - 1]
    best = int(np.argmax((2 * hits / (flagged + toxic.sum()))[:above]))
    below = max(unmarked, -values[best + 1]) if best + 1 < len(values) else unmarked
    return float((-values[best] + below) / 2)


def fit_severity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> SeverityModel:
    """Fit on at most ``labelled_rows`` labelled documents, chosen by a hash of their id.

    Labels without an id or a ``toxic`` value are left out; a document labelled more than
    once is toxic if any label says so. Where no word marks toxic documents, every severity
    is near 0 and no document counts as toxic.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    held = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(F.broadcast(chosen), "doc_id")  # labelled_rows bounds the broadcast
    # Equal texts count once, so that copies give their words no further evidence.
    sample = (add_columns(held, "text", "words array<binary>", lambda batch: [[sorted(set(words(t))) for t in texts(batch, "text")]])
              .dropDuplicates(["doc_id"]).groupBy("text_hash").agg(F.max("toxic").alias("toxic"), F.first("words").alias("words"))
              .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    count = {bool(r[0]): r[1] for r in sample.groupBy(F.col("toxic") > 0).count().collect()}
    n_toxic, n_clean = count.get(True, 0), count.get(False, 0)

    a, b = F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)
    share = n_toxic / max(1, n_toxic + n_clean)

    def surprise(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    # The log-likelihood ratio of a word's counts against an even spread, for words commoner in toxic documents.
    evidence = F.when(a > (a + b) * share, 2 * (surprise(a, (a + b) * share) + surprise(b, (a + b) * (1 - share))))
    found = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(evidence.alias("evidence"))
             .where(F.col("evidence") >= LEAST_EVIDENCE).orderBy("word").collect())
    vocabulary = [bytes(r.word) for r in found]
    if not vocabulary:  # also without toxic labels
        return SeverityModel({}, [40.0] * (GRADES - 1), float("inf"))
    places = docs.sparkSession.createDataFrame([(w, i) for i, w in enumerate(vocabulary)], "word binary, place int")
    rows = sample.select("id", F.col("toxic") > 0).orderBy("id").toArrow()
    held_words = sample.select("id", F.explode("words").alias("word")).join(F.broadcast(places), "word").select("id", "place").toArrow()
    toxic = rows[1].to_numpy().astype(bool)
    marks = Marks(np.searchsorted(rows[0].to_numpy(), held_words[0].to_numpy()), held_words[1].to_numpy(), (len(toxic), len(vocabulary)))
    n_marks = marks.scores(np.ones(len(vocabulary)))
    grades = np.where(toxic, 1 + (n_marks > np.median(n_marks[toxic])), 0)
    weights, cuts = fit_cumulative_link(marks, grades)
    severity = _sigmoid(marks.scores(weights)[:, None] - cuts).sum(axis=1).round(9)
    unmarked = float(_sigmoid(-cuts).sum().round(9))
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), cuts.tolist(), best_cut(severity, toxic, unmarked))


def severities(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``(row, severity, toxic)``: the expected grade, and whether it reaches the model's cut.

    A null or empty text holds no words and gets the severity of a text without marks.
    """
    def compute(batch) -> list[list]:
        severity = [float(model.above(t).sum()) for t in texts(batch, "text")]
        return [severity, [s >= model.cut for s in severity]]

    return add_columns(packed(docs, text="text"), "text", "severity double, toxic boolean", compute)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not count as toxic, with the columns of ``docs``."""
    return severities(docs, fit_severity(docs, labels)).where("not toxic").select("row.*")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document of the folder, and whether it counts as toxic."""
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    return severities(docs.select("doc_id", "text"), fit_severity(docs, labels)).select("row.doc_id", "severity", "toxic")
