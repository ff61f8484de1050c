"""Streaming loan scoring: topic → cleaning → model → decision table, exactly once.

Both paths run the same micro-batch function as the batch jobs (``integer_decisions``
and ``float_decisions``), so a stream over a topic ends with the same rows as one batch
run over it. The cleaned messages of each micro-batch and their scores are persisted, so
every message is parsed and scored once, and both tables are written by partition
overwrite (see ``kestrel.streaming.sinks``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace as changed

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel import schemas
from kestrel.plans import loans as LN
from kestrel.streaming.sinks import (
    DELIMITED,
    MERGE_EVERY,
    ROWS_PER_FILE,
    Generations,
    TableLayout,
    create_result_table,
    merge_batches,
    overwrite_batch,
    read_generation,
    sized,
)

BUCKETS = 8
INTEGER_LAYOUT = TableLayout(schemas.DELIMITED_DECISION, **DELIMITED)
FLOAT_LAYOUT = TableLayout(schemas.COLUMNAR_DECISION, using="orc", bucket_by="member_id", buckets=BUCKETS)
# A service's status may hold any text: none at all, line breaks, spaces at the ends.
ANY_TEXT = (("nullValue", "\\\\N"), ("multiLine", "true"), ("ignoreLeadingWhiteSpace", "false"), ("ignoreTrailingWhiteSpace", "false"))
REMOTE_LAYOUT = TableLayout(schemas.DELIMITED_DECISION, DELIMITED["using"], DELIMITED["options"] + ANY_TEXT)
REJECT_LAYOUT = TableLayout(schemas.LOAN_REJECT, using="parquet")


class Scorer:
    """Anything with ``score(requests) -> requests + data, status, score_error``.

    ``repeatable`` tells whether scoring a request again gives the same; true if missing.
    """

    repeatable = True

    def score(self, requests: DataFrame) -> DataFrame:
        raise NotImplementedError


class StoredScores(Scorer):
    """Keeps the outcomes of a ``scorer`` that is not repeatable in a new folder below ``root``.

    All that is derived from them agrees then, also where lost tasks run again.
    """

    def __init__(self, scorer: Scorer, root: str):
        self.scorer, self.path = scorer, f"{root}-{uuid.uuid4().hex[:8]}"

    def score(self, requests: DataFrame) -> DataFrame:
        self.scorer.score(requests).write.parquet(self.path)
        return requests.sparkSession.read.parquet(self.path)


def _as_it_is(rows: DataFrame) -> DataFrame:
    return rows


def _split(scored: DataFrame, path: str, decision_cols: list) -> tuple[DataFrame, DataFrame]:
    ok = scored.where(F.col("score_error").isNull()).select(*decision_cols)
    failed = scored.where(F.col("score_error").isNotNull()).select(
        *LN.KEY, F.lit(path).alias("path"), F.lit("score_failed").alias("reason")
    )
    return ok, failed


def integer_decisions(
    messages: DataFrame, scorer: Scorer, keep: tuple[str, ...] = (), hold: Callable[[DataFrame], DataFrame] = _as_it_is
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(decisions, rejects, scored)`` of the integer path for a frame of messages.

    Decisions and score failures both derive from ``scored``; persist it to score once.
    ``keep`` carries message columns into ``scored``. Scores and rejects both derive from the
    cleaned messages, one row each; ``hold`` may persist these to parse once.
    """
    request = [*[F.col(n).cast("float").alias(n) for n in LN.FLOAT_REQUEST_FIELDS], F.col("term").cast("int").alias("term")]
    return _integer_rules(messages, scorer, keep, request, hold)


def remote_decisions(
    messages: DataFrame, scorer: Scorer, keep: tuple[str, ...] = (), hold: Callable[[DataFrame], DataFrame] = _as_it_is
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The integer path with a scorer that gets the eleven cleaned fields as they are."""
    return _integer_rules(messages, scorer, keep, [F.col(n) for n in LN.LOAN_FIELDS], hold)


def _integer_rules(
    messages: DataFrame, scorer: Scorer, keep: tuple[str, ...], request: list[Column], hold: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    outcomes = hold(LN.integer_path(messages, keep))
    accepted = outcomes.where(F.col("reason").isNull()).select(
        *LN.KEY,
        *keep,
        F.col("member_id").cast("int").alias("out_member_id"),
        F.col("annual_inc").cast("int").alias("out_annual_inc"),
        F.col("funded_amnt").cast("int").alias("out_funded_amnt"),
        *request,
    )
    scored = scorer.score(accepted)
    decisions, failed = _split(scored, "integer", [
        F.col("out_annual_inc").alias("annual_inc"), "data", F.col("out_funded_amnt").alias("funded_amnt"),
        F.col("out_member_id").alias("member_id"), "status",
    ])
    rejects = outcomes.where(F.col("reason").isNotNull()).select(*LN.KEY, F.lit("integer").alias("path"), "reason")
    return decisions, rejects.unionByName(failed), scored


def float_decisions(
    messages: DataFrame, scorer: Scorer, keep: tuple[str, ...] = (), hold: Callable[[DataFrame], DataFrame] = _as_it_is
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(decisions, rejects, scored)`` of the float path for a frame of messages."""
    outcomes = hold(LN.float_outcomes(messages, keep))
    accepted = outcomes.where(F.col("reason").isNull())
    scored = scorer.score(accepted.drop("reason"))
    decisions, failed = _split(scored, "float", [
        F.col("out_member_id").alias("member_id"), F.col("out_annual_inc").alias("annual_inc"),
        F.col("out_funded_amnt").alias("funded_amnt"), "data", "status",
    ])
    rejects = outcomes.where(F.col("reason").isNotNull()).select(*LN.KEY, F.lit("float").alias("path"), "reason")
    return decisions, rejects.unionByName(failed), scored


PATHS = {
    "integer": (integer_decisions, INTEGER_LAYOUT),
    "float": (float_decisions, FLOAT_LAYOUT),
    "remote": (remote_decisions, REMOTE_LAYOUT),
}


@dataclass
class LoanStream:
    """A running (or finished) scoring stream and where its results live."""

    query: StreamingQuery
    table: str
    rejects_table: str
    generation: str
    layout: TableLayout

    def decisions(self, spark: SparkSession) -> DataFrame:
        return read_generation(spark, self.table, self.generation, self.layout)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return read_generation(spark, self.rejects_table, self.generation, REJECT_LAYOUT)


def start_loan_stream(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    scorer: Scorer,
    database: str,
    root: str,
    replace: bool = False,
    trigger: dict | None = None,
    on_batch: Callable[[int], None] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    merge_every: int = MERGE_EVERY,
    buckets: int = BUCKETS,
) -> LoanStream:
    """Start the ``path`` ('integer', 'float' or 'remote') scoring stream over streaming ``messages``.

    Tables ``<database>.<path>_decisions`` and ``<database>.<path>_rejects`` are created
    below ``root`` if missing and kept across restarts; the checkpoint of the active
    generation is resumed unless ``replace`` asks for a new generation. ``on_batch`` is
    called with the batch id after a batch's tables are written (for monitoring).
    Scoring keeps the parallelism of the input; the narrow result rows are then dealt to
    one task for every ``rows_per_file`` messages of the batch, so a small batch adds few
    files and a large one is written by many tasks. After every ``merge_every`` batches
    the earlier ones are merged. ``buckets`` holds for tables that are created now; a
    table over existing files keeps the number that these were written with.
    """
    decide, layout = PATHS[path]
    layout = changed(layout, buckets=buckets)
    table, rejects_table = f"{database}.{path}_decisions", f"{database}.{path}_rejects"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    create_result_table(spark, table, layout, f"{root}/tables/{path}_decisions")
    create_result_table(spark, rejects_table, REJECT_LAYOUT, f"{root}/tables/{path}_rejects")
    generations = Generations(spark, f"{root}/state/{path}")
    generation = generations.resolve(replace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = []

        def hold(rows: DataFrame) -> DataFrame:
            cleaned.append(rows.persist())
            return cleaned[0]

        own = scorer if getattr(scorer, "repeatable", True) else StoredScores(scorer, f"{root}/scores/{path}/{generation}/{batch_id}")
        decisions, rejects, scored = decide(batch, own, hold=hold)
        n_messages = cleaned[0].count()
        scored.persist()  # both tables read the scores from here: each message is scored once
        for rows, name, form in ((decisions, table, layout), (rejects, rejects_table, REJECT_LAYOUT)):
            overwrite_batch(sized(rows, n_messages, rows_per_file), name, form, generation, batch_id)
            if batch_id and batch_id % merge_every == 0:  # all earlier batches are committed
                merge_batches(spark, name, form, generation, batch_id - 1)
        scored.unpersist()
        cleaned[0].unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    writer = (
        messages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", generations.checkpoint(generation))
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
    )
    return LoanStream(writer.start(), table, rejects_table, generation, layout)


def batch_decisions(messages: DataFrame, path: str, scorer: Scorer) -> tuple[DataFrame, DataFrame]:
    """The same decisions and rejects computed in batch over a whole topic."""
    decisions, rejects, _ = PATHS[path][0](messages, scorer)
    return decisions, rejects


def decision_summary(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Per path and day of ``kafka_ts``: messages, accepted, mean and spread of the return.

    Both paths are scored exactly as the streams score them. Each message contributes
    one row (its day, whether it was stored, its score), so one aggregation per
    ``(path, day)`` yields all four figures.
    """
    parts = []
    for path in ("integer", "float"):
        decide = PATHS[path][0]
        outcomes = (LN.integer_path if path == "integer" else LN.float_outcomes)(messages, ("kafka_ts",))
        _, _, scored = decide(messages, scorer, ("kafka_ts",))
        stored = scored.where(F.col("score_error").isNull()).select(
            F.lit(path).alias("path"), "kafka_ts", F.lit(1).alias("stored"), F.col("data").cast("double").alias("data")
        )
        failed = scored.where(F.col("score_error").isNotNull()).select(
            F.lit(path).alias("path"), "kafka_ts", F.lit(0).alias("stored"), F.lit(None).cast("double").alias("data")
        )
        refused = outcomes.where(F.col("reason").isNotNull()).select(
            F.lit(path).alias("path"), "kafka_ts", F.lit(0).alias("stored"), F.lit(None).cast("double").alias("data")
        )
        parts += [stored, failed, refused]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("path", F.to_date("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("stored").cast("bigint").alias("accepted"),
        F.avg("data").alias("mean_return"),
        F.stddev_samp("data").alias("return_stddev"),
    )
