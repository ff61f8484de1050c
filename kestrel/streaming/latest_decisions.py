"""The current decision of every applicant, kept up to date while the loan stream runs.

Each micro-batch is reduced to one row for each applicant: its newest decision and the
number of its accepted messages. Two such rows make one in any order, so late messages
need no waiting time and no state besides the tables. The rows of a batch go to a log,
and after every ``renew_every`` batches the log's new part is folded into the table of
current decisions. A renewal writes a partition of its own; readers take the newest one
and the few batches after it. A replayed batch replaces what it wrote before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans import loans as LN
from kestrel.streaming.loan_streams import Scorer, integer_decisions
from kestrel.streaming.sinks import MERGED, Generations, TableLayout, create_result_table, merged_upto, overwrite_batch, sized

RESULT = ("member_id", "annual_inc", "funded_amnt", "data", "status", "decided_ts", "messages")
LATEST_LAYOUT = TableLayout(
    "member_id INT, annual_inc INT, funded_amnt INT, data FLOAT, status STRING, decided_ts TIMESTAMP, messages BIGINT, "
    "topic_partition INT, kafka_offset BIGINT"
)
ORDER = ("decided_ts", "topic_partition", "kafka_offset")
VALUES = ("annual_inc", "funded_amnt", "data", "status")


def newest_decisions(rows: DataFrame) -> DataFrame:
    """One row for each ``member_id``: the newest of its rows, with the sum of their ``messages``."""
    newest = F.max_by(F.struct(*VALUES, *ORDER), F.struct(*ORDER)).alias("d")
    return rows.groupBy("member_id").agg(newest, F.sum("messages").alias("messages")).select("member_id", "d.*", "messages")


def batch_latest(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """The newest accepted decision of every applicant among ``messages``."""
    _, _, scored = integer_decisions(messages, scorer, ("kafka_ts",))
    return newest_decisions(scored.where("score_error is null").select(
        F.col("out_member_id").alias("member_id"), F.col("out_annual_inc").alias("annual_inc"), F.col("out_funded_amnt").alias("funded_amnt"),
        "data", "status", F.col("kafka_ts").alias("decided_ts"), *LN.KEY, F.lit(1).cast("bigint").alias("messages")))


def current_decisions(spark: SparkSession, table: str, files: str, generation: str, before: int | None = None) -> DataFrame:
    """One row for each applicant from the last renewal (of those ``before`` a batch) and the batches after it.

    The renewal is read from its ``files``, since a table can't be read while a partition of it is written.
    """
    spark.catalog.refreshTable(table)
    done = merged_upto(spark, table, generation, before)
    rows = spark.table(table).where((F.col("generation") == generation) & (F.col("batch_id") > done)).select(*LATEST_LAYOUT.names)
    if done >= 0:
        rows = rows.unionByName(spark.read.schema(LATEST_LAYOUT.columns).parquet(f"{files}{MERGED}/generation={generation}/batch_id={done}"))
    return newest_decisions(rows)


@dataclass
class LatestDecisionsStream:
    """A running (or finished) stream and its table of current decisions."""

    query: StreamingQuery
    table: str
    files: str
    generation: str

    def current(self, spark: SparkSession) -> DataFrame:
        return current_decisions(spark, self.table, self.files, self.generation).select(*RESULT)


def start_latest_decisions(
    spark: SparkSession,
    messages: DataFrame,
    scorer: Scorer,
    database: str,
    root: str,
    replace: bool = False,
    trigger: dict | None = None,
    renew_every: int = 100,
) -> LatestDecisionsStream:
    """Start the stream over loan ``messages``; it resumes from its checkpoint unless ``replace`` is set.

    A renewal rewrites one row for each applicant, so ``renew_every`` weighs that against the
    batches that a reader has to fold.
    """
    table, files = f"{database}.latest_decisions", f"{root}/tables/latest_decisions"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    create_result_table(spark, table, LATEST_LAYOUT, files)
    generations = Generations(spark, f"{root}/state/latest_decisions")
    generation = generations.resolve(replace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = batch_latest(batch, scorer).persist()
        overwrite_batch(sized(newest, newest.count()), table, LATEST_LAYOUT, generation, batch_id)
        newest.unpersist()
        if batch_id % renew_every == 0:
            current = current_decisions(spark, table, files, generation, before=batch_id).persist()
            overwrite_batch(sized(current, current.count()), table + MERGED, LATEST_LAYOUT, generation, batch_id)
            current.unpersist()

    query = (
        messages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", generations.checkpoint(generation))
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )
    return LatestDecisionsStream(query, table, files, generation)
