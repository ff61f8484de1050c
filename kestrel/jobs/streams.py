"""Streaming jobs over a folder of tables standing in for topics.

``loan_messages.parquet`` is read as a file stream (the production source is a Kafka
topic, see ``kestrel.sources.topics``). State, checkpoints and tables live below
``spark.checkpoint.dir`` in a folder keyed by the input folder, so re-running a job
resumes its checkpoint and adds no rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from kestrel import __version__, schemas
from kestrel.jobs.common import SERVING_SIMILAR, publish, served
from kestrel.jobs.loans import return_model_version, template
from kestrel.jobs.recommender import GLOBAL_INPUTS, similar_games
from kestrel.operators.remote import LoanService, ScoreTransport
from kestrel.plans.loan_model import ReturnModelScorer
from kestrel.session import work_path
from kestrel.sources.tables import input_version, read_table, stream_path
from kestrel.sources.topics import topic_source
from kestrel.streaming.game_totals import start_game_totals
from kestrel.streaming.instant_lists import start_instant_lists
from kestrel.streaming.latest_decisions import start_latest_decisions
from kestrel.streaming.loan_streams import LoanStream, start_loan_stream

RUN_TO_END = {"availableNow": True}
BATCH_BYTES = str(64 << 30)  # a micro-batch is persisted, so a backlog is worked off in steps of this size


def stream_root(spark: SparkSession, folder: str, *pins: str) -> tuple[str, str]:
    """State folder and database of the streams over ``folder``, pinned to ``pins`` (e.g. a model)."""
    key = hashlib.sha1("|".join([__version__, folder.rstrip("/"), *pins]).encode()).hexdigest()[:12]
    return work_path(spark, "streams", key), f"kestrel_streams_{key}"


def topic_messages(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """The loan-application topic as a stream (the table's files, read as a file source)."""
    return topic_source(spark, "parquet", {"maxBytesPerTrigger": BATCH_BYTES, **options}, path=stream_path(spark, folder, "loan_messages"))


def in_process_scorer(spark: SparkSession, folder: str) -> ReturnModelScorer:
    """The saved return model and feature template, each loaded once for the stream."""
    return scorer_version(spark, folder)[0]


def scorer_version(spark: SparkSession, folder: str) -> tuple[ReturnModelScorer, str]:
    """The in-process scorer and the path of the model it loaded."""
    model, path = return_model_version(spark, folder)
    return ReturnModelScorer(model, template(spark, folder)), path


def run_loan_stream(spark: SparkSession, folder: str, path: str, replace: bool = False) -> LoanStream:
    """Stream the whole topic through ``path``; the decision table belongs to one model version,
    so a newly registered model starts its own table instead of mixing scores."""
    scorer, model_path = scorer_version(spark, folder)
    root, database = stream_root(spark, folder, model_path)
    stream = start_loan_stream(
        spark, topic_messages(spark, folder), path, scorer, database, root,
        replace=replace, trigger=RUN_TO_END,
    )
    stream.query.awaitTermination()
    return stream


def run_remote_stream(spark: SparkSession, folder: str, service: ScoreTransport, name: str) -> LoanStream:
    """Stream the whole topic through an outside scoring ``service``; its tables belong to the service's ``name``."""
    root, database = stream_root(spark, folder, "service", name)
    stream = start_loan_stream(
        spark, topic_messages(spark, folder), "remote", LoanService(service), database, root, trigger=RUN_TO_END,
    )
    stream.query.awaitTermination()
    return stream


def latest_loan_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The current decision of every applicant after streaming the whole topic."""
    scorer, model_path = scorer_version(spark, folder)
    root, database = stream_root(spark, folder, model_path)
    stream = start_latest_decisions(spark, topic_messages(spark, folder), scorer, database, root, trigger=RUN_TO_END)
    stream.query.awaitTermination()
    return stream.current(spark)


def loan_stream_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Integer-path decisions after streaming the whole topic (tab-delimited table)."""
    return run_loan_stream(spark, folder, "integer").decisions(spark)


def loan_stream_float(spark: SparkSession, folder: str) -> DataFrame:
    """Float-path decisions after streaming the whole topic (bucketed ORC table)."""
    return run_loan_stream(spark, folder, "float").decisions(spark)


def streaming_game_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-game totals after streaming every library line."""
    root, database = stream_root(spark, folder)
    libraries = spark.readStream.schema(schemas.OWNED_GAMES).parquet(stream_path(spark, folder, "owned_games"))
    stream = start_game_totals(spark, libraries, database, root, trigger=RUN_TO_END)
    stream.query.awaitTermination()
    return stream.totals(spark, read_table(spark, folder, "game_catalog"))


def publish_similar_games(spark: SparkSession, folder: str) -> DataFrame:
    """Store the similarities between games that the stream of recent games looks up."""
    return publish(spark, folder, similar_games(spark, folder), SERVING_SIMILAR, GLOBAL_INPUTS)


def streaming_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's list after streaming all lines of recently played games."""
    similar = served(spark, folder, SERVING_SIMILAR, GLOBAL_INPUTS, publish_similar_games)
    root, database = stream_root(spark, folder, input_version(spark, folder, *GLOBAL_INPUTS))
    recent = spark.readStream.schema(schemas.RECENT_GAMES).parquet(stream_path(spark, folder, "recent_games"))
    stream = start_instant_lists(spark, recent, similar, database, root, trigger=RUN_TO_END)
    stream.query.awaitTermination()
    return stream.current(spark, read_table(spark, folder, "game_catalog"))


def loan_decision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed and model watch: per path and day, messages, accepted, mean and spread of
    the predicted return, scored with the saved model in batch over the whole topic."""
    from kestrel.streaming.loan_streams import decision_summary

    return decision_summary(read_table(spark, folder, "loan_messages"), in_process_scorer(spark, folder))
