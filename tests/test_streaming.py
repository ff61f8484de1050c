"""Scoring streams: stream equals batch, restarts and replays add nothing, replace rebuilds."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.plans import loans as LN
from kestrel.plans import popularity as pop
from kestrel.sources.tables import read_table
from kestrel.sources.topics import topic_source
from kestrel.streaming.game_totals import start_game_totals
from kestrel.streaming.loan_streams import batch_decisions, start_loan_stream
from tests.conftest import rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArithmeticScorer:
    """A deterministic stand-in model: whole thousandths from rate, term and amount.

    It fails (``score_error``) when the loan amount is a multiple of 7,000.
    """

    def score(self, requests):
        data = (F.floor("int_rate") * 4 + F.col("term") + F.floor(F.col("loan_amnt") / 5000)) / 1000
        failed = (F.col("loan_amnt") % 7000) == 0
        return requests.select(
            *requests.columns,
            F.round(data, 3).cast("float").alias("data"),
            F.lit("success").alias("status"),
            F.when(failed, F.lit("transport error")).alias("score_error"),
        )


@pytest.fixture()
def messages(spark, sf01):
    return read_table(spark, sf01, "loan_messages")


def segments(messages):
    q1, q2 = messages.approxQuantile("kafka_offset", [1 / 3, 2 / 3], 0.0)
    return [
        messages.where(F.col("kafka_offset") < q1),
        messages.where((F.col("kafka_offset") >= q1) & (F.col("kafka_offset") < q2)),
        messages.where(F.col("kafka_offset") >= q2),
    ]


@pytest.mark.parametrize("path", ["integer", "float"])
def test_restarts_crash_and_replace(spark, messages, tmp_path, path):
    landing, root = str(tmp_path / "topic"), str(tmp_path / "state")
    database = f"restart_{path}"
    scorer = ArithmeticScorer()
    crash = {"armed": False}

    def on_batch(batch_id):
        if crash["armed"]:
            crash["armed"] = False
            raise RuntimeError("simulated crash after the write, before the commit")

    def run(replace=False):
        source = topic_source(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=landing)
        stream = start_loan_stream(spark, source, path, scorer, database, root, replace=replace,
                                   trigger={"availableNow": True}, on_batch=on_batch, merge_every=2)
        try:
            stream.query.awaitTermination()
        except StreamingQueryException:
            return run()
        return stream

    for i, part in enumerate(segments(messages)):
        part.repartition(2).write.mode("append").parquet(landing)
        crash["armed"] = i == 1
        stream = run()
    expected, expected_rejects = batch_decisions(messages, path, scorer)
    assert rows(stream.decisions(spark)) == rows(expected)
    assert rows(stream.rejects(spark)) == rows(expected_rejects)
    # Accepted plus rejected messages cover the topic exactly once.
    assert stream.decisions(spark).count() + stream.rejects(spark).count() == messages.count()
    assert stream.rejects(spark).where("reason = 'score_failed'").count() > 0
    # Earlier batches are read from merged partitions, also where a replayed batch merged them again.
    assert spark.sql(f"SHOW PARTITIONS {stream.table}_merged").count() == 2
    # A restart with nothing new adds no rows.
    assert rows(run().decisions(spark)) == rows(expected)
    # Replace starts a new generation and rebuilds the same rows.
    rebuilt = run(replace=True)
    assert rebuilt.generation != stream.generation
    assert rows(rebuilt.decisions(spark)) == rows(expected)
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_delimited_layout_and_bucketed_orc(spark, messages, tmp_path):
    landing = str(tmp_path / "topic")
    messages.write.parquet(landing)
    for path in ("integer", "float"):
        stream = start_loan_stream(spark, topic_source(spark, "parquet", {}, path=landing), path,
                                   ArithmeticScorer(), "layout_db", str(tmp_path / "state"),
                                   trigger={"availableNow": True}, buckets=3)
        stream.query.awaitTermination()
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED layout_db.float_decisions").collect()}
    assert detail.get("Provider") == "orc" and "member_id" in detail.get("Bucket Columns", "")
    assert detail.get("Num Buckets") == "3"
    files = [r.value for r in spark.read.text(str(tmp_path / "state/tables/integer_decisions")).limit(1).collect()]
    assert files and len(files[0].split("\t")) == 5
    spark.sql("DROP DATABASE layout_db CASCADE")


def test_game_totals_stream_equals_batch(spark, sf01, tmp_path):
    owned = read_table(spark, sf01, "owned_games")
    landing = str(tmp_path / "libraries")
    for part in owned.randomSplit([1.0, 1.0, 1.0], seed=3):
        part.write.mode("append").parquet(landing)
    source = spark.readStream.schema(schemas.OWNED_GAMES).option("maxFilesPerTrigger", "2").parquet(landing)
    stream = start_game_totals(spark, source, "totals_db", str(tmp_path / "state"), trigger={"availableNow": True}, merge_every=1)
    stream.query.awaitTermination()
    got = stream.totals(spark, read_table(spark, sf01, "game_catalog"))
    expected = pop.game_owner_stats(owned, read_table(spark, sf01, "game_catalog")).drop("players")
    assert rows(got) == rows(expected)
    spark.sql("DROP DATABASE totals_db CASCADE")


def test_each_message_scored_once(spark, messages, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    class CountingScorer(ArithmeticScorer):
        """Counts the rows it scores, through a Python function on the executors."""

        def score(self, requests):
            def count(batches):
                for batch in batches:
                    calls.add(len(batch))
                    yield batch
            counted = requests.mapInPandas(count, requests.schema)
            return super().score(counted)

    landing = str(tmp_path / "topic")
    messages.write.parquet(landing)
    stream = start_loan_stream(spark, topic_source(spark, "parquet", {}, path=landing), "float",
                               CountingScorer(), "once_db", str(tmp_path / "state"), trigger={"availableNow": True})
    stream.query.awaitTermination()
    accepted = LN.float_outcomes(messages).where("reason IS NULL").count()
    assert calls.value == accepted
    spark.sql("DROP DATABASE once_db CASCADE")


def test_each_message_cleaned_once(spark, messages, tmp_path, monkeypatch):
    cleaned = spark.sparkContext.accumulator(0)
    clean = LN.integer_path

    def counted(rows, keep=()):
        def count(batches):
            for batch in batches:
                cleaned.add(len(batch))
                yield batch
        outcomes = clean(rows, keep)
        return outcomes.mapInPandas(count, outcomes.schema)

    monkeypatch.setattr(LN, "integer_path", counted)
    landing = str(tmp_path / "topic")
    messages.limit(500).write.parquet(landing)
    stream = start_loan_stream(spark, topic_source(spark, "parquet", {}, path=landing), "integer",
                               ArithmeticScorer(), "cleaned_db", str(tmp_path / "state"), trigger={"availableNow": True})
    stream.query.awaitTermination()
    assert cleaned.value == stream.decisions(spark).count() + stream.rejects(spark).count() == 500
    spark.sql("DROP DATABASE cleaned_db CASCADE")


def test_decision_summary_adds_up(spark, messages):
    from kestrel.streaming.loan_streams import decision_summary

    scorer = ArithmeticScorer()
    summary = decision_summary(messages, scorer).persist()
    total = messages.count()
    for path in ("integer", "float"):
        per_path = summary.where(F.col("path") == path)
        decisions, _ = batch_decisions(messages, path, scorer)
        figures = per_path.agg(F.sum("messages"), F.sum("accepted"),
                               (F.sum(F.col("mean_return") * F.col("accepted")) / F.sum("accepted"))).first()
        assert figures[0] == total and figures[1] == decisions.count()
        assert abs(figures[2] - decisions.agg(F.avg(F.col("data").cast("double"))).first()[0]) < 1e-9
