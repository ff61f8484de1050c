"""The table of current decisions and the stream that calls an outside service."""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kestrel.operators.remote import LoanService
from kestrel.plans import loans as LN
from kestrel.sources.tables import read_table
from kestrel.sources.topics import topic_source
from kestrel.streaming import latest_decisions, loan_streams
from tests.conftest import rows
from tests.test_streaming import ArithmeticScorer

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CrashBefore:
    """Fails the given batch once, after its tables are written."""

    def __init__(self, batch_id):
        self.batch_id = batch_id

    def __call__(self, batch_id):
        if batch_id == self.batch_id:
            self.batch_id = None
            raise RuntimeError("simulated crash after the write, before the commit")


def finished(start):
    """The stream that ``start`` gives, started once more after a crash."""
    stream = start()
    try:
        stream.query.awaitTermination()
    except StreamingQueryException as failure:
        if "simulated crash" not in str(failure):
            raise
        stream = start()
        stream.query.awaitTermination()
    return stream


def arrive(messages, landing, parts=5):
    """The topic in files of mixed age, so that older messages also come late."""
    messages.repartition(parts, F.xxhash64("kafka_offset")).write.mode("append").parquet(landing)


@pytest.mark.parametrize("renew_every", [1, 2, 100])
def test_current_decisions_equal_a_plain_walk(spark, sf01, odd, tmp_path, monkeypatch, renew_every):
    messages = read_table(spark, odd if renew_every == 1 else sf01, "loan_messages").distinct()
    landing, database = str(tmp_path / "topic"), f"latest_{renew_every}"
    arrive(messages, landing)
    crash, write = CrashBefore(2), latest_decisions.overwrite_batch

    def write_then_crash(df, table, layout, generation, batch_id):
        write(df, table, layout, generation, batch_id)
        crash(batch_id)

    monkeypatch.setattr(latest_decisions, "overwrite_batch", write_then_crash)

    def start():
        return latest_decisions.start_latest_decisions(
            spark, topic_source(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=landing), ArithmeticScorer(), database, str(tmp_path / "state"),
            trigger={"availableNow": True}, renew_every=renew_every)

    got = finished(start).current(spark)
    _, _, scored = loan_streams.integer_decisions(messages, ArithmeticScorer(), ("kafka_ts",))
    want = {}
    for r in sorted(scored.where("score_error is null").collect(), key=lambda r: (r.kafka_ts, r.topic_partition, r.kafka_offset)):
        seen = want.get(r.out_member_id, (0,))[-1]
        want[r.out_member_id] = (r.out_member_id, r.out_annual_inc, r.out_funded_amnt, r.data, r.status, r.kafka_ts, seen + 1)
    assert crash.batch_id is None
    assert sorted(map(tuple, got.collect())) == sorted(want.values())
    arrive(messages.limit(0), landing, 1)
    assert rows(finished(start).current(spark)) == rows(got)
    spark.sql(f"DROP DATABASE {database} CASCADE")


REPLIES = [  # made-up replies of a service, usable ones first
    '{"data": 0.125, "status": "ok"}', '{"data": " -1e-2 ", "status": "odd\\tstatus \\n\\"quoted\\" "}', '{"status": "", "data": "7"}',
    '{"data": "NaN", "status": "ok"}', '{"data": true, "status": "ok"}', '{"data": 1, "status": 5}', '{"data": 1}', "[1]", "<html>", "", '{"data": 1, "status": "ok"} x',
]
USABLE = {0: (0.125, "ok"), 1: (-0.01, 'odd\tstatus \n"quoted" '), 2: (7.0, "")}


def odd_service(payload):
    loan = json.loads(payload)
    assert len(loan) == 11
    case = loan["member_id"] % (len(REPLIES) + 1)
    if case == len(REPLIES):
        raise ConnectionError("no answer")
    return REPLIES[case]


def test_a_failed_call_touches_no_other_message(spark, sf01, tmp_path):
    messages = read_table(spark, sf01, "loan_messages")
    landing = str(tmp_path / "topic")
    arrive(messages, landing)
    crash = CrashBefore(1)

    def start():
        return loan_streams.start_loan_stream(
            spark, topic_source(spark, "parquet", {"maxFilesPerTrigger": "2"}, path=landing), "remote", LoanService(odd_service), "remote_db", str(tmp_path / "state"),
            trigger={"availableNow": True}, on_batch=crash)

    stream = finished(start)
    accepted = LN.integer_path(messages).where("reason is null").collect()
    want = [(r.annual_inc, USABLE[c][0], r.funded_amnt, r.member_id, USABLE[c][1]) for r in accepted if (c := r.member_id % (len(REPLIES) + 1)) in USABLE]
    got = [(r.annual_inc, round(r.data, 6), r.funded_amnt, r.member_id, r.status) for r in stream.decisions(spark).collect()]
    assert crash.batch_id is None and sorted(got) == sorted(want)
    rejects = stream.rejects(spark)
    assert len(got) + rejects.count() == messages.count()
    assert rejects.where("reason = 'score_failed'").count() == len(accepted) - len(want) > 0
    spark.sql("DROP DATABASE remote_db CASCADE")


def test_scores_are_stored_once_when_calls_are_not_repeatable(spark, sf01, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def fickle(payload):
        calls.add(1)
        if hash(payload + str(id(object()))) % 2:
            raise ConnectionError("fails now and then")
        return REPLIES[0]

    messages = read_table(spark, sf01, "loan_messages")
    landing = str(tmp_path / "topic")
    arrive(messages, landing, 2)
    stream = finished(lambda: loan_streams.start_loan_stream(
        spark, topic_source(spark, "parquet", {}, path=landing), "remote", LoanService(fickle), "fickle_db", str(tmp_path / "state"), trigger={"availableNow": True}))
    assert stream.decisions(spark).count() + stream.rejects(spark).count() == messages.count()
    assert calls.value == LN.integer_path(messages).where("reason is null").count()
    spark.sql("DROP DATABASE fickle_db CASCADE")
