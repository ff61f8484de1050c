"""What counts as one JSON value, and numbers that keep their digits. All texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.plans import loans
from kestrel.sources.tables import read_table

VALID = ['{"a":1}', ' {"a": [1, {"b": null}]}\n', '{"a":1,"a":2}', '{"a":"}{"}', "null", "3", '"x"', "[]", "[1, 2]"]
MALFORMED = ["{'a':1}", '{"a":1}{"b":2}', '{"a":1}}', '{"a":NaN}', '{"a":1,}', '{"a":1', "", '"a" "b"', "[1] [2]", '1,"b":2', "x"]


@pytest.fixture(autouse=True)
def rules(spark):
    J.accept_repeated_keys(spark)


def test_only_single_values_are_valid(spark):
    rows = spark.createDataFrame([(t,) for t in VALID + MALFORMED], "t string")
    got = {r.t: (r.value, r.object) for r in rows.select("t", J.parse(F.col("t")).isNotNull().alias("value"), J.is_json_object(F.col("t")).alias("object")).collect()}
    assert {t for t, (value, _) in got.items() if value} == set(VALID)
    assert {t for t, (_, is_object) in got.items() if is_object} == set(VALID[:4])


@pytest.mark.parametrize("text", [*MALFORMED, "[1]"])
def test_malformed_messages_are_bad_json(spark, text):
    message = spark.createDataFrame([(0, 0, text)], "topic_partition int, kafka_offset bigint, value string")
    assert [r.reason for r in loans.loan_rejects(message).collect()] == ["bad_json"] * 2


def test_numbers_keep_their_literal(spark):
    literals = ["48000.50", "5e4", "12000000.0", "0.0005", "100000000.0"]
    text = '{"member_id":7,"annual_inc":%s,"int_rate":" 12%%","term":" 36 months","loan_amnt":%s,"funded_amnt":500,"desc":"a \\"9\\" -1"}'
    rows = [(0, i, text % (n, n)) for i, n in enumerate(literals)]
    messages = spark.createDataFrame(rows, "topic_partition int, kafka_offset bigint, value string")
    cleaned = loans.clean_loans_float(messages).orderBy("kafka_offset").collect()
    assert [r.annual_inc for r in cleaned] == literals
    assert [r.member_id for r in cleaned] == ["7"] * len(literals)
    requests = loans.model_request(loans.clean_loans_float(messages)).orderBy("kafka_offset").collect()
    assert [r.annual_inc for r in requests] == [48000.5, 12000000.0, pytest.approx(0.0005), 100000000.0]  # "5e4" is no decimal number


def test_repeated_messages_keep_the_member_literal(spark):
    rows = [(0, i, '{"member_id": 12000000.0}', None) for i in range(2)]
    messages = spark.createDataFrame(rows, "topic_partition int, kafka_offset bigint, value string, kafka_ts timestamp")
    assert [r.member_id for r in loans.repeated_loan_messages(messages).collect()] == ["12000000.0"]


def test_streams_read_tables_of_several_files(spark, data_root, tmp_path):
    from kestrel.jobs import streams
    from kestrel.plans import popularity

    source = f"{data_root}/sf0.001"
    for name in ("loan_messages", "owned_games", "game_catalog", "loan_history", "feature_template"):
        parts = 3 if name in ("loan_messages", "owned_games") else 1
        read_table(spark, source, name).repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    totals = popularity.game_owner_stats(read_table(spark, folder, "owned_games"), read_table(spark, folder, "game_catalog")).drop("players")
    assert sorted(map(tuple, streams.streaming_game_totals(spark, folder).collect())) == sorted(map(tuple, totals.collect()))
    read = streams.topic_messages(spark, folder)
    query = read.writeStream.format("memory").queryName("all_messages").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("all_messages").count() == read_table(spark, folder, "loan_messages").count() > 0


def test_each_text_is_parsed_once_to_tell_objects(spark):
    rows = spark.createDataFrame([('{"a":1}',)], "t string").select(J.is_json_object(F.col("t")))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_only_bare_numbers_are_quoted(spark):
    texts = {'{"a":"1, 2:3"}': '{"a":"1, 2:3"}', '{"a": -1.50,"b":[2e5, 3]}': '{"a": "-1.50","b":["2e5", "3"]}', " 7": ' "7"'}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in rows.select("t", J.numbers_as_text(F.col("t")).alias("n")).collect()} == texts
