"""Loan cleaning, requests, features and quarantine."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kestrel.plans import loan_model as LM
from kestrel.plans import loans as LN
from kestrel.sources.tables import read_table
from tests.conftest import duck, rows, same_rows


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def msgs(spark, folder):
    return read_table(spark, folder, "loan_messages")


def test_clean_loans_integer_matches_sql(spark, folder):
    same_rows(LN.clean_loans_integer(msgs(spark, folder)), duck(folder, LN.CLEAN_LOANS_INTEGER_SQL))


def test_clean_loans_float_matches_sql(spark, folder):
    same_rows(LN.clean_loans_float(msgs(spark, folder)), duck(folder, LN.CLEAN_LOANS_FLOAT_SQL))


def test_model_request_matches_sql(spark, folder):
    same_rows(LN.model_request(LN.clean_loans_float(msgs(spark, folder))), duck(folder, LN.MODEL_REQUEST_SQL))


def test_loan_rejects_matches_sql(spark, folder):
    same_rows(LN.loan_rejects(msgs(spark, folder)), duck(folder, LN.LOAN_REJECTS_SQL))


def test_reject_summary_law(spark, folder):
    summary = LN.loan_reject_summary(msgs(spark, folder))
    same_rows(summary, duck(folder, LN.LOAN_REJECT_SUMMARY_SQL))
    total = msgs(spark, folder).count()
    for path in ("integer", "float"):
        assert summary.where(F.col("path") == path).agg(F.sum("messages")).first()[0] == total


def test_repeated_loan_messages_matches_sql(spark, folder):
    same_rows(LN.repeated_loan_messages(msgs(spark, folder)), duck(folder, LN.REPEATED_LOAN_MESSAGES_SQL))


def test_publish_payloads_matches_sql(spark, folder):
    same_rows(LN.publish_payloads(msgs(spark, folder)), duck(folder, LN.TOPIC_PUBLISH_SQL))


# Rule-by-rule cases on small invented messages ---------------------------------------

BASE = {
    "member_id": "7", "annual_inc": "52000", "bc_open_to_buy": "", "total_il_high_credit_limit": "9000",
    "bc_util": "55.3", "dti": "5.5", "int_rate": " 12.25%", "term": " 60 months", "loan_amnt": "10000",
    "fund_rate": "80", "funded_amnt": "9000", "grade": "B",
}


def frame(spark, values: list[str | None]):
    data = [(0, i, None, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "topic_partition int, kafka_offset bigint, kafka_key string, "
                                       "value string, kafka_ts timestamp")


def variant(raw_unicode: bool = False, **changes):
    doc = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc, ensure_ascii=not raw_unicode)


def reasons(df, path):
    return {r["kafka_offset"]: r["reason"] for r in LN.path_outcomes(df).where(F.col("path") == path).collect()}


def test_valid_application_both_paths(spark):
    df = frame(spark, [variant()])
    ints = LN.clean_loans_integer(df).first()
    assert (ints.bc_open_to_buy, ints.bc_util, ints.dti, ints.int_rate, ints.term, ints.funded_amnt) == (
        0, 0, 0, 12.25, 60, 9000)
    req = LN.model_request(LN.clean_loans_float(df)).first()
    assert req.bc_util == pytest.approx(55.3, rel=1e-6) and req.bc_open_to_buy == 0.0 and req.dti == 0.0
    template = [(n, 1.0) for n in ("loan_amnt", "funded_amnt", "int_rate", "annual_inc", "dti", "bc_open_to_buy",
                                   "bc_util", "total_il_high_credit_limit", "term_36_months", "term_60_months",
                                   "other")]
    feats = dict(zip([n for n, _ in template], LN.loan_features(
        LN.model_request(LN.clean_loans_float(df)), template).first().features))
    assert feats["bc_util"] == 55.3  # widened through its text, not 55.29999...
    assert feats["int_rate"] == pytest.approx(0.1225)
    assert feats["funded_amnt"] == pytest.approx(8000.0)
    assert (feats["term_36_months"], feats["term_60_months"], feats["other"]) == (0.0, 1.0, 1.0)


def test_income_rules_differ_between_paths(spark):
    values = ["", "RENT", "48000.5", "-5"]
    df = frame(spark, [variant(annual_inc=v) for v in values])
    ints = {r.kafka_offset: r.annual_inc for r in LN.clean_loans_integer(df).collect()}
    assert ints == {0: 0, 1: 0, 2: 0, 3: 0}
    floats = reasons(df, "float")
    assert floats == {0: "bad_number", 1: None, 2: "bad_number", 3: None}
    out = {r.kafka_offset: r.out_annual_inc for r in LN.float_outcomes(df).collect()}
    assert out[1] == 0 and out[3] == -5


def test_missing_and_bad_loan_amount(spark):
    df = frame(spark, [variant(loan_amnt=...), variant(loan_amnt="n/a")])
    assert reasons(df, "integer") == {0: "missing_field", 1: "bad_number"}
    assert reasons(df, "float") == {0: None, 1: "bad_number"}
    assert LN.model_request(LN.clean_loans_float(df)).where("kafka_offset = 0").first().loan_amnt == 0.0


def test_json_defects(spark):
    # Made-up payloads: a trailing comma, plain text, an unknown key, a bare number id.
    trailing = variant()[:-1] + ", }"
    df = frame(spark, [trailing, "not json", variant(extra="x"), variant().replace('"7"', "7"), None])
    assert reasons(df, "integer") == {0: "bad_json", 1: "bad_json", 2: None, 3: None, 4: "bad_json"}
    assert reasons(df, "float") == {0: "bad_json", 1: "bad_json", 2: None, 3: None, 4: "bad_json"}


def test_term_48_is_other(spark):
    df = frame(spark, [variant(term=" 48 months")])
    assert LN.clean_loans_integer(df).first().term == 48
    template = [("term_36_months", 0.0), ("term_60_months", 0.0)]
    assert LN.loan_features(LN.model_request(LN.clean_loans_float(df)), template).first().features == [0.0, 1.0]


def test_member_id_beyond_32_bits(spark):
    df = frame(spark, [variant(member_id="4294967296")])
    assert LN.clean_loans_integer(df).first().member_id == 4294967296
    assert reasons(df, "integer") == {0: "out_of_range"}
    assert reasons(df, "float") == {0: "out_of_range"}


def test_non_ascii_deleted_on_integer_path_only(spark):
    df = frame(spark, [variant(raw_unicode=True, member_id="12é3"), variant(member_id="12é3")])
    assert LN.clean_loans_integer(df).first().member_id == 123
    # The escaped form survives the deletion and then fails as a number.
    assert reasons(df, "integer") == {0: None, 1: "bad_number"}
    assert reasons(df, "float") == {0: "bad_number", 1: "bad_number"}


def test_request_json_round_trip(spark, sf01):
    requests = LN.model_request(LN.clean_loans_float(msgs(spark, sf01)))
    encoded = LN.loan_request_json(requests)
    schema = ", ".join(f"{n} {'INT' if n == 'term' else 'FLOAT'}" for n in LN.REQUEST_FIELDS)
    decoded = encoded.select(*LN.KEY, F.from_json("request", schema).alias("r")).select(*LN.KEY, "r.*")
    assert rows(decoded) == rows(requests)


def test_return_model_beats_mean(spark, data_root):
    folder = f"{data_root}/sf0.1"
    history = read_table(spark, folder, "loan_history")
    template = LN.template_values(read_table(spark, folder, "feature_template"))
    training, holdout, _ = LM.split_history(history)
    model = LM.fit_return_model(LM.history_features(training, template), template)
    predicted = LM.predict(model, LM.history_features(holdout, template), "loan_id", "realized_return")
    mean = training.agg(F.avg("realized_return")).first()[0]
    stats = predicted.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("realized_return")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("realized_return")) ** 2)).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats.n == holdout.count() and stats.n >= 1000
    assert stats.model <= 0.97 * stats.mean


def test_loan_features_against_python(spark, sf01):
    import numpy as np

    template = LN.template_values(read_table(spark, sf01, "feature_template"))
    requests = LN.model_request(LN.clean_loans_float(msgs(spark, sf01)))
    features = {(r.topic_partition, r.kafka_offset): r.features for r in LN.loan_features(requests, template).collect()}
    names = [n for n, _ in template]

    def widen(x):
        return float(str(np.float32(x)))

    for r in requests.collect():
        want = dict(template)
        for n in ("bc_open_to_buy", "total_il_high_credit_limit", "annual_inc", "bc_util", "dti", "loan_amnt"):
            want[n] = widen(r[n])
        want["int_rate"] = widen(r.int_rate) / 100
        want["term_36_months"], want["term_60_months"] = (1.0, 0.0) if r.term == 36 else (0.0, 1.0)
        want["funded_amnt"] = widen(r.fund_rate) / 100 * widen(r.loan_amnt)
        got = features[(r.topic_partition, r.kafka_offset)]
        assert len(got) == len(names)
        for name, g in zip(names, got):
            w = want[name]
            assert (g is None and w is None) or abs(g - w) <= 1e-9 * max(1.0, abs(w)), (name, g, w)


def test_history_scores_laws(spark, data_root, tmp_path):
    from kestrel.jobs import loans as jobs

    folder = f"{data_root}/sf0.01"
    first = jobs.loan_history_scores(spark, folder)
    again = jobs.loan_history_scores(spark, folder)
    open_loans = read_table(spark, folder, "loan_history").where("realized_return IS NULL").select("loan_id")
    assert sorted(r.loan_id for r in first.collect()) == sorted(r.loan_id for r in open_loans.collect())
    assert rows(first) == rows(again)
    for r in first.collect():
        assert r.status == "success" and abs(round(float(r.data), 3) - float(r.data)) < 1e-6


def test_topic_publish_round_trip(spark, sf01):
    from kestrel.jobs import loans as jobs

    published = jobs.topic_publish(spark, sf01, topic="applications-test")
    source = msgs(spark, sf01)
    assert published.count() == source.count()
    clean = source.where(~F.col("value").contains("\n") & ~F.col("value").contains("  "))
    assert published.join(clean.select(F.col("kafka_key").alias("key"), "value"), ["value"], "left_semi").count() \
        >= clean.count() > 0
    assert published.where(F.col("value").contains("\n")).count() == 0
