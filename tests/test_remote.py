"""Remote calls: one reply per row, failures recorded as data, replies parsed in the JVM."""

from __future__ import annotations

import json
import math
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from kestrel.operators.remote import RemoteScorer, keyed_fetch
from kestrel.plans import loans as LN
from kestrel.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flaky_service(url):
    """A made-up page service: ids ending in 9 fail, others echo the id."""
    key = url.rsplit("/", 1)[-1]
    if key.endswith("9"):
        raise OSError("connection reset")
    return 200, json.dumps({"id": key})


def arithmetic_service(payload):
    """A made-up scoring service; amounts that are multiples of 7,000 fail, 3,000s reply with text."""
    r = json.loads(payload)
    if r["loan_amnt"] % 7000 == 0:
        raise ConnectionError("down")
    if r["loan_amnt"] % 3000 == 0:
        return "<html>busy</html>"
    return json.dumps({"data": (math.floor(r["int_rate"]) * 4 + r["term"] + math.floor(r["loan_amnt"] / 5000)) / 1000,
                       "status": "success"})


def test_keyed_fetch_records_failures(spark):
    urls = spark.range(200).select(F.concat(F.lit("https://pages.example.test/p/"), F.col("id").cast("string")).alias("url"))
    got = keyed_fetch(urls, "url", flaky_service, partitions=4).collect()
    assert len(got) == 200
    for r in got:
        if r.url.endswith("9"):
            assert r.http_status is None and r.body is None and "connection reset" in r.error
        else:
            assert r.http_status == 200 and json.loads(r.body)["id"] == r.url.rsplit("/", 1)[-1] and r.error is None


def test_remote_scorer(spark, sf01):
    requests = LN.model_request(LN.clean_loans_float(read_table(spark, sf01, "loan_messages")))
    scored = RemoteScorer(arithmetic_service, partitions=4).score(requests)
    assert scored.count() == requests.count()
    for r in scored.collect():
        if r.loan_amnt % 7000 == 0 or r.loan_amnt % 3000 == 0:
            assert r.score_error is not None and r.data is None
        else:
            want = (math.floor(r.int_rate) * 4 + r.term + math.floor(r.loan_amnt / 5000)) / 1000
            assert r.score_error is None and r.status == "success" and abs(r.data - want) < 1e-6
