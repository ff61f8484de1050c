"""Genre recommendations and feature drift: equal to SQL over the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators.running_totals import running_totals
from kestrel.plans.content import CONTENT_RECOMMENDATIONS_SQL, content_recommendations
from kestrel.plans.drift import LOAN_FEATURE_DRIFT_SQL, loan_feature_drift
from kestrel.plans.loans import clean_loans_float, model_request
from kestrel.sources.tables import read_tables
from tests.conftest import duck, rows, same_rows


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_genre_recommendations_equal_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    same_rows(content_recommendations(*read_tables(spark, folder, "owned_games", "game_catalog")), duck(folder, CONTENT_RECOMMENDATIONS_SQL))


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_drift_equals_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    history, messages = read_tables(spark, folder, "loan_history", "loan_messages")
    same_rows(loan_feature_drift(history, model_request(clean_loans_float(messages))), duck(folder, LOAN_FEATURE_DRIFT_SQL))


def test_drift_without_live_values_keeps_ten_rows(spark, odd):
    history, messages = read_tables(spark, odd, "loan_history", "loan_messages")
    found = loan_feature_drift(history, model_request(clean_loans_float(messages.limit(0)))).collect()
    assert len(found) == 10
    assert all((r.live_values, r.live_mean, r.drift) == (0, None, None) for r in found)


def test_running_totals_cross_partitions(spark):
    numbers = spark.range(1000).select(F.when(F.col("id") < 900, "a").otherwise("b").alias("g"), F.col("id").alias("at"), F.lit(1).cast("bigint").alias("n"))
    found = running_totals(numbers, "g", "at", ["n"], partitions=7)
    assert rows(found) == sorted((("a", i, i + 1) if i < 900 else ("b", i, i - 899) for i in range(1000)), key=repr)
