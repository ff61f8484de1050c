"""How far the features that a live stream feeds the return model are from those it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.running_totals import running_totals
from kestrel.plans.loan_model import history_overrides
from kestrel.plans.loans import MODEL_REQUEST_SQL, feature_overrides

SIDES = ("trained", "live")


def feature_values(df: DataFrame, overrides: dict[str, Column], side: str) -> DataFrame:
    """``(feature, value, trained, live)``: how many rows of one side hold each value, to six decimals."""
    values = F.array(*(F.struct(F.lit(name).alias("feature"), F.round(c.cast("double"), 6).alias("value")) for name, c in overrides.items()))
    counted = df.select(F.inline(values)).where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("n"))
    return counted.select("feature", "value", *((F.col("n") if s == side else F.lit(0).cast("bigint")).alias(s) for s in SIDES))


def loan_feature_drift(history: DataFrame, requests: DataFrame) -> DataFrame:
    """One row for each feature that a loan sets, comparing funded loans of known outcome with live requests.

    ``drift`` is the greatest difference between the two sides' shares of values at or below
    any number: 0 for equal distributions, 1 if one side lies wholly below the other. Missing
    values are left out; without any on one side its mean and ``drift`` are null.
    Columns: feature, trained_values, live_values, trained_mean, live_mean, drift.
    """
    known = history.where(F.col("realized_return").isNotNull())
    counts = (feature_values(known, history_overrides(), "trained").unionByName(feature_values(requests, feature_overrides(), "live"))
              .groupBy("feature", "value").agg(*(F.sum(s).alias(s) for s in SIDES)))
    # Equal values are one row by now, so no value is common enough to burden a task.
    steps = running_totals(counts.withColumns({f"{s}_here": F.col(s) for s in SIDES}), "feature", "value", SIDES)
    all_of = {s: F.max(s) for s in SIDES}
    # Shares need the totals, which the last step of each feature holds.
    totals = steps.groupBy("feature").agg(
        *(all_of[s].alias(f"{s}_values") for s in SIDES),
        *((F.sum(F.col("value") * F.col(f"{s}_here")) / F.nullif(all_of[s], F.lit(0))).alias(f"{s}_mean") for s in SIDES))
    trained, live = (F.col(s) / F.nullif(F.col(f"{s}_values"), F.lit(0)) for s in SIDES)
    drift = steps.join(totals, "feature").groupBy("feature").agg(F.max(F.abs(trained - live)).alias("drift"))
    names = history.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, feature_overrides()))).alias("feature"))
    return (names.join(totals, "feature", "left").join(drift, "feature", "left")
            .select("feature", *(F.coalesce(f"{s}_values", F.lit(0)).alias(f"{s}_values") for s in SIDES), "trained_mean", "live_mean", "drift"))


_COPIED = ["bc_open_to_buy", "total_il_high_credit_limit", "annual_inc", "bc_util", "dti", "loan_amnt"]


def _side_sql(side: str, table: str, number: str, funded: str) -> str:
    fields = {**{name: number.format(name) for name in _COPIED}, "int_rate": f"{number.format('int_rate')} / 100",
              "term_36_months": "CASE WHEN term = 36 THEN 1.0 ELSE 0.0 END", "term_60_months": "CASE WHEN term = 36 THEN 0.0 ELSE 1.0 END",
              "funded_amnt": funded}
    return " UNION ALL ".join(f"SELECT '{side}' AS side, '{name}' AS feature, round(CAST({value} AS DOUBLE), 6) AS value FROM {table}"
                              for name, value in fields.items())


LOAN_FEATURE_DRIFT_SQL = f"""
WITH requests AS ({MODEL_REQUEST_SQL}),
known AS (SELECT * FROM loan_history WHERE realized_return IS NOT NULL),
vals AS (
  {_side_sql('trained', 'known', '{}', 'funded_amnt')}
  UNION ALL
  {_side_sql('live', 'requests', 'CAST(CAST({} AS VARCHAR) AS DOUBLE)', 'CAST(CAST(fund_rate AS VARCHAR) AS DOUBLE) / 100 * CAST(CAST(loan_amnt AS VARCHAR) AS DOUBLE)')}
),
totals AS (
  SELECT feature, count(value) FILTER (side = 'trained') AS trained_values, count(value) FILTER (side = 'live') AS live_values,
         avg(value) FILTER (side = 'trained') AS trained_mean, avg(value) FILTER (side = 'live') AS live_mean
  FROM vals GROUP BY feature
),
steps AS (
  SELECT feature, sum(count(*) FILTER (side = 'trained')) OVER w AS trained, sum(count(*) FILTER (side = 'live')) OVER w AS live
  FROM vals WHERE value IS NOT NULL GROUP BY feature, value WINDOW w AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, trained_values, live_values, trained_mean, live_mean,
       max(abs(trained / nullif(trained_values, 0) - live / nullif(live_values, 0))) AS drift
FROM totals LEFT JOIN steps USING (feature) GROUP BY ALL
"""
