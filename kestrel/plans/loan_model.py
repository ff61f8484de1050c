"""The loan return model: features from the default template, a boosted-tree fit, scoring.

Training rows come from funded loans with a known outcome. Each row's features follow
the same 180-column template the scoring streams use, with the row's own credit
fields in place, so a model fitted here scores stream requests unchanged. The model
— a SQL stage that imputes missing values and the boosted trees — is one
``PipelineModel`` that is saved and loaded as a unit and runs inside the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.loan_fields import percent_to_fraction
from kestrel.plans.loans import KEY, feature_array, feature_overrides, loan_features

# Fields a funded loan contributes as they are (nulls stay missing until imputed).
COPIED_FIELDS = [
    "bc_open_to_buy", "total_il_high_credit_limit", "annual_inc", "bc_util", "dti", "loan_amnt", "funded_amnt",
]


def history_overrides() -> dict[str, Column]:
    """Template columns a funded loan overwrites."""
    term = F.col("term")
    return {
        **{name: F.col(name) for name in COPIED_FIELDS},
        "int_rate": percent_to_fraction(F.col("int_rate")),
        "term_36_months": F.when(term == 36, 1.0).otherwise(0.0),
        "term_60_months": F.when(term == 36, 0.0).otherwise(1.0),
    }


def history_features(history: DataFrame, template: list[tuple[str, float | None]]) -> DataFrame:
    """``(loan_id, realized_return, features)`` for every loan in the history."""
    return history.select("loan_id", "realized_return", feature_array(template, history_overrides()).alias("features"))


def split_history(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(training, holdout, open)``: known outcomes split by ``loan_id % 5``; open loans."""
    known = history.where(F.col("realized_return").isNotNull())
    return (
        known.where(F.col("loan_id") % 5 != 0),
        known.where(F.col("loan_id") % 5 == 0),
        history.where(F.col("realized_return").isNull()),
    )


FILLED = "filled_features"


def imputation_stage(template: list[tuple[str, float | None]], training: DataFrame) -> SQLTransformer:
    """A SQL stage that picks the features that differ between loans and fills missing ones.

    Copied credit fields take their training median (one aggregation over the training
    rows), the others 0. All other columns of the template are the same in every row, so
    trees cannot split on them. The fill values are baked into the saved statement.
    """
    names = [name for name, _ in template]
    varying = [names.index(n) for n in history_overrides() if n in names]
    imputed = [names.index(n) for n in COPIED_FIELDS if n in names]
    medians = training.select(
        *[F.percentile_approx(F.col("features")[i], 0.5, 10000).alias(f"m{i}") for i in imputed]
    ).first() if imputed else []
    fills = {i: float(m) for i, m in zip(imputed, medians or []) if m is not None}
    filled = ", ".join(f"coalesce(features[{i}], {fills.get(i, 0.0)!r}D)" for i in varying)
    return SQLTransformer(statement=f"SELECT *, array({filled}) AS {FILLED} FROM __THIS__")


def _trees(seed: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="vector", labelCol="realized_return", predictionCol="prediction",
        maxIter=80, maxDepth=4, stepSize=0.1, subsamplingRate=0.8, minInstancesPerNode=20, seed=seed,
    )


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector(F.col(FILLED)))


def fit_return_model(training: DataFrame, template: list[tuple[str, float | None]], seed: int = 7) -> PipelineModel:
    """Fit on ``history_features`` rows: imputation stage, then boosted trees.

    The feature vector is built straight from the filled array (no per-column
    assembly), which keeps scoring cheap on wide rows.
    """
    impute = imputation_stage(template, training)
    trees = _trees(seed).fit(_with_vector(impute.transform(training)))
    return PipelineModel(stages=[impute, trees])


def transform(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Apply a fitted return model to rows holding a ``features`` array."""
    impute, trees = model.stages
    return trees.transform(_with_vector(impute.transform(features)))


def predict(model: PipelineModel, features: DataFrame, *keep: str) -> DataFrame:
    """``(*keep, prediction)`` for rows holding a ``features`` array."""
    return transform(model, features).select(*keep, F.col("prediction").cast("double").alias("prediction"))


class ReturnModelScorer:
    """Scores model requests in-process with a loaded return model.

    ``score`` adds ``data`` (predicted return per unit funded, rounded to three places,
    as FLOAT) and ``status`` ('success'). Rows keep their other columns.
    """

    def __init__(self, model: PipelineModel, template: list[tuple[str, float | None]]):
        self.model = model
        self.template = template

    def score(self, requests: DataFrame) -> DataFrame:
        features = requests.withColumn("features", feature_array(self.template, feature_overrides()))
        scored = transform(self.model, features)
        return scored.select(
            *requests.columns,
            F.round(F.col("prediction"), 3).cast("float").alias("data"),
            F.lit("success").alias("status"),
            F.lit(None).cast("string").alias("score_error"),
        )


__all__ = [
    "KEY", "history_features", "split_history", "fit_return_model", "predict", "transform",
    "ReturnModelScorer", "loan_features",
]
