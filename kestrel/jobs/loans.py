"""Loan jobs in batch: cleaning, requests, features, quarantine, the return model.

Each job takes ``(spark, folder)`` with ``<table>.parquet`` files in ``folder``.
Models are kept in an append-only registry below ``spark.checkpoint.dir`` (one
registry per input folder), so the scoring streams load what the fit saved.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.jobs.common import DECISIONS_DB, decisions_database, table_location
from kestrel.plans import drift
from kestrel.plans import loan_model as LM
from kestrel.plans import loans as LN
from kestrel.session import run_path, work_path
from kestrel.sources.models import latest_model_path, register_model
from kestrel.sources.storage import publish_and_verify
from kestrel.sources.tables import input_version, read_table

RETURN_MODEL = "loan_return"
REJECTS_TABLE = f"{DECISIONS_DB}.loan_rejects"


def model_registry(spark: SparkSession, folder: str) -> str:
    """The model registry folder for the present loan history of ``folder``."""
    return work_path(spark, "models", input_version(spark, folder, "loan_history", "feature_template"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The loan-application topic as a batch table."""
    return read_table(spark, folder, "loan_messages")


def template(spark: SparkSession, folder: str) -> list[tuple[str, float | None]]:
    """The default feature row as ``[(column, value)]``."""
    return LN.template_values(read_table(spark, folder, "feature_template"))


def clean_loans_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Messages cleaned by the integer rules to eleven typed fields."""
    return LN.clean_loans_integer(messages(spark, folder))


def clean_loans_float(spark: SparkSession, folder: str) -> DataFrame:
    """Messages cleaned by the float rules: eleven text fields, four repaired."""
    return LN.clean_loans_float(messages(spark, folder))


def model_request(spark: SparkSession, folder: str) -> DataFrame:
    """Float-path cleaned loans as model requests (nine floats and a term)."""
    return LN.model_request(LN.clean_loans_float(messages(spark, folder)))


def loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 180-value feature row of each model request."""
    requests = LN.model_request(LN.clean_loans_float(messages(spark, folder)))
    return LN.loan_features(requests, template(spark, folder))


def loan_request_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each model request as the JSON payload a scoring service receives."""
    return LN.loan_request_json(LN.model_request(LN.clean_loans_float(messages(spark, folder))))


def loan_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages of both paths, stored and published as the ``loan_rejects`` table
    in the decisions database."""
    rejects = LN.loan_rejects(messages(spark, folder))
    path = f"{run_path(spark, 'loan_rejects')}/rejects"
    rejects.write.parquet(path)
    stored = spark.read.parquet(path)
    decisions_database(spark)
    return publish_and_verify(stored, REJECTS_TABLE, path=table_location(spark, REJECTS_TABLE))


def loan_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per cleaning path and outcome, to watch feed quality."""
    return LN.loan_reject_summary(messages(spark, folder))


def repeated_loan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once, with first position, copies and times."""
    return LN.repeated_loan_messages(messages(spark, folder))


def fit_and_register(spark: SparkSession, folder: str) -> tuple[PipelineModel, str]:
    """Fit the return model on loans with known outcomes (not the holdout) and register it."""
    history = read_table(spark, folder, "loan_history")
    tpl = template(spark, folder)
    training, _, _ = LM.split_history(history)
    rows = LM.history_features(training, tpl).persist()
    model = LM.fit_return_model(rows, tpl)
    rows.unpersist()
    path = register_model(spark, model_registry(spark, folder), model, RETURN_MODEL)
    return PipelineModel.load(path), path


def return_model_version(spark: SparkSession, folder: str) -> tuple[PipelineModel, str]:
    """The newest registered return model for ``folder`` and its path; fitted once if there is none."""
    path = latest_model_path(spark, model_registry(spark, folder), RETURN_MODEL)
    if path is None:
        return fit_and_register(spark, folder)
    return PipelineModel.load(path), path


def return_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The newest registered return model for ``folder`` (fitted once if there is none)."""
    return return_model_version(spark, folder)[0]


def loan_return_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and report holdout predictions ``(loan_id, prediction)``."""
    model, _ = fit_and_register(spark, folder)
    history = read_table(spark, folder, "loan_history")
    _, holdout, _ = LM.split_history(history)
    return LM.predict(model, LM.history_features(holdout, template(spark, folder)), "loan_id")


def loan_history_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score open loans with the saved return model (loaded once, not refitted)."""
    model = return_model(spark, folder)
    _, _, open_loans = LM.split_history(read_table(spark, folder, "loan_history"))
    scored = LM.predict(model, LM.history_features(open_loans, template(spark, folder)), "loan_id")
    return scored.select(
        "loan_id", F.round("prediction", 3).cast("float").alias("data"), F.lit("success").alias("status")
    )


def loan_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """For each feature a loan sets, how far live requests are from the loans the model was trained on."""
    return drift.loan_feature_drift(read_table(spark, folder, "loan_history"), model_request(spark, folder))


def topic_publish(spark: SparkSession, folder: str, topic: str = "loan-applications",
                  fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Publish every message as a keyed single-line payload to ``topic``.

    With ``fmt='kafka'`` the rows go to the broker named in ``options``; any file format
    writes one folder per topic below a fresh run folder. Returns the published rows.
    """
    from kestrel.sources.topics import publish_to_topic

    payloads = LN.publish_payloads(messages(spark, folder))
    if fmt == "kafka":
        publish_to_topic(payloads, topic, "kafka", options or {})
        return payloads
    root = run_path(spark, "topics")
    publish_to_topic(payloads, topic, fmt, {"path": root, **(options or {})})
    return spark.read.schema("key STRING, value STRING").format(fmt).load(f"{root}/{topic}")
