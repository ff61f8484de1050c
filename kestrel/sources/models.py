"""A small append-only registry of saved models.

Each fit is saved to its own folder and recorded as one row in ``<registry>/_index``
(Parquet, appended). Loaders pick the newest entry, so saving never overwrites or
deletes an earlier model and readers never see a half-written one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def register_model(spark: SparkSession, registry: str, model, name: str) -> str:
    """Save ``model`` (any Spark ML writable) to a new folder and record it; returns the folder."""
    path = f"{registry.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    model.save(path)
    record_model(spark, registry, path, name)
    return path


def record_model(spark: SparkSession, registry: str, path: str, name: str) -> None:
    """Record an already saved model folder as the newest entry for ``name``."""
    entry = spark.createDataFrame(
        [(name, path, dt.datetime.now(dt.timezone.utc))], "name string, model_path string, created_at timestamp"
    )
    entry.coalesce(1).write.mode("append").parquet(f"{registry.rstrip('/')}/_index")


def latest_model_path(spark: SparkSession, registry: str, name: str) -> str | None:
    """Folder of the newest model recorded under ``name``, or None."""
    try:
        index = spark.read.parquet(f"{registry.rstrip('/')}/_index")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = index.where(F.col("name") == name).orderBy(F.col("created_at").desc()).limit(1).collect()
    return newest[0]["model_path"] if newest else None


def load_latest(spark: SparkSession, registry: str, name: str, kind=PipelineModel):
    """The newest model recorded under ``name`` loaded with ``kind.load``, or None."""
    path = latest_model_path(spark, registry, name)
    return kind.load(path) if path else None
