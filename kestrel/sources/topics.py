"""Message topics: subscribing as a stream and publishing keyed payloads.

In production the topic is Kafka (``fmt='kafka'``; the connector package must be on
the classpath). Any file format can stand in for a topic: a folder of files with the
message columns, read as a file stream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import schemas


def topic_source(spark: SparkSession, fmt: str, options: Mapping[str, str], path: str | None = None) -> DataFrame:
    """A streaming frame of messages: ``topic_partition, kafka_offset, kafka_key, value, kafka_ts``.

    For Kafka, ``options`` carries ``kafka.bootstrap.servers`` and ``subscribe``; the
    binary key and value are cast to text. For files, ``path`` is the topic folder and
    ``options`` are reader options (e.g. ``pathGlobFilter``, ``maxFilesPerTrigger``).
    """
    reader = spark.readStream.format(fmt).options(**dict(options))
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("key").cast("string").alias("kafka_key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("kafka_ts"),
        )
    return reader.schema(schemas.LOAN_MESSAGES).load(path)


def publish_to_topic(payloads: DataFrame, topic: str, fmt: str, options: Mapping[str, str]) -> None:
    """Send ``(key, value)`` rows to ``topic``; a null key sends an unkeyed message.

    File formats write to ``<options['path']>/<topic>`` and fail if it already exists.
    """
    opts = dict(options)
    rows = payloads.select("key", "value")
    if fmt == "kafka":
        rows.write.format("kafka").option("topic", topic).options(**opts).save()
        return
    root = opts.pop("path")
    rows.write.mode("error").format(fmt).options(**opts).save(f"{root.rstrip('/')}/{topic}")
