"""Calls to outside services from executors: fetching replies and remote scoring.

The network call is the only per-row Python here. Rows are spread over ``partitions``
tasks with ``repartition`` and each task issues its calls through a small thread pool,
so a slow service is called with bounded parallelism per task. The transport is
injected (any picklable callable), which keeps credentials and endpoints out of the
code and lets tests use a local stand-in. Parsing of replies happens back in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.plans.loans import LOAN_FIELDS, REQUEST_FIELDS

# Python workers receive this module's code with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# transport(url) -> (http_status, body); raising records the failure in ``error``.
FetchTransport = Callable[[str], tuple[int, str]]
# transport(json_payload) -> reply text; raising marks the row as failed.
ScoreTransport = Callable[[str], str]


def _call_all(func: Callable, items: list, threads: int) -> list:
    def guarded(item):
        try:
            return func(item), None
        except Exception as exc:  # a failed call becomes data, not a failed task
            return None, f"{type(exc).__name__}: {exc}"

    if threads <= 1 or len(items) <= 1:
        return [guarded(i) for i in items]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(guarded, items))


def keyed_fetch(
    df: DataFrame, url: str, transport: FetchTransport, partitions: int | None = None, threads: int = 4
) -> DataFrame:
    """Adds ``http_status``, ``body`` and ``error`` to each row by fetching its ``url``."""
    source = df.repartition(partitions) if partitions else df
    schema = source.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema}, http_status bigint, body string, error string"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = _call_all(transport, list(batch[url]), threads)
            batch = batch.copy()
            batch["http_status"] = pd.array([r[0][0] if r[0] else None for r in results], dtype="Int64")
            batch["body"] = [r[0][1] if r[0] else None for r in results]
            batch["error"] = [r[1] for r in results]
            yield batch

    return source.mapInPandas(fetch, out_schema)


def posted(requests: DataFrame, fields: Sequence[str], transport: ScoreTransport,
           partitions: int | None = None, threads: int = 4) -> DataFrame:
    """Posts ``fields`` of each row as a JSON object; adds the reply's text ``_reply`` or the ``_error`` of the call."""
    staged = requests.withColumn("_payload", F.to_json(F.struct(*[F.col(n) for n in fields])))
    if partitions:
        staged = staged.repartition(partitions)
    schema = staged.schema.simpleString()[len("struct<"):-1] + ", _reply string, _error string"

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = _call_all(transport, list(batch["_payload"]), threads)
            batch = batch.copy()
            batch["_reply"] = [r[0] for r in results]
            batch["_error"] = [r[1] for r in results]
            yield batch

    return staged.mapInPandas(post, schema)


class RemoteScorer:
    """Scores model requests with an outside service.

    Each request is encoded as JSON (ten numbers), posted through ``transport``, and the
    reply ``{"data": ..., "status": ...}`` is parsed with ``from_json``. A failed call,
    a reply that is not JSON or a ``data`` that is not a number sets ``score_error``.
    """

    def __init__(self, transport: ScoreTransport, partitions: int | None = None, threads: int = 4):
        self.transport, self.partitions, self.threads = transport, partitions, threads

    def score(self, requests: DataFrame) -> DataFrame:
        replied = posted(requests, REQUEST_FIELDS, self.transport, self.partitions, self.threads)
        reply = F.from_json("_reply", "data STRING, status STRING")
        data = reply["data"].try_cast("double")
        error = (
            F.when(F.col("_error").isNotNull(), F.col("_error"))
            .when(reply.isNull() | data.isNull(), F.lit("unusable reply"))
        )
        return replied.select(
            *requests.columns,
            F.round(data, 3).cast("float").alias("data"),
            reply["status"].alias("status"),
            error.alias("score_error"),
        )


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


class LoanService:
    """Scores cleaned loans with an outside service, as the scorer of a loan stream.

    Each loan is posted as a JSON object of its eleven cleaned fields. A reply is usable if
    it is a JSON object with a text ``status`` and with ``data``, a number or a text holding
    one. Anything else, a failed call included, sets ``score_error`` for this loan only.
    """

    repeatable = False  # the same call may have another outcome next time

    def __init__(self, transport: ScoreTransport, partitions: int | None = None, threads: int = 4):
        self.transport, self.partitions, self.threads = transport, partitions, threads

    def score(self, requests: DataFrame) -> DataFrame:
        J.accept_repeated_keys(requests.sparkSession)
        replied = posted(requests, LOAN_FIELDS, self.transport, self.partitions, self.threads)
        read = replied.withColumn("_reply", J.parse(F.col("_reply")))
        reply = F.when(J.is_object(F.col("_reply")), F.col("_reply"))
        data, status = F.variant_get(J.member(reply, "$.data"), "$", "string"), J.typed(reply, "$.status", "string")
        usable = F.coalesce(data.rlike(NUMBER), F.lit(False)) & status.isNotNull()
        return read.select(
            *requests.columns,
            F.when(usable, F.trim(data).try_cast("float")).alias("data"),
            status.alias("status"),
            F.when(~usable, F.coalesce("_error", F.lit("unusable reply"))).alias("score_error"),
        )
