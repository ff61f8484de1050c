"""Helpers for operators that read whole texts in Arrow batches.

A DataFrame is packed into one ``row`` struct before an operator adds columns, so a
table may carry any further columns, also ones named like an operator's results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 8 << 20


def packed(df: DataFrame, **columns: Column | str) -> DataFrame:
    """``df`` as one struct column ``row``, beside the named ``columns``."""
    return df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"),
                     *(F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in columns.items()))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` cut so that each part holds about ``SLICE_BYTES`` of ``column``, one row at least."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch[column]), 0).cast(pa.int64())).to_numpy()
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(ends.searchsorted(before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A string or binary column as UTF-8 bytes; null is empty."""
    return [t or b"" for t in batch[column].cast(pa.binary()).to_pylist()]


def add_columns(df: DataFrame, text: str, added: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Append the columns declared by the DDL string ``added``; ``text`` is read and dropped.

    ``compute`` gets a slice of a batch and returns one list or Arrow array for each added column.
    """
    fields = T.StructType.fromDDL(added).fields
    kept = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType(kept + fields)
    kinds = to_arrow(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = [v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in zip(compute(part), kinds)]
                yield pa.RecordBatch.from_arrays([part[f.name] for f in kept] + new, names=schema.names)

    return df.mapInArrow(run, schema)


def to_arrow(fields: list[T.StructField]) -> list[pa.DataType]:
    """The Arrow types of simple and array columns."""
    simple = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
              "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}

    def kind(t: T.DataType) -> pa.DataType:
        return pa.list_(kind(t.elementType)) if isinstance(t, T.ArrayType) else simple[t.simpleString()]

    return [kind(f.dataType) for f in fields]


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The columns of ``row``, then the ``added`` ones, which replace any of the same name."""
    names = [f.name for f in df.schema["row"].dataType.fields if f.name.lower() not in {a.lower() for a in added}]
    return df.select(*(F.col(f"row.`{n}`") for n in names), *added)
