"""A point in a plan that filters stay above."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """Emit the rows through a generator so later filters stay above this point.

    Without it the optimizer pushes a filter on a computed column (such as a reject
    reason) below the projection and inlines the parse into the filter, evaluating it
    once per referenced field instead of once per row.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
