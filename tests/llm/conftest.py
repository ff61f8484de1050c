from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """A small DataFrame from rows; all rows of these tests are made up."""
    def make(rows, schema):
        return spark.createDataFrame(rows, schema)

    return make
