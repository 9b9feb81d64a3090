"""Small tables for the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def table(spark):
    """Build a DataFrame spread over a few partitions."""

    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
