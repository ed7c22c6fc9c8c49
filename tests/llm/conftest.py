"""Documents as small tables, with the odd rows that every operator must bear."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture()
def documents(spark) -> Callable[..., DataFrame]:
    """Make a table of documents from rows of ``(doc_id, text, source)``."""
    return lambda rows: spark.createDataFrame(rows, SCHEMA)
