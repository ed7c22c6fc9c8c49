"""Running Python over rows that hold whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Rows sent to Python at a time.  Spark's own default suits rows of numbers; of texts it makes
# batches so large that they take a good part of an executor's memory.
TEXT_ROWS = 1_000

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` in batches of at most :data:`TEXT_ROWS` rows.

    Spark reads the number of rows from the session when the job starts, so the
    setting stays lowered there; a lower one is left alone.
    """
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= TEXT_ROWS:
        conf.set(_SETTING, TEXT_ROWS)
    return rows.mapInArrow(function, schema)
