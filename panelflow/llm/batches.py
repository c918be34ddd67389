"""Arrow functions over tables of texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow(function, schema)`` with batches of about ``BATCH_BYTES``.

    Spark's own limits are 10,000 rows and 64 MB, and a task holds several
    copies of a batch: in the executor's off-heap memory and in its Python
    worker.  The limit is a session setting, so it stays for later Arrow
    transfers of the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)
