"""Running this package's Python on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from litcrawl.session import ship_package


SMALL_BATCH = 2 << 20  # bytes


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SMALL_BATCH`` bytes.

    What a task makes of its rows, and what goes back to Spark at once, then doesn't
    follow the size of Spark's batches, which is set in rows.
    """
    for batch in batches:
        rows = max(1, len(batch) * SMALL_BATCH // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``mapInArrow`` with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_groups(df: DataFrame, key: str, function: Callable, schema) -> DataFrame:
    """``applyInArrow`` per value of ``key``, with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(function, schema)
