"""Small helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.types import StructType


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that Python lists of texts stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def extended(schema: StructType, more: str) -> StructType:
    """``schema`` followed by the fields that ``more`` names in SQL notation."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
