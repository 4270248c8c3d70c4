"""Add a column that Python computes from whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Starts and lengths of runs of about ``most_bytes``."""
    lengths = pc.binary_length(column) if pa.types.is_string(column.type) else pc.list_value_length(column)
    group = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most_bytes
    starts = [0, *np.flatnonzero(np.diff(group)) + 1, len(column)]
    return ((int(a), int(b - a)) for a, b in zip(starts, starts[1:]) if b > a)


def with_column(df: DataFrame, name: str, source: str, kind: str, make: Callable[[pa.RecordBatch], pa.Array],
                most_bytes: int = 4_000_000) -> DataFrame:
    """``df`` with column ``name`` of type ``kind``, replacing one of that name.

    ``make`` gets rows in runs of about ``most_bytes`` of ``source``, a text
    or list column, so that very long values are handled a few at a time.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(*part) for part in _slices(batch[source], most_bytes)):
                yield pa.RecordBatch.from_arrays([*rows.columns, make(rows)], [*batch.schema.names, name])

    kept = df.drop(name)
    return kept.mapInArrow(work, kept.withColumn(name, F.lit(None).cast(kind)).schema)
