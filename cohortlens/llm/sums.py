"""Add up arrays of fixed size over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Cells of one part of an array on its way between tasks.
_PART = 1 << 14


def summed(df: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], cells: int) -> np.ndarray:
    """Sum of the arrays that ``add(total, batch)`` fills with the rows of each batch.

    Every task keeps one array of ``cells`` floats, whatever its number of rows, and passes on
    the parts that are not zero.  They are added part by part as they stream in, so neither a
    task nor the caller ever holds more than one whole array.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.float64)
        for batch in batches:
            add(total, batch)
        yield from _parts({i: total[at:at + _PART] for i, at in enumerate(range(0, cells, _PART))})

    parts = df.mapInArrow(fill, "part int, cells binary").repartition("part").mapInArrow(_add_parts, "part int, cells binary")
    total = np.zeros(cells, np.float64)
    for row in parts.toLocalIterator():
        values = np.frombuffer(row["cells"], np.float64)
        total[row["part"] * _PART:row["part"] * _PART + len(values)] += values
    return total


def _parts(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for i, values in parts.items():
        if values.any():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["part", "cells"])


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values = np.frombuffer(cells.as_buffer(), np.float64)
            if i in totals:
                totals[i] += values
            else:
                totals[i] = values.copy()
    yield from _parts(totals)
