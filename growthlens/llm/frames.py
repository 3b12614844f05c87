"""Passing whole texts through numpy: Arrow batches in, added columns out."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthlens.sources.tables import saved as saved

remembered: dict = {}  # what this process keeps for later tasks of the same operator, until another one releases it


def add_columns(df: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list], keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns ``fields`` (DDL) that ``compute`` makes of each Arrow batch.

    ``keep`` names the input columns to return (all if None); those named like
    a new column are replaced by it.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in compute(batch)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, names=schema.names)
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Forget what is ``remembered`` and give unused memory back to the machine: Python workers live on, and later stages need it too."""
    remembered.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim:
        trim(0)


def one_task_each(files: DataFrame, order: str) -> DataFrame:
    """``files``, a short list of addresses, with one partition for each row.

    Their number is given, so adaptive execution does not merge them for being small.
    """
    number = F.row_number().over(Window.orderBy(order)) - 1
    return files.withColumn("_task", number).repartitionByRange(max(1, files.count()), "_task").drop("_task")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, at, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of at most ``limit`` bytes each; a longer row is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last
