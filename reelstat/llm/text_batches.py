"""Helpers for processing texts on executors as flat NumPy arrays, in size-bounded batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.documents import null_to_empty
from reelstat.workers import slice_rows_by_size, distribute_library

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_cols
) -> Column:
    """Apply ``func`` to Arrow arrays of whole texts, about ``SLICE_BYTES`` at a time.

    Nulls are replaced with empty strings and invalid UTF-8 with U+FFFD before ``func`` is called.
    ``extra_cols`` are sliced to the same rows and passed along. If the session has no Arrow batch
    byte limit, it is also set to ``SLICE_BYTES``, because batches of Spark's default size would be
    held in memory several times over across the JVM and Python.
    """
    distribute_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_rows_by_size(flatten_bytes(columns[0])[1], SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it at every reference.
    text_udf = F.arrow_udf(apply_in_slices, result_type).asNondeterministic()
    return text_udf(F.make_valid_utf8(null_to_empty(text)), *extra_cols)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
