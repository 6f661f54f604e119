"""Helpers for running NumPy code on executors in bounded-size batches."""

import io
import threading
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reelstat.scratch import create_scratch_dir
from reelstat.sources.paths import write_new_file

_contexts_with_library = weakref.WeakSet()
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors.

    No-op if the library was loaded from an archive, since ``spark-submit`` already distributes it.
    """
    package_dir = Path(__file__).resolve().parent
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        zip_path = (
            f"{create_scratch_dir(spark, 'library')}/{package_dir.name}-sources.zip"
        )
        write_new_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_library.add(spark.sparkContext)


def slice_rows_by_size(offsets: np.ndarray, target_size: int) -> list[slice]:
    """Split rows, given their offsets, into slices exceeding ``target_size`` by at most one row."""
    split_points = np.flatnonzero(np.diff(offsets[:-1] // target_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points, len(offsets) - 1])
    ]


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of about ``target_rows``, keeping groups intact."""
    buffer, num_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered_rows += batch.num_rows
        if num_buffered_rows > target_rows:
            table = pa.Table.from_batches(buffer).combine_chunks()
            group_offsets = get_run_offsets(table[key].to_numpy())
            *complete_chunks, last_chunk = slice_rows_by_size(
                group_offsets, target_rows
            )
            yield from (
                table[group_offsets[chunk.start] : group_offsets[chunk.stop]]
                for chunk in complete_chunks
            )
            remainder = table[group_offsets[last_chunk.start] :]
            buffer = remainder.to_batches()
            num_buffered_rows = remainder.num_rows
    if num_buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()
