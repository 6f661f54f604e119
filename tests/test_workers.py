"""Tests for rebatching and slicing the Arrow batches that a task receives."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstat.workers import slice_rows_by_size, rebatch_by_key


@settings(deadline=None)
@given(st.lists(st.integers(0, 12)).map(sorted), st.integers(1, 9), st.integers(1, 9))
def test_rebatch_by_key_preserves_rows_without_splitting_groups(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_batch_size)
    output_batches = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(output_batches, []) == keys
    assert sum(len(set(batch)) for batch in output_batches) == len(set(keys))
    assert all(
        0 < len(batch) <= target_batch_size + batch.count(batch[-1])
        for batch in output_batches
    )


def test_slice_exceeds_target_size_by_at_most_one_row():
    slices = slice_rows_by_size(np.cumsum([0, 3, 3, 3, 50, 0, 1]), 5)
    assert slices == [slice(0, 2), slice(2, 4), slice(4, 6)]
