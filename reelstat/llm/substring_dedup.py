"""Exact substring deduplication using suffix arrays built over collections of passages.

A suffix array of the whole corpus does not fit in one task, and column-wise construction requires
short strings. Texts are therefore split into passages such that identical windows share an anchor
(see ``anchors``):

1. Anchors are shuffled without their text. A passage with a unique anchor cannot be a repeat.
2. The remaining passages are extracted and partitioned by anchor. Identical passages are
   deduplicated within each task and again after the shuffle: the earliest is kept, and the rest
   are marked as repeats in full.
3. Each task sorts the suffixes of all distinct passages that share an anchor, one bounded
   collection at a time (see ``collection_bwt``), and uses their longest common prefixes to find
   the windows that have an earlier occurrence.

A skewed anchor, one with very many distinct passages, is marked *crowded*. Its passages are split
into single windows and partitioned by window hash, so no group exceeds the collection size. This
multiplies the bytes shuffled, so copies of a single passage never make an anchor crowded, however
many there are. Hashes only determine where bytes are compared, never whether they are equal.
"""

import io
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.anchors import extract_anchored_passages
from reelstat.llm.collection_bwt import assign_window_ids
from reelstat.llm.documents import null_to_empty
from reelstat.llm.text_batches import SLICE_BYTES, flatten_bytes, lengths_to_offsets
from reelstat.operators.joins import join_lookup
from reelstat.scratch import create_scratch_dir, staged
from reelstat.session import unless_configured
from reelstat.workers import (
    slice_rows_by_size,
    get_run_offsets,
    distribute_library,
    rebatch_by_key,
)

MIN_BYTES = 100
COLLECTION_PASSAGES = 2000
RUNS_AT_ONCE = 100_000
# An anchor with this many distinct passages in a single slice is marked crowded immediately.
CROWDED_IN_SLICE = 32
# Approximate number of digests sampled from a full collection of distinct passages.
DIGESTS_PER_COLLECTION = 32

# Delete the anchor shuffle files once the candidates are staged, to free disk for the passages.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ORDINARY, _CROWDED, _REPEAT = range(3)
_DOCUMENT = ["doc", "tie"]
_RUN = "doc long, tie long, start int, windows int"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

Batches = Iterable[pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    collection_passages: int = COLLECTION_PASSAGES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller id, or at a smaller offset in
    the same document. Substrings are matched against the original input and never cross documents.
    Each output row has ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed UTF-8 byte ranges,
    zero-based and end-exclusive) and ``kept``, the remaining bytes. ``kept`` is binary because a
    span boundary may fall inside a multi-byte character.

    Null texts are treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, and each receives its
    result. Other columns are ignored. ``collection_passages`` bounds memory per task and does not
    affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string has at least one byte.")
    distribute_library(docs.sparkSession)
    texts = _with_order_key(docs)
    with unless_configured(docs.sparkSession, _FREE_SHUFFLE_FILES):
        candidates = staged(_find_candidate_runs(texts, min_bytes, collection_passages))
    passages = (
        texts.join(candidates, _DOCUMENT)
        .mapInArrow(
            partial(_extract_passages, min_bytes),
            f"{_RUN}, anchor long, passage binary",
        )
        .transform(_deduplicate_passages)
    )
    scratch_dir = create_scratch_dir(docs.sparkSession, "transforms")
    repeats = (
        passages.mapInArrow(
            partial(_find_repeats, min_bytes, collection_passages, scratch_dir), _RUN
        )
        .groupBy(_DOCUMENT)
        .agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("runs"))
    )
    return texts.join(repeats, _DOCUMENT, "left").mapInArrow(
        partial(_remove_repeats, min_bytes),
        "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary",
    )


def _with_order_key(docs: DataFrame) -> DataFrame:
    """Return text bytes with a non-null sort key. ``tie`` is 0 unless the id is duplicated."""
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("doc"),
        F.make_valid_utf8(null_to_empty("text")).cast("binary").alias("bytes"),
    )
    duplicate_ids = staged(texts.groupBy("doc").count().filter(F.col("count") > 1))
    tiebreaker = F.when(F.col("count").isNotNull(), F.xxhash64("bytes")).otherwise(0)
    return (
        join_lookup(texts, duplicate_ids, ["doc"], "left")
        .withColumn("tie", tiebreaker)
        .drop("count")
    )


def _find_candidate_runs(
    texts: DataFrame, width: int, collection_passages: int
) -> DataFrame:
    """Return each document's ``runs`` of windows that may also occur elsewhere.

    An anchor with more passages than fit in a collection is marked crowded if its sampled digests
    differ. With that many distinct passages, the false negative probability is below 1e-12.
    """
    locate = partial(
        _locate_passages, width, max(collection_passages // DIGESTS_PER_COLLECTION, 1)
    )
    by_anchor = Window.partitionBy("anchor")
    passage_count = F.count("*").over(by_anchor)
    state = F.col("state")
    digests_differ = F.min("digest").over(by_anchor) != F.max("digest").over(by_anchor)
    is_oversized = (passage_count > collection_passages) & F.coalesce(
        digests_differ, F.lit(False)
    )
    is_crowded = F.bool_or(state == _CROWDED).over(by_anchor) | is_oversized
    return (
        texts.mapInArrow(locate, f"{_RUN}, anchor long, state int, digest long")
        .transform(_distribute_unanchored_runs)
        .withColumns(
            {"state": F.greatest(state, is_crowded.cast("int")), "peers": passage_count}
        )
        .filter((state != _ORDINARY) | (F.col("peers") > 1))
        .groupBy(_DOCUMENT)
        .agg(
            F.collect_list(F.struct("start", "windows", "anchor", "state")).alias(
                "runs"
            )
        )
    )


def _distribute_unanchored_runs(runs: DataFrame) -> DataFrame:
    """Fill null anchors with a hash of the run's position, as those runs need no co-location."""
    return runs.withColumn(
        "anchor", F.coalesce("anchor", F.xxhash64(*_DOCUMENT, "start"))
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Partition and sort by anchor, nulling ``passage`` for all but its earliest occurrence."""
    by_passage = Window.partitionBy("anchor", "passage").orderBy(*_DOCUMENT, "start")
    return (
        _distribute_unanchored_runs(passages)
        .repartition("anchor")
        .withColumn("passage", F.when(F.rank().over(by_passage) == 1, F.col("passage")))
        .sortWithinPartitions("anchor")
    )


def _iter_text_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded slices of the batches, each sorted by document key."""
    for batch in batches:
        for row_slice in slice_rows_by_size(
            flatten_bytes(batch["bytes"])[1], SLICE_BYTES
        ):
            yield batch[row_slice].sort_by([(name, "ascending") for name in _DOCUMENT])


def _build_runs_batch(
    source: pa.RecordBatch | pa.Table,
    rows: np.ndarray,
    start: Sequence,
    windows: Sequence,
    **extra_cols,
) -> pa.RecordBatch:
    """Build a batch of window runs, taking document keys from the given ``rows`` of ``source``."""
    key_cols = {name: source[name].to_numpy()[rows] for name in _DOCUMENT}
    run_cols = {
        "start": pa.array(start, pa.int32()),
        "windows": pa.array(windows, pa.int32()),
    }
    return pa.record_batch(key_cols | run_cols | extra_cols)


def _locate_passages(
    width: int, digest_every: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield passage metadata without bytes, merging repeats found within a slice into runs."""
    for texts in _iter_text_slices(batches):
        data, offsets = flatten_bytes(texts["bytes"])
        positions, windows, anchors, digests = extract_anchored_passages(
            data, offsets, width
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        starts = positions - offsets[rows]
        doc_keys = list(zip(*(texts[name].to_pylist() for name in _DOCUMENT)))

        _, first_indices, group_ids, group_sizes = np.unique_all(anchors)
        shared_indices = np.flatnonzero(group_sizes[group_ids] > 1)
        state = np.full(len(positions), _ORDINARY, np.int32)
        raw_bytes = data.tobytes()
        first_seen = {}
        ends = positions + windows + width - 1
        for i in shared_indices:
            location = (doc_keys[rows[i]], starts[i])
            if (
                first_seen.setdefault(raw_bytes[positions[i] : ends[i]], location)
                != location
            ):
                state[i] = _REPEAT
        distinct_counts = np.bincount(group_ids[state != _REPEAT])
        state[(state != _REPEAT) & (distinct_counts[group_ids] >= CROWDED_IN_SLICE)] = (
            _CROWDED
        )
        # A crowded anchor stays on its first passage so that the state propagates to other slices.
        unanchored = state != _ORDINARY
        unanchored[first_indices] = False

        run_heads = np.flatnonzero(
            (state != _REPEAT) | (np.roll(state, 1) != _REPEAT) | (starts == 0)
        )
        yield _build_runs_batch(
            texts,
            rows[run_heads],
            starts[run_heads],
            np.add.reduceat(windows, run_heads),
            anchor=pa.array(anchors[run_heads], mask=unanchored[run_heads]),
            state=state[run_heads],
            digest=pa.array(
                digests[run_heads], mask=digests[run_heads] % digest_every != 0
            ),
        )


def _extract_passages(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield candidate passages with their bytes. Known repeats have a null passage and anchor."""
    for texts in _iter_text_slices(batches):
        records, first_seen, repeat_start_by_end = [], {}, {}
        doc_keys = list(zip(*(texts[name].to_pylist() for name in _DOCUMENT)))
        for row, start, windows, anchor, passage in _iter_passages(texts, width):
            location = (doc_keys[row], start)
            if (
                passage is not None
                and first_seen.setdefault((anchor, passage), location) == location
            ):
                records.append((row, start, windows, anchor, passage))
            else:
                repeat_start_by_end[row, start + windows] = repeat_start_by_end.pop(
                    (row, start), start
                )
        records += [
            (row, pos, end - pos, None, None)
            for (row, end), pos in repeat_start_by_end.items()
        ]
        rows, starts, windows, anchors, passages = zip(*records)
        extra_cols = {
            "anchor": pa.array(anchors, pa.int64()),
            "passage": pa.array(passages, pa.binary()),
        }
        yield _build_runs_batch(texts, np.array(rows), starts, windows, **extra_cols)


def _iter_passages(texts: pa.RecordBatch, width: int) -> Iterator[tuple]:
    """Yield (row, start, windows, anchor, bytes) in order, one per window for crowded passages."""
    contents = texts["bytes"].to_pylist()
    columns = (texts["runs"].value_parent_indices(), *texts["runs"].flatten().flatten())
    runs = sorted(zip(*(column.to_numpy().tolist() for column in columns)))
    for row, start, windows, anchor, state in runs:
        if state == _ORDINARY:
            yield row, start, windows, anchor, contents[row][
                start : start + windows + width - 1
            ]
        elif state == _CROWDED:
            for pos in range(start, start + windows):
                window = contents[row][pos : pos + width]
                yield row, pos, 1, xxhash.xxh3_64_intdigest(window) >> 1, window
        else:
            yield row, start, windows, None, None


def _find_repeats(
    width: int, collection_passages: int, scratch_dir: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that have an earlier occurrence."""
    with _open_temp_file(scratch_dir) as bwt_file, _open_temp_file(
        scratch_dir
    ) as lcp_file:
        for repeats, distinct in _split_repeats_and_distinct(batches):
            yield from repeats.drop(["anchor", "passage"]).to_batches()
            group_sizes = np.diff(get_run_offsets(distinct["anchor"].to_numpy()))
            candidates = distinct.filter(
                np.repeat(group_sizes > 1, group_sizes)
            ).to_batches()
            for collection in rebatch_by_key(candidates, "anchor", collection_passages):
                yield _find_repeated_windows(collection, width, bwt_file, lcp_file)


def _split_repeats_and_distinct(
    batches: Batches,
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield known repeats immediately, and distinct passages once their anchor group is complete.

    Only distinct passages are buffered, so memory does not grow with the number of duplicates.
    """
    buffered = None
    for runs in map(pa.table, batches):
        distinct = runs.filter(runs["passage"].is_valid())
        buffered = (
            distinct if buffered is None else pa.concat_tables([buffered, distinct])
        )
        num_ready = (
            get_run_offsets(buffered["anchor"].to_numpy())[-2]
            if len(buffered) > RUNS_AT_ONCE
            else 0
        )
        yield runs.filter(runs["passage"].is_null()), buffered[:num_ready]
        buffered = buffered[num_ready:]
    if buffered is not None:
        yield buffered[:0], buffered


def _find_repeated_windows(
    collection: pa.Table, width: int, bwt_file: BinaryIO, lcp_file: BinaryIO
) -> pa.RecordBatch:
    sort_cols = [*_DOCUMENT, "start"]
    passages = collection.group_by(
        [*sort_cols, "passage"], use_threads=False
    ).aggregate([])
    passages = passages.sort_by([(name, "ascending") for name in sort_cols])
    data, offsets = flatten_bytes(passages["passage"].combine_chunks())
    window_ids = assign_window_ids(data, offsets, width, bwt_file, lcp_file)
    first_indices = np.full(window_ids.max() + 1, len(window_ids))
    np.minimum.at(first_indices, window_ids, np.arange(len(window_ids)))
    repeat_indices = np.flatnonzero(
        first_indices[window_ids] != np.arange(len(window_ids))
    )

    window_offsets = lengths_to_offsets(np.diff(offsets) - width + 1)
    rows = np.searchsorted(window_offsets, repeat_indices, "right") - 1
    pos_in_passage = repeat_indices - window_offsets[rows]
    run_heads = np.flatnonzero(
        (np.diff(repeat_indices, prepend=-2) > 1) | (pos_in_passage == 0)
    )
    starts = passages["start"].to_numpy()[rows[run_heads]] + pos_in_passage[run_heads]
    return _build_runs_batch(
        passages,
        rows[run_heads],
        starts,
        np.diff(run_heads, append=len(repeat_indices)),
    )


def _open_temp_file(scratch_dir: str) -> BinaryIO:
    """Open a temp file in ``scratch_dir``, or an in-memory buffer if that is not a local path."""
    if urlsplit(scratch_dir).scheme in ("", "file"):
        return tempfile.TemporaryFile(dir=scratch_dir.removeprefix("file:"))
    return io.BytesIO()


def _remove_repeats(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_slices(batches):
        spans = [[] for _ in range(texts.num_rows)]
        columns = (
            texts["runs"].value_parent_indices(),
            *texts["runs"].flatten().flatten(),
        )
        for row, start, windows in zip(
            *(column.to_numpy().tolist() for column in columns)
        ):
            row_spans = spans[row]
            end = start + windows + width - 1
            if row_spans and start <= row_spans[-1][1]:
                row_spans[-1] = (row_spans[-1][0], max(row_spans[-1][1], end))
            else:
                row_spans.append((start, end))
        contents = texts["bytes"].to_pylist()
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": pa.array(map(len, contents), pa.int64()),
                "spans": pa.array(spans, _SPANS),
                "kept": pa.array(map(_remove_spans, contents, spans), pa.binary()),
            }
        )


def _remove_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(content)]
    return b"".join(content[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
