import hashlib
import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.llm import queries, substring_dedup
from reelstat.llm.anchors import extract_anchored_passages
from reelstat.llm.collection_bwt import UNEXTENDED_MARKER, build_bwt
from reelstat.llm.substring_dedup import remove_repeated_substrings
from reelstat.llm.text_batches import flatten_bytes
from tests.compare import assert_same_rows, get_final_plan, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_dedup(texts, width):
    """Deduplicate texts in input order, yielding (n_bytes, removed spans, kept bytes) for each."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if data[pos : pos + width] in seen:
                removal_mask[pos : pos + width] = b"\1" * width
            seen.add(data[pos : pos + width])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_dedup_results(docs_df, *options):
    rows = remove_repeated_substrings(docs_df, *options).collect()
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in rows
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=7
    )
)
def test_bwt_matches_naive_suffix_sort(strings):
    rows = sorted(
        (s[pos:], i, pos) for i, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    bwt_file = io.BytesIO()
    heads, _, lcp = build_bwt(*flatten_bytes(pa.array(strings)), bwt_file, io.BytesIO())
    suffixes = [suffix for suffix, _, _ in rows]
    expected_bwt = [
        strings[i][pos - 1] if pos else UNEXTENDED_MARKER for _, i, pos in rows
    ]
    assert list(bwt_file.getvalue()) == expected_bwt
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert [rows[head][1:] for head in heads] == [(i, 0) for i in range(len(strings))]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=40), max_size=6), st.integers(1, 9))
def test_passages_cover_every_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    covered_positions, anchor_by_window = [], {}
    for start, count, anchor, _ in zip(
        *extract_anchored_passages(data, offsets, width)
    ):
        windows = {
            data[pos : pos + width].tobytes() for pos in range(start, start + count)
        }
        assert len(windows) == count
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        covered_positions += range(start, start + count)
    ranges = [
        np.arange(start, end - width + 1) for start, end in zip(offsets, offsets[1:])
    ]
    assert covered_positions == [pos for positions in ranges for pos in positions]


def test_deduplicates_edge_case_long_and_periodic_texts(spark):
    long_text = generate_prose(1, 30_000)
    shared_text = (
        generate_prose(2, 60).encode()[:100].decode(errors="ignore").ljust(100)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"<{long_text[5000:9000]}>{long_text[100:260]}",
        long_text,
        "ab é" * 5000,
    ]
    texts += [
        f"1{shared_text}2",
        f"3{shared_text}4",
        "x" * 100,
        "x" * 99,
        "x" * 100,
        "y" * 101,
    ]
    texts += ["é" + "z" * 99, "©" + "z" * 99, "q" * 50, "q" * 50, "q" * 50, "q" * 50]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "bytes", "runs", "count", "kept"
    )
    assert sorted(collect_dedup_results(docs_df)) == [
        (doc_id, *row) for doc_id, row in enumerate(brute_force_dedup(texts, 100))
    ]


@pytest.mark.parametrize("width, collection_passages", [(14, 2000), (40, 6)])
def test_skewed_anchors_and_small_collections_do_not_affect_results(
    spark, width, collection_passages
):
    rng = random.Random(width)

    def random_text(max_length):
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    shared_texts = [random_text(90) for _ in range(8)]
    texts = [
        random_text(60) + rng.choice(shared_texts) + random_text(60) for _ in range(400)
    ]
    actual = collect_dedup_results(documents(spark, texts), width, collection_passages)
    assert sorted(actual) == [
        (doc_id, *row) for doc_id, row in enumerate(brute_force_dedup(texts, width))
    ]


def test_duplicate_passages_are_not_buffered_and_anchor_groups_are_not_split(
    monkeypatch,
):
    monkeypatch.setattr(substring_dedup, "RUNS_AT_ONCE", 2)
    runs = [
        (1, b"a"),
        (2, b"b"),
        *[(2, None)] * 1000,
        (2, b"c"),
        (2, b"d"),
        (3, b"e"),
        (3, None),
    ]
    table = pa.table(list(map(pa.array, zip(*runs))), ["anchor", "passage"])
    repeats, distinct = zip(
        *substring_dedup._split_repeats_and_distinct(table.to_batches(3))
    )
    assert max(map(len, repeats)) == 3 and sum(map(len, repeats)) == 1001
    assert [batch["anchor"].to_pylist() for batch in distinct if len(batch)] == [
        [1, 2, 2, 2],
        [3],
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    first, second, third = (generate_prose(seed, 40) for seed in range(3))
    rows = [
        (None, first),
        (2, first),
        (2, first),
        (2, second),
        (None, third),
        (1, None),
    ]
    actual = collect_dedup_results(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    expected = [(None, ""), (2, first), (2, first), (2, second), (None, third), (1, "")]
    assert_same_rows(
        [(doc_id, deduped.decode()) for doc_id, _, _, deduped in actual], expected
    )
    assert collect_dedup_results(documents(spark, [])) == []


def test_corpus_dedup_matches_brute_force_and_reuses_shuffle(
    spark, small_data, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = records(small_data, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc, (size, spans, deduped) in zip(
            docs, brute_force_dedup([d["text"] for d in docs], 100)
        )
    ]
    report_df = queries.repeated_substrings(spark, small_data)
    assert_same_rows(report_df, expected)
    assert re.search(r"ReusedExchange.*bytes", get_final_plan(report_df))


@pytest.mark.parametrize("differ", [False, True])
def test_anchor_skew_detection_counts_only_distinct_passages(spark, differ):
    shared_prefix = generate_prose(1, 40)
    texts = [f"{shared_prefix} {generate_prose(2 + i * differ, 20)}" for i in range(8)]
    docs_df = create_local_df(spark, enumerate(texts), DOCUMENT_SCHEMA).repartitionById(
        8, F.expr("int(doc_id)")
    )
    candidates_df = substring_dedup._find_candidate_runs(
        substring_dedup._with_order_key(docs_df), 100, 3
    )
    states = {run.state for row in candidates_df.collect() for run in row.runs}
    assert (substring_dedup._CROWDED in states) == differ


def test_digests_identify_passages_regardless_of_offset():
    data, offsets = flatten_bytes(
        pa.array(
            [generate_prose(seed, 30) + generate_prose(0, 100) for seed in range(50)]
        )
    )
    starts, window_counts, _, digests = extract_anchored_passages(data, offsets, 100)
    passages = [
        data[start : start + count + 99].tobytes()
        for start, count in zip(starts, window_counts)
    ]
    assert len(passages) > len(set(passages)) == len(set(zip(passages, digests)))
    assert len(set(digests)) == len(set(passages))
