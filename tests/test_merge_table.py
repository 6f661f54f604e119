"""Tests that MergeTable is correct and its cost scales with the changes, not the base table."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from reelstat.frames import create_local_df
from reelstat.operators.joins import BROADCAST_LIMIT_SETTING
from reelstat.sources import merge_table, paths
from reelstat.sources.merge_table import MergeTable
from tests.compare import assert_same_rows, get_final_plan

SCHEMA = "key bigint, version bigint"


def make_merge_table(spark, path, **options):
    return MergeTable(spark, str(path), SCHEMA, ["key"], ["version"], **options)


def records(spark, *rows):
    return create_local_df(spark, rows, SCHEMA).coalesce(1)


def count_batch_dirs(path):
    return len(list(path.glob("batch-*")))


def test_changes_are_compacted_into_base_and_cleaned_up(spark, tmp_path):
    table = make_merge_table(spark, tmp_path / "it's [100%] odd", fold_bytes=0)
    for version in (3, 4, 0, 5, 1):
        table.merge(records(spark, (version % 3, version)))
    assert_same_rows(table.read(), [(0, 3), (1, 4), (2, 5)])
    assert 1 <= count_batch_dirs(tmp_path / "it's [100%] odd" / "changes") <= 3


def test_repeated_merges_compact_change_sets_without_rewriting_base(spark, tmp_path):
    table = make_merge_table(spark, tmp_path)
    rng = random.Random(0)
    latest = {0: None, 9: None}
    table.create(records(spark, (0, None), (9, None)))
    for _ in range(2 * merge_table.FAN_IN + 1):
        key = rng.randrange(4)
        version = rng.randrange(100)
        table.merge(records(spark, (key, version)))
        latest[key] = max(latest.get(key) or 0, version)
    assert_same_rows(table.read(), latest.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1 + 3
    table.vacuum()
    assert (
        count_batch_dirs(tmp_path / "base"),
        count_batch_dirs(tmp_path / "changes"),
    ) == (1, 3)
    assert_same_rows(table.read(), latest.items())


def test_base_is_not_shuffled_and_hot_key_does_not_skew_buckets(
    spark, setting, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_LIMIT_SETTING, "0")
    table = make_merge_table(spark, tmp_path)
    table.create(
        spark.range(6000).selectExpr("if(id % 2 = 0, 0, id) AS key", "NULL AS version")
    )
    table.merge(records(spark, (0, 1), (1, 1), (-5, 1)))
    expected = [(0, 1), (1, 1), (-5, 1), *((key, None) for key in range(3, 6000, 2))]
    assert_same_rows(table.read(), expected)
    assert (
        max(pq.read_metadata(f).num_rows for f in tmp_path.glob("base/*/*.parquet"))
        < 1500
    )

    ancestors, base_scans = {}, 0
    for line in get_final_plan(table.read()).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {d: node for d, node in ancestors.items() if d < depth} | {
            depth: line
        }
        if "FileScan" in line and "reelstat_buckets" in line:
            assert not any("Exchange" in node for node in ancestors.values())
            base_scans += 1
    assert base_scans


def test_small_key_lookup_uses_bucket_pruning(spark, tmp_path, monkeypatch):
    table = make_merge_table(spark, tmp_path, fold_bytes=0)
    table.merge(spark.range(5000).selectExpr("id AS key", "1 AS version"))
    table.merge(records(spark, (7, 2)))
    keys_df = records(spark, (7, 0), (8, 0))
    result_df = table.current_versions(keys_df)
    assert_same_rows(result_df, [(7, 2), (8, 1)])
    assert re.search(
        r"Filters: \[In\(_slot.*SelectedBucketsCount: [12] out",
        get_final_plan(result_df),
    )

    monkeypatch.setattr(merge_table, "PROBE_KEYS", 1)
    assert_same_rows(table.current_versions(keys_df), [(7, 2), (8, 1)])


def test_vacuum_deletes_only_superseded_batches_from_current_run(
    spark, tmp_path, monkeypatch
):
    for version in range(4):
        table = make_merge_table(spark, tmp_path)
        table.merge(records(spark, (1, version)))
        table.compact()
        if version == 0:
            # Treat the first base and change batches as if a previous run had written them.
            monkeypatch.setattr(paths, "_made_in_this_run", set())
    table.vacuum()
    assert [Path(batch_dir).parent.name for batch_dir in table.superseded()] == [
        "base",
        "changes",
    ]
    assert (
        count_batch_dirs(tmp_path / "base"),
        count_batch_dirs(tmp_path / "changes"),
    ) == (2, 1)
    assert_same_rows(table.read(), [(1, 3)])
