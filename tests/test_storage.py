"""Tests for scratch directories, batch tables and relational databases."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from reelstat.scratch import get_app_scratch_dir
from reelstat.sources.batch_tables import BatchTable, SnapshotTable
from reelstat.sources.catalog import CatalogDatabase
from tests.compare import assert_same_rows, collect_rows
from tests.samples import write_table


def make_mock_cluster_session(conf):
    """Return a mock SparkSession with a fake cluster master URL."""
    spark_context = Mock(master="spark://master.example:7077")
    spark_context.getCheckpointDir.return_value = None
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://namenode.example/shared"}
    )
    get_app_scratch_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://namenode.example/shared"
    )


def test_tables_are_stored_under_database_location_with_special_characters(
    spark, tmp_path
):
    location = tmp_path / "it's 100% mine"
    database = CatalogDatabase(spark, "awkward_path", str(location))
    database.replace("replaced", spark.range(2))
    database.recreate("declared", spark.range(1).schema)
    database.append("declared", spark.range(3))
    assert [database.read(table).count() for table in ("replaced", "declared")] == [
        2,
        3,
    ]
    table_dirs = {file.parent for file in tmp_path.rglob("*.parquet")}
    assert table_dirs == {location / "replaced", location / "declared"}


def test_batch_table_ignores_duplicate_and_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "odd [name]"), "id bigint")
    table.write(spark.range(0, 1), 0)
    table.write(spark.range(5, 6), 0)
    uncommitted_dir = tmp_path / "odd [name]" / "batch-0000000001-stopped"
    write_table(uncommitted_dir / "part-0.parquet", [(7,)], table.schema)
    assert collect_rows(table.read()) == [(0,)]
    table.write(spark.range(1, 2), table.next_batch())
    assert_same_rows(table.read(), [(0,), (1,)])


def test_writer_expires_only_its_own_old_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").write(spark.range(1), 0)
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 8):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert list(table.batches()) == [0, *range(8 - SnapshotTable.KEPT, 8)]
    assert collect_rows(table.read()) == [(7,)]
