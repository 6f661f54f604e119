"""Parquet tables written in numbered batches with exactly-once semantics.

Each write attempt goes to a new folder and is committed when Spark adds the ``_SUCCESS`` marker.
Nothing is overwritten, so readers never see a partial batch, an interrupted write leaves the table
unchanged, and retries are idempotent. Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.frames import create_local_df
from reelstat.sources.catalog import quote_sql_string
from reelstat.sources.paths import OwnedDirectories, escape_glob, list_matching_paths

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchTable:
    """A table that reads as the union of all its committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._attempts = OwnedDirectories(spark)
        self._write_options = {_SUCCESS_MARKER_SETTING: "true", **(write_options or {})}

    def batches(self) -> dict[int, str]:
        """Map each committed batch ID to its folder, in ascending ID order."""
        folder_names = self._finished("batch")
        return {
            int(name.split("-")[1]): f"{self.folder}/{name}" for name in folder_names
        }

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as ``batch`` unless that batch is already committed."""
        prefix = f"batch-{batch:010d}"
        if self._finished(prefix):
            return
        self._save(
            df.to(self.schema), f"{self.folder}/{prefix}-{uuid.uuid4().hex[:12]}"
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.read_folders(self.batches().values())

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read a subset of the folders returned by ``batches``."""
        patterns = [escape_glob(folder) for folder in folders]
        if not patterns:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*patterns)

    def release(self, up_to: int) -> None:
        """Delete batches through ``up_to`` (inclusive), but only those written by this instance."""
        for batch, folder in self.batches().items():
            if batch <= up_to:
                self._attempts.discard(folder)

    def _save(self, df: DataFrame, folder: str) -> None:
        self._attempts.make(folder)
        df.write.options(**self._write_options).parquet(folder, mode="append")

    def _finished(self, prefix: str) -> list[str]:
        markers = list_matching_paths(
            self.spark, f"{escape_glob(self.folder)}/{prefix}-*/_SUCCESS"
        )
        return [marker.split("/")[-2] for marker in markers]


class SnapshotTable(BatchTable):
    """A table that reads as its latest committed batch.

    A writer expires its own older snapshots, retaining the latest ``KEPT`` so that slow readers
    have time to finish. Snapshots from previous runs are never deleted.
    """

    KEPT = 3

    def write(self, df: DataFrame, batch: int) -> None:
        super().write(df, batch)
        if expired_batches := list(self.batches())[: -self.KEPT]:
            self.release(up_to=expired_batches[-1])

    def read(self) -> DataFrame:
        return self.read_folders(list(self.batches().values())[-1:])


class BucketedSnapshots(SnapshotTable):
    """Snapshots bucketed by ``bucket_column`` so Spark can join on it without a shuffle.

    The bucket count equals the writing session's shuffle partition count and is stored in the folder
    name. Bucketing requires catalog metadata, so each folder is briefly registered as a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        bucket_column: str,
        write_options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder, schema, write_options)
        self._column = bucket_column

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the first snapshot in ``folders``, or return an empty DataFrame if there is none."""
        folder = next(iter(folders), None)
        if folder is None:
            return super().read_folders([])
        location = escape_glob(list_matching_paths(self.spark, escape_glob(folder))[0])
        with _temporary_external_table(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({self.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({self._column}) INTO {folder.rpartition('-')[2]} BUCKETS"
                f" LOCATION {quote_sql_string(location)}"
            )
            return self.spark.table(table)

    def _save(self, df: DataFrame, folder: str) -> None:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self._attempts.make(folder := f"{folder}-{num_buckets}")
        (location,) = list_matching_paths(self.spark, escape_glob(folder))
        writer = df.repartition(num_buckets, self._column).write.options(
            **self._write_options
        )
        with _temporary_external_table(df.sparkSession) as table:
            bucketed_writer = writer.bucketBy(num_buckets, self._column).sortBy(
                self._column
            )
            bucketed_writer.option("__globPaths__", "false").saveAsTable(
                table, "parquet", path=location
            )


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its data files."""
    name = f"reelstat_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class RunningTotalsTable(SnapshotTable):
    """A snapshot table of running totals, grouped by ``keys`` with all other columns summed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, folder, schema)
        self._keys = keys

    def add(self, increments_df: DataFrame, batch: int) -> None:
        """Add ``increments_df`` to the totals unless ``batch`` is already committed."""
        sums = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self._keys
        )
        self.write(
            self.read().unionByName(increments_df).groupBy(*self._keys).agg(*sums),
            batch,
        )
