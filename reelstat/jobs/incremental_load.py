"""Load CSV files incrementally in batches, so that an interrupted load can resume.

Each batch of files writes one partition of the film table and one of the quarantine table, then
commits by recording its files in the load manifest. Until that commit the batch ID remains
unused, so the next run reuses it and overwrites any partial output in those two partitions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.jobs.csv_load import BULK_RULES
from reelstat.schema import FILM_SCHEMA, FILM_TEXT_LIMITS
from reelstat.sources.catalog import CatalogDatabase
from reelstat.sources.csv_files import (
    MAX_FILES_PER_GROUP,
    REJECT_SCHEMA,
    ValidatedLines,
    check_lines,
    iter_file_groups,
    list_files,
    read_listed_lines,
)

LOADER_COLUMN = "loader"
BATCH_COLUMN = "load_batch"
LOAD_MANIFEST_SCHEMA = f"source_file string, data_lines bigint, {BATCH_COLUMN} bigint"


class PartitionedFilms:
    """A typed film table and its quarantine table, partitioned by loader and batch ID.

    Batch IDs are only unique per loader, so partitioning by loader name prevents loaders from
    overwriting each other's batches.
    """

    def __init__(self, database: CatalogDatabase, table: str):
        self._database = database
        self._films = table
        self._quarantine = f"{table}_rejected"
        partition_schema = (
            StructType().add(LOADER_COLUMN, "string").add(BATCH_COLUMN, "long")
        )
        film_schema = StructType(
            [
                *FILM_SCHEMA,
                *StructType().add("source_file", "string"),
                *partition_schema,
            ]
        )
        reject_schema = StructType(
            [*StructType.fromDDL(REJECT_SCHEMA), *partition_schema]
        )
        database.create(
            self._films,
            film_schema,
            FILM_TEXT_LIMITS,
            partition_by=partition_schema.names,
        )
        database.create(
            self._quarantine, reject_schema, partition_by=partition_schema.names
        )

    def store(self, lines: ValidatedLines, loader: str, batch_id: int) -> None:
        """Overwrite a batch's partitions with ``lines``, replacing any earlier attempt's output."""
        partition_spec = {LOADER_COLUMN: loader, BATCH_COLUMN: batch_id}
        self._database.replace_partition(self._films, lines.records(), partition_spec)
        self._database.replace_partition(
            self._quarantine, lines.rejects(), partition_spec
        )

    def films(self) -> DataFrame:
        """Return the loaded rows with their source file, loader and batch ID."""
        return self._database.read(self._films)

    def rejects(self) -> DataFrame:
        """Return the quarantined lines."""
        return self._database.read(self._quarantine)


class IncrementalLoader:
    """Loads each file in a directory exactly once, across any number of runs."""

    def __init__(self, database: CatalogDatabase, table: str = "delivered_films"):
        self.tables = PartitionedFilms(database, table)
        self._database = database
        self._ledger = f"{table}_ledger"
        database.create(self._ledger, StructType.fromDDL(LOAD_MANIFEST_SCHEMA))

    def pending_files(self, csv_dir: str) -> DataFrame:
        """Return the ``list_files`` rows that are not yet in the load manifest."""
        files_df = list_files(self._database.spark, csv_dir)
        return files_df.join(
            self._database.read(self._ledger), "source_file", "left_anti"
        )

    def run(self, csv_dir: str, files_per_batch: int = MAX_FILES_PER_GROUP) -> int:
        """Load all pending files and return the number of files loaded."""
        return self.load(iter_file_groups(self.pending_files(csv_dir), files_per_batch))

    def load(self, batches: Iterable[Sequence[str]]) -> int:
        """Load the given batches of pending files and return the number of files loaded."""
        last_batch_id = (
            self._database.read(self._ledger).agg(F.max(BATCH_COLUMN)).collect()[0][0]
            or 0
        )
        file_count = 0
        for batch_id, files in enumerate(batches, start=last_batch_id + 1):
            with check_lines(
                read_listed_lines(self._database.spark, files), BULK_RULES
            ) as lines:
                self.tables.store(lines, self._ledger, batch_id)
                # Write one manifest file per batch so that its entries are committed atomically.
                manifest_df = (
                    lines.line_counts()
                    .withColumn(BATCH_COLUMN, F.lit(batch_id))
                    .coalesce(1)
                )
                self._database.append(self._ledger, manifest_df)
            file_count += len(files)
        return file_count

    def account(self) -> DataFrame:
        """Return each committed file's manifest line count and its loaded and rejected counts."""
        loaded_counts_df = (
            self.tables.films()
            .groupBy("source_file")
            .agg(F.count("*").alias("loaded_rows"))
        )
        rejects_by_file = self.tables.rejects().groupBy("source_file")
        return (
            self._database.read(self._ledger)
            .join(loaded_counts_df, "source_file", "left")
            .join(
                rejects_by_file.agg(F.count("*").alias("rejected_rows")),
                "source_file",
                "left",
            )
            .fillna(0)
            .drop(BATCH_COLUMN)
        )
