"""Streaming jobs that ingest films: raw, cleaned, or upserted by title and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.jobs.csv_load import BULK_RULES
from reelstat.jobs.feed_merge import FilmStore
from reelstat.jobs.incremental_load import PartitionedFilms
from reelstat.operators.outliers import compute_integer_fences
from reelstat.plans.cleaning import GROSS, filter_complete_films, distinct_films, gross
from reelstat.schema import FILM_COLUMNS, FILM_SCHEMA
from reelstat.sources.batch_tables import BatchTable, SnapshotTable
from reelstat.sources.catalog import CatalogDatabase
from reelstat.sources.csv_files import SPLIT_SETTINGS, check_lines
from reelstat.streaming.arrivals import deduplicate_stream
from reelstat.streaming.job import ROCKSDB_STATE_STORE_CONF, StatefulJob, StreamJob

CLEAN_SCHEMA = StructType([*FILM_SCHEMA]).add(GROSS, "double")
FENCE_SCHEMA = "lower_fence double, upper_fence double"


class CsvIngestJob(StreamJob):
    """Loads lines from ``read_line_stream`` into a typed film table using the bulk load rules.

    Multiple jobs can write to the same table, provided each has its own ``folder``.
    """

    settings = SPLIT_SETTINGS

    def __init__(
        self, database: CatalogDatabase, folder: str, table: str = "streamed_films"
    ):
        super().__init__(database.spark, folder)
        self.tables = PartitionedFilms(database, table)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with check_lines(batch_df, BULK_RULES) as checked_lines:
            self.tables.store(checked_lines, self.stream_id, batch_id)

    def result(self) -> DataFrame:
        return self.tables.films().select(*FILM_COLUMNS)


class FeedUpsertJob(StreamJob):
    """Upserts the latest version of each film, tolerating late and duplicate messages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = FilmStore(spark, folder)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df)

    def result(self) -> DataFrame:
        return self.store.films()


class FilmCleaningJob(StatefulJob):
    """Cleans, deduplicates and appends incoming records.

    The outlier fences for film length are computed from ``history_df``. They are saved on the first
    start, so they stay fixed when the job is restarted with more historical data.
    """

    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, folder: str, history_df: DataFrame):
        super().__init__(spark, folder)
        self._clean = BatchTable(spark, f"{folder}/clean_films", CLEAN_SCHEMA)
        self._fences = SnapshotTable(spark, f"{folder}/fences", FENCE_SCHEMA)
        self._history = history_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self._fences.write(
            compute_integer_fences(distinct_films(self._history), "length"), batch=0
        )
        lower, upper = map(F.lit, self._fences.read().collect()[0])
        return deduplicate_stream(
            filter_complete_films(stream_df).filter(
                F.col("length").between(lower, upper)
            )
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._clean.write(batch_df.select("*", gross()), batch_id)

    def result(self) -> DataFrame:
        return self._clean.read()
