"""Upsert feed messages into the film table and maintain the studio ranking derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.operators.joins import join_lookup
from reelstat.plans.feed import (
    FILM_KEY,
    FILM_VERSION,
    filter_invalid_messages,
    filter_valid_messages,
)
from reelstat.plans.rankings import (
    YEARLY_RANK,
    yearly_ranking_order,
    get_top_studios_per_year,
)
from reelstat.schema import FEED_SCHEMA, FILM_COLUMNS, FILM_SCHEMA
from reelstat.sources.batch_tables import SnapshotTable
from reelstat.sources.merge_table import MergeTable

VERSIONED_FILM_SCHEMA = StructType(
    [*FILM_SCHEMA, *(FEED_SCHEMA[name] for name in FILM_VERSION)]
)
QUARANTINE_SCHEMA = StructType([*FEED_SCHEMA]).add("reason", "string")
STUDIO_RANKING_SCHEMA = "year int, rank_per_year bigint, studio string, total_imdb_rating double, previous_rank bigint"


def get_quarantine_table(spark: SparkSession, base_dir: str) -> MergeTable:
    """Return a job's quarantine table for invalid messages, deduplicated by ``message_id``."""
    key_cols = ["message_id"]
    version_cols = ["received_at"]
    return MergeTable(
        spark, f"{base_dir}/set_aside", QUARANTINE_SCHEMA, key_cols, version_cols
    )


class FilmStore:
    """The film table under ``base_dir``, with a quarantine table for invalid messages.

    Merges are idempotent and order-independent. The table is always readable, and an interrupted
    merge can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._films = MergeTable(
            spark, f"{base_dir}/films", VERSIONED_FILM_SCHEMA, FILM_KEY, FILM_VERSION
        )
        self._quarantine = get_quarantine_table(spark, base_dir)

    def create(self, films: DataFrame) -> None:
        """Seed the store with ``films`` unless already seeded. Any message overrides seed rows."""
        self._films.create(films.withColumns(dict.fromkeys(FILM_VERSION, F.lit(None))))

    def merge(self, feed: DataFrame) -> None:
        """Upsert each film's latest valid message, replacing all existing rows for that film."""
        self._quarantine.merge(filter_invalid_messages(feed))
        self._films.merge(filter_valid_messages(feed))

    def compact(self) -> None:
        """Compact all merged changes into the base files, ahead of a read-heavy workload."""
        self._films.compact()

    def superseded(self) -> list[str]:
        """Return the store's directories that are no longer read."""
        return [*self._films.superseded(), *self._quarantine.superseded()]

    def vacuum(self) -> None:
        """Delete ``superseded`` directories written by this run. Requires no active readers."""
        self._films.vacuum()
        self._quarantine.vacuum()

    def films(self) -> DataFrame:
        """Return the current films. ``message_id`` is null for seed rows never updated."""
        return self._films.read().select(*FILM_COLUMNS, "message_id")

    def set_aside(self) -> DataFrame:
        """Return the deduplicated quarantined messages."""
        return self._quarantine.read()


class StudioRanking:
    """The ranking of each year's top studios, stored as sequentially numbered snapshots."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._editions = SnapshotTable(
            spark, f"{base_dir}/studio_ranking", STUDIO_RANKING_SCHEMA
        )

    def publish(self, films: DataFrame, snapshot_id: int) -> None:
        """Write a ranking snapshot, including each studio's rank in the previous one, if any.

        An existing snapshot is not overwritten, so a rerun does not lose the previous ranks.
        """
        if snapshot_id < self._editions.next_batch():
            return
        previous_df = self._editions.read().select(
            "year", "studio", F.col(YEARLY_RANK).alias("previous_rank")
        )
        ranking_df = join_lookup(
            get_top_studios_per_year(films), previous_df, ["year", "studio"], "left"
        )
        self._editions.write(ranking_df, snapshot_id)

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._editions.read().orderBy(*yearly_ranking_order())
