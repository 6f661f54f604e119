"""Film version history with validity intervals (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.jobs.feed_merge import VERSIONED_FILM_SCHEMA, get_quarantine_table
from reelstat.operators.versions import get_latest_versions, build_version_history
from reelstat.plans.feed import (
    FILM_KEY,
    FILM_VERSION,
    filter_invalid_messages,
    filter_valid_messages,
)
from reelstat.schema import FILM_COLUMNS
from reelstat.scratch import staged
from reelstat.sources.merge_table import MergeTable

_ENTRY_KEY = (*FILM_KEY, "message_id")
_ENTRY_SCHEMA = (
    StructType([*VERSIONED_FILM_SCHEMA])
    .add("version_no", "long")
    .add("valid_to", "timestamp_ntz")
    .add("revision", "long")
)


class FilmHistory:
    """The history table under ``base_dir``. Batches may arrive out of order or more than once.

    Every valid message gets an entry, even one that changed nothing: a late message can be ordered
    just before it and make it the start of a new version. Each batch recomputes the validity
    intervals of the affected films and writes only new or changed entries.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._entries = MergeTable(
            spark, f"{base_dir}/history", _ENTRY_SCHEMA, _ENTRY_KEY, ["revision"]
        )
        self._quarantine = get_quarantine_table(spark, base_dir)

    def apply(self, feed: DataFrame) -> None:
        """Merge messages into the history, correcting past validity intervals for late data."""
        self._quarantine.merge(filter_invalid_messages(feed))
        incoming_df = filter_valid_messages(feed).select(*VERSIONED_FILM_SCHEMA.names)
        existing_df = self._entries.current_versions(incoming_df.select(*FILM_KEY))
        # Carry each entry's stored validity so that changes can be detected without a join.
        validity = F.struct("version_no", "valid_to")
        stored_df = existing_df.select(*incoming_df.columns, validity.alias("_stored"))
        combined_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        deduped_df = staged(
            get_latest_versions(combined_df, ["message_id"], ["sent_at", "_stored"])
        )
        history_df = build_version_history(
            deduped_df, FILM_KEY, FILM_VERSION, ignored=["_stored"]
        )
        changed_df = history_df.filter(~validity.eqNullSafe(F.col("_stored"))).drop(
            "_stored"
        )
        self._entries.merge(
            changed_df.withColumn("revision", F.lit(self._entries.next_change()))
        )

    def versions(self) -> DataFrame:
        """Return one row per version, numbered from 1 per film. The latest has null ``valid_to``."""
        versions_df = self._entries.read().dropna(subset="version_no")
        valid_from = F.col("sent_at").alias("valid_from")
        return versions_df.select(
            *FILM_COLUMNS, "message_id", "version_no", valid_from, "valid_to"
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each film valid at ``timestamp``, in event time (``sent_at``)."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_expired = F.coalesce(F.col("valid_to") <= as_of_ts, F.lit(False))
        return self.versions().filter((F.col("valid_from") <= as_of_ts) & ~is_expired)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated quarantined messages."""
        return self._quarantine.read()
