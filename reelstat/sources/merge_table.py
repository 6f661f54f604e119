"""A merge-on-read table that supports upserts without a full rewrite."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.frames import create_local_df
from reelstat.operators.joins import find_hot_key_hashes, join_lookup
from reelstat.operators.versions import get_latest_versions
from reelstat.sources.batch_tables import BatchTable, BucketedSnapshots, SnapshotTable
from reelstat.sources.paths import delete_if_owned, escape_glob, get_total_bytes

# Deltas are compacted into the base once they reach both this fraction of its size and this
# many bytes.
FOLD_SHARE = 0.25
FOLD_BYTES = 64 << 20
# Number of deltas combined at each compaction tier. The on-disk layout depends on this value.
FAN_IN = 4
# Lookups of up to this many keys use file and row group pruning instead of a full scan.
PROBE_KEYS = 2000
# The initial rows may contain duplicate keys. Each hot key is salted across this many slots.
HOT_SLOTS = 256

_SLOT = "_slot"


class MergeTable:
    """A base snapshot, bucketed by a hash of ``keys`` (the slot), plus the deltas merged since.

    Deltas are applied on read: the highest ``version`` of a key replaces all its other rows, so
    merges are idempotent and order-independent. Only the deltas are shuffled, to match the base's
    buckets. They are kept in a few tiers of geometrically increasing size, and the base is
    rewritten only when they are large relative to it, so the amortized cost of a merge is
    proportional to its input size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str],
        fold_bytes: int = FOLD_BYTES,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = StructType([*schema]).add(_SLOT, "long")
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in (_SLOT, keys[0])
        }
        bloom_options["parquet.bloom.filter.adaptive.enabled"] = "true"
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self._version = version
        self._base = BucketedSnapshots(
            spark, f"{folder}/base", storage_schema, _SLOT, bloom_options
        )
        self._changes = BatchTable(
            spark, f"{folder}/changes", storage_schema, bloom_options
        )
        self._hot = SnapshotTable(spark, f"{folder}/hot_keys", f"{_SLOT} long")
        self._fold_bytes = fold_bytes

    def create(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, whose versions are null. No-op if a base exists."""
        if self._base.batches():
            return
        hashed_df = self._slotted(rows)
        slot = F.col(_SLOT)
        hot_hashes = find_hot_key_hashes(hashed_df, slot)
        hot_hashes_df = create_local_df(
            self._spark, zip(hot_hashes), self._hot.schema
        ).coalesce(1)
        self._hot.write(hot_hashes_df, self._hot.next_batch())
        salt = F.pmod(F.xxhash64("*", F.spark_partition_id()), HOT_SLOTS)
        salted_slot = F.when(slot.isin(hot_hashes), slot.bitwiseXOR(salt)).otherwise(
            slot
        )
        self._base.write(hashed_df.withColumn(_SLOT, salted_slot), 0)

    def next_change(self) -> int:
        """Return the ID of the next merge. IDs are strictly increasing."""
        return max(self._changes.next_batch(), self._base.next_batch(), 1)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert records atomically. Every version column must be non-null."""
        merge_id, (_, delta_dirs) = self.next_change(), self._current_folders()
        cutoff_id = merge_id - _count_merges_in_delta(
            merge_id - max(self._base.batches(), default=0)
        )
        recent_df = self._changes.read_folders(
            folder for n, folder in delta_dirs.items() if n > cutoff_id
        )
        delta_df = self._latest(self._slotted(updates_df).unionByName(recent_df))
        self._changes.write(delta_df.sortWithinPartitions(_SLOT), merge_id)

        base_dirs, delta_dirs = self._current_folders()
        if self._size(delta_dirs.values()) >= max(
            FOLD_SHARE * self._size(base_dirs), self._fold_bytes
        ):
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new base, which can be read without a join or shuffle."""
        base_dirs, delta_dirs = self._current_folders()
        if delta_dirs:
            previous_base_id = max(self._base.batches(), default=0)
            self._base.write(self._apply(base_dirs, delta_dirs), max(delta_dirs))
            # Readers may still be using the deltas just compacted, but not the ones before them.
            self._changes.release(up_to=previous_base_id)

    def superseded(self) -> list[str]:
        """Return the directories no new reader uses. Safe to delete once older readers finish."""
        base_dirs, delta_dirs = self._current_folders()
        all_dirs = [*self._base.batches().values(), *self._changes.batches().values()]
        return [
            folder
            for folder in all_dirs
            if folder not in (*base_dirs, *delta_dirs.values())
        ]

    def vacuum(self) -> None:
        """Delete ``superseded`` directories written by this run, keeping those of earlier runs."""
        for folder in self.superseded():
            delete_if_owned(self._spark, folder)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._apply(*self._current_folders()).drop(_SLOT)

    def current_versions(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key that matches a full key or key prefix in ``keys_df``.

        Small lookups use bucket pruning and Bloom filters. Large ones match nearly every row group,
        so they fall back to a full scan.
        """
        base_dirs, delta_dirs = self._current_folders()
        if not base_dirs and not delta_dirs:
            return create_local_df(self._spark, [], self._schema)
        dfs = [
            self._base.read_folders(base_dirs),
            self._changes.read_folders(delta_dirs.values()),
        ]
        join_keys = [key for key in self._keys if key in keys_df.columns]
        keys_df = keys_df.to(StructType([self._schema[key] for key in join_keys]))
        if len(join_keys) == len(self._keys):
            probe_df = self._in_every_slot(
                keys_df.withColumn(_SLOT, F.xxhash64(*join_keys))
            ).select(_SLOT)
        else:
            probe_df = keys_df.select(join_keys[0])
        probe_values = [
            value for (value,) in probe_df.distinct().limit(PROBE_KEYS + 1).collect()
        ]
        if len(probe_values) <= PROBE_KEYS:
            probe_filter = F.col(probe_df.columns[0]).isin(probe_values)
            dfs = [df.filter(probe_filter) for df in dfs]
        elif probe_df.columns == [_SLOT]:
            dfs = [df.join(probe_df, _SLOT, "left_semi") for df in dfs]
        candidates_df = DataFrame.unionByName(*dfs).drop(_SLOT)
        return self._latest(join_lookup(candidates_df, keys_df, join_keys, "left_semi"))

    def _current_folders(self) -> tuple[list[str], dict[int, str]]:
        base_dirs = self._base.batches()
        all_delta_dirs = self._changes.batches()
        delta_dirs = {}
        base_id = max(base_dirs, default=0)
        merge_id = max(all_delta_dirs, default=0)
        while merge_id > base_id:
            delta_dirs[merge_id] = all_delta_dirs[merge_id]
            merge_id -= _count_merges_in_delta(merge_id - base_id)
        return list(base_dirs.values())[-1:], delta_dirs

    def _apply(self, base_dirs: list[str], delta_dirs: dict[int, str]) -> DataFrame:
        base_df = self._base.read_folders(base_dirs)
        delta_df = self._changes.read_folders(delta_dirs.values())
        delta_df = self._latest(delta_df) if len(delta_dirs) > 1 else delta_df
        if not base_dirs or not delta_dirs:
            return delta_df if delta_dirs else base_df

        def version_struct(alias: str) -> Column:
            return F.struct(*(f"{alias}.{column}" for column in self._version))

        def key_struct(alias: str) -> Column:
            return F.struct(*(f"{alias}.{column}" for column in self._keys))

        # Express key equality as a range predicate so the join is partitioned by slot alone.
        keys_match = F.expr(f"old.{_SLOT} = new.{_SLOT}") & key_struct("old").between(
            key_struct("new"), key_struct("new")
        )
        old_df = base_df.alias("old")
        is_newer = version_struct("new") > version_struct("old")
        replicated_df = self._in_every_slot(delta_df).alias("new")
        unchanged_df = old_df.join(replicated_df, keys_match & is_newer, "left_anti")
        # A delta row may be older than the version already compacted into the base.
        versioned_df = old_df.filter(F.isnotnull(self._version[-1]))
        return unchanged_df.union(
            delta_df.alias("new").join(
                versioned_df, keys_match & ~is_newer, "left_anti"
            )
        )

    def _slotted(self, rows: DataFrame) -> DataFrame:
        return rows.to(self._schema).withColumn(_SLOT, F.xxhash64(*self._keys))

    def _in_every_slot(self, rows: DataFrame) -> DataFrame:
        """Replicate hot-key rows across every salted slot that the base may store them in."""
        slot = F.col(_SLOT)
        hot_hashes = [key_hash for (key_hash,) in self._hot.read().collect()]
        salts = F.sequence(
            F.lit(0), F.when(slot.isin(hot_hashes), HOT_SLOTS - 1).otherwise(0)
        )
        exploded_df = rows.withColumn("_spread", F.explode(salts))
        return exploded_df.withColumn(_SLOT, slot.bitwiseXOR(F.col("_spread"))).drop(
            "_spread"
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return get_latest_versions(rows, self._keys, self._version)

    def _size(self, folders: Iterable[str]) -> int:
        return sum(
            get_total_bytes(self._spark, escape_glob(folder)) for folder in folders
        )


def _count_merges_in_delta(count: int) -> int:
    """Return the number of merges in delta ``count``: the largest ``FAN_IN`` power dividing it."""
    return 1 if count % FAN_IN else FAN_IN * _count_merges_in_delta(count // FAN_IN)
