"""Deduplication, upserts and change history for keyed, versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.joins import find_hot_key_hashes, join_lookup
from reelstat.operators.ranking import first_per_group, add_group_row_numbers


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``. A null version counts as the oldest."""
    return first_per_group(
        df, keys, [F.desc_nulls_last(column) for column in version_cols]
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all ``target`` rows whose key appears in ``updates``, and insert new keys."""
    unchanged = join_lookup(target, updates.select(*keys), keys, "left_anti")
    return unchanged.unionByName(updates.select(*target.columns))


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Mark rows that differ from the previous row, by ``order``, in any column not ``ignored``.

    Changed rows get a ``version_no``, starting at 1 per key, and a ``valid_to`` taken from the
    first ``order`` column of the key's next change. Rows are shuffled once, except for hot keys,
    which are spread across tasks. Detecting hot keys takes an extra scan, so ``df`` should be
    materialized. Keys must be non-null and ``order`` unique per key. The ``order`` columns are
    excluded from the comparison.
    """
    payload = F.struct(
        *(column for column in df.columns if column not in (*order, *ignored))
    )
    key_hash = F.xxhash64(*keys)
    hot_hashes = find_hot_key_hashes(df, key_hash)
    if not hot_hashes:
        return _build_history_by_window(df, keys, order, payload)
    non_hot_history = _build_history_by_window(
        df.filter(~key_hash.isin(hot_hashes)), keys, order, payload
    )
    return non_hot_history.unionByName(
        _build_history_by_self_join(
            df.filter(key_hash.isin(hot_hashes)), keys, order, payload
        )
    )


def _build_history_by_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    is_new = F.col("_is_new")
    flagged = df.withColumn("_is_new", ~payload.eqNullSafe(F.lag(payload).over(window)))
    version_no = F.count_if(is_new).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_start = F.expr("lead(_start) IGNORE NULLS").over(window)
    return flagged.withColumn("_start", F.when(is_new, F.col(order[0]))).select(
        *df.columns,
        F.when(is_new, version_no).alias("version_no"),
        F.when(is_new, next_start).alias("valid_to"),
    )


def _build_history_by_self_join(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Column
) -> DataFrame:
    """Self-join adjacent rows by row number. Takes several shuffles, but splits keys over tasks."""
    row_number = F.col("_place")
    version_no = F.col("version_no")
    numbered = add_group_row_numbers(
        df, keys, [F.asc(column) for column in order], "_place"
    )
    previous = numbered.select(
        *keys, (row_number + 1).alias("_place"), payload.alias("_earlier")
    )
    with_previous = numbered.join(previous, [*keys, "_place"], "left")
    is_new = ~payload.eqNullSafe(F.col("_earlier"))
    starts = with_previous.filter(is_new).select(
        *keys, "_place", F.col(order[0]).alias("valid_to")
    )
    versions = add_group_row_numbers(starts, keys, [row_number.asc()], "version_no")
    ends = versions.select(*keys, (version_no - 1).alias("version_no"), "valid_to")
    periods = versions.drop("valid_to").join(ends, [*keys, "version_no"], "left")
    history = numbered.join(periods, [*keys, "_place"], "left")
    return history.select(*df.columns, "version_no", "valid_to")
