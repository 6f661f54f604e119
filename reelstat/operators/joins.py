"""Skew-resistant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.reelstat.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 48

# A key is hot if it has at least this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_MIN_FRACTION = 0.001
# Minimum number of sampled rows needed to estimate a key's frequency.
HOT_KEY_MIN_SAMPLES = 5


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the shared column names ``keys``, using null-safe equality.

    The lookup is broadcast if its size is within the broadcast limit. Otherwise a shuffle join is
    used, with the hot keys of ``df`` salted across tasks. Unless ``lookup_bytes`` is given,
    estimating the size takes an extra scan of the lookup, so pass a stored or checkpointed one.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if lookup_bytes is None:
        lookup_bytes = estimate_size_bytes(lookup_df)
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return _join(df, lookup_df, keys, how, broadcast=lookup_bytes <= broadcast_limit)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup``, but always salt hot keys instead of broadcasting.

    Use this for a lookup that grows with ``df``, whose size is not worth estimating.
    """
    return _join(df, lookup_df, keys, how, broadcast=False)


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, broadcast: bool
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}.")
    value_cols = (
        [c for c in lookup_df.columns if c not in keys]
        if how in ("inner", "left")
        else []
    )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    right = lookup_df.withColumns(
        {key: F.col(key).cast(dict(df.dtypes)[key]) for key in keys}
    )
    right = right.withColumnsRenamed(key_aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if broadcast:
        joined_df = df.join(F.broadcast(right), join_conditions, how)
    else:
        left, right = _salt_hot_keys(
            df, F.xxhash64(*keys), right, F.xxhash64(*key_aliases.values())
        )
        joined_df = left.join(
            right, [*join_conditions, F.col("_salt") == F.col("_lookup_salt")], how
        )
    return joined_df.select(*df.columns, *value_cols)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the memory needed to hold all rows of ``df`` in a hash table."""
    return df.agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table from its column count and variable-length values."""
    size = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            size += F.zeroifnull(F.octet_length(F.col(name).cast("string")))
    return size


def _salt_hot_keys(
    df: DataFrame, key_hash: Column, lookup_df: DataFrame, lookup_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key, and replicate its lookup row for every salt value.

    The salt comes from the input partition id, so it is stable across task retries regardless of
    row order.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = find_hot_key_hashes(df, key_hash)
    salt = F.when(
        key_hash.isin(hot_hashes), F.spark_partition_id() % num_salts
    ).otherwise(0)
    max_salt = F.when(lookup_hash.isin(hot_hashes), num_salts - 1).otherwise(0)
    return (
        df.withColumn("_salt", salt),
        lookup_df.withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), max_salt))),
    )


def find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Find hot key hashes by sampling. They affect only load balancing, never the join result."""
    sample_counts = (
        df.select(key_hash.alias("hash")).sample(0.01, seed=0).groupBy("hash").count()
    )
    sample_size = sample_counts.agg(F.sum("count")).scalar()
    hot_keys_df = sample_counts.filter(
        F.col("count")
        >= F.greatest(sample_size * HOT_KEY_MIN_FRACTION, F.lit(HOT_KEY_MIN_SAMPLES))
    )
    return [
        row.hash
        for row in hot_keys_df.orderBy(F.desc("count")).take(
            round(1 / HOT_KEY_MIN_FRACTION)
        )
    ]
