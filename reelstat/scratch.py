"""Helpers for materializing intermediate results. All of them tolerate executor loss.

Files are written to the application-specific subdirectory that Spark creates under the shared
``spark.checkpoint.dir`` directory.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import unless_configured
from reelstat.sources.paths import escape_glob, create_temp_dir

# Without concurrent writers, each task must sort its rows by the partition column before writing.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its disk and memory."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return the app's scratch directory. Requires a checkpoint directory except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(shared_dir or create_local_temp_dir())
    return sc.getCheckpointDir()


def create_local_temp_dir() -> str:
    """Create a driver-local temp directory that is deleted on exit. For local mode only."""
    path = tempfile.mkdtemp(prefix="reelstat-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch subdirectory that is deleted when the application ends."""
    path = f"{get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    create_temp_dir(spark, path)
    return path


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving partitions and their row order."""
    get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so later scans get column pruning and predicate pushdown."""
    path = create_scratch_dir(df.sparkSession, "staged")
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def stage_partitioned_by(df: DataFrame, column: str) -> DataFrame:
    """Like ``staged``, but partition by a low-cardinality column to enable partition pruning.

    The partition column moves to the end of the schema, and its empty strings become null.
    """
    path = create_scratch_dir(df.sparkSession, "staged")
    with unless_configured(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        df.write.parquet(path, mode="append", partitionBy=column)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
