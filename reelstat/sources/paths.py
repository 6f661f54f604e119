"""Path utilities for any file system that Spark is configured to use."""

import re

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark treats every input path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the paths that match a glob pattern, including subdirectories."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def write_new_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted on application exit, failing if it already exists."""
    file_system, path = _create_new_dir(spark, directory)
    file_system.deleteOnExit(path)


class OwnedDirectories:
    """Creates and tracks directories, and deletes only those it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, directory: str) -> None:
        """Create ``directory``, failing if it already exists."""
        _create_new_dir(self._spark, directory)
        self._made.add(directory)
        _made_in_this_run.add(directory)

    def discard(self, directory: str) -> None:
        """Delete ``directory`` if this instance created it; otherwise do nothing."""
        if directory in self._made:
            delete_if_owned(self._spark, directory)
            self._made.remove(directory)


def delete_if_owned(spark: SparkSession, directory: str) -> None:
    """Delete ``directory`` if any ``OwnedDirectories`` instance in this process created it."""
    if directory in _made_in_this_run:
        file_system, path = _resolve_hadoop_path(spark, directory)
        file_system.delete(path, True)
        _made_in_this_run.remove(directory)


def _create_new_dir(spark: SparkSession, directory: str):
    file_system, path = _resolve_hadoop_path(spark, directory)
    if file_system.exists(path):
        raise FileExistsError(directory)
    file_system.mkdirs(path)
    return file_system, path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
