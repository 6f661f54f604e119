"""Parquet tables in a Spark catalog database."""

from collections.abc import Container, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstat.frames import create_local_df
from reelstat.sources.paths import escape_glob, list_matching_paths


class CatalogDatabase:
    """A database in the session's catalog, created at ``location`` if it does not exist.

    Each table is stored at ``<database location>/<table>``. Tables are registered as external, so
    a job also starts cleanly when data files remain from a previous in-memory catalog.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = f" LOCATION {quote_sql_string(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}{location_clause}"
        )
        metadata = dict(
            spark.sql(f"DESCRIBE DATABASE {_quote_identifier(name)}").collect()
        )
        self._location = unquote(metadata["Location"])

    def tables(self) -> list[str]:
        """List the names of the database's tables and views, excluding temporary views."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {_quote_identifier(self.name)}")
        return [row.tableName for row in tables_df.collect() if not row.isTemporary]

    def recover_tables(self, table_names: Container[str]) -> None:
        """Re-register the lowercase ``table_names`` whose files outlived an in-memory catalog."""
        markers = list_matching_paths(
            self.spark, f"{escape_glob(self._location)}/*/_SUCCESS"
        )
        for table in (marker.split("/")[-2] for marker in markers):
            qualified_name = self._qualified(table)
            if table.lower() in table_names and not self.spark.catalog.tableExists(
                qualified_name
            ):
                self.spark.catalog.createTable(
                    qualified_name, self._folder(table), "parquet"
                )
                if any(
                    column.isPartition
                    for column in self.spark.catalog.listColumns(qualified_name)
                ):
                    self.spark.catalog.recoverPartitions(qualified_name)

    def read(self, table: str) -> DataFrame:
        """Refresh and read ``table``."""
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``, replacing both its data and its schema."""
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", self._folder(table))
        )
        writer.saveAsTable(self._qualified(table))

    def create(
        self,
        table: str,
        schema: StructType,
        text_limits: Mapping[str, int] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create ``table`` if it does not exist. ``text_limits`` are enforced as VARCHAR lengths."""
        if self.spark.catalog.tableExists(self._qualified(table)):
            return
        column_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        column_types |= {
            name: f"varchar({limit})" for name, limit in (text_limits or {}).items()
        }
        columns_ddl = ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in column_types.items()
        )
        partition_keys = ", ".join(map(_quote_identifier, partition_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_keys})" if partition_keys else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table)} ({columns_ddl}) USING parquet {partition_clause}"
            f" LOCATION {quote_sql_string(self._folder(table))}"
        )
        if partition_by and self._has_files(table):
            self.spark.catalog.recoverPartitions(self._qualified(table))

    def recreate(
        self,
        table: str,
        schema: StructType,
        text_limits: Mapping[str, int] | None = None,
    ) -> None:
        """Drop ``table`` if it exists and recreate it empty with the given schema."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")
        self.create(table, schema, text_limits)
        if self._has_files(table):
            empty_df = create_local_df(self.spark, [], schema)
            empty_df.write.insertInto(self._qualified(table), overwrite=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to ``table``, matching columns by position."""
        df.write.insertInto(self._qualified(table))

    def replace_partition(
        self, table: str, df: DataFrame, partition: Mapping[str, object]
    ) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        spec = ", ".join(
            f"{_quote_identifier(k)} = {quote_sql_string(str(v))}"
            for k, v in partition.items()
        )
        target = f"{self._qualified(table)} PARTITION ({spec})"
        df.sparkSession.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
        )

    def _has_files(self, table: str) -> bool:
        return bool(
            list_matching_paths(self.spark, f"{escape_glob(self._folder(table))}/*")
        )

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def _folder(self, table: str) -> str:
        if not table.isidentifier():
            raise ValueError(f"{table!r} is not a table name.")
        return f"{self._location}/{table}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
