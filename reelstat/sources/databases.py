"""Resolve a job's target database from the session configuration.

``spark.reelstat.jdbc.url`` selects a relational database. All other ``spark.reelstat.jdbc.*``
settings are passed to Spark's JDBC source, for example ``user``, ``password`` and ``numPartitions``.
``spark.reelstat.database`` selects a Spark catalog database, which is created at
``spark.reelstat.database.location`` if it does not exist.
"""

import atexit
import uuid

from pyspark.sql import SparkSession

from reelstat.scratch import create_local_temp_dir, create_scratch_dir
from reelstat.sources.catalog import CatalogDatabase
from reelstat.sources.jdbc import DEFAULT_CONNECTIONS, JdbcDatabase

CATALOG_SETTING = "spark.reelstat.database"
LOCATION_SETTING = "spark.reelstat.database.location"
JDBC_PREFIX = "spark.reelstat.jdbc."

Database = CatalogDatabase | JdbcDatabase


def get_configured_database(spark: SparkSession) -> Database:
    """Return the JDBC database if one is configured, otherwise the catalog database."""
    if spark.conf.get(f"{JDBC_PREFIX}url", None):
        return get_jdbc_database(spark)
    return get_catalog_database(spark)


def get_catalog_database(spark: SparkSession) -> CatalogDatabase:
    """Return the configured catalog database, falling back to a new scratch database."""
    name = spark.conf.get(CATALOG_SETTING, None)
    if not name:
        return create_scratch_database(spark)
    return CatalogDatabase(spark, name, spark.conf.get(LOCATION_SETTING, None))


def create_scratch_database(spark: SparkSession) -> CatalogDatabase:
    """Create an empty catalog database scoped to the lifetime of the application."""
    name = f"reelstat_{uuid.uuid4().hex}"
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(_drop_scratch_database, name)
    return CatalogDatabase(spark, name, create_scratch_dir(spark, "database"))


def _drop_scratch_database(name: str) -> None:
    if spark := SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def get_jdbc_database(spark: SparkSession) -> JdbcDatabase:
    """Return the configured JDBC database, or a new embedded one private to this process."""
    options = {
        key.removeprefix(JDBC_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_PREFIX)
    }
    if "url" not in options:
        scratch_dir = create_scratch_dir(spark, "embedded")
        local_dir = (
            scratch_dir.removeprefix("file:")
            if scratch_dir.startswith("file:")
            else create_local_temp_dir()
        )
        return JdbcDatabase.embedded(spark, f"{local_dir}/database")
    max_connections = int(options.pop("numPartitions", DEFAULT_CONNECTIONS))
    return JdbcDatabase(spark, options.pop("url"), options, max_connections)
