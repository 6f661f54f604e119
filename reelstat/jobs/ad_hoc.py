"""Run ad hoc SQL against named tables."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelstat.sources.catalog import CatalogDatabase
from reelstat.sources.databases import Database


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL against ``tables``, binding ``:name`` markers from ``parameters``.

    The tables are registered as session temporary views, replacing any views with the same names.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters) if parameters else None)


def query_database(
    database: Database, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a Spark SQL query against the current tables in ``database``.

    Non-query statements, such as ``INSERT`` or ``DROP``, raise ``ParseException`` before execution.
    """
    database.spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    tokens = set(re.findall(r"\w+", sql.lower()))
    if isinstance(database, CatalogDatabase):
        database.recover_tables(tokens)
    tables = {
        name: database.read(name)
        for name in database.tables()
        if name.lower() in tokens
    }
    return run_sql(database.spark, sql, tables, parameters)
