"""Saving, copying and listing tables in the session catalog.

Tables are Parquet files at an explicit location (under the shared folder by default), registered
by name, so a later job, or a SQL user after ``createOrReplaceTempView``, can read them by name.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewise.session import job_dir


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def default_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table's files under the shared folder."""
    return posixpath.join(job_dir(spark, "tables", name.replace(".", "/")), uuid.uuid4().hex)


def save_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` (optionally ``db.name``), replacing any earlier table of that name.

    Rows are first written to a new folder, then the name is pointed at it, so a table being read
    by ``df`` itself can be replaced safely and a failed write leaves the old table in place.
    """
    spark = df.sparkSession
    path = location or default_location(spark, name)
    df.write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database unless it exists."""
    where = location or job_dir(spark, "databases", f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{where}'")


def copy_table(spark: SparkSession, source: str, database: str, name: str | None = None) -> DataFrame:
    """Copy table ``source`` into ``database`` (created if absent), replacing an earlier copy."""
    create_database(spark, database)
    target = f"{database}.{name or source.split('.')[-1]}"
    return save_table(spark.table(source), target)


def list_databases(spark: SparkSession) -> list[str]:
    return [db.name for db in spark.catalog.listDatabases()]


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    return [t.name for t in spark.catalog.listTables(database)]
