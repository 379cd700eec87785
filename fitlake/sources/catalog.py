"""Registering stored tables in Spark's catalog and querying them by name.

Tables are external parquet tables over the folders the batch job writes, so
registering never copies data, and dropping a registration never deletes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.schemas import STORED_SCHEMAS


def _quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create database ``db`` if absent, optionally at an explicit location."""
    where = f" LOCATION '{_quoted(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")


def register_tables(spark: SparkSession, db: str, root: str, location: str | None = None) -> DataFrame:
    """Register the seven stored tables under ``root`` with fixed, typed schemas.

    Creates the database and each external table only if absent, then
    refreshes every registration so a rewritten folder is read afresh.
    Returns one row per registered column: table_name, column_name,
    position (1-based) and data_type (Spark SQL type name).
    """
    create_database(spark, db, location)
    for name, ddl in STORED_SCHEMAS.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` ({ddl}) USING PARQUET "
            f"LOCATION '{_quoted(f'{root}/{name}')}'"
        )
        spark.catalog.refreshTable(f"`{db}`.`{name}`")
    rows = []
    for name in STORED_SCHEMAS:
        for pos, col in enumerate(spark.catalog.listColumns(f"`{db}`.`{name}`"), start=1):
            rows.append((name, col.name, pos, col.dataType))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string"
    )


def _subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the subfolders of ``root`` that hold data files, via Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not status.isDirectory() or name.startswith(("_", ".")):
            continue
        files = [
            s for s in fs.listStatus(status.getPath()) if not s.getPath().getName().startswith(("_", "."))
        ]
        if files:
            names.append(name)
    return sorted(names)


def discover_tables(spark: SparkSession, db: str, root: str, location: str | None = None) -> DataFrame:
    """Register one parquet table per data subfolder of ``root``, schema taken from its files.

    Returns table_name, column_count and row_count read through the
    registered name; the counts of all tables run as one job.
    """
    create_database(spark, db, location)
    found = _subfolders(spark, root)
    for name in found:
        if not spark.catalog.tableExists(f"`{db}`.`{name}`"):
            spark.catalog.createTable(f"`{db}`.`{name}`", path=f"{root}/{name}", source="parquet")
        spark.catalog.refreshTable(f"`{db}`.`{name}`")
    parts = []
    for name in found:
        table = spark.table(f"`{db}`.`{name}`")
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(len(table.columns)).alias("column_count"),
                "row_count",
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, column_count int, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def query(spark: SparkSession, db: str, sql: str) -> DataFrame:
    """Run SQL that names tables of ``db`` by their bare names.

    Names are resolved when the statement is analyzed, so the session's
    current database is restored right afterwards.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(db)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous)
