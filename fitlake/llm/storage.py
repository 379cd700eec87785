"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as parquet in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
