"""Reading raw tables and writing stored tables.

Raw tables are read with their declared schema, never inferred: parquet binds
declared columns by name and reads only the columns a plan uses; CSV is read
as text by header name and then cast by name, so a reordered or extra column
cannot shift values into the wrong field.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitlake.schemas import RAW_SCHEMAS, RAW_TABLES, STORED_SCHEMAS, struct_type


def raw_parquet_path(root: str, name: str) -> str:
    """Location of raw table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw parquet table with its declared column types."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_parquet_path(root, name))


def read_raw_as(spark: SparkSession, root: str, name: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``root`` as ``<name>.parquet``, or as headed CSV:
    a file ``<name>.csv`` or a folder ``<name>`` (``multi_line`` as in ``read_csv``).
    """
    if fmt == "parquet":
        return read_raw(spark, root, name)
    if fmt == "csv":
        return read_csv(spark, os.path.join(root, f"{{{name},{name}.csv}}"), RAW_SCHEMAS[name], multi_line=multi_line)
    raise ValueError(f"unknown raw format {fmt!r}")


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the four raw tables (trainers, members, workout_logs, diet_logs)."""
    return {name: read_raw(spark, root, name) for name in RAW_TABLES}


# A quoted empty field ("") is read as this marker and turned back into empty
# text, so empty text and null (an unquoted empty field) stay apart.
_EMPTY_MARK = "\u0001"


def cast_by_name(df: DataFrame, ddl: str) -> DataFrame:
    """Select the DDL's columns by name, cast to the DDL's types, in DDL order.

    Values that do not fit the type become null (``try_cast``) rather than
    failing the job.
    """
    fields = struct_type(ddl).fields
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    ddl: str | None = None,
    infer: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read headed CSV files.

    With ``ddl``, every column is read as text by header name and then cast to
    the declared type by name. Without it, ``infer`` chooses Spark's type
    inference (one extra pass over the data) or all-text columns. An unquoted
    empty field reads as null and a quoted one as empty text; leading and
    trailing spaces are kept. Quoted values may span lines, so a file is read by
    one task; without ``multi_line`` they may not, and large files are split.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
    )
    if ddl is None:
        if infer:
            return reader.option("inferSchema", "true").csv(path)
        return _restore_empty(reader.csv(path))
    return cast_by_name(_restore_empty(reader.csv(path)), ddl)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV, replacing the folder's previous contents.

    Null is written as an empty field and empty text as a quoted empty
    string, leading and trailing spaces are kept, so every value reads back
    unchanged through ``read_csv``.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as parquet at ``path`` in place of what is there.

    The new files are written beside the table and moved in once they are all
    there, so a job that fails while computing or writing leaves the old table as
    it was. Only a stop during the moves needs a rerun, which also replaces the files
    that were not moved.
    """
    root, name = os.path.split(path.rstrip("/"))
    staged = f"{root}/_new-{name}"
    df.write.mode("overwrite").parquet(staged, compression="zstd")
    move_table(df.sparkSession, staged, path, df.schema)


def move_table(spark: SparkSession, staged: str, path: str, schema: StructType) -> None:
    """Move the parquet files that were just written to the folder ``staged`` to ``path``, in place of what is there.

    Both are in one file system. After a stop on the way, each file is in one of them.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    new = hadoop.Path(staged)
    files = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    for part in files.globStatus(hadoop.Path(f"{staged}/part-*")):
        if not files.rename(part.getPath(), hadoop.Path(path, part.getPath().getName())):
            raise OSError(f"could not move {part.getPath()} to {path}")
    files.delete(new, True)


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as unpartitioned parquet at ``<root>/<name>``, replacing it; return the folder."""
    path = os.path.join(root, name)
    replace_table(df, path)
    return path


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table by folder with its declared schema."""
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(os.path.join(root, name))
