"""Erasing people from the raw and the stored tables.

Rows are found by member id without regard to case and outer spaces, since logs
write ids in several ways. The stored tables are built anew from what remains: an
erased row may have hidden another person's version of the same log, and every
summary counted it.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.plans.etl import run_pipeline
from fitlake.schemas import STORED_SCHEMAS, STORED_TABLES, struct_type
from fitlake.sources.tables import move_table, raw_parquet_path, read_raw, read_stored

log = logging.getLogger(__name__)

PERSONAL_TABLES = ("members", "workout_logs", "diet_logs")


def person_key(member_id: str = "member_id") -> Column:
    """A member id as a person is known by: upper case, no outer spaces."""
    return F.upper(F.trim(member_id))


def _erase_raw(spark: SparkSession, raw_root: str, name: str, people: DataFrame) -> None:
    """Replace a raw table by its rows of other people; one without rows of ``people`` is left alone.

    The remaining rows are first written to a new folder beside the table, and their files
    are then moved in. They outlive a stop meanwhile, in the table or in that folder, which the log names.
    """
    rows = read_raw(spark, raw_root, name)
    theirs = person_key() == F.col("_person")
    if rows.join(people, theirs, "left_semi").isEmpty():
        return
    path = raw_parquet_path(raw_root, name)
    rest = f"{raw_root}/_remaining-{name}-{uuid.uuid4().hex}"
    rows.join(people, theirs, "left_anti").write.parquet(rest)
    log.info("replacing raw %s from %s", name, rest)
    move_table(spark, rest, path, rows.schema)


def erase_members(spark: SparkSession, raw_root: str, out_root: str, requests: DataFrame) -> DataFrame:
    """Erase everyone in ``requests`` (``member_id``) from raw parquet tables and all seven stored tables.

    ``requests`` must not be read from the tables themselves, as these are
    replaced. Rows with a null member id stay. A stopped or repeated erasure can be
    run again. Returns table_name, row_count and remaining, the rows that still name
    an erased person, for each stored table.
    """
    people = requests.select(person_key().alias("_person")).filter("_person IS NOT NULL").distinct()
    for name in PERSONAL_TABLES:
        _erase_raw(spark, raw_root, name, people)
    run_pipeline(spark, raw_root, out_root)

    def counted(name: str) -> DataFrame:
        rows = read_stored(spark, out_root, name)
        if "member_id" in struct_type(STORED_SCHEMAS[name]).names:
            rows = rows.join(people, person_key() == F.col("_person"), "left").select(F.col("_person").isNotNull().alias("erased"))
        else:
            rows = rows.select(F.lit(False).alias("erased"))
        return rows.agg(F.count("*").alias("row_count"), F.count_if("erased").alias("remaining")).select(
            F.lit(name).alias("table_name"), "row_count", "remaining"
        )

    return reduce(DataFrame.unionByName, map(counted, STORED_TABLES))
