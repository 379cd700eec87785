"""A small stored table that tells how many different members trained in any period.

It counts, for every day and every earlier one, the members who trained on that day and
before it last on the other. A member who trained in a period did so for the first time
there on exactly one day, whose previous one lies before the period. So the members of a
period are a sum over this table, whose size depends on the calendar alone.

Workouts may be added in any order, late ones too: beside the table, each member's days
are stored, of which only those of members with new workouts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitlake.operators.cleaning import CLEAN_WORKOUTS_CTE
from fitlake.plans.incremental import StoredBatches


def _steps(days: DataFrame, sign: int) -> DataFrame:
    """Members by ``day`` and the ``previous`` day that they trained on."""
    previous = F.lag("day").over(Window.partitionBy("member_id").orderBy("day"))
    return days.withColumn("previous", previous).groupBy("day", "previous").agg((sign * F.count("*")).alias("members"))


def add_workouts(spark: SparkSession, root: str, workouts: DataFrame, batch_id: str) -> None:
    """Add cleaned workouts to the tables under ``root``; a batch id that is there already changes nothing."""
    days, steps = StoredBatches(spark, f"{root}/member_days"), StoredBatches(spark, f"{root}/steps")
    if steps.batches(batch_id=batch_id):
        return
    new = workouts.filter("workout_date IS NOT NULL").select("member_id", F.col("workout_date").alias("day")).distinct()
    if not days.batches(batch_id=batch_id):
        days.add(new, batch_id, 0)
    added = days.batches(batch_id=batch_id)
    new = days.read(added)
    changes = _steps(new, 1)
    if others := [p for p in days.batches() if p not in added]:
        known = days.read(others).join(new.select("member_id"), "member_id", "left_semi").distinct()
        changes = _steps(known.union(new).distinct(), 1).union(_steps(known, -1)).groupBy("day", "previous").agg(F.sum("members").alias("members"))
    steps.add(changes.filter("members <> 0"), batch_id, 0)


def members_in_periods(spark: SparkSession, root: str, periods: DataFrame) -> DataFrame:
    """``members`` who trained from ``from_date`` to ``to_date``, both included, for each of ``periods``."""
    stored = StoredBatches(spark, f"{root}/steps")
    steps = stored.read(stored.batches()).groupBy("day", "previous").agg(F.sum("members").alias("members"))
    first_there = F.col("day").between(F.col("from_date"), F.col("to_date")) & (F.col("previous").isNull() | (F.col("previous") < F.col("from_date")))
    members = F.coalesce(F.sum("members"), F.lit(0)).cast("bigint").alias("members")
    return periods.join(steps, first_there, "left").groupBy("from_date", "to_date").agg(members)


ACTIVE_MEMBERS_ANY_PERIOD_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE},
dates AS (SELECT CAST(m + to_days(d) AS DATE) AS day
          FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) t(m), (VALUES (0), (14)) v(d)),
days AS (SELECT DISTINCT member_id, workout_date FROM clean_workouts)
SELECT a.day AS from_date, b.day AS to_date, count(DISTINCT member_id) AS members
FROM dates a JOIN dates b ON a.day <= b.day LEFT JOIN days ON workout_date BETWEEN a.day AND b.day
GROUP BY 1, 2
"""
