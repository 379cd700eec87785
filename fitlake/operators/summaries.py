"""The four stored summary tables built from the cleaned tables.

Every mean is exact and rounded half up to 2 places (``mean2``); every
aggregation is split by Spark into a map-side partial and a final phase, so
hot members such as the shared walk-in account are combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.functions import iso_week, mean2, rounded_ratio
from fitlake.operators.cleaning import CLEAN_DIET_CTE, CLEAN_MEMBERS_CTE, CLEAN_WORKOUTS_CTE
from fitlake.operators.sqltext import mean2_int_sql, ratio_sql


def weekly_diet_summary(diet: DataFrame) -> DataFrame:
    """Per member and ISO week number (years merged): mean meal calories and macros.

    ``avg_weekly_calories`` is calories per meal, not per week; a null
    log_date forms its own null week.
    """
    return diet.groupBy("member_id", iso_week("log_date").alias("week")).agg(
        mean2("calories_intake").alias("avg_weekly_calories"),
        mean2("protein_g").alias("avg_protein_g"),
        mean2("carbs_g").alias("avg_carbs_g"),
        mean2("fat_g").alias("avg_fat_g"),
    )


def workout_summary(workouts: DataFrame) -> DataFrame:
    """Per member and plan text: sessions and mean duration, calories and intensity score.

    Null measures count as sessions but not in the means.
    """
    return workouts.groupBy("member_id", "workout_plan").agg(
        F.count("log_id").alias("total_sessions"),
        mean2("duration_min").alias("avg_duration_min"),
        mean2("calories_burned").alias("avg_calories_burned"),
        mean2("intensity_score").alias("avg_intensity_score"),
    )


def monthly_plan_sessions(workouts: DataFrame) -> DataFrame:
    """Sessions per month number (years merged) and plan, busiest plan first per month.

    Stored as ``peak_hours`` although it holds months.
    """
    return (
        workouts.groupBy("workout_month", "workout_plan")
        .agg(F.count("log_id").alias("session_count"))
        .orderBy(
            F.col("workout_month").asc_nulls_last(),
            F.col("session_count").desc(),
            F.col("workout_plan").asc_nulls_last(),
        )
    )


def member_session_totals(workouts: DataFrame) -> DataFrame:
    """One row per member_id with session count and the sums and counts behind means.

    Joining these totals instead of raw workouts collapses every member,
    however many sessions they log, to a single row before any join.
    """
    return workouts.groupBy("member_id").agg(
        F.count("log_id").alias("sessions"),
        F.sum(F.col("calories_burned").cast("bigint")).alias("calories_sum"),
        F.count("calories_burned").alias("calories_n"),
        F.sum(F.col("intensity_score").cast("bigint")).alias("intensity_sum"),
        F.count("intensity_score").alias("intensity_n"),
    )


def sessions_with_trainer(member_totals: DataFrame, members: DataFrame) -> DataFrame:
    """Attach each member's current trainer_id; unknown members keep a null trainer."""
    return member_totals.join(members.select("member_id", "trainer_id"), "member_id", "left")


def with_trainer_profile(df: DataFrame, trainers: DataFrame) -> DataFrame:
    """Add trainer_name and specialization from every trainers row with the same id.

    A trainer listed twice yields two rows.
    """
    roster = trainers.select("trainer_id", "trainer_name", "specialization")
    return df.join(roster, "trainer_id", "left")


def trainer_performance(workouts: DataFrame, members: DataFrame, trainers: DataFrame) -> DataFrame:
    """Per current trainer: sessions of their members, mean calories and intensity.

    Workouts of unknown members and of members without a trainer share one
    null trainer group; trainers without sessions get no row. Workouts are
    totalled per member first, so the join to members and trainers moves one
    row per member instead of one per session.
    """
    return trainer_performance_from_totals(member_session_totals(workouts), members, trainers)


def trainer_performance_from_totals(
    member_totals: DataFrame, members: DataFrame, trainers: DataFrame
) -> DataFrame:
    """trainer_performance from per-member totals (see ``member_session_totals``)."""
    per_trainer = (
        sessions_with_trainer(member_totals, members)
        .groupBy("trainer_id")
        .agg(
            F.sum("sessions").alias("total_sessions_conducted"),
            F.sum("calories_sum").alias("calories_sum"),
            F.sum("calories_n").alias("calories_n"),
            F.sum("intensity_sum").alias("intensity_sum"),
            F.sum("intensity_n").alias("intensity_n"),
        )
        .select(
            "trainer_id",
            "total_sessions_conducted",
            rounded_ratio("calories_sum", "calories_n", 2).alias("avg_calories_per_session"),
            rounded_ratio("intensity_sum", "intensity_n", 2).alias("avg_intensity"),
        )
    )
    return with_trainer_profile(per_trainer, trainers).select(
        "trainer_id",
        "total_sessions_conducted",
        "avg_calories_per_session",
        "avg_intensity",
        "trainer_name",
        "specialization",
    )


WEEKLY_DIET_SUMMARY_BODY = f"""
SELECT member_id, CAST(week(log_date) AS INTEGER) AS week,
       {mean2_int_sql('calories_intake')} AS avg_weekly_calories,
       {mean2_int_sql('protein_g')} AS avg_protein_g,
       {mean2_int_sql('carbs_g')} AS avg_carbs_g,
       {mean2_int_sql('fat_g')} AS avg_fat_g
FROM clean_diet GROUP BY 1, 2
"""
WEEKLY_DIET_SUMMARY_CTE = f"weekly_diet_summary AS ({WEEKLY_DIET_SUMMARY_BODY})"
WEEKLY_DIET_SUMMARY_SQL = f"WITH {CLEAN_DIET_CTE} {WEEKLY_DIET_SUMMARY_BODY}"

WORKOUT_SUMMARY_CTE = f"""
workout_summary AS (
  SELECT member_id, workout_plan, count(log_id) AS total_sessions,
         {mean2_int_sql('duration_min')} AS avg_duration_min,
         {mean2_int_sql('calories_burned')} AS avg_calories_burned,
         {mean2_int_sql('intensity_score')} AS avg_intensity_score
  FROM clean_workouts GROUP BY 1, 2
)"""

WORKOUT_SUMMARY_SQL = f"WITH {CLEAN_WORKOUTS_CTE}, {WORKOUT_SUMMARY_CTE} SELECT * FROM workout_summary"

MONTHLY_PLAN_SESSIONS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}
SELECT workout_month, workout_plan, count(log_id) AS session_count
FROM clean_workouts GROUP BY 1, 2
"""

TRAINER_PERFORMANCE_CTE = f"""
trainer_performance AS (
  SELECT p.trainer_id, p.total_sessions_conducted, p.avg_calories_per_session, p.avg_intensity,
         t.trainer_name, t.specialization
  FROM (
    SELECT m.trainer_id, count(w.log_id) AS total_sessions_conducted,
           {ratio_sql('sum(w.calories_burned)', 'count(w.calories_burned)', 2)} AS avg_calories_per_session,
           {ratio_sql('sum(w.intensity_score)', 'count(w.intensity_score)', 2)} AS avg_intensity
    FROM clean_workouts w LEFT JOIN clean_members m ON w.member_id = m.member_id
    GROUP BY m.trainer_id
  ) p LEFT JOIN trainers t ON p.trainer_id = t.trainer_id
)"""

TRAINER_PERFORMANCE_SQL = (
    f"WITH {CLEAN_WORKOUTS_CTE}, {CLEAN_MEMBERS_CTE}, {TRAINER_PERFORMANCE_CTE} "
    "SELECT * FROM trainer_performance"
)
