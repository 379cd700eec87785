"""The eight reports over the stored tables, plus the category share chart data.

Reports 3, 4, 5 and 7 average already rounded per-member means without
weighting (each member, member-week or plan row counts once) and round again;
both rounding steps are kept on purpose. Every sort states its tie-break and
puts nulls last, so row order is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitlake.functions import mean2, mean2_cents, rounded_ratio
from fitlake.operators.cleaning import CLEAN_DIET_CTE, CLEAN_MEMBERS_CTE, CLEAN_WORKOUTS_CTE
from fitlake.operators.sqltext import mean2_cents_sql, mean2_int_sql, ratio_sql
from fitlake.operators.summaries import (
    TRAINER_PERFORMANCE_CTE,
    WEEKLY_DIET_SUMMARY_CTE,
    WORKOUT_SUMMARY_CTE,
)


def bmi_distribution(members: DataFrame) -> DataFrame:
    """Report 1: members per BMI category, largest first (null BMI counts as Obese)."""
    return (
        members.groupBy("bmi_category")
        .agg(F.count(F.lit(1)).alias("member_count"))
        .orderBy(F.col("member_count").desc(), F.col("bmi_category").asc_nulls_last())
    )


def trainer_ranking(trainer_perf: DataFrame) -> DataFrame:
    """Report 2: trainer performance rows, highest mean calories per session first."""
    return trainer_perf.select(
        "trainer_id",
        "trainer_name",
        "specialization",
        "total_sessions_conducted",
        "avg_calories_per_session",
        "avg_intensity",
    ).orderBy(
        F.col("avg_calories_per_session").desc_nulls_last(),
        F.col("trainer_id").asc_nulls_last(),
        F.col("trainer_name").asc_nulls_last(),
        F.col("specialization").asc_nulls_last(),
    )


def plan_effectiveness(summary: DataFrame) -> DataFrame:
    """Report 3: per plan, members enrolled, sessions and unweighted means of member means.

    ``summary`` has one row per member and plan, so counting its rows per plan
    counts distinct members without a distinct aggregation.
    """
    return (
        summary.groupBy("workout_plan")
        .agg(
            F.count("member_id").alias("members_enrolled"),
            F.sum("total_sessions").alias("total_sessions"),
            mean2_cents("avg_duration_min").alias("avg_duration_min"),
            mean2_cents("avg_calories_burned").alias("avg_calories_burned"),
            mean2_cents("avg_intensity_score").alias("avg_intensity_score"),
        )
        .orderBy(
            F.col("avg_calories_burned").desc_nulls_last(),
            F.col("workout_plan").asc_nulls_last(),
        )
    )


def weekly_calorie_trend(weekly_diet: DataFrame) -> DataFrame:
    """Report 4: per ISO week number, the mean of members' weekly meal-calorie means."""
    return (
        weekly_diet.groupBy("week")
        .agg(mean2_cents("avg_weekly_calories").alias("avg_weekly_calories"))
        .orderBy(F.col("week").asc_nulls_last())
    )


def diet_workout_balance(weekly_diet: DataFrame, summary: DataFrame) -> DataFrame:
    """Report 5: per member with meals and workouts, mean meal calories and calories burned.

    Each side is reduced to one row per member before the inner join; joining
    week rows to plan rows first would repeat every value equally often and
    give the same means at a much higher cost.
    """
    return join_diet_workouts(weekly_diet, summary)


def join_diet_workouts(weekly_diet: DataFrame, summary: DataFrame) -> DataFrame:
    """Members with both meals and workouts: their mean weekly meal calories and mean plan calories.

    Pairing every week row with every plan row of a member repeats each value
    equally often, so the same means come from reducing each side to one row
    per member and joining those 1:1 (inner: members on one side only drop).
    """
    diet_side = weekly_diet.groupBy("member_id").agg(
        mean2_cents("avg_weekly_calories").alias("avg_daily_calorie_intake")
    )
    workout_side = summary.groupBy("member_id").agg(
        mean2_cents("avg_calories_burned").alias("avg_calories_burned_per_session")
    )
    return diet_side.join(workout_side, "member_id", "inner")


def with_member_name(per_member: DataFrame, members: DataFrame) -> DataFrame:
    """Add the member's name; rows of members missing from ``members`` drop out (inner join)."""
    return per_member.join(members.select("member_id", "name"), "member_id", "inner")


def peak_months(monthly: DataFrame) -> DataFrame:
    """Report 6: sessions per month number and plan, by month then busiest plan."""
    return monthly.select("workout_month", "workout_plan", "session_count").orderBy(
        F.col("workout_month").asc_nulls_last(),
        F.col("session_count").desc(),
        F.col("workout_plan").asc_nulls_last(),
    )


def top_members(members: DataFrame, summary: DataFrame, k: int = 10) -> DataFrame:
    """Report 7: the ``k`` members with the highest mean of their per-plan calorie means.

    Summaries of unknown members drop out before ranking. The top-k runs as
    ``TakeOrderedAndProject``: each task keeps its own k best rows.
    """
    per_member = summary.groupBy("member_id").agg(
        mean2_cents("avg_calories_burned").alias("avg_calories_burned")
    )
    return (
        with_member_name(per_member, members)
        .select("member_id", "name", "avg_calories_burned")
        .orderBy(F.col("avg_calories_burned").desc_nulls_last(), F.col("member_id").asc())
        .limit(k)
    )


def meal_nutrition(diet: DataFrame) -> DataFrame:
    """Report 8: mean protein and calories per meal type, highest calories first."""
    return (
        diet.groupBy("meal_type")
        .agg(
            mean2("protein_g").alias("avg_protein"),
            mean2("calories_intake").alias("avg_calories"),
        )
        .orderBy(F.col("avg_calories").desc_nulls_last(), F.col("meal_type").asc_nulls_last())
    )


def category_share(df: DataFrame, col: str) -> DataFrame:
    """Count and percentage (half up, 1 place) of each non-null value of ``col``.

    Rows are counted, so on member rows it gives each category's share of
    members. The total is a window over the already grouped rows, one per
    category value, so ``col`` should be a category with few distinct values
    (such as bmi_category), not an identifier.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(col, "n", rounded_ratio(F.col("n") * 100, total, 1).alias("pct"))


def invalid_heights(members: DataFrame, strict: bool = False) -> DataFrame:
    """Members whose height is zero or negative, with the BMI cleaning gave them.

    In strict mode the job fails when evaluated if any such member exists.
    """
    bad = members.filter(F.col("height_cm") <= 0).select("member_id", "height_cm", "weight_kg", "bmi")
    if not strict:
        return bad
    message = F.concat(F.lit("height_cm at or below 0 for member "), F.col("member_id"))
    # In a filter, as a column nobody reads would never be computed.
    return bad.filter(F.raise_error(message).cast("boolean"))


BMI_DISTRIBUTION_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}
SELECT bmi_category, count(*) AS member_count FROM clean_members GROUP BY 1
ORDER BY member_count DESC, bmi_category
"""

TRAINER_RANKING_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}, {CLEAN_MEMBERS_CTE}, {TRAINER_PERFORMANCE_CTE}
SELECT trainer_id, trainer_name, specialization, total_sessions_conducted,
       avg_calories_per_session, avg_intensity
FROM trainer_performance
ORDER BY avg_calories_per_session DESC NULLS LAST, trainer_id ASC NULLS LAST,
         trainer_name ASC NULLS LAST, specialization ASC NULLS LAST
"""

PLAN_EFFECTIVENESS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}, {WORKOUT_SUMMARY_CTE}
SELECT workout_plan, count(DISTINCT member_id) AS members_enrolled,
       CAST(sum(total_sessions) AS BIGINT) AS total_sessions,
       {mean2_cents_sql('avg_duration_min')} AS avg_duration_min,
       {mean2_cents_sql('avg_calories_burned')} AS avg_calories_burned,
       {mean2_cents_sql('avg_intensity_score')} AS avg_intensity_score
FROM workout_summary GROUP BY 1
ORDER BY avg_calories_burned DESC NULLS LAST, workout_plan ASC NULLS LAST
"""

WEEKLY_CALORIE_TREND_SQL = f"""
WITH {CLEAN_DIET_CTE}, {WEEKLY_DIET_SUMMARY_CTE}
SELECT week, {mean2_cents_sql('avg_weekly_calories')} AS avg_weekly_calories
FROM weekly_diet_summary GROUP BY 1 ORDER BY week ASC NULLS LAST
"""

DIET_WORKOUT_BALANCE_SQL = f"""
WITH {CLEAN_DIET_CTE}, {CLEAN_WORKOUTS_CTE}, {WEEKLY_DIET_SUMMARY_CTE}, {WORKOUT_SUMMARY_CTE}
SELECT d.member_id, d.avg_daily_calorie_intake, w.avg_calories_burned_per_session
FROM (SELECT member_id, {mean2_cents_sql('avg_weekly_calories')} AS avg_daily_calorie_intake
      FROM weekly_diet_summary GROUP BY 1) d
JOIN (SELECT member_id, {mean2_cents_sql('avg_calories_burned')} AS avg_calories_burned_per_session
      FROM workout_summary GROUP BY 1) w ON d.member_id = w.member_id
"""

PEAK_MONTHS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}
SELECT workout_month, workout_plan, count(log_id) AS session_count
FROM clean_workouts GROUP BY 1, 2
ORDER BY workout_month ASC NULLS LAST, session_count DESC, workout_plan ASC NULLS LAST
"""

TOP_MEMBERS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}, {CLEAN_MEMBERS_CTE}, {WORKOUT_SUMMARY_CTE}
SELECT m.member_id, m.name, w.avg_calories_burned
FROM (SELECT member_id, {mean2_cents_sql('avg_calories_burned')} AS avg_calories_burned
      FROM workout_summary GROUP BY 1) w
JOIN clean_members m ON m.member_id = w.member_id
ORDER BY w.avg_calories_burned DESC NULLS LAST, m.member_id ASC
LIMIT 10
"""

MEAL_NUTRITION_SQL = f"""
WITH {CLEAN_DIET_CTE}
SELECT meal_type, {mean2_int_sql('protein_g')} AS avg_protein,
       {mean2_int_sql('calories_intake')} AS avg_calories
FROM clean_diet GROUP BY 1
ORDER BY avg_calories DESC NULLS LAST, meal_type ASC NULLS LAST
"""

CATEGORY_SHARE_SQL = f"""
WITH {CLEAN_MEMBERS_CTE},
counts AS (SELECT bmi_category, count(*) AS n FROM clean_members
           WHERE bmi_category IS NOT NULL GROUP BY 1)
SELECT bmi_category, n, {ratio_sql('n * 100', '(SELECT sum(n) FROM counts)', 1)} AS pct
FROM counts
"""

INVALID_HEIGHTS_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}
SELECT member_id, height_cm, weight_kg, bmi FROM clean_members WHERE height_cm <= 0
"""
