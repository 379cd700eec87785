"""Member activity analytics over the cleaned tables.

Design rule for this module: logs are first reduced to one row per member and
day, week, month or plan (a map-side combined aggregation), and only those
reduced rows are joined or windowed. The shared walk-in account logs a tenth
of all sessions; after the reduction it is one row per day like any member, so
no join key or window partition carries more than a calendar's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitlake.functions import (
    iso_week,
    iso_week_start,
    iso_weekday0,
    iso_year,
    month_start,
    rounded_ratio,
    sum_or_zero,
)
from fitlake.operators.cleaning import CLEAN_DIET_CTE, CLEAN_MEMBERS_CTE, CLEAN_WORKOUTS_CTE
from fitlake.operators.sqltext import mean2_int_sql, ratio_sql
from fitlake.operators.summaries import WORKOUT_SUMMARY_CTE
from fitlake.schemas import BMI_CATEGORIES, INTENSITIES, WORKOUT_PLANS


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def member_activity_profile(members: DataFrame, workouts: DataFrame, diet: DataFrame) -> DataFrame:
    """One row per cleaned member: sessions, minutes, calories burned and eaten, first/last workout."""
    w = workouts.groupBy("member_id").agg(
        F.count("log_id").alias("sessions"),
        sum_or_zero("duration_min").alias("total_minutes"),
        sum_or_zero("calories_burned").alias("total_calories_burned"),
        F.min("workout_date").alias("first_workout"),
        F.max("workout_date").alias("last_workout"),
    )
    d = diet.groupBy("member_id").agg(
        F.count("diet_id").alias("meals"),
        sum_or_zero("calories_intake").alias("total_calories_intake"),
    )
    return (
        members.select("member_id")
        .join(w, "member_id", "left")
        .join(d, "member_id", "left")
        .select(
            "member_id",
            _zero("sessions"),
            _zero("total_minutes"),
            _zero("total_calories_burned"),
            _zero("meals"),
            _zero("total_calories_intake"),
            "first_workout",
            "last_workout",
        )
    )


def daily_energy_balance(workouts: DataFrame, diet: DataFrame) -> DataFrame:
    """Per member and calendar day with a meal or workout: calories in, out and net.

    Meals and workouts are stacked and summed in a single aggregation, which
    Spark combines map-side; no join between the two logs is needed.
    """
    out_rows = workouts.filter(F.col("workout_date").isNotNull()).select(
        "member_id",
        F.col("workout_date").alias("day"),
        F.lit(None).cast("bigint").alias("cin"),
        F.col("calories_burned").cast("bigint").alias("cout"),
    )
    in_rows = diet.filter(F.col("log_date").isNotNull()).select(
        "member_id",
        F.col("log_date").alias("day"),
        F.col("calories_intake").cast("bigint").alias("cin"),
        F.lit(None).cast("bigint").alias("cout"),
    )
    return (
        out_rows.unionByName(in_rows)
        .groupBy("member_id", "day")
        .agg(sum_or_zero("cin").alias("calories_in"), sum_or_zero("cout").alias("calories_out"))
        .withColumn("net", F.col("calories_in") - F.col("calories_out"))
    )


def weekly_member_activity(workouts: DataFrame) -> DataFrame:
    """Per member and true ISO year-week: sessions, minutes and calories (years kept apart)."""
    dated = workouts.filter(F.col("workout_date").isNotNull())
    return dated.groupBy(
        "member_id",
        iso_year("workout_date").alias("iso_year"),
        iso_week("workout_date").alias("iso_week"),
    ).agg(
        F.count("log_id").alias("sessions"),
        sum_or_zero("duration_min").alias("minutes"),
        sum_or_zero("calories_burned").alias("calories"),
    )


def weekly_active_members(workouts: DataFrame) -> DataFrame:
    """Distinct training members and sessions per ISO year-week.

    Two aggregations instead of a distinct count: the first reduces to one row
    per member and week (bounded per member by the calendar), the second counts.
    """
    per_member = (
        workouts.filter(F.col("workout_date").isNotNull())
        .groupBy(
            iso_year("workout_date").alias("iso_year"),
            iso_week("workout_date").alias("iso_week"),
            "member_id",
        )
        .agg(F.count("log_id").alias("n"))
    )
    return per_member.groupBy("iso_year", "iso_week").agg(
        F.count("member_id").alias("active_members"), F.sum("n").alias("sessions")
    )


def monthly_active_members(workouts: DataFrame) -> DataFrame:
    """Distinct training members, sessions and calories per calendar month."""
    per_member = (
        workouts.filter(F.col("workout_date").isNotNull())
        .groupBy(month_start("workout_date").alias("month_start"), "member_id")
        .agg(F.count("log_id").alias("n"), F.sum(F.col("calories_burned").cast("bigint")).alias("cal"))
    )
    return per_member.groupBy("month_start").agg(
        F.count("member_id").alias("active_members"),
        F.sum("n").alias("sessions"),
        sum_or_zero("cal").alias("calories"),
    )


def _months_between(later: str, earlier: str) -> F.Column:
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def join_cohort_retention(members: DataFrame, workouts: DataFrame) -> DataFrame:
    """Share of each join-month cohort training 0, 1, 2, ... months after joining."""
    cohort = members.filter(F.col("join_date").isNotNull()).select(
        "member_id", month_start("join_date").alias("cohort_month")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count("member_id").alias("cohort_size"))
    active_months = (
        workouts.filter(F.col("workout_date").isNotNull())
        .select("member_id", month_start("workout_date").alias("active_month"))
        .distinct()
    )
    offsets = (
        active_months.join(cohort, "member_id", "inner")
        .withColumn("month_offset", _months_between("active_month", "cohort_month").cast("int"))
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("member_id").alias("active_members"))
    )
    return offsets.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_members",
        (F.col("active_members") / F.col("cohort_size")).alias("retention"),
    )


def member_workout_streaks(workouts: DataFrame) -> DataFrame:
    """Each member's longest run of consecutive ISO weeks with a workout.

    Gaps and islands over one row per member and week: weeks of one streak
    share ``week_start - 7 * row_number`` days.
    """
    weeks = (
        workouts.filter(F.col("workout_date").isNotNull())
        .select("member_id", iso_week_start("workout_date").alias("week_start"))
        .distinct()
    )
    rn = F.row_number().over(Window.partitionBy("member_id").orderBy("week_start"))
    islands = (
        weeks.withColumn("island", F.date_sub("week_start", rn * 7))
        .groupBy("member_id", "island")
        .agg(F.count("week_start").alias("length"), F.max("week_start").alias("end"))
    )
    best = F.max(F.struct(F.col("length"), F.col("end")))
    return islands.groupBy("member_id").agg(
        best.getField("length").cast("int").alias("longest_streak_weeks"),
        best.getField("end").alias("streak_end"),
        F.sum("length").cast("int").alias("active_weeks"),
    )


def rolling_28day_calories(workouts: DataFrame) -> DataFrame:
    """Per member and workout day: sessions and calories over the trailing 28 days.

    The window is a range of 27 days before through the day itself over one
    row per member and day, so days without workouts still bound it.
    """
    daily = (
        workouts.filter(F.col("workout_date").isNotNull())
        .groupBy("member_id", "workout_date")
        .agg(
            F.count("log_id").alias("n"),
            F.sum(F.col("calories_burned").cast("bigint")).alias("cal"),
        )
    )
    w = Window.partitionBy("member_id").orderBy(F.unix_date("workout_date")).rangeBetween(-27, 0)
    return daily.select(
        "member_id",
        "workout_date",
        F.sum("n").over(w).alias("sessions_28d"),
        F.coalesce(F.sum("cal").over(w), F.lit(0).cast("bigint")).alias("calories_28d"),
    )


def member_primary_plan(workouts: DataFrame) -> DataFrame:
    """Each member's most used plan (ties to the smallest text), its count and plan variety."""
    per_plan = (
        workouts.filter(F.col("workout_plan").isNotNull())
        .groupBy("member_id", "workout_plan")
        .agg(F.count("log_id").alias("n"))
    )
    first = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("workout_plan")))
    return per_plan.groupBy("member_id").agg(
        first.getField("workout_plan").alias("primary_plan"),
        (-first.getField("neg_n")).alias("plan_sessions"),
        F.count("workout_plan").alias("distinct_plans"),
        F.sum("n").alias("sessions"),
    )


def top_members_per_plan(summary: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` members with the highest mean calories burned within each plan.

    ``row_number <= k`` plans as a map-side ``WindowGroupLimit``, so each task
    ships at most k rows per plan to the final ranking.
    """
    w = Window.partitionBy("workout_plan").orderBy(
        F.col("avg_calories_burned").desc(), F.col("member_id").asc()
    )
    return (
        summary.filter(F.col("avg_calories_burned").isNotNull())
        .withColumn("plan_rank", F.row_number().over(w))
        .filter(F.col("plan_rank") <= k)
        .select("workout_plan", "plan_rank", "member_id", "avg_calories_burned", "total_sessions")
    )


def trainer_monthly_leaderboard(workouts: DataFrame, members: DataFrame) -> DataFrame:
    """Trainers ranked each calendar month by their current members' sessions (ties share)."""
    per_member = (
        workouts.filter(F.col("workout_date").isNotNull())
        .groupBy("member_id", month_start("workout_date").alias("month_start"))
        .agg(F.count("log_id").alias("n"))
    )
    assigned = members.filter(F.col("trainer_id").isNotNull()).select("member_id", "trainer_id")
    per_trainer = (
        per_member.join(assigned, "member_id", "inner")
        .groupBy("month_start", "trainer_id")
        .agg(F.sum("n").alias("sessions"))
    )
    w = Window.partitionBy("month_start").orderBy(F.col("sessions").desc())
    return per_trainer.withColumn("month_rank", F.rank().over(w).cast("int"))


def bmi_category_by_trainer(members: DataFrame) -> DataFrame:
    """Members per trainer (null trainer included) split into the four BMI categories."""
    counts = [
        F.count(F.when(F.col("bmi_category") == c, 1)).alias(c.lower()) for c in BMI_CATEGORIES
    ]
    return members.groupBy("trainer_id").agg(*counts, F.count(F.lit(1)).alias("total"))


def _plan_column(plan: str) -> str:
    return plan.lower().replace(" ", "_")


def plan_month_pivot(monthly: DataFrame) -> DataFrame:
    """Sessions per month number with one column per official plan and one for all others."""
    official = [
        F.coalesce(F.sum(F.when(F.col("workout_plan") == p, F.col("session_count"))), F.lit(0))
        .cast("bigint")
        .alias(_plan_column(p))
        for p in WORKOUT_PLANS
    ]
    is_official = F.col("workout_plan").isin(*WORKOUT_PLANS)
    other = (
        F.coalesce(
            F.sum(F.when(is_official.isNull() | ~is_official, F.col("session_count"))), F.lit(0)
        )
        .cast("bigint")
        .alias("other")
    )
    return monthly.groupBy("workout_month").agg(*official, other)


def macro_energy_split(diet: DataFrame) -> DataFrame:
    """Per meal type, the percentage of macro energy from protein, carbohydrate and fat.

    Energy is 4 kcal per gram of protein or carbohydrate and 9 per gram of fat.
    """
    complete = diet.filter(
        F.col("protein_g").isNotNull() & F.col("carbs_g").isNotNull() & F.col("fat_g").isNotNull()
    )
    sums = complete.groupBy("meal_type").agg(
        F.count("diet_id").alias("meals"),
        F.sum(F.col("protein_g").cast("bigint") * 4).alias("pe"),
        F.sum(F.col("carbs_g").cast("bigint") * 4).alias("ce"),
        F.sum(F.col("fat_g").cast("bigint") * 9).alias("fe"),
    )
    total = F.col("pe") + F.col("ce") + F.col("fe")
    return sums.select(
        "meal_type",
        "meals",
        rounded_ratio(F.col("pe") * 100, total, 2).alias("protein_pct"),
        rounded_ratio(F.col("ce") * 100, total, 2).alias("carbs_pct"),
        rounded_ratio(F.col("fe") * 100, total, 2).alias("fat_pct"),
    )


def gender_age_plan_summary(workouts: DataFrame, members: DataFrame) -> DataFrame:
    """Sessions, members and mean calories by gender, ten-year age band and plan."""
    per_member_plan = workouts.groupBy("member_id", "workout_plan").agg(
        F.count("log_id").alias("n"),
        F.sum(F.col("calories_burned").cast("bigint")).alias("cal_sum"),
        F.count("calories_burned").alias("cal_n"),
    )
    people = members.select(
        "member_id",
        "gender",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
    )
    return (
        per_member_plan.join(people, "member_id", "inner")
        .groupBy("gender", "age_band", "workout_plan")
        .agg(
            F.sum("n").alias("sessions"),
            F.count("member_id").alias("members"),
            F.sum("cal_sum").alias("cal_sum"),
            F.sum("cal_n").alias("cal_n"),
        )
        .select(
            "gender",
            "age_band",
            "workout_plan",
            "sessions",
            "members",
            rounded_ratio("cal_sum", "cal_n", 2).alias("avg_calories"),
        )
    )


def trainer_member_load(trainers: DataFrame, members: DataFrame, workouts: DataFrame) -> DataFrame:
    """Per listed trainer: members assigned and active, their sessions and sessions per active member."""
    per_member = workouts.groupBy("member_id").agg(F.count("log_id").alias("n"))
    load = (
        members.filter(F.col("trainer_id").isNotNull())
        .select("member_id", "trainer_id")
        .join(per_member, "member_id", "left")
        .groupBy("trainer_id")
        .agg(
            F.count("member_id").alias("assigned_members"),
            F.count("n").alias("active_members"),
            sum_or_zero("n").alias("sessions"),
        )
    )
    roster = trainers.select("trainer_id").distinct()
    return (
        roster.join(load, "trainer_id", "left")
        .select("trainer_id", _zero("assigned_members"), _zero("active_members"), _zero("sessions"))
        .withColumn("sessions_per_active", rounded_ratio("sessions", "active_members", 2))
    )


def diet_logging_consistency(diet: DataFrame) -> DataFrame:
    """How regularly each member logs meals: days logged, meals per day, span coverage."""
    per_day = (
        diet.filter(F.col("log_date").isNotNull())
        .groupBy("member_id", "log_date")
        .agg(F.count("diet_id").alias("n"))
    )
    per_member = per_day.groupBy("member_id").agg(
        F.sum("n").alias("meals"),
        F.count("log_date").alias("logged_days"),
        F.min("log_date").alias("first_log"),
        F.max("log_date").alias("last_log"),
    )
    return per_member.select(
        "member_id",
        "meals",
        "logged_days",
        "first_log",
        "last_log",
        (F.datediff("last_log", "first_log") + 1).alias("span_days"),
        rounded_ratio("meals", "logged_days", 4).alias("meals_per_day"),
        rounded_ratio("logged_days", F.datediff("last_log", "first_log") + 1, 4).alias("coverage"),
    )


def calorie_outliers(workouts: DataFrame) -> DataFrame:
    """Workouts whose calories lie more than three population standard deviations from their plan's mean.

    Plan statistics are one row per plan text; the join back to the workouts
    is null-safe so the null plan keeps its own statistics.
    """
    rows = workouts.filter(F.col("calories_burned").isNotNull()).select(
        "log_id", "workout_plan", "calories_burned"
    )
    stats = rows.groupBy("workout_plan").agg(
        F.avg("calories_burned").alias("mu"), F.stddev_pop("calories_burned").alias("sigma")
    ).withColumnRenamed("workout_plan", "stats_plan")
    z = (F.col("calories_burned") - F.col("mu")) / F.col("sigma")
    return (
        rows.join(stats, rows["workout_plan"].eqNullSafe(stats["stats_plan"]), "inner")
        .filter(F.col("sigma") > 0)
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > 3)
        .select("log_id", "workout_plan", "calories_burned", "z")
    )


def bmi_category_workload(workouts: DataFrame, members: DataFrame) -> DataFrame:
    """Sessions, distinct members, mean calories and duration per BMI category."""
    per_member = workouts.groupBy("member_id").agg(
        F.count("log_id").alias("n"),
        F.sum(F.col("calories_burned").cast("bigint")).alias("cal_sum"),
        F.count("calories_burned").alias("cal_n"),
        F.sum(F.col("duration_min").cast("bigint")).alias("dur_sum"),
        F.count("duration_min").alias("dur_n"),
    )
    return (
        per_member.join(members.select("member_id", "bmi_category"), "member_id", "inner")
        .groupBy("bmi_category")
        .agg(
            F.sum("n").alias("sessions"),
            F.count("member_id").alias("members"),
            F.sum("cal_sum").alias("cal_sum"),
            F.sum("cal_n").alias("cal_n"),
            F.sum("dur_sum").alias("dur_sum"),
            F.sum("dur_n").alias("dur_n"),
        )
        .select(
            "bmi_category",
            "sessions",
            "members",
            rounded_ratio("cal_sum", "cal_n", 2).alias("avg_calories"),
            rounded_ratio("dur_sum", "dur_n", 2).alias("avg_duration"),
        )
    )


# DuckDB statements stating the same results over the raw tables.

MEMBER_ACTIVITY_PROFILE_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE}, {CLEAN_DIET_CTE},
w AS (SELECT member_id, count(*) AS sessions, coalesce(sum(duration_min), 0) AS total_minutes,
             coalesce(sum(calories_burned), 0) AS total_calories_burned,
             min(workout_date) AS first_workout, max(workout_date) AS last_workout
      FROM clean_workouts GROUP BY 1),
d AS (SELECT member_id, count(*) AS meals, coalesce(sum(calories_intake), 0) AS total_calories_intake
      FROM clean_diet GROUP BY 1)
SELECT m.member_id, coalesce(w.sessions, 0) AS sessions,
       CAST(coalesce(w.total_minutes, 0) AS BIGINT) AS total_minutes,
       CAST(coalesce(w.total_calories_burned, 0) AS BIGINT) AS total_calories_burned,
       coalesce(d.meals, 0) AS meals,
       CAST(coalesce(d.total_calories_intake, 0) AS BIGINT) AS total_calories_intake,
       w.first_workout, w.last_workout
FROM clean_members m LEFT JOIN w ON m.member_id = w.member_id
LEFT JOIN d ON m.member_id = d.member_id
"""

DAILY_ENERGY_BALANCE_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}, {CLEAN_DIET_CTE},
u AS (SELECT member_id, workout_date AS day, NULL::BIGINT AS cin, calories_burned::BIGINT AS cout
      FROM clean_workouts WHERE workout_date IS NOT NULL
      UNION ALL
      SELECT member_id, log_date, calories_intake::BIGINT, NULL::BIGINT
      FROM clean_diet WHERE log_date IS NOT NULL)
SELECT member_id, day, CAST(coalesce(sum(cin), 0) AS BIGINT) AS calories_in,
       CAST(coalesce(sum(cout), 0) AS BIGINT) AS calories_out,
       CAST(coalesce(sum(cin), 0) - coalesce(sum(cout), 0) AS BIGINT) AS net
FROM u GROUP BY 1, 2
"""

WEEKLY_MEMBER_ACTIVITY_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}
SELECT member_id, CAST(isoyear(workout_date) AS INTEGER) AS iso_year,
       CAST(week(workout_date) AS INTEGER) AS iso_week, count(*) AS sessions,
       CAST(coalesce(sum(duration_min), 0) AS BIGINT) AS minutes,
       CAST(coalesce(sum(calories_burned), 0) AS BIGINT) AS calories
FROM clean_workouts WHERE workout_date IS NOT NULL GROUP BY 1, 2, 3
"""

WEEKLY_ACTIVE_MEMBERS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}
SELECT CAST(isoyear(workout_date) AS INTEGER) AS iso_year,
       CAST(week(workout_date) AS INTEGER) AS iso_week,
       count(DISTINCT member_id) AS active_members, count(*) AS sessions
FROM clean_workouts WHERE workout_date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_ACTIVE_MEMBERS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}
SELECT CAST(date_trunc('month', workout_date) AS DATE) AS month_start,
       count(DISTINCT member_id) AS active_members, count(*) AS sessions,
       CAST(coalesce(sum(calories_burned), 0) AS BIGINT) AS calories
FROM clean_workouts WHERE workout_date IS NOT NULL GROUP BY 1
"""

JOIN_COHORT_RETENTION_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE},
cohort AS (SELECT member_id, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month
           FROM clean_members WHERE join_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1),
act AS (SELECT DISTINCT member_id, CAST(date_trunc('month', workout_date) AS DATE) AS active_month
        FROM clean_workouts WHERE workout_date IS NOT NULL),
off AS (SELECT c.cohort_month,
               CAST((year(a.active_month) - year(c.cohort_month)) * 12
                    + month(a.active_month) - month(c.cohort_month) AS INTEGER) AS month_offset,
               count(DISTINCT a.member_id) AS active_members
        FROM act a JOIN cohort c ON a.member_id = c.member_id
        WHERE a.active_month >= c.cohort_month GROUP BY 1, 2)
SELECT o.cohort_month, o.month_offset, s.cohort_size, o.active_members,
       o.active_members / s.cohort_size AS retention
FROM off o JOIN sizes s ON o.cohort_month = s.cohort_month
"""

MEMBER_WORKOUT_STREAKS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE},
weeks AS (SELECT DISTINCT member_id,
                 CAST(workout_date - CAST(isodow(workout_date) - 1 AS INTEGER) AS DATE) AS week_start
          FROM clean_workouts WHERE workout_date IS NOT NULL),
isl AS (SELECT member_id, week_start,
               week_start - CAST(7 * row_number() OVER (PARTITION BY member_id ORDER BY week_start)
                                 AS INTEGER) AS island
        FROM weeks),
runs AS (SELECT member_id, island, count(*) AS length, max(week_start) AS end_week
         FROM isl GROUP BY 1, 2)
SELECT member_id, CAST(max(length) AS INTEGER) AS longest_streak_weeks,
       arg_max(end_week, length * 100000000 + (end_week - DATE '1900-01-01')) AS streak_end,
       CAST(sum(length) AS INTEGER) AS active_weeks
FROM runs GROUP BY 1
"""

ROLLING_28DAY_CALORIES_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE},
daily AS (SELECT member_id, workout_date, count(*) AS n, sum(calories_burned) AS cal
          FROM clean_workouts WHERE workout_date IS NOT NULL GROUP BY 1, 2)
SELECT a.member_id, a.workout_date, CAST(sum(b.n) AS BIGINT) AS sessions_28d,
       CAST(coalesce(sum(b.cal), 0) AS BIGINT) AS calories_28d
FROM daily a JOIN daily b ON a.member_id = b.member_id
 AND b.workout_date BETWEEN a.workout_date - 27 AND a.workout_date
GROUP BY 1, 2
"""

MEMBER_PRIMARY_PLAN_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE},
pp AS (SELECT member_id, workout_plan, count(*) AS n FROM clean_workouts
       WHERE workout_plan IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY n DESC, workout_plan) AS r
           FROM pp)
SELECT member_id, max(CASE WHEN r = 1 THEN workout_plan END) AS primary_plan,
       max(CASE WHEN r = 1 THEN n END) AS plan_sessions,
       count(*) AS distinct_plans, CAST(sum(n) AS BIGINT) AS sessions
FROM ranked GROUP BY 1
"""

TOP_MEMBERS_PER_PLAN_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}, {WORKOUT_SUMMARY_CTE}
SELECT workout_plan, plan_rank, member_id, avg_calories_burned, total_sessions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY workout_plan
                 ORDER BY avg_calories_burned DESC, member_id) AS INTEGER) AS plan_rank
  FROM workout_summary WHERE avg_calories_burned IS NOT NULL)
WHERE plan_rank <= 3
"""

TRAINER_MONTHLY_LEADERBOARD_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE},
s AS (SELECT CAST(date_trunc('month', w.workout_date) AS DATE) AS month_start, m.trainer_id,
             count(*) AS sessions
      FROM clean_workouts w JOIN clean_members m ON w.member_id = m.member_id
      WHERE w.workout_date IS NOT NULL AND m.trainer_id IS NOT NULL GROUP BY 1, 2)
SELECT month_start, trainer_id, sessions,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY sessions DESC) AS INTEGER) AS month_rank
FROM s
"""

BMI_CATEGORY_BY_TRAINER_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}
SELECT trainer_id,
       count(*) FILTER (WHERE bmi_category = 'Underweight') AS underweight,
       count(*) FILTER (WHERE bmi_category = 'Normal') AS normal,
       count(*) FILTER (WHERE bmi_category = 'Overweight') AS overweight,
       count(*) FILTER (WHERE bmi_category = 'Obese') AS obese,
       count(*) AS total
FROM clean_members GROUP BY 1
"""

PLAN_MONTH_PIVOT_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}
SELECT workout_month,
       count(*) FILTER (WHERE workout_plan = 'Strength') AS strength,
       count(*) FILTER (WHERE workout_plan = 'Cardio') AS cardio,
       count(*) FILTER (WHERE workout_plan = 'Yoga') AS yoga,
       count(*) FILTER (WHERE workout_plan = 'HIIT') AS hiit,
       count(*) FILTER (WHERE workout_plan = 'CrossFit') AS crossfit,
       count(*) FILTER (WHERE workout_plan = 'Bodybuilding') AS bodybuilding,
       count(*) FILTER (WHERE workout_plan = 'Weight Loss') AS weight_loss,
       count(*) FILTER (WHERE workout_plan IS NULL OR workout_plan NOT IN
         ('Strength', 'Cardio', 'Yoga', 'HIIT', 'CrossFit', 'Bodybuilding', 'Weight Loss')) AS other
FROM clean_workouts GROUP BY 1
"""

MACRO_ENERGY_SPLIT_SQL = f"""
WITH {CLEAN_DIET_CTE},
s AS (SELECT meal_type, count(*) AS meals, sum(protein_g * 4) AS pe, sum(carbs_g * 4) AS ce,
             sum(fat_g * 9) AS fe
      FROM clean_diet
      WHERE protein_g IS NOT NULL AND carbs_g IS NOT NULL AND fat_g IS NOT NULL GROUP BY 1)
SELECT meal_type, meals,
       {ratio_sql('pe * 100', 'pe + ce + fe', 2)} AS protein_pct,
       {ratio_sql('ce * 100', 'pe + ce + fe', 2)} AS carbs_pct,
       {ratio_sql('fe * 100', 'pe + ce + fe', 2)} AS fat_pct
FROM s
"""

GENDER_AGE_PLAN_SUMMARY_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE}
SELECT m.gender, CAST(floor(m.age / 10) * 10 AS INTEGER) AS age_band, w.workout_plan,
       count(*) AS sessions, count(DISTINCT w.member_id) AS members,
       {mean2_int_sql('w.calories_burned')} AS avg_calories
FROM clean_workouts w JOIN clean_members m ON w.member_id = m.member_id
GROUP BY 1, 2, 3
"""

TRAINER_MEMBER_LOAD_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE},
pm AS (SELECT member_id, count(*) AS n FROM clean_workouts GROUP BY 1),
load AS (SELECT m.trainer_id, count(*) AS assigned_members, count(pm.n) AS active_members,
                CAST(coalesce(sum(pm.n), 0) AS BIGINT) AS sessions
         FROM clean_members m LEFT JOIN pm ON m.member_id = pm.member_id
         WHERE m.trainer_id IS NOT NULL GROUP BY 1)
SELECT r.trainer_id, coalesce(l.assigned_members, 0) AS assigned_members,
       coalesce(l.active_members, 0) AS active_members,
       CAST(coalesce(l.sessions, 0) AS BIGINT) AS sessions,
       {ratio_sql('coalesce(l.sessions, 0)', 'coalesce(l.active_members, 0)', 2)} AS sessions_per_active
FROM (SELECT DISTINCT trainer_id FROM trainers) r LEFT JOIN load l ON r.trainer_id = l.trainer_id
"""

DIET_LOGGING_CONSISTENCY_SQL = f"""
WITH {CLEAN_DIET_CTE},
pm AS (SELECT member_id, count(*) AS meals, count(DISTINCT log_date) AS logged_days,
              min(log_date) AS first_log, max(log_date) AS last_log
       FROM clean_diet WHERE log_date IS NOT NULL GROUP BY 1)
SELECT member_id, meals, logged_days, first_log, last_log,
       CAST(last_log - first_log + 1 AS INTEGER) AS span_days,
       {ratio_sql('meals', 'logged_days', 4)} AS meals_per_day,
       {ratio_sql('logged_days', '(last_log - first_log + 1)', 4)} AS coverage
FROM pm
"""

CALORIE_OUTLIERS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE},
r AS (SELECT log_id, workout_plan, calories_burned FROM clean_workouts
      WHERE calories_burned IS NOT NULL),
s AS (SELECT workout_plan, avg(calories_burned) AS mu, stddev_pop(calories_burned) AS sigma
      FROM r GROUP BY 1)
SELECT r.log_id, r.workout_plan, r.calories_burned, (r.calories_burned - s.mu) / s.sigma AS z
FROM r JOIN s ON r.workout_plan IS NOT DISTINCT FROM s.workout_plan
WHERE s.sigma > 0 AND abs((r.calories_burned - s.mu) / s.sigma) > 3
"""

BMI_CATEGORY_WORKLOAD_SQL = f"""
WITH {CLEAN_MEMBERS_CTE}, {CLEAN_WORKOUTS_CTE}
SELECT m.bmi_category, count(*) AS sessions, count(DISTINCT w.member_id) AS members,
       {mean2_int_sql('w.calories_burned')} AS avg_calories,
       {mean2_int_sql('w.duration_min')} AS avg_duration
FROM clean_workouts w JOIN clean_members m ON w.member_id = m.member_id
GROUP BY 1
"""


def peak_weekdays(workouts: DataFrame) -> DataFrame:
    """Sessions per ISO weekday (1 Monday .. 7 Sunday) and plan, busiest plan first per day.

    Rows without a date are left out; plan text as entered, null a group.
    """
    return (
        workouts.filter(F.col("workout_date").isNotNull())
        .groupBy((iso_weekday0("workout_date") + 1).alias("iso_weekday"), "workout_plan")
        .agg(F.count("log_id").alias("sessions"))
        .orderBy(
            F.col("iso_weekday").asc(),
            F.col("sessions").desc(),
            F.col("workout_plan").asc_nulls_last(),
        )
    )


def plan_intensity_mix(workouts: DataFrame) -> DataFrame:
    """Per plan: sessions by official intensity label and each label's share (percent, 1 place).

    Sessions whose intensity is null or off-list count as ``other``; shares
    are of all the plan's sessions.
    """
    counts = [
        F.count(F.when(F.col("intensity") == label, 1)).alias(label.lower()) for label in INTENSITIES
    ]
    other = F.count(F.when(~F.col("intensity").isin(*INTENSITIES) | F.col("intensity").isNull(), 1))
    per_plan = workouts.groupBy("workout_plan").agg(
        F.count("log_id").alias("sessions"), *counts, other.alias("other")
    )
    shares = [
        rounded_ratio(F.col(c) * 100, F.col("sessions"), 1).alias(f"{c}_pct")
        for c in [*(label.lower() for label in INTENSITIES), "other"]
    ]
    return per_plan.select("workout_plan", "sessions", *[label.lower() for label in INTENSITIES], "other", *shares)


PEAK_WEEKDAYS_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE}
SELECT CAST(isodow(workout_date) AS INTEGER) AS iso_weekday, workout_plan, count(*) AS sessions
FROM clean_workouts WHERE workout_date IS NOT NULL GROUP BY 1, 2
ORDER BY iso_weekday, sessions DESC, workout_plan ASC NULLS LAST
"""

PLAN_INTENSITY_MIX_SQL = f"""
WITH {CLEAN_WORKOUTS_CTE},
c AS (SELECT workout_plan, count(*) AS sessions,
             count(*) FILTER (WHERE intensity = 'Low') AS low,
             count(*) FILTER (WHERE intensity = 'Medium') AS medium,
             count(*) FILTER (WHERE intensity = 'High') AS high,
             count(*) FILTER (WHERE intensity IS NULL OR intensity NOT IN ('Low', 'Medium', 'High')) AS other
      FROM clean_workouts GROUP BY 1)
SELECT workout_plan, sessions, low, medium, high, other,
       {ratio_sql('low * 100', 'sessions', 1)} AS low_pct,
       {ratio_sql('medium * 100', 'sessions', 1)} AS medium_pct,
       {ratio_sql('high * 100', 'sessions', 1)} AS high_pct,
       {ratio_sql('other * 100', 'sessions', 1)} AS other_pct
FROM c
"""
