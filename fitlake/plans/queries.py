"""Named queries: each takes a session and a folder of raw tables and returns a DataFrame.

The folder holds ``trainers``, ``members``, ``workout_logs`` and
``diet_logs`` as ``<name>.parquet``. Each query cleans what it needs exactly as
the batch job does and then runs its operator, so every result can be
recomputed from the raw tables alone.
"""

from __future__ import annotations
import uuid
from datetime import date
from functools import reduce
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fitlake.operators import (
    activity,
    anonymity,
    audits,
    cleaning,
    generate,
    rebalance,
    reports,
    summaries,
)
from fitlake.plans import etl, presence
from fitlake.plans.gym import GymData
from fitlake.plans.workspace import new_folder
from fitlake.schemas import CLEANING_RULES, RAW_SCHEMAS, RAW_TABLES, STORED_SCHEMAS
from fitlake.sources import catalog
from fitlake.sources.tables import read_csv, write_table

# Cleaned tables.


def prepare_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned members: one typed row per member_id with bmi and bmi_category."""
    return GymData(spark, data_dir).members


def prepare_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned workouts: one row per log_id with ISO week, month, year and intensity score."""
    return GymData(spark, data_dir).workouts


def prepare_diet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned meals: one typed row per diet_id."""
    return GymData(spark, data_dir).diet


# Stored summaries.


def weekly_diet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and ISO week number: mean meal calories and macros."""
    return GymData(spark, data_dir).weekly_diet


def workout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and plan: sessions and mean duration, calories and intensity score."""
    return GymData(spark, data_dir).workout_summary


def monthly_plan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per month number and plan (the stored peak_hours table)."""
    return GymData(spark, data_dir).monthly_plan_sessions


def trainer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current trainer: sessions, mean calories and intensity, name and specialization."""
    return GymData(spark, data_dir).trainer_performance


# The eight reports and the chart share.


def bmi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: members per BMI category."""
    return reports.bmi_distribution(GymData(spark, data_dir).members)


def trainer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: trainers by mean calories burned per session."""
    return reports.trainer_ranking(GymData(spark, data_dir).trainer_performance)


def plan_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: per plan, members, sessions and unweighted means of member means."""
    return reports.plan_effectiveness(GymData(spark, data_dir).workout_summary)


def weekly_calorie_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: mean meal calories per ISO week number."""
    return reports.weekly_calorie_trend(GymData(spark, data_dir).weekly_diet)


def diet_workout_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: per member, mean meal calories beside mean calories burned."""
    gym = GymData(spark, data_dir)
    return reports.diet_workout_balance(gym.weekly_diet, gym.workout_summary)


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: sessions per month number and plan, by month then busiest plan."""
    return reports.peak_months(summaries.monthly_plan_sessions(GymData(spark, data_dir).workouts))


def top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7: the ten members with the highest mean per-plan calories burned."""
    gym = GymData(spark, data_dir)
    return reports.top_members(gym.members, gym.workout_summary)


def meal_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 8: mean protein and calories per meal type."""
    return reports.meal_nutrition(GymData(spark, data_dir).diet)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned members in each BMI category."""
    return reports.category_share(GymData(spark, data_dir).members, "bmi_category")


def height_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned members with zero or negative height and the BMI they got."""
    return reports.invalid_heights(GymData(spark, data_dir).members)


# Member activity analytics.


def member_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per cleaned member: sessions, minutes, calories, first and last workout."""
    gym = GymData(spark, data_dir)
    return activity.member_activity_profile(gym.members, gym.workouts, gym.diet)


def daily_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and day: calories eaten, burned and the difference."""
    gym = GymData(spark, data_dir)
    return activity.daily_energy_balance(gym.workouts, gym.diet)


def weekly_member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and ISO year-week: sessions, minutes and calories burned."""
    return activity.weekly_member_activity(GymData(spark, data_dir).workouts)


def weekly_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training members and sessions per ISO year-week."""
    return activity.weekly_active_members(GymData(spark, data_dir).workouts)


def monthly_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training members, sessions and calories per calendar month."""
    return activity.monthly_active_members(GymData(spark, data_dir).workouts)


def join_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each join-month cohort still training n months after joining."""
    gym = GymData(spark, data_dir)
    return activity.join_cohort_retention(gym.members, gym.workouts)


def member_workout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's longest run of consecutive ISO weeks with a workout."""
    return activity.member_workout_streaks(GymData(spark, data_dir).workouts)


def rolling_28day_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and workout day: sessions and calories over the trailing 28 days."""
    return activity.rolling_28day_calories(GymData(spark, data_dir).workouts)


def member_primary_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's most used plan, its session count and how many plans they use."""
    return activity.member_primary_plan(GymData(spark, data_dir).workouts)


def top_members_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three members with the highest mean calories burned within each plan."""
    return activity.top_members_per_plan(GymData(spark, data_dir).workout_summary)


def trainer_monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainers ranked each month by their current members' sessions."""
    gym = GymData(spark, data_dir)
    return activity.trainer_monthly_leaderboard(gym.workouts, gym.members)


def bmi_category_by_trainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member counts per trainer across the four BMI categories."""
    return activity.bmi_category_by_trainer(GymData(spark, data_dir).members)


def plan_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per month number with a column per official plan."""
    return activity.plan_month_pivot(GymData(spark, data_dir).monthly_plan_sessions)


def macro_energy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meal type, the share of macro energy from protein, carbohydrate and fat."""
    return activity.macro_energy_split(GymData(spark, data_dir).diet)


def gender_age_plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, members and mean calories by gender, age band and plan."""
    gym = GymData(spark, data_dir)
    return activity.gender_age_plan_summary(gym.workouts, gym.members)


def trainer_member_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed trainer: members assigned and active, sessions, sessions per active member."""
    gym = GymData(spark, data_dir)
    return activity.trainer_member_load(gym.trainers, gym.members, gym.workouts)


def diet_logging_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each member logs meals."""
    return activity.diet_logging_consistency(GymData(spark, data_dir).diet)


def calorie_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts more than three standard deviations from their plan's mean calories."""
    return activity.calorie_outliers(GymData(spark, data_dir).workouts)


def bmi_category_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, members, mean calories and duration per BMI category."""
    gym = GymData(spark, data_dir)
    return activity.bmi_category_workload(gym.workouts, gym.members)


# Data-quality audits.


def _raw_four(gym: GymData) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return gym.raw("members"), gym.raw("workout_logs"), gym.raw("diet_logs"), gym.trainers


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each cleaning rule or link, per raw table and rule."""
    return audits.raw_quality_report(*_raw_four(GymData(spark, data_dir)))


def cleaning_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cleaning drops, written to a quarantine folder, summarized per key and reason."""
    gym = GymData(spark, data_dir)
    folder = new_folder(spark, "quarantine")
    parts = []
    for table, rule in CLEANING_RULES.items():
        rows = audits.quarantine_rows(gym.raw(table), rule)
        path = write_table(rows, folder, table)
        stored = spark.read.parquet(path)
        parts.append(audits.quarantine_summary(table, stored, rule.key))
    return reduce(DataFrame.unionByName, parts)


def orphan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned workouts and meals whose member_id matches no cleaned member."""
    gym = GymData(spark, data_dir)
    return audits.orphan_logs(gym.workouts, gym.diet, gym.members)


def unknown_trainer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned members assigned to a trainer_id missing from the trainer list."""
    gym = GymData(spark, data_dir)
    return audits.unknown_trainer_members(gym.members, gym.trainers)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that raw sources deliver in differing versions."""
    gym = GymData(spark, data_dir)
    return audits.conflicting_duplicates(audits.raw_conflict_inputs(*_raw_four(gym)))


def inactive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned members with no cleaned workout."""
    gym = GymData(spark, data_dir)
    return audits.inactive_members(gym.members, gym.workouts)


def workouts_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts dated before their member's join date."""
    gym = GymData(spark, data_dir)
    return audits.workouts_before_join(gym.workouts, gym.members)


def label_variants_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category labels differing from the official spelling, with counts."""
    gym = GymData(spark, data_dir)
    return audits.label_variants_audit({t: gym.raw(t) for t in RAW_TABLES})


def member_trainer_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trainer_id: cleaned members pointing at it and how often it is listed."""
    gym = GymData(spark, data_dir)
    return audits.member_trainer_integrity(gym.members, gym.trainers)


# The batch job, its catalog and exports. Each run writes into a new folder
# under the session's shared checkpoint folder and registers a new database.


def _refreshed(spark: SparkSession, data_dir: str) -> str:
    out = new_folder(spark, "warehouse")
    etl.run_pipeline(spark, data_dir, out)
    return out


def _database_name() -> str:
    return f"fitlake_{uuid.uuid4().hex[:12]}"


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh; one row per written table with its row count."""
    return etl.run_pipeline(spark, data_dir, new_folder(spark, "warehouse"))


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the refresh after three of seven tables, rerun it twice, read the counts back."""
    out = new_folder(spark, "warehouse")
    etl.run_pipeline(spark, data_dir, out, tables=["members", "workout_logs", "diet_logs"])
    etl.run_pipeline(spark, data_dir, out)
    etl.run_pipeline(spark, data_dir, out)
    return etl.stored_counts(spark, out)


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then register the seven stored tables (twice, which changes nothing)."""
    out = _refreshed(spark, data_dir)
    db = _database_name()
    catalog.register_tables(spark, db, out, location=f"{out}/_catalog")
    return catalog.register_tables(spark, db, out, location=f"{out}/_catalog")


def catalog_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then register every stored folder by name with the schema of its files."""
    out = _refreshed(spark, data_dir)
    return catalog.discover_tables(spark, _database_name(), out, location=f"{out}/_catalog")


# Spark SQL that names the stored table by its bare catalog name.
PLAN_COUNTS_SQL = "SELECT workout_plan, count(*) AS n FROM workout_logs GROUP BY workout_plan"


def table_sql_plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, register, and answer SQL by bare table name: sessions per stored plan."""
    out = _refreshed(spark, data_dir)
    db = _database_name()
    catalog.register_tables(spark, db, out, location=f"{out}/_catalog")
    return catalog.query(spark, db, PLAN_COUNTS_SQL)


# Spark SQL over stored tables: how people of each BMI category train.
TRAINING_BY_BMI_SQL = """
SELECT m.bmi_category, w.workout_plan, count(DISTINCT m.member_id) AS members, sum(w.total_sessions) AS total_sessions
FROM members m JOIN workout_summary w ON m.member_id = w.member_id GROUP BY m.bmi_category, w.workout_plan
"""


def query_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh once, then answer a statement from the stored tables alone: training by BMI category and plan."""
    out = _refreshed(spark, data_dir)
    db = _database_name()
    catalog.register_tables(spark, db, out, location=f"{out}/_catalog")
    return catalog.query(spark, db, TRAINING_BY_BMI_SQL)


def strict_height_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full refresh in strict mode, and whether it was published or refused for impossible heights."""
    try:
        outcome = ("published", 0, etl.run_pipeline(spark, data_dir, new_folder(spark, "warehouse"), strict_heights=True).count())
    except etl.ImpossibleHeights as refusal:
        outcome = ("refused", refusal.count, 0)
    return spark.createDataFrame([outcome], "status string, bad_heights bigint, tables_replaced int")


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, register, run the eight reports by table name and export each as CSV."""
    out = _refreshed(spark, data_dir)
    db = _database_name()
    catalog.register_tables(spark, db, out, location=f"{out}/_catalog")
    return etl.run_reports(spark, db, f"{out}/_reports")


def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export plan_effectiveness as CSV (twice, replacing) and read it back with declared types."""
    report = plan_effectiveness(spark, data_dir)
    folder = new_folder(spark, "reports")
    etl.export_report(report, folder, "plan_effectiveness")
    etl.export_report(report, folder, "plan_effectiveness")
    return etl.load_report(spark, folder, "plan_effectiveness")


def raw_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw tables as CSV, read them back by header name and count lost or changed rows."""
    gym = GymData(spark, data_dir)
    folder = new_folder(spark, "raw")
    source = {t: gym.raw(t) for t in RAW_TABLES}
    etl.write_raw(source, folder)
    parts = []
    for name, df in source.items():
        back = read_csv(spark, f"{folder}/{name}", RAW_SCHEMAS[name])
        parts.append(
            audits.multiset_difference(back, df).select(
                F.lit(name).alias("table_name"), "row_count", "mismatched"
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Approximate answers and plan transitions.


# Generation and learned models.


def generate_workouts_for_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic workouts (8 to 20 per cleaned member) for load tests, seed 42."""
    return generate.generate_workouts(GymData(spark, data_dir).members, seed=42)


def active_members_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who trained in every period between the 1st and 15th days of a year's months, from a small stored table."""
    root = new_folder(spark, "presence")
    presence.add_workouts(spark, root, GymData(spark, data_dir).workouts, "all")
    days = [date(2024 + (m > 11), m % 12 + 1, d) for m in range(6, 18) for d in (1, 15)]
    periods = spark.createDataFrame([(a, b) for a in days for b in days if a <= b], "from_date date, to_date date")
    return presence.members_in_periods(spark, root, periods)


def anonymous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' body data and training in groups of ten or more, fit to leave the gym."""
    data = GymData(spark, data_dir)
    return anonymity.anonymous_release(data.members, data.workouts)


def trainer_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members to move between trainers of a specialization to even out session load."""
    gym = GymData(spark, data_dir)
    return rebalance.trainer_rebalance(gym.trainers, gym.members, gym.workouts)


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts of members, workout_logs and diet_logs before cleaning."""
    gym = GymData(spark, data_dir)
    return audits.raw_row_counts({t: gym.raw(t) for t in ("members", "workout_logs", "diet_logs")})


def generate_diet_for_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic meals (10 to 25 per cleaned member) for load tests, seed 42."""
    return generate.generate_diet(GymData(spark, data_dir).members, seed=42)


def peak_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per ISO weekday and plan, busiest plan first per day."""
    return activity.peak_weekdays(GymData(spark, data_dir).workouts)


def plan_intensity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan, sessions by intensity label and each label's share."""
    return activity.plan_intensity_mix(GymData(spark, data_dir).workouts)


# DuckDB statements stating what the queries above return, over the raw tables.

_STORED_COUNTS_CTE = (
    f"{cleaning.CLEAN_MEMBERS_CTE}, {cleaning.CLEAN_WORKOUTS_CTE}, {cleaning.CLEAN_DIET_CTE}, "
    f"{summaries.WEEKLY_DIET_SUMMARY_CTE}, {summaries.WORKOUT_SUMMARY_CTE}, "
    f"{summaries.TRAINER_PERFORMANCE_CTE}, "
    "stored_counts AS ("
    "SELECT 'members' AS table_name, 10 AS column_count, count(*) AS row_count FROM clean_members "
    "UNION ALL SELECT 'workout_logs', 11, count(*) FROM clean_workouts "
    "UNION ALL SELECT 'diet_logs', 8, count(*) FROM clean_diet "
    "UNION ALL SELECT 'weekly_diet_summary', 6, count(*) FROM weekly_diet_summary "
    "UNION ALL SELECT 'workout_summary', 6, count(*) FROM workout_summary "
    "UNION ALL SELECT 'peak_hours', 3, count(*) FROM "
    "(SELECT DISTINCT workout_month, workout_plan FROM clean_workouts) "
    "UNION ALL SELECT 'trainer_performance', 6, count(*) FROM trainer_performance)"
)

ETL_FULL_REFRESH_SQL = f"WITH {_STORED_COUNTS_CTE} SELECT table_name, row_count FROM stored_counts"

ETL_RESTART_AFTER_STOP_SQL = ETL_FULL_REFRESH_SQL

CATALOG_DISCOVER_SQL = (
    f"WITH {_STORED_COUNTS_CTE} SELECT table_name, CAST(column_count AS INTEGER) AS column_count, "
    "row_count FROM stored_counts"
)

CATALOG_REGISTER_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{table}', '{col.split()[0]}', {pos}, '{col.split()[1]}')"
    for table, ddl in STORED_SCHEMAS.items()
    for pos, col in enumerate(ddl.split(", "), start=1)
) + ") AS t(table_name, column_name, position, data_type)"

TABLE_SQL_PLAN_COUNTS_SQL = (
    f"WITH {cleaning.CLEAN_WORKOUTS_CTE} "
    "SELECT workout_plan, count(*) AS n FROM clean_workouts GROUP BY workout_plan"
)

QUERY_STORED_TABLES_SQL = f"""
WITH {cleaning.CLEAN_MEMBERS_CTE}, {cleaning.CLEAN_WORKOUTS_CTE}
SELECT m.bmi_category, w.workout_plan, count(DISTINCT m.member_id) AS members, count(*) AS total_sessions
FROM clean_members m JOIN clean_workouts w ON m.member_id = w.member_id GROUP BY 1, 2
"""

STRICT_HEIGHT_REFRESH_SQL = f"""
WITH {cleaning.CLEAN_MEMBERS_CTE}, bad AS (SELECT count(*) AS n FROM clean_members WHERE height_cm <= 0)
SELECT CASE WHEN n > 0 THEN 'refused' ELSE 'published' END AS status, n AS bad_heights,
       CASE WHEN n > 0 THEN 0 ELSE 7 END AS tables_replaced
FROM bad
"""

REPORT_SUITE_SQL = f"""
WITH {_STORED_COUNTS_CTE}
SELECT 'bmi_distribution' AS report_name, count(DISTINCT bmi_category) AS row_count FROM clean_members
UNION ALL SELECT 'trainer_ranking', count(*) FROM trainer_performance
UNION ALL SELECT 'plan_effectiveness', count(*) FROM (SELECT DISTINCT workout_plan FROM clean_workouts)
UNION ALL SELECT 'weekly_calorie_trend', count(*) FROM (SELECT DISTINCT week FROM weekly_diet_summary)
UNION ALL SELECT 'diet_workout_balance', count(*) FROM
  (SELECT DISTINCT member_id FROM weekly_diet_summary
   INTERSECT SELECT DISTINCT member_id FROM workout_summary)
UNION ALL SELECT 'peak_months', count(*) FROM
  (SELECT DISTINCT workout_month, workout_plan FROM clean_workouts)
UNION ALL SELECT 'top_members', least(10, count(*)) FROM
  (SELECT DISTINCT m.member_id FROM clean_members m JOIN workout_summary w ON m.member_id = w.member_id)
UNION ALL SELECT 'meal_nutrition', count(*) FROM (SELECT DISTINCT meal_type FROM clean_diet)
"""

REPORT_CSV_ROUNDTRIP_SQL = reports.PLAN_EFFECTIVENESS_SQL

RAW_CSV_ROUNDTRIP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS mismatched FROM {t}"
    for t in RAW_TABLES
)

INGEST_ROW_COUNTS_SQL = (
    "SELECT 'members' AS table_name, count(*) AS row_count FROM members "
    "UNION ALL SELECT 'workout_logs', count(*) FROM workout_logs "
    "UNION ALL SELECT 'diet_logs', count(*) FROM diet_logs"
)
