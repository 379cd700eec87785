"""Cleaning of raw member, workout and meal tables.

Cleaning runs in three steps, always in this order:

1. ``drop_incomplete``: rows missing a required column go (NaN counts as
   missing, empty text does not). This happens before dates are parsed, so an
   unparseable date survives as a null date.
2. ``standardize_dates``: the date column is parsed strictly as yyyy-MM-dd.
3. ``dedupe_by_key``: one row per key survives, the first under the table's
   ordering (remaining columns ascending, nulls last, text by code point), so
   the result does not depend on arrival order or partitioning.

Deduplication uses ``row_number() == 1`` over the key, which Spark plans as a
map-side ``WindowGroupLimit``: each task keeps a single row per key before the
shuffle, so a key repeated millions of times costs no more shuffle volume than
a unique one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitlake.functions import bmi, bmi_category, intensity_score, iso_week, strict_date
from fitlake.schemas import DIET_RULE, MEMBERS_RULE, WORKOUTS_RULE, CleaningRule


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any required column is null or NaN.

    Written as one ``IS NOT NULL`` test per column (plus ``NOT isnan`` for
    floating-point columns) rather than ``dropna``, whose combined null count
    cannot be handed to the file source: these tests reach the parquet scan
    as pushed filters.
    """
    types = dict(df.dtypes)
    keep = None
    for c in required:
        test = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            test = test & ~F.isnan(F.col(c))
        keep = test if keep is None else keep & test
    return df if keep is None else df.filter(keep)


def standardize_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse the given text columns in place as strict yyyy-MM-dd dates."""
    return df.withColumns({c: strict_date(c) for c in cols})


def order_columns(order: Sequence[str]) -> list[Column]:
    """Ascending, nulls-last sort expressions for a cleaning order."""
    return [F.col(c).asc_nulls_last() for c in order]


def dedupe_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``: the first by ``order`` ascending, nulls last."""
    w = Window.partitionBy(key).orderBy(*order_columns(order))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def first_by_order(order: Sequence[str], cols: Sequence[str]) -> Column:
    """Aggregate picking the first row under ``order`` (nulls last) as a struct.

    ``min`` of a struct compares field by field; a null flag ahead of each
    ordering column puts nulls last. Unlike a window this works in streaming
    aggregations and is combined map-side, so hot keys stay cheap. The
    returned struct carries every column of ``cols`` by name.
    """
    fields: list[Column] = []
    for c in order:
        fields.append(F.col(c).isNull().alias(f"_null_{c}"))
        fields.append(F.col(c).alias(f"_ord_{c}"))
    fields.extend(F.col(c).alias(c) for c in cols)
    return F.min(F.struct(*fields))


def clean(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Run drop_incomplete, standardize_dates and dedupe_by_key for a table."""
    return (
        df.transform(drop_incomplete, rule.required)
        .transform(standardize_dates, [rule.date_col])
        .transform(dedupe_by_key, rule.key, rule.order)
    )


def with_member_features(members: DataFrame) -> DataFrame:
    """Add bmi and bmi_category to typed member rows."""
    return members.withColumn("bmi", bmi("weight_kg", "height_cm")).withColumn(
        "bmi_category", bmi_category("bmi")
    )


def with_calendar_parts(df: DataFrame, date_col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_week`` (ISO week), ``<prefix>_month`` and ``<prefix>_year`` (calendar year).

    The year is the calendar year, not the ISO week-numbering year, so
    2024-12-30 is week 1 of year 2024; all three are null for a null date.
    """
    return df.withColumns(
        {
            f"{prefix}_week": iso_week(date_col),
            f"{prefix}_month": F.month(date_col),
            f"{prefix}_year": F.year(date_col),
        }
    )


def with_workout_features(workouts: DataFrame) -> DataFrame:
    """Add ISO week, month, calendar year and the numeric intensity score."""
    return with_calendar_parts(workouts, "workout_date", "workout").withColumn(
        "intensity_score", intensity_score("intensity")
    )


MEMBER_COLUMNS = [
    "member_id", "name", "age", "gender", "weight_kg", "height_cm", "join_date", "trainer_id",
    "bmi", "bmi_category",
]
WORKOUT_COLUMNS = [
    "log_id", "member_id", "workout_date", "workout_plan", "duration_min", "calories_burned",
    "intensity", "workout_week", "workout_month", "workout_year", "intensity_score",
]
DIET_COLUMNS = [
    "diet_id", "member_id", "log_date", "meal_type", "calories_intake", "protein_g", "carbs_g",
    "fat_g",
]


def standardize(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """drop_incomplete and standardize_dates without deduplication (for batches merged later)."""
    return df.transform(drop_incomplete, rule.required).transform(standardize_dates, [rule.date_col])


def member_rows(raw_members: DataFrame) -> DataFrame:
    """Typed member rows with BMI features, not yet deduplicated."""
    return standardize(raw_members, MEMBERS_RULE).transform(with_member_features).select(*MEMBER_COLUMNS)


def workout_rows(raw_workouts: DataFrame) -> DataFrame:
    """Typed workout rows with features, not yet deduplicated."""
    return standardize(raw_workouts, WORKOUTS_RULE).transform(with_workout_features).select(*WORKOUT_COLUMNS)


def diet_rows(raw_diet: DataFrame) -> DataFrame:
    """Typed meal rows, not yet deduplicated."""
    return standardize(raw_diet, DIET_RULE).select(*DIET_COLUMNS)


def prepare_members(raw_members: DataFrame) -> DataFrame:
    """Clean raw registrations into one typed row per member with BMI features."""
    return clean(raw_members, MEMBERS_RULE).transform(with_member_features).select(*MEMBER_COLUMNS)


def prepare_workouts(raw_workouts: DataFrame) -> DataFrame:
    """Clean raw workout logs into one row per log_id with calendar and intensity features."""
    return clean(raw_workouts, WORKOUTS_RULE).transform(with_workout_features).select(*WORKOUT_COLUMNS)


def prepare_diet(raw_diet: DataFrame) -> DataFrame:
    """Clean raw meal logs into one typed row per diet_id."""
    return clean(raw_diet, DIET_RULE).select(*DIET_COLUMNS)


# DuckDB text of the same cleaning, used as common table expressions by the
# SQL statements that test the reports. Raw tables are views under their names.
STRICT_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)

CLEAN_MEMBERS_CTE = f"""
clean_members AS (
  SELECT member_id, name, age, gender, weight_kg, height_cm, join_date, trainer_id,
         bmi,
         CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25.0 THEN 'Normal'
              WHEN bmi < 30.0 THEN 'Overweight' ELSE 'Obese' END AS bmi_category
  FROM (
    SELECT *,
           CAST(round(CAST(CAST(weight_kg / nullif(pow(height_cm / 100, 2), 0) AS VARCHAR)
                AS DECIMAL(38, 18)), 2) AS DOUBLE) AS bmi,
           row_number() OVER (PARTITION BY member_id ORDER BY name ASC NULLS LAST,
             age ASC NULLS LAST, gender ASC NULLS LAST, weight_kg ASC NULLS LAST,
             height_cm ASC NULLS LAST, join_date ASC NULLS LAST, trainer_id ASC NULLS LAST) AS rn
    FROM (
      SELECT member_id, name, age, gender, weight_kg, height_cm,
             {STRICT_DATE_SQL.format(c="join_date")} AS join_date, trainer_id
      FROM members
      WHERE member_id IS NOT NULL AND name IS NOT NULL AND weight_kg IS NOT NULL
        AND height_cm IS NOT NULL AND NOT isnan(weight_kg) AND NOT isnan(height_cm)
    )
  ) WHERE rn = 1
)"""

CLEAN_WORKOUTS_CTE = f"""
clean_workouts AS (
  SELECT log_id, member_id, workout_date, workout_plan, duration_min, calories_burned,
         intensity,
         CAST(week(workout_date) AS INTEGER) AS workout_week,
         CAST(month(workout_date) AS INTEGER) AS workout_month,
         CAST(year(workout_date) AS INTEGER) AS workout_year,
         CASE WHEN intensity = 'High' THEN 3 WHEN intensity = 'Medium' THEN 2 ELSE 1 END
           AS intensity_score
  FROM (
    SELECT *,
           row_number() OVER (PARTITION BY log_id ORDER BY member_id ASC NULLS LAST,
             workout_date ASC NULLS LAST, workout_plan ASC NULLS LAST,
             duration_min ASC NULLS LAST, calories_burned ASC NULLS LAST,
             intensity ASC NULLS LAST) AS rn
    FROM (
      SELECT log_id, member_id, {STRICT_DATE_SQL.format(c="workout_date")} AS workout_date,
             workout_plan, duration_min, calories_burned, intensity
      FROM workout_logs
      WHERE log_id IS NOT NULL AND member_id IS NOT NULL AND workout_date IS NOT NULL
    )
  ) WHERE rn = 1
)"""

CLEAN_DIET_CTE = f"""
clean_diet AS (
  SELECT diet_id, member_id, log_date, meal_type, calories_intake, protein_g, carbs_g, fat_g
  FROM (
    SELECT *,
           row_number() OVER (PARTITION BY diet_id ORDER BY member_id ASC NULLS LAST,
             log_date ASC NULLS LAST, meal_type ASC NULLS LAST, calories_intake ASC NULLS LAST,
             protein_g ASC NULLS LAST, carbs_g ASC NULLS LAST, fat_g ASC NULLS LAST) AS rn
    FROM (
      SELECT diet_id, member_id, {STRICT_DATE_SQL.format(c="log_date")} AS log_date,
             meal_type, calories_intake, protein_g, carbs_g, fat_g
      FROM diet_logs
      WHERE diet_id IS NOT NULL AND member_id IS NOT NULL AND log_date IS NOT NULL
    )
  ) WHERE rn = 1
)"""

PREPARE_MEMBERS_SQL = f"WITH {CLEAN_MEMBERS_CTE} SELECT * FROM clean_members"
PREPARE_WORKOUTS_SQL = f"WITH {CLEAN_WORKOUTS_CTE} SELECT * FROM clean_workouts"
PREPARE_DIET_SQL = f"WITH {CLEAN_DIET_CTE} SELECT * FROM clean_diet"
