"""Declared schemas and cleaning rules of the raw and stored gym tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw tables as delivered: ids and dates are text, measures are typed.
RAW_SCHEMAS: dict[str, str] = {
    "trainers": "trainer_id string, trainer_name string, specialization string",
    "members": (
        "member_id string, name string, age int, gender string, weight_kg double, "
        "height_cm double, join_date string, trainer_id string"
    ),
    "workout_logs": (
        "log_id string, member_id string, workout_date string, workout_plan string, "
        "duration_min int, calories_burned int, intensity string"
    ),
    "diet_logs": (
        "diet_id string, member_id string, log_date string, meal_type string, "
        "calories_intake int, protein_g int, carbs_g int, fat_g int"
    ),
    # Deliveries of workout rows; only what reports need.
    "workout_deliveries": "delivered_at timestamp, log_id string, member_id string, workout_date string",
}

# Registrations at other branches look like those of the main one.
RAW_SCHEMAS["branch_members"] = RAW_SCHEMAS["members"]

RAW_TABLES = ("trainers", "members", "workout_logs", "diet_logs")


@dataclass(frozen=True)
class CleaningRule:
    """How one raw log or member table is cleaned.

    ``required`` columns must be non-null (NaN counts as null); ``date_col`` is
    parsed strictly as yyyy-MM-dd after the null check; one row survives per
    ``key``: the first when ordered by ``order`` ascending, nulls last.
    """

    table: str
    key: str
    required: tuple[str, ...]
    date_col: str
    order: tuple[str, ...]


MEMBERS_RULE = CleaningRule(
    table="members",
    key="member_id",
    required=("member_id", "name", "weight_kg", "height_cm"),
    date_col="join_date",
    order=("name", "age", "gender", "weight_kg", "height_cm", "join_date", "trainer_id"),
)
WORKOUTS_RULE = CleaningRule(
    table="workout_logs",
    key="log_id",
    required=("log_id", "member_id", "workout_date"),
    date_col="workout_date",
    order=("member_id", "workout_date", "workout_plan", "duration_min", "calories_burned", "intensity"),
)
DIET_RULE = CleaningRule(
    table="diet_logs",
    key="diet_id",
    required=("diet_id", "member_id", "log_date"),
    date_col="log_date",
    order=("member_id", "log_date", "meal_type", "calories_intake", "protein_g", "carbs_g", "fat_g"),
)
CLEANING_RULES = {r.table: r for r in (MEMBERS_RULE, WORKOUTS_RULE, DIET_RULE)}

# Official spellings of the category columns.
WORKOUT_PLANS = ("Strength", "Cardio", "Yoga", "HIIT", "CrossFit", "Bodybuilding", "Weight Loss")
INTENSITIES = ("Low", "Medium", "High")
MEAL_TYPES = ("Breakfast", "Lunch", "Dinner", "Snack")
GENDERS = ("Male", "Female")
SPECIALIZATIONS = (
    "Strength Training",
    "Cardio & HIIT",
    "CrossFit",
    "Yoga & Flexibility",
    "Weight Loss",
    "Bodybuilding",
)
OFFICIAL_LABELS: dict[tuple[str, str], tuple[str, ...]] = {
    ("workout_logs", "workout_plan"): WORKOUT_PLANS,
    ("workout_logs", "intensity"): INTENSITIES,
    ("diet_logs", "meal_type"): MEAL_TYPES,
    ("members", "gender"): GENDERS,
    ("trainers", "specialization"): SPECIALIZATIONS,
}

BMI_CATEGORIES = ("Underweight", "Normal", "Overweight", "Obese")

# Stored (cleaned and summary) tables: name -> DDL, in column order.
STORED_SCHEMAS: dict[str, str] = {
    "members": (
        "member_id string, name string, age int, gender string, weight_kg double, "
        "height_cm double, join_date date, trainer_id string, bmi double, bmi_category string"
    ),
    "workout_logs": (
        "log_id string, member_id string, workout_date date, workout_plan string, "
        "duration_min int, calories_burned int, intensity string, workout_week int, "
        "workout_month int, workout_year int, intensity_score int"
    ),
    "diet_logs": (
        "diet_id string, member_id string, log_date date, meal_type string, "
        "calories_intake int, protein_g int, carbs_g int, fat_g int"
    ),
    "weekly_diet_summary": (
        "member_id string, week int, avg_weekly_calories double, avg_protein_g double, "
        "avg_carbs_g double, avg_fat_g double"
    ),
    "workout_summary": (
        "member_id string, workout_plan string, total_sessions bigint, avg_duration_min double, "
        "avg_calories_burned double, avg_intensity_score double"
    ),
    "peak_hours": "workout_month int, workout_plan string, session_count bigint",
    "trainer_performance": (
        "trainer_id string, total_sessions_conducted bigint, avg_calories_per_session double, "
        "avg_intensity double, trainer_name string, specialization string"
    ),
}
STORED_TABLES = tuple(STORED_SCHEMAS)


def struct_type(ddl: str) -> T.StructType:
    """Parse a column DDL string into a StructType (needs an active session)."""
    return T.StructType.fromDDL(ddl)
