"""Synthetic workout logs for an existing member table, generated on the executors.

Each random value is drawn from a hash of (seed, field, member_id, slot), not
from a random-number stream, so the same seed and members give the same rows
for any partitioning, executor count or rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.schemas import INTENSITIES, MEAL_TYPES, SPECIALIZATIONS, WORKOUT_PLANS

# Generated value ranges: workouts per member, session dates, durations, and the
# calorie base per intensity (Low, Medium, High) plus a spread of -40..60.
SESSIONS_PER_MEMBER = (8, 20)
FIRST_DATE = "2025-01-01"
DAYS = 181  # 2025-01-01 through 2025-06-30
DURATION_MIN = (30, 90)
CALORIE_BASE = {"Low": 180, "Medium": 320, "High": 480}
CALORIE_SPREAD = (-40, 60)


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A uniform integer in [0, 2^32) from md5 of the seed, the field name and the keys."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _pick(options, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (index + 1).cast("int"))


def generate_workouts(members: DataFrame, seed: int = 42) -> DataFrame:
    """Between 8 and 20 synthetic workouts per member with the generator's value ranges.

    log_id is 'L' + member_id + '-' + a two-digit slot, unique because
    member_id is unique in cleaned members.
    """
    lo, hi = SESSIONS_PER_MEMBER
    member = F.col("member_id")
    per_member = members.select("member_id").withColumn(
        "slots", F.lit(lo) + draw(seed, "sessions", member) % (hi - lo + 1)
    )
    slot = F.col("slot")
    intensity = _pick(INTENSITIES, draw(seed, "intensity", member, slot) % len(INTENSITIES))
    base = F.when(intensity == "Low", CALORIE_BASE["Low"]).when(
        intensity == "Medium", CALORIE_BASE["Medium"]
    ).otherwise(CALORIE_BASE["High"])
    spread_lo, spread_hi = CALORIE_SPREAD
    d_lo, d_hi = DURATION_MIN
    return per_member.select("member_id", F.explode(F.sequence(F.lit(1), F.col("slots"))).alias("slot")).select(
        F.format_string("L%s-%02d", member, slot).alias("log_id"),
        "member_id",
        F.date_add(F.lit(FIRST_DATE).cast("date"), (draw(seed, "date", member, slot) % DAYS).cast("int")).alias(
            "workout_date"
        ),
        _pick(WORKOUT_PLANS, draw(seed, "plan", member, slot) % len(WORKOUT_PLANS)).alias("workout_plan"),
        (F.lit(d_lo) + draw(seed, "duration", member, slot) % (d_hi - d_lo + 1)).cast("int").alias("duration_min"),
        (base + F.lit(spread_lo) + draw(seed, "calories", member, slot) % (spread_hi - spread_lo + 1))
        .cast("int")
        .alias("calories_burned"),
        intensity.alias("intensity"),
    )


# Invented name parts for synthetic people.
FIRST_NAMES = (
    "Ada", "Bela", "Caro", "Dev", "Eli", "Fern", "Gus", "Hana", "Ivo", "Jun",
    "Kira", "Lev", "Mona", "Nils", "Oda", "Pia", "Quin", "Rafa", "Sami", "Tova",
)
LAST_NAMES = (
    "Arden", "Brook", "Calder", "Dunmore", "Ellery", "Fairley", "Garnet", "Holloway",
    "Ingram", "Jessop", "Kestrel", "Lorne", "Marlow", "Northcott", "Oakes", "Penrose",
)
# Member value ranges by gender: height in cm, weight in kg; ages; join dates.
BODY_RANGES = {"Male": ((155, 190), (55.0, 100.0)), "Female": ((148, 175), (45.0, 85.0))}
AGE_RANGE = (18, 55)
JOIN_FIRST = "2024-01-01"
JOIN_DAYS = 547  # 2024-01-01 through 2025-06-30
# Meal value ranges: per member, calories and grams of protein, carbohydrate and fat.
MEALS_PER_MEMBER = (10, 25)
MEAL_RANGES = {"calories_intake": (250, 750), "protein_g": (15, 50), "carbs_g": (30, 80), "fat_g": (6, 22)}


def _between(seed: int, field: str, lo: int, hi: int, *keys: Column) -> Column:
    return F.lit(lo) + draw(seed, field, *keys) % (hi - lo + 1)


def _person_name(seed: int, key: Column) -> Column:
    first = _pick(FIRST_NAMES, draw(seed, "first", key) % len(FIRST_NAMES))
    last = _pick(LAST_NAMES, draw(seed, "last", key) % len(LAST_NAMES))
    return F.concat_ws(" ", first, last)


def generate_trainers(spark: SparkSession, n: int = 6, seed: int = 42) -> DataFrame:
    """``n`` trainers T001.. with names drawn per id and specializations in rotation."""
    i = F.col("id")
    return spark.range(1, n + 1).select(
        F.format_string("T%03d", i).alias("trainer_id"),
        _person_name(seed, i).alias("trainer_name"),
        _pick(SPECIALIZATIONS, (i - 1) % len(SPECIALIZATIONS)).alias("specialization"),
    )


def generate_members(spark: SparkSession, n: int = 250, n_trainers: int = 6, seed: int = 42) -> DataFrame:
    """``n`` members M0001.. with gender-dependent body data, a join date and a trainer (raw schema)."""
    i = F.col("id")
    gender = F.when(draw(seed, "gender", i) % 2 == 0, F.lit("Male")).otherwise(F.lit("Female"))
    (mh, mw), (fh, fw) = BODY_RANGES["Male"], BODY_RANGES["Female"]
    height = F.when(
        gender == "Male", _between(seed, "height", mh[0], mh[1], i)
    ).otherwise(_between(seed, "height", fh[0], fh[1], i))
    tenths = F.when(
        gender == "Male", _between(seed, "weight", int(mw[0] * 10), int(mw[1] * 10), i)
    ).otherwise(_between(seed, "weight", int(fw[0] * 10), int(fw[1] * 10), i))
    joined = F.date_add(F.lit(JOIN_FIRST).cast("date"), (draw(seed, "join", i) % JOIN_DAYS).cast("int"))
    return spark.range(1, n + 1).select(
        F.format_string("M%04d", i).alias("member_id"),
        _person_name(seed, i).alias("name"),
        _between(seed, "age", AGE_RANGE[0], AGE_RANGE[1], i).cast("int").alias("age"),
        gender.alias("gender"),
        (tenths / 10.0).cast("double").alias("weight_kg"),
        height.cast("double").alias("height_cm"),
        F.date_format(joined, "yyyy-MM-dd").alias("join_date"),
        F.format_string("T%03d", _between(seed, "trainer", 1, n_trainers, i)).alias("trainer_id"),
    )


def generate_diet(members: DataFrame, seed: int = 42) -> DataFrame:
    """Between 10 and 25 meals per member with uniform calories and macros."""
    lo, hi = MEALS_PER_MEMBER
    member = F.col("member_id")
    per_member = members.select("member_id").withColumn(
        "slots", F.lit(lo) + draw(seed, "meals", member) % (hi - lo + 1)
    )
    slot = F.col("slot")
    measures = [
        _between(seed, name, a, b, member, slot).cast("int").alias(name) for name, (a, b) in MEAL_RANGES.items()
    ]
    return per_member.select("member_id", F.explode(F.sequence(F.lit(1), F.col("slots"))).alias("slot")).select(
        F.format_string("D%s-%02d", member, slot).alias("diet_id"),
        "member_id",
        F.date_add(F.lit(FIRST_DATE).cast("date"), (draw(seed, "meal_date", member, slot) % DAYS).cast("int")).alias(
            "log_date"
        ),
        _pick(MEAL_TYPES, draw(seed, "meal_type", member, slot) % len(MEAL_TYPES)).alias("meal_type"),
        *measures,
    )


def generate_dataset(spark: SparkSession, members: int = 250, trainers: int = 6, seed: int = 42) -> dict[str, DataFrame]:
    """All four raw tables from one seed, every member and trainer link valid, dates as text.

    Land them with ``fitlake.plans.etl.write_raw``.
    """
    roster = generate_trainers(spark, trainers, seed)
    people = generate_members(spark, members, trainers, seed)
    workouts = generate_workouts(people, seed).withColumn(
        "workout_date", F.date_format("workout_date", "yyyy-MM-dd")
    )
    meals = generate_diet(people, seed).withColumn("log_date", F.date_format("log_date", "yyyy-MM-dd"))
    return {"trainers": roster, "members": people, "workout_logs": workouts, "diet_logs": meals}
