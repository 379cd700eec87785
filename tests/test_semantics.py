"""Hand-built cases for the cleaning, summary and report rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fitlake.operators import cleaning, reports, summaries
from fitlake.schemas import RAW_SCHEMAS

MEMBER = RAW_SCHEMAS["members"]
WORKOUT = RAW_SCHEMAS["workout_logs"]
DIET = RAW_SCHEMAS["diet_logs"]
TRAINER = RAW_SCHEMAS["trainers"]


def _w(log_id, member, date="2025-01-06", plan="Yoga", dur=30, cal=300, intensity="High"):
    return (log_id, member, date, plan, dur, cal, intensity)


def _m(member, name="Al", age=30, trainer="T001", weight=70.0, height=175.0, joined="2024-01-01"):
    return (member, name, age, "Male", weight, height, joined, trainer)


def _d(diet_id, member, date="2025-01-06", meal="Lunch", cal=400, p=20, c=40, f=10):
    return (diet_id, member, date, meal, cal, p, c, f)


def test_null_measures_count_as_sessions_not_in_means(spark):
    raw = spark.createDataFrame([_w("L1", "M1", cal=300), _w("L2", "M1", cal=None)], WORKOUT)
    row = summaries.workout_summary(cleaning.prepare_workouts(raw)).first()
    assert (row["total_sessions"], row["avg_calories_burned"]) == (2, 300.0)


def test_null_check_runs_before_date_parsing(spark):
    raw = spark.createDataFrame([_w("L1", "M1", date=None), _w("L2", "M1", date="nope")], WORKOUT)
    rows = cleaning.prepare_workouts(raw).collect()
    assert [(r["log_id"], r["workout_date"], r["workout_month"]) for r in rows] == [("L2", None, None)]


def test_dedupe_keeps_first_by_order_nulls_last(spark):
    raw = spark.createDataFrame([_m("M1", name=None), _m("M1", name="Bo"), _m("M1", name="Al")], MEMBER)
    # A null name is incomplete and dropped; "Al" sorts before "Bo".
    assert [r["name"] for r in cleaning.prepare_members(raw).collect()] == ["Al"]
    raw = spark.createDataFrame(
        [_w("L1", "M2", cal=None), _w("L1", "M2", cal=500), _w("L1", "M2", cal=500)], WORKOUT
    )
    assert [r["calories_burned"] for r in cleaning.prepare_workouts(raw).collect()] == [500]


def test_dedupe_orders_text_by_code_point(spark):
    # 'Z' (0x5A) sorts before 'a' (0x61) and before the accented 'É' (0xC9).
    raw = spark.createDataFrame([_m("M1", name="a"), _m("M1", name="Éa"), _m("M1", name="Z")], MEMBER)
    assert cleaning.prepare_members(raw).first()["name"] == "Z"


def test_nan_counts_as_missing(spark):
    raw = spark.createDataFrame([_m("M1", weight=float("nan")), _m("M2")], MEMBER)
    assert [r["member_id"] for r in cleaning.prepare_members(raw).collect()] == ["M2"]


def test_weeks_of_different_years_merge(spark):
    raw = spark.createDataFrame(
        [_d("D1", "M1", "2024-01-03", cal=400), _d("D2", "M1", "2025-01-02", cal=600)], DIET
    )
    rows = summaries.weekly_diet_summary(cleaning.prepare_diet(raw)).collect()
    assert [(r["week"], r["avg_weekly_calories"]) for r in rows] == [(1, 500.0)]


def test_plan_means_are_unweighted_means_of_member_means(spark):
    raw = spark.createDataFrame(
        [_w(f"L{i}", "A", cal=100) for i in range(3)] + [_w("L9", "B", cal=500)], WORKOUT
    )
    summary = summaries.workout_summary(cleaning.prepare_workouts(raw))
    row = reports.plan_effectiveness(summary).first()
    assert (row["members_enrolled"], row["total_sessions"], row["avg_calories_burned"]) == (2, 4, 300.0)


def test_weekly_calories_are_per_meal(spark):
    diet = cleaning.prepare_diet(
        spark.createDataFrame([_d("D1", "M1", cal=400), _d("D2", "M1", cal=600)], DIET)
    )
    workouts = cleaning.prepare_workouts(spark.createDataFrame([_w("L1", "M1")], WORKOUT))
    row = reports.diet_workout_balance(
        summaries.weekly_diet_summary(diet), summaries.workout_summary(workouts)
    ).first()
    assert row["avg_daily_calorie_intake"] == 500.0


def test_orphans_and_members_without_trainer_share_the_null_group(spark):
    members = cleaning.prepare_members(
        spark.createDataFrame([_m("M1", trainer=None), _m("M2", trainer="T001")], MEMBER)
    )
    workouts = cleaning.prepare_workouts(
        spark.createDataFrame([_w("L1", "M1"), _w("L2", "GHOST"), _w("L3", "M2")], WORKOUT)
    )
    trainers = spark.createDataFrame(
        [("T001", "Ann", "CrossFit"), ("T002", "Idle", "Yoga & Flexibility")], TRAINER
    )
    rows = {r["trainer_id"]: r for r in summaries.trainer_performance(workouts, members, trainers).collect()}
    assert set(rows) == {None, "T001"}
    assert rows[None]["total_sessions_conducted"] == 2
    assert rows[None]["trainer_name"] is None


def test_trainer_listed_twice_repeats_its_row(spark):
    members = cleaning.prepare_members(spark.createDataFrame([_m("M1")], MEMBER))
    workouts = cleaning.prepare_workouts(spark.createDataFrame([_w("L1", "M1")], WORKOUT))
    trainers = spark.createDataFrame([("T001", "Ann", "CrossFit"), ("T001", "Ann", "Cardio & HIIT")], TRAINER)
    rows = summaries.trainer_performance(workouts, members, trainers).collect()
    assert len(rows) == 2
    assert {r["total_sessions_conducted"] for r in rows} == {1}


def test_balance_does_not_weight_one_side_by_the_other(spark):
    diet = cleaning.prepare_diet(
        spark.createDataFrame(
            [_d("D1", "M1", "2025-01-06", cal=400), _d("D2", "M1", "2025-01-13", cal=600), _d("D3", "M2")],
            DIET,
        )
    )
    workouts = cleaning.prepare_workouts(
        spark.createDataFrame(
            [_w("L1", "M1", plan="Yoga", cal=100), _w("L2", "M1", plan="HIIT", cal=200), _w("L3", "M1", plan="Cardio", cal=600)],
            WORKOUT,
        )
    )
    rows = reports.diet_workout_balance(
        summaries.weekly_diet_summary(diet), summaries.workout_summary(workouts)
    ).collect()
    assert [(r["member_id"], r["avg_daily_calorie_intake"], r["avg_calories_burned_per_session"]) for r in rows] == [
        ("M1", 500.0, 300.0)
    ]


def test_top_members_breaks_ties_by_member_id(spark):
    ids = [f"M{i:02d}" for i in range(11)]
    members = cleaning.prepare_members(spark.createDataFrame([_m(i) for i in reversed(ids)], MEMBER))
    workouts = cleaning.prepare_workouts(
        spark.createDataFrame([_w(f"L{i}", m, cal=300) for i, m in enumerate(ids)], WORKOUT)
    )
    top = reports.top_members(members, summaries.workout_summary(workouts)).collect()
    assert [r["member_id"] for r in top] == ids[:10]


def test_category_share_counts_members(spark):
    df = spark.createDataFrame([("Normal",)] * 8 + [("Overweight",)] * 7 + [(None,)], "bmi_category string")
    got = {r["bmi_category"]: (r["n"], r["pct"]) for r in reports.category_share(df, "bmi_category").collect()}
    assert got == {"Normal": (8, 53.3), "Overweight": (7, 46.7)}


def test_peak_months_orders_busiest_plan_first(spark):
    raw = spark.createDataFrame(
        [_w(f"Y{i}", "M1", plan="Yoga") for i in range(3)] + [_w(f"C{i}", "M1", plan="Cardio") for i in range(2)],
        WORKOUT,
    )
    rows = reports.peak_months(summaries.monthly_plan_sessions(cleaning.prepare_workouts(raw))).collect()
    assert [(r["workout_plan"], r["session_count"]) for r in rows] == [("Yoga", 3), ("Cardio", 2)]


def test_invalid_heights_and_strict_mode(spark):
    members = cleaning.prepare_members(
        spark.createDataFrame([_m("M1", height=0.0), _m("M2", height=-175.0), _m("M3", height=1.75)], MEMBER)
    )
    rows = {r["member_id"]: r["bmi"] for r in reports.invalid_heights(members).collect()}
    assert rows == {"M1": None, "M2": 22.86}
    try:
        reports.invalid_heights(members, strict=True).collect()
    except Exception as err:
        assert "height_cm at or below 0" in str(err)
    else:
        raise AssertionError("strict mode did not fail")


def test_prepared_schemas(spark, small_dir):
    from fitlake.plans import queries as q
    from fitlake.schemas import STORED_SCHEMAS, struct_type

    assert q.prepare_members(spark, small_dir).schema.simpleString() == struct_type(
        STORED_SCHEMAS["members"]
    ).simpleString()
    assert q.prepare_workouts(spark, small_dir).schema.simpleString() == struct_type(
        STORED_SCHEMAS["workout_logs"]
    ).simpleString()
    day = q.prepare_workouts(spark, small_dir).filter(F.col("workout_date") == dt.date(2024, 12, 30))
    assert all(r["workout_week"] == 1 and r["workout_year"] == 2024 for r in day.collect())


def test_aggregate_form_of_dedupe_matches_window_form(spark, odd_dir):
    from fitlake.operators import audits
    from fitlake.schemas import WORKOUTS_RULE
    from fitlake.sources.tables import read_raw

    rows = cleaning.standardize(read_raw(spark, odd_dir, "workout_logs"), WORKOUTS_RULE)
    others = [c for c in rows.columns if c != "log_id"]
    first = rows.groupBy("log_id").agg(cleaning.first_by_order(WORKOUTS_RULE.order, others).alias("r"))
    by_aggregate = first.select("log_id", *[F.col(f"r.{c}").alias(c) for c in others])
    by_window = cleaning.dedupe_by_key(rows, "log_id", WORKOUTS_RULE.order)
    diff = audits.multiset_difference(by_aggregate, by_window.select(*by_aggregate.columns)).first()
    assert diff["mismatched"] == 0 and diff["row_count"] == by_window.count()
