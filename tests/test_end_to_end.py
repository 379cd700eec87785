"""Generated raw zone to reports: generate, land as CSV, refresh, catalog, report, twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fitlake.operators import generate
from fitlake.plans import etl
from fitlake.schemas import MEAL_TYPES, SPECIALIZATIONS
from fitlake.sources import catalog


def test_generated_tables_have_valid_links_and_ranges(spark):
    data = generate.generate_dataset(spark, members=300, trainers=6, seed=42)
    trainers = data["trainers"].toPandas()
    members = data["members"].toPandas()
    meals = data["diet_logs"].toPandas()
    workouts = data["workout_logs"].toPandas()
    assert list(trainers["trainer_id"]) == [f"T{i:03d}" for i in range(1, 7)]
    assert list(trainers["specialization"]) == list(SPECIALIZATIONS)
    assert members["member_id"].is_unique and len(members) == 300
    assert set(members["trainer_id"]) <= set(trainers["trainer_id"])
    assert set(workouts["member_id"]) <= set(members["member_id"])
    assert set(meals["member_id"]) == set(members["member_id"])
    male = members["gender"] == "Male"
    assert members.loc[male, "height_cm"].between(155, 190).all()
    assert members.loc[~male, "height_cm"].between(148, 175).all()
    assert members.loc[male, "weight_kg"].between(55, 100).all()
    assert members.loc[~male, "weight_kg"].between(45, 85).all()
    assert members["age"].between(18, 55).all()
    assert members["join_date"].between("2024-01-01", "2025-06-30").all()
    assert meals.groupby("member_id").size().between(10, 25).all()
    assert meals["diet_id"].is_unique
    assert set(meals["meal_type"]) <= set(MEAL_TYPES)
    assert meals["calories_intake"].between(250, 750).all()
    assert meals["protein_g"].between(15, 50).all()
    assert meals["carbs_g"].between(30, 80).all()
    assert meals["fat_g"].between(6, 22).all()
    assert meals["log_date"].between("2025-01-01", "2025-06-30").all()


def test_generated_members_ignore_partitioning(spark):
    a = generate.generate_members(spark, 200, 6, seed=3)
    b = generate.generate_members(spark, 200, 6, seed=3).repartition(9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_generate_land_refresh_catalog_report_twice(spark):
    raw_root = tempfile.mkdtemp(prefix="fitlake-raw-")
    out = tempfile.mkdtemp(prefix="fitlake-out-")
    data = generate.generate_dataset(spark, members=250, trainers=6, seed=42)
    etl.write_raw(data, raw_root)
    results = []
    for _ in range(2):
        counts = {r["table_name"]: r["row_count"] for r in etl.run_pipeline(spark, raw_root, out, raw_format="csv").collect()}
        catalog.register_tables(spark, "fitlake_e2e", out, location=f"{out}/_catalog")
        rows = {r["report_name"]: r["row_count"] for r in etl.run_reports(spark, "fitlake_e2e", f"{out}/_reports").collect()}
        results.append((counts, rows))
    assert results[0] == results[1]
    counts, rows = results[0]
    assert counts["members"] == 250
    assert counts["workout_logs"] == data["workout_logs"].count()
    assert counts["diet_logs"] == data["diet_logs"].count()
    assert counts["trainer_performance"] == 6
    assert rows["top_members"] == 10
    assert rows["trainer_ranking"] == 6
    stored = spark.table("fitlake_e2e.members")
    assert dict(stored.dtypes)["height_cm"] == "double"
    assert stored.filter(F.col("bmi").isNull()).count() == 0
    spark.catalog.setCurrentDatabase("default")
