"""Generator, learned models and matching, checked against brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import random

from fitlake.operators import generate
from fitlake.plans import queries as q


def test_generated_workouts_follow_the_ranges(spark, small_dir):
    members = q.prepare_members(spark, small_dir)
    rows = generate.generate_workouts(members, seed=42)
    pdf = rows.toPandas()
    per_member = pdf.groupby("member_id").size()
    assert per_member.between(8, 20).all()
    assert set(per_member.index) == {r["member_id"] for r in members.select("member_id").collect()}
    assert pdf["log_id"].is_unique
    assert pdf.notna().all().all()
    assert pdf["workout_date"].between(dt.date(2025, 1, 1), dt.date(2025, 6, 30)).all()
    assert pdf["duration_min"].between(30, 90).all()
    base = pdf["intensity"].map({"Low": 180, "Medium": 320, "High": 480})
    assert (pdf["calories_burned"] - base).between(-40, 60).all()
    assert set(pdf["workout_plan"]) <= {"Strength", "Cardio", "Yoga", "HIIT", "CrossFit", "Bodybuilding", "Weight Loss"}


def test_generation_ignores_partitioning(spark, small_dir):
    members = q.prepare_members(spark, small_dir)
    a = generate.generate_workouts(members, seed=7)
    b = generate.generate_workouts(members.repartition(11), seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate.generate_workouts(members, seed=8)
    assert a.exceptAll(c).count() > 0


def _people(spark):
    # Made-up registrations: one person five times, spelled differently, and others between them.
    rows = [
        ("A1", "Zoë  Adams", 30, 70.0, 175.0),
        ("A2", "zoe adams", 31, 72.5, 176.0),
        ("A3", "Zoe Adms", 30, 70.0, 175.0),
        ("A4", "ZOE ADASM", None, 71.0, 175.0),
        ("A5", "Zoe Adams", 30, 70.0, 175.0),
        ("B1", "Zoe Adams", 30, 71.0, 190.0),
        ("B2", "Zoe Adams", 45, 70.0, 175.0),
        ("C1", "湊 北浜", 25, 60.0, 160.0),
        ("C2", "湊北浜", 25, 60.0, 160.0),
        ("D1", "湊 西浜", 25, 60.0, 160.0),
        ("E1", None, 25, 60.0, 160.0),
        ("E2", None, 25, 60.0, 160.0),
    ]
    return spark.createDataFrame(rows, "member_id string, name string, age int, weight_kg double, height_cm double")


def test_rebalance_evens_out_load(spark, mid_dir):
    from fitlake.operators import rebalance

    gym_trainers = q.GymData(spark, mid_dir).trainers
    members = q.prepare_members(spark, mid_dir)
    workouts = q.prepare_workouts(spark, mid_dir)
    moves = rebalance.trainer_rebalance(gym_trainers, members, workouts)
    assigned, loads = rebalance.trainer_loads(gym_trainers, members, workouts)
    moved = moves.toPandas()
    assert moved["member_id"].is_unique
    assert (moved["from_trainer"] != moved["to_trainer"]).all()
    before = loads.toPandas().set_index("trainer_id")
    after = before["load"].copy()
    for row in moved.itertuples():
        after[row.from_trainer] -= row.sessions
        after[row.to_trainer] += row.sessions
    spread_before = (before["load"] - before["target"]).abs().sum()
    spread_after = (after - before["target"]).abs().sum()
    assert spread_after < spread_before
    assert ((after - before["target"]).abs() <= (before["load"] - before["target"]).abs() + 1e-9).all()
    assert spread_after < 0.3 * spread_before
    spec = before["specialization"]
    assert all(spec[r.from_trainer] == spec[r.to_trainer] == r.specialization for r in moved.itertuples())
