"""Anonymous groups against the promises they make, and changes between stored tables, on made-up rows."""

from __future__ import annotations

import os
import random

import pytest

from fitlake.operators.anonymity import anonymous_release
from fitlake.plans.erasure import erase_members
from fitlake.plans.workspace import new_folder
from fitlake.schemas import RAW_SCHEMAS, RAW_TABLES
from fitlake.sources.tables import raw_parquet_path, read_raw

PEOPLE = "member_id string, age int, weight_kg double, height_cm double"
WORKOUTS = "member_id string, calories_burned int"


def _inside(person, group):
    return all(group[2 * i] <= value <= group[2 * i + 1] for i, value in enumerate(person[1:]))


@pytest.mark.parametrize("rows_in_task", [60, 100_000])
def test_groups_are_disjoint_large_enough_and_not_too_coarse(spark, rows_in_task):
    rng = random.Random(3)
    people = [(f"M{i}", rng.choice([20, 20, 20, 35, 50, -1]), rng.choice([70.0, round(rng.gauss(80, 15), 1)]), rng.choice([175.0, 180.0, 1e9])) for i in range(900)]
    people += [(f"S{i}", 30, 75.0, 170.0) for i in range(400)]  # the same values many times
    workouts = [(f"M{rng.randrange(950)}", rng.choice([None, 100, 250])) for _ in range(3000)]
    missing = [("N", None, 70.0, 170.0)]
    released = anonymous_release(spark.createDataFrame(people + missing, PEOPLE), spark.createDataFrame(workouts, WORKOUTS), 10, rows_in_task)
    groups = [tuple(r) for r in released.collect()]
    assert all(sum(_inside(p, g) for g in groups) == 1 for p in people)
    for group in groups:
        within = [p for p in people if _inside(p, group)]
        ids = {p[0] for p in within}
        burned = [calories for member, calories in workouts if member in ids]
        assert group[6:] == (len(within), len(burned), sum(filter(None, burned)))
        assert len(within) >= 10
        for at in (1, 2, 3):
            values = [p[at] for p in within]
            assert all(min(n := sum(v <= limit for v in values), len(values) - n) < 10 for limit in set(values))


def test_too_few_members_are_not_released(spark):
    workouts = spark.createDataFrame([], WORKOUTS)
    for n in (0, 9, 10):
        people = spark.createDataFrame([(str(i), i, 70.0, 170.0) for i in range(n)], PEOPLE)
        assert [r["members"] for r in anonymous_release(people, workouts).collect()] == [10] * (n == 10)


def test_an_erasure_leaves_only_the_tables(spark):
    # Made-up people, one of whom asks to be erased; the logs write that id in two ways.
    raw, out = new_folder(spark, "raw"), new_folder(spark, "warehouse")
    rows = {
        "trainers": [("T1", "Ada", "Yoga")],
        "members": [("M1", "Bo", 30, "Male", 70.0, 175.0, "2024-01-01", "T1"), ("M2", "Cy", 40, "Male", 80.0, 180.0, "2024-01-01", "T1")],
        "workout_logs": [("L1", " m1", "2024-02-01", "Yoga", 30, 200, "Low"), ("L2", "M2", "2024-02-01", "Yoga", 30, 200, "Low"), ("L3", None, None, None, None, None, None)],
        "diet_logs": [("D1", "M2", "2024-02-01", "Lunch", 500, 20, 50, 10)],
    }
    for name in RAW_TABLES:
        spark.createDataFrame(rows[name], RAW_SCHEMAS[name]).write.parquet(raw_parquet_path(raw, name))
    shared = os.path.dirname(raw)
    before = set(os.listdir(shared))
    found = erase_members(spark, raw, out, spark.createDataFrame([("M1",)], "member_id string"))
    assert all(r["remaining"] == 0 for r in found.collect())
    left = {name: sorted(map(tuple, read_raw(spark, raw, name).collect())) for name in RAW_TABLES}
    assert left == rows | {"members": rows["members"][1:], "workout_logs": rows["workout_logs"][1:]}
    assert sorted(os.listdir(raw)) == sorted(f"{name}.parquet" for name in RAW_TABLES)
    assert set(os.listdir(shared)) - before == {os.path.basename(out)}
