"""Training levels and members by period, against plain recomputations of made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from fitlake.plans import presence
from fitlake.plans.workspace import new_folder


def test_members_of_random_periods_after_late_workouts(spark):
    rng, root = random.Random(2), new_folder(spark, "presence")
    day = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(f"M{rng.randrange(25)}", rng.choice([*day, None])) for _ in range(300)]
    for i in range(0, 300, 100):  # in no order of days; the second batch comes twice
        for _ in range(1 + (i == 100)):
            presence.add_workouts(spark, root, spark.createDataFrame(rows[i : i + 100], "member_id string, workout_date date"), str(i))
    periods = [tuple(sorted(rng.choices(day, k=2))) for _ in range(30)] + [(dt.date(2020, 1, 1), dt.date(2020, 2, 1))]
    asked = spark.createDataFrame(sorted(set(periods)), "from_date date, to_date date")
    found = {(r["from_date"], r["to_date"]): r["members"] for r in presence.members_in_periods(spark, root, asked).collect()}
    assert found == {(a, b): len({m for m, d in rows if d and a <= d <= b}) for a, b in periods}
