"""Approximate answers checked against exact brute-force counts, and sequence operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F


def _brute_transitions(workouts: pd.DataFrame) -> dict:
    w = workouts.dropna(subset=["workout_date", "workout_plan"]).sort_values(["member_id", "workout_date", "log_id"])
    nxt = w.groupby("member_id")["workout_plan"].shift(-1)
    pairs = pd.DataFrame({"f": w["workout_plan"], "t": nxt}).dropna()
    return pairs.groupby(["f", "t"]).size().to_dict()


def test_with_next_equals_a_window_lead_for_any_slicing(spark):
    from pyspark.sql import Window

    from fitlake.operators.sequences import with_next

    # Made-up rows: one group holds most rows, plus small groups and a null group.
    rows = [("HOT", i % 37, f"id{i:05d}", float(i)) for i in range(3000)]
    rows += [(f"g{i % 40}", i, f"x{i:04d}", float(-i)) for i in range(400)]
    rows += [(None, i, f"n{i}", 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, o int, id string, v double")
    w = Window.partitionBy("g").orderBy("o", "id")
    expected = df.select("*", F.lead("id").over(w).alias("next_id"), F.lead("v").over(w).alias("next_v"))
    for slices in (None, 1, 7, 23):
        got = with_next(df, ["g"], ["o", "id"], ["id", "v"], slices=slices)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
