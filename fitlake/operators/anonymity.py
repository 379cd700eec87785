"""Releasing people's data in groups that are large enough for nobody to be singled out.

All people start in one cell, which is cut in two again and again by a limit on one
value, as long as both sides keep enough people. Cells are disjoint, so each person
lies within the ranges of exactly one group.

People with the same values are one row. Cells of many rows are cut by Spark, all of
them at once in each pass, near their median; the others are finished in a task each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.plans.workspace import saved

#: The released ranges: prefix of their names, column and type. Years, kilograms and centimetres count alike.
RANGES = (("age", "age", "int"), ("weight", "weight_kg", "double"), ("height", "height_cm", "double"))
VALUES = [column for _, column, _ in RANGES]
TOTALS = ["members", "sessions", "calories_burned"]
RELEASED = ", ".join([f"{name}_{end} {kind}" for name, _, kind in RANGES for end in ("from", "to")] + [f"{t} bigint" for t in TOTALS])


def _cut(values: np.ndarray, members: np.ndarray, smallest: int) -> np.ndarray | None:
    """Which rows lie up to the best limit, or None if every limit leaves too few people on a side.

    The value whose middle half is spread most is cut where the sides are most even.
    """
    best, lower = (-1.0, 0), None
    for column in values.T:
        order = np.argsort(column, kind="stable")
        ranked, up_to = column[order], np.cumsum(members[order])
        ends = np.flatnonzero(ranked[1:] != ranked[:-1])
        fewer = np.minimum(up_to[ends], up_to[-1] - up_to[ends])
        if not len(ends) or fewer.max() < smallest:
            continue
        first, last = ranked[len(ranked) // 4], ranked[3 * len(ranked) // 4]
        found = (last - first if last > first else 0.0, fewer.max())
        if found > best:
            best, lower = found, column <= ranked[ends[fewer.argmax()]]
    return lower


def _groups(cell: pd.DataFrame, smallest: int) -> pd.DataFrame:
    """Ranges and totals of the groups that a cell is cut into."""
    values, totals = cell[VALUES].to_numpy(np.float64), cell[TOTALS].to_numpy(np.int64)
    open_cells, released = [np.arange(len(cell))], []
    while open_cells:
        rows = open_cells.pop()
        lower = _cut(values[rows], totals[rows, 0], smallest)
        if lower is not None:
            open_cells += [rows[lower], rows[~lower]]
        elif totals[rows, 0].sum() >= smallest:
            ends = zip(values[rows].min(axis=0), values[rows].max(axis=0), strict=True)
            released.append([*(end for pair in ends for end in pair), *totals[rows].sum(axis=0)])
    return pd.DataFrame(released, columns=[field.split()[0] for field in RELEASED.split(", ")])


def _cut_large_cells(rows: DataFrame, smallest: int, rows_in_task: int) -> DataFrame | None:
    """``rows`` with every cell of more than ``rows_in_task`` rows cut in two, or None if there is none.

    A cut just below or above a median always exists there: otherwise fewer than six times
    ``smallest`` people would differ from the medians, and no two rows are equal.
    """
    most = max(rows_in_task, 6 * smallest)
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"{c}_quartiles") for c in VALUES]
    large = saved(rows.groupBy("cell").agg(F.count("*").alias("n"), *quartiles).filter(F.col("n") > most), "large-cells")
    if large.isEmpty():
        return None

    def members_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("members")).otherwise(0))

    def choice(column: str, side: str) -> Column:
        quartile, lower = F.col(f"{column}_quartiles"), F.col(f"{column}_{side}")
        fewer = F.least(lower, F.col("total") - lower)
        return F.struct(
            (fewer >= smallest).alias("possible"),
            (quartile[2] - quartile[0]).cast("double").alias("spread"),
            fewer.alias("fewer"),
            F.lit(column).alias("column"),
            quartile[1].cast("double").alias("median"),
            F.lit(side == "up_to").alias("with_median"),
        )

    sides = [
        members_where(condition).alias(f"{c}_{side}")
        for c in VALUES
        for side, condition in (("below", F.col(c) < F.col(f"{c}_quartiles")[1]), ("up_to", F.col(c) <= F.col(f"{c}_quartiles")[1]))
    ]
    # One row for each cell of many rows is broadcast, a tiny fraction of the table.
    counted = rows.join(F.broadcast(large), "cell").groupBy("cell", *[f"{c}_quartiles" for c in VALUES]).agg(F.sum("members").alias("total"), *sides)
    cuts = counted.select("cell", F.array_max(F.array(*[choice(c, side) for c in VALUES for side in ("below", "up_to")])).alias("cut"))
    value = F.coalesce(*[F.when(F.col("cut.column") == c, F.col(c).cast("double")) for c in VALUES])
    lower = (value < F.col("cut.median")) | (F.col("cut.with_median") & (value == F.col("cut.median")))
    part = F.when(F.col("cut").isNull(), "").when(lower, "0").otherwise("1")
    return saved(rows.join(F.broadcast(cuts), "cell", "left").withColumn("cell", F.concat("cell", part)).drop("cut"), "cells")


def anonymous_release(members: DataFrame, workouts: DataFrame, smallest: int = 10, rows_in_task: int = 100_000) -> DataFrame:
    """Body data and training of cleaned members in groups of at least ``smallest``, none of which could be cut further.

    Returns the ranges of age, weight and height that the members of each group span, their
    number, and their sessions and calories burned. Members without an age are left
    out; fewer than ``smallest`` members give no row. Impossible values count as entered.
    """
    trained = workouts.groupBy("member_id").agg(F.count("*").alias("sessions"), F.sum("calories_burned").alias("calories_burned"))
    totals = [F.count("*").alias("members"), *[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in TOTALS[1:]]]
    people = members.filter("age IS NOT NULL").select("member_id", *VALUES).join(trained, "member_id", "left")
    rows = saved(people.groupBy(*VALUES).agg(*totals).withColumn("cell", F.lit("")), "cells")
    while (cut := _cut_large_cells(rows, smallest, rows_in_task)) is not None:
        rows = cut

    def finished(cell: pd.DataFrame) -> pd.DataFrame:
        return _groups(cell, smallest)

    return rows.groupBy("cell").applyInPandas(finished, RELEASED)
