"""Reassigning members among trainers of a specialization to even out session load.

Every trainer of a specialization should carry the specialization's mean
load (sessions of their current members). Overloaded trainers hand over
their busiest members first, which moves as few members as possible for the
load shed; underloaded trainers are filled up to the mean and never beyond.

The plan is made from a histogram with one row per trainer and session count, so
its windows and lists are bounded by the roster and by distinct session counts,
not by members. Members are only numbered within their trainer and session
count, in slices, and then looked up in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slices in which members with the same trainer and session count are numbered.
SLICES = 64


def trainer_loads(trainers: DataFrame, members: DataFrame, workouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(member rows with trainer, specialization and sessions; per-trainer load with target)."""
    roster = trainers.groupBy("trainer_id").agg(F.min("specialization").alias("specialization"))
    sessions = workouts.groupBy("member_id").agg(F.count(F.lit(1)).alias("sessions"))
    assigned = (
        members.select("member_id", "trainer_id")
        .join(roster, "trainer_id", "inner")
        .join(sessions, "member_id", "left")
        .withColumn("sessions", F.coalesce("sessions", F.lit(0).cast("bigint")))
    )
    per_trainer = roster.join(
        assigned.groupBy("trainer_id").agg(F.sum("sessions").alias("load"), F.count(F.lit(1)).alias("members")),
        "trainer_id",
        "left",
    ).fillna(0, ["load", "members"])
    spec = Window.partitionBy("specialization")
    loads = per_trainer.withColumn("target", F.avg("load").over(spec))
    return assigned, loads


def _handed_over(assigned: DataFrame, loads: DataFrame) -> DataFrame:
    """How many members (``take``) of each session count an overloaded trainer hands over.

    Goes from the busiest members down and takes as many of each session count as
    fit into what is still in excess.
    """
    over = loads.filter("load > target").select("trainer_id", F.floor(F.col("load") - F.col("target")).alias("excess"))
    levels = (
        assigned.filter("sessions > 0")
        .groupBy("trainer_id", "specialization", "sessions")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(over, "trainer_id")
        .groupBy("trainer_id", "specialization", "excess")
        .agg(F.sort_array(F.collect_list(F.struct("sessions", "n")), asc=False).alias("levels"))
    )

    def take(state, level):
        fits = F.least(level["n"], F.floor(state["room"] / level["sessions"]))
        taken = F.struct(level["sessions"].alias("sessions"), fits.alias("take"))
        return F.struct(
            (state["room"] - fits * level["sessions"]).alias("room"), F.concat(state["taken"], F.array(taken)).alias("taken")
        )

    start = F.struct(F.col("excess").alias("room"), F.array().cast("array<struct<sessions:bigint,take:bigint>>").alias("taken"))
    chosen = F.aggregate("levels", start, take, lambda state: state["taken"])
    return levels.select("trainer_id", "specialization", F.inline(chosen)).filter("take > 0")


def _numbered(assigned: DataFrame, seed: int) -> DataFrame:
    """Members numbered from 0 (``place``) within their trainer and session count, in an order fixed by ``seed``."""
    level = ["trainer_id", "sessions"]
    sliced = assigned.withColumn("slice", F.pmod(F.xxhash64(F.lit(seed), "member_id"), F.lit(SLICES)))
    before = Window.partitionBy(*level).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(*level, "slice")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*level, "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = F.row_number().over(Window.partitionBy(*level, "slice").orderBy("member_id"))
    return sliced.withColumn("place", within).join(offsets, [*level, "slice"]).withColumn("place", F.col("place") - 1 + F.col("offset"))


def trainer_rebalance(trainers: DataFrame, members: DataFrame, workouts: DataFrame, seed: int = 42) -> DataFrame:
    """Members to move: member_id, specialization, from_trainer, to_trainer, sessions.

    What is handed over in a specialization is laid end to end, busiest members
    first, beside the spare capacities, largest first. A member goes to the trainer
    whose capacity holds all of their sessions; the few that would straddle two
    trainers stay. So no trainer passes the mean, from either side.
    """
    assigned, loads = trainer_loads(trainers, members, workouts)
    given = _handed_over(assigned, loads)
    so_far = Window.partitionBy("specialization").orderBy(F.desc("sessions"), "trainer_id")
    size = F.col("take") * F.col("sessions")
    given = given.withColumn("at", F.sum(size).over(so_far) - size)

    spare = loads.filter("load < target").withColumn("capacity", F.floor(F.col("target") - F.col("load")))
    filled = F.sum("capacity").over(Window.partitionBy("specialization").orderBy(F.desc("capacity"), "trainer_id"))
    spare = spare.select("specialization", F.col("trainer_id").alias("to_trainer"), (filled - F.col("capacity")).alias("low"), filled.alias("high"))

    first = F.greatest(F.ceil((F.col("low") - F.col("at")) / F.col("sessions")), F.lit(0))
    last = F.least(F.floor((F.col("high") - F.col("at")) / F.col("sessions")), F.col("take")) - 1
    plan = (
        given.join(spare, "specialization")
        .filter((F.col("low") < F.col("at") + size) & (F.col("high") > F.col("at")))
        .select("trainer_id", "sessions", "to_trainer", first.alias("first"), last.alias("last"))
        .filter("first <= last")
    )
    return (
        _numbered(assigned.join(plan.select("trainer_id", "sessions").distinct(), ["trainer_id", "sessions"], "left_semi"), seed)
        .join(plan, ["trainer_id", "sessions"])
        .filter("place BETWEEN first AND last")
        .select("member_id", "specialization", F.col("trainer_id").alias("from_trainer"), "to_trainer", "sessions")
    )
