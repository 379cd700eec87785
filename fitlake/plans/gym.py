"""Lazy access to the raw, cleaned and summary tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fitlake.operators import cleaning, summaries
from fitlake.sources.tables import read_raw


class GymData:
    """Raw tables of ``root`` and everything the batch job derives from them.

    Each property is a lazy DataFrame plan; nothing is read until an action
    runs, and Catalyst prunes the columns each query actually uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        """A raw table read with its declared schema."""
        return read_raw(self.spark, self.root, name)

    @cached_property
    def trainers(self) -> DataFrame:
        """Raw trainers: never cleaned, may list an id twice."""
        return self.raw("trainers")

    @cached_property
    def members(self) -> DataFrame:
        """Cleaned members with BMI features."""
        return cleaning.prepare_members(self.raw("members"))

    @cached_property
    def workouts(self) -> DataFrame:
        """Cleaned workouts with calendar and intensity features."""
        return cleaning.prepare_workouts(self.raw("workout_logs"))

    @cached_property
    def diet(self) -> DataFrame:
        """Cleaned meals."""
        return cleaning.prepare_diet(self.raw("diet_logs"))

    @cached_property
    def weekly_diet(self) -> DataFrame:
        """Stored summary weekly_diet_summary."""
        return summaries.weekly_diet_summary(self.diet)

    @cached_property
    def workout_summary(self) -> DataFrame:
        """Stored summary workout_summary."""
        return summaries.workout_summary(self.workouts)

    @cached_property
    def monthly_plan_sessions(self) -> DataFrame:
        """Stored summary peak_hours."""
        return summaries.monthly_plan_sessions(self.workouts)

    @cached_property
    def trainer_performance(self) -> DataFrame:
        """Stored summary trainer_performance."""
        return summaries.trainer_performance(self.workouts, self.members, self.trainers)
