"""The batch refresh job and the report suite.

``run_pipeline`` reads the four raw tables with declared schemas, cleans and
writes the three cleaned tables, then builds the four summaries from the
written parquet (not from the raw plan again), so the expensive cleaning and
deduplication shuffle runs once per table. A table is
replaced only once its new files are complete, so a run that fails leaves every
table old or new, and running the job again gives the same seven tables as one
clean run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.operators import audits, cleaning, reports, summaries
from fitlake.schemas import RAW_SCHEMAS, STORED_TABLES
from fitlake.sources.tables import read_csv, read_raw_as, read_stored, replace_table, write_csv

log = logging.getLogger(__name__)

REPORTS = (
    "bmi_distribution",
    "trainer_ranking",
    "plan_effectiveness",
    "weekly_calorie_trend",
    "diet_workout_balance",
    "peak_months",
    "top_members",
    "meal_nutrition",
)


class ImpossibleHeights(ValueError):
    """A strict refresh was refused; ``count`` members have a height of zero or below."""

    def __init__(self, count: int):
        super().__init__(f"height_cm of {count} members is zero or below; nothing was written")
        self.count = count


def _counted_write(df: DataFrame, path: str) -> int:
    """Write parquet at ``path`` (replacing it) and return the rows written.

    The count is read back from the written files' footers, which costs no
    scan of the data.
    """
    replace_table(df, path)
    return df.sparkSession.read.parquet(path).count()


def run_pipeline(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    tables: Iterable[str] | None = None,
    raw_format: str = "parquet",
    strict_heights: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Full refresh: four raw tables in, seven cleaned and summary tables written.

    Raw tables are ``<raw_root>/<name>.parquet`` or, with ``raw_format="csv"``,
    headed CSV files ``<raw_root>/<name>.csv`` or folders ``<raw_root>/<name>``; both are read with declared
    types. Pass ``multi_line=False`` for CSV without line breaks inside values: large files are then split. ``tables`` limits the run to some of the seven outputs (all by
    default); summaries whose cleaned input is not rewritten read the stored one.
    With ``strict_heights`` nothing is written, and the run fails, if a member's
    height is zero or negative. Returns one row per written table: table_name, row_count.
    """
    wanted = list(STORED_TABLES) if tables is None else [t for t in STORED_TABLES if t in set(tables)]
    counts: dict[str, int] = {}

    def raw(name: str) -> DataFrame:
        return read_raw_as(spark, raw_root, name, raw_format, multi_line)

    logged = audits.raw_row_counts({t: raw(t) for t in ("members", "workout_logs", "diet_logs")})
    for row in logged.collect():
        log.info("raw %s rows before cleaning: %d", row["table_name"], row["row_count"])

    cleaned = {
        "members": lambda: cleaning.prepare_members(raw("members")),
        "workout_logs": lambda: cleaning.prepare_workouts(raw("workout_logs")),
        "diet_logs": lambda: cleaning.prepare_diet(raw("diet_logs")),
    }
    if strict_heights:
        impossible = reports.invalid_heights(cleaned["members"]()).count()
        if impossible:
            raise ImpossibleHeights(impossible)
    for name, build in cleaned.items():
        if name in wanted:
            counts[name] = _counted_write(build(), f"{out_root}/{name}")

    def stored(name: str) -> DataFrame:
        return read_stored(spark, out_root, name)

    summary_builders = {
        "weekly_diet_summary": lambda: summaries.weekly_diet_summary(stored("diet_logs")),
        "workout_summary": lambda: summaries.workout_summary(stored("workout_logs")),
        "peak_hours": lambda: summaries.monthly_plan_sessions(stored("workout_logs")),
        "trainer_performance": lambda: summaries.trainer_performance(
            stored("workout_logs"), stored("members"), raw("trainers")
        ),
    }
    for name, build in summary_builders.items():
        if name in wanted:
            counts[name] = _counted_write(build(), f"{out_root}/{name}")
    return spark.createDataFrame(
        [(name, counts[name]) for name in wanted], "table_name string, row_count bigint"
    )


def stored_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Row count of each of the seven stored tables, read back from their folders, as one job."""
    parts = [
        read_stored(spark, out_root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STORED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_reports(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """The eight reports over the cataloged tables of ``db``, looked up by name."""

    def table(name: str) -> DataFrame:
        return spark.table(f"`{db}`.`{name}`")

    return {
        "bmi_distribution": reports.bmi_distribution(table("members")),
        "trainer_ranking": reports.trainer_ranking(table("trainer_performance")),
        "plan_effectiveness": reports.plan_effectiveness(table("workout_summary")),
        "weekly_calorie_trend": reports.weekly_calorie_trend(table("weekly_diet_summary")),
        "diet_workout_balance": reports.diet_workout_balance(
            table("weekly_diet_summary"), table("workout_summary")
        ),
        "peak_months": reports.peak_months(table("peak_hours")),
        "top_members": reports.top_members(table("members"), table("workout_summary")),
        "meal_nutrition": reports.meal_nutrition(table("diet_logs")),
    }


def stored_report(spark: SparkSession, db: str, name: str) -> DataFrame:
    """One of the eight reports, by name, over the cataloged tables of ``db``."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return build_reports(spark, db)[name]


def export_report(df: DataFrame, root: str, name: str) -> int:
    """Export one report as headed CSV at ``<root>/<name>`` (replacing it); return its rows.

    A sorted report is written by its range partitions in order, so the part
    files, read in name order, keep the report's order.
    """
    write_csv(df, f"{root}/{name}")
    return df.sparkSession.read.option("header", "true").option("multiLine", "true").csv(f"{root}/{name}").count()


def run_reports(spark: SparkSession, db: str, out_root: str) -> DataFrame:
    """Run the eight reports on the cataloged tables and export each as CSV.

    Returns report_name and row_count per report.
    """
    built = build_reports(spark, db)
    rows = [(name, export_report(built[name], out_root, name)) for name in REPORTS]
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def write_raw(tables: dict[str, DataFrame], root: str) -> None:
    """Land raw tables as headed CSV at ``<root>/<name>``, columns in declared order."""
    for name, df in tables.items():
        cols = [c.split()[0] for c in RAW_SCHEMAS[name].split(", ")]
        write_csv(df.select(*cols), f"{root}/{name}")


# Declared column types of the eight exported reports.
REPORT_SCHEMAS = {
    "bmi_distribution": "bmi_category string, member_count bigint",
    "trainer_ranking": (
        "trainer_id string, trainer_name string, specialization string, "
        "total_sessions_conducted bigint, avg_calories_per_session double, avg_intensity double"
    ),
    "plan_effectiveness": (
        "workout_plan string, members_enrolled bigint, total_sessions bigint, "
        "avg_duration_min double, avg_calories_burned double, avg_intensity_score double"
    ),
    "weekly_calorie_trend": "week int, avg_weekly_calories double",
    "diet_workout_balance": (
        "member_id string, avg_daily_calorie_intake double, avg_calories_burned_per_session double"
    ),
    "peak_months": "workout_month int, workout_plan string, session_count bigint",
    "top_members": "member_id string, name string, avg_calories_burned double",
    "meal_nutrition": "meal_type string, avg_protein double, avg_calories double",
}


def load_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an exported report back from ``<root>/<name>`` with its declared column types."""
    return read_csv(spark, f"{root}/{name}", REPORT_SCHEMAS[name])
