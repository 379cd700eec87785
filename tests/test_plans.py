"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import pytest

from fitlake.operators import reports
from fitlake.plans import etl
from fitlake.plans import queries as q
from fitlake.sources.tables import write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "prepare_members",
        "prepare_workouts",
        "trainer_performance",
        "plan_effectiveness",
        "top_members",
        "daily_energy_balance",
        "rolling_28day_calories",
        "raw_quality_report",
        "orphan_logs",
    ],
)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top_members_is_a_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(q.top_members(spark, small_dir))


def test_dedupe_limits_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(q.prepare_workouts(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_required_columns_are_pushed_to_the_scan(spark, small_dir):
    plan = _plan(q.prepare_diet(spark, small_dir))
    assert "PushedFilters: [IsNotNull(diet_id), IsNotNull(member_id), IsNotNull(log_date)]" in plan
    plan = _plan(q.prepare_members(spark, small_dir))
    assert "IsNotNull(weight_kg), IsNotNull(height_cm)" in plan


def test_trainers_are_not_forced_into_a_broadcast(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Broadcast" not in _plan(q.trainer_performance(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_strict_refresh_writes_nothing_on_a_bad_height(spark, small_dir, tmp_path):
    members = q.prepare_members(spark, small_dir)
    assert reports.invalid_heights(members).count() > 0
    with pytest.raises(Exception, match="height_cm"):
        reports.invalid_heights(members, strict=True).count()
    with pytest.raises(ValueError, match="height_cm"):
        etl.run_pipeline(spark, small_dir, str(tmp_path / "out"), strict_heights=True)
    assert not (tmp_path / "out").exists()


def test_member_totals_are_aggregated_before_the_member_join(spark, small_dir):
    plan = _plan(q.trainer_performance(spark, small_dir))
    join_at = plan.find("Join")
    assert "HashAggregate" in plan[join_at:]


def test_stored_tables_are_written_small(spark, tmp_path):
    write_table(spark.range(9), str(tmp_path), "ids")
    assert list((tmp_path / "ids").glob("part-*.zstd.parquet"))
