"""Command line exit codes and the shape of the main physical plans."""

from __future__ import annotations

import os

from thermocost.__main__ import main
from thermocost.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_all_exits_with_failure_when_checks_fail(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    code = main(["run-all", "--root", root, "--warehouse", str(tmp_path / "wh")])
    # The made-up test tables contain junk temperatures, so a check fails.
    assert code == 1
    assert main(["check", "--root", root, "--warehouse", str(tmp_path / "wh")]) == 0


def test_latest_daily_pushes_run_filter_and_broadcasts_dimension(spark, data_dir):
    df = jobs.latest_daily(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._jdf.queryExecution().toString()
    assert "EqualTo(run_id," in formatted
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in formatted and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_daily_summary_uses_hash_aggregation_and_no_python(spark, data_dir):
    df = jobs.daily_weather_summary(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Both aggregations share one shuffle by run and location; the dimension join is broadcast.
    assert plan.count("Exchange hashpartitioning") == 1


def test_scenario_overlay_uses_equi_joins(spark, data_dir):
    plan = _plan(jobs.scenario_overlay(spark, os.path.join(data_dir, "sf0.01")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
