"""Plans that must hold for very large runs: spread joins, one scan, one parse, counts taken while writing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from thermocost.operators import  marts, runs, staging
from thermocost.plans import jobs
from thermocost.plans.context import JobContext

from .builders import day, dim, raw


@pytest.fixture
def no_broadcast(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _hours(spark, locations):
    return spark.range(locations).selectExpr(
        "'one run' run_id", "cast(id as string) location_id", "0 position", "timestamp_ntz'2026-06-01 05:00:00' forecast_time", "1.0 temperature_2m"
    )


def _price(spark):
    return spark.sql("select 'one run' run_id, timestamp'2026-06-01 05:00:00' price_time, cast(7 as decimal(10,2)) price_eur_mwh")


def test_staging_is_shuffled_once_for_all_that_follows(spark, no_broadcast):
    current = staging.upsert_staging(raw(spark, day("r", "a", [(1, 2), (3, 4)])))
    places = F.broadcast(dim(spark, [("a", "A", True)]))
    for df in (marts.daily_weather_summary(current, places), marts.equipment_schedule(current, places)):
        assert df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(run_id") == 1


def _scans_with(df, table, column):
    """Scans of ``table`` in the plan that read ``column``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaf for leaf in map(leaves.apply, range(leaves.size())) if "FileSourceScan" in leaf.getClass().getSimpleName()]
    return sum(table in scan.relation().location().rootPaths().toString() and column in list(scan.requiredSchema().fieldNames()) for scan in scans)


def test_ingest_stats_parse_each_payload_once(spark, data_dir):
    stats = jobs.ingest_stats(spark, os.path.join(data_dir, "sf0.001"))
    assert _scans_with(stats, "forecast_payloads", "payload") == 1


def test_constraint_violations_scan_the_log_once(spark, data_dir):
    found = jobs.constraint_violations(spark, os.path.join(data_dir, "sf0.001"))
    assert _scans_with(found, "weather_hourly_raw", "run_id") == 1


def test_checks_share_the_latest_run(spark, data_dir):
    results = jobs.quality_suite(spark, os.path.join(data_dir, "sf0.001"))
    assert _scans_with(results, "weather_hourly_raw", "run_id") == 0


def test_scored_days_are_the_days_of_the_summary(spark, data_dir):
    ctx = JobContext(spark, os.path.join(data_dir, "odd"))
    days, daily = marts.scored_days(ctx.staging(), ctx.dim), marts.daily_weather_summary(ctx.staging(), ctx.dim).select("run_id", "location_id", "forecast_date")
    assert days.count() == daily.count() > 0
    assert days.exceptAll(daily).isEmpty()


def test_quarantine_sizes_its_tasks_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "TASK_ROWS", 4)
    raw(spark, [r for run in range(40) for r in day(f"r{run}", "a", [(None, 2), (3, 4)])]).write.parquet(f"{tmp_path}/weather_hourly_raw.parquet")
    for table in ("dim_location", "location_seed"):
        dim(spark, [("a", "A", True)]).write.parquet(f"{tmp_path}/{table}.parquet")
    tasks = jobs.quarantine_report(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 40
    assert len(tasks) > 8
