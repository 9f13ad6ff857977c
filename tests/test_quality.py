"""Each data-quality check is seen to pass and to fail on made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from thermocost.operators import marts, quality, runs, staging

from .builders import day, dim, ledger, raw

AS_OF = "2026-06-01 00:30:00"
SUCCESS = [("run-1", "2026-06-01 00:00", "running", "2026-06-01 00:00"),
           ("run-1", "2026-06-01 00:00", "success", "2026-06-01 00:10")]


def suite(spark, raw_df, dim_df, ledger_rows=SUCCESS, as_of=AS_OF, hourly_override=None, fact_override=None):
    status = runs.run_status(ledger(spark, ledger_rows))
    rid = runs.latest_run_id(status)
    keep = (F.col("run_id") == F.lit(rid)) if rid else F.lit(False)
    st = staging.upsert_staging(raw_df.where(keep))
    fact = fact_override if fact_override is not None else marts.build_fact(st, dim_df)
    hourly = hourly_override if hourly_override is not None else marts.hourly_weather_score(fact, dim_df)
    daily = marts.daily_weather_summary(st, dim_df)
    results = quality.quality_suite(dim_df, st, fact, hourly, daily, as_of)
    return {r["test_name"]: r for r in results.collect()}


def clean(spark):
    rows = day("run-1", "a", [(5.0, 50), (20.0, 60)]) + day("run-1", "b", [(5.0, 50), (20.0, 60)])
    return raw(spark, rows), dim(spark, [("a", "A", True), ("b", "B", True)])


def test_clean_input_passes_all(spark):
    res = suite(spark, *clean(spark))
    assert len(res) == 14
    assert {k: v["failed_rows"] for k, v in res.items() if v["status"] != "passed"} == {}
    assert all(v["message"] for v in res.values())
    gate = quality.quality_gate(quality.quality_suite(*_inputs(spark))).first()
    assert gate["passed"] and gate["failed_checks"] == 0


def _inputs(spark):
    raw_df, dim_df = clean(spark)
    st = staging.upsert_staging(raw_df)
    fact = marts.build_fact(st, dim_df)
    return dim_df, st, fact, marts.hourly_weather_score(fact, dim_df), marts.daily_weather_summary(st, dim_df), AS_OF


def test_every_location_inactive(spark):
    raw_df, _ = clean(spark)
    res = suite(spark, raw_df, dim(spark, [("a", "A", False), ("b", "B", False)]))
    assert res["dim_location_has_active_rows"]["failed_rows"] == 1


def test_coordinates_box_is_inclusive(spark):
    raw_df, _ = clean(spark)
    res = suite(spark, raw_df, dim(spark, [("a", "A", True, "56.9999"), ("b", "B", True, "57.0000")]))
    assert res["active_locations_have_coordinates"]["failed_rows"] == 1


def test_active_location_without_rows(spark):
    raw_df, _ = clean(spark)
    res = suite(spark, raw_df, dim(spark, [("a", "A", True), ("b", "B", True), ("c", "C", True)]))
    assert res["latest_run_has_active_locations"]["failed_rows"] == 1


def test_null_forecast_time(spark):
    raw_df, dim_df = clean(spark)
    extra = raw(spark, [("run-1", "a", None, 10.0, 50, 99)])
    assert suite(spark, raw_df.unionByName(extra), dim_df)["forecast_time_not_null"]["failed_rows"] == 1


def test_stale_when_clock_at_newest_hour(spark):
    raw_df, dim_df = clean(spark)
    res = suite(spark, raw_df, dim_df, as_of="2026-06-01 01:00:00")
    assert res["forecast_time_not_stale"]["failed_rows"] == 1


def test_duplicate_keys_counted_once(spark):
    raw_df, dim_df = clean(spark)
    hourly = marts.hourly_weather_score(marts.build_fact(staging.upsert_staging(raw_df), dim_df), dim_df)
    # A broken merge that kept one key three times.
    st = staging.upsert_staging(raw_df)
    broken = st.unionByName(st.where(F.col("location_id") == "a").limit(1)).unionByName(
        st.where(F.col("location_id") == "a").limit(1)
    )
    res = quality.duplicate_key_check(broken).collect()
    assert res[0]["failed_rows"] == 1
    assert hourly.count() == 4


def test_temperature_range(spark):
    rows = day("run-1", "a", [(None, 1), (50.01, 1), (50.0, 1), (-50.0, 1)])
    res = suite(spark, raw(spark, rows), dim(spark, [("a", "A", True)]))
    assert res["temperature_reasonable"]["failed_rows"] == 2


def test_scores_out_of_range(spark):
    raw_df, dim_df = clean(spark)
    hourly = marts.hourly_weather_score(marts.build_fact(staging.upsert_staging(raw_df), dim_df), dim_df)
    scores = hourly.limit(4).withColumn(
        "combined_score", F.element_at(F.array(*[F.lit(x) for x in (-1, 0, 100, 101)]), F.hour("forecast_time") + 1 + F.when(F.col("location_id") == "b", 2).otherwise(0))
    )
    res = suite(spark, raw_df, dim_df, hourly_override=scores)
    assert res["combined_score_range"]["failed_rows"] == 2


def test_null_price_in_fact(spark):
    raw_df, dim_df = clean(spark)
    fact = marts.build_fact(staging.upsert_staging(raw_df), dim_df)
    broken = fact.withColumn("price_eur_mwh", F.when(F.col("location_id") == "a", F.col("price_eur_mwh")).when(F.hour("forecast_time") == 0, None).otherwise(F.col("price_eur_mwh")))
    assert suite(spark, raw_df, dim_df, fact_override=broken)["mart_price_not_null"]["failed_rows"] == 1


def test_label_mismatch_and_unknown_action(spark):
    raw_df, dim_df = clean(spark)
    hourly = marts.hourly_weather_score(marts.build_fact(staging.upsert_staging(raw_df), dim_df), dim_df)
    key = F.concat(F.col("location_id"), F.hour("forecast_time").cast("string"))
    broken = hourly.withColumn(
        "suitability_label", F.when(key == "a0", F.lit("Temperatuur sobiv")).otherwise(F.col("suitability_label"))
    ).withColumn("action_needed", F.when(key == "b1", F.lit("cooling")).otherwise(F.col("action_needed")))
    assert suite(spark, raw_df, dim_df, hourly_override=broken)["action_and_label_consistent"]["failed_rows"] == 2


def test_no_successful_run(spark):
    raw_df, _ = clean(spark)
    seed = dim(spark, [(x, x.upper(), True) for x in ("t1", "t2", "t3", "t4", "t5")])
    res = suite(spark, raw_df, seed, ledger_rows=[("run-1", "2026-06-01 00:00", "running", "2026-06-01 00:00")])
    failing = {k: v["failed_rows"] for k, v in res.items() if v["status"] == "failed"}
    assert failing == {
        "weather_raw_has_rows": 1,
        "forecast_time_not_stale": 1,
        "price_coverage_exists": 1,
        "mart_daily_summary_has_rows": 1,
        "mart_hourly_score_has_rows": 1,
        "latest_run_has_active_locations": 5,
    }


def test_gate_counts_flagged_rows(spark):
    results = spark.createDataFrame(
        [("a", "passed", 0), ("b", "failed", 2), ("c", "passed", 3)], "test_name string, status string, failed_rows int"
    )
    gate = quality.quality_gate(results).first()
    assert (gate["failed_checks"], gate["flagged_checks"], gate["passed"]) == (1, 2, False)
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce_gate(results)
