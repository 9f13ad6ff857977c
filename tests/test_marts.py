"""Hand-computed cases for scoring, daily costs, rounding and run selection."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from thermocost.operators import marts, reports, runs, staging

from .builders import day, dim, ledger, raw

CASES = {
    # name: (pairs, counted, heat, vent, avg_t, avg_p, rule, continuous, savings)
    "thresholds": ([(6.99, 100), (7.00, 50), (23.00, -10), (23.01, 81), (15.00, None)], 4, 1, 1, "15.00", "55.25", "0.91", "1.11", "0.20"),
    "round_then_subtract": ([(0.00, 0.80), (15.00, 0.40)], 2, 1, 0, "7.50", "0.60", "0.00", "0.01", "0.01"),
    "negative_savings": ([(0.00, 20), (15.00, -40)], 2, 1, 0, "7.50", "-10.00", "0.10", "-0.10", "-0.20"),
    "ties": ([(-1.00, 1.00), (-1.01, 1.01)], 2, 2, 0, "-1.01", "1.01", "0.01", "0.01", "0.00"),
    "no_action": ([(15.00, 50)], 1, 0, 0, "15.00", "50.00", "0.00", "0.25", "0.25"),
}


@pytest.fixture(scope="module")
def case_daily(spark):
    rows = []
    for name, spec in CASES.items():
        rows += day("run-1", name, spec[0])
    raw_df = raw(spark, rows)
    locations = dim(spark, [(name, name.title(), True) for name in CASES])
    return {r["location_id"]: r for r in marts.daily_weather_summary(staging.upsert_staging(raw_df), locations).collect()}


@pytest.mark.parametrize("name", list(CASES))
def test_daily_case(case_daily, name):
    _, counted, heat, vent, avg_t, avg_p, rule, cont, savings = CASES[name]
    r = case_daily[name]
    assert r["forecast_hours"] == counted
    assert (r["heating_hours"], r["ventilation_hours"]) == (heat, vent)
    assert r["avg_temp_c"] == Decimal(avg_t)
    assert r["avg_price_eur_mwh"] == Decimal(avg_p)
    assert r["rule_based_cost_eur"] == Decimal(rule)
    assert r["avg_price_cost_eur"] == Decimal(cont)
    assert r["estimated_savings_eur"] == Decimal(savings)
    assert r["rule_based_cost_eur"] + r["estimated_savings_eur"] == r["avg_price_cost_eur"]


@pytest.mark.parametrize("hours,level", [(5, "Madal energiavajadus"), (6, "Mõõdukas energiavajadus"),
                                         (11, "Mõõdukas energiavajadus"), (12, "Kõrgem energiavajadus")])
def test_demand_level(spark, hours, level):
    pairs = [(0.0, 10)] * hours + [(15.0, 10)] * (24 - hours)
    out = marts.daily_weather_summary(
        staging.upsert_staging(raw(spark, day("r", "a", pairs))), dim(spark, [("a", "A", True)])
    ).first()
    assert out["heating_hours"] == hours
    assert out["weather_risk_level"] == level


def test_thresholds_are_strict_and_labels_match(spark):
    rows = day("r", "a", [(6.99, 1), (7.00, 1), (23.00, 1), (23.01, 1)])
    fact = marts.build_fact(staging.upsert_staging(raw(spark, rows)), dim(spark, [("a", "A", True)]))
    hourly = marts.hourly_weather_score(fact, dim(spark, [("a", "A", True)])).orderBy("forecast_time").collect()
    assert [h["action_needed"] for h in hourly] == ["heating", "none", "none", "ventilation"]
    assert [h["combined_score"] for h in hourly] == [40, 100, 100, 40]
    assert hourly[0]["suitability_label"] == "Küte vajalik"
    assert hourly[3]["main_reason"] == "Hinnanguline sisetemperatuur üle 28°C"
    assert hourly[1]["estimated_inside_temp_c"] == Decimal("12.00")


def test_action_price_and_missing_action_day(spark, case_daily):
    rows = day("run-1", "thresholds", CASES["thresholds"][0]) + day("run-1", "no_action", CASES["no_action"][0])
    locations = dim(spark, [("thresholds", "Thresholds", True), ("no_action", "No_Action", True)])
    st = staging.upsert_staging(raw(spark, rows))
    hourly = marts.hourly_weather_score(marts.build_fact(st, locations), locations)
    daily = marts.daily_weather_summary(st, locations)
    joined = {r["location_id"]: r for r in reports.daily_with_action_price(daily, reports.action_price_daily(hourly)).collect()}
    assert joined["thresholds"]["avg_action_price_eur_mwh"] == pytest.approx(90.5)
    assert joined["no_action"]["avg_action_price_eur_mwh"] is None


def test_priced_hour_without_temperature_is_set_aside(spark):
    rows = day("r", "a", [(None, 10), (15.0, 10)])
    locations = dim(spark, [("a", "A", True)])
    fact = marts.build_fact(staging.upsert_staging(raw(spark, rows)), locations)
    assert fact.count() == 2
    assert marts.hourly_weather_score(fact, locations).count() == 1


def test_upsert_last_load_wins_even_with_null(spark):
    rows = [
        ("r", "a", "2026-06-01 00:00", 5.0, 10, 1),
        ("r", "a", "2026-06-01 00:00", None, 20, 3),
        ("r", "a", "2026-06-01 00:00", None, 20, 3),
        ("r", "a", None, 1.0, 1, 4),
    ]
    df = raw(spark, rows).withColumn(
        "location_name", F.when(F.col("load_seq") == 1, F.lit("First")).otherwise(F.lit("Later"))
    )
    out = {r["forecast_time"]: r for r in staging.upsert_staging(df).collect()}
    assert len(out) == 2
    hour = [v for k, v in out.items() if k is not None][0]
    assert hour["temperature_c"] is None and hour["price_eur_mwh"] == Decimal("20.00")
    assert hour["location_name"] == "First"
    assert staging.upsert_staging(df).count() == staging.upsert_staging(
        df.unionByName(df)
    ).count()


def test_latest_successful_run_picks_newest_success(spark):
    led = ledger(spark, [
        ("a", "2026-06-01 00:00", "running", "2026-06-01 00:00"),
        ("a", "2026-06-01 00:00", "success", "2026-06-01 00:05"),
        ("b", "2026-06-01 01:00", "running", "2026-06-01 01:00"),
        ("b", "2026-06-01 01:00", "success", "2026-06-01 01:05"),
        ("c", "2026-06-01 02:00", "running", "2026-06-01 02:00"),
        ("c", "2026-06-01 02:00", "error", "2026-06-01 02:05"),
        ("d", "2026-06-01 03:00", "running", "2026-06-01 03:00"),
    ])
    status = runs.run_status(led)
    assert runs.latest_run_id(status) == "b"
    assert [r["run_id"] for r in runs.recent_runs(status, 3).orderBy("rank").collect()] == ["d", "c", "b"]


def test_equal_write_time_prefers_closing_status(spark):
    led = ledger(spark, [
        ("a", "2026-06-01 00:00", "running", "2026-06-01 00:05"),
        ("a", "2026-06-01 00:00", "success", "2026-06-01 00:05"),
        ("b", "2026-06-01 00:00", "success", "2026-06-01 00:05"),
        ("b", "2026-06-01 00:00", "error", "2026-06-01 00:05"),
    ])
    got = {r["run_id"]: r["status"] for r in runs.run_status(led).collect()}
    assert got == {"a": "success", "b": "error"}


def test_request_window_and_horizon(spark):
    led = ledger(spark, [
        ("ok", "2026-06-01 18:47", "running", "2026-06-01 18:47", 2),
        ("zero", "2026-06-01 18:47", "running", "2026-06-01 18:47", 0),
        ("big", "2026-06-01 18:47", "running", "2026-06-01 18:47", 17),
    ])
    got = {r["run_id"]: r for r in runs.request_windows(led).collect()}
    assert got["ok"]["valid"] and got["ok"]["window_start"].isoformat().startswith("2026-06-01T00:00")
    assert (got["ok"]["window_end"] - got["ok"]["window_start"]).days == 2
    assert not got["zero"]["valid"] and got["zero"]["window_start"] is None
    assert not got["big"]["valid"]


def test_equipment_schedule_joins_unbroken_hours(spark):
    # The clock skips 03:00 on 29 March 2026. Outside, below 7 degrees needs heating, above 23 ventilation.
    hours = [("2026-03-28 23:00", 5, 100), ("2026-03-29 00:00", 5, None), ("2026-03-29 01:00", 10, 1), ("2026-03-29 02:00", 5, -20), ("2026-03-29 04:00", 5, 30),
             ("2026-03-29 06:00", 5, None), ("2026-03-29 07:00", 24, 50), ("2026-03-29 08:00", None, 50), ("2026-03-29 09:00", 24, 50)]
    rows = [("r1", "a", *h) for h in hours] + [("r1", "unknown", "2026-03-29 00:00", 5, 1), ("r2", "a", "2026-03-29 00:00", 5, 1)]
    found = marts.equipment_schedule(staging.upsert_staging(raw(spark, rows)), dim(spark, [("a", "A", True)])).collect()
    periods = sorted((r["run_id"], r["first_hour"].strftime("%d %H"), r["last_hour"].strftime("%d %H"), r["action_needed"], r["hours"], r["priced_hours"], float(r["known_cost_eur"])) for r in found)
    assert periods == [
        ("r1", "28 23", "29 00", "heating", 2, 1, 0.5), ("r1", "29 02", "29 04", "heating", 2, 2, 0.05), ("r1", "29 06", "29 06", "heating", 1, 0, 0.0),
        ("r1", "29 07", "29 07", "ventilation", 1, 1, 0.25), ("r1", "29 09", "29 09", "ventilation", 1, 1, 0.25), ("r2", "29 00", "29 00", "heating", 1, 1, 0.01),
    ]
