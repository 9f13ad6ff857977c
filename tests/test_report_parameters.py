"""Report parameters: preferred names, explicit slices and date filters."""

from __future__ import annotations

import datetime as dt

import pytest

from thermocost.operators import marts, reports, staging

from .builders import day, dim, raw


@pytest.fixture(scope="module")
def latest(spark):
    # Made-up day for three locations; "Keila" is heated all day.
    rows = (
        day("r", "keila", [(0.0, 10)] * 3)
        + day("r", "tapa", [(15.0, 20)] * 3)
        + day("r", "tapa", [(15.0, 20)] * 2, date="2026-06-02")
        + day("r", "valga", [(30.0, 30)] * 3)
    )
    locs = dim(spark, [("keila", "Keila", True, "59", "24", 30), ("tapa", "Tapa", True, "59", "24", 10),
                       ("valga", "Valga", True, "59", "24", 20)])
    st = staging.upsert_staging(raw(spark, rows))
    hourly = marts.hourly_weather_score(marts.build_fact(st, locs), locs)
    return hourly, marts.daily_weather_summary(st, locs), locs


def test_location_options_default_and_preferred(latest):
    hourly, _, locs = latest
    default = reports.location_options(hourly, locs).orderBy("position").collect()
    assert [(r["location_name"], r["is_default"]) for r in default] == [("Tapa", True), ("Valga", True), ("Keila", True)]
    pref = reports.location_options(hourly, locs, ["Valga", "Nowhere"]).collect()
    assert {r["location_name"] for r in pref if r["is_default"]} == {"Valga"}
    none_present = reports.location_options(hourly, locs, ["Nowhere"]).collect()
    assert all(r["is_default"] for r in none_present)


def test_slice_dates_and_detail(latest):
    _, daily, _ = latest
    dates = reports.available_dates(daily, ["Tapa"]).orderBy("position").collect()
    assert [(r["position"], r["date_text"]) for r in dates] == [(1, "01.06.2026"), (2, "02.06.2026")]
    rows = reports.select_slice(daily, ["Valga", "Tapa"]).collect()
    assert {(r["location_name"], r["is_detail"]) for r in rows} == {("Valga", True), ("Tapa", False)}
    later = reports.select_slice(daily, ["Tapa"], date="2026-06-02", detail="Keila").collect()
    assert [(r["forecast_date"], r["is_detail"]) for r in later] == [(dt.date(2026, 6, 2), False)]
    assert reports.select_slice(daily, ["Nowhere"]).count() == 0


def test_profile_and_activity_on_a_date(latest):
    hourly, daily, _ = latest
    profile = reports.temperature_profile(hourly, "Keila", "2026-06-01").orderBy("position").collect()
    assert [r["position"] for r in profile] == [1, 2, 3]
    assert {(r["heat_limit_c"], r["vent_limit_c"]) for r in profile} == {(12, 28)}
    long = reports.activity_hours_long(daily, "2026-06-02").collect()
    assert {(r["location_name"], r["activity"], r["hours"]) for r in long} == {
        ("Tapa", "Küte", 0), ("Tapa", "Ventilatsioon", 0)}
    ranks = {r["location_name"]: r["location_rank"] for r in reports.activity_hours_long(daily).collect()}
    assert ranks == {"Keila": 1, "Valga": 2, "Tapa": 3}
