"""Dimension refresh rules, the what-if scenario and fetch retries."""

from __future__ import annotations

import threading
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from thermocost import schemas
from thermocost.operators import marts, scenario, staging
from thermocost.sources import fetch

from .builders import d, day, dim, raw


def seed_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.LOCATION_SEED)


# ---- scenario: a 24-hour day for five locations -------------------------------------

LOCATIONS = {
    # name: (heating hours, ventilation hours, offset)
    "Tallinn": (range(0, 5), range(13, 17), 0),
    "Tartu": (range(0, 7), range(0), 2),
    "Pärnu": (range(0), range(11, 18), -2),
    "Kohtla-Järve": (range(0, 8), range(14, 17), 4),
    "Kuressaare": (range(4, 6), range(15, 19), -4),
}
EXPECTED = {
    # name: (action hours, avg price, rule cost, continuous, savings)
    "Tallinn": (9, "59.29", "2.06", "7.12", "5.06"),
    "Tartu": (7, "61.29", "1.50", "7.36", "5.86"),
    "Pärnu": (7, "57.29", "2.05", "6.88", "4.83"),
    "Kohtla-Järve": (11, "63.29", "2.96", "7.60", "4.64"),
    "Kuressaare": (6, "55.29", "1.85", "6.64", "4.79"),
}


def test_scenario_matches_hand_computed_day(spark):
    rules = []
    for name, (heat, vent, _) in LOCATIONS.items():
        rules += [(name, h, h, d(5 + h % 2)) for h in heat] + [(name, h, h, d(24 + h % 2)) for h in vent]
    rules += [(None, h, h, d(round(16 + 0.4 * min(abs(12 - h), 4), 2))) for h in range(24)]
    rules += [("Nowhere", 0, 23, d(40))]
    hour_rules = spark.createDataFrame(rules, schemas.HOUR_RULES)
    bands = spark.createDataFrame(
        [(0, 5, d(35)), (6, 9, d(75)), (10, 15, d(48)), (16, 20, d(92)), (21, 23, d(55))], schemas.PRICE_BANDS
    )
    offsets = spark.createDataFrame(
        [(n, d(o)) for n, (_, _, o) in LOCATIONS.items()] + [("Nowhere", d(9))], schemas.PRICE_OFFSETS
    )
    ids = {n: f"loc{i}" for i, n in enumerate(LOCATIONS)}
    locs = dim(spark, [(ids[n], n, True) for n in LOCATIONS])
    rows = []
    for n in LOCATIONS:
        rows += day("run-1", ids[n], [(15.0, 1)] * 24)
    st = staging.upsert_staging(raw(spark, rows))
    hourly = marts.hourly_weather_score(marts.build_fact(st, locs), locs)
    overlay = scenario.scenario_overlay(hourly, hour_rules, bands, offsets)
    got = {r["location_name"]: r for r in scenario.scenario_daily(overlay).collect()}
    for name, (hours, avg_p, rule, cont, savings) in EXPECTED.items():
        r = got[name]
        assert r["heating_hours"] + r["ventilation_hours"] == hours, name
        assert r["avg_price_eur_mwh"] == Decimal(avg_p), name
        assert (r["rule_based_cost_eur"], r["avg_price_cost_eur"], r["estimated_savings_eur"]) == (
            Decimal(rule), Decimal(cont), Decimal(savings)), name
        assert r["weather_risk_level"] == "Mõõdukas energiavajadus"


# ---- fetch ------------------------------------------------------------------------------


class FlakyTransport:
    """Made-up responses: fails twice per URL, then answers with a tiny payload."""

    def __init__(self, failures: int):
        self.failures = failures
        self.calls: dict[str, int] = {}

    def __call__(self, url, timeout):
        n = self.calls.get(url, 0) + 1
        self.calls[url] = n
        if n <= self.failures:
            raise ConnectionError("made-up outage")
        return 200, url, '{"hourly": {"time": [], "temperature_2m": []}}'


def test_forecast_fetch_retries_then_succeeds(spark):
    locs = dim(spark, [("a", "A", True), ("b", "B", True)])
    policy = fetch.FetchPolicy(attempts=3, backoff=(0.0, 0.0))
    out = fetch.fetch_forecasts(locs, 2, transport=FlakyTransport(2), policy=policy).collect()
    by_loc = {}
    for r in out:
        by_loc.setdefault(r["location_id"], []).append(r)
    assert {k: len(v) for k, v in by_loc.items()} == {"a": 3, "b": 3}
    final = [max(v, key=lambda r: r["attempt"]) for v in by_loc.values()]
    assert all(r["http_status"] == 200 and r["error"] is None for r in final)
    assert "forecast_days=2" in final[0]["source_url"]


def test_requests_of_one_task_wait_together(spark):
    both = threading.Barrier(2, timeout=20)

    def transport(url, timeout):
        both.wait()
        return 200, url, "{}"

    urls = pd.DataFrame({"key": ["a", "b"], "url": ["https://example.test/a", "https://example.test/b"]})
    (out,) = fetch._fetcher(transport, fetch.PRICE_POLICY)(iter([urls]))
    assert list(out["key"]) == ["a", "b"] and list(out["http_status"]) == [200, 200]


def test_price_fetch_fails_at_once(spark):
    windows = spark.createDataFrame(
        [Row(run_id="r", window_start=None, window_end=None)], "run_id string, window_start timestamp, window_end timestamp"
    ).withColumn("window_start", F.lit("2026-06-01 00:00:00").cast("timestamp")).withColumn(
        "window_end", F.lit("2026-06-03 00:00:00").cast("timestamp")
    )
    out = fetch.fetch_prices(windows, transport=FlakyTransport(1)).collect()
    assert len(out) == 1 and out[0]["http_status"] is None and "outage" in out[0]["error"]
    assert "start=2026-06-01T00%3A00%3A00Z" in out[0]["source_url"]


class FakeServices:
    """Made-up weather and price services answering any request for a June day.

    Forecasts give 48 local hours from 2026-06-01 at 10 °C; prices give one
    hourly price per UTC hour of the window (hour number as EUR/MWh).
    """

    def __call__(self, url, timeout):
        import datetime as dt
        import json
        from urllib.parse import parse_qs, urlparse

        query = parse_qs(urlparse(url).query)
        if "latitude" in query:
            days = int(query["forecast_days"][0])
            times = [f"2026-06-{1 + h // 24:02d}T{h % 24:02d}:00" for h in range(24 * days)]
            return 200, url, json.dumps({"hourly": {"time": times, "temperature_2m": [10.0] * len(times)}})
        start = dt.datetime.fromisoformat(query["start"][0])
        end = dt.datetime.fromisoformat(query["end"][0])
        hours = int((end - start).total_seconds() // 3600)
        points = [{"timestamp": int(start.timestamp()) + 3600 * h, "price": h} for h in range(hours)]
        return 200, url, json.dumps({"success": True, "data": {"ee": points, "fi": points}})


class OneSilentLocation(FakeServices):
    """The made-up services, without an answer for latitude 58.5."""

    def __call__(self, url, timeout):
        return (503, url, "") if "latitude=58.5" in url else super().__call__(url, timeout)
