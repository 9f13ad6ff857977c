"""Payload parsing against a plain-Python reading of the same landed responses."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from thermocost.plans import jobs

from .helpers import assert_same, spark_rows

FOLDERS = ["sf0.01", "odd"]


def _rows(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def _classify(payload):
    if payload is None:
        return "invalid_json"
    try:
        doc = json.loads(payload)
    except ValueError:
        return "invalid_json"
    if not isinstance(doc, dict):
        return "invalid_json"
    hourly = doc.get("hourly")
    if not isinstance(hourly, dict):
        return "hourly_missing"
    if "time" not in hourly or "temperature_2m" not in hourly:
        return "keys_missing"
    t, v = hourly["time"], hourly["temperature_2m"]
    if not isinstance(t, list) or not isinstance(v, list) or len(t) != len(v):
        return "length_mismatch"
    return None


def _attempts(root):
    seen = {}
    for r in _rows(root, "forecast_payloads"):
        if r["http_status"] == 200:
            seen.setdefault((r["run_id"], r["location_id"], r["attempt"]), r)
    return seen


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_forecast_payloads(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = []
    for (run, loc, attempt), r in _attempts(root).items():
        err = _classify(r["payload"])
        n = None if err else len(json.loads(r["payload"])["hourly"]["time"])
        expected.append((run, loc, attempt, err, n))
    actual = spark_rows(jobs.validate_forecast_payloads(spark, root))
    assert_same(actual, (["run_id", "location_id", "attempt", "error", "n_hours"], expected))


def _exploded(root):
    best = {}
    for (run, loc, attempt), r in _attempts(root).items():
        if attempt > best.get((run, loc), (0, None))[0]:
            best[(run, loc)] = (attempt, r)
    out = []
    for (run, loc), (_, r) in best.items():
        if _classify(r["payload"]) is not None:
            continue
        hourly = json.loads(r["payload"])["hourly"]
        for i, (t, v) in enumerate(zip(hourly["time"], hourly["temperature_2m"])):
            out.append((run, loc, i, dt.datetime.fromisoformat(t), None if v is None else float(v), r["fetched_at"], r["source_url"]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_forecasts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cols = ["run_id", "location_id", "position", "forecast_time", "temperature_2m", "fetched_at", "source_url"]
    assert_same(spark_rows(jobs.explode_forecasts(spark, root)), (cols, _exploded(root)))


def _prices(root, area="ee"):
    landed = {}
    for r in _rows(root, "price_payloads"):
        if r["http_status"] == 200 and r["payload"] is not None:
            landed.setdefault(r["run_id"], r["payload"])
    out = {}
    for run, payload in landed.items():
        try:
            doc = json.loads(payload)
        except ValueError:
            continue
        data = doc.get("data") if isinstance(doc, dict) else None
        entries = data.get(area) if isinstance(data, dict) else None
        for e in entries if isinstance(entries, list) else []:
            ts, price = e.get("timestamp"), e.get("price")
            if ts is None or price is None:
                continue
            try:
                p = Decimal(str(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                instant = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=float(Decimal(str(ts))))
            except (InvalidOperation, ValueError):
                continue
            out[(run, instant)] = p
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_prices(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = [(run, t, p) for (run, t), p in _prices(root).items()]
    assert_same(spark_rows(jobs.parse_prices(spark, root)), (["run_id", "price_time", "price_eur_mwh"], expected))


@pytest.mark.parametrize("source_tz", ["UTC", "Europe/Tallinn"])
def test_attach_prices(spark, data_dir, source_tz):
    from zoneinfo import ZoneInfo

    root = os.path.join(data_dir, "sf0.01")
    prices = _prices(root)
    zone = ZoneInfo(source_tz)
    expected = []
    for run, loc, pos, t, _, _, _ in _exploded(root):
        # fold=0 takes the earlier instant of a repeated local hour.
        instant = t.replace(tzinfo=zone, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
        expected.append((run, loc, pos, t, instant, prices.get((run, instant))))
    cols = ["run_id", "location_id", "position", "forecast_time", "price_time_utc", "price_eur_mwh"]
    assert_same(spark_rows(jobs.attach_prices(spark, root, source_tz)), (cols, expected))


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_alignment_audit(spark, data_dir, folder):
    from zoneinfo import ZoneInfo

    root = os.path.join(data_dir, folder)
    prices = _prices(root)
    tallinn = ZoneInfo("Europe/Tallinn")
    per_run = {}
    for run, _, _, t, _, _, _ in _exploded(root):
        as_utc = prices.get((run, t))
        local = t.replace(tzinfo=tallinn, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_local = prices.get((run, local))
        c = per_run.setdefault(run, [0, 0, 0, 0])
        c[0] += 1
        c[1] += as_utc is not None
        c[2] += as_local is not None
        c[3] += (as_utc is None) != (as_local is None) or (as_utc is not None and as_utc != as_local)
    expected = [(run, *c) for run, c in per_run.items()]
    cols = ["run_id", "rows", "priced_utc", "priced_local", "differing"]
    assert_same(spark_rows(jobs.price_alignment_audit(spark, root)), (cols, expected))
