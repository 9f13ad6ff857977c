"""Ingest of landed responses against a plain-Python re-implementation."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from thermocost.plans import jobs, pipeline

from .helpers import assert_same, spark_rows
from .test_payloads import _attempts, _classify, _prices, _rows

RANK = {"error": 3, "success": 2, "running": 1}


def _status(root):
    best = {}
    for r in _rows(root, "run_ledger"):
        key = (r["logged_at"], RANK.get(r["status"], 0))
        if r["run_id"] not in best or key > best[r["run_id"]][0]:
            best[r["run_id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def _ingest(root):
    status = _status(root)
    dim = {r["location_id"]: r for r in _rows(root, "dim_location")}
    priced_runs = {r["run_id"] for r in _rows(root, "price_payloads") if r["http_status"] == 200}
    prices = _prices(root)
    chosen = {}
    for (run, loc, attempt), r in _attempts(root).items():
        if attempt > chosen.get((run, loc), (0, None))[0]:
            chosen[(run, loc)] = (attempt, r)
    landed_runs = {r["run_id"] for r in _rows(root, "forecast_payloads")}
    rows, stats = [], []
    for run in sorted(landed_runs):
        st = status.get(run)
        if st is None or st["status"] != "running":
            continue
        mine = {loc: r for (rn, loc), (_, r) in chosen.items() if rn == run}
        failed = (
            not (1 <= st["forecast_days"] <= 16)
            or any(_classify(r["payload"]) for r in mine.values())
            or any(loc not in dim for loc in mine)
            or run not in priced_runs
        )
        if failed:
            continue
        n_rows = n_unpriced = 0
        for loc, r in mine.items():
            hourly = json.loads(r["payload"])["hourly"]
            latest = {}
            for t, v in zip(hourly["time"], hourly["temperature_2m"]):
                ft = dt.datetime.fromisoformat(t)
                price = prices.get((run, ft))
                n_rows += 1
                n_unpriced += price is None
                latest[ft] = (v, price)
            d = dim[loc]
            for ft, (v, price) in latest.items():
                temp = None if v is None else Decimal(str(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                rows.append((run, loc, d["location_name"], d["latitude"], d["longitude"], ft, temp, price,
                             st["fetched_at"], r["source_url"]))
        points = sum(1 for (rn, _) in prices if rn == run)
        stats.append((run, len(mine), n_rows, n_unpriced, points))
    return rows, stats


STAGING_COLS = ["run_id", "location_id", "location_name", "latitude", "longitude", "forecast_time",
                "temperature_c", "price_eur_mwh", "fetched_at", "source_url"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_new_runs_and_stats(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows, stats = _ingest(root)
    assert_same(spark_rows(jobs.ingest_new_runs(spark, root)), (STAGING_COLS, rows))
    assert_same(
        spark_rows(jobs.ingest_stats(spark, root)),
        (["run_id", "locations", "rows", "unpriced_rows", "price_points"], stats),
    )


def test_ingest_job_stages_rows_and_closes_runs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows, _ = _ingest(root)
    assert_same(spark_rows(pipeline.ingest_new_runs(spark, root)), (STAGING_COLS, rows))
