"""Small hand-made input tables for unit tests.

All rows are made up for the tests: run ids, locations, temperatures and prices
are invented to hit thresholds, rounding and faults.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from thermocost import schemas

FETCHED = dt.datetime(2026, 6, 1, 0, 0, tzinfo=dt.timezone.utc)


def d(x):
    return None if x is None else Decimal(str(x))


def raw(spark, rows):
    """Load-log rows from ``(run, location, 'YYYY-MM-DD HH:MM', temp, price[, load_seq])``."""
    out = []
    for i, r in enumerate(rows):
        run, loc, when, temp, price = r[:5]
        seq = r[5] if len(r) > 5 else i + 1
        ft = None if when is None else dt.datetime.fromisoformat(when)
        out.append((run, loc, loc.title(), d("59.0000"), d("24.0000"), ft, d(temp), d(price), FETCHED,
                    f"https://example.test/{loc}", seq))
    return spark.createDataFrame(out, schemas.WEATHER_HOURLY_RAW)


def day(run, loc, pairs, date="2026-06-01"):
    """One row per (temperature, price) pair, at consecutive hours of ``date``."""
    return [(run, loc, f"{date} {h:02d}:00", t, p) for h, (t, p) in enumerate(pairs)]


def dim(spark, rows):
    """Dimension rows ``(id, name, active[, lat, lon, order, county])``."""
    out = []
    for i, r in enumerate(rows):
        loc, name, active = r[:3]
        lat = r[3] if len(r) > 3 else "59.0000"
        lon = r[4] if len(r) > 4 else "24.0000"
        order = r[5] if len(r) > 5 else (i + 1) * 10
        county = r[6] if len(r) > 6 else "Harju maakond"
        out.append((loc, name, "Eesti", county, "asula", d(lat), d(lon), order, active))
    return spark.createDataFrame(out, schemas.DIM_LOCATION)


def ledger(spark, rows):
    """Ledger writes ``(run, 'YYYY-MM-DD HH:MM' start, status, 'YYYY-MM-DD HH:MM' logged[, days, message])``."""
    out = []
    for r in rows:
        run, start, status, logged = r[:4]
        days = r[4] if len(r) > 4 else 2
        msg = r[5] if len(r) > 5 else None
        out.append((run, _utc(start), "test-source", days, status, msg, _utc(logged)))
    return spark.createDataFrame(out, schemas.RUN_LEDGER)


def _utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
