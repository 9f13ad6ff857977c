"""Properties on generated load logs: laws, partition independence, reference SQL.

The generated rows are made up: a few runs and locations, reloads with later
load sequence numbers, exact copies, NULL temperatures and prices, values on
the 7 / 23 degree thresholds and an unknown location.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermocost import schemas
from thermocost.operators import staging

from .helpers import assert_same, spark_rows

TEMPS = st.one_of(st.none(), st.sampled_from([6.99, 7.0, 23.0, 23.01, -1.005]),
                  st.decimals(min_value=-30, max_value=40, places=2).map(float))
PRICES = st.one_of(st.none(), st.decimals(min_value=-100, max_value=950, places=2).map(float))
ROW = st.tuples(
    st.sampled_from(["r1", "r2", "r3"]),
    st.sampled_from(["a", "b", "ghost"]),
    st.integers(min_value=0, max_value=47),
    TEMPS,
    PRICES,
    st.integers(min_value=1, max_value=40),
)


def _frames(spark, rows):
    base = dt.datetime(2026, 10, 24)
    seen, data = {}, []
    for run, loc, hour, temp, price, seq in rows:
        # Rows with equal load_seq are copies of one another.
        key = (run, loc, hour, seq)
        temp, price = seen.setdefault(key, (temp, price))
        data.append((run, loc, loc.upper(), Decimal("58.5000"), Decimal("25.0000"),
                     base + dt.timedelta(hours=hour),
                     None if temp is None else Decimal(str(round(temp, 2))),
                     None if price is None else Decimal(str(round(price, 2))),
                     dt.datetime(2026, 10, 24, tzinfo=dt.timezone.utc), f"https://example.test/{loc}", seq))
    raw = spark.createDataFrame(data, schemas.WEATHER_HOURLY_RAW)
    dim = spark.createDataFrame(
        [(x, x.title(), "Eesti", "Harju maakond", "asula", Decimal("58.5"), Decimal("25.0"), i, True)
         for i, x in enumerate(["a", "b"])],
        schemas.DIM_LOCATION,
    )
    return raw, dim


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=60))
def test_merge_is_idempotent_and_order_free(spark, rows):
    raw, _ = _frames(spark, rows)
    once = staging.merge_partials(staging.as_partial(raw))
    twice = staging.merge_partials(once.unionByName(staging.as_partial(raw)))
    assert_same(spark_rows(twice), spark_rows(once))
    halves = raw.randomSplit([0.5, 0.5], seed=5)
    stepwise = staging.merge_partials(
        staging.merge_partials(staging.as_partial(halves[0])).unionByName(staging.as_partial(halves[1]))
    )
    assert_same(spark_rows(stepwise), spark_rows(once))
