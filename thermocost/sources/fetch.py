"""Fetching forecasts and prices over HTTP on the executors.

Requests are built from a DataFrame (active locations, or run request windows)
and sent from ``mapInPandas`` tasks, one row in, one landed response out, so
fetches run in parallel across partitions and, as they mostly wait, within each. The transport is a plain callable
``(url, timeout) -> (status, final_url, body)`` that may raise; tests inject a
fake one. Forecasts are retried (three attempts, 2 s then 4 s apart), prices
get one attempt. Responses are returned as rows ready to land; nothing here
parses them (see :mod:`thermocost.sources.payloads`).
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, float], tuple[int, str, str]]

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
PRICE_URL = "https://dashboard.elering.ee/api/nps/price"

LANDED_SCHEMA = (
    "key string, attempt int, http_status int, source_url string, payload string, error string"
)


def http_transport(url: str, timeout: float) -> tuple[int, str, str]:
    """GET ``url``; returns (status, final url, body). Raises on network errors."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.geturl(), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, url, err.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class FetchPolicy:
    attempts: int = 3
    # Seconds to wait after failed attempt 1, 2, ... (none after the last).
    backoff: tuple[float, ...] = (2.0, 4.0)
    timeout: float = 30.0
    # Requests that a task has under way at once.
    at_once: int = 32


FORECAST_POLICY = FetchPolicy()
PRICE_POLICY = FetchPolicy(attempts=1, backoff=())


def _is_json(body: str) -> bool:
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def _fetch_one(url: str, transport: Transport, policy: FetchPolicy, sleep=time.sleep) -> list[tuple]:
    """All attempts for one request: ``(attempt, status, url, body, error)`` each."""
    out = []
    for attempt in range(1, policy.attempts + 1):
        try:
            status, final_url, body = transport(url, policy.timeout)
            error = None if 200 <= status < 300 else f"http {status}"
            if error is None and not _is_json(body):
                error = "the body is not JSON"
            out.append((attempt, status, final_url, body, error))
            if error is None:
                return out
        except Exception as exc:
            out.append((attempt, None, url, None, f"{type(exc).__name__}: {exc}"))
        if attempt < policy.attempts and attempt - 1 < len(policy.backoff):
            sleep(policy.backoff[attempt - 1])
    return out


def _fetcher(transport: Transport, policy: FetchPolicy) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(policy.at_once) as pool:
            for batch in batches:
                answers = pool.map(lambda url: _fetch_one(url, transport, policy), batch["url"])
                rows = [(key, *attempt) for key, attempts in zip(batch["key"], answers) for attempt in attempts]
                yield pd.DataFrame(rows, columns=["key", "attempt", "http_status", "source_url", "payload", "error"])

    return run


def _fetch(requests: DataFrame, transport: Transport, policy: FetchPolicy) -> DataFrame:
    """Send one request per row of ``(key, url)``, spread over the cluster."""
    parallel = requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(parallel, "key").mapInPandas(_fetcher(transport, policy), LANDED_SCHEMA)


def fetch_forecasts(
    locations: DataFrame,
    forecast_days: int,
    transport: Transport = http_transport,
    policy: FetchPolicy = FORECAST_POLICY,
    base_url: str = FORECAST_URL,
) -> DataFrame:
    """One forecast request per location; every attempt becomes a landed row."""
    url = F.format_string(
        f"{base_url}?latitude=%s&longitude=%s&hourly=temperature_2m&timezone=Europe%%2FTallinn&forecast_days=%d",
        F.col("latitude").cast("string"),
        F.col("longitude").cast("string"),
        F.lit(forecast_days),
    )
    requests = locations.select(F.col("location_id").alias("key"), url.alias("url"))
    landed = _fetch(requests, transport, policy)
    return landed.select(
        F.col("key").alias("location_id"),
        "attempt",
        F.current_timestamp().alias("fetched_at"),
        "http_status",
        "source_url",
        "payload",
        "error",
    )


def fetch_prices(
    windows: DataFrame,
    transport: Transport = http_transport,
    policy: FetchPolicy = PRICE_POLICY,
    base_url: str = PRICE_URL,
) -> DataFrame:
    """One price request per run window (ISO ``start``/``end``), one attempt."""
    iso = "yyyy-MM-dd'T'HH:mm:ssXXX"
    url = F.format_string(
        f"{base_url}?start=%s&end=%s",
        F.url_encode(F.date_format("window_start", iso)),
        F.url_encode(F.date_format("window_end", iso)),
    )
    requests = windows.select(F.col("run_id").alias("key"), url.alias("url"))
    landed = _fetch(requests, transport, policy)
    return landed.join(windows.select("run_id", "window_start", "window_end"), F.col("key") == F.col("run_id")).select(
        "run_id",
        F.current_timestamp().alias("fetched_at"),
        F.col("window_start").alias("request_start"),
        F.col("window_end").alias("request_end"),
        "http_status",
        "source_url",
        "payload",
        "error",
    )
