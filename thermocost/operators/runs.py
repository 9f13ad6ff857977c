"""The run ledger: status writes reduced to each run's current state.

A run is opened as ``running`` and closed as ``success`` or ``error``. The
ledger is append-only and may hold late, repeated or unclosed writes, so the
current state is a reduction, never an update in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, CostModel
from ..functions.ordering import with_position
from ..schemas import RUN_STATUS, columns

# On equal write time a closing status beats an earlier one.
def _status_rank():
    status = F.col("status")
    return F.when(status == "error", 3).when(status == "success", 2).when(status == "running", 1).otherwise(0)


_STATUS_COLS = columns(RUN_STATUS)


def status_key(ledger: DataFrame) -> DataFrame:
    """One struct per write whose maximum is the run's current row.

    Ordered by write time, then status rank, then the remaining columns so the
    choice is total; ``max`` of it is associative, so it reduces correctly
    across any split of the ledger (batches, streams, partial aggregates).
    """
    return ledger.select(
        "run_id",
        F.struct(
            F.col("logged_at").alias("logged_at"),
            _status_rank().alias("rank"),
            *[F.col(c) for c in _STATUS_COLS if c != "run_id"],
        ).alias("w"),
    )


def run_status(ledger: DataFrame) -> DataFrame:
    """Current row of every run: the write with the greatest ``logged_at``."""
    return (
        status_key(ledger)
        .groupBy("run_id")
        .agg(F.max("w").alias("w"))
        .select("run_id", *[F.col(f"w.{c}").alias(c) for c in _STATUS_COLS if c != "run_id"])
    )


def latest_successful_run(status: DataFrame) -> DataFrame:
    """Zero or one row: the newest ``success`` run, ties by greater run id."""
    return (
        status.where(F.col("status") == "success")
        .orderBy(F.col("fetched_at").desc(), F.col("run_id").desc())
        .limit(1)
    )


def latest_run_id(status: DataFrame) -> str | None:
    """Resolve the latest successful run once, as a value.

    Every latest view, report and check filters on this literal, so all of them
    see the same run and the filter is pushed down to the staging scan.
    """
    row = latest_successful_run(status).select("run_id").first()
    return None if row is None else row["run_id"]


def recent_runs(status: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest runs of any status; ``rank`` 1 is the newest."""
    top = status.orderBy(F.col("fetched_at").desc(), F.col("run_id").desc()).limit(n)
    return with_position(top, [F.col("fetched_at").desc(), F.col("run_id").desc()], "rank").select(
        "rank", *_STATUS_COLS
    )


def request_windows(ledger: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Price request window per run: UTC midnight of the start, plus the horizon.

    A horizon outside the allowed days is rejected (``valid`` false, no window).
    Epoch arithmetic keeps the window independent of the session time zone.
    """
    status = run_status(ledger)
    start_s = F.unix_seconds(F.col("fetched_at"))
    midnight = start_s - F.pmod(start_s, F.lit(86400))
    valid = F.col("forecast_days").between(model.min_days, model.max_days)
    return status.select(
        "run_id",
        "fetched_at",
        "forecast_days",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, F.timestamp_seconds(midnight)).alias("window_start"),
        F.when(valid, F.timestamp_seconds(midnight + F.col("forecast_days").cast("bigint") * 86400)).alias(
            "window_end"
        ),
    )


def location_manifest(requested: DataFrame, forecasts: DataFrame, prices: DataFrame, staged: DataFrame) -> DataFrame:
    """The locations each run requested, and what has arrived for them and for the run."""
    key = ["run_id", "location_id"]
    landed = forecasts.where("http_status = 200").select(*key).distinct().withColumn("landed", F.lit(True))
    loaded = staged.select(*key).distinct().withColumn("staged", F.lit(True))
    priced = prices.select("run_id").distinct().withColumn("price_landed", F.lit(True))
    rows = requested.select(*key).distinct().join(landed, key, "left").join(loaded, key, "left").join(priced, "run_id", "left").na.fill(False)
    complete = rows.groupBy("run_id").agg(F.bool_and(F.col("landed") | F.col("staged")).alias("forecasts_complete"))
    return rows.join(complete, "run_id").select(*key, "landed", "staged", "price_landed", "forecasts_complete")
