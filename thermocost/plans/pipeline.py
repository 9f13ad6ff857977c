"""Jobs that write tables: ingest, dimension refresh, mart rebuild, checks, reset.

Each job works on a :class:`Warehouse` (tables replaced through a commit log)
and returns the table it produced, read back from storage. The ``(spark,
root)`` functions at the bottom start a new warehouse under the session's
checkpoint folder, link the input tables into it without copying, and run the
job there, so they never touch the input folder.

Writing a stage and reading it back is also how long plans are cut: the mart
rebuild scores hours from the written fact and summarises days from the
written hourly table instead of recomputing staging three times.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, DEFAULT_MODEL, CostModel
from ..operators import alerts, dimension, history, ingest, marts, quality, reports, runs, staging
from .. import schemas
from ..schemas import STAGING, columns
from ..session import scratch_path
from ..sources import fetch, payloads
from ..sources.run_tables import RunTable, of_runs, run_ids
from ..sources.tables import Inputs, table_path
from .warehouse import TABLE_SCHEMAS, Warehouse

log = logging.getLogger(__name__)

MART_TABLES = ["fact_weather_forecast", "hourly_weather_score", "daily_weather_summary", "quarantine"]


class ConstraintViolation(RuntimeError):
    """Raised before a commit when a table would break a key or NOT NULL rule."""


# ---- dimension ---------------------------------------------------------------------


def refresh_dimension_job(wh: Warehouse, seed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reseed the dimension in place; returns the new dimension and the seed conflicts."""
    current = wh.read("dim_location")
    wh.replace({"dim_location": dimension.refresh_dimension(current, seed)}, {"dim_location": ["location_id"]})
    return wh.read("dim_location"), dimension.seed_conflicts(seed)


# ---- ingest ----------------------------------------------------------------------------


def ingest_job(
    wh: Warehouse,
    forecast_payloads: DataFrame,
    price_payloads: DataFrame,
    logged_at: datetime | None = None,
    source_tz: str = "UTC",
    model: CostModel = DEFAULT_MODEL,
    answers: DataFrame | None = None,
    refused: DataFrame | None = None,
) -> tuple[DataFrame, str]:
    """Stage the rows of open runs and close every open run, in one commit.

    Rows get load sequence numbers above everything already logged, so they
    win over earlier loads of the same keys. Staged rows and ledger closes are
    committed together: a stop before the commit leaves both unchanged, and a
    rerun finds the same open runs. Returns the per-run stats and the folder
    of the rows this ingest staged.
    """
    dim = wh.read("dim_location")
    dimension.require_active(dim)
    plan = ingest.IngestPlan(forecast_payloads, price_payloads, wh.read("run_ledger"), dim, source_tz, model, answers, refused).cache()
    try:
        base = wh.max_seq("weather_hourly_raw")
        logged = plan.rows.withColumn("load_seq", F.lit(base + 1) + F.monotonically_increasing_id())
        # Sorted by run so min/max statistics let a latest-run filter skip row groups.
        rows_path = wh.stage("weather_hourly_raw", logged, ["run_id", "location_id", "forecast_time"])
        top = wh.spark.read.parquet(rows_path).agg(F.max("load_seq")).first()[0]
        stamp = logged_at or datetime.now(timezone.utc)
        stats_path = scratch_path(wh.spark, "ingest-stats")
        plan.stats.write.parquet(stats_path)
        ledger_path = wh.stage("run_ledger", plan.ledger_rows(stamp))
    finally:
        plan.release()
    wh.commit([
        ("weather_hourly_raw", rows_path, "append", top if top is not None else base),
        ("run_ledger", ledger_path, "append", None),
    ])
    return wh.spark.read.parquet(stats_path), rows_path


def live_ingest_job(
    wh: Warehouse,
    seed: DataFrame,
    run_locations: DataFrame,
    forecast_payloads: DataFrame,
    price_payloads: DataFrame,
    model: CostModel = DEFAULT_MODEL,
) -> DataFrame:
    """Finish every open live run from the responses it landed: all of its rows or none.

    Reseeds the dimension first. A run succeeds if each location it asked for
    answered within the allowed attempts and its prices are a JSON object. Staged
    rows and ledger closes are committed together, so a stopped job can be run
    again. If a step raises, all runs still open are closed as ``error`` with the
    reason, and the exception goes on. Returns one row per run with its outcome.
    """
    try:
        return _finish_live_runs(wh, seed, run_locations, forecast_payloads, price_payloads, model)
    except Exception as exc:
        failed = ingest.open_runs(wh.read("run_ledger"), forecast_payloads)
        _close_as_error(wh, failed.select("run_id", "fetched_at", "source_name", "forecast_days"), exc)
        raise


def _close_as_error(wh: Warehouse, failed: DataFrame, exc: Exception) -> None:
    """Add a closing row for each of the ``failed`` runs to the ledger."""
    closes = failed.withColumns({"status": F.lit("error"), "message": F.lit(f"{type(exc).__name__}: {exc}"), "logged_at": F.lit(datetime.now(timezone.utc))})
    wh.commit([("run_ledger", wh.stage("run_ledger", closes), "append", None)])


def _finish_live_runs(
    wh: Warehouse, seed: DataFrame, run_locations: DataFrame, forecast_payloads: DataFrame, price_payloads: DataFrame, model: CostModel
) -> DataFrame:
    dim, _ = refresh_dimension_job(wh, seed)
    open_ = ingest.open_runs(wh.read("run_ledger"), forecast_payloads)
    answers_path, outcome_path = scratch_path(wh.spark, "answers"), scratch_path(wh.spark, "outcomes")
    requests = ingest.live_requests(open_, run_locations, forecast_payloads)
    answers = payloads.first_answers(forecast_payloads.join(open_.select("run_id"), "run_id", "left_semi"), fetch.FORECAST_POLICY.attempts)
    answers.join(requests, ["run_id", "location_id"], "left_semi").write.parquet(answers_path)
    answers = wh.spark.read.parquet(answers_path)
    ingest.live_refusals(requests, answers, dim, open_, price_payloads).write.parquet(outcome_path)
    outcomes = wh.spark.read.parquet(outcome_path)
    stats, _ = ingest_job(wh, forecast_payloads, price_payloads, model=model, answers=answers, refused=outcomes.where("reason is not null"))
    closes = runs.run_status(wh.read("run_ledger")).select("run_id", "status", "message")
    return outcomes.join(closes, "run_id").join(stats, "run_id", "left").select(
        "run_id", "status", "requested_locations", "failed_locations", "rows", "unpriced_rows", "price_points", "message"
    )


class InvalidHorizon(ValueError):
    """Raised before anything is fetched when a horizon is outside the allowed days."""


def fetch_run_job(
    wh: Warehouse,
    run_id: str,
    started_at: datetime,
    forecast_days: int | None = None,
    seed: DataFrame | None = None,
    source_name: str = "open-meteo",
    transport: fetch.Transport = fetch.http_transport,
    forecast_policy: fetch.FetchPolicy = fetch.FORECAST_POLICY,
    price_policy: fetch.FetchPolicy = fetch.PRICE_POLICY,
    source_tz: str = "UTC",
    model: CostModel = DEFAULT_MODEL,
) -> DataFrame:
    """One live run: open it in the ledger, fetch and land responses, ingest them.

    The horizon is checked before anything else, then the dimension is reseeded if
    a ``seed`` is given. The run is opened as ``running`` with the list of locations
    it requests, by which :func:`live_ingest_job` can finish it if it is stopped; prices for its request window and one forecast per active
    location are fetched on the executors and landed (failed attempts too);
    then :func:`ingest_job` validates, prices and stages the rows and closes
    the run as ``success`` or ``error``. Returns the ingest stats. If a location
    does not answer, the prices are not JSON or a step raises, nothing is staged,
    the run is closed as ``error`` with the reason, and the exception goes on.
    """
    days = model.default_days if forecast_days is None else forecast_days
    if not isinstance(days, int) or not model.min_days <= days <= model.max_days:
        raise InvalidHorizon(f"forecast_days must be an integer in {model.min_days}-{model.max_days}, got {days!r}")
    spark = wh.spark
    dim = wh.read("dim_location") if seed is None else refresh_dimension_job(wh, seed)[0]
    dimension.require_active(dim)
    opened = spark.createDataFrame(
        [(run_id, started_at, source_name, days, "running", None, started_at)], schemas.RUN_LEDGER
    )
    requested = dimension.active_locations(dim).select(F.lit(run_id).alias("run_id"), "location_id", F.lit(started_at).alias("requested_at"))
    wh.commit([("run_ledger", wh.stage("run_ledger", opened), "append", None), ("run_locations", wh.stage("run_locations", requested), "append", None)])
    try:
        windows = runs.request_windows(opened, model).where(F.col("valid"))
        prices = fetch.fetch_prices(windows, transport, price_policy).select(*columns(schemas.PRICE_PAYLOADS))
        forecasts = fetch.fetch_forecasts(dimension.active_locations(dim), days, transport, forecast_policy).select(
            F.lit(run_id).alias("run_id"), "location_id", "attempt", "fetched_at", "http_status", "source_url", "payload"
        )
        wh.commit([
            ("price_payloads", wh.stage("price_payloads", prices), "append", None),
            ("forecast_payloads", wh.stage("forecast_payloads", forecasts), "append", None),
        ])
        landed_f = wh.read("forecast_payloads").where(F.col("run_id") == F.lit(run_id))
        landed_p = wh.read("price_payloads").where(F.col("run_id") == F.lit(run_id))
        _require_answers(dimension.active_locations(dim), landed_f, landed_p)
        stats, _ = ingest_job(wh, landed_f, landed_p, source_tz=source_tz, model=model)
    except Exception as exc:
        _close_as_error(wh, opened, exc)
        raise
    return stats


class IncompleteRun(RuntimeError):
    """Raised when a live run lacks an answer, before anything is staged."""


def _require_answers(requested: DataFrame, forecasts: DataFrame, prices: DataFrame) -> None:
    """Fail unless every requested location answered and the price response is JSON."""
    answered = forecasts.where("http_status = 200").select("location_id")
    silent = requested.join(answered, "location_id", "left_anti")
    missing = silent.agg(F.count("*"), F.min("location_id")).first()
    if missing[0]:
        raise IncompleteRun(f"{missing[0]} locations did not answer, the first is {missing[1]}")
    if prices.where(F.json_object_keys("payload").isNotNull()).isEmpty():
        raise IncompleteRun("the price response is not a JSON object")


# ---- prices published later ---------------------------------------------------------------


def backfill_prices_job(wh: Warehouse) -> DataFrame:
    """Load staged hours again with prices that other runs know by now; returns the priced keys.

    The rows are appended to the load log above everything already logged, so
    they win; run again, the job finds nothing.
    """
    path = scratch_path(wh.spark, "found-prices")
    history.backfill_prices(staging.upsert_staging(wh.read("weather_hourly_raw"))).write.parquet(path)
    found = wh.spark.read.parquet(path)
    wh.append_log_rows("weather_hourly_raw", found.withColumn("load_seq", F.lit(wh.max_seq("weather_hourly_raw") + 1) + F.monotonically_increasing_id()), "load_seq")
    return found.select("run_id", "location_id", "forecast_time", "price_eur_mwh", "price_run_id")


def repair_price_shift_job(wh: Warehouse) -> DataFrame:
    """Write every scored hour's corrected price beside its stored one; returns what each day's costs become."""
    corrected = history.corrected_prices(current_staging(wh).read(), wh.read("dim_location"))
    wh.replace({"corrected_prices": corrected})
    return history.repaired_costs(wh.read("corrected_prices"))


# ---- alerts ------------------------------------------------------------------------------


def energy_alerts_job(wh: Warehouse, price_limit: float = alerts.PRICE_LIMIT) -> DataFrame:
    """Append alerts that are not in the alert log yet; returns the new ones.

    Only runs that succeeded since the last call are judged, and only their rows read.
    """
    status = runs.run_status(wh.read("run_ledger")).where("status = 'success'")
    judged = wh.read("alerted_runs")
    now_judged = wh.stage("alerted_runs", status.join(judged, "run_id", "left_anti"))
    forecasts = current_staging(wh).read(None if wh.latest("alerted_runs") is None else run_ids(wh.spark.read.parquet(now_judged)))
    found = alerts.energy_alerts(forecasts, status, wh.read("dim_location"), price_limit)
    path = wh.stage("energy_alerts", found.join(wh.read("energy_alerts"), alerts.KEY, "left_anti"))
    wh.commit([("energy_alerts", path, "append", None), ("alerted_runs", now_judged, "append", None)])
    return wh.spark.read.schema(schemas.ENERGY_ALERTS).parquet(path)


# ---- marts -------------------------------------------------------------------------------


def current_staging(wh: Warehouse) -> RunTable:
    """The stored current staging table, brought up to date with the load log.

    The first call reduces the whole log. After it, only runs with rows logged since the last call are
    reduced again, from the log, and overwritten; a job that dies meanwhile has not
    moved the mark in the commit log, so the next one does the same runs anew.
    """
    last, logged = wh.latest("staging"), wh.max_seq("weather_hourly_raw")
    table = RunTable(wh.spark, last["path"] if last else wh.new_path("staging"), STAGING)
    if last is None or last["max_seq"] < logged:
        log_rows = wh.read("weather_hourly_raw")
        touched = run_ids(log_rows if last is None else log_rows.where(F.col("load_seq") > last["max_seq"]))
        changed = log_rows if last is None else of_runs(log_rows, touched)
        table.replace(staging.upsert_staging(changed, rows=changed.count()), touched)
        wh.commit([("staging", table.path, "replace", logged)])
    return table


def _stage_mart(wh: Warehouse, table: str, rows: DataFrame, not_null: list[str], **counts: Column) -> tuple[str, dict[str, int]]:
    """Write a mart, not yet visible; returns its path and its numbers of rows and of NULLs by column."""
    observed = Observation()
    nulls = {c: F.count_if(F.col(c).isNull()) for c in not_null}
    path = wh.stage(table, rows, ["run_id", "location_id"], observed, {"rows": F.count("*"), **nulls, **counts})
    return path, observed.get


def rebuild_marts_job(wh: Warehouse, seed: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Reseed the dimension, then rebuild fact, hourly and daily for every staged run.

    The three tables (and the quarantine of rows that cannot enter them) are
    validated while still invisible and switched together in one commit. NULLs are
    counted as the rows are written. Keys are checked in the fact alone: hourly
    has one row for each fact row with a temperature, which its row count shows,
    and the days are groups of those.
    """
    dim, _ = refresh_dimension_job(wh, seed)
    current = current_staging(wh).read()
    spark = wh.spark
    key = ["run_id", "location_id", "forecast_time"]
    fact_path, in_fact = _stage_mart(
        wh, "fact_weather_forecast", marts.build_fact(current, dim), [*key, "forecast_date"], with_temperature=F.count("temperature_c")
    )
    fact = spark.read.parquet(fact_path)
    hourly_path, in_hourly = _stage_mart(
        wh, "hourly_weather_score", marts.hourly_weather_score(fact, dim, model), [*key, "temperature_c", "estimated_inside_temp_c"]
    )
    hourly = spark.read.parquet(hourly_path)
    daily_path, in_daily = _stage_mart(wh, "daily_weather_summary", marts.daily_from_hourly(hourly, model), ["run_id", "location_id", "forecast_date"])
    quarantine_path = wh.stage("quarantine", staging.set_aside(current, dim))
    problems = {
        f"{mart} not_null:{column}": n
        for mart, counts in (("fact", in_fact), ("hourly", in_hourly), ("daily", in_daily))
        for column, n in counts.items()
        if n and column not in ("rows", "with_temperature")
    }
    repeated = fact.select(*key).repartition(*staging.PLACE).groupBy(*key).count().where("count > 1").count()
    if repeated:
        problems["fact primary_key"] = repeated
    if in_hourly["rows"] != in_fact["with_temperature"]:
        problems["hourly rows off"] = in_hourly["rows"] - in_fact["with_temperature"]
    if problems:
        raise ConstraintViolation(f"marts not replaced: {problems}")
    wh.commit([
        ("fact_weather_forecast", fact_path, "replace", None),
        ("hourly_weather_score", hourly_path, "replace", None),
        ("daily_weather_summary", daily_path, "replace", None),
        ("quarantine", quarantine_path, "replace", None),
    ])
    return wh.read("daily_weather_summary")


# ---- checks ---------------------------------------------------------------------------------


def _latest(df: DataFrame, run_id: str | None) -> DataFrame:
    return df.where(F.col("run_id") == F.lit(run_id)) if run_id is not None else df.where(F.lit(False))


def quality_job(
    wh: Warehouse, as_of: str = DEFAULT_AS_OF, enforce: bool = True, model: CostModel = DEFAULT_MODEL
) -> DataFrame:
    """Run the fourteen checks on the stored tables, replace the stored results, gate.

    Raises :class:`~thermocost.operators.quality.QualityGateFailed` when
    ``enforce`` and any check failed (after the results are stored).
    """
    run_id = runs.latest_run_id(runs.run_status(wh.read("run_ledger")))
    latest_staging = current_staging(wh).read([] if run_id is None else [run_id])
    results = quality.quality_suite(
        wh.read("dim_location"),
        latest_staging,
        _latest(wh.read("fact_weather_forecast"), run_id),
        _latest(wh.read("hourly_weather_score"), run_id),
        _latest(wh.read("daily_weather_summary"), run_id),
        as_of,
        model,
    )
    return store_quality_results(wh, results, enforce)


def store_quality_results(wh: Warehouse, results: DataFrame, enforce: bool = True) -> DataFrame:
    """Replace the stored check results (no history), then apply the gate."""
    wh.replace({"test_results": results})
    stored = wh.read("test_results")
    if enforce:
        quality.enforce_gate(stored)
    return stored


# ---- reset ------------------------------------------------------------------------------------


def reset_job(wh: Warehouse, seed: DataFrame) -> DataFrame:
    """Empty the data tables (schemas kept) and reseed the dimension, all in one commit."""
    emptied = ["weather_hourly_raw", "run_ledger", "test_results", *MART_TABLES]
    tables = {name: wh.spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in emptied}
    tables["dim_location"] = dimension.refresh_dimension(wh.read("dim_location"), seed)
    current = RunTable(wh.spark, wh.new_path("staging"), STAGING)
    current.replace(wh.spark.createDataFrame([], STAGING), [])
    wh.commit([*((name, wh.stage(name, rows), "replace", 0) for name, rows in tables.items()), ("staging", current.path, "replace", 0)])
    return wh.read("dim_location")


# ---- whole pipeline -------------------------------------------------------------------------------


@dataclass
class StageOutcome:
    stage: str
    status: str
    detail: str


def run_all_job(
    wh: Warehouse,
    inputs: Inputs,
    as_of: str = DEFAULT_AS_OF,
    logged_at: datetime | None = None,
    model: CostModel = DEFAULT_MODEL,
) -> list[StageOutcome]:
    """Ingest, rebuild, check, in order; stop at the first stage that fails."""
    outcomes: list[StageOutcome] = []
    stages = [
        ("ingest", lambda: ingest_job(wh, inputs.forecast_payloads, inputs.price_payloads, logged_at, model=model)),
        ("transform", lambda: rebuild_marts_job(wh, inputs.location_seed, model)),
        ("test", lambda: quality_job(wh, as_of, enforce=True, model=model)),
    ]
    for name, step in stages:
        try:
            step()
        except Exception as exc:
            outcomes.append(StageOutcome(name, "failed", f"{type(exc).__name__}: {exc}"))
            break
        outcomes.append(StageOutcome(name, "ok", ""))
    return outcomes


# ---- (spark, root) entry points -------------------------------------------------------------------


def dimension_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A fresh warehouse with the location dimension alone; the load log is not read."""
    wh = Warehouse(spark, scratch_path(spark, label))
    wh.link("dim_location", table_path(root, "dim_location"))
    return wh


def new_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A fresh warehouse under the checkpoint folder, with the inputs linked in."""
    wh = Warehouse(spark, scratch_path(spark, label))
    log_top = Inputs(spark, root).weather_hourly_raw.agg(F.max("load_seq")).first()[0]
    wh.commit([
        ("weather_hourly_raw", table_path(root, "weather_hourly_raw"), "replace", log_top or 0),
        ("run_ledger", table_path(root, "run_ledger"), "replace", None),
        ("dim_location", table_path(root, "dim_location"), "replace", None),
    ])
    return wh


def upsert_staging(spark: SparkSession, root: str) -> DataFrame:
    """Write current staging, one row per run, location and hour of the load log, and return it."""
    return current_staging(new_warehouse(spark, root, "staging")).read()


def refresh_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Reseed the dimension from the seed table and return the written dimension."""
    wh = dimension_warehouse(spark, root, "refresh-dimension")
    dim, _ = refresh_dimension_job(wh, Inputs(spark, root).location_seed)
    return dim


def reset_tables(spark: SparkSession, root: str) -> DataFrame:
    """Reset a warehouse built on ``root`` and return the reseeded dimension."""
    wh = dimension_warehouse(spark, root, "reset")
    return reset_job(wh, Inputs(spark, root).location_seed)


def rebuild_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the marts from the load log and the reseeded dimension; returns daily."""
    wh = new_warehouse(spark, root, "rebuild-marts")
    return rebuild_marts_job(wh, Inputs(spark, root).location_seed)


def ingest_new_runs(spark: SparkSession, root: str, source_tz: str = "UTC") -> DataFrame:
    """Ingest the landed responses of open runs; returns the rows staged by this ingest."""
    wh = new_warehouse(spark, root, "ingest")
    t = Inputs(spark, root)
    _, rows_path = ingest_job(wh, t.forecast_payloads, t.price_payloads, source_tz=source_tz)
    return spark.read.schema(schemas.WEATHER_HOURLY_RAW).parquet(rows_path).select(*columns(STAGING))


def backfill_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price the staged hours whose price was published after their run; returns the priced keys."""
    return backfill_prices_job(new_warehouse(spark, root, "backfill-prices"))


def repair_price_shift(spark: SparkSession, root: str) -> DataFrame:
    """Correct prices that were attached with local times read as UTC; the costs of each day before and after."""
    return repair_price_shift_job(new_warehouse(spark, root, "price-shift"))


def energy_alerts(spark: SparkSession, root: str, price_limit_eur_mwh: float = alerts.PRICE_LIMIT) -> DataFrame:
    """Alerts about forecast days with a high energy need or high prices in hours that need energy."""
    return energy_alerts_job(new_warehouse(spark, root, "alerts"), price_limit_eur_mwh)


def live_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Take each open run through the live job from its landed responses; one row per run with its outcome."""
    t = Inputs(spark, root)
    return live_ingest_job(new_warehouse(spark, root, "live-ingest"), t.location_seed, t.run_locations, t.forecast_payloads, t.price_payloads)


def estimate_unpublished_prices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated prices of forecast hours past the published ones; logs how far such estimates were off."""
    t = Inputs(spark, root)
    path, hours_path = scratch_path(spark, "price-estimates"), scratch_path(spark, "known-hours")
    # The log is reduced and meets its runs once; the steps that follow read these few columns.
    history.with_starts(staging.upsert_staging(t.weather_hourly_raw, ["run_id"]), runs.run_status(t.run_ledger)).write.parquet(hours_path)
    hours = spark.read.parquet(hours_path)
    history.estimate_unpublished_prices(hours, None).write.parquet(path)
    estimates = spark.read.parquet(path)
    errors = history.estimate_errors(estimates, hours).first()
    log.info("price estimates: %s", errors.asDict())
    return estimates.select("run_id", "forecast_time", "estimated_price_eur_mwh")


def quality_suite(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the fourteen checks on the latest run, store them, and return the stored rows.

    The checks read the latest-run views of ``root`` (the run filter reaches the
    staging scan, so only that run is reduced and scored). The gate is not
    enforced here so the results can be inspected; the command-line ``test``
    and ``run-all`` commands exit with failure instead.
    """
    from .context import JobContext

    ctx = JobContext(spark, root).keep_latest()
    results = quality.quality_suite(
        ctx.dim, ctx.latest_staging(), ctx.latest_fact(), ctx.latest_hourly(), ctx.latest_daily(), as_of
    )
    wh = Warehouse(spark, scratch_path(spark, "quality"))
    return store_quality_results(wh, results, enforce=False)


def run_all(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ingest, rebuild and check over ``root``; one row per stage that ran."""
    wh = new_warehouse(spark, root, "run-all")
    outcomes = run_all_job(wh, Inputs(spark, root), as_of)
    return spark.createDataFrame(
        [(i + 1, o.stage, o.status, o.detail) for i, o in enumerate(outcomes)],
        "step int, stage string, status string, detail string",
    )


def dashboard_snapshot(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The rows of the four dashboard inputs, all for one latest run.

    Each row names its input and carries the input's columns as JSON.
    """
    snap = load_dashboard(spark, root, as_of)
    inputs = {"hourly_report": snap.hourly, "daily_report": snap.daily, "latest_run": snap.run, "test_results": snap.checks}
    run_id = F.lit(snap.run_id).cast("string").alias("run_id")
    parts = [df.select(run_id, F.lit(name).alias("input"), F.to_json(F.struct("*")).alias("row")) for name, df in inputs.items()]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class DashboardSnapshot:
    run_id: str | None
    hourly: DataFrame
    daily: DataFrame
    run: DataFrame
    checks: DataFrame


def load_dashboard(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DashboardSnapshot:
    from .context import JobContext

    ctx = JobContext(spark, root).keep_latest()
    rid = ctx.latest_run_id
    run = _latest(ctx.run_status, rid)
    checks = quality.quality_suite(
        ctx.dim, ctx.latest_staging(), ctx.latest_fact(), ctx.latest_hourly(), ctx.latest_daily(), as_of
    )
    return DashboardSnapshot(rid, reports.hourly_report(ctx.latest_hourly(), ctx.dim), reports.daily_report(ctx.latest_daily()), run, checks)


def _landed(responses: DataFrame, label: str) -> DataFrame:
    """Write responses before anyone reads them, so that each is requested once."""
    path = scratch_path(responses.sparkSession, label)
    responses.write.parquet(path)
    return responses.sparkSession.read.parquet(path)


def fetch_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Fetch and land a forecast for every active location; returns the landed responses."""
    dim = Inputs(spark, root).dim_location
    return _landed(fetch.fetch_forecasts(dimension.active_locations(dim), forecast_days=DEFAULT_MODEL.default_days), "forecasts")


def fetch_prices(spark: SparkSession, root: str) -> DataFrame:
    """Fetch and land day-ahead prices for every valid request window; returns the landed responses."""
    windows = runs.request_windows(Inputs(spark, root).run_ledger).where(F.col("valid"))
    return _landed(fetch.fetch_prices(windows), "prices")
