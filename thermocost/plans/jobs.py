"""Query-level jobs: each reads the tables under ``root`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They compose the
operators; none of them collects rows (the only values read back to the Spark driver
are bounded scalars: the latest run id and report defaults). Jobs that write
tables live in :mod:`thermocost.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, DEFAULT_MODEL
from ..operators import dimension, history, ingest, marts, quality, reports, runs, scenario, staging
from ..sources import payloads
from ..sources.tables import Inputs
from .context import JobContext

# ---- staging, runs and marts ------------------------------------------------------


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Bring an older staging layout (no price, no URL) to the current schema."""
    older = Inputs(spark, root).weather_hourly_raw.drop("price_eur_mwh", "source_url")
    return staging.conform_schema(older)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL, key and foreign-key violations of the staging load log."""
    t = Inputs(spark, root)
    return staging.constraint_violations(t.weather_hourly_raw, t.run_ledger, t.dim_location)


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every run from the ledger's status writes."""
    return runs.run_status(Inputs(spark, root).run_ledger)


def latest_successful_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest successful run (zero or one row)."""
    return runs.latest_successful_run(runs.run_status(Inputs(spark, root).run_ledger))


def recent_runs(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest runs of any status."""
    return runs.recent_runs(runs.run_status(Inputs(spark, root).run_ledger), n)


def request_windows(spark: SparkSession, root: str) -> DataFrame:
    """Price request window of every run; horizons outside 1-16 days are rejected."""
    return runs.request_windows(Inputs(spark, root).run_ledger)


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """Forecast fact over all staged runs."""
    ctx = JobContext(spark, root)
    return marts.build_fact(ctx.staging(), ctx.dim)


def hourly_weather_score(spark: SparkSession, root: str) -> DataFrame:
    """Scored hours over all staged runs."""
    ctx = JobContext(spark, root)
    return marts.hourly_weather_score(marts.build_fact(ctx.staging(), ctx.dim), ctx.dim)


def hourly_energy(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based and continuous energy of every scored hour."""
    return marts.hourly_energy(hourly_weather_score(spark, root))


def daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary over all staged runs."""
    ctx = JobContext(spark, root)
    return marts.daily_weather_summary(ctx.staging(), ctx.dim)


def latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    return JobContext(spark, root).latest_fact()


def latest_hourly(spark: SparkSession, root: str) -> DataFrame:
    return JobContext(spark, root).latest_hourly()


def latest_daily(spark: SparkSession, root: str) -> DataFrame:
    return JobContext(spark, root).latest_daily()


def mart_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows overall and in the latest successful run, in one aggregation."""
    ctx = JobContext(spark, root)
    rid = ctx.latest_run_id
    in_latest = (F.col("run_id") == F.lit(rid)) if rid is not None else F.lit(False)
    return marts.scored_days(ctx.staging(), ctx.dim).agg(
        F.count(F.lit(1)).cast("bigint").alias("daily_rows"),
        F.count_if(in_latest).cast("bigint").alias("latest_daily_rows"),
    )


# ---- quality ----------------------------------------------------------------------


def _suite(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    ctx = JobContext(spark, root).keep_latest()
    return quality.quality_suite(
        ctx.dim, ctx.latest_staging(), ctx.latest_fact(), ctx.latest_hourly(), ctx.latest_daily(), as_of
    )


def quality_suite(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The fourteen check results (pure; the pipeline job stores and gates them)."""
    return _suite(spark, root, as_of)


def quality_gate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.quality_gate(_suite(spark, root, as_of))


def quality_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from ..functions.ordering import with_position

    results = _suite(spark, root, as_of)
    return with_position(results, [F.col("test_name")]).select(
        "position", "test_name", "status", "failed_rows", "message"
    )


def _check(name: str, rows: DataFrame) -> DataFrame:
    return quality.single_check(name, rows)


def dim_location_has_active_rows(spark: SparkSession, root: str) -> DataFrame:
    return _check("dim_location_has_active_rows", quality.dimension_checks(Inputs(spark, root).dim_location))


def active_locations_have_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return _check("active_locations_have_coordinates", quality.dimension_checks(Inputs(spark, root).dim_location))


def _staging_check(name: str, spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return _check(name, quality.staging_checks(JobContext(spark, root).latest_staging(), as_of))


def weather_raw_has_rows(spark: SparkSession, root: str) -> DataFrame:
    return _staging_check("weather_raw_has_rows", spark, root, DEFAULT_AS_OF)


def forecast_time_not_null(spark: SparkSession, root: str) -> DataFrame:
    return _staging_check("forecast_time_not_null", spark, root, DEFAULT_AS_OF)


def forecast_time_not_stale(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _staging_check("forecast_time_not_stale", spark, root, as_of)


def temperature_reasonable(spark: SparkSession, root: str) -> DataFrame:
    return _staging_check("temperature_reasonable", spark, root, DEFAULT_AS_OF)


def price_coverage_exists(spark: SparkSession, root: str) -> DataFrame:
    return _staging_check("price_coverage_exists", spark, root, DEFAULT_AS_OF)


def latest_run_has_active_locations(spark: SparkSession, root: str) -> DataFrame:
    ctx = JobContext(spark, root)
    return _check("latest_run_has_active_locations", quality.missing_location_check(ctx.dim, ctx.latest_staging()))


def unique_location_time_per_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = JobContext(spark, root)
    return _check("unique_location_time_per_run", quality.duplicate_key_check(ctx.latest_staging()))


def combined_score_range(spark: SparkSession, root: str) -> DataFrame:
    return _check("combined_score_range", quality.hourly_checks(JobContext(spark, root).latest_hourly()))


def action_and_label_consistent(spark: SparkSession, root: str) -> DataFrame:
    return _check("action_and_label_consistent", quality.hourly_checks(JobContext(spark, root).latest_hourly()))


def mart_hourly_score_has_rows(spark: SparkSession, root: str) -> DataFrame:
    return _check("mart_hourly_score_has_rows", quality.hourly_checks(JobContext(spark, root).latest_hourly()))


def mart_price_not_null(spark: SparkSession, root: str) -> DataFrame:
    return _check("mart_price_not_null", quality.fact_checks(JobContext(spark, root).latest_fact()))


def mart_daily_summary_has_rows(spark: SparkSession, root: str) -> DataFrame:
    return _check("mart_daily_summary_has_rows", quality.daily_checks(JobContext(spark, root).latest_daily()))


# ---- dashboard reports --------------------------------------------------------------


def hourly_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = JobContext(spark, root)
    return reports.hourly_report(ctx.latest_hourly(), ctx.dim)


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_report(JobContext(spark, root).latest_daily())


def report_types(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_types(JobContext(spark, root).latest_hourly())


def location_options(spark: SparkSession, root: str, preferred: list[str] | None = None) -> DataFrame:
    ctx = JobContext(spark, root)
    return reports.location_options(ctx.latest_hourly(), ctx.dim, preferred)


def _names(ctx: JobContext, names: list[str] | None) -> list[str]:
    if names is not None:
        return list(names)
    return reports.default_names(reports.location_options(ctx.latest_hourly(), ctx.dim))


def available_dates(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    ctx = JobContext(spark, root)
    return reports.available_dates(ctx.latest_daily(), _names(ctx, names))


def select_slice(
    spark: SparkSession, root: str, names: list[str] | None = None, date=None, detail: str | None = None
) -> DataFrame:
    ctx = JobContext(spark, root)
    return reports.select_slice(ctx.latest_daily(), _names(ctx, names), date, detail)


def temperature_profile(spark: SparkSession, root: str, name: str | None = None, date=None) -> DataFrame:
    ctx = JobContext(spark, root)
    defaults = _names(ctx, None)
    if name is None:
        name = defaults[0] if defaults else None
    if date is None:
        date = reports.default_date(ctx.latest_daily(), defaults)
    return reports.temperature_profile(ctx.latest_hourly(), name, date)


def action_price_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.action_price_daily(JobContext(spark, root).latest_hourly())


def _daily_action(ctx: JobContext) -> DataFrame:
    return reports.daily_with_action_price(ctx.latest_daily(), reports.action_price_daily(ctx.latest_hourly()))


def daily_with_action_price(spark: SparkSession, root: str) -> DataFrame:
    return _daily_action(JobContext(spark, root))


def daily_prices_kwh(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_prices_kwh(_daily_action(JobContext(spark, root)))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(_daily_action(JobContext(spark, root)))


def price_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_comparison(reports.kpi_summary(_daily_action(JobContext(spark, root))))


def activity_hours_long(spark: SparkSession, root: str, date=None) -> DataFrame:
    return reports.activity_hours_long(JobContext(spark, root).latest_daily(), date)


def cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_breakdown(JobContext(spark, root).latest_daily())


def location_activity_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.location_activity_ranking(JobContext(spark, root).latest_daily())


def savings_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.savings_table(JobContext(spark, root).latest_daily())


# ---- scenario ------------------------------------------------------------------------


def scenario_overlay(spark: SparkSession, root: str) -> DataFrame:
    ctx = JobContext(spark, root)
    t = ctx.inputs
    return scenario.scenario_overlay(ctx.latest_hourly(), t.hour_rules, t.price_bands, t.price_offsets)


def scenario_daily(spark: SparkSession, root: str) -> DataFrame:
    return scenario.scenario_daily(scenario_overlay(spark, root))


# ---- dimension -------------------------------------------------------------------------


def active_locations(spark: SparkSession, root: str) -> DataFrame:
    return dimension.active_locations(Inputs(spark, root).dim_location)


def upsert_dimension(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return dimension.upsert_dimension(t.dim_location, t.location_seed)


def deactivate_missing_locations(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return dimension.deactivate_missing(t.dim_location, t.location_seed)


def fill_dimension_defaults(spark: SparkSession, root: str) -> DataFrame:
    return dimension.fill_dimension_defaults(Inputs(spark, root).location_seed)


# ---- landed responses and ingest -----------------------------------------------------------


def validate_forecast_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.validate_forecast_payloads(Inputs(spark, root).forecast_payloads)


def explode_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return payloads.explode_forecasts(Inputs(spark, root).forecast_payloads)


def parse_prices(spark: SparkSession, root: str, area: str = DEFAULT_MODEL.price_area) -> DataFrame:
    return payloads.parse_prices(Inputs(spark, root).price_payloads, area)


def attach_prices(spark: SparkSession, root: str, source_tz: str = "UTC") -> DataFrame:
    t = Inputs(spark, root)
    return ingest.attach_prices(
        payloads.explode_forecasts(t.forecast_payloads), payloads.parse_prices(t.price_payloads), source_tz
    ).select("run_id", "location_id", "position", "forecast_time", "price_time_utc", "price_eur_mwh")


def _ingest_plan(spark: SparkSession, root: str, source_tz: str) -> ingest.IngestPlan:
    t = Inputs(spark, root)
    return ingest.IngestPlan(t.forecast_payloads, t.price_payloads, t.run_ledger, t.dim_location, source_tz)


def ingest_new_runs(spark: SparkSession, root: str, source_tz: str = "UTC") -> DataFrame:
    """Staged rows of the open runs that ingest successfully."""
    return _ingest_plan(spark, root, source_tz).rows


def ingest_stats(spark: SparkSession, root: str, source_tz: str = "UTC") -> DataFrame:
    return _ingest_plan(spark, root, source_tz).stats


def price_alignment_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return ingest.price_alignment_audit(t.forecast_payloads, t.price_payloads)


def run_location_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Requested locations of every run and whether their responses have arrived."""
    t = Inputs(spark, root)
    return runs.location_manifest(t.run_locations, t.forecast_payloads, t.price_payloads, t.weather_hourly_raw)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows that the mart rebuild sets aside, with the rules they break."""
    t = Inputs(spark, root)
    current = staging.upsert_staging(t.weather_hourly_raw, rows=t.weather_hourly_raw.count())
    return staging.set_aside(current, dimension.refresh_dimension(t.dim_location, t.location_seed))


# ---- history ---------------------------------------------------------------------------------


def monthly_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """What running cost by location and month over all successful runs, each hour counted once."""
    ctx = JobContext(spark, root)
    return history.monthly_cost_history(ctx.staging(together=["run_id"]), ctx.run_status, ctx.dim)


def equipment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Running periods of heating and ventilation of every run and location."""
    ctx = JobContext(spark, root)
    return marts.equipment_schedule(ctx.staging(), ctx.dim)


def heating_limit_costs(spark: SparkSession, root: str) -> DataFrame:
    """What heating would have cost each location over all successful runs at other minimum temperatures."""
    ctx = JobContext(spark, root)
    return history.heating_limit_costs(ctx.staging(together=["run_id"]), ctx.run_status, ctx.dim)


def cheapest_running_hours(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest hours of each day for the running hours that it needs."""
    ctx = JobContext(spark, root)
    return history.cheapest_running_hours(ctx.staging(), ctx.dim)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of earlier temperature forecasts by location and days ahead."""
    ctx = JobContext(spark, root)
    return history.forecast_accuracy(ctx.staging(together=["run_id"]), ctx.run_status)
