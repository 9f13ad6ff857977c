"""The fourteen data-quality checks and the gate on their results.

Each check returns one row ``(test_name, status, failed_rows, message)``.
Existence checks report 0 or 1; the others count offending rows (or keys).
"Latest" inputs are the tables restricted to the latest successful run; they
are empty when no run succeeded.

The suite fuses the checks per input table: one aggregation pass over latest
staging answers five checks, one over latest hourly three, one over the
dimension two. Every branch is a global aggregate (partial per task, one row
to merge), so no branch collects rows anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ACTION_LABELS, DEFAULT_MODEL, CostModel
from ..functions import expressions as X

CHECK_NAMES = [
    "dim_location_has_active_rows",
    "active_locations_have_coordinates",
    "weather_raw_has_rows",
    "latest_run_has_active_locations",
    "forecast_time_not_null",
    "forecast_time_not_stale",
    "unique_location_time_per_run",
    "temperature_reasonable",
    "price_coverage_exists",
    "combined_score_range",
    "mart_price_not_null",
    "action_and_label_consistent",
    "mart_daily_summary_has_rows",
    "mart_hourly_score_has_rows",
]

MESSAGES = {
    "dim_location_has_active_rows": "The location dimension must have at least one active row.",
    "active_locations_have_coordinates": "Active locations need coordinates inside the valid box.",
    "weather_raw_has_rows": "The latest successful run must have staging rows.",
    "latest_run_has_active_locations": "Every active location needs rows in the latest run.",
    "forecast_time_not_null": "Staging rows of the latest run need a forecast time.",
    "forecast_time_not_stale": "The latest run must forecast at least one hour after the clock.",
    "unique_location_time_per_run": "A location and hour may occur once per run.",
    "temperature_reasonable": "Temperatures must be present and within the valid range.",
    "price_coverage_exists": "The latest run needs at least one priced hour.",
    "combined_score_range": "Scores must lie between 0 and 100.",
    "mart_price_not_null": "Fact rows of the latest run need a price.",
    "action_and_label_consistent": "Action and suitability label must form an allowed pair.",
    "mart_daily_summary_has_rows": "The latest run must have daily summary rows.",
    "mart_hourly_score_has_rows": "The latest run must have hourly score rows.",
}


def _rows(aggregated: DataFrame, names: list[str]) -> DataFrame:
    """Turn one aggregated row with a column per check into one row per check."""
    stack = ", ".join(f"'{n}', cast(`{n}` as int)" for n in names)
    return aggregated.selectExpr(f"stack({len(names)}, {stack}) as (test_name, failed_rows)")


def _finish(rows: DataFrame) -> DataFrame:
    messages = F.create_map(*[x for n in CHECK_NAMES for x in (F.lit(n), F.lit(MESSAGES[n]))])
    return rows.select(
        "test_name",
        X.check_status(F.col("failed_rows")).alias("status"),
        F.col("failed_rows").cast("int").alias("failed_rows"),
        F.element_at(messages, F.col("test_name")).alias("message"),
    )


def _exists_flag(count: Column) -> Column:
    return F.when(count == 0, 1).otherwise(0)


def _bad_coordinates(model: CostModel) -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        lat.isNull()
        | lon.isNull()
        | (lat < F.lit(model.lat_min))
        | (lat > F.lit(model.lat_max))
        | (lon < F.lit(model.lon_min))
        | (lon > F.lit(model.lon_max))
    )


def _bad_temperature(model: CostModel) -> Column:
    t = F.col("temperature_c")
    return t.isNull() | (t < F.lit(model.temp_min_c)) | (t > F.lit(model.temp_max_c))


def _label_mismatch() -> Column:
    ok = None
    for action, (label, _) in ACTION_LABELS.items():
        pair = (F.col("action_needed") == action) & (F.col("suitability_label") == label)
        ok = pair if ok is None else ok | pair
    return ~F.coalesce(ok, F.lit(False))


def _as_of_ntz(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


# ---- per-table check groups ----------------------------------------------------


def dimension_checks(dim: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    agg = dim.agg(
        _exists_flag(F.count_if(F.col("is_active"))).alias("dim_location_has_active_rows"),
        F.count_if(F.col("is_active") & _bad_coordinates(model)).alias("active_locations_have_coordinates"),
    )
    return _rows(agg, ["dim_location_has_active_rows", "active_locations_have_coordinates"])


STAGING_CHECKS = [
    "weather_raw_has_rows",
    "forecast_time_not_null",
    "forecast_time_not_stale",
    "temperature_reasonable",
    "price_coverage_exists",
]


def staging_checks(latest_staging: DataFrame, as_of: str, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    agg = latest_staging.agg(
        _exists_flag(F.count(F.lit(1))).alias("weather_raw_has_rows"),
        F.count_if(F.col("forecast_time").isNull()).alias("forecast_time_not_null"),
        _exists_flag(F.count_if(F.col("forecast_time") > _as_of_ntz(as_of))).alias("forecast_time_not_stale"),
        F.count_if(_bad_temperature(model)).alias("temperature_reasonable"),
        _exists_flag(F.count("price_eur_mwh")).alias("price_coverage_exists"),
    )
    return _rows(agg, STAGING_CHECKS)


def duplicate_key_check(latest_staging: DataFrame) -> DataFrame:
    """Keys (location, hour) held by more than one latest staging row."""
    dup = latest_staging.groupBy("location_id", "forecast_time").count().where(F.col("count") > 1)
    return _rows(dup.agg(F.count(F.lit(1)).alias("unique_location_time_per_run")), ["unique_location_time_per_run"])


def missing_location_check(dim: DataFrame, latest_staging: DataFrame) -> DataFrame:
    """Active location ids without a row in latest staging (anti join on distinct ids)."""
    active = dim.where(F.col("is_active")).select("location_id").distinct()
    present = latest_staging.select("location_id").distinct()
    missing = active.join(present, "location_id", "left_anti")
    return _rows(missing.agg(F.count(F.lit(1)).alias("latest_run_has_active_locations")), [
        "latest_run_has_active_locations"
    ])


HOURLY_CHECKS = ["combined_score_range", "action_and_label_consistent", "mart_hourly_score_has_rows"]


def hourly_checks(latest_hourly: DataFrame) -> DataFrame:
    score = F.col("combined_score")
    agg = latest_hourly.agg(
        F.count_if((score < 0) | (score > 100)).alias("combined_score_range"),
        F.count_if(_label_mismatch()).alias("action_and_label_consistent"),
        _exists_flag(F.count(F.lit(1))).alias("mart_hourly_score_has_rows"),
    )
    return _rows(agg, HOURLY_CHECKS)


def fact_checks(latest_fact: DataFrame) -> DataFrame:
    agg = latest_fact.agg(F.count_if(F.col("price_eur_mwh").isNull()).alias("mart_price_not_null"))
    return _rows(agg, ["mart_price_not_null"])


def daily_checks(latest_daily: DataFrame) -> DataFrame:
    agg = latest_daily.agg(_exists_flag(F.count(F.lit(1))).alias("mart_daily_summary_has_rows"))
    return _rows(agg, ["mart_daily_summary_has_rows"])


# ---- suite ----------------------------------------------------------------------


def quality_suite(
    dim: DataFrame,
    latest_staging: DataFrame,
    latest_fact: DataFrame,
    latest_hourly: DataFrame,
    latest_daily: DataFrame,
    as_of: str,
    model: CostModel = DEFAULT_MODEL,
) -> DataFrame:
    """All fourteen checks, one row each, stamped with ``test_run_at``.

    ``test_run_at`` is ``as_of`` (local wall clock) read in the forecast zone.
    """
    parts = [
        dimension_checks(dim, model),
        staging_checks(latest_staging, as_of, model),
        missing_location_check(dim, latest_staging),
        duplicate_key_check(latest_staging),
        hourly_checks(latest_hourly),
        fact_checks(latest_fact),
        daily_checks(latest_daily),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    stamp = X.local_to_instant(_as_of_ntz(as_of), model.forecast_tz).alias("test_run_at")
    return _finish(rows).select(stamp, "test_name", "status", "failed_rows", "message")


def single_check(name: str, rows: DataFrame) -> DataFrame:
    """The row of one named check from a group (``test_name, status, failed_rows``)."""
    return _finish(rows.where(F.col("test_name") == name)).select("test_name", "status", "failed_rows")


def quality_gate(results: DataFrame) -> DataFrame:
    """One row: checks failed, checks the report flags, and whether the run passes."""
    return results.agg(
        F.count_if(F.col("status") == "failed").cast("int").alias("failed_checks"),
        F.count_if((F.col("status") == "failed") | (F.col("failed_rows") > 0)).cast("int").alias("flagged_checks"),
    ).select("failed_checks", "flagged_checks", (F.col("failed_checks") == 0).alias("passed"))


class QualityGateFailed(RuntimeError):
    """Raised by a job whose quality gate did not pass."""


def enforce_gate(results: DataFrame) -> dict:
    """Evaluate the gate (one row) and raise when any check failed."""
    row = quality_gate(results).first()
    outcome = row.asDict()
    if not outcome["passed"]:
        raise QualityGateFailed(f"{outcome['failed_checks']} quality check(s) failed")
    return outcome
