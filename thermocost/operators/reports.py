"""Dashboard reports over the latest successful run.

Inputs are the latest-run views (hourly, daily) and the dimension. Ranks over
a whole result use ``with_position`` and ranks that restart per day use
``with_group_position``, so no report sorts a whole result or a whole day in a
single task; only the two-row pairs of the price comparison use a window.
Report parameters (location names, a date, a detail location) are plain values;
their data-derived defaults are bounded scalars, never collected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    ACTIVITY_HEATING,
    ACTIVITY_VENTILATION,
    COST_RULE_BASED,
    COST_SAVINGS,
    DEFAULT_MODEL,
    PRICE_ACTION_HOURS,
    PRICE_DAY_AVERAGE,
    CostModel,
)
from ..functions import expressions as X
from ..functions.ordering import with_group_position, with_position

HOURLY_REPORT_COLUMNS = [
    "position",
    "location_id",
    "location_name",
    "county",
    "display_order",
    "forecast_time",
    "forecast_date",
    "forecast_hour",
    "temperature_c",
    "estimated_inside_temp_c",
    "price_eur_mwh",
    "action_needed",
    "combined_score",
    "suitability_label",
    "main_reason",
]

DAILY_REPORT_COLUMNS = [
    "position",
    "location_name",
    "forecast_date",
    "heating_hours",
    "ventilation_hours",
    "avg_price_eur_mwh",
    "rule_based_cost_eur",
    "avg_price_cost_eur",
    "estimated_savings_eur",
    "weather_risk_level",
]


def _dim_attributes(dim: DataFrame) -> DataFrame:
    return dim.select("location_id", "county", "display_order")


def hourly_report(latest_hourly: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest hourly scores with county and display order, in display order and time."""
    joined = latest_hourly.join(_dim_attributes(dim), "location_id")
    ranked = with_position(joined, [F.col("display_order"), F.col("forecast_time"), F.col("location_id")])
    return ranked.select(*HOURLY_REPORT_COLUMNS)


def daily_report(latest_daily: DataFrame) -> DataFrame:
    """Nine daily columns by location name and date."""
    ranked = with_position(latest_daily, [F.col("location_name"), F.col("forecast_date"), F.col("location_id")])
    return ranked.select(*DAILY_REPORT_COLUMNS)


def report_types(latest_hourly: DataFrame) -> DataFrame:
    """Weekday letter and day-month label of each hour, e.g. ``E 01.06``."""
    label = F.concat_ws(" ", X.weekday_letter(F.col("forecast_time")), F.date_format("forecast_time", "dd.MM"))
    return latest_hourly.select("run_id", "location_id", "forecast_time", label.alias("forecast_date_label"))


# ---- selection -------------------------------------------------------------------
#
# Parameters default to values derived from the data. A default is a bounded
# scalar (at most five names, one date, one name) read from a one-row or
# top-five result; the rows themselves never leave the executors.


def location_options(latest_hourly: DataFrame, dim: DataFrame, preferred: list[str] | None = None) -> DataFrame:
    """Selectable names in display order; ``is_default`` marks the default choice.

    The preferred names present are the default; without any, the first five.
    """
    options = (
        latest_hourly.select("location_id", "location_name")
        .join(_dim_attributes(dim), "location_id")
        .select("location_name", "display_order")
        .distinct()
    )
    ranked = with_position(options, [F.col("display_order"), F.col("location_name")])
    preferred = list(preferred or [])
    present = bool(preferred) and ranked.where(F.col("location_name").isin(preferred)).limit(1).count() > 0
    flag = F.col("location_name").isin(preferred) if present else F.col("position") <= 5
    return ranked.select("position", "location_name", "display_order", flag.alias("is_default"))


def default_names(options: DataFrame) -> list[str]:
    """The default selection of names, in option order (bounded: preferred or five)."""
    rows = options.where(F.col("is_default")).orderBy("position").select("location_name").collect()
    return [r["location_name"] for r in rows]


def _selected(latest_daily: DataFrame, names: list[str]) -> DataFrame:
    return latest_daily.where(F.col("location_name").isin(list(names))) if names else latest_daily.where(F.lit(False))


def available_dates(latest_daily: DataFrame, names: list[str]) -> DataFrame:
    """Sorted distinct dates of the selected names, with a ``dd.MM.yyyy`` label."""
    dates = _selected(latest_daily, names).select("forecast_date").distinct()
    ranked = with_position(dates, [F.col("forecast_date")])
    return ranked.select("position", "forecast_date", F.date_format("forecast_date", "dd.MM.yyyy").alias("date_text"))


def default_date(latest_daily: DataFrame, names: list[str]):
    """The earliest date among the selected names (``None`` when there is none)."""
    return _selected(latest_daily, names).agg(F.min("forecast_date").alias("d")).first()["d"]


def select_slice(
    latest_daily: DataFrame,
    names: list[str],
    date=None,
    detail: str | None = None,
) -> DataFrame:
    """Daily rows of the selected names on one date, flagging the detail location."""
    if date is None:
        date = default_date(latest_daily, names)
    if detail is None:
        detail = names[0] if names else None
    rows = _selected(latest_daily, names)
    rows = rows.where(F.col("forecast_date") == F.lit(date).cast("date")) if date is not None else rows.where(F.lit(False))
    is_detail = (F.col("location_name") == F.lit(detail)) if detail is not None else F.lit(False)
    return rows.select("location_id", "location_name", "forecast_date", F.coalesce(is_detail, F.lit(False)).alias("is_detail"))


def temperature_profile(
    latest_hourly: DataFrame,
    name: str | None,
    date,
    model: CostModel = DEFAULT_MODEL,
) -> DataFrame:
    """Outside and inside series of one location name and day with the two limits."""
    if name is None or date is None:
        rows = latest_hourly.where(F.lit(False))
    else:
        rows = latest_hourly.where(
            (F.col("location_name") == F.lit(name)) & (F.col("forecast_date") == F.lit(date).cast("date"))
        )
    ranked = with_position(rows, [F.col("forecast_time"), F.col("location_id")])
    return ranked.select(
        "position",
        "location_id",
        "forecast_time",
        "temperature_c",
        "estimated_inside_temp_c",
        F.lit(model.heat_below_c).cast("int").alias("heat_limit_c"),
        F.lit(model.vent_above_c).cast("int").alias("vent_limit_c"),
    )


# ---- KPIs ------------------------------------------------------------------------


def action_price_daily(latest_hourly: DataFrame) -> DataFrame:
    """Unrounded mean price of action hours per location name and day."""
    return (
        latest_hourly.where(X.is_action(F.col("action_needed")))
        .groupBy("location_name", "forecast_date")
        .agg((F.sum("price_eur_mwh").cast("double") / F.count("price_eur_mwh")).alias("avg_action_price_eur_mwh"))
    )


DAILY_WITH_ACTION_COLUMNS = [
    "location_id",
    "location_name",
    "forecast_date",
    "heating_hours",
    "ventilation_hours",
    "avg_price_eur_mwh",
    "rule_based_cost_eur",
    "avg_price_cost_eur",
    "estimated_savings_eur",
    "weather_risk_level",
    "avg_action_price_eur_mwh",
]


def daily_with_action_price(latest_daily: DataFrame, action_price: DataFrame) -> DataFrame:
    """Each daily row with the action-hour mean price of its name and day (NULL if none)."""
    return latest_daily.join(action_price, ["location_name", "forecast_date"], "left").select(
        *DAILY_WITH_ACTION_COLUMNS
    )


def with_kwh_prices(daily_action: DataFrame) -> DataFrame:
    """Add day and action-hour mean prices in EUR/kWh (doubles, unrounded)."""
    return daily_action.withColumns(
        {
            "avg_price_eur_kwh": F.col("avg_price_eur_mwh").cast("double") / 1000,
            "avg_action_price_eur_kwh": F.col("avg_action_price_eur_mwh") / 1000,
        }
    )


def daily_prices_kwh(daily_action: DataFrame) -> DataFrame:
    return with_kwh_prices(daily_action).select(
        "location_name", "forecast_date", "avg_price_eur_kwh", "avg_action_price_eur_kwh"
    )


def kpi_summary(daily_action: DataFrame) -> DataFrame:
    """The three KPIs per location name and day."""
    rows = with_kwh_prices(daily_action)
    kpi = rows.groupBy("location_name", "forecast_date").agg(
        F.sum(F.col("heating_hours").cast("bigint")).alias("heating_hours"),
        F.sum(F.col("ventilation_hours").cast("bigint")).alias("ventilation_hours"),
        F.avg("avg_action_price_eur_kwh").alias("avg_action_price_eur_kwh"),
        F.avg("avg_price_eur_kwh").alias("avg_day_price_eur_kwh"),
        F.sum("rule_based_cost_eur").cast("decimal(20,2)").alias("rule_based_cost_eur"),
        F.sum("avg_price_cost_eur").cast("decimal(20,2)").alias("continuous_cost_eur"),
        F.sum("estimated_savings_eur").cast("decimal(20,2)").alias("estimated_savings_eur"),
    )
    total = F.col("heating_hours") + F.col("ventilation_hours")
    return kpi.select(
        "location_name",
        "forecast_date",
        "heating_hours",
        "ventilation_hours",
        total.alias("total_hours"),
        "avg_action_price_eur_kwh",
        "avg_day_price_eur_kwh",
        "rule_based_cost_eur",
        "continuous_cost_eur",
        "estimated_savings_eur",
        (total > 0).alias("action_needed"),
    )


def price_comparison(kpi: DataFrame) -> DataFrame:
    """Action-hour price against the day average as long rows, dearest first."""
    action = kpi.where(F.col("avg_action_price_eur_kwh").isNotNull()).select(
        "location_name",
        "forecast_date",
        F.lit(PRICE_ACTION_HOURS).alias("price_label"),
        F.col("avg_action_price_eur_kwh").alias("eur_kwh"),
        F.lit(1).alias("_tie"),
    )
    day = kpi.select(
        "location_name",
        "forecast_date",
        F.lit(PRICE_DAY_AVERAGE).alias("price_label"),
        F.col("avg_day_price_eur_kwh").alias("eur_kwh"),
        F.lit(0).alias("_tie"),
    )
    pair = Window.partitionBy("location_name", "forecast_date").orderBy(
        F.col("eur_kwh").desc_nulls_last(), F.col("_tie")
    )
    return action.unionByName(day).select(
        "location_name", "forecast_date", "price_label", "eur_kwh", F.row_number().over(pair).cast("int").alias("rank")
    )


def _on_date(latest_daily: DataFrame, date: str | None) -> DataFrame:
    return latest_daily if date is None else latest_daily.where(F.col("forecast_date") == F.lit(date).cast("date"))


def activity_hours_long(latest_daily: DataFrame, date: str | None = None) -> DataFrame:
    """Heating and ventilation hours as two labelled rows per daily row."""
    rows = _on_date(latest_daily, date)
    long = rows.select(
        "location_id",
        "location_name",
        "forecast_date",
        F.date_format("forecast_date", "dd.MM").alias("date_label"),
        F.explode(
            F.array(
                F.struct(F.lit(ACTIVITY_HEATING).alias("activity"), F.col("heating_hours").alias("hours")),
                F.struct(F.lit(ACTIVITY_VENTILATION).alias("activity"), F.col("ventilation_hours").alias("hours")),
            )
        ).alias("a"),
    ).select("location_id", "location_name", "forecast_date", "date_label", "a.activity", "a.hours")
    totals = long.groupBy("location_name").agg(F.sum("hours").alias("_total"))
    ranked = with_position(totals, [F.col("_total").desc(), F.col("location_name")], "location_rank")
    return long.join(ranked.select("location_name", "location_rank"), "location_name").select(
        "location_id", "location_name", "forecast_date", "date_label", "activity", F.col("hours").cast("int"),
        "location_rank",
    )


def cost_breakdown(latest_daily: DataFrame) -> DataFrame:
    """Rule-based cost and savings as two rows per daily row (they add up to the continuous cost)."""
    return latest_daily.select(
        "location_id",
        "location_name",
        "forecast_date",
        F.date_format("forecast_date", "dd.MM").alias("date_label"),
        F.explode(
            F.array(
                F.struct(F.lit(COST_RULE_BASED).alias("part"), F.col("rule_based_cost_eur").alias("euro")),
                F.struct(F.lit(COST_SAVINGS).alias("part"), F.col("estimated_savings_eur").alias("euro")),
            )
        ).alias("c"),
    ).select("location_id", "location_name", "forecast_date", "date_label", "c.part", "c.euro")


def location_activity_ranking(latest_daily: DataFrame) -> DataFrame:
    """Location names by total action hours within each day, most first."""
    totals = latest_daily.groupBy("forecast_date", "location_name").agg(
        F.sum((F.col("heating_hours") + F.col("ventilation_hours")).cast("bigint")).alias("activity_hours")
    )
    ranked = with_group_position(totals, ["forecast_date"], [F.col("activity_hours").desc(), F.col("location_name")])
    return ranked.select("forecast_date", "location_name", "activity_hours", "rank")


def savings_table(latest_daily: DataFrame) -> DataFrame:
    """Daily cost and savings table, locations ranked by savings within each day."""
    rows = latest_daily.select(
        "location_id",
        "location_name",
        "forecast_date",
        F.date_format("forecast_date", "dd.MM.yyyy").alias("date_text"),
        (F.col("heating_hours") + F.col("ventilation_hours")).cast("int").alias("activity_hours"),
        "heating_hours",
        "ventilation_hours",
        "rule_based_cost_eur",
        "estimated_savings_eur",
        "avg_price_cost_eur",
        (F.col("avg_price_eur_mwh").cast("double") / 1000).alias("avg_price_eur_kwh"),
        "weather_risk_level",
    )
    order = [F.col("estimated_savings_eur").desc_nulls_last(), F.col("location_name"), F.col("location_id")]
    return with_group_position(rows, ["forecast_date"], order)
