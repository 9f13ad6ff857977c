"""The three marts: forecast fact, hourly score and daily summary.

Plan shape for the daily summary over all runs: scan staging -> partial
aggregate on the natural key -> exchange -> final aggregate (current staging)
-> filter and score inside one code-generated stage -> partial aggregate per
(run, location, day) -> exchange -> final aggregate -> join to the location
dimension for the current name. The dimension join runs after the daily
aggregation, on about 1/24 of the rows, so the hour-grain part of the plan has
no join at all; the inner join also drops unknown locations, as the fact does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, RISK_HIGH, RISK_LOW, RISK_MODERATE, CostModel
from ..functions import expressions as X
from ..schemas import DAILY, FACT, HOURLY, columns


def _fact_rows(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("price_eur_mwh").isNotNull() & F.col("forecast_time").isNotNull()).select(
        "run_id",
        "location_id",
        "forecast_time",
        F.to_date("forecast_time").alias("forecast_date"),
        "temperature_c",
        "price_eur_mwh",
        "fetched_at",
    )


def build_fact(staging: DataFrame, dim: DataFrame) -> DataFrame:
    """Priced staging rows with a time and a known location, plus their local date.

    Every staged run is included whatever its ledger status.
    """
    known = dim.select("location_id").distinct()
    return _fact_rows(staging).join(known, "location_id", "left_semi").select(*columns(FACT))


def score_hours(fact: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Score fact rows that have a temperature (priced rows without one are set aside)."""
    inside = X.inside_temperature(F.col("temperature_c"), model)
    scored = fact.where(F.col("temperature_c").isNotNull()).select(
        "run_id",
        "location_id",
        "forecast_time",
        "forecast_date",
        F.hour("forecast_time").alias("forecast_hour"),
        "temperature_c",
        "price_eur_mwh",
        X.price_per_kwh(F.col("price_eur_mwh")).alias("price_eur_kwh"),
        inside.alias("estimated_inside_temp_c"),
        X.action_needed(inside, model).alias("action_needed"),
    )
    score = X.action_score(F.col("action_needed"), model)
    return scored.select(
        "*",
        score.alias("temperature_score"),
        score.alias("combined_score"),
        X.suitability_label(F.col("action_needed")).alias("suitability_label"),
        X.main_reason(F.col("action_needed")).alias("main_reason"),
    )


def location_names(dim: DataFrame) -> DataFrame:
    return dim.select("location_id", "location_name")


def hourly_weather_score(fact: DataFrame, dim: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Hourly score rows with the dimension's current location name."""
    return score_hours(fact, model).join(location_names(dim), "location_id").select(*columns(HOURLY))


def hourly_energy(hourly: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Rule-based energy runs only in action hours; continuous energy every hour."""
    return hourly.select(
        "run_id",
        "location_id",
        "forecast_time",
        "action_needed",
        F.when(X.is_action(F.col("action_needed")), F.lit(model.energy_kwh))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("rule_based_energy_kwh"),
        F.lit(model.energy_kwh).cast("int").alias("continuous_energy_kwh"),
        "price_eur_kwh",
    )


def equipment_schedule(current: DataFrame, dim: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Running periods of heating or ventilation for every run and location, with what is known of their cost.

    A period ends where the action changes or the next hour is missing; the hour
    that the local clock skips in spring isn't missing. Hours without a price count
    too. A run's horizon bounds the rows that are ordered together.
    """
    action = X.action_needed(X.inside_temperature(F.col("temperature_c"), model), model)
    hours = current.where("forecast_time is not null and temperature_c is not null").join(dim.select("location_id").distinct(), "location_id", "left_semi")
    hours = hours.select("run_id", "location_id", "forecast_time", "price_eur_mwh", action.alias("action_needed"))
    place = Window.partitionBy("run_id", "location_id").orderBy("forecast_time")
    before = F.lag("forecast_time").over(place)
    hour = F.expr("interval 1 hour")
    instant = X.local_to_instant(F.col("forecast_time"), model.forecast_tz)
    follows = (F.col("forecast_time") - hour <= before) | (instant - hour <= X.local_to_instant(before, model.forecast_tz))
    same = F.coalesce(follows & (F.lag("action_needed").over(place) == F.col("action_needed")), F.lit(False))
    periods = hours.withColumn("_starts", (~same).cast("int")).withColumn("_period", F.sum("_starts").over(place))
    cost = F.lit(model.energy_kwh) * X.price_per_kwh(F.col("price_eur_mwh"))
    return periods.where(X.is_action(F.col("action_needed"))).groupBy("run_id", "location_id", "_period").agg(
        F.min("forecast_time").alias("first_hour"),
        F.max("forecast_time").alias("last_hour"),
        F.first("action_needed").alias("action_needed"),
        F.count("*").cast("int").alias("hours"),
        F.count("price_eur_mwh").cast("int").alias("priced_hours"),
        X.round_to(F.coalesce(F.sum(cost), F.lit(0)), 2, 10).alias("known_cost_eur"),
    ).drop("_period")


def risk_level(action_hours, model: CostModel = DEFAULT_MODEL):
    return (
        F.when(action_hours >= model.high_demand_hours, F.lit(RISK_HIGH))
        .when(action_hours >= model.moderate_demand_hours, F.lit(RISK_MODERATE))
        .otherwise(F.lit(RISK_LOW))
    )


def summarise_days(scored: DataFrame, group: list[str], model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Daily aggregates of scored hours grouped by ``group`` (run, location, date...).

    Means and sums are exact decimals, then rounded half away from zero to
    cents; savings subtract the two already rounded costs.
    """
    action = X.is_action(F.col("action_needed"))
    kwh_cost = F.lit(model.energy_kwh) * F.col("price_eur_kwh")
    daily = scored.groupBy(*group).agg(
        F.count(F.lit(1)).cast("int").alias("forecast_hours"),
        X.round_to(F.avg("temperature_c"), 2, 6).alias("avg_temp_c"),
        F.max("temperature_c").cast("decimal(6,2)").alias("max_temp_c"),
        F.count_if(F.col("action_needed") == "heating").cast("int").alias("heating_hours"),
        F.count_if(F.col("action_needed") == "ventilation").cast("int").alias("ventilation_hours"),
        X.round_to(F.avg("price_eur_mwh"), 2, 10).alias("avg_price_eur_mwh"),
        X.round_to(F.coalesce(F.sum(F.when(action, kwh_cost)), F.lit(0)), 2, 10).alias("rule_based_cost_eur"),
        X.round_to(F.sum(kwh_cost), 2, 10).alias("avg_price_cost_eur"),
    )
    return daily.select(
        "*",
        (F.col("avg_price_cost_eur") - F.col("rule_based_cost_eur")).cast("decimal(10,2)").alias(
            "estimated_savings_eur"
        ),
        risk_level(F.col("heating_hours") + F.col("ventilation_hours"), model).alias("weather_risk_level"),
    )


def daily_weather_summary(staging: DataFrame, dim: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Daily summary per run, location and day from current staging.

    Equal to summarising ``hourly_weather_score`` by (run, location, name, day):
    the name is a function of the location id, so it is joined after the
    aggregation, and the inner join drops unknown locations like the fact does.
    """
    scored = score_hours(_fact_rows(staging), model)
    daily = summarise_days(scored, ["run_id", "location_id", "forecast_date"], model)
    return daily.join(location_names(dim), "location_id").select(*columns(DAILY))


def scored_days(staging: DataFrame, dim: DataFrame) -> DataFrame:
    """The keys of ``daily_weather_summary``, without its values: run_id, location_id, forecast_date."""
    days = _fact_rows(staging).where(F.col("temperature_c").isNotNull()).select("run_id", "location_id", "forecast_date").distinct()
    return days.join(dim.select("location_id"), "location_id").select("run_id", "location_id", "forecast_date")


def daily_from_hourly(hourly: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Daily summary of already scored hourly rows (name carried in the key)."""
    return summarise_days(
        hourly, ["run_id", "location_id", "location_name", "forecast_date"], model
    ).select(*columns(DAILY))
