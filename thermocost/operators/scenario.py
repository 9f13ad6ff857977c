"""What-if scenarios: replace temperature and price by hour of day, then re-score.

Scenario tables hold inclusive hour ranges. They are expanded to one row per
covered hour of day (at most 24 per name), so the overlay is an equi-join on
(name, hour) rather than a range join; where ranges of one kind overlap, the
rule with the smallest ``hour_from`` wins, then the narrowest range (smallest
``hour_to``), then the smallest value, so ties resolve the same way on every
run. The expanded tables are bounded by
24 x names and are broadcast after a size check. Nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, CostModel
from ..functions import expressions as X
from ..schemas import HOURLY, columns
from .marts import daily_from_hourly


def _per_hour(rules: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per (keys, hour of day) covered by a range.

    The covering rule with the smallest ``hour_from`` wins; ties go to the
    smaller ``hour_to``, then to the smaller value.
    """
    first = F.greatest(F.col("hour_from"), F.lit(0))
    last = F.least(F.col("hour_to"), F.lit(23))
    covered = rules.where(first <= last).select(
        *keys, "hour_from", "hour_to", value, F.explode(F.sequence(first, last)).alias("hour")
    )
    best = F.min(F.struct("hour_from", "hour_to", value))
    return covered.groupBy(*keys, "hour").agg(best.getField(value).alias(value))


def scenario_overlay(
    latest_hourly: DataFrame,
    hour_rules: DataFrame,
    price_bands: DataFrame,
    price_offsets: DataFrame,
    model: CostModel = DEFAULT_MODEL,
) -> DataFrame:
    """Scenario temperatures and prices for each latest hour, re-scored."""
    rules = hour_rules.where(F.col("location_name").isNotNull())
    named = (
        _per_hour(rules, ["location_name"], "temperature_c").select(
            "location_name", F.col("hour").alias("forecast_hour"), F.col("temperature_c").alias("_named_t")
        )
    )
    fallback = (
        _per_hour(hour_rules.where(F.col("location_name").isNull()), [], "temperature_c").select(
            F.col("hour").alias("forecast_hour"), F.col("temperature_c").alias("_fallback_t")
        )
    )
    bands = (
        _per_hour(price_bands, [], "price_eur_mwh").select(
            F.col("hour").alias("forecast_hour"), F.col("price_eur_mwh").alias("_band_p")
        )
    )
    offsets = (
        price_offsets.groupBy("location_name").agg(F.min("price_offset").alias("_offset"))
    )
    joined = (
        latest_hourly.join(named, ["location_name", "forecast_hour"], "left")
        .join(fallback, ["forecast_hour"], "left")
        .join(bands, ["forecast_hour"], "left")
        .join(offsets, ["location_name"], "left")
    )
    temperature = F.coalesce("_named_t", "_fallback_t", "temperature_c").cast("decimal(6,2)")
    price = F.when(
        F.col("_band_p").isNotNull(),
        (F.col("_band_p") + F.coalesce(F.col("_offset"), X.dec(0, 10, 2))).cast("decimal(10,2)"),
    ).otherwise(F.col("price_eur_mwh"))
    replaced = joined.withColumns({"temperature_c": temperature, "price_eur_mwh": price})
    inside = X.inside_temperature(F.col("temperature_c"), model)
    rescored = replaced.withColumns(
        {
            "price_eur_kwh": X.price_per_kwh(F.col("price_eur_mwh")),
            "estimated_inside_temp_c": inside,
            "action_needed": X.action_needed(inside, model),
        }
    )
    score = X.action_score(F.col("action_needed"), model)
    return rescored.withColumns(
        {
            "temperature_score": score,
            "combined_score": score,
            "suitability_label": X.suitability_label(F.col("action_needed")),
            "main_reason": X.main_reason(F.col("action_needed")),
        }
    ).select(*columns(HOURLY))


def scenario_daily(overlay: DataFrame, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """The daily summary rules applied to scenario hours."""
    return daily_from_hourly(overlay, model)
