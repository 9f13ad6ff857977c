"""Alerts about forecast days with a high energy need or high prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, CostModel
from ..functions import expressions as X
from ..schemas import ENERGY_ALERTS, columns
from . import marts

KEY = ["location_id", "forecast_date", "alert"]
PRICE_LIMIT = 200  # EUR/MWh


def energy_alerts(current: DataFrame, status: DataFrame, dim: DataFrame, price_limit: float = PRICE_LIMIT, model: CostModel = DEFAULT_MODEL) -> DataFrame:
    """One alert for each location, day and kind, from the first successful run that shows it.

    ``energy_need``: heating and ventilation take as many hours as the highest
    demand level. ``high_price``: an hour that needs either costs ``price_limit``
    or more. ``hours`` counts those hours in that run.
    """
    started = status.where("status = 'success'").select("run_id", F.col("fetched_at").alias("alerted_at"))
    action = X.is_action(F.col("action_needed"))
    days = marts.score_hours(marts.build_fact(current, dim), model).groupBy("run_id", "location_id", "forecast_date").agg(
        F.count_if(action).cast("int").alias("needed"), F.count_if(action & (F.col("price_eur_mwh") >= F.lit(price_limit))).cast("int").alias("dear")
    )
    kinds = F.array(
        F.when(F.col("needed") >= model.high_demand_hours, F.struct(F.lit("energy_need").alias("alert"), F.col("needed").alias("hours"))),
        F.when(F.col("dear") > 0, F.struct(F.lit("high_price").alias("alert"), F.col("dear").alias("hours"))),
    )
    shown = days.select("run_id", "location_id", "forecast_date", F.inline(F.array_compact(kinds))).join(started, "run_id")
    first = shown.groupBy(*KEY).agg(F.min(F.struct("alerted_at", "run_id", "hours")).alias("first")).select(*KEY, "first.*")
    return first.join(marts.location_names(dim), "location_id").select(*columns(ENERGY_ALERTS))
