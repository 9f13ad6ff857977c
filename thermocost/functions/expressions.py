"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ACTION_LABELS, DEFAULT_MODEL, WEEKDAY_LETTERS, CostModel


def dec(value, precision: int, scale: int) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def round_to(col: Column, scale: int, precision: int) -> Column:
    """Round half away from zero and cast to ``decimal(precision, scale)``.

    Spark's ``round`` on decimals is HALF_UP on the magnitude, i.e. half away
    from zero, which is the rule the stored amounts follow.
    """
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def inside_temperature(temperature: Column, model: CostModel = DEFAULT_MODEL) -> Column:
    return (temperature + dec(model.inside_offset_c, 6, 2)).cast("decimal(6,2)")


def action_needed(inside: Column, model: CostModel = DEFAULT_MODEL) -> Column:
    """heating strictly below, ventilation strictly above the limits, else none."""
    return (
        F.when(inside < F.lit(model.heat_below_c), F.lit("heating"))
        .when(inside > F.lit(model.vent_above_c), F.lit("ventilation"))
        .otherwise(F.lit("none"))
    )


def is_action(action: Column) -> Column:
    return action.isin("heating", "ventilation")


def action_score(action: Column, model: CostModel = DEFAULT_MODEL) -> Column:
    return F.when(is_action(action), F.lit(model.action_score)).otherwise(F.lit(model.idle_score)).cast("int")


def _label(action: Column, index: int) -> Column:
    expr = None
    for code, labels in ACTION_LABELS.items():
        expr = (F.when(action == code, F.lit(labels[index])) if expr is None
                else expr.when(action == code, F.lit(labels[index])))
    return expr


def suitability_label(action: Column) -> Column:
    return _label(action, 0)


def main_reason(action: Column) -> Column:
    return _label(action, 1)


def price_per_kwh(price_mwh: Column) -> Column:
    """EUR/MWh to EUR/kWh, rounded half away from zero to 5 places."""
    return round_to(price_mwh / F.lit(1000), 5, 10)


def local_to_instant(local_time: Column, source_tz: str) -> Column:
    """Read a wall-clock ``timestamp_ntz`` in ``source_tz`` as a UTC instant.

    In a repeated local hour the earlier instant is taken and a skipped local
    hour moves forward, as ``convert_timezone`` does. The result is a
    ``timestamp`` and does not depend on the session's time zone.
    """
    utc = F.convert_timezone(F.lit(source_tz), F.lit("UTC"), local_time)
    second = F.date_part(F.lit("SECOND"), utc)
    return F.make_timestamp(F.year(utc), F.month(utc), F.day(utc), F.hour(utc), F.minute(utc), second, F.lit("UTC"))


def instant_to_local(instant: Column, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz``, whatever the session's time zone."""
    since = F.make_dt_interval(secs=(F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since)


def weekday_letter(ts: Column) -> Column:
    """Monday-first one-letter weekday of a date or timestamp."""
    letters = F.array(*[F.lit(x) for x in WEEKDAY_LETTERS])
    return F.element_at(letters, F.weekday(ts) + 1)


def check_status(failed_rows: Column) -> Column:
    return F.when(failed_rows == 0, F.lit("passed")).otherwise(F.lit("failed"))
