"""Declared schemas of the input tables and the tables the jobs produce.

Every read uses one of these; nothing is inferred. Times in ``forecast_time``
are local wall-clock hours (``timestamp_ntz``); ``fetched_at`` and the other
instants are ``timestamp`` in a UTC session.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip()], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(6,2)": T.DecimalType(6, 2),
    "decimal(9,4)": T.DecimalType(9, 4),
    "decimal(10,2)": T.DecimalType(10, 2),
    "decimal(10,5)": T.DecimalType(10, 5),
    "decimal(20,2)": T.DecimalType(20, 2),
}

# ---- inputs -----------------------------------------------------------------

WEATHER_HOURLY_RAW = _schema(
    "run_id string, location_id string, location_name string, latitude decimal(9,4), "
    "longitude decimal(9,4), forecast_time timestamp_ntz, temperature_c decimal(6,2), "
    "price_eur_mwh decimal(10,2), fetched_at timestamp, source_url string, load_seq bigint"
)
RUN_LEDGER = _schema(
    "run_id string, fetched_at timestamp, source_name string, forecast_days int, "
    "status string, message string, logged_at timestamp"
)
FORECAST_PAYLOADS = _schema(
    "run_id string, location_id string, attempt int, fetched_at timestamp, "
    "http_status int, source_url string, payload string"
)
PRICE_PAYLOADS = _schema(
    "run_id string, fetched_at timestamp, request_start timestamp, request_end timestamp, "
    "http_status int, source_url string, payload string"
)
RUN_LOCATIONS = _schema("run_id string, location_id string, requested_at timestamp")
DIM_LOCATION = _schema(
    "location_id string, location_name string, country string, county string, "
    "location_type string, latitude decimal(9,4), longitude decimal(9,4), "
    "display_order int, is_active boolean"
)
LOCATION_SEED = DIM_LOCATION
HOUR_RULES = _schema("location_name string, hour_from int, hour_to int, temperature_c decimal(6,2)")
PRICE_BANDS = _schema("hour_from int, hour_to int, price_eur_mwh decimal(10,2)")
PRICE_OFFSETS = _schema("location_name string, price_offset decimal(10,2)")

INPUTS: dict[str, T.StructType] = {
    "weather_hourly_raw": WEATHER_HOURLY_RAW,
    "run_ledger": RUN_LEDGER,
    "forecast_payloads": FORECAST_PAYLOADS,
    "price_payloads": PRICE_PAYLOADS,
    "run_locations": RUN_LOCATIONS,
    "dim_location": DIM_LOCATION,
    "location_seed": LOCATION_SEED,
    "hour_rules": HOUR_RULES,
    "price_bands": PRICE_BANDS,
    "price_offsets": PRICE_OFFSETS,
}

# ---- produced tables ---------------------------------------------------------

STAGING = _schema(
    "run_id string, location_id string, location_name string, latitude decimal(9,4), "
    "longitude decimal(9,4), forecast_time timestamp_ntz, temperature_c decimal(6,2), "
    "price_eur_mwh decimal(10,2), fetched_at timestamp, source_url string"
)
# In the mergeable form, with the first and last load that a row comes from.
PARTIAL_STAGING = T.StructType([*STAGING.fields, T.StructField("first_seq", T.LongType()), T.StructField("last_seq", T.LongType())])
QUARANTINE = _schema(
    "run_id string, location_id string, forecast_time timestamp_ntz, rule string, location_name string, "
    "temperature_c decimal(6,2), price_eur_mwh decimal(10,2), fetched_at timestamp, source_url string"
)
RUN_STATUS = _schema(
    "run_id string, fetched_at timestamp, source_name string, forecast_days int, "
    "status string, message string"
)
FACT = _schema(
    "run_id string, location_id string, forecast_time timestamp_ntz, forecast_date date, "
    "temperature_c decimal(6,2), price_eur_mwh decimal(10,2), fetched_at timestamp"
)
HOURLY = _schema(
    "run_id string, location_id string, location_name string, forecast_time timestamp_ntz, "
    "forecast_date date, forecast_hour int, temperature_c decimal(6,2), "
    "price_eur_mwh decimal(10,2), price_eur_kwh decimal(10,5), temperature_score int, "
    "combined_score int, suitability_label string, main_reason string, "
    "estimated_inside_temp_c decimal(6,2), action_needed string"
)
DAILY = _schema(
    "run_id string, location_id string, location_name string, forecast_date date, "
    "forecast_hours int, avg_temp_c decimal(6,2), max_temp_c decimal(6,2), heating_hours int, "
    "ventilation_hours int, avg_price_eur_mwh decimal(10,2), rule_based_cost_eur decimal(10,2), "
    "avg_price_cost_eur decimal(10,2), estimated_savings_eur decimal(10,2), "
    "weather_risk_level string"
)
ENERGY_ALERTS = _schema(
    "location_id string, forecast_date date, alert string, location_name string, run_id string, "
    "alerted_at timestamp, hours int"
)
CORRECTED_PRICES = _schema(
    "run_id string, location_id string, forecast_date date, forecast_time timestamp_ntz, "
    "action_needed string, price_eur_mwh decimal(10,2), corrected_price_eur_mwh decimal(10,2)"
)
TEST_RESULTS = _schema(
    "test_run_at timestamp, test_name string, status string, failed_rows int, message string"
)
CHECK_ROW = _schema("test_name string, status string, failed_rows int")


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
