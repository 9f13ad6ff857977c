"""Model constants of the heating and ventilation cost model.

All thresholds, energy figures and output labels live in one frozen object so a
job can run a variant (another greenhouse, another tariff) without code changes.
The defaults are the values the stored marts are defined with.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CostModel:
    # Estimated inside temperature is the outdoor forecast plus this offset (°C).
    inside_offset_c: float = 5.0
    # Heating is needed strictly below, ventilation strictly above (inside °C).
    heat_below_c: int = 12
    vent_above_c: int = 28
    # Score of an hour that needs an action, and of one that does not.
    action_score: int = 40
    idle_score: int = 100
    # Equipment energy per running hour (kWh).
    energy_kwh: int = 5
    # Demand level thresholds on heating + ventilation hours per day.
    high_demand_hours: int = 12
    moderate_demand_hours: int = 6
    # Forecast horizon fetched by default, and the allowed range (inclusive).
    default_days: int = 2
    min_days: int = 1
    max_days: int = 16
    # Zone of the forecast wall-clock times and the market area of the prices.
    forecast_tz: str = "Europe/Tallinn"
    price_area: str = "ee"
    # Valid coordinate box and temperature range, bounds inclusive.
    lat_min: float = 57.0
    lat_max: float = 60.0
    lon_min: float = 21.0
    lon_max: float = 29.0
    temp_min_c: float = -50.0
    temp_max_c: float = 50.0


DEFAULT_MODEL = CostModel()

# Stored action codes and their Estonian labels:
# action -> (suitability_label, main_reason).
ACTION_LABELS: dict[str, tuple[str, str]] = {
    "heating": ("Küte vajalik", "Hinnanguline sisetemperatuur alla 12°C"),
    "ventilation": ("Ventilatsioon vajalik", "Hinnanguline sisetemperatuur üle 28°C"),
    "none": ("Temperatuur sobiv", "Hinnanguline sisetemperatuur sobivas vahemikus"),
}

# Demand level labels: high, moderate, low energy demand.
RISK_HIGH = "Kõrgem energiavajadus"
RISK_MODERATE = "Mõõdukas energiavajadus"
RISK_LOW = "Madal energiavajadus"

# Dimension defaults for missing attributes: country, county, location type,
# display order and activity flag.
DEFAULT_COUNTRY = "Eesti"
DEFAULT_COUNTY = "Täpsustamata"
DEFAULT_LOCATION_TYPE = "asula"
DEFAULT_DISPLAY_ORDER = 999
DEFAULT_IS_ACTIVE = False

# Report labels: activity names of the first KPI, price rows of the second,
# cost parts of the third.
ACTIVITY_HEATING = "Küte"
ACTIVITY_VENTILATION = "Ventilatsioon"
PRICE_ACTION_HOURS = "Reeglipõhised tunnid"
PRICE_DAY_AVERAGE = "Päeva keskmine"
COST_RULE_BASED = "Reeglipõhine kulu"
COST_SAVINGS = "Sääst"

# Monday-first one-letter Estonian weekday abbreviations.
WEEKDAY_LETTERS = ["E", "T", "K", "N", "R", "L", "P"]

# Default reference clock of the staleness check (local wall-clock time).
DEFAULT_AS_OF = "2026-10-21 00:00:00"
