"""Names, parameters and lookup tables shared by the operators.

The values below fix the data model: column names of the canonical tables,
the feature families and their order, the PM2.5 to AQI breakpoints and the
risk categories.  They are the defaults of the operators; every operator
also takes them as arguments.
"""

from __future__ import annotations

KEY = "series_id"
TS = "timestamp"

# Pollutant measures of the hourly history, in table order.
POLLUTANTS = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]

# Observed-weather measures, in table order.
WEATHER = ["temperature_c", "humidity_pct", "wind_speed", "precipitation"]

MEASURES = POLLUTANTS + WEATHER

# Payload array names for the weather sources, mapped to canonical names.
WEATHER_PAYLOAD_KEYS = {
    "temperature_2m": "temperature_c",
    "relativehumidity_2m": "humidity_pct",
    "windspeed_10m": "wind_speed",
    "precipitation": "precipitation",
}

# Snapshot reading keys (iaqi.<key>.v) mapped to output columns, in output order.
SNAPSHOT_READINGS = {
    "pm25": "pm25",
    "pm10": "pm10",
    "o3": "o3",
    "no2": "no2",
    "so2": "so2",
    "co": "co",
    "t": "temperature_c",
    "h": "humidity_pct",
    "p": "pressure_hpa",
    "w": "wind_speed",
}

# Snapshot pollutant names renamed to history names when a snapshot joins history.
SNAPSHOT_TO_HISTORY = {
    "pm25": "pm2_5",
    "pm10": "pm10",
    "co": "carbon_monoxide",
    "no2": "nitrogen_dioxide",
    "so2": "sulphur_dioxide",
    "o3": "ozone",
}

# Other names of the columns of history exports, by the column that they stand for.
EXPORT_ALIASES = {
    "timestamp": ["time"],
    "pm2_5": ["pm25"],
    "carbon_monoxide": ["co"],
    "nitrogen_dioxide": ["no2"],
    "sulphur_dioxide": ["so2"],
    "ozone": ["o3"],
    "temperature_c": ["temperature_2m"],
    "humidity_pct": ["relativehumidity_2m"],
    "wind_speed": ["windspeed_10m", "wind_speed_kph"],
    "precipitation": ["precipitation_mm"],
}

# Row offsets of the lag features.
POLLUTANT_LAGS = [1, 3, 6, 12, 24, 48, 72]
LAGGED_POLLUTANTS = ["pm2_5", "pm10", "ozone", "nitrogen_dioxide"]
WEATHER_LAGS = [1, 3, 6, 12, 24]

# Trailing window widths (rows) of the rolling statistics.
ROLL_WINDOWS = [6, 12, 24, 48, 72]

# Spans of the exponentially weighted means.
EWM_SPANS = [12, 24]

# Row offsets of the differences.
DIFF_LAGS = [1, 3, 24]

# Forecast horizons in hours; also the lead offsets of the stand-in forecast covariates.
HORIZONS = [24, 48, 72]

# Label windows: rows after the current one whose PM2.5 mean is each horizon's label.
TARGET_WINDOWS = {24: (1, 24), 48: (25, 48), 72: (49, 72)}


def target_name(h: int) -> str:
    return f"target_pm2_5_t_plus_{h}h"


TARGETS = [target_name(h) for h in HORIZONS]

# Columns dropped together when precipitation carries no signal.
PRECIPITATION_FAMILY = (
    ["precipitation"]
    + [f"precipitation_lag_{k}h" for k in WEATHER_LAGS]
    + [f"weather_forecast_precipitation_t_plus_{h}h" for h in HORIZONS]
)
PRECIPITATION_STD_THRESHOLD = 1e-3

RATIO_EPSILON = 1e-6

# PM2.5 (µg/m³) to AQI breakpoints: (c_lo, c_hi, i_lo, i_hi), both ends inclusive.
AQI_BANDS = [
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
]
AQI_CLAMP = (0.0, 500.4)

# AQI risk categories: (upper AQI bound inclusive, label, display colour); the last has no bound.
AQI_CATEGORIES = [
    (50, "Good", "#2e7d32"),
    (100, "Moderate", "#ef6c00"),
    (150, "Unhealthy (Sensitive)", "#f9a825"),
    (200, "Unhealthy", "#d32f2f"),
    (300, "Very Unhealthy", "#6a1b9a"),
    (None, "Hazardous", "#4e342e"),
]

# Day-1 warning thresholds on AQI.
ALERT_AQI = 150
CAUTION_AQI = 100

HAZARD_PM25 = 250.5

# Gates.
MAX_NULL_RATIO = 0.35
SNAPSHOT_MAX_AGE_HOURS = 24
FRESHNESS_MAX_AGE_HOURS = 48
ASOF_TOLERANCE_HOURS = 2
FORECAST_TOLERANCE_HOURS = 1

# Splits.
TRAIN_FRACTION_PCT = 80
FIT_FRACTION_PCT = 85

# Explanations.
TOP_DRIVERS = 5
BACKGROUND_ROWS = 1000

LINEAR_MODEL = "pm25_linear_baseline"
ENSEMBLE_MODEL = "pm25_horizon_ensemble"
PREDICTION_UNIT = "µg/m³"

# Penalty grids of the linear candidates.
RIDGE_ALPHAS = [0.1, 1.0, 3.0, 10.0, 30.0]
LASSO_ALPHAS = [0.0005, 0.001, 0.003, 0.01, 0.03]
ELASTIC_NET_GRID = [(0.001, 0.2), (0.003, 0.5), (0.01, 0.7)]

# Tree-ensemble candidate settings: (iterations, learning rate, depth, minimum leaf size).
BOOSTING_GRID = [(180, 0.05, 6, 20), (260, 0.05, 8, 20), (220, 0.08, 6, 30)]
FOREST_TREES = 50
FOREST_DEPTH = 20
SEED = 42


def feature_columns(with_precipitation: bool = True) -> list[str]:
    """The model inputs of the feature table, in their stored order (121, or 112 without precipitation)."""
    cols = list(MEASURES)
    cols += ["hour", "day", "month", "day_of_week", "is_weekend", "hour_sin", "hour_cos", "month_sin", "month_cos"]
    cols += ["aqi_proxy", "aqi_change_rate", "pm2_5_to_pm10_ratio"]
    cols += [f"{c}_lag_{k}h" for k in POLLUTANT_LAGS for c in LAGGED_POLLUTANTS]
    for w in ROLL_WINDOWS:
        cols += [f"pm2_5_roll_{s}_{w}h" for s in ("mean", "std", "min", "max")]
        cols += [f"pm10_roll_{s}_{w}h" for s in ("mean", "std")]
    cols += [f"pm2_5_ewm_mean_{s}h" for s in EWM_SPANS]
    cols += [f"pm2_5_diff_{n}h" for n in DIFF_LAGS]
    cols += ["day_of_year", "day_of_year_sin", "day_of_year_cos", "temp_humidity_interaction"]
    cols += [f"{c}_lag_{k}h" for k in WEATHER_LAGS for c in WEATHER]
    cols += [f"weather_forecast_{c}_t_plus_{h}h" for h in HORIZONS for c in WEATHER]
    if not with_precipitation:
        cols = [c for c in cols if c not in PRECIPITATION_FAMILY]
    return cols
