"""Declared schemas of the landed tables and of the canonical tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

from smogcast.constants import MEASURES, POLLUTANTS, WEATHER

D = T.DoubleType()


def _doubles(names):
    return [T.StructField(n, D, True) for n in names]


STATIONS = T.StructType([
    T.StructField("series_id", T.StringType(), False),
    T.StructField("station_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("country_code", T.StringType(), True),
    T.StructField("latitude", D, True),
    T.StructField("longitude", D, True),
    T.StructField("utc_offset_min", T.IntegerType(), True),
    T.StructField("tz_label", T.StringType(), True),
    T.StructField("elevation_m", D, True),
    T.StructField("commissioned_at", T.TimestampType(), True),
])

AIR_HOURLY = T.StructType(
    [T.StructField("series_id", T.StringType(), False), T.StructField("timestamp", T.StringType(), True)]
    + _doubles(POLLUTANTS)
    + [T.StructField("loaded_at", T.TimestampType(), True)]
)


def _payload(time_col: str) -> T.StructType:
    return T.StructType([
        T.StructField("payload_id", T.LongType(), False),
        T.StructField("series_id", T.StringType(), True),
        T.StructField(time_col, T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ])


AIR_PAYLOADS = _payload("fetched_at")
WEATHER_PAYLOADS = _payload("fetched_at")
FORECAST_PAYLOADS = _payload("issued_at")

SNAPSHOT_LOG = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("series_id", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

MODEL_RUNS = T.StructType([
    T.StructField("artifact_id", T.LongType(), False),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("model_name", T.StringType(), True),
    T.StructField("version", T.IntegerType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("horizon_h", T.IntegerType(), True),
    T.StructField("model_type", T.StringType(), True),
    T.StructField("best_config", T.StringType(), True),
    T.StructField("artifact_path", T.StringType(), True),
    T.StructField("feature_columns", T.ArrayType(T.StringType()), True),
    T.StructField("intercept", D, True),
    T.StructField("coefficients", T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("weight", D)])), True),
    T.StructField("importances", T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("importance", D)])), True),
    T.StructField("val_rmse", D, True),
    T.StructField("test_rmse", D, True),
    T.StructField("test_mae", D, True),
    T.StructField("test_r2", D, True),
])

SOURCES = {
    "stations": STATIONS,
    "air_hourly": AIR_HOURLY,
    "air_payloads": AIR_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "forecast_payloads": FORECAST_PAYLOADS,
    "snapshot_log": SNAPSHOT_LOG,
    "model_runs": MODEL_RUNS,
}

# Canonical tables.
HISTORY = T.StructType(
    [T.StructField("series_id", T.StringType(), True), T.StructField("timestamp", T.TimestampType(), True)]
    + _doubles(POLLUTANTS)
)
WEATHER_TABLE = T.StructType(
    [T.StructField("series_id", T.StringType(), True), T.StructField("timestamp", T.TimestampType(), True)]
    + _doubles(WEATHER)
)
FORECAST_TABLE = T.StructType(
    [T.StructField("series_id", T.StringType(), True), T.StructField("issued_at", T.TimestampType(), True),
     T.StructField("timestamp", T.TimestampType(), True)]
    + _doubles(WEATHER)
)
MERGED = T.StructType(
    [T.StructField("series_id", T.StringType(), True), T.StructField("timestamp", T.TimestampType(), True)]
    + _doubles(MEASURES)
)
