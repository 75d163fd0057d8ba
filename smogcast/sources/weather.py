"""Observed-weather history and weather-forecast tables from landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.constants import KEY, TS, WEATHER
from smogcast.functions.timeparse import local_to_utc
from smogcast.operators.align import keep_first
from smogcast.sources.payloads import flatten_forecast_payload, flatten_weather_payload


def _to_utc(flat: DataFrame, stations: DataFrame) -> DataFrame:
    flat = flat.where(F.col(TS).isNotNull()).join(stations.select(KEY, "utc_offset_min"), KEY, "inner")
    return flat.withColumn(TS, local_to_utc(F.col(TS), F.col("utc_offset_min"))).drop("utc_offset_min")


def ingest_weather_history(weather_payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """W: one observed-weather row per location and UTC hour; the latest fetch wins, then the greater payload_id."""
    rows = _to_utc(flatten_weather_payload(weather_payloads), stations)
    kept = keep_first(rows, [KEY, TS], [F.col("fetched_at").desc(), F.col("payload_id").desc()])
    return kept.select(KEY, TS, *WEATHER)


def ingest_weather_forecasts(forecast_payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """F: one forecast row per location, issue time and UTC target hour; issues are never merged."""
    rows = _to_utc(flatten_forecast_payload(forecast_payloads), stations).withColumnRenamed("forecast_issued_at_utc", "issued_at")
    kept = keep_first(rows, [KEY, "issued_at", TS], [F.col("payload_id").desc()])
    return kept.select(KEY, "issued_at", TS, *WEATHER)


def latest_issue_forecasts(forecast_payloads: DataFrame, stations: DataFrame, now: str) -> DataFrame:
    """The rows of F for each series' latest issue at or before ``now`` only.

    An issue counts when it yields at least one F row: an accepted payload
    of a known station with a parseable hour.  That is decided from the time
    arrays alone, and only the chosen issues are flattened in full, so a
    build does not re-flatten the whole forecast history.
    """
    from smogcast.functions.timeparse import PAYLOAD_TIME_LAYOUTS, parse_local_time
    from smogcast.sources.payloads import WEATHER_KEYS, hourly_reason, with_once

    # A maximum needs no distinct payloads, so bodies are judged where they are read.
    parsed = forecast_payloads.where(F.col("issued_at") <= F.lit(now).cast("timestamp")).withColumn("v", F.try_parse_json("body"))
    times = F.try_variant_get(F.col("v"), "$.hourly.time", "array<string>")
    usable = hourly_reason(F.col("v"), WEATHER_KEYS).isNull() & F.exists(
        times, lambda t: parse_local_time(t, PAYLOAD_TIME_LAYOUTS, strip=False).isNotNull())
    issues = (with_once(parsed, "_usable", usable).where("_usable").join(stations.select(KEY), KEY, "left_semi")
              .groupBy(KEY).agg(F.max("issued_at").alias("issued_at")))
    chosen = forecast_payloads.join(issues, [KEY, "issued_at"], "left_semi")
    return ingest_weather_forecasts(chosen, stations)
