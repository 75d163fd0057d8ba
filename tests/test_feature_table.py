"""The feature table on hand-built canonical inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogcast.constants import TARGETS, feature_columns
from smogcast.plans import features as fp
from smogcast.schemas import FORECAST_TABLE, HISTORY, STATIONS, WEATHER_TABLE
from smogcast.sources.snapshots import SNAPSHOT_COLUMNS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
SNAPSHOT_SCHEMA = ("snapshot_id bigint, series_id string, ingested_at_utc timestamp, city string, aqi double, "
                   "dominant_pollutant string, pm25 double, pm10 double, o3 double, no2 double, so2 double, co double, "
                   "temperature_c double, humidity_pct double, pressure_hpa double, wind_speed double, "
                   "source_time_iso timestamp, source_time_s string, source_timezone string, event_time timestamp")


def _inputs(spark, n=200, forecast=False, snapshots=()):
    hours = [T0 + dt.timedelta(hours=i) for i in range(n)]
    h = spark.createDataFrame([("a", t, 50.0 + i % 7, 20.0 + i % 5, 300.0, 10.0, 5.0, 40.0) for i, t in enumerate(hours)], HISTORY)
    w = spark.createDataFrame([("a", t, 10.0 + i % 3, 60.0, 5.0, float(i % 2)) for i, t in enumerate(hours)], WEATHER_TABLE)
    rows = []
    if forecast:
        issued = hours[-1] - dt.timedelta(hours=2)
        rows = [("a", issued, hours[-1] + dt.timedelta(hours=k), 1.0, 2.0, 3.0, 4.0) for k in range(1, 97)]
    f = spark.createDataFrame(rows, FORECAST_TABLE)
    st = spark.createDataFrame([("a", "A", "City", "XX", 0.0, 0.0, 0, "UTC+00:00", None, T0)], STATIONS)
    s = spark.createDataFrame(list(snapshots), SNAPSHOT_SCHEMA)
    assert s.columns == SNAPSHOT_COLUMNS + ["event_time"]
    return fp.Inputs(history=h, weather=w, forecasts=f, snapshots=s, stations=st)


NOW = "2024-03-20 00:00:00"


def test_complete_rows_lose_both_ends(spark):
    b = fp.build_feature_table(_inputs(spark), NOW)
    assert b.table.count() == 56
    assert b.table.columns == ["series_id", "timestamp", *feature_columns(True), *TARGETS]


def test_matching_forecast_keeps_the_last_row(spark):
    b = fp.build_feature_table(_inputs(spark, forecast=True), NOW)
    assert b.table.count() == 57
    last = b.table.orderBy(F.col("timestamp").desc()).first()
    assert last["weather_forecast_temperature_c_t_plus_72h"] == 1.0 and last["target_pm2_5_t_plus_24h"] is None
    inj = {r.horizon_h: r.matched_timestamp for r in b.injection.collect()}
    assert inj[24] == (T0 + dt.timedelta(hours=199 + 24)).replace(tzinfo=None)


def test_constant_precipitation_drops_the_family(spark):
    inp = _inputs(spark)
    inp.weather = inp.weather.withColumn("precipitation", F.lit(0.0))
    b = fp.build_feature_table(inp, NOW)
    assert b.precipitation_dropped and b.table.columns[2:-3] == feature_columns(False) and len(feature_columns(False)) == 112


def test_snapshot_replaces_the_history_row_whole(spark):
    at = T0 + dt.timedelta(hours=100)
    snap = (1, "a", at, "City", 10.0, "pm25", 999.0, None, 1.0, 1.0, 1.0, 1.0, None, None, 1000.0, None, at, "", "+00:00", at)
    b = fp.build_feature_table(_inputs(spark, snapshots=[snap]), NOW)
    m = b.merged.where(F.col("timestamp") == at).first()
    assert (m.source, m.pm2_5, m.pm10) == ("snapshot", 999.0, None)
    g = b.filled.where(F.col("timestamp") == at).first()
    assert g.pm10 == 50.0 + 99 % 7 and g.temperature_c == 10.0 + 100 % 3     # filled forward; weather taken as-of


def test_partitioning_does_not_change_the_table(spark):
    a = fp.build_feature_table(_inputs(spark), NOW).table
    inp = _inputs(spark)
    inp.history = inp.history.repartition(7)
    inp.weather = inp.weather.repartition(5).orderBy(F.rand(1))
    b = fp.build_feature_table(inp, NOW).table
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
