"""Comparisons with observed values, by hand-made rows and by row-at-a-time recomputation."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from smogcast.operators import verification
from smogcast.plans import jobs
from smogcast.schemas import HISTORY
from smogcast.sources import sinks

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _hour(i):
    return T0 + dt.timedelta(hours=i)


def test_backfill_matches_hour_by_hour(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    now = dt.datetime(2025, 1, 1, tzinfo=UTC)
    history = jobs.ingest_air_payloads(spark, root)
    stations = {r.series_id: r for r in spark.read.parquet(f"{root}/stations.parquet").collect()}
    present = defaultdict(set)
    for key, us in history.select("series_id", F.unix_micros("timestamp")).collect():
        present[key].add(us // 3_600_000_000)
    want = set()
    for key, hours in present.items():
        missing = defaultdict(int)
        for h in range(min(hours), int(now.timestamp()) // 3600):
            if h not in hours:
                local = dt.datetime.fromtimestamp(h * 3600, UTC) + dt.timedelta(minutes=stations[key].utc_offset_min)
                missing[local.date()] += 1
        run = []
        for day in [*sorted(missing), None]:
            if run and (day is None or (day - run[-1]).days > 1):
                want.add((key, run[0], run[-1], sum(missing[d] for d in run)))
                run = []
            run.append(day)
    got = jobs.backfill_requests(spark, root).select("series_id", "start_date", "end_date", "missing_hours").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_backfill_ends_with_the_last_whole_hour(spark):
    history = spark.createDataFrame([("a", _hour(i), *[None] * 6) for i in (0, 1, 4, 5, 9)], HISTORY)
    stations = spark.createDataFrame([("a", 1.0, 2.0, 0)], "series_id string, latitude double, longitude double, utc_offset_min int")
    rows = verification.backfill_requests(history, stations, "2024-03-01 07:30:00").collect()
    assert [(r.start_date, r.end_date, r.missing_hours) for r in rows] == [(T0.date(), T0.date(), 3)]
    assert verification.backfill_requests(history.limit(0), stations, "2024-03-01 07:30:00").isEmpty()


def test_forecast_skill_by_lead_day(spark):
    forecasts = spark.createDataFrame(
        [("a", _hour(0), _hour(0), 1.0, None), ("a", _hour(0), _hour(23), 5.0, None), ("a", _hour(0), _hour(24), 2.0, 1.0),
         ("a", _hour(1), _hour(0), 99.0, 9.0), ("a", _hour(0), _hour(90), 7.0, 7.0)],
        "series_id string, issued_at timestamp, timestamp timestamp, temperature_c double, precipitation double")
    weather = spark.createDataFrame([("a", _hour(i), 2.0, 0.0) for i in (0, 23, 24)],
                                    "series_id string, timestamp timestamp, temperature_c double, precipitation double")
    rows = verification.weather_forecast_skill(forecasts, weather, ["temperature_c", "precipitation"]).collect()
    got = {(r.measure, r.lead_day): (r.n, r.bias, r.mae, r.rmse) for r in rows}
    assert got == {("temperature_c", 1): (2, 1.0, 2.0, math.sqrt(5)), ("temperature_c", 2): (1, 0.0, 0.0, 0.0),
                   ("precipitation", 2): (1, 1.0, 1.0, 1.0)}


def test_override_audit_counts_lost_and_gained_values(spark):
    kind = "series_id string, timestamp timestamp, pm10 double, ozone double"
    history = spark.createDataFrame([("a", _hour(0), 10.0, None), ("a", _hour(1), 20.0, 5.0), ("b", _hour(0), 1.0, 1.0)], kind)
    live = spark.createDataFrame(
        [("a", _hour(0), 13.0, 1.0, 1, _hour(0)), ("a", _hour(0), 12.0, 2.0, 2, _hour(1)), ("a", _hour(1), 15.0, None, 3, _hour(1)),
         ("a", _hour(2), 1.0, 1.0, 4, _hour(2))], kind + ", snapshot_id bigint, ingested_at_utc timestamp")
    rows = verification.snapshot_override_audit(live, history, ["pm10", "ozone"]).collect()
    assert sorted(map(tuple, rows)) == [("a", "ozone", 2, 1, 1, 0, None, None), ("a", "pm10", 2, 0, 0, 2, -1.5, 3.5)]


def test_alerts_that_came_true(spark):
    pairs = spark.createDataFrame([("a", 24, 200.0, 180.0), ("a", 24, 5.0, 180.0), ("a", 24, 200.0, 5.0), ("a", 24, 5.0, 5.0),
                                   ("b", 24, 5.0, 5.0)], "series_id string, horizon_h int, y double, prediction double")
    rows = verification.alert_verification(pairs).collect()
    assert sorted(map(tuple, rows)) == [("a", 24, 1, 1, 1, 1, 0.5, 0.5), ("b", 24, 0, 0, 0, 1, None, None)]


def test_published_features_by_version(spark, tmp_path):
    path = str(tmp_path / "features")
    rows = spark.createDataFrame([("a", _hour(0), 1.0)], "series_id string, timestamp timestamp, pm2_5 double")
    sinks.upsert_version(spark, path, rows, ["series_id", "timestamp"])
    sinks.upsert_version(spark, path, rows.withColumn("timestamp", F.lit(_hour(1))), ["series_id", "timestamp"])
    assert sinks.read_features(spark, path, 1).count() == 1 and sinks.read_features(spark, path, 2).count() == 2
    assert sinks.read_features(spark, path, 3, rows).first().feature_source == "local_features"
    with pytest.raises(FileNotFoundError):
        sinks.read_features(spark, path, 3)
    with pytest.raises(ValueError):
        sinks.read_features(spark, path, 3, rows.limit(0))
    with pytest.raises(ValueError):
        sinks.read_features(spark, path, 3, rows.drop("timestamp"))


def test_metrics_take_a_published_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    table = jobs.build_feature_table(spark, root)
    metrics = {r.target: r for r in jobs.regression_metrics(spark, root, features=table).collect()}
    scores = jobs.score_horizons(spark, root, features=table)
    test = jobs.chrono(table).where("split = 'test'").select("series_id", "timestamp", F.col("target_pm2_5_t_plus_24h").alias("y"))
    joined = test.join(scores.where("horizon_h = 24"), ["series_id", "timestamp"]).where("prediction is not null")
    n, rmse = joined.agg(F.count("*"), F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()
    assert metrics["target_pm2_5_t_plus_24h"].n == n > 0
    assert math.isclose(metrics["target_pm2_5_t_plus_24h"].rmse, rmse, rel_tol=1e-9)
    counted = jobs.alert_verification(spark, root, features=table).where("horizon_h = 24")
    assert counted.agg(F.sum(F.expr("hits + false_alarms + misses + quiet"))).first()[0] == n
