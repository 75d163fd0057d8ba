"""Snapshot times, calendar parts, row offsets, exports and forecasts on a few rows worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from smogcast.functions.calendar import calendar_parts, cyclical_parts
from smogcast.ml.registry import LinearModel
from smogcast.operators import windows
from smogcast.operators.profile import describe_categorical
from smogcast.plans import jobs
from smogcast.sources import sinks, snapshots

UTC = dt.timezone.utc
MODEL = LinearModel(7, ["x"], {24: 0.0, 48: 10.0, 72: 0.0}, {24: [("x", 1.0)], 48: [("x", 1.0)], 72: [("x", 20.0)]})


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def polls(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id long, series_id string, ingested_at_utc timestamp, source_time_iso timestamp, pm25 double")


def features(spark):
    rows = [("a", at(1), 1.0), ("a", at(2), 10.0), ("a", at(3), None), ("b", at(1), None), ("c", at(4), float("inf")), ("c", at(3), 2.0)]
    return spark.createDataFrame(rows, "series_id string, timestamp timestamp, x double")


def test_event_time_is_chosen_per_series(spark):
    parsed = polls(spark, [(1, "a", at(2), at(1), 1.0), (2, "a", at(3), None, 1.0), (3, "b", at(4), None, 1.0)])
    hours = snapshots.snapshot_event_time(parsed).select("snapshot_id", F.dayofmonth("event_time"), "time_source").collect()
    assert sorted(map(tuple, hours)) == [(1, 1, "source"), (2, None, "source"), (3, 4, "ingested")]


def test_staleness_at_an_instant(spark):
    parsed = polls(spark, [(1, "fresh", at(3), at(3), 1.0), (2, "old", at(1), at(1), 1.0), (3, "lags", at(3), at(2) - dt.timedelta(hours=1), 1.0)])
    found = {r.series_id: r.reason for r in snapshots.snapshot_staleness_gate(parsed, "2024-01-03 00:00:00", max_age_hours=24).collect()}
    assert found == {"fresh": None, "old": "source_too_old", "lags": "source_too_old"}
    earlier = snapshots.snapshot_staleness_gate(parsed, "2024-01-02 12:00:00", max_age_hours=24)
    assert {r.series_id: r.reason for r in earlier.collect()} == {"fresh": None, "old": "source_too_old", "lags": "source_lag"}


def test_last_poll_of_a_source_time_stays(spark):
    parsed = polls(spark, [(1, "a", at(2), at(1), 1.0), (2, "a", at(3), at(1), 2.0), (3, "a", at(3), at(1), 3.0), (4, "a", at(3), None, 4.0)])
    assert [(r.snapshot_id, r.pm25) for r in snapshots.dedupe_keep_last(parsed).collect()] == [(3, 3.0)]


def test_calendar_is_local(spark):
    # 2024-03-03 20:00 UTC, a Sunday, is Monday 01:00 at +05:00.
    row = spark.createDataFrame([(dt.datetime(2024, 3, 3, 20, tzinfo=UTC), 300)], "t timestamp, offset int")
    parts = calendar_parts(F.col("t"), F.col("offset"))
    assert tuple(row.select(*parts.values()).first()) == (1, 4, 3, 0, 0, 64)
    cycles = cyclical_parts(F.lit(6), F.lit(6), F.lit(0))
    assert list(row.select(*cycles.values()).first()) == pytest.approx([1, 0, 0, -1, 0, 1], abs=1e-12)


def test_lags_and_leads_of_rows(spark):
    rows = spark.createDataFrame([("a", at(1, i), float(i), 10.0 * i) for i in range(4)] + [("b", at(1), 9.0, 9.0)],
                                 "series_id string, timestamp timestamp, pm2_5 double, temperature_c double")
    w = windows.series_window()
    columns = windows.lag_exprs(w, [1], ["pm2_5"], [2], ["temperature_c"]) | windows.lead_exprs(w, [3], ["temperature_c"])
    found = rows.select("series_id", F.hour("timestamp"), *[c.alias(n) for n, c in columns.items()])
    assert found.columns[2:] == ["pm2_5_lag_1h", "temperature_c_lag_2h", "weather_forecast_temperature_c_t_plus_3h"]
    assert sorted(map(tuple, found.collect())) == [
        ("a", 0, None, None, 30.0), ("a", 1, 0.0, None, None), ("a", 2, 1.0, 0.0, None), ("a", 3, 2.0, 10.0, None), ("b", 0, None, None, None)]


def test_most_frequent_text(spark):
    rows = spark.createDataFrame([("x", None), ("b", None), ("b", None), ("a", None), ("a", None), (None, None)], "s string, empty string")
    found = {r.column_name: tuple(r)[1:] for r in describe_categorical(rows, ["s", "empty"]).collect()}
    assert found == {"s": (5, 3, "a", 2), "empty": (0, 0, None, None)}


def test_csv_gives_rows_back(spark, tmp_path):
    rows = spark.createDataFrame([("a", at(1), 0.1 + 0.2, None), ("b", at(2), None, 1e-9)], "series_id string, timestamp timestamp, x double, y double")
    sinks.write_csv(rows, str(tmp_path / "csv"))
    assert sorted(sinks.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()) == sorted(rows.collect())


def test_upsert_keeps_other_rows(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "series_id string, x int"
    assert sinks.upsert_version(spark, path, spark.createDataFrame([("a", 1), ("b", 1)], schema), ["series_id"]) == 1
    changes = spark.createDataFrame([("b", 2), ("c", 2)], schema)
    for version in (2, 3):
        assert sinks.upsert_version(spark, path, changes, ["series_id"]) == version
        found = {(r.series_id, r.x, r.origin) for r in sinks.read_version(spark, path).collect()}
        assert found == {("a", 1, "kept"), ("b", 2, "new"), ("c", 2, "new")}
    assert sinks.read_version(spark, path, 1).count() == 2


def test_upserts_compute_their_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    path, schema = str(tmp_path / "table"), "series_id string, timestamp timestamp, x int"
    sinks.upsert_version(spark, path, spark.createDataFrame([("a", at(1), 1), (None, at(1), 1), ("b", at(2), 1)], schema), ["series_id", "timestamp"])
    changes = spark.createDataFrame([("a", at(1), 2), ("c", at(1), 2)], schema).mapInArrow(count, schema)
    sinks.upsert_version(spark, path, changes, ["series_id", "timestamp"])
    assert seen.value == 2
    found = {(r.series_id, r.x, r.origin) for r in sinks.read_version(spark, path).collect()}
    assert found == {("a", 2, "new"), ("c", 2, "new"), (None, 1, "kept"), ("b", 1, "kept")}


def test_upserts_write_only_the_months_they_touch(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "series_id string, timestamp timestamp, x int"
    march = dt.datetime(2024, 3, 1, tzinfo=UTC)
    sinks.upsert_version(spark, path, spark.createDataFrame([("a", at(1), 1), ("b", at(2), 1), ("a", march, 1)], schema), ["series_id", "timestamp"])
    changes = spark.createDataFrame([("a", march, 2, "n")], schema + ", note string")
    assert sinks.upsert_version(spark, path, changes, ["series_id", "timestamp"]) == 2
    assert [p.name for p in (tmp_path / "table" / "v=2").glob("part=*")] == ["part=2024-03"]
    new = {(r.series_id, r.timestamp.month, r.x, r.note, r.origin) for r in sinks.read_version(spark, path).collect()}
    assert new == {("a", 1, 1, None, "kept"), ("b", 1, 1, None, "kept"), ("a", 3, 2, "n", "new")}
    assert {r.x for r in sinks.read_version(spark, path, 1).collect()} == {1}


def test_a_version_published_meanwhile_is_merged(spark, tmp_path, monkeypatch):
    path, schema, latest = str(tmp_path / "table"), "series_id string, x int", sinks.latest_version
    looks = []

    def look(*args):
        looks.append(1)
        if len(looks) == 2:  # another run publishes between this one's first look and its second
            monkeypatch.setattr(sinks, "latest_version", latest)
            sinks.upsert_version(spark, path, spark.createDataFrame([("a", 1), ("b", 1)], schema), ["series_id"])
        return latest(*args)

    monkeypatch.setattr(sinks, "latest_version", look)
    assert sinks.upsert_version(spark, path, spark.createDataFrame([("a", 2)], schema), ["series_id"]) == 3
    assert {(r.series_id, r.x) for r in sinks.read_version(spark, path).collect()} == {("a", 2), ("b", 1)}


def test_a_replay_sees_only_what_had_arrived(spark, data_dir, tmp_path):
    root, dry, time = os.path.join(data_dir, "sf0.001"), "2024-12-14 00:00:00", "2024-12-28 00:00:00"
    arrival = {"air_hourly": "loaded_at", "weather_payloads": "fetched_at", "forecast_payloads": "issued_at", "snapshot_log": "ingested_at"}
    for name in ("stations", "model_runs", *arrival):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        if name in arrival:
            rows = rows.where(f"{arrival[name]} <= '{time}'")
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    want = {(r.series_id, h): (r.generated_from_timestamp, r[f"pm2_5_t_plus_{h}h"]) for r in jobs.forecast_latest(spark, str(tmp_path), time).collect()
            for h in (24, 48, 72)}
    # Up to the first time it never rained, so the table lacked inputs of the model.
    found = jobs.replay_forecasts(spark, root, (dry, time)).collect()
    assert found and {r.replay_time.day for r in found} == {28} and {(r.series_id, r.horizon_h): (r.generated_from_timestamp, pytest.approx(r.prediction)) for r in found} == want
    labels = {(r.series_id, r.timestamp): r for r in jobs.forward_mean_targets(spark, root).collect()}
    for r in found:
        followed = labels.get((r.series_id, r.generated_from_timestamp))
        assert r.actual == (followed and followed[f"target_pm2_5_t_plus_{r.horizon_h}h"])
