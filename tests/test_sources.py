import datetime as dt
import json

from pyspark.sql import functions as F

from smogcast.functions.timeparse import parse_local_time
from smogcast.schemas import AIR_HOURLY, AIR_PAYLOADS, SNAPSHOT_LOG, STATIONS
from smogcast.sources import history, payloads, snapshots

UTC = dt.timezone.utc


def _stations(spark, rows=(("st-1", 300), ("st-2", -60))):
    return spark.createDataFrame([(s, s, "City", "XX", 0.0, 0.0, off, "UTC", None, dt.datetime(2020, 1, 1, tzinfo=UTC))
                                  for s, off in rows], STATIONS)


def test_time_layouts_are_strict(spark):
    texts = ["2024-03-01T10:00", " 2024-03-01 10:00:00 ", "2024/03/01 10:00", "2024-02-30T10:00", "2024-03-01T10:00:00",
             "n/a", "", "NaT", "--", "2024-03-01 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
    ok = dt.datetime(2024, 3, 1, 10, 0)
    assert got == [ok, ok, ok, None, None, None, None, None, None, None]


def _air(spark, rows):
    return spark.createDataFrame([(s, t, *vals, dt.datetime(*la, tzinfo=UTC)) for s, t, vals, la in rows], AIR_HOURLY)


def test_history_latest_load_wins_then_greatest_measures(spark):
    six = lambda x: (x, 1.0, 1.0, 1.0, 1.0, 1.0)
    rows = [
        ("st-1", "2024-03-01T10:00", six(5.0), (2024, 3, 2)),
        ("st-1", "2024-03-01 10:00:00", six(9.0), (2024, 3, 3)),      # later load wins
        ("st-1", "2024-03-01T11:00", six(None), (2024, 3, 3)),
        ("st-1", "2024-03-01T11:00", six(2.0), (2024, 3, 3)),          # tie: non-null beats null
        ("st-1", "2024-03-01T12:00", (float("nan"), float("inf"), -3.0, 1.0, 1.0, 1.0), (2024, 3, 3)),
        ("st-9", "2024-03-01T10:00", six(1.0), (2024, 3, 3)),          # no station
        ("st-1", "n/a", six(1.0), (2024, 3, 3)),                        # unparseable
    ]
    h = history.ingest_air_history(_air(spark, rows), _stations(spark))
    got = {r.timestamp.replace(tzinfo=None): r for r in h.collect()}
    # Local time minus the offset of 300 minutes gives the UTC hour.
    assert sorted(got) == [dt.datetime(2024, 3, 1, 5), dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 1, 7)]
    assert got[dt.datetime(2024, 3, 1, 5)].pm10 == 9.0
    assert got[dt.datetime(2024, 3, 1, 6)].pm10 == 2.0
    r = got[dt.datetime(2024, 3, 1, 7)]
    assert (r.pm10, r.pm2_5, r.carbon_monoxide) == (None, None, -3.0)


def _payload(times, arrays):
    return json.dumps({"latitude": 0, "hourly": {"time": times, **arrays}})


def test_validate_and_flatten_hourly(spark):
    keys = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]
    good = _payload(["2024-03-01T10:00", "2024-03-01T11:00"], {k: [1.5, None] for k in keys})
    odd = _payload(["2024-03-01T10:00", "bad"], {**{k: [1, 2] for k in keys}, "ozone": ["3.5", True]})
    bodies = [
        (1, good), (1, good),                                    # repeated delivery counts once
        (2, "not json"),
        (3, json.dumps({"error": True, "reason": "made up for the test"})),
        (4, _payload(["2024-03-01T10:00"], {k: [1.0] for k in keys[:-1]})),
        (5, _payload(["2024-03-01T10:00"], {**{k: [1.0] for k in keys}, "ozone": [1.0, 2.0]})),
        (6, odd),
    ]
    df = spark.createDataFrame([(i, "st-1", dt.datetime(2024, 3, 2, tzinfo=UTC), b) for i, b in bodies], AIR_PAYLOADS)
    verdicts = {r.record_id: r.reason for r in payloads.validate_hourly(df, "air_payloads").collect()}
    assert verdicts == {1: None, 2: "invalid_json", 3: "missing_hourly", 4: "missing_key", 5: "length_mismatch", 6: None}
    flat = {(r.payload_id, r.position): r for r in payloads.flatten_pollutant_payload(df).collect()}
    assert sorted(flat) == [(1, 0), (1, 1), (6, 0), (6, 1)]
    assert flat[(1, 0)].pm10 == 1.5 and flat[(1, 1)].pm10 is None
    assert flat[(6, 1)].timestamp is None
    # A quoted number and a boolean are not numbers.
    assert flat[(6, 0)].ozone is None and flat[(6, 1)].ozone is None and flat[(6, 0)].pm10 == 1.0


def _snap(sid, series, ingested, body):
    return (sid, series, ingested, json.dumps(body) if isinstance(body, dict) else body)


def test_snapshot_parse_and_staleness(spark):
    ok = {"status": "ok", "data": {"aqi": "62", "dominentpol": "pm25",
                                   "time": {"s": "2024-03-05 13:00:00", "tz": "+05:00", "iso": "2024-03-05T13:00:00+05:00"},
                                   "iaqi": {"pm25": {"v": 39.1}, "t": {"v": 20.0}}, "city": {"name": " city "}}}
    no_city = {"status": "ok", "data": {"aqi": "-", "time": {"iso": "2024-03-05T13:00:00+05:00"}, "iaqi": {}}}
    rows = [
        _snap(1, "st-1", dt.datetime(2024, 3, 5, 9, 0, tzinfo=UTC), ok),
        _snap(1, "st-1", dt.datetime(2024, 3, 5, 9, 0, tzinfo=UTC), ok),
        _snap(2, "st-1", dt.datetime(2024, 3, 6, 8, 0, tzinfo=UTC), no_city),          # exactly 24 h old: kept
        _snap(3, "st-1", dt.datetime(2024, 3, 6, 8, 0, 1, tzinfo=UTC), no_city),       # one second more: stale
        _snap(4, "st-1", dt.datetime(2024, 3, 5, 9, 0, tzinfo=UTC), {"status": "nok", "data": "made up for the test"}),
        _snap(5, "st-1", dt.datetime(2024, 3, 5, 9, 0, tzinfo=UTC), {"status": "ok"}),
    ]
    log = spark.createDataFrame(rows, SNAPSHOT_LOG)
    st = _stations(spark)
    parsed = {r.snapshot_id: r for r in snapshots.parse_snapshot_payload(log, st).collect()}
    assert sorted(parsed) == [1, 2, 3]
    assert parsed[1].city == " city " and parsed[2].city == "City"
    assert parsed[1].aqi == 62.0 and parsed[2].aqi is None
    assert parsed[1].pm25 == 39.1 and parsed[1].temperature_c == 20.0 and parsed[1].pm10 is None
    assert parsed[1].source_time_iso.astimezone(UTC).replace(tzinfo=None) == dt.datetime(2024, 3, 5, 8)
    accepted = {r.snapshot_id for r in snapshots.ingest_snapshots(log, st).collect()}
    assert accepted == {1, 2}
    verdicts = {r.record_id: r.reason for r in payloads.validate_snapshots(log).collect()}
    assert verdicts == {1: None, 2: None, 3: None, 4: "status_not_ok", 5: "missing_data"}


def test_upsert_is_order_independent(spark):
    six = lambda x: (x, 1.0, 1.0, 1.0, 1.0, 1.0)
    base = _air(spark, [("st-1", "2024-03-01T10:00", six(5.0), (2024, 3, 2))])
    st = _stations(spark)
    rows = history.history_rows(base, st)
    later = rows.withColumn("pm10", F.lit(7.0)).withColumn(history.ARRIVAL, F.lit("2024-03-05").cast("timestamp")) \
        .withColumn(history.PRIORITY, F.lit(1)).withColumn(history.PAYLOAD_ID, F.lit(10).cast("bigint"))
    one = history.upsert_rows(history.upsert_rows(rows, later), later)
    two = history.upsert_rows(later, rows)
    assert [r.pm10 for r in one.collect()] == [7.0] == [r.pm10 for r in two.collect()]


def test_typed_fast_path_equals_exact_path(spark, data_dir):
    import os

    from smogcast.catalog import Sources

    src = Sources(spark, os.path.join(data_dir, "odd"))
    for fn, table in [(payloads.flatten_pollutant_payload, src.air_payloads),
                      (payloads.flatten_weather_payload, src.weather_payloads),
                      (payloads.flatten_forecast_payload, src.forecast_payloads)]:
        fast, exact = fn(table), fn(table, exact=True)
        assert fast.count() == exact.count()
        assert fast.exceptAll(exact).count() == 0 and exact.exceptAll(fast).count() == 0


def test_bodies_are_parsed_once(spark):
    polls, air = spark.createDataFrame([], SNAPSHOT_LOG), spark.createDataFrame([], AIR_PAYLOADS)
    for rows in (snapshots.ingest_snapshots(polls, _stations(spark)), payloads.flatten_pollutant_payload(air)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString().lower()
        assert (plan.count("parsejson"), plan.count("from_json")) == (1, 1)
