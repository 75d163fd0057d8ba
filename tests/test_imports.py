"""History exports of other providers, and outages of the live feed, against rows worked out by hand or one by one."""

import datetime as dt
import random

from smogcast.constants import MEASURES, POLLUTANTS
from smogcast.operators.outages import live_feed_outages
from smogcast.plans import jobs
from smogcast.sources import sinks

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)

# Made-up location names with everything that CSV could trip over.
NAMES = ['plain', ' outer spaces ', 'a,b;c', 'say "hi"', '"', 'back\\slash\\', '\\"', 'two\nlines', 'a\r\nb', "it's", '#tag', 'Zürich 東京', 'null', '\ttab']


def test_exports_come_back_whole_under_any_known_names(spark, tmp_path):
    rows = [(n, T0 + dt.timedelta(hours=i), *[None if (i + j) % 5 == 0 else i + j / 7 for j in range(10)]) for i, n in enumerate(NAMES)]
    table = spark.createDataFrame(rows, "series_id string, timestamp timestamp, " + ", ".join(f"{c} double" for c in MEASURES))
    other = table.withColumnsRenamed({"timestamp": "time", "pm2_5": "pm25", "ozone": "o3", "wind_speed": "wind_speed_kph"})
    layouts = {"canonical": table, "turned": other.select(*other.columns[::-1]), "partial": table.drop("wind_speed", "precipitation").selectExpr("'x' note", "*"),
               "no ozone": table.drop("ozone"), "no time": table.drop("timestamp", "co")}
    paths = {name: str(tmp_path / name) for name in layouts}
    for name, df in layouts.items():
        sinks.write_csv(df, paths[name])
    out = str(tmp_path / "out")
    found = {}
    for r in jobs.import_history_exports(spark, paths, out).collect():
        found.setdefault(r.export, []).append(tuple(r)[1:])
    want = sorted(map(tuple, table.collect()))
    assert sorted(found["canonical"]) == want and sorted(found["turned"]) == want
    assert sorted(found["partial"]) == [(*r[:-2], None, None) for r in want] and len(found) == 3
    assert {r.export: r.missing_columns for r in spark.read.parquet(f"{out}/rejected_exports").collect()} == {
        "no ozone": ["ozone"], "no time": ["timestamp"]}


def test_only_rejected_exports_give_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "bare")
    sinks.write_csv(spark.createDataFrame([("a",)], "series_id string"), path)
    out = str(tmp_path / "out")
    assert jobs.import_history_exports(spark, {"bare": path}, out).columns == ["export", "series_id", "timestamp", *MEASURES]
    assert spark.read.parquet(f"{out}/rejected_exports").first().missing_columns == ["timestamp", *POLLUTANTS]


def test_outages_match_a_poll_by_poll_walk(spark):
    rnd, polls = random.Random(3), []
    for key in "abc":
        at = source = T0
        for i in range(300):
            at += dt.timedelta(minutes=rnd.choice([0, 20, 60, 240]))
            if rnd.random() < (0.3 if i % 60 < 30 else 0.02):
                source = at - dt.timedelta(hours=rnd.choice([0, 1, 30]))
            polls.append((key, len(polls), at, None if rnd.random() < 0.05 else source))
    want = []
    for key in "abc":
        reading, run = None, None
        for _, _, at, source in (p for p in polls if p[0] == key and p[3]):
            reading = max(filter(None, (reading, source)))
            if at - reading > dt.timedelta(hours=24):
                run = run or [key, at, at, 0, reading, None]
                run[2:4] = at, run[3] + 1
            elif run:
                want.append((*run[:5], at))
                run = None
        want += [tuple(run)] if run else []
    rnd.shuffle(polls)
    table = spark.createDataFrame(polls, "series_id string, snapshot_id long, ingested_at_utc timestamp, source_time_iso timestamp")
    found = live_feed_outages(table)
    assert found.columns == ["series_id", "first_stale", "last_stale", "polls", "last_reading", "resumed_at"]
    utc = [tuple(v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in r) for r in found.collect()]
    assert len(want) > 5 and sorted(utc, key=str) == sorted(want, key=str)


def test_exactly_a_day_is_not_stale(spark):
    polls = [("a", i, T0 + dt.timedelta(hours=24, microseconds=i), T0) for i in range(2)]
    table = spark.createDataFrame(polls, "series_id string, snapshot_id long, ingested_at_utc timestamp, source_time_iso timestamp")
    (row,) = live_feed_outages(table).collect()
    assert row.polls == 1 and row.resumed_at is None and row.first_stale.microsecond == 1
    assert live_feed_outages(table.limit(0)).isEmpty()
