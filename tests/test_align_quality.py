import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogcast.operators import quality
from smogcast.operators.align import asof_nearest, join_covariates, latest_row

UTC = dt.timezone.utc


def _ts(h, m=0, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


def _asof(spark, probes, lookups, tol):
    p = spark.createDataFrame([(i, "a", t) for i, t in probes], "pid int, series_id string, pts timestamp")
    lk = spark.createDataFrame([("a", t, float(v)) for t, v in lookups], "series_id string, timestamp timestamp, v double")
    m = asof_nearest(p, lk, probe_ts="pts", lookup_ts="timestamp", tolerance_hours=tol, probe_key=["pid"], payload=["v"])
    return {r.pid: (r.matched_timestamp.astimezone(UTC) if r.matched_timestamp else None, r.v) for r in m.collect()}


def test_asof_tie_goes_to_earlier(spark):
    got = _asof(spark, [(1, _ts(10, 30))], [(_ts(10), 1), (_ts(11), 2)], 2)
    assert got[1] == (_ts(10), 1.0)


def test_asof_tolerance_inclusive(spark):
    got = _asof(spark, [(1, _ts(12)), (2, _ts(12, 0, 1))], [(_ts(10), 1)], 2)
    assert got[1] == (_ts(10), 1.0)
    assert 2 not in got


def test_asof_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    probes = [(i, _ts(0) + dt.timedelta(minutes=rnd.randrange(0, 24 * 60))) for i in range(200)]
    lookups = [(_ts(0) + dt.timedelta(minutes=rnd.randrange(0, 24 * 60)), j) for j in range(40)]
    got = _asof(spark, probes, lookups, 1)
    for pid, t in probes:
        best = min(lookups, key=lambda lv: (abs((lv[0] - t).total_seconds()), lv[0]))
        within = abs((best[0] - t).total_seconds()) <= 3600
        assert (pid in got) == within
        if within:
            assert got[pid][0] == best[0]


def test_join_covariates_left_value_wins(spark):
    left = spark.createDataFrame([("a", _ts(1), 20.0), ("a", _ts(2), None)], "series_id string, timestamp timestamp, t double")
    right = spark.createDataFrame([("a", _ts(1), 25.0, 1.0), ("a", _ts(2), 25.0, 2.0)],
                                  "series_id string, timestamp timestamp, t double, h double")
    out = {r.timestamp.astimezone(UTC): r for r in join_covariates(left, right).collect()}
    assert out[_ts(1)].t == 20.0 and out[_ts(2)].t == 25.0 and out[_ts(2)].h == 2.0


def test_latest_row(spark):
    df = spark.createDataFrame([("a", _ts(1), 1.0), ("a", _ts(3), None), ("b", _ts(2), 3.0)], "series_id string, timestamp timestamp, x double")
    got = {r.series_id: (r.timestamp.astimezone(UTC), r.x) for r in latest_row(df).collect()}
    assert got == {"a": (_ts(3), None), "b": (_ts(2), 3.0)}


def _merged(spark, nulls, n=100):
    from smogcast.constants import MEASURES
    rows = []
    for i in range(n):
        vals = [None if (c == "pm10" and i < nulls) else 1.0 for c in MEASURES]
        rows.append(("a", _ts(0) + dt.timedelta(hours=i), *vals))
    return spark.createDataFrame(rows, "series_id string, timestamp timestamp, " + ", ".join(f"{c} double" for c in MEASURES))


@pytest.mark.parametrize("nulls,passed", [(35, True), (36, False)])
def test_input_gate_null_ratio(spark, nulls, passed):
    r = quality.input_quality_gate(_merged(spark, nulls)).first()
    assert r.passed is passed and r.worst_column == "pm10" and r.rows == 100 and r.missing_hours == 0


def test_input_gate_gaps_and_strict_mode(spark):
    df = _merged(spark, 0, 10).where(~F.hour("timestamp").isin(3, 4))
    r = quality.input_quality_gate(df).first()
    assert r.missing_hours == 2 and r.duplicate_timestamps == 0 and r.passed
    bad = quality.input_quality_gate(_merged(spark, 50))
    with pytest.raises(quality.QualityGateError):
        quality.enforce_quality(bad)


def test_ties_in_worst_column_go_to_earlier(spark):
    from smogcast.constants import MEASURES
    rows = [("a", _ts(0), *[None if c in ("ozone", "pm2_5") else 1.0 for c in MEASURES]), ("a", _ts(1), *[1.0] * len(MEASURES))]
    df = spark.createDataFrame(rows, "series_id string, timestamp timestamp, " + ", ".join(f"{c} double" for c in MEASURES))
    assert quality.input_quality_gate(df).first().worst_column == "pm2_5"


def test_freshness_and_prune(spark):
    df = spark.createDataFrame([("a", _ts(0), 0.0), ("a", _ts(1), 0.0)], "series_id string, timestamp timestamp, precipitation double")
    r = quality.feature_freshness(df, "2024-01-03 01:30:00").first()
    assert r.age_hours == pytest.approx(48.5) and r.is_stale
    with pytest.raises(quality.QualityGateError):
        quality.feature_freshness(df, "2024-01-03 01:30:00", enforce=True)
    dec = quality.prune_decision(df).collect()
    assert len(dec) == 9 and all(r.dropped for r in dec)
