import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from smogcast.ml.registry import LinearModel, resolve_model_run, select_best_model
from smogcast.ml.scoring import regression_metrics, score_horizons, with_overall
from smogcast.operators.splits import chronological_split, validation_split
from smogcast.schemas import MODEL_RUNS

UTC = dt.timezone.utc


def _labelled(spark, n, key="a"):
    rows = [(key, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=i), 1.0, 1.0, 1.0) for i in range(n)]
    return spark.createDataFrame(rows, "series_id string, timestamp timestamp, target_pm2_5_t_plus_24h double, "
                                       "target_pm2_5_t_plus_48h double, target_pm2_5_t_plus_72h double")


def test_splits_hundred_rows(spark):
    c = {r.split: r["count"] for r in chronological_split(_labelled(spark, 100)).groupBy("split").count().collect()}
    assert c == {"train": 80, "test": 20}
    v = {r.split: r["count"] for r in validation_split(_labelled(spark, 100)).groupBy("split").count().collect()}
    assert v == {"fit": 68, "validation": 12, "test": 20}


def test_split_omits_series_with_empty_side(spark):
    out = chronological_split(_labelled(spark, 100).unionByName(_labelled(spark, 1, "b")))
    assert {r.series_id for r in out.select("series_id").distinct().collect()} == {"a"}


def test_regression_metrics_example(spark):
    pairs = spark.createDataFrame([("t", 1.0, 1.0), ("t", 2.0, 2.0), ("t", 3.0, 5.0)], "target string, y double, prediction double")
    r = regression_metrics(pairs).first()
    assert r.rmse == pytest.approx((4 / 3) ** 0.5) and r.mae == pytest.approx(2 / 3) and r.r2 == pytest.approx(-1.0)
    const = spark.createDataFrame([("t", 2.0, 2.0), ("t", 2.0, 2.0)], "target string, y double, prediction double")
    assert regression_metrics(const).first().r2 == 1.0
    overall = {r.target: r for r in with_overall(regression_metrics(pairs.unionByName(
        pairs.withColumn("target", F.lit("u"))))).collect()}
    assert overall["overall"].n == 6 and overall["overall"].rmse == pytest.approx((4 / 3) ** 0.5)


def test_score_horizons_reasons(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, tzinfo=UTC), 2.0, 1.0), ("a", dt.datetime(2024, 1, 2, tzinfo=UTC), None, 1.0),
                                ("a", dt.datetime(2024, 1, 3, tzinfo=UTC), float("inf"), 1.0)],
                               "series_id string, timestamp timestamp, x double, y double")
    m = LinearModel(1, ["x", "y"], {24: 1.0, 48: 0.0, 72: 0.0}, {24: [("x", 2.0), ("y", 3.0)], 48: [("x", 1.0)], 72: [("y", 1.0)]})
    got = {(r.timestamp.day, r.horizon_h): (r.prediction, r.reason) for r in score_horizons(df, m).collect()}
    assert got[(1, 24)] == (8.0, None) and got[(1, 72)] == (1.0, None)
    assert got[(2, 24)] == (None, "null_input") and got[(3, 48)] == (None, "null_input")
    missing = LinearModel(1, ["x", "zz"], {24: 0.0}, {24: [("x", 1.0)]})
    assert {r.reason for r in score_horizons(df, missing, horizons=[24]).collect()} == {"missing_column"}


def _run(artifact, run, name, version, h, created, path="p", feats=("a", "b"), rmse=1.0):
    return (artifact, run, name, version, dt.datetime(2024, 1, created, tzinfo=UTC), h, "linear", "c", path, list(feats),
            0.0, [], None, None, rmse, None, None)


def test_resolve_and_rank_runs(spark):
    rows = [_run(1, 10, "m", 1, h, 1) for h in (24, 48, 72)]
    rows += [_run(4, 20, "m", 2, 24, 2), _run(5, 20, "m", 2, 48, 2, path=None), _run(6, 20, "m", 2, 72, 2)]   # missing artifact
    rows += [_run(7, 30, "m", 3, 24, 3), _run(8, 30, "m", 3, 48, 3), _run(9, 30, "m", 3, 72, 3, feats=("a",))]  # feature lists differ
    rows += [_run(10, 40, "n", 1, 24, 1)]
    runs = spark.createDataFrame(rows, MODEL_RUNS)
    chosen = resolve_model_run(runs).collect()
    assert {(r.model_name, r.version, r.horizon_h) for r in chosen} == {("m", 1, 24), ("m", 1, 48), ("m", 1, 72)}
    ranked = {r.run_id: r["rank"] for r in select_best_model(runs).collect()}
    assert ranked == {10: 1, 20: 2, 30: 3}


def _moments_data(spark, n=400, d=4, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[:, 3] = x[:, 2]                      # a duplicated feature makes the lasso minimiser non-unique
    y = x @ np.array([1.0, -2.0, 0.5, 0.5]) + rng.normal(scale=0.1, size=n) + 3.0
    rows = [tuple(map(float, r)) + (float(t), float(t), float(t)) for r, t in zip(x, y)]
    cols = [f"f{i}" for i in range(d)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y1 double, y2 double, y3 double")
    return df, cols, x, y


def test_hazard_per_row_equals_long_form(spark):
    from smogcast.ml.scoring import hazard_per_row, hazardous_alert

    df = spark.createDataFrame([("a", dt.datetime(2024, 1, d, tzinfo=UTC), x) for d, x in [(1, 100.0), (2, 10.0), (3, None), (4, 250.5)]],
                               "series_id string, timestamp timestamp, x double")
    m = LinearModel(1, ["x"], {24: 0.0, 48: 1.0, 72: -300.0}, {24: [("x", 1.0)], 48: [("x", 2.0)], 72: [("x", 1.0)]})
    a = sorted(map(tuple, hazard_per_row(df, m).collect()))
    b = sorted(map(tuple, hazardous_alert(score_horizons(df, m)).collect()))
    assert a == b
    assert [r[3] for r in a] == [False, False, None, True]
