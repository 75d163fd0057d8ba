import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from smogcast.operators import windows


def _series(spark, values, key="s1", start="2024-01-01 00:00:00"):
    base = pd.Timestamp(start)
    rows = [(key, (base + pd.Timedelta(hours=i)).to_pydatetime(), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, timestamp timestamp, pm2_5 double")


def _col(df, name):
    return [r[name] for r in df.orderBy("series_id", "timestamp").collect()]


def test_fill_forward_then_backward(spark):
    df = windows.fill_forward_backward(_series(spark, [None, 2, None, 5, None]), ["pm2_5"])
    assert _col(df, "pm2_5") == [2, 2, 2, 5, 5]


def test_fill_all_null_stays_null_and_series_do_not_borrow(spark):
    a = _series(spark, [None, None], key="a")
    b = _series(spark, [7, None], key="b")
    df = windows.fill_forward_backward(a.unionByName(b), ["pm2_5"])
    assert _col(df, "pm2_5") == [None, None, 7, 7]


def test_rolling_width_three(spark):
    df = _series(spark, [1, 2, 3, 4]).withColumn("pm10", F.col("pm2_5"))
    out = df.select("series_id", "timestamp", *[e.alias(n) for n, e in windows.rolling_exprs(windows.series_window(), [3]).items()])
    assert _col(out, "pm2_5_roll_mean_3h") == [None, None, 2.0, 3.0]
    assert _col(out, "pm2_5_roll_std_3h") == [None, None, 1.0, 1.0]
    assert _col(out, "pm2_5_roll_max_3h") == [None, None, 3.0, 4.0]


def test_rolling_null_inside_window_gives_null(spark):
    df = _series(spark, [1, None, 3, 4, 5]).withColumn("pm10", F.col("pm2_5"))
    out = df.select("series_id", "timestamp", *[e.alias(n) for n, e in windows.rolling_exprs(windows.series_window(), [3]).items()])
    assert _col(out, "pm2_5_roll_mean_3h") == [None, None, None, None, 4.0]


def test_long_windows_from_short_ones(spark):
    rnd = random.Random(3)
    values = [rnd.uniform(0, 300) for _ in range(150)] + [7.3] * 80 + [None] + [rnd.uniform(0, 300) for _ in range(80)]
    df = _series(spark, values).withColumn("pm10", F.col("pm2_5") * 2)
    df = df.unionByName(df.limit(60).withColumn("series_id", F.lit("short")))
    w = windows.series_window()
    frames = {**windows.rolling_exprs(w), **windows.target_exprs(w)}
    expected = df.select("series_id", "timestamp", *[e.alias(n) for n, e in frames.items()]).orderBy("series_id", "timestamp").collect()
    combined = windows.add_rolling(df)
    got = combined.withColumns(windows.target_exprs_of_means(w)).select(*expected[0].asDict()).orderBy("series_id", "timestamp").collect()
    for name in frames:
        if "roll_mean" in name or "target" in name:
            assert [r[name] for r in got] == [r[name] for r in expected]
        assert [r[name] for r in got] == [v if v is None else pytest.approx(v, rel=1e-12, abs=1e-12) for v in (r[name] for r in expected)]
    # Spreads are added up row by row for the shortest width alone.
    assert combined._jdf.queryExecution().optimizedPlan().toString().count("var_pop(") == 2


def test_ewm_span_three(spark):
    out = windows.add_ewm(_series(spark, [1, 2, 3, 4]), spans=[3])
    assert _col(out, "pm2_5_ewm_mean_3h") == pytest.approx([1, 1.5, 2.25, 3.125])


def test_ewm_matches_pandas_across_blocks(spark):
    rng = np.random.default_rng(7)
    values = (rng.gamma(2.0, 20.0, 5000) - 5).round(1)
    out = windows.add_ewm(_series(spark, values.tolist()))
    for span in (12, 24):
        expected = pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()
        got = np.array(_col(out, f"pm2_5_ewm_mean_{span}h"))
        assert np.max(np.abs(got - expected) / np.maximum(1.0, np.abs(expected))) < 1e-9


def test_ewm_all_null_series(spark):
    out = windows.add_ewm(_series(spark, [None, None, None]))
    assert _col(out, "pm2_5_ewm_mean_12h") == [None, None, None]


def test_pct_change_zero_previous_is_null(spark):
    df = _series(spark, [1, 0, 2])
    out = df.select("series_id", "timestamp", windows.pct_change_expr(windows.series_window()).alias("r"))
    assert _col(out, "r") == [None, -1.0, None]


def test_forward_mean_targets_on_ramp(spark):
    df = _series(spark, list(range(1, 201)))
    out = df.select("series_id", "timestamp", *[e.alias(n) for n, e in windows.target_exprs(windows.series_window()).items()])
    rows = out.orderBy("timestamp").collect()
    assert (rows[0]["target_pm2_5_t_plus_24h"], rows[0]["target_pm2_5_t_plus_48h"], rows[0]["target_pm2_5_t_plus_72h"]) == (13.5, 37.5, 61.5)
    assert all(r["target_pm2_5_t_plus_72h"] is None for r in rows[-72:])
    assert rows[-73]["target_pm2_5_t_plus_72h"] is not None


def test_lags_and_diffs_count_rows(spark):
    df = _series(spark, [5, 7, 10, 20])
    w = windows.series_window()
    out = df.select("series_id", "timestamp", F.lag("pm2_5", 3).over(w).alias("l3"),
                    *[e.alias(n) for n, e in windows.diff_exprs(w, [1, 3]).items()])
    assert _col(out, "l3") == [None, None, None, 5.0]
    assert _col(out, "pm2_5_diff_1h") == [None, 2.0, 3.0, 10.0]
    assert _col(out, "pm2_5_diff_3h") == [None, None, None, 15.0]


def test_row_ids(spark):
    df = _series(spark, [1, 2, 3]).unionByName(_series(spark, [4], key="s2"))
    out = windows.assign_row_ids(df)
    assert sorted((r.series_id, r.id) for r in out.collect()) == [("s1", 1), ("s1", 2), ("s1", 3), ("s2", 1)]


def test_ewm_terms_needed():
    assert windows.ewm_terms_needed(12) == 221
    assert windows.ewm_terms_needed(24) == 442
    assert math.isclose(windows.ewm_decay(3), 0.5)
