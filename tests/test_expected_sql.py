"""Jobs against independent DuckDB statements of what they return, on the small and the odd tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from smogcast.ml import registry
from smogcast.operators import profile
from smogcast.plans import jobs
from smogcast.sources import history

TABLES = ["stations", "air_hourly", "model_runs"]

CASES = {
    "ingest_air_history": (history.CLEAN_HISTORY_SQL, ["series_id", "timestamp"]),
    "parse_timestamps": (history.TIMESTAMP_AUDIT_SQL, ["timestamp_text"]),
    "pm25_to_aqi": (history.CLEAN_HISTORY_CTE + profile.HOURLY_AQI_SQL, ["series_id", "timestamp"]),
    "aqi_category": (history.CLEAN_HISTORY_CTE + profile.HOURLY_AQI_CATEGORY_SQL, ["series_id", "timestamp"]),
    "aqi_category_hours": (history.CLEAN_HISTORY_CTE + profile.CATEGORY_HOURS_SQL, ["series_id", "month", "category"]),
    "trend_series": (history.CLEAN_HISTORY_CTE + profile.DAILY_TREND_SQL, ["series_id", "bucket_start", "measure"]),
    "city_daily_aqi": (history.CLEAN_HISTORY_CTE + profile.CITY_DAILY_AQI_SQL, ["city", "date"]),
    "day1_alert_level": (history.CLEAN_HISTORY_CTE + profile.DAY1_ALERT_SQL, ["series_id", "local_date"]),
    "missing_value_profile": (history.CLEAN_HISTORY_CTE + profile.MISSING_VALUE_PROFILE_SQL, ["series_id", "column_name"]),
    "describe_numeric": (history.CLEAN_HISTORY_CTE + profile.DESCRIBE_NUMERIC_SQL, ["series_id", "column_name"]),
    "correlation_matrix": (history.CLEAN_HISTORY_CTE + profile.CORRELATION_SQL, ["series_id", "column_a", "column_b"]),
    "impute_median": (history.CLEAN_HISTORY_CTE + profile.IMPUTE_MEDIAN_SQL, ["series_id", "timestamp"]),
    "latest_row": (history.CLEAN_HISTORY_CTE + profile.LATEST_ROW_SQL, ["series_id"]),
    "resolve_model_run": (registry.RESOLVED_RUN_SQL, ["model_name", "horizon_h"]),
    "select_best_model": (registry.RANKED_RUNS_SQL, ["run_id"]),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    sql, key = CASES[name]
    got = [r.asDict() for r in getattr(jobs, name)(spark, root).collect()]
    want = _duck(root, sql)
    assert len(got) == len(want)
    index = {tuple(_norm(r[k]) for k in key): r for r in want}
    assert len(index) == len(want)
    for r in got:
        w = index[tuple(_norm(r[k]) for k in key)]
        for c, v in r.items():
            assert _close(_norm(v), _norm(w[c])), (name, c, r, w)
