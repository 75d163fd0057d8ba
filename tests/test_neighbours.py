import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smogcast.constants import MEASURES
from smogcast.operators import neighbours, windows
from smogcast.plans.features import derived_features


@pytest.fixture
def hours(spark):
    """Series of 200, 90 and 5 hours with nulls and values that are not numbers."""
    rnd = random.Random(5)
    rows = []
    for name, n in (("a", 200), ("b", 90), ("c", 5)):
        for i in range(n):
            values = [rnd.uniform(0, 300) for _ in MEASURES]
            if name == "a" and i in (90, 91):
                values = [None if i == 90 else float("nan")] * len(MEASURES)
            rows.append((name, i, *values))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "series_id string, hour long, " + ", ".join(f"{c} double" for c in MEASURES))
    return df.select("series_id", F.timestamp_seconds(F.col("hour") * 3600).alias("timestamp"), *MEASURES)


@pytest.mark.parametrize("batch", [7, 60, 10_000])
def test_neighbours_by_window_expressions(spark, hours, batch):
    w = windows.series_window()
    by_window = {**windows.rolling_exprs(w), **windows.lag_exprs(w), **windows.lead_exprs(w), **windows.target_exprs(w)}
    expected = hours.select("series_id", "timestamp", *[e.alias(n) for n, e in by_window.items()]).orderBy("series_id", "timestamp").collect()
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, batch)
    try:
        got = neighbours.add_neighbours(hours).orderBy("series_id", "timestamp").collect()
    finally:
        spark.conf.set(size, before)
    assert len(got) == len(expected) == 295
    for name in by_window:
        want = [r[name] for r in expected]
        assert [r[name] for r in got] == [v if v is None else pytest.approx(v, rel=1e-12 if "_std_" in name else 0, abs=0, nan_ok=True) for v in want], name


def test_features_visit_no_frame_of_rows_anew(spark, hours):
    stations = spark.createDataFrame([("a", 60)], "series_id string, utc_offset_min int")
    plan = derived_features(hours, stations)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"RowFrame, -\d+, currentrow", plan)


@pytest.mark.parametrize("rows", [1, 2, 5, 6])
def test_fewer_rows_than_a_frame(rows):
    found = neighbours.rolling(pa.array([2.0] * rows), 6, np.arange(rows))
    assert found["mean"].to_pylist() == [None] * min(rows, 5) + [2.0] * (rows - 5)
