import pytest
from pyspark.sql import functions as F

from smogcast.functions.aqi import alert_level, aqi_category, aqi_colour, pm25_to_aqi


def _aqi(spark, values, gap="lower_top"):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "pm double")
    return [r[0] for r in df.select(pm25_to_aqi(F.col("pm"), gap)).collect()]


def test_band_examples(spark):
    values = [-1, 3, 9, 12, 12.1, 20, 35.4, 35.5, 100, 250.5, 600]
    assert _aqi(spark, values) == [0, 12, 38, 50, 51, 68, 100, 101, 174, 301, 500]


def test_gap_between_bands(spark):
    assert _aqi(spark, [12.05]) == [50]
    assert _aqi(spark, [12.05], gap="top_of_scale") == [500]


def test_null_stays_null(spark):
    assert _aqi(spark, [None]) == [None]


def test_category_and_alert_thresholds_differ(spark):
    df = spark.createDataFrame([(55.3,)], "pm double").select(pm25_to_aqi(F.col("pm")).alias("a"))
    r = df.select("a", aqi_category(F.col("a")).alias("c"), aqi_colour(F.col("a")).alias("k"),
                  alert_level(F.col("a")).alias("l")).first()
    assert (r.a, r.c, r.k, r.l) == (150, "Unhealthy (Sensitive)", "#f9a825", "alert")


@pytest.mark.parametrize("aqi,label", [(50, "Good"), (51, "Moderate"), (100, "Moderate"), (101, "Unhealthy (Sensitive)"),
                                       (151, "Unhealthy"), (300, "Very Unhealthy"), (301, "Hazardous")])
def test_category_edges(spark, aqi, label):
    assert spark.range(1).select(aqi_category(F.lit(aqi))).first()[0] == label


def test_alert_levels(spark):
    df = spark.createDataFrame([(99,), (100,), (149,), (150,), (None,)], "a int")
    assert [r[0] for r in df.select(alert_level(F.col("a"))).collect()] == ["safe", "caution", "caution", "alert", None]
