"""Exploratory profiles and summary reports as grouped aggregates.

Wide per-column statistics are computed on a long (unpivoted) form so one
aggregate covers every column, and per-group quantiles use Spark's exact
``percentile`` or the mergeable ``percentile_approx`` sketch, which
aggregates partially before the shuffle and so tolerates a hot group.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.constants import AQI_BANDS, KEY, POLLUTANTS, TS
from smogcast.functions.aqi import aqi_category, aqi_colour, alert_level, pm25_to_aqi, unsafe_alert
from smogcast.functions.timeparse import utc_to_local

APPROX_ACCURACY = 10_000


def long_form(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    return df.unpivot(ids, cols, name, value)


def missing_value_profile(history: DataFrame, cols=POLLUTANTS, key: str = KEY) -> DataFrame:
    """Nulls per series and column before and after forward/backward filling.

    Filling leaves a null only when the whole column is null in the series,
    so the after-count needs no window: it is the row count when no value is present, else 0.
    """
    lf = long_form(history.select(key, *cols), [key], cols)
    agg = lf.groupBy(key, "column_name").agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("_present"))
    return agg.select(
        key, "column_name", "rows",
        (F.col("rows") - F.col("_present")).alias("nulls_before"),
        F.when(F.col("_present") == 0, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("nulls_after"),
    )


def describe_numeric(history: DataFrame, cols=POLLUTANTS, key: str = KEY, approx: bool = False,
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per series and column; nulls skipped.

    Exact quartiles interpolate linearly between neighbours at (count−1)·p;
    ``approx=True`` uses a rank-error-bounded sketch instead.
    """
    lf = long_form(history.select(key, *cols), [key], cols)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = (F.percentile_approx("value", probs, accuracy) if approx else F.percentile("value", probs))
    agg = lf.groupBy(key, "column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return agg.select(key, "column_name", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest code point) and its frequency per text column."""
    lf = long_form(df.select(*cols), [], cols)
    per_value = lf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    present = per_value.where(F.col("value").isNotNull())
    stats = present.groupBy("column_name").agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min_by(F.struct("value", "_n"), F.struct((-F.col("_n")).alias("k"), F.col("value").alias("v"))).alias("_top"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        F.col("_top.value").alias("top"),
        F.col("_top._n").cast("bigint").alias("freq"),
    )


def correlation_matrix(history: DataFrame, cols=POLLUTANTS, key: str = KEY) -> DataFrame:
    """Pearson r for every ordered pair per series over pair-complete rows.

    r is null with fewer than two pairs or a constant column; the matrix is
    symmetric by construction and its diagonal is exactly 1 where defined.
    """
    aggs = []
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    for i, j in pairs:
        a, b = cols[i], cols[j]
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n_{i}_{j}"), F.covar_samp(x, y).alias(f"c_{i}_{j}"),
                 F.var_samp(x).alias(f"vx_{i}_{j}"), F.var_samp(y).alias(f"vy_{i}_{j}")]
    wide = history.groupBy(key).agg(*aggs)
    rows = []
    for i, j in pairs:
        n, c, vx, vy = (F.col(f"{p}_{i}_{j}") for p in ("n", "c", "vx", "vy"))
        defined = (n >= 2) & (vx > 0) & (vy > 0)
        r = F.when(defined, F.lit(1.0) if i == j else F.least(F.greatest(c / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
        rows.append(F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"), n.alias("pairs"), r.alias("r")))
        if i != j:
            rows.append(F.struct(F.lit(cols[j]).alias("column_a"), F.lit(cols[i]).alias("column_b"), n.alias("pairs"), r.alias("r")))
    return wide.select(key, F.inline(F.array(*rows)))


def impute_median(history: DataFrame, cols=POLLUTANTS, key: str = KEY) -> DataFrame:
    """Replace each null with its series' median of that column (mean of the two middle values when even)."""
    med = history.groupBy(key).agg(*[F.percentile(c, 0.5).alias(f"_med_{c}") for c in cols])
    out = history.join(med, key, "left")
    return out.select(*[c for c in history.columns if c not in cols],
                      *[F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c) for c in cols])


def with_aqi(history: DataFrame) -> DataFrame:
    return history.withColumn("aqi", pm25_to_aqi(F.col("pm2_5")))


def aqi_rows(history: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    return history.select(key, ts, "pm2_5", pm25_to_aqi(F.col("pm2_5")).alias("aqi"))


def aqi_category_rows(history: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    a = aqi_rows(history, key, ts)
    return a.select(key, ts, "aqi", aqi_category(F.col("aqi")).alias("category"), aqi_colour(F.col("aqi")).alias("colour"))


def trend_series(history: DataFrame, unit: str = "day", key: str = KEY, ts: str = TS) -> DataFrame:
    """Mean and count of PM2.5, PM10 and AQI per series and time bucket; empty combinations omitted."""
    base = history.select(key, F.date_trunc(unit, ts).alias("bucket_start"), "pm2_5", "pm10",
                          pm25_to_aqi(F.col("pm2_5")).cast("double").alias("aqi"))
    lf = base.unpivot([key, "bucket_start"], ["pm2_5", "pm10", "aqi"], "measure", "value")
    agg = lf.groupBy(key, "bucket_start", "measure").agg(F.count("value").alias("n"), F.avg("value").alias("value"))
    return agg.where(F.col("n") > 0)


def city_daily_aqi(history: DataFrame, stations: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Daily PM2.5 mean, AQI and category per city across its locations.

    Aggregated per (city, date, series) first so the distinct station count
    is a plain count and a large city is reduced map-side before the final shuffle.
    """
    rows = history.select(key, ts, "pm2_5").join(stations.select(key, "city"), key, "inner")
    per = rows.groupBy("city", F.to_date(ts).alias("date"), key).agg(
        F.count("pm2_5").alias("_h"), F.sum("pm2_5").alias("_s"))
    agg = per.groupBy("city", "date").agg(
        F.count_if(F.col("_h") > 0).alias("stations"), F.sum("_h").alias("hours"), F.sum("_s").alias("_s"))
    agg = agg.where(F.col("hours") > 0).withColumn("mean_pm2_5", F.col("_s") / F.col("hours"))
    aqi = pm25_to_aqi(F.col("mean_pm2_5"))
    return agg.select("city", "date", "stations", "hours", "mean_pm2_5", aqi.alias("aqi"), aqi_category(aqi).alias("category"))


def city_pm25_quantiles(history: DataFrame, stations: DataFrame, accuracy: int = APPROX_ACCURACY,
                        key: str = KEY) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of hourly PM2.5 per city."""
    rows = history.select(key, "pm2_5").where(F.col("pm2_5").isNotNull()).join(stations.select(key, "city"), key, "inner")
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pm2_5", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy).alias("_q"))
    return agg.select("city", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def aqi_category_hours(history: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Hours per AQI category for each series and UTC month."""
    rows = aqi_category_rows(history, key, ts).where(F.col("category").isNotNull())
    return rows.groupBy(key, F.trunc(F.to_date(ts), "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("hours"))


def day1_alert_level(history: DataFrame, stations: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Alert level of each series' local-day mean PM2.5 (alert ≥ 150 AQI, caution ≥ 100)."""
    rows = history.select(key, ts, "pm2_5").join(stations.select(key, "utc_offset_min"), key, "inner")
    local_date = F.to_date(utc_to_local(F.col(ts), F.col("utc_offset_min")))
    agg = rows.groupBy(key, local_date.alias("local_date")).agg(F.avg("pm2_5").alias("daily_pm2_5")).where(
        F.col("daily_pm2_5").isNotNull())
    aqi = pm25_to_aqi(F.col("daily_pm2_5"))
    return agg.select(key, "local_date", "daily_pm2_5", aqi.alias("aqi"), alert_level(aqi).alias("alert_level"),
                      unsafe_alert(aqi).alias("unsafe_alert"))


# --- expected-result SQL (DuckDB) over the clean history CTE -------------------------------

def _aqi_sql_expr() -> str:
    """DuckDB CASE for PM2.5 → AQI built from the same band table, every constant a DOUBLE."""
    c = "least(greatest({c}, CAST(0.0 AS DOUBLE)), CAST(500.4 AS DOUBLE))"
    parts = []
    for i, (c_lo, c_hi, i_lo, i_hi) in enumerate(AQI_BANDS):
        parts.append(f"WHEN {c} <= CAST({c_hi!r} AS DOUBLE) THEN (CAST({float(i_hi - i_lo)!r} AS DOUBLE) / "
                     f"(CAST({c_hi!r} AS DOUBLE) - CAST({c_lo!r} AS DOUBLE))) * ({c} - CAST({c_lo!r} AS DOUBLE)) "
                     f"+ CAST({float(i_lo)!r} AS DOUBLE)")
        if i + 1 < len(AQI_BANDS):
            parts.append(f"WHEN {c} < CAST({AQI_BANDS[i + 1][0]!r} AS DOUBLE) THEN CAST({float(i_hi)!r} AS DOUBLE)")
    body = " ".join(parts)
    return ("CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL ELSE CAST(round_even(CASE " + body
            + " ELSE CAST(500.0 AS DOUBLE) END, 0) AS INTEGER) END")


AQI_SQL_EXPR = _aqi_sql_expr()

CATEGORY_SQL_EXPR = """CASE WHEN {a} IS NULL THEN NULL WHEN {a} <= 50 THEN 'Good' WHEN {a} <= 100 THEN 'Moderate'
    WHEN {a} <= 150 THEN 'Unhealthy (Sensitive)' WHEN {a} <= 200 THEN 'Unhealthy' WHEN {a} <= 300 THEN 'Very Unhealthy'
    ELSE 'Hazardous' END"""

HOURLY_AQI_SQL = "SELECT series_id, timestamp, pm2_5, " + AQI_SQL_EXPR.format(c="pm2_5") + " AS aqi FROM clean_history"

HOURLY_AQI_CATEGORY_SQL = ("SELECT series_id, timestamp, aqi, " + CATEGORY_SQL_EXPR.format(a="aqi") + " AS category, "
                           "CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 50 THEN '#2e7d32' WHEN aqi <= 100 THEN '#ef6c00' "
                           "WHEN aqi <= 150 THEN '#f9a825' WHEN aqi <= 200 THEN '#d32f2f' WHEN aqi <= 300 THEN '#6a1b9a' "
                           "ELSE '#4e342e' END AS colour FROM (" + HOURLY_AQI_SQL + ")")

CATEGORY_HOURS_SQL = ("SELECT series_id, CAST(date_trunc('month', timestamp) AS DATE) AS month, category, count(*) AS hours "
                      "FROM (" + HOURLY_AQI_CATEGORY_SQL + ") WHERE category IS NOT NULL GROUP BY ALL")

DAILY_TREND_SQL = """
SELECT series_id, date_trunc('day', timestamp) AS bucket_start, measure, count(value) AS n, avg(value) AS value
FROM (SELECT series_id, timestamp, 'pm2_5' AS measure, pm2_5 AS value FROM clean_history
      UNION ALL SELECT series_id, timestamp, 'pm10', pm10 FROM clean_history
      UNION ALL SELECT series_id, timestamp, 'aqi', CAST(""" + AQI_SQL_EXPR.format(c="pm2_5") + """ AS DOUBLE) FROM clean_history)
GROUP BY ALL HAVING count(value) > 0
"""

CITY_DAILY_AQI_SQL = """
SELECT city, date, stations, hours, mean_pm2_5, aqi, """ + CATEGORY_SQL_EXPR.format(a="aqi") + """ AS category
FROM (SELECT city, date, stations, hours, mean_pm2_5, """ + AQI_SQL_EXPR.format(c="mean_pm2_5") + """ AS aqi
      FROM (SELECT s.city, CAST(h.timestamp AS DATE) AS date, count(DISTINCT CASE WHEN h.pm2_5 IS NOT NULL THEN h.series_id END) AS stations,
                   count(h.pm2_5) AS hours, avg(h.pm2_5) AS mean_pm2_5
            FROM clean_history h JOIN stations s ON h.series_id = s.series_id GROUP BY ALL) WHERE hours > 0)
"""

DAY1_ALERT_SQL = """
SELECT series_id, local_date, daily_pm2_5, aqi,
       CASE WHEN aqi >= 150 THEN 'alert' WHEN aqi >= 100 THEN 'caution' ELSE 'safe' END AS alert_level, aqi >= 150 AS unsafe_alert
FROM (SELECT series_id, local_date, daily_pm2_5, """ + AQI_SQL_EXPR.format(c="daily_pm2_5") + """ AS aqi
      FROM (SELECT h.series_id, CAST(h.timestamp + to_minutes(s.utc_offset_min) AS DATE) AS local_date, avg(h.pm2_5) AS daily_pm2_5
            FROM clean_history h JOIN stations s ON h.series_id = s.series_id GROUP BY ALL) WHERE daily_pm2_5 IS NOT NULL)
"""

_POLLUTANT_UNION = " UNION ALL ".join(
    f"SELECT series_id, timestamp, '{c}' AS column_name, {c} AS value FROM clean_history" for c in POLLUTANTS)

MISSING_VALUE_PROFILE_SQL = f"""
SELECT series_id, column_name, count(*) AS rows, count(*) - count(value) AS nulls_before,
       CASE WHEN count(value) = 0 THEN count(*) ELSE 0 END AS nulls_after
FROM ({_POLLUTANT_UNION}) GROUP BY ALL
"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT series_id, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({_POLLUTANT_UNION}) GROUP BY ALL
"""

CORRELATION_SQL = "SELECT series_id, column_a, column_b, pairs, r FROM (" + " UNION ALL ".join(
    f"""SELECT series_id, '{a}' AS column_a, '{b}' AS column_b,
        count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs,
        CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
              AND var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
             THEN {'1.0' if a == b else f'covar_samp({a}, {b}) / sqrt(var_samp({a}) FILTER (WHERE {b} IS NOT NULL) * var_samp({b}) FILTER (WHERE {a} IS NOT NULL))'}
        END AS r FROM clean_history GROUP BY series_id"""
    for a in POLLUTANTS for b in POLLUTANTS) + ")"

IMPUTE_MEDIAN_SQL = "SELECT h.series_id, h.timestamp, " + ", ".join(
    f"coalesce(h.{c}, m.{c}) AS {c}" for c in POLLUTANTS) + " FROM clean_history h JOIN (SELECT series_id, " + ", ".join(
    f"median({c}) AS {c}" for c in POLLUTANTS) + " FROM clean_history GROUP BY series_id) m ON h.series_id = m.series_id"

LATEST_ROW_SQL = "SELECT * FROM clean_history QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY timestamp DESC) = 1"
