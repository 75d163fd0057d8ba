"""How inputs and forecasts compare with what was observed: skill, alerts, overrides and gaps.

All reports are grouped aggregates of matched rows; none keeps a row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.constants import KEY, POLLUTANTS, TS, WEATHER
from smogcast.functions.aqi import pm25_to_aqi, unsafe_alert
from smogcast.functions.timeparse import HOUR_MICROS, micros_between, utc_to_local
from smogcast.operators.align import keep_first


def weather_forecast_skill(forecasts: DataFrame, weather: DataFrame, measures: list[str] = WEATHER) -> DataFrame:
    """Errors of issued forecasts against observed weather, per series, measure and day of lead time.

    Every issue counts for each hour that it covers from its issue on.  Exactly 24
    hours after issue is day 2.
    """
    observed = weather.select(KEY, TS, *[F.col(c).alias(f"_w_{c}") for c in measures])
    lead = micros_between(F.col(TS), F.col("issued_at"))
    pairs = forecasts.where(lead >= 0).join(observed, [KEY, TS]).withColumn(
        "lead_day", (F.floor(lead / F.lit(24 * HOUR_MICROS)) + 1).cast("int"))

    def errors(c: str) -> Column:
        miss = F.col(c) - F.col(f"_w_{c}")
        return F.struct(F.lit(c).alias("measure"), F.count(miss).alias("n"), F.avg(miss).alias("bias"),
                        F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse"))

    rows = pairs.groupBy(KEY, "lead_day").agg(F.array(*[errors(c) for c in measures]).alias("_errors"))
    return rows.select(KEY, "lead_day", F.inline("_errors")).where("n > 0").select(
        KEY, "measure", "lead_day", "n", "bias", "mae", "rmse")


def snapshot_override_audit(snapshots: DataFrame, history: DataFrame, pollutants: list[str] = POLLUTANTS) -> DataFrame:
    """Values that live snapshots take from, add to and change in the history rows they replace.

    ``snapshots`` are in history columns; of those of one series and time, the last
    one ingested replaces the history row.
    """
    order = [F.col("ingested_at_utc").desc_nulls_last(), F.col("snapshot_id").desc_nulls_last()]
    live = keep_first(snapshots, [KEY, TS], order).select(KEY, TS, *[F.col(c).alias(f"_s_{c}") for c in pollutants])

    def changes(c: str) -> Column:
        old, new = F.col(c), F.col(f"_s_{c}")
        return F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("overwritten"),
                        F.count_if(old.isNotNull() & new.isNull()).alias("lost"),
                        F.count_if(old.isNull() & new.isNotNull()).alias("gained"),
                        F.count(new - old).alias("compared"), F.avg(new - old).alias("bias"),
                        F.avg(F.abs(new - old)).alias("mae"))

    rows = history.join(live, [KEY, TS]).groupBy(KEY).agg(F.array(*[changes(c) for c in pollutants]).alias("_changes"))
    return rows.select(KEY, F.inline("_changes"))


def alert_verification(pairs: DataFrame) -> DataFrame:
    """Hits, misses and false alarms of the unsafe-air alert per series and horizon.

    ``pairs`` has the label ``y`` and the prediction of each row and horizon, both PM2.5.
    """
    alert, event = unsafe_alert(pm25_to_aqi(F.col("prediction"))), unsafe_alert(pm25_to_aqi(F.col("y")))
    counts = pairs.select(KEY, "horizon_h", alert.alias("alert"), event.alias("event")).groupBy(KEY, "horizon_h").agg(
        F.count_if(F.col("alert") & F.col("event")).alias("hits"), F.count_if(F.col("alert") & ~F.col("event")).alias("false_alarms"),
        F.count_if(F.col("event") & ~F.col("alert")).alias("misses"), F.count_if(~F.col("alert") & ~F.col("event")).alias("quiet"))
    return counts.withColumns({"precision": F.try_divide(F.col("hits"), F.col("hits") + F.col("false_alarms")),
                               "recall": F.try_divide(F.col("hits"), F.col("hits") + F.col("misses"))})


def backfill_requests(history: DataFrame, stations: DataFrame, now: str) -> DataFrame:
    """Local date ranges to fetch again, per series, so that missing hours get filled.

    Hours count from the series' first row to the last whole hour before ``now``.  A
    gap between two neighbouring rows covers each date from its first to its last
    hour, so gaps are merged by their dates without listing hours.
    """
    hour = F.lit(HOUR_MICROS)
    until = F.lit(now).cast("timestamp")
    by_time = Window.partitionBy(KEY).orderBy("hour")
    present = history.where(F.col(TS) < until).select(KEY, F.floor(F.unix_micros(TS) / hour).alias("hour")).distinct()
    following = F.coalesce(F.lead("hour").over(by_time), F.floor(F.unix_micros(until) / hour))
    gaps = present.withColumn("following", following).withColumn("n", F.col("following") - F.col("hour") - 1).where("n > 0")

    def local_date(h: Column) -> Column:
        return F.to_date(utc_to_local(F.timestamp_micros(h * hour), F.col("utc_offset_min")))

    dated = gaps.join(stations.select(KEY, "latitude", "longitude", "utc_offset_min"), KEY).withColumns({
        "first": local_date(F.col("hour") + 1), "last": local_date(F.col("following") - 1)})
    starts = F.coalesce(F.datediff("first", F.lag("last").over(by_time)) > 1, F.lit(True)).cast("int")
    runs = dated.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_time))
    return runs.groupBy(KEY, "latitude", "longitude", "run").agg(
        F.min("first").alias("start_date"), F.max("last").alias("end_date"), F.sum("n").alias("missing_hours")).drop("run")
