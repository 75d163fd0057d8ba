"""When a location's live feed froze: polls went on, but the source time behind them stood still."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.constants import KEY, SNAPSHOT_MAX_AGE_HOURS
from smogcast.functions.timeparse import HOUR_MICROS, micros_between


def running(polls: DataFrame, name: str, value: Column, aggregate, combine) -> DataFrame:
    """Adds ``aggregate`` of ``value`` over each series' polls up to the current one.

    It runs within days, and ``combine`` adds what earlier days come to, so the polls of
    a busy location are sorted day by day in many tasks.
    """
    earlier = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = polls.groupBy(KEY, "day").agg(aggregate(value).alias("_total"))
    days = days.select(KEY, "day", aggregate("_total").over(earlier).alias("_earlier"))
    within = Window.partitionBy(KEY, "day").orderBy("ingested_at_utc", "snapshot_id").rowsBetween(Window.unboundedPreceding, 0)
    return (polls.withColumn("_within", aggregate(value).over(within)).join(days, [KEY, "day"])
            .withColumn(name, combine(F.col("_earlier"), F.col("_within"))).drop("_earlier", "_within"))


def live_feed_outages(parsed: DataFrame, max_age_hours: float = SNAPSHOT_MAX_AGE_HOURS) -> DataFrame:
    """One row per run of stale polls of a series, from parsed snapshots; polls without a source time are left out.

    A poll is stale when the newest source time seen so far is more than
    ``max_age_hours`` old.  ``resumed_at`` is the next poll's time, or null if the feed
    is still frozen.
    """
    polls = parsed.where("source_time_iso is not null").select(
        KEY, "snapshot_id", "ingested_at_utc", "source_time_iso", F.to_date("ingested_at_utc").alias("day"))
    timed = running(polls, "reading", F.col("source_time_iso"), F.max, F.greatest)
    age = micros_between(F.col("ingested_at_utc"), F.col("reading"))
    timed = timed.withColumn("fresh", (age <= int(max_age_hours * HOUR_MICROS)).cast("long"))
    counted = running(timed, "nth", F.col("fresh"), F.sum, lambda before, now: F.coalesce(before, F.lit(0)) + now)
    # Stale polls follow the nth fresh one, and the fresh one after them ends their run.
    stale, at = F.col("fresh") == 0, F.col("ingested_at_utc")
    runs = counted.groupBy(KEY, (F.col("nth") - F.col("fresh")).alias("run")).agg(
        F.min(F.when(stale, at)).alias("first_stale"), F.max(F.when(stale, at)).alias("last_stale"),
        F.count_if(stale).alias("polls"), F.min(F.when(stale, F.col("reading"))).alias("last_reading"),
        F.min(F.when(~stale, at)).alias("resumed_at"))
    return runs.where("polls > 0").drop("run")
