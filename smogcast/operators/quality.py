"""Quality gates and reports computed as per-series aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.constants import (FRESHNESS_MAX_AGE_HOURS, KEY, MAX_NULL_RATIO, POLLUTANTS, PRECIPITATION_FAMILY,
                                PRECIPITATION_STD_THRESHOLD, TS)
from smogcast.functions.timeparse import HOUR_MICROS, hours_between


class QualityGateError(ValueError):
    """Raised by strict gates when a series fails."""


def input_quality_gate(merged: DataFrame, pollutants=POLLUTANTS, max_null_ratio: float = MAX_NULL_RATIO,
                       key: str = KEY, ts: str = TS) -> DataFrame:
    """Per series: worst pollutant null ratio, repeated timestamps, missing whole hours, pass or fail.

    Two aggregation levels: first per (series, timestamp) — which reuses the
    partitioning of a table already deduplicated on that key — then per series
    with map-side partial aggregation.  missing_hours counts the whole UTC
    hours between the first and last timestamp that have no row exactly on
    the hour; it is reported, not failed.
    """
    us = F.unix_micros(ts)
    per_ts = merged.groupBy(key, ts).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in pollutants],
    ).withColumn("_on_hour", (us % F.lit(HOUR_MICROS) == 0).cast("int")).withColumn("_us", us)
    agg = per_ts.groupBy(key).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_on_hour").alias("_present"),
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in pollutants],
    )
    ratios = [F.struct((F.col(f"_null_{c}") / F.col("rows")).alias("r"), F.lit(-i).alias("o"), F.lit(c).alias("c"))
              for i, c in enumerate(pollutants)]
    worst = F.array_max(F.array(*ratios))
    h = F.lit(HOUR_MICROS)
    first_hour = -F.floor(-F.col("_first") / h)
    last_hour = F.floor(F.col("_last") / h)
    span_hours = F.greatest(last_hour - first_hour + 1, F.lit(0))
    return agg.select(
        key,
        F.col("rows").cast("bigint").alias("rows"),
        worst["r"].alias("worst_null_ratio"),
        worst["c"].alias("worst_column"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("duplicate_timestamps"),
        (span_hours - F.col("_present")).cast("bigint").alias("missing_hours"),
        ((worst["r"] <= F.lit(max_null_ratio)) & (F.col("rows") == F.col("_distinct"))).alias("passed"),
    )


def enforce_quality(report: DataFrame, key: str = KEY) -> DataFrame:
    """Strict mode: raise when any series fails the gate; otherwise return the report."""
    failed = report.where(~F.col("passed"))
    examples = [r[key] for r in failed.select(key).limit(10).collect()]
    if examples:
        raise QualityGateError(f"input quality gate failed for series such as {examples}")
    return report


def passing_series(merged: DataFrame, report: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of series that pass the gate (a semi join against one small row per series)."""
    return merged.join(report.where(F.col("passed")).select(key), key, "left_semi")


def feature_freshness(features: DataFrame, now: str, max_age_hours: float = FRESHNESS_MAX_AGE_HOURS,
                      enforce: bool = False, key: str = KEY, ts: str = TS) -> DataFrame:
    """Age in hours of each series' newest row; stale above the limit.  Enforcement raises when any is stale."""
    newest = features.groupBy(key).agg(F.max(ts).alias("newest"))
    age = hours_between(F.lit(now).cast("timestamp"), F.col("newest"))
    out = newest.select(key, "newest", age.alias("age_hours"), (age > F.lit(float(max_age_hours))).alias("is_stale"))
    if enforce:
        stale = [r[key] for r in out.where("is_stale").select(key).limit(10).collect()]
        if stale:
            raise QualityGateError(f"stale features for series such as {stale}")
    return out


def precipitation_signal(filled: DataFrame, col: str = "precipitation") -> DataFrame:
    """One-row table: the sample std of precipitation over all series together."""
    return filled.agg(F.stddev_samp(col).alias("precipitation_std"))


def prune_decision(filled: DataFrame, family=PRECIPITATION_FAMILY, threshold: float = PRECIPITATION_STD_THRESHOLD,
                   col: str = "precipitation") -> DataFrame:
    """One row per family column: the table-wide std and whether the family is dropped (std ≤ threshold or null)."""
    std = precipitation_signal(filled, col)
    names = F.explode(F.array(*[F.lit(c) for c in family])).alias("column_name")
    return std.select(names, "precipitation_std",
                      F.coalesce(F.col("precipitation_std") <= F.lit(threshold), F.lit(True)).alias("dropped"))
