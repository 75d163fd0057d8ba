"""The feature table: raw landed tables to model inputs and forward labels.

Stages, each a DataFrame function so any prefix can be inspected or reused:

* H  history — :func:`smogcast.sources.history.ingest_air_history`
* W  observed weather, F forecasts, S accepted snapshots
* J  ``join_covariates(H, W)``; A  snapshots with weather filled as-of
* M  ``merge_snapshot(J, A)`` — one row per series and time, snapshots win
* G  rows of series passing the input gate, gap filled per series
* T  calendar, ratio, lag, rolling, smoothing, difference, lead and label
  columns; forecast injection on each series' last row; the precipitation
  family dropped when it has no signal; rows with a missing input dropped.

All series are processed together: every window is partitioned by series
and ordered by time, so the work spreads across series and a plan holds a
handful of sorts no matter how many features it computes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.catalog import Sources
from smogcast.constants import (ASOF_TOLERANCE_HOURS, DIFF_LAGS, FORECAST_TOLERANCE_HOURS, HORIZONS, KEY, MEASURES,
                                POLLUTANTS, PRECIPITATION_STD_THRESHOLD, RATIO_EPSILON, TARGETS, TS, WEATHER,
                                feature_columns)
from smogcast.functions.calendar import calendar_parts, cyclical_parts
from smogcast.functions.numeric import finite_or_null
from smogcast.operators.align import asof_nearest, fill_from_nearest_weather, join_covariates, keep_first
from smogcast.operators.neighbours import add_neighbours
from smogcast.operators.quality import input_quality_gate, passing_series, precipitation_signal
from smogcast.operators.windows import add_ewm, fill_exprs, series_window
from smogcast.sources.history import ingest_air_history
from smogcast.sources.snapshots import ingest_snapshots, snapshots_as_history
from smogcast.sources.weather import ingest_weather_forecasts, ingest_weather_history, latest_issue_forecasts


@dataclass
class Inputs:
    """The canonical inputs of the feature build."""

    history: DataFrame      # H
    weather: DataFrame      # W
    forecasts: DataFrame    # F
    snapshots: DataFrame    # S
    stations: DataFrame


def canonical_inputs(src: Sources, now: str | None = None) -> Inputs:
    """H, W, F, S and stations.  With ``now``, F holds only each series' latest issue at or before it —
    all that the feature build reads — instead of the whole forecast history."""
    stations = src.stations
    forecasts = (latest_issue_forecasts(src.forecast_payloads, stations, now) if now
                 else ingest_weather_forecasts(src.forecast_payloads, stations))
    return Inputs(
        history=ingest_air_history(src.air_hourly, stations),
        weather=ingest_weather_history(src.weather_payloads, stations),
        forecasts=forecasts,
        snapshots=ingest_snapshots(src.snapshot_log, stations),
        stations=stations,
    )


def latest_polls(rows: DataFrame) -> DataFrame:
    """The snapshot ingested last for each series and time."""
    return keep_first(rows, [KEY, TS], [F.col("ingested_at_utc").desc_nulls_last(), F.col("snapshot_id").desc_nulls_last()])


def snapshot_rows(snapshots: DataFrame, weather: DataFrame, tolerance_hours: float = ASOF_TOLERANCE_HOURS,
                  latest_only: bool = False) -> DataFrame:
    """A: each accepted snapshot in history columns, null weather filled from the nearest weather hour.

    ``latest_only`` keeps the last one ingested of each series and hour, before weather is matched.
    """
    rows = snapshots_as_history(snapshots)
    if latest_only:
        rows = latest_polls(rows)
    return with_weather(rows, weather, tolerance_hours)


def with_weather(rows: DataFrame, weather: DataFrame, tolerance_hours: float = ASOF_TOLERANCE_HOURS) -> DataFrame:
    """Fills null weather of snapshot rows from the nearest weather hour."""
    filled = fill_from_nearest_weather(rows, weather, tolerance_hours=tolerance_hours)
    return filled.select("snapshot_id", KEY, TS, *POLLUTANTS, *WEATHER, "matched_timestamp", "ingested_at_utc")


def merge_snapshot(joined: DataFrame, snapshots: DataFrame) -> DataFrame:
    """M: history and snapshot rows, one per (series, time); a snapshot row wins whole, the latest ingested first."""
    hist = joined.select(KEY, TS, *MEASURES).withColumns({
        "source": F.lit("history"), "_prio": F.lit(0),
        "_ingested": F.lit(None).cast("timestamp"), "_sid": F.lit(None).cast("bigint")})
    snap = snapshots.select(KEY, TS, *MEASURES, F.lit("snapshot").alias("source"), F.lit(1).alias("_prio"),
                            F.col("ingested_at_utc").alias("_ingested"), F.col("snapshot_id").alias("_sid"))
    order = [F.col("_prio").desc(), F.col("_ingested").desc_nulls_last(), F.col("_sid").desc_nulls_last()]
    return keep_first(hist.unionByName(snap), [KEY, TS], order).select(KEY, TS, *MEASURES, "source")


def merged_table(inp: Inputs) -> DataFrame:
    return merge_snapshot(join_covariates(inp.history, inp.weather), snapshot_rows(inp.snapshots, inp.weather, latest_only=True))


def filled_table(merged: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """G: rows of passing series with each measure forward then backward filled."""
    report = report if report is not None else input_quality_gate(merged)
    rows = passing_series(merged, report).select(KEY, TS, *MEASURES)
    return rows.withColumns(fill_exprs(MEASURES, series_window()))


def forecast_injection(filled: DataFrame, forecasts: DataFrame, now: str,
                       tolerance_hours: float = FORECAST_TOLERANCE_HOURS, horizons=HORIZONS) -> DataFrame:
    """Per series and horizon: the latest issue at or before ``now`` and its row nearest last time + h."""
    last = filled.groupBy(KEY).agg(F.max(TS).alias("t0"))
    issue = forecasts.where(F.col("issued_at") <= F.lit(now).cast("timestamp")).groupBy(KEY).agg(
        F.max("issued_at").alias("issued_at"))
    probes = (last.join(issue, KEY, "left")
              .withColumn("horizon_h", F.explode(F.array(*[F.lit(h) for h in horizons])))
              .withColumn("_target", F.timestamp_add("HOUR", F.col("horizon_h"), F.col("t0"))))
    rows = forecasts.join(issue, [KEY, "issued_at"], "left_semi")
    m = asof_nearest(probes, rows, probe_ts="_target", lookup_ts=TS, tolerance_hours=tolerance_hours,
                     probe_key=[KEY, "horizon_h"], match_key=[KEY], payload=WEATHER)
    return probes.join(m, [KEY, "horizon_h"], "left").select(
        KEY, F.col("t0").alias(TS), "horizon_h", "issued_at", "matched_timestamp", *WEATHER)


def apply_injection(df: DataFrame, injection: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Puts the injected forecasts on each series' last row.

    There is one such row per series, which is little enough to send everywhere: the
    wide rows stay where they are.
    """
    wide = injection.where(F.col("matched_timestamp").isNotNull()).groupBy(KEY).agg(F.first(TS).alias("_inj_at"), *[
        F.first(F.when(F.col("horizon_h") == h, F.struct(*WEATHER)), ignorenulls=True).alias(f"_inj_{h}")
        for h in horizons])
    out = df.join(F.broadcast(wide), KEY, "left")
    updates = {}
    for h in horizons:
        for c in WEATHER:
            name = f"weather_forecast_{c}_t_plus_{h}h"
            updates[name] = F.when((F.col(TS) == F.col("_inj_at")) & F.col(f"_inj_{h}").isNotNull(), F.col(f"_inj_{h}.{c}")).otherwise(F.col(name))
    return out.withColumns(updates).drop("_inj_at", *[f"_inj_{h}" for h in horizons])


def derived_features(filled: DataFrame, stations: DataFrame) -> DataFrame:
    """Every window and scalar feature plus labels, before injection, pruning and row drops."""
    base = add_neighbours(add_ewm(filled)).join(F.broadcast(stations.select(KEY, "utc_offset_min")), KEY, "left")
    cal = calendar_parts(F.col(TS), F.col("utc_offset_min"))
    cyc = cyclical_parts(cal["hour"], cal["month"], cal["day_of_year"])
    cols = {
        **cal,
        **cyc,
        "aqi_proxy": F.col("pm2_5"),
        "aqi_change_rate": finite_or_null(F.try_divide(F.col("pm2_5"), F.col("pm2_5_lag_1h")) - F.lit(1.0)),
        "pm2_5_to_pm10_ratio": F.try_divide(F.col("pm2_5"), F.col("pm10") + F.lit(RATIO_EPSILON)),
        "temp_humidity_interaction": F.col("temperature_c") * F.col("humidity_pct"),
        **{f"pm2_5_diff_{n}h": F.col("pm2_5") - F.col(f"pm2_5_lag_{n}h") for n in DIFF_LAGS},
    }
    return base.withColumns(cols).drop("utc_offset_min")


def precipitation_dropped(filled: DataFrame, threshold: float = PRECIPITATION_STD_THRESHOLD) -> bool:
    """One table-wide decision (a single small action): does precipitation lack signal?"""
    std = precipitation_signal(filled).first()[0]
    return std is None or std <= threshold


def complete_rows(derived: DataFrame, features: list[str]) -> DataFrame:
    """The table's columns, of rows that have every input."""
    return derived.select(KEY, TS, *features, *TARGETS).dropna(subset=features)


@dataclass
class FeatureBuild:
    merged: DataFrame
    report: DataFrame
    filled: DataFrame
    injection: DataFrame
    table: DataFrame
    feature_columns: list[str]
    precipitation_dropped: bool


def build_feature_table(inp: Inputs, now: str, drop_precipitation: bool | None = None,
                        materialize: Callable[[DataFrame, str], DataFrame] | None = None) -> FeatureBuild:
    """T and its intermediate stages.  ``drop_precipitation=None`` decides from the data.

    ``materialize(df, name)`` stores a stage and returns it read back; jobs
    pass a writer to the shared checkpoint folder so M, G and T are each
    computed once and later plans start from a scan.  Without it the
    stages stay lazy (and G is persisted, since three consumers read it).
    """
    if materialize is None:
        def materialize(df: DataFrame, name: str) -> DataFrame:
            return df.persist(StorageLevel.MEMORY_AND_DISK) if name not in ("merged", "weather", "snapshots", "forecasts") else df
    # S and W each feed two branches of M (as-of probes and join-back; the
    # hourly join and the as-of lookup), and F is read for its last issue and for
    # that issue's hours, so each is parsed from JSON once.
    inp = Inputs(history=inp.history, weather=materialize(inp.weather, "weather"), forecasts=materialize(inp.forecasts, "forecasts"),
                 snapshots=materialize(inp.snapshots, "snapshots"), stations=inp.stations)
    merged = materialize(merged_table(inp), "merged")
    report = input_quality_gate(merged)
    filled = materialize(filled_table(merged, report), "filled")
    injection = forecast_injection(filled, inp.forecasts, now)
    derived = apply_injection(derived_features(filled, inp.stations), injection)
    dropped = precipitation_dropped(filled) if drop_precipitation is None else drop_precipitation
    feats = feature_columns(with_precipitation=not dropped)
    table = materialize(complete_rows(derived, feats), "features")
    return FeatureBuild(merged, report, filled, injection, table, feats, dropped)
