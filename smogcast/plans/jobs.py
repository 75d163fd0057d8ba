"""Runnable jobs over a dataset folder of landed tables.

Each job takes ``(spark, root)`` — ``root`` holds one ``<table>.parquet``
per landed source — and returns the job's result as a DataFrame, built
lazily from the library's operators.  Jobs that persist results write under
a fresh folder below the session's ``spark.checkpoint.dir``.  The reporting
instant ``now`` is a parameter of every job that needs one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.catalog import Sources
from smogcast.constants import ENSEMBLE_MODEL, HORIZONS, KEY, LINEAR_MODEL, TARGETS, TS, target_name
from smogcast.functions.calendar import calendar_parts, cyclical_parts
from smogcast.ml import linear, training, walk_forward
from smogcast.ml.registry import load_importances, load_linear_model, resolve_model_run as resolve_runs
from smogcast.ml.registry import select_best_model as rank_runs
from smogcast.ml.scoring import labelled_scores, missing_columns, regression_metrics as metrics_of, score_horizons as score_rows, with_overall
from smogcast.operators import profile, quality, verification, windows
from smogcast.operators.align import join_covariates as join_cov, latest_row as latest_of
from smogcast.operators.outages import live_feed_outages as outages_of
from smogcast.operators.splits import chronological_split as chrono, validation_split as valsplit
from smogcast.plans import features as fp
from smogcast.plans import forecast as fc
from smogcast.schemas import HISTORY, MODEL_RUNS
from smogcast.session import durable, ensure_utc, scratch_dir
from smogcast.sources import history as hist
from smogcast.sources import payloads as pl
from smogcast.sources import sinks
from smogcast.sources import snapshots as snap
from smogcast.sources import weather as wx
from smogcast.sources.exports import import_exports

DEFAULT_NOW = "2025-01-01 00:00:00"
UPSERT_CUTOFF = "2024-12-01 00:00:00"
REPLAY_TIMES = ("2024-12-07 00:00:00", "2024-12-14 00:00:00", "2024-12-21 00:00:00", "2024-12-28 00:00:00")


def _src(spark: SparkSession, root: str) -> Sources:
    ensure_utc(spark)
    return Sources(spark, root)


def _published(df: DataFrame, name: str, out: str | None) -> DataFrame:
    """Writes a job's table as ``name`` in the folder ``out`` (a fresh one if not given) and reads it back.

    A rerun into the same folder replaces the table.
    """
    path = f"{(out or scratch_dir(df.sparkSession, 'tables')).rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _stored(spark: SparkSession, path: str) -> bool:
    fs, done = sinks.file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(done)


def _build(spark: SparkSession, root: str, now: str = DEFAULT_NOW, src: Sources | None = None) -> fp.FeatureBuild:
    """The feature table and its stages, each computed once."""
    return fp.build_feature_table(fp.canonical_inputs(src or _src(spark, root), now), now, materialize=lambda df, name: durable(df))


@contextmanager
def _table_to_publish(spark: SparkSession, root: str, now: str, src: Sources | None = None) -> Iterator[DataFrame]:
    """The feature table for one writer, which must be done with it when the context ends.

    The table itself is not stored.  Its stages are compressed tables in a folder of their
    own, which is deleted at the end, so they take no room beside what was published.
    """
    inputs = fp.canonical_inputs(src or _src(spark, root), now)
    stages = scratch_dir(spark, "feature_stages")

    def store(df: DataFrame, name: str) -> DataFrame:
        return df if name == "features" else _published(df, name, stages)

    try:
        yield fp.build_feature_table(inputs, now, materialize=store).table
    finally:
        fs, folder = sinks.file_system(spark, stages)
        fs.delete(folder, True)


def _features(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return _build(spark, root, now).table


def _history(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return hist.ingest_air_history(s.air_hourly, s.stations)


def _linear_model(spark: SparkSession, root: str):
    return load_linear_model(_src(spark, root).model_runs, LINEAR_MODEL)


# --- ingestion ---------------------------------------------------------------------

def ingest_air_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The clean hourly history, written as the table ``air_history``."""
    return _published(_history(spark, root), "air_history", out)


def unparseable_history_times(spark: SparkSession, root: str) -> DataFrame:
    return hist.unparseable_time_counts(_src(spark, root).air_hourly)


def ingest_air_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upserts the history export and payloads into ``air_history``; rejected payloads go to ``air_quarantine``.

    The stored table keeps when each row arrived, so hours of earlier runs into the
    same folder stay unless something later has arrived for them.
    """
    s = _src(spark, root)
    out = (out or scratch_dir(spark, "tables")).rstrip("/")
    _published(air_payload_quarantine(spark, root), "air_quarantine", out)
    rows = hist.ingest_air_payloads(s.air_payloads, s.air_hourly, s.stations, keep_meta=True)
    if _stored(spark, f"{out}/air_history"):
        # The result is complete before the files that it reads are replaced.
        rows = durable(hist.upsert_rows(spark.read.parquet(f"{out}/air_history"), rows))
    return _published(rows, "air_history", out).drop(*hist.META)


def air_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    parsed = pl.parsed_hourly(_src(spark, root).air_payloads, pl.AIR_KEYS)
    return pl.quarantine(parsed, ["payload_id", KEY, "fetched_at"])


def ingest_weather_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Observed weather by hour (``weather_history``); rejected payloads go to ``weather_quarantine``."""
    s = _src(spark, root)
    out = out or scratch_dir(spark, "tables")
    rejected = pl.quarantine(pl.parsed_hourly(s.weather_payloads, pl.WEATHER_KEYS), ["payload_id", KEY, "fetched_at"])
    _published(rejected, "weather_quarantine", out)
    return _published(wx.ingest_weather_history(s.weather_payloads, s.stations), "weather_history", out)


def ingest_weather_forecasts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecasts by issue and hour (``weather_forecasts``); rejected payloads go to ``forecast_quarantine``."""
    s = _src(spark, root)
    out = out or scratch_dir(spark, "tables")
    rejected = pl.quarantine(pl.parsed_hourly(s.forecast_payloads, pl.WEATHER_KEYS), ["payload_id", KEY, "issued_at"])
    _published(rejected, "forecast_quarantine", out)
    return _published(wx.ingest_weather_forecasts(s.forecast_payloads, s.stations), "weather_forecasts", out)


def import_history_exports(spark: SparkSession, exports: dict[str, str], out: str | None = None) -> DataFrame:
    """History exports (name: path) in one schema, written as ``imported_history``.

    ``rejected_exports`` lists those that lack a required column, with what they lack.
    """
    ensure_utc(spark)
    out = out or scratch_dir(spark, "tables")
    accepted, rejected = import_exports(spark, exports)
    _published(rejected, "rejected_exports", out)
    return _published(accepted, "imported_history", out)


def ingest_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Appends accepted polls to ``snapshots``, and rejected and stale ones to ``snapshot_quarantine``.

    Polls that an earlier run into the same folder has dealt with are skipped.
    """
    s = _src(spark, root)
    out = (out or scratch_dir(spark, "tables")).rstrip("/")
    accepted, rejected, waiting = f"{out}/snapshots", f"{out}/snapshot_quarantine", s.snapshot_log
    for path in (accepted, rejected):
        if _stored(spark, path):
            waiting = waiting.join(spark.read.parquet(path).select("snapshot_id"), "snapshot_id", "left_anti")
    judged = durable(snap.judged_snapshots(waiting, s.stations))
    stale = judged.where("reason is not null").select("snapshot_id", KEY, F.col("ingested_at_utc").alias("ingested_at"), "reason")
    stale.write.mode("append").parquet(rejected)
    judged.where("reason is null").drop("reason").write.mode("append").parquet(accepted)
    return spark.read.parquet(accepted)


def snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return snap.snapshot_quarantine(s.snapshot_log, s.stations)


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return pl.validate_payloads(s.air_payloads, s.weather_payloads, s.forecast_payloads, s.snapshot_log)


def flatten_pollutant_payload(spark: SparkSession, root: str) -> DataFrame:
    return pl.flatten_pollutant_payload(_src(spark, root).air_payloads)


def flatten_weather_payload(spark: SparkSession, root: str) -> DataFrame:
    return pl.flatten_weather_payload(_src(spark, root).weather_payloads)


def flatten_forecast_payload(spark: SparkSession, root: str) -> DataFrame:
    return pl.flatten_forecast_payload(_src(spark, root).forecast_payloads)


def parse_snapshot_payload(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return snap.parse_snapshot_payload(s.snapshot_log, s.stations)


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return hist.parse_time_audit(_src(spark, root).air_hourly)


def normalize_timezone(spark: SparkSession, root: str) -> DataFrame:
    return snap.normalize_timezone(_src(spark, root).snapshot_log)


def snapshot_event_time(spark: SparkSession, root: str) -> DataFrame:
    return snap.snapshot_event_time(parse_snapshot_payload(spark, root)).select("snapshot_id", KEY, "event_time", "time_source")


def snapshot_staleness_gate(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return snap.snapshot_staleness_gate(parse_snapshot_payload(spark, root), now)


def dedupe_keep_last(spark: SparkSession, root: str) -> DataFrame:
    return snap.dedupe_keep_last(parse_snapshot_payload(spark, root))


def export_series_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write H as CSV (replacing ``path``) and return the files read back with H's schema."""
    path = path or scratch_dir(spark, "export_series_csv")
    sinks.write_csv(_history(spark, root), path)
    return sinks.read_csv(spark, path, HISTORY)


# --- alignment and the feature table stages ----------------------------------------

def join_covariates(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return join_cov(hist.ingest_air_history(s.air_hourly, s.stations), wx.ingest_weather_history(s.weather_payloads, s.stations))


def asof_nearest_fill(spark: SparkSession, root: str) -> DataFrame:
    inp = fp.canonical_inputs(_src(spark, root))
    return fp.snapshot_rows(inp.snapshots, inp.weather).drop("ingested_at_utc")


def merge_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return fp.merged_table(fp.canonical_inputs(_src(spark, root)))


def input_quality_gate(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Quality report per location; a strict run fails if any location does."""
    report = quality.input_quality_gate(merge_snapshot(spark, root))
    return quality.enforce_quality(durable(report)) if strict else report


def fill_forward_backward(spark: SparkSession, root: str) -> DataFrame:
    return fp.filled_table(merge_snapshot(spark, root))


def _filled_with_offsets(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    g = fp.filled_table(fp.merged_table(fp.canonical_inputs(s)))
    return g.join(s.stations.select(KEY, "utc_offset_min"), KEY, "left")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    g = _filled_with_offsets(spark, root)
    cal = calendar_parts(F.col(TS), F.col("utc_offset_min"))
    return g.select(KEY, TS, *[cal[c].alias(c) for c in ["hour", "day", "month", "day_of_week", "is_weekend", "day_of_year"]])


def cyclical_features(spark: SparkSession, root: str) -> DataFrame:
    g = _filled_with_offsets(spark, root)
    cal = calendar_parts(F.col(TS), F.col("utc_offset_min"))
    cyc = cyclical_parts(cal["hour"], cal["month"], cal["day_of_year"])
    return g.select(KEY, TS, *[cyc[c].alias(c) for c in ["hour_sin", "hour_cos", "month_sin", "month_cos",
                                                         "day_of_year_sin", "day_of_year_cos"]])


def ratio_interaction_features(spark: SparkSession, root: str) -> DataFrame:
    g = fill_forward_backward(spark, root)
    return g.select(KEY, TS, F.col("pm2_5").alias("aqi_proxy"),
                    F.try_divide(F.col("pm2_5"), F.col("pm10") + F.lit(1e-6)).alias("pm2_5_to_pm10_ratio"),
                    (F.col("temperature_c") * F.col("humidity_pct")).alias("temp_humidity_interaction"))


def _window_job(spark: SparkSession, root: str, exprs_of) -> DataFrame:
    g = fill_forward_backward(spark, root)
    exprs = exprs_of(windows.series_window())
    return g.select(KEY, TS, *[e.alias(n) for n, e in exprs.items()])


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return _window_job(spark, root, windows.lag_exprs)


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    return _window_job(spark, root, windows.rolling_exprs)


def diff_features(spark: SparkSession, root: str) -> DataFrame:
    return _window_job(spark, root, windows.diff_exprs)


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    return _window_job(spark, root, lambda w: {"aqi_change_rate": windows.pct_change_expr(w)})


def lead_covariates(spark: SparkSession, root: str) -> DataFrame:
    return _window_job(spark, root, windows.lead_exprs)


def forward_mean_targets(spark: SparkSession, root: str) -> DataFrame:
    return _window_job(spark, root, windows.target_exprs)


def ewm_mean(spark: SparkSession, root: str) -> DataFrame:
    g = fill_forward_backward(spark, root)
    return windows.add_ewm(g).select(KEY, TS, "pm2_5_ewm_mean_12h", "pm2_5_ewm_mean_24h")


def inject_forecast(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    inp = fp.canonical_inputs(_src(spark, root), now)
    return fp.forecast_injection(fp.filled_table(fp.merged_table(inp)), inp.forecasts, now)


def prune_low_signal_family(spark: SparkSession, root: str) -> DataFrame:
    return quality.prune_decision(fill_forward_backward(spark, root))


def build_feature_table(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """T: series_id, timestamp, the model inputs in stored order and the three labels."""
    return _features(spark, root, now)


def feature_freshness(spark: SparkSession, root: str, now: str = DEFAULT_NOW, enforce: bool = False) -> DataFrame:
    return quality.feature_freshness(_features(spark, root, now), now, enforce=enforce)


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    return windows.assign_row_ids(_features(spark, root)).select(KEY, TS, "id")


class _ArrivedBy(Sources):
    """Landed tables restricted to rows that arrived by a cutoff (stations and the registry always whole)."""

    ARRIVAL = {"air_hourly": "loaded_at", "air_payloads": "fetched_at", "weather_payloads": "fetched_at",
               "forecast_payloads": "issued_at", "snapshot_log": "ingested_at"}

    def __init__(self, spark: SparkSession, root: str, cutoff: str):
        super().__init__(spark, root)
        self.cutoff = cutoff

    def __getattr__(self, name: str) -> DataFrame:
        df = super().__getattr__(name)
        col = self.ARRIVAL.get(name)
        return df.where(F.col(col) <= F.lit(self.cutoff).cast("timestamp")) if col else df


def _publish_old(spark: SparkSession, root: str, now: str, cutoff: str, path: str) -> None:
    """Version 1 of the table at ``path``, from the rows that had arrived by ``cutoff``."""
    ensure_utc(spark)
    with _table_to_publish(spark, root, now, _ArrivedBy(spark, root, cutoff)) as table:
        sinks.upsert_version(spark, path, table, [KEY, TS])


def feature_table_upsert(spark: SparkSession, root: str, now: str = DEFAULT_NOW, cutoff: str = UPSERT_CUTOFF,
                         path: str | None = None) -> DataFrame:
    """Publish the feature table as versions: v1 from rows arrived by ``cutoff``, v2 upserting a full rebuild."""
    path = path or scratch_dir(spark, "feature_table")
    _publish_old(spark, root, now, cutoff, path)
    with _table_to_publish(spark, root, now) as table:
        sinks.upsert_version(spark, path, table, [KEY, TS])
    return sinks.read_version(spark, path).select(KEY, TS, "origin")


def feature_table_read(spark: SparkSession, root: str, now: str = DEFAULT_NOW, cutoff: str = UPSERT_CUTOFF,
                       versions: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """What reads of published feature versions get per location, and from which source; absent ones fall back to a rebuild."""
    path = scratch_dir(spark, "feature_table")
    _publish_old(spark, root, now, cutoff, path)
    with _table_to_publish(spark, root, now) as table:
        local = _published(table, "local_features", None)
    sinks.upsert_version(spark, path, local, [KEY, TS])
    reads = [sinks.read_features(spark, path, v, local).select(F.lit(v).alias("requested_version"), KEY, "feature_source", TS, "pm2_5")
             for v in versions]
    return reduce(DataFrame.unionByName, reads).groupBy("requested_version", KEY, "feature_source").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(TS).alias("oldest"), F.max(TS).alias("newest"), F.avg("pm2_5").alias("mean_pm2_5"))


# --- splits and linear fits ---------------------------------------------------------

def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return chrono(_features(spark, root)).select(KEY, TS, "split")


def validation_split(spark: SparkSession, root: str) -> DataFrame:
    return valsplit(_features(spark, root)).select(KEY, TS, "split")


def _train_rows(spark: SparkSession, root: str):
    b = _build(spark, root)
    return chrono(b.table).where(F.col("split") == "train"), b.feature_columns


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    train, feats = _train_rows(spark, root)
    return linear.standardization(train, feats)


def _fit(spark: SparkSession, root: str, kind: str, grid) -> DataFrame:
    train, feats = _train_rows(spark, root)
    train = train.persist()
    consts = [(r["feature"], r["mean"], r["scale"]) for r in linear.standardization(train, feats).collect()]
    mo = linear.moments(linear.standardize(train, consts), feats, list(TARGETS))
    train.unpersist()
    return spark.createDataFrame(linear.fit_grid(mo, kind, grid), linear.FIT_SCHEMA)


def fit_ridge(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root, "ridge", linear.RIDGE_GRID)


def fit_lasso(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root, "lasso", linear.LASSO_GRID)


def fit_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root, "elastic_net", linear.ENET_GRID)


def train_linear_walk_forward(spark: SparkSession, root: str, now: str = DEFAULT_NOW, run_dir: str | None = None) -> DataFrame:
    """Choose each horizon's linear model by walk-forward validation; the refitted ones join ``registry`` as one run."""
    b = _build(spark, root, now)
    base = run_dir or scratch_dir(spark, "linear_runs")
    return walk_forward.train_walk_forward(chrono(b.table), b.feature_columns, f"{base}/registry", now)


# --- registry, scoring and serving ----------------------------------------------------

def resolve_model_run(spark: SparkSession, root: str) -> DataFrame:
    return resolve_runs(_src(spark, root).model_runs)


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    return rank_runs(_src(spark, root).model_runs)


def score_horizons(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Predictions of every feature row; ``features`` may be a published feature table."""
    return score_rows(_features(spark, root) if features is None else features, _linear_model(spark, root))


def hazardous_alert(spark: SparkSession, root: str) -> DataFrame:
    from smogcast.ml.scoring import hazard_per_row

    return hazard_per_row(_features(spark, root), _linear_model(spark, root))


def _test_pairs(spark: SparkSession, root: str, features: DataFrame | None) -> DataFrame:
    test = chrono(_features(spark, root) if features is None else features).where(F.col("split") == "test")
    return labelled_scores(test, _linear_model(spark, root))


def regression_metrics(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Test error per label and overall; ``features`` may be a published feature table."""
    return with_overall(metrics_of(_test_pairs(spark, root, features)))


def backtest_by_series(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Test error per location and label; ``features`` may be a published feature table."""
    return metrics_of(_test_pairs(spark, root, features), by=[KEY])


def alert_verification(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """How often the unsafe-air alert came true on the test rows; ``features`` may be a published feature table."""
    return verification.alert_verification(_test_pairs(spark, root, features))


def latest_complete_row(spark: SparkSession, root: str) -> DataFrame:
    return fc.latest_complete_row(_features(spark, root), _linear_model(spark, root)).select(KEY, TS)


def series_without_complete_row(spark: SparkSession, root: str) -> DataFrame:
    return fc.series_without_complete_row(_features(spark, root), _linear_model(spark, root))


def tail_sample(spark: SparkSession, root: str) -> DataFrame:
    return fc.tail_sample(_features(spark, root), _linear_model(spark, root)).select(KEY, TS, "rank")


def forecast_latest(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None,
                    features: DataFrame | None = None) -> DataFrame:
    """Three-day forecast per location, written as ``forecasts``; ``features`` may be a published feature table."""
    s = _src(spark, root)
    table = _features(spark, root, now) if features is None else features
    return _published(fc.forecast_latest(table, _linear_model(spark, root), s.stations, now), "forecasts", out)


def replay_forecasts(spark: SparkSession, root: str, times: tuple[str, ...] = REPLAY_TIMES) -> DataFrame:
    """Forecasts as they would have been at past ``times``, from what had arrived by then, with what followed.

    A time at which the table lacks inputs of the model has no forecasts.
    """
    model, stations = _linear_model(spark, root), _src(spark, root).stations
    items = [F.struct(F.lit(h).alias("horizon_h"), F.col(f"pm2_5_t_plus_{h}h").alias("prediction")) for h in HORIZONS]
    replays = []
    for time in times:
        table = _build(spark, root, time, src=_ArrivedBy(spark, root, time)).table
        if not missing_columns(table, model):
            forecast = durable(fc.forecast_latest(table, model, stations, time))
            replays.append(forecast.select(F.lit(time).cast("timestamp").alias("replay_time"), KEY, F.inline(F.array(*items)),
                                           "generated_from_timestamp", "age_hours"))
    labels = [F.struct(F.lit(h).alias("horizon_h"), F.col(target_name(h)).alias("actual")) for h in HORIZONS]
    followed = forward_mean_targets(spark, root).select(KEY, F.col(TS).alias("generated_from_timestamp"), F.inline(F.array(*labels)))
    nothing = spark.createDataFrame([], "replay_time timestamp, series_id string, horizon_h int, prediction double, "
                                        "generated_from_timestamp timestamp, age_hours double")
    asked = reduce(DataFrame.unionByName, replays, nothing)
    return asked.join(followed, [KEY, "generated_from_timestamp", "horizon_h"], "left").select(
        "replay_time", KEY, "horizon_h", "generated_from_timestamp", "age_hours", "prediction", "actual")


def daily_forecast_report(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None,
                          features: DataFrame | None = None) -> DataFrame:
    """Daily outlook per location, written as ``forecast_report``; ``features`` may be a published feature table."""
    table = _features(spark, root, now) if features is None else features
    return _published(fc.daily_forecast_report(table, _linear_model(spark, root)), "forecast_report", out)


def local_feature_drivers(spark: SparkSession, root: str) -> DataFrame:
    imp = load_importances(_src(spark, root).model_runs, ENSEMBLE_MODEL, HORIZONS[0])
    return fc.local_feature_drivers(_features(spark, root), imp)


# --- comparisons with what was observed -------------------------------------------------

def weather_forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return verification.weather_forecast_skill(wx.ingest_weather_forecasts(s.forecast_payloads, s.stations),
                                               wx.ingest_weather_history(s.weather_payloads, s.stations))


def snapshot_override_audit(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return verification.snapshot_override_audit(snap.snapshots_as_history(snap.ingest_snapshots(s.snapshot_log, s.stations)),
                                                _history(spark, root))


def live_feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each location's feed froze, for how long, and when it came back."""
    polls = parse_snapshot_payload(spark, root).select(KEY, "snapshot_id", "ingested_at_utc", "source_time_iso")
    return outages_of(durable(polls))


def backfill_requests(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Date ranges per location whose missing pollutant hours should be fetched again."""
    s = _src(spark, root)
    return verification.backfill_requests(hist.ingest_air_payloads(s.air_payloads, s.air_hourly, s.stations), s.stations, now)


# --- profiles and reports -------------------------------------------------------------

def latest_row(spark: SparkSession, root: str) -> DataFrame:
    return latest_of(_history(spark, root))


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_value_profile(_history(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_numeric(_history(spark, root))


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_numeric(_history(spark, root), approx=True)


def describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_categorical(parse_snapshot_payload(spark, root), ["city", "dominant_pollutant", "source_timezone"])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(_history(spark, root))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return profile.impute_median(_history(spark, root))


def pm25_to_aqi(spark: SparkSession, root: str) -> DataFrame:
    return profile.aqi_rows(_history(spark, root))


def aqi_category(spark: SparkSession, root: str) -> DataFrame:
    return profile.aqi_category_rows(_history(spark, root))


def trend_series(spark: SparkSession, root: str) -> DataFrame:
    return profile.trend_series(_history(spark, root), "day")


def city_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return profile.city_daily_aqi(hist.ingest_air_history(s.air_hourly, s.stations), s.stations)


def city_pm25_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return profile.city_pm25_quantiles(hist.ingest_air_history(s.air_hourly, s.stations), s.stations)


def aqi_category_hours(spark: SparkSession, root: str) -> DataFrame:
    return profile.aqi_category_hours(_history(spark, root))


def day1_alert_level(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return profile.day1_alert_level(hist.ingest_air_history(s.air_hourly, s.stations), s.stations)


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """One long table of the exploratory sections over one cached history.

    Columns: section, series_id, item, metric, value (number) and text.
    Sections: missing values, numeric summary, text summary of snapshots,
    daily trend and pollutant correlations.
    """
    h = _history(spark, root).persist()

    def rows(df: DataFrame, section: str, item: str, metrics: list[str], key_col=KEY, text=None) -> DataFrame:
        items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(F.lit(section).alias("section"), F.col(key_col).cast("string").alias(KEY) if key_col else F.lit(None).cast("string").alias(KEY),
                         F.col(item).cast("string").alias("item"), (text if text is not None else F.lit(None).cast("string")).alias("text"),
                         F.inline(F.array(*items)))

    mv = rows(profile.missing_value_profile(h), "missing_values", "column_name", ["rows", "nulls_before", "nulls_after"])
    dn = rows(profile.describe_numeric(h), "numeric_summary", "column_name",
              ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])
    dc = rows(describe_categorical(spark, root), "text_summary", "column_name", ["count", "distinct_count", "freq"],
              key_col=None, text=F.col("top"))
    tr = profile.trend_series(h, "day")
    tr = tr.select(F.lit("daily_trend").alias("section"), KEY, F.col("measure").alias("item"),
                   F.date_format("bucket_start", "yyyy-MM-dd").alias("text"),
                   F.inline(F.array(F.struct(F.lit("mean").alias("metric"), F.col("value")),
                                    F.struct(F.lit("n").alias("metric"), F.col("n").cast("double").alias("value")))))
    cm = profile.correlation_matrix(h).select(
        F.lit("correlation").alias("section"), KEY, F.concat_ws("|", "column_a", "column_b").alias("item"),
        F.lit(None).cast("string").alias("text"),
        F.inline(F.array(F.struct(F.lit("r").alias("metric"), F.col("r").alias("value")),
                         F.struct(F.lit("pairs").alias("metric"), F.col("pairs").cast("double").alias("value")))))
    cols = ["section", KEY, "item", "metric", "value", "text"]
    return mv.select(*cols).unionByName(dn.select(*cols)).unionByName(dc.select(*cols)).unionByName(
        tr.select(*cols)).unionByName(cm.select(*cols))


# --- tree ensembles, training and registration ----------------------------------------

def _training(spark: SparkSession, root: str, tuned: bool = False) -> training.TrainingData:
    """Split training rows, with validation rows for tuning."""
    b = _build(spark, root)
    return training.training_data(b.table, b.feature_columns, tuned=tuned)


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Test error of the three boosting settings per horizon label, fitted on the chronological training rows."""
    return training.boosted_grid_report(_training(spark, root))


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Test error and top importances of a 50-tree, depth-20 forest (all features per split) per label."""
    return training.forest_report(_training(spark, root))


def voting_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Test-row predictions of the boosted + forest vote per label."""
    return training.voting_predictions(_training(spark, root))


def tune_on_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Per label: the setting with the lowest validation RMSE, refitted on all training rows, predicting test rows."""
    data = _training(spark, root, tuned=True)
    return training.tuned_predictions(data, training.tune(data))


def train_horizon_models(spark: SparkSession, root: str) -> DataFrame:
    """Tuned model per label with test RMSE, MAE and R², and their plain mean."""
    data = _training(spark, root, tuned=True)
    return training.horizon_metrics(data, training.tune(data))


def save_model_run(spark: SparkSession, root: str, now: str = DEFAULT_NOW, run_dir: str | None = None,
                   registry_path: str | None = None) -> DataFrame:
    """Train the horizon models, save them with features, labels, metrics, settings and time, and register the run."""
    data = _training(spark, root, tuned=True)
    base = run_dir or scratch_dir(spark, "model_runs")
    return training.save_run(data, training.tune(data), f"{base}/artifacts", registry_path or f"{base}/registry", now)


def train_and_register(spark: SparkSession, root: str, now: str = DEFAULT_NOW, run_dir: str | None = None) -> DataFrame:
    """Train, evaluate on the holdout, register the run and rank it among the registered runs.

    Returns the registry rows of the new run with its overall-RMSE rank among
    the landed runs plus this one.
    """
    base = run_dir or scratch_dir(spark, "train_and_register")
    registry_path = f"{base}/registry"
    _src(spark, root).model_runs.write.mode("overwrite").parquet(registry_path)
    saved = save_model_run(spark, root, now, run_dir=base, registry_path=registry_path)
    ranked = rank_runs(spark.read.schema(MODEL_RUNS).parquet(registry_path))
    return saved.join(ranked.select("run_id", "overall_test_rmse", "rank"), "run_id", "left")


def serve_saved_ensemble(spark: SparkSession, root: str, now: str = DEFAULT_NOW, run_dir: str | None = None,
                         version: int | None = None) -> DataFrame:
    """Train, save and register the horizon ensembles, load a registered version and forecast with it.

    All feature rows that aren't training rows are scored, each location's newest
    included.  The highest complete version serves unless ``version`` pins another.
    """
    b = _build(spark, root, now)
    data = training.training_data(b.table, b.feature_columns, tuned=True)
    base = run_dir or scratch_dir(spark, "served_runs")
    training.save_run(data, training.tune(data), f"{base}/artifacts", f"{base}/registry", now)
    asked = b.table.join(chrono(b.table).where("split = 'train'").select(KEY, TS), [KEY, TS], "left_anti")
    runs = spark.read.schema(MODEL_RUNS).parquet(f"{base}/registry")
    return training.score_saved_run(asked, runs, version=version).drop("reason")


def fit_mlp_per_series(spark: SparkSession, root: str) -> DataFrame:
    """A 128-64 ReLU three-output network per location on its chronological training rows."""
    from smogcast.ml.mlp import fit_per_series

    b = _build(spark, root)
    return fit_per_series(chrono(b.table), b.feature_columns)


def explain_local_surrogate(spark: SparkSession, root: str, max_features: int = 10) -> DataFrame:
    """Top features by absolute surrogate weight explaining each location's latest +24 h forecast."""
    from smogcast.ml.explain import explain_local_surrogate as explain

    return explain(_features(spark, root), _linear_model(spark, root), horizon=24, top=max_features)


# --- streaming -------------------------------------------------------------------------

def stream_air_payload_upsert(spark: SparkSession, root: str, payload_dir: str | None = None,
                              base: str | None = None) -> DataFrame:
    """Run the payload upsert stream to completion over the landed payload files; return the history table."""
    from smogcast.catalog import table_path
    from smogcast.streaming import air_payload_upsert as stream

    s = _src(spark, root)
    base = base or scratch_dir(spark, "air_history_stream")
    table = f"{base}/history"
    stream.initialise_history(s.air_hourly, s.stations, table)
    q = stream.start_upsert_stream(spark, payload_dir or table_path(root, "air_payloads"), s.stations, table,
                                   f"{base}/quarantine", f"{base}/staging", f"{base}/checkpoint")
    q.awaitTermination()
    return stream.read_history(spark, table)


def stream_snapshot_refresh(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Run the snapshot stream to completion over the landed polls; return the refreshed merged table."""
    from smogcast.catalog import table_path
    from smogcast.streaming import snapshot_refresh as stream

    s = _src(spark, root)
    base = base or scratch_dir(spark, "snapshot_stream")
    stream.start_refresh_stream(spark, table_path(root, "snapshot_log"), s.stations, base).awaitTermination()
    inputs = fp.canonical_inputs(s)
    return stream.refreshed_table(spark, inputs.history, inputs.weather, base)


def stream_feature_refresh(spark: SparkSession, root: str, now: str = DEFAULT_NOW, base: str | None = None) -> DataFrame:
    """Run the snapshot stream to completion with features kept up; return the feature table."""
    from smogcast.catalog import table_path
    from smogcast.streaming import feature_refresh as stream

    inputs = fp.canonical_inputs(_src(spark, root), now)
    # Every batch reads these again, so they are parsed once.
    inputs = fp.Inputs(durable(inputs.history), durable(inputs.weather), durable(inputs.forecasts), inputs.snapshots, inputs.stations)
    base = base or scratch_dir(spark, "feature_stream")
    stream.initialise_features(spark, inputs, base, now)
    stream.start_feature_stream(spark, table_path(root, "snapshot_log"), inputs, base, now).awaitTermination()
    return stream.streamed_features(spark, base)


# --- reports of what the jobs above leave out ----------------------------------------

def split_omitted_series(spark: SparkSession, root: str) -> DataFrame:
    """Series left out of the chronological split because one side would be empty."""
    from smogcast.operators.splits import omitted_series

    return omitted_series(_features(spark, root))
