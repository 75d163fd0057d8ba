"""Live snapshot polls: parse, stamp event time, gate staleness, deduplicate.

A poll body holds ``status`` and ``data`` with an AQI text, the dominant
pollutant, the source (measurement) time with its offset, a map of readings
``iaqi.<name>.v`` and the reporting city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.constants import KEY, SNAPSHOT_MAX_AGE_HOURS, SNAPSHOT_READINGS, SNAPSHOT_TO_HISTORY
from smogcast.functions.numeric import finite_or_null
from smogcast.functions.timeparse import HOUR_MICROS, micros_between
from smogcast.operators.align import keep_first
from smogcast.sources.payloads import parsed_snapshots, with_once

SNAPSHOT_COLUMNS = [
    "snapshot_id", KEY, "ingested_at_utc", "city", "aqi", "dominant_pollutant",
    *SNAPSHOT_READINGS.values(), "source_time_iso", "source_time_s", "source_timezone",
]


def _get(path: str, t: str = "string"):
    return F.try_variant_get(F.col("v"), path, t)


# Every field of a poll read as text: a JSON number keeps its exact text, so
# casting it afterwards gives the same double as reading the number itself.
SNAPSHOT_FIELDS = ("data struct<aqi: string, dominentpol: string, time: struct<s: string, tz: string, iso: string>, "
                   "city: struct<name: string>, iaqi: struct<" + ", ".join(f"`{k}`: struct<v: string>" for k in SNAPSHOT_READINGS) + ">>")


def parse_snapshot_payload(snapshot_log: DataFrame, stations: DataFrame) -> DataFrame:
    """One typed row per accepted snapshot_id."""
    return typed_snapshots(parsed_snapshots(snapshot_log).where(F.col("reason").isNull()), stations).drop("reason")


def typed_snapshots(parsed: DataFrame, stations: DataFrame) -> DataFrame:
    """Typed columns of parsed polls, with the payload rule that each one fails as ``reason``.

    Acceptance is decided on the parsed VARIANT; the fields are then read in one
    typed JSON pass, which is much cheaper than a path lookup per field.
    """
    fields = with_once(parsed, "_j", F.from_json("body", SNAPSHOT_FIELDS))
    with_city = fields.join(stations.select(KEY, F.col("city").alias("_station_city")), KEY, "left")
    d = "_j.data"
    return with_city.select(
        "snapshot_id",
        KEY,
        F.col("ingested_at").alias("ingested_at_utc"),
        F.coalesce(F.col(f"{d}.city.name"), F.col("_station_city")).alias("city"),
        finite_or_null(F.col(f"{d}.aqi").try_cast("double")).alias("aqi"),
        F.col(f"{d}.dominentpol").alias("dominant_pollutant"),
        *[F.col(f"{d}.iaqi.`{k}`.v").try_cast("double").alias(out) for k, out in SNAPSHOT_READINGS.items()],
        F.col(f"{d}.time.iso").try_cast("timestamp").alias("source_time_iso"),
        F.col(f"{d}.time.s").alias("source_time_s"),
        F.col(f"{d}.time.tz").alias("source_timezone"),
        "reason",
    )


def normalize_timezone(snapshot_log: DataFrame) -> DataFrame:
    """Offset-bearing source time text to a zone-free UTC wall time."""
    accepted = parsed_snapshots(snapshot_log).where(F.col("reason").isNull())
    text = _get("$.data.time.iso")
    return accepted.select(
        "snapshot_id",
        text.alias("source_time_text"),
        text.try_cast("timestamp").cast("timestamp_ntz").alias("source_time_utc"),
    )


def snapshot_event_time(parsed: DataFrame) -> DataFrame:
    """Adds event_time and time_source, chosen per series.

    If any row of a series has a source time, all its rows use their own
    source time ('source'); otherwise all use the ingestion time ('ingested').
    The per-series flag is a partial aggregate joined back (one small row per
    series), so a heavily polled location never lands in a single task.
    """
    flags = parsed.groupBy(KEY).agg(F.bool_or(F.col("source_time_iso").isNotNull()).alias("_has_source"))
    return (parsed.join(flags, KEY, "left")
            .withColumn("event_time", F.when(F.col("_has_source"), F.col("source_time_iso")).otherwise(F.col("ingested_at_utc")))
            .withColumn("time_source", F.when(F.col("_has_source"), F.lit("source")).otherwise(F.lit("ingested")))
            .drop("_has_source"))


def snapshot_verdicts(parsed: DataFrame, max_age_hours: float = SNAPSHOT_MAX_AGE_HOURS) -> DataFrame:
    """Each parsed snapshot with event_time and a rejection ``reason`` (null when accepted)."""
    lag = micros_between(F.col("ingested_at_utc"), F.col("source_time_iso"))
    return snapshot_event_time(parsed).withColumn(
        "reason",
        F.when(F.col("source_time_iso").isNull(), F.lit("missing_source_time"))
        .when(lag > F.lit(int(max_age_hours * HOUR_MICROS)), F.lit("stale")))


def ingest_snapshots(snapshot_log: DataFrame, stations: DataFrame,
                     max_age_hours: float = SNAPSHOT_MAX_AGE_HOURS) -> DataFrame:
    """S: accepted snapshots with their event time.

    A poll is accepted only with a source time, so its series reports one and
    its event time (as :func:`snapshot_event_time` chooses it) is that source
    time; the per-series choice needs no second pass here.
    """
    parsed = parse_snapshot_payload(snapshot_log, stations)
    lag = micros_between(F.col("ingested_at_utc"), F.col("source_time_iso"))
    accepted = parsed.where(F.col("source_time_iso").isNotNull() & (lag <= F.lit(int(max_age_hours * HOUR_MICROS))))
    return accepted.select(*SNAPSHOT_COLUMNS, F.col("source_time_iso").alias("event_time"))


def judged_snapshots(snapshot_log: DataFrame, stations: DataFrame, max_age_hours: float = SNAPSHOT_MAX_AGE_HOURS) -> DataFrame:
    """Every poll, parsed once: the columns of :func:`ingest_snapshots` and the ``reason`` of those it rejects."""
    rows = typed_snapshots(parsed_snapshots(snapshot_log), stations)
    lag = micros_between(F.col("ingested_at_utc"), F.col("source_time_iso"))
    late = (F.when(F.col("source_time_iso").isNull(), "missing_source_time")
            .when(lag > F.lit(int(max_age_hours * HOUR_MICROS)), "stale"))
    return rows.select(*SNAPSHOT_COLUMNS, F.col("source_time_iso").alias("event_time"), F.coalesce("reason", late).alias("reason"))


def snapshot_quarantine(snapshot_log: DataFrame, stations: DataFrame,
                        max_age_hours: float = SNAPSHOT_MAX_AGE_HOURS) -> DataFrame:
    """Rejected polls with their reason: the payload rule that failed, or staleness."""
    invalid = parsed_snapshots(snapshot_log).where(F.col("reason").isNotNull()).select("snapshot_id", KEY, "ingested_at", "reason")
    v = snapshot_verdicts(parse_snapshot_payload(snapshot_log, stations), max_age_hours)
    stale = v.where(F.col("reason").isNotNull()).select("snapshot_id", KEY, F.col("ingested_at_utc").alias("ingested_at"), "reason")
    return invalid.unionByName(stale)


def snapshot_staleness_gate(parsed: DataFrame, now: str, max_age_hours: float = SNAPSHOT_MAX_AGE_HOURS) -> DataFrame:
    """Per series: is the current snapshot fresh enough at ``now``?"""
    limit = F.lit(int(max_age_hours * HOUR_MICROS))
    now_ts = F.lit(now).cast("timestamp")
    stamped = snapshot_event_time(parsed)
    per = stamped.groupBy(KEY).agg(
        F.max_by(F.struct("snapshot_id", "event_time"), F.struct("ingested_at_utc", "snapshot_id")).alias("_latest"),
        F.max("source_time_iso").alias("max_source"),
        F.max("ingested_at_utc").alias("max_ingested"),
    )
    reason = (F.when(micros_between(now_ts, F.col("max_source")) > limit, F.lit("source_too_old"))
              .when(micros_between(F.col("max_ingested"), F.col("max_source")) > limit, F.lit("source_lag"))
              .when(micros_between(now_ts, F.col("_latest.event_time")) > limit, F.lit("event_too_old")))
    return per.select(
        KEY,
        F.col("_latest.snapshot_id").alias("snapshot_id"),
        F.col("_latest.event_time").alias("event_time"),
        "max_source", "max_ingested",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def dedupe_keep_last(parsed: DataFrame) -> DataFrame:
    """One snapshot per (series, source time): the last ingested, ties to the greater snapshot_id."""
    rows = parsed.where(F.col("source_time_iso").isNotNull())
    kept = keep_first(rows, [KEY, "source_time_iso"], [F.col("ingested_at_utc").desc(), F.col("snapshot_id").desc()])
    return kept.select(KEY, "source_time_iso", "snapshot_id", "ingested_at_utc", "pm25")


def snapshots_as_history(accepted: DataFrame) -> DataFrame:
    """Accepted snapshots in history column names, timed at their event time."""
    renamed = [F.col(src).alias(dst) for src, dst in SNAPSHOT_TO_HISTORY.items()]
    return accepted.select("snapshot_id", KEY, F.col("event_time").alias("timestamp"), "ingested_at_utc",
                           *renamed, "temperature_c", "humidity_pct", "wind_speed")
