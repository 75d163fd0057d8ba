"""Clean hourly pollutant history: from the bulk export and from daily payloads.

The history table holds one row per (series_id, UTC hour).  Rows from the
bulk export are parsed from local-time text; payload rows are flattened from
JSON.  Whenever two rows claim the same hour, the latest arrival wins, a
payload beats an export row at equal arrival, a greater payload_id beats a
smaller one, and remaining ties go to the greatest measures in column order
with nulls lowest.  The order is total, so upserting in any batch split and
order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.constants import KEY, POLLUTANTS, TS
from smogcast.functions.numeric import finite_or_null
from smogcast.functions.timeparse import local_to_utc, parse_local_time
from smogcast.operators.align import keep_first
from smogcast.sources.payloads import flatten_pollutant_payload

# Arrival bookkeeping columns kept in the stored history so later upserts can rank rows.
ARRIVAL = "_arrival"
PRIORITY = "_priority"   # 1 payload, 0 bulk export
PAYLOAD_ID = "_payload_id"
META = [ARRIVAL, PRIORITY, PAYLOAD_ID]


def offsets(stations: DataFrame) -> DataFrame:
    return stations.select(KEY, "utc_offset_min")


def parse_time_audit(air_hourly: DataFrame) -> DataFrame:
    """How each distinct timestamp text parses, and how many rows carry it."""
    counts = air_hourly.groupBy(F.col(TS).alias("timestamp_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("timestamp_text", parse_local_time(F.col("timestamp_text")).alias("local_time"), "rows")


def _export_rows(air_hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Export rows with a parseable time and a known station, at their UTC hour, with arrival metadata."""
    parsed = air_hourly.withColumn("_local", parse_local_time(F.col(TS))).where(F.col("_local").isNotNull())
    joined = parsed.join(offsets(stations), KEY, "inner")
    return joined.select(
        KEY,
        local_to_utc(F.col("_local"), F.col("utc_offset_min")).alias(TS),
        *[finite_or_null(F.col(c)).alias(c) for c in POLLUTANTS],
        F.col("loaded_at").alias(ARRIVAL),
        F.lit(0).alias(PRIORITY),
        F.lit(None).cast("bigint").alias(PAYLOAD_ID),
    )


def _payload_rows(air_payloads: DataFrame, stations: DataFrame) -> DataFrame:
    flat = flatten_pollutant_payload(air_payloads).where(F.col(TS).isNotNull())
    joined = flat.join(offsets(stations), KEY, "inner")
    return joined.select(
        KEY,
        local_to_utc(F.col(TS), F.col("utc_offset_min")).alias(TS),
        *[finite_or_null(F.col(c)).alias(c) for c in POLLUTANTS],
        F.col("fetched_at").alias(ARRIVAL),
        F.lit(1).alias(PRIORITY),
        F.col("payload_id").alias(PAYLOAD_ID),
    )


def rank_order() -> list:
    """Latest arrival, then payload over export, then greater payload_id, then greatest measures (nulls lowest)."""
    return [F.col(ARRIVAL).desc_nulls_last(), F.col(PRIORITY).desc(), F.col(PAYLOAD_ID).desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in POLLUTANTS]


def resolve(rows: DataFrame) -> DataFrame:
    """One row per (series_id, timestamp) under the arrival order; keeps the metadata columns."""
    return keep_first(rows, [KEY, TS], rank_order())


def history_rows(air_hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """The export's parseable rows with arrival metadata, before resolving repeats."""
    return _export_rows(air_hourly, stations)


def ingest_air_history(air_hourly: DataFrame, stations: DataFrame, keep_meta: bool = False) -> DataFrame:
    """H: one clean row per location and UTC hour from the bulk export."""
    out = resolve(_export_rows(air_hourly, stations))
    return out if keep_meta else out.drop(*META)


def unparseable_time_counts(air_hourly: DataFrame) -> DataFrame:
    """Rows dropped per series because their time text does not parse."""
    return (air_hourly.where(parse_local_time(F.col(TS)).isNull())
            .groupBy(KEY).agg(F.count(F.lit(1)).alias("dropped_rows")))


def upsert_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming rows (with metadata) into a stored history (with metadata)."""
    return resolve(current.unionByName(incoming))


def payload_history_rows(air_payloads: DataFrame, stations: DataFrame) -> DataFrame:
    return _payload_rows(air_payloads, stations)


def ingest_air_payloads(air_payloads: DataFrame, air_hourly: DataFrame, stations: DataFrame,
                        keep_meta: bool = False) -> DataFrame:
    """History with accepted payload hours upserted over the export rows."""
    out = resolve(_export_rows(air_hourly, stations).unionByName(_payload_rows(air_payloads, stations)))
    return out if keep_meta else out.drop(*META)


# Expected-result SQL (DuckDB) for the clean history H, over the landed tables as views.
# It is a CTE named clean_history that the other expected-result statements build on.
CLEAN_HISTORY_CTE = r"""
WITH parsed AS (
    SELECT a.series_id, a.loaded_at, s.utc_offset_min,
           CASE WHEN isfinite(a.pm10) THEN a.pm10 END AS pm10,
           CASE WHEN isfinite(a.pm2_5) THEN a.pm2_5 END AS pm2_5,
           CASE WHEN isfinite(a.carbon_monoxide) THEN a.carbon_monoxide END AS carbon_monoxide,
           CASE WHEN isfinite(a.nitrogen_dioxide) THEN a.nitrogen_dioxide END AS nitrogen_dioxide,
           CASE WHEN isfinite(a.sulphur_dioxide) THEN a.sulphur_dioxide END AS sulphur_dioxide,
           CASE WHEN isfinite(a.ozone) THEN a.ozone END AS ozone,
           regexp_replace(a.timestamp, '^\s+|\s+$', '', 'g') AS t
    FROM air_hourly a JOIN stations s ON a.series_id = s.series_id
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M')
                WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(t, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(t, '%Y/%m/%d %H:%M')
           END AS local_time
    FROM parsed
), ranked AS (
    SELECT series_id, local_time - to_minutes(utc_offset_min) AS timestamp,
           pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone,
           row_number() OVER (PARTITION BY series_id, local_time - to_minutes(utc_offset_min)
                              ORDER BY loaded_at DESC, pm10 DESC NULLS LAST, pm2_5 DESC NULLS LAST,
                                       carbon_monoxide DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST,
                                       sulphur_dioxide DESC NULLS LAST, ozone DESC NULLS LAST) AS rn
    FROM timed WHERE local_time IS NOT NULL
), clean_history AS (
    SELECT series_id, timestamp, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone
    FROM ranked WHERE rn = 1
)
"""

CLEAN_HISTORY_SQL = CLEAN_HISTORY_CTE + "SELECT * FROM clean_history"

# Expected-result SQL (DuckDB): how each distinct timestamp text parses.
TIMESTAMP_AUDIT_SQL = r"""
WITH texts AS (
    SELECT timestamp AS timestamp_text, count(*) AS rows,
           regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t
    FROM air_hourly GROUP BY timestamp
)
SELECT timestamp_text,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M')
            WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(t, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(t, '%Y/%m/%d %H:%M')
       END AS local_time,
       rows
FROM texts
"""
