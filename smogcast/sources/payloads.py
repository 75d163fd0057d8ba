"""Validate landed JSON payloads and flatten their parallel hourly arrays.

An hourly payload carries ``hourly: {time: [...], <measure>: [...], ...}``
with one array element per hour.  A body is accepted when it is a JSON
object with an object ``hourly`` holding every required key as an array, all
of equal length.  Snapshot polls are accepted when ``status`` is exactly
``"ok"`` and ``data`` is an object.  Rejected rows keep the first failing
rule as ``reason`` so they can be quarantined.

Bodies are parsed once into a VARIANT (``try_parse_json``) and every later
field access reads that binary value, so there is no repeated text parsing
(see :func:`with_once`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.constants import POLLUTANTS, WEATHER_PAYLOAD_KEYS
from smogcast.functions.numeric import is_finite
from smogcast.functions.timeparse import PAYLOAD_TIME_LAYOUTS, parse_local_time

AIR_KEYS = ["time"] + POLLUTANTS
WEATHER_KEYS = ["time"] + list(WEATHER_PAYLOAD_KEYS)

REQUIRED_KEYS = {
    "air_payloads": AIR_KEYS,
    "weather_payloads": WEATHER_KEYS,
    "forecast_payloads": WEATHER_KEYS,
}


def _is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object.

    Casting to a one-field struct succeeds exactly for objects and, unlike a
    map cast, does not copy the object's members.
    """
    return F.try_variant_get(v, path, "struct<_probe:variant>").isNotNull()


def _array(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.hourly.{key}", "array<variant>")


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds ``value`` as a column that is computed once for each row.

    A filter on a plain column moves below it and computes the column's expression
    again for each mention, which for a parsed body costs far more than the filter
    saves.  Filters on what a generator yields stay above it.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def hourly_reason(v: Column, keys: list[str]) -> Column:
    """First failing shape rule of an hourly payload, or null when it is valid."""
    # The lambda binds the sizes, so that each array is read once.
    lengths = F.array(*[F.array_size(_array(v, k)) for k in keys])
    shape = F.transform(F.array(lengths), lambda n: F.when(F.exists(n, lambda x: x.isNull()), F.lit("missing_key"))
                        .when(F.array_min(n) != F.array_max(n), F.lit("length_mismatch")))[0]
    return (F.when(~F.coalesce(_is_object(v), F.lit(False)), F.lit("invalid_json"))
            .when(~_is_object(v, "$.hourly"), F.lit("missing_hourly"))
            .otherwise(shape))


def snapshot_reason(v: Column) -> Column:
    """First failing rule of a snapshot poll, or null when it is accepted."""
    status = F.try_variant_get(v, "$.status", "string")
    return (F.when(~F.coalesce(_is_object(v), F.lit(False)), F.lit("invalid_json"))
            .when(~F.coalesce(status == F.lit("ok"), F.lit(False)), F.lit("status_not_ok"))
            .when(~_is_object(v, "$.data"), F.lit("missing_data")))


def distinct_records(df: DataFrame, id_col: str) -> DataFrame:
    """One row per record id.

    Rows sharing an id are identical deliveries, so a whole-row ``distinct``
    is the same as keeping one per id — and it plans as a hash aggregate
    with map-side reduction instead of sorting the bodies.
    """
    return df.distinct()


def parsed_hourly(payloads: DataFrame, keys: list[str], id_col: str = "payload_id") -> DataFrame:
    """Distinct payloads with their parsed body ``v`` and shape ``reason``."""
    parsed = distinct_records(payloads, id_col).withColumn("v", F.try_parse_json("body"))
    return with_once(parsed, "reason", hourly_reason(F.col("v"), keys))


def parsed_snapshots(snapshots: DataFrame) -> DataFrame:
    parsed = distinct_records(snapshots, "snapshot_id").withColumn("v", F.try_parse_json("body"))
    return with_once(parsed, "reason", snapshot_reason(F.col("v")))


def _verdicts(parsed: DataFrame, source: str, id_col: str) -> DataFrame:
    return parsed.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("record_id"),
        "series_id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
    )


def validate_hourly(payloads: DataFrame, source: str) -> DataFrame:
    """Verdict per distinct payload of one hourly source table."""
    return _verdicts(parsed_hourly(payloads, REQUIRED_KEYS[source]), source, "payload_id")


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    return _verdicts(parsed_snapshots(snapshots), "snapshot_log", "snapshot_id")


def validate_payloads(air: DataFrame, weather: DataFrame, forecast: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One verdict per (source, record_id) across the four landed tables."""
    return (validate_hourly(air, "air_payloads")
            .unionByName(validate_hourly(weather, "weather_payloads"))
            .unionByName(validate_hourly(forecast, "forecast_payloads"))
            .unionByName(validate_snapshots(snapshots)))


def quarantine(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected rows with their reason, for a quarantine table."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def numeric_element(x: Column) -> Column:
    """A JSON number as DOUBLE; JSON null, strings, booleans and containers give null."""
    return F.to_json(x).try_cast("double")


def _typed_schema(names: list[str]) -> str:
    return "hourly struct<" + ", ".join(["`time`: array<string>"] + [f"`{k}`: array<double>" for k in names]) + ">"


def flatten_hourly(parsed: DataFrame, keys: dict[str, str], carry: list[str], exact: bool = False) -> DataFrame:
    """One row per array index of accepted payloads.

    ``keys`` maps payload array names to output columns; ``time`` becomes the
    wall-clock ``timestamp`` (TIMESTAMP_NTZ, null if unparseable) and
    ``position`` is the index from 0.  The arrays are zipped and exploded
    once, so each output row carries only its own elements.

    Bodies are read with a typed JSON schema, which is several times faster
    than walking the VARIANT.  A typed numeric array comes back null as a
    whole when an element is not a number; those bodies (and only those)
    take the exact element-by-element VARIANT path.  JSON numbers are never
    NaN or infinite, so such values (parsed from quoted text) become null.
    """
    accepted = parsed.where(F.col("reason").isNull())
    names = list(keys)
    typed = with_once(accepted, "_j", F.from_json("body", _typed_schema(names)))
    complete = F.lit(not exact)
    for k in ["time", *names]:
        complete = complete & F.col(f"_j.hourly.`{k}`").isNotNull()
    fast = [F.col(f"_j.hourly.`{k}`") for k in ["time", *names]]
    slow = [F.transform(_array(F.col("v"), "time"), lambda x: F.try_variant_get(x, "$", "string")),
            *[F.transform(_array(F.col("v"), k), numeric_element) for k in names]]

    def zipped(arrays: list[Column]) -> Column:
        return F.arrays_zip(*[a.alias(f"a{i}") for i, a in enumerate(arrays)])

    rows = typed.select(*carry, F.posexplode(F.when(complete, zipped(fast)).otherwise(zipped(slow))).alias("position", "_e"))
    return rows.select(
        *carry,
        F.col("position").cast("int").alias("position"),
        parse_local_time(F.col("_e.a0"), PAYLOAD_TIME_LAYOUTS, strip=False).alias("timestamp"),
        *[F.when(is_finite(F.col(f"_e.a{i + 1}")), F.col(f"_e.a{i + 1}")).alias(out) for i, out in enumerate(keys.values())],
    )


def flatten_pollutant_payload(air_payloads: DataFrame, exact: bool = False) -> DataFrame:
    parsed = parsed_hourly(air_payloads, AIR_KEYS)
    return flatten_hourly(parsed, {p: p for p in POLLUTANTS}, ["payload_id", "series_id", "fetched_at"], exact)


def flatten_weather_payload(weather_payloads: DataFrame, exact: bool = False) -> DataFrame:
    parsed = parsed_hourly(weather_payloads, WEATHER_KEYS)
    return flatten_hourly(parsed, WEATHER_PAYLOAD_KEYS, ["payload_id", "series_id", "fetched_at"], exact)


def flatten_forecast_payload(forecast_payloads: DataFrame, exact: bool = False) -> DataFrame:
    parsed = parsed_hourly(forecast_payloads, WEATHER_KEYS).withColumnRenamed("issued_at", "forecast_issued_at_utc")
    return flatten_hourly(parsed, WEATHER_PAYLOAD_KEYS, ["payload_id", "series_id", "forecast_issued_at_utc"], exact)
