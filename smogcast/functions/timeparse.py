"""Parsing local-time texts and moving between local wall time and UTC instants.

Local times are stored as text in the location's fixed UTC offset (no daylight
saving).  The session time zone is UTC, so a TIMESTAMP is a UTC instant and a
TIMESTAMP_NTZ holds a wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layouts of history time texts: (exact shape, Spark datetime pattern) for
#   yyyy-MM-dd'T'HH:mm, yyyy-MM-dd HH:mm:ss, yyyy/MM/dd HH:mm
HISTORY_TIME_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$", "yyyy/MM/dd HH:mm"),
]

# The layout of payload time arrays: yyyy-MM-dd'T'HH:mm.
PAYLOAD_TIME_LAYOUTS = HISTORY_TIME_LAYOUTS[:1]


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_local_time(text: Column, layouts=HISTORY_TIME_LAYOUTS, strip: bool = True) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a text in exactly one of ``layouts``; null if none fits or the date is impossible.

    The shape check makes the match exact (digit counts, no trailing text);
    the strict parser rejects impossible dates.  Parsing yields the wall time
    as an instant of the UTC session, which the cast keeps as wall time.
    """
    t = strip_space(text) if strip else text
    return F.coalesce(*[F.when(t.rlike(shape), F.try_to_timestamp(t, F.lit(pattern))) for shape, pattern in layouts]).cast(
        "timestamp_ntz")


def local_to_utc(local_ntz: Column, offset_minutes: Column) -> Column:
    """UTC instant of a wall time in a fixed offset (minutes east of UTC)."""
    return F.timestamp_add("MINUTE", -offset_minutes, local_ntz.cast("timestamp"))


def utc_to_local(ts: Column, offset_minutes: Column) -> Column:
    """Wall time (as a TIMESTAMP read in the UTC session) of a UTC instant in a fixed offset."""
    return F.timestamp_add("MINUTE", offset_minutes, ts)


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference in hours as a double (fractional, may be negative)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


HOUR_MICROS = 3_600_000_000
