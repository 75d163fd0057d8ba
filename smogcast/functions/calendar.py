"""Calendar parts and their cyclical encodings, taken in the location's local time."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogcast.functions.timeparse import utc_to_local

TWO_PI = 2.0 * math.pi


def calendar_parts(ts: Column, offset_minutes: Column | None = None) -> dict[str, Column]:
    """hour, day, month, day_of_week (Monday 0), is_weekend (0/1) and day_of_year of the local time."""
    local = utc_to_local(ts, offset_minutes) if offset_minutes is not None else ts
    dow = F.weekday(local)
    return {
        "hour": F.hour(local),
        "day": F.dayofmonth(local),
        "month": F.month(local),
        "day_of_week": dow,
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
        "day_of_year": F.dayofyear(local),
    }


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2π·value/period."""
    angle = F.lit(TWO_PI) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def cyclical_parts(hour: Column, month: Column, day_of_year: Column) -> dict[str, Column]:
    hs, hc = cyclical(hour, 24)
    ms, mc = cyclical(month, 12)
    ds, dc = cyclical(day_of_year, 365.25)
    return {"hour_sin": hs, "hour_cos": hc, "month_sin": ms, "month_cos": mc,
            "day_of_year_sin": ds, "day_of_year_cos": dc}
