"""PM2.5 to air-quality index, risk categories and alert levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogcast.constants import AQI_BANDS, AQI_CATEGORIES, AQI_CLAMP, ALERT_AQI, CAUTION_AQI


def pm25_to_aqi(pm25: Column, gap: str = "lower_top") -> Column:
    """AQI as INT from PM2.5 in µg/m³.

    The value is clamped to the breakpoint range, the band with
    ``c_lo <= c <= c_hi`` is interpolated linearly in doubles and rounded
    half to even.  A value between two bands (such as 12.05) takes the lower
    band's top index; ``gap="top_of_scale"`` gives 500 there instead.
    A null or NaN input gives null.
    """
    c = F.least(F.greatest(pm25, F.lit(AQI_CLAMP[0])), F.lit(AQI_CLAMP[1]))
    expr = None
    for i, (c_lo, c_hi, i_lo, i_hi) in enumerate(AQI_BANDS):
        slope = float(i_hi - i_lo) / (c_hi - c_lo)
        value = F.lit(slope) * (c - F.lit(c_lo)) + F.lit(float(i_lo))
        expr = F.when(c <= F.lit(c_hi), value) if expr is None else expr.when(c <= F.lit(c_hi), value)
        if i + 1 < len(AQI_BANDS):
            gap_value = F.lit(float(i_hi)) if gap == "lower_top" else F.lit(500.0)
            expr = expr.when(c < F.lit(AQI_BANDS[i + 1][0]), gap_value)
    expr = expr.otherwise(F.lit(float(AQI_BANDS[-1][3])))
    return F.when(pm25.isNotNull() & ~F.isnan(pm25), F.bround(expr, 0).cast("int"))


def aqi_category(aqi: Column) -> Column:
    """Risk label of an AQI value; null for null."""
    expr = None
    for bound, label, _ in AQI_CATEGORIES:
        if bound is None:
            expr = expr.otherwise(F.lit(label))
        else:
            expr = F.when(aqi <= bound, F.lit(label)) if expr is None else expr.when(aqi <= bound, F.lit(label))
    return F.when(aqi.isNotNull(), expr)


def aqi_colour(aqi: Column) -> Column:
    """Display colour of an AQI value; null for null."""
    expr = None
    for bound, _, colour in AQI_CATEGORIES:
        if bound is None:
            expr = expr.otherwise(F.lit(colour))
        else:
            expr = F.when(aqi <= bound, F.lit(colour)) if expr is None else expr.when(aqi <= bound, F.lit(colour))
    return F.when(aqi.isNotNull(), expr)


def alert_level(aqi: Column) -> Column:
    """'alert' at AQI >= 150, 'caution' at >= 100, else 'safe'; null for null.

    The thresholds deliberately differ from the category edges (101, 151).
    """
    return (F.when(aqi >= ALERT_AQI, F.lit("alert"))
            .when(aqi >= CAUTION_AQI, F.lit("caution"))
            .when(aqi.isNotNull(), F.lit("safe")))


def unsafe_alert(aqi: Column) -> Column:
    return aqi >= ALERT_AQI
