"""Per-series window features.  Offsets and frames count rows, not hours.

Each builder returns ``{name: Column}`` over the series window so a plan can
put many features into one ``select`` — Spark then evaluates them in one
Window operator over one sort of the data.  The DataFrame-level helpers wrap
the builders for standalone use.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.constants import (DIFF_LAGS, EWM_SPANS, KEY, LAGGED_POLLUTANTS, POLLUTANT_LAGS, ROLL_WINDOWS,
                                TARGET_WINDOWS, TS, WEATHER, WEATHER_LAGS, HORIZONS, target_name)
from smogcast.functions.numeric import finite_or_null

UNB = Window.unboundedPreceding
UNF = Window.unboundedFollowing

ROLLED = {"pm2_5": ["mean", "std", "min", "max"], "pm10": ["mean", "std"]}  # rolling statistics by measure


def series_window(key: str = KEY, ts: str = TS) -> Window:
    return Window.partitionBy(key).orderBy(ts)


def fill_exprs(cols: list[str], w: Window) -> dict[str, Column]:
    """Forward fill from the last earlier non-null value, then backward fill the leading nulls.

    The backward pass only ever affects leading nulls, so it is the series'
    first non-null value over the whole partition (computed once per
    partition) rather than an unbounded-following frame per row.
    """
    running = w.rowsBetween(UNB, 0)
    whole = w.rowsBetween(UNB, UNF)
    return {c: F.coalesce(F.last(c, ignorenulls=True).over(running), F.first(c, ignorenulls=True).over(whole)) for c in cols}


def lag_exprs(w: Window, pollutant_lags=POLLUTANT_LAGS, pollutants=LAGGED_POLLUTANTS,
              weather_lags=WEATHER_LAGS, weather=WEATHER) -> dict[str, Column]:
    out = {}
    for k in pollutant_lags:
        for c in pollutants:
            out[f"{c}_lag_{k}h"] = F.lag(c, k).over(w)
    for k in weather_lags:
        for c in weather:
            out[f"{c}_lag_{k}h"] = F.lag(c, k).over(w)
    return out


def _complete(c: str, frame: Window, n: int, agg: Column) -> Column:
    """``agg`` over the frame, or null unless the frame holds ``n`` non-null values."""
    return F.when(F.count(c).over(frame) == n, agg.over(frame))


def rolling_exprs(w: Window, windows=ROLL_WINDOWS) -> dict[str, Column]:
    out = {}
    for n in windows:
        f = w.rowsBetween(1 - n, 0)
        out[f"pm2_5_roll_mean_{n}h"] = _complete("pm2_5", f, n, F.avg("pm2_5"))
        out[f"pm2_5_roll_std_{n}h"] = _complete("pm2_5", f, n, F.stddev_samp("pm2_5"))
        out[f"pm2_5_roll_min_{n}h"] = _complete("pm2_5", f, n, F.min("pm2_5"))
        out[f"pm2_5_roll_max_{n}h"] = _complete("pm2_5", f, n, F.max("pm2_5"))
        out[f"pm10_roll_mean_{n}h"] = _complete("pm10", f, n, F.avg("pm10"))
        out[f"pm10_roll_std_{n}h"] = _complete("pm10", f, n, F.stddev_samp("pm10"))
    return out


def add_rolling(df: DataFrame, windows=ROLL_WINDOWS, key: str = KEY, ts: str = TS) -> DataFrame:
    """Adds the features of :func:`rolling_exprs`, long windows from shorter ones.

    A frame visits all its rows anew for each row.  Where a width is the sum of two
    shorter ones, its rows are theirs, one after the other, so the squared deviations
    and extremes of both combine at a cost that doesn't grow with the width.  Means are
    added up row by row, in order, as they would else differ in their last digit.
    """
    w, known, out = series_window(key, ts), [], df
    for n in sorted(windows):
        near = next((m for m in known if n - m in known), None)
        if near is None:
            f = w.rowsBetween(1 - n, 0)
            parts = {c: F.when(F.count(c).over(f) == n, F.struct(
                F.sum(c).over(f).alias("sum"), (F.var_pop(c).over(f) * n).alias("squares"),
                F.min(c).over(f).alias("min"), F.max(c).over(f).alias("max"))) for c in ROLLED}
        else:
            far = n - near
            out = out.withColumns({f"_far_{c}": F.lag(f"_run_{c}_{far}", near).over(w) for c in ROLLED})
            parts = {}
            for c in ROLLED:
                a, b = F.col(f"_run_{c}_{near}"), F.col(f"_far_{c}")
                apart = a["sum"] / near - b["sum"] / far
                parts[c] = F.when(a.isNotNull() & b.isNotNull(), F.struct(
                    (a["sum"] + b["sum"]).alias("sum"), (a["squares"] + b["squares"] + apart * apart * (near * far / n)).alias("squares"),
                    F.least(a["min"], b["min"]).alias("min"), F.greatest(a["max"], b["max"]).alias("max")))
        out = out.withColumns({f"_run_{c}_{n}": part for c, part in parts.items()})
        known.append(n)
    features = {}
    for n in windows:
        for c, names in ROLLED.items():
            run = F.col(f"_run_{c}_{n}")
            stats = {"mean": F.when(run.isNotNull(), F.avg(c).over(w.rowsBetween(1 - n, 0))), "std": F.sqrt(F.try_divide(run["squares"], F.lit(n - 1.0))), "min": run["min"], "max": run["max"]}
            features |= {f"{c}_roll_{s}_{n}h": stats[s] for s in names}
    return out.withColumns(features).drop(*[f"_far_{c}" for c in ROLLED], *[f"_run_{c}_{n}" for c in ROLLED for n in windows])


def diff_exprs(w: Window, lags=DIFF_LAGS) -> dict[str, Column]:
    return {f"pm2_5_diff_{n}h": F.col("pm2_5") - F.lag("pm2_5", n).over(w) for n in lags}


def pct_change_expr(w: Window, col: str = "pm2_5") -> Column:
    """x / previous x − 1; null at the first row, on a zero or null previous value, or a non-finite result."""
    return finite_or_null(F.try_divide(F.col(col), F.lag(col, 1).over(w)) - F.lit(1.0))


def lead_exprs(w: Window, horizons=HORIZONS, weather=WEATHER) -> dict[str, Column]:
    return {f"weather_forecast_{c}_t_plus_{h}h": F.lead(c, h).over(w) for h in horizons for c in weather}


def target_exprs(w: Window, windows=TARGET_WINDOWS, col: str = "pm2_5") -> dict[str, Column]:
    """Mean of ``col`` over rows a…b after the current one; null unless all of them exist and are non-null."""
    out = {}
    for h, (a, b) in windows.items():
        out[target_name(h)] = _complete(col, w.rowsBetween(a, b), b - a + 1, F.avg(col))
    return out


def target_exprs_of_means(w: Window, windows=TARGET_WINDOWS, mean: str = "pm2_5_roll_mean_{n}h") -> dict[str, Column]:
    """The labels of :func:`target_exprs` from trailing means of the same widths: a later row's mean, looked up."""
    return {target_name(h): F.lead(mean.format(n=b - a + 1), b).over(w) for h, (a, b) in windows.items()}


# --- exponentially weighted mean -------------------------------------------------

EWM_MAX_BLOCK = 4096


def ewm_block(spans) -> int:
    """Largest power-of-two block (≤ 4096) for which r^(−block) stays finite for every span."""
    limit = min(math.floor(300 * math.log(10) / -math.log(ewm_decay(s))) for s in spans)
    block = 1
    while block * 2 <= min(limit, EWM_MAX_BLOCK):
        block *= 2
    return block


def ewm_decay(span: int) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def add_ewm(df: DataFrame, col: str = "pm2_5", spans=EWM_SPANS, key: str = KEY, ts: str = TS,
            block: int | None = None, name: str = "{col}_ewm_mean_{span}h") -> DataFrame:
    """y₀ = x₀ and y = (1−a)·y_prev + a·x with a = 2/(span+1), per series in time order.

    The recursion is solved in closed form with running sums, block by block:
    inside a block of ``block`` rows, y_local(j) = r^j · Σ_{i≤j} c_i·r^(−i)·x_i
    with r = 1−a (c_i = a, or 1 for the series' first row), and the carry
    from earlier blocks is r^(j+1) times the previous block's last value.
    The block length keeps r^(−j) finite and makes the carry from two blocks
    back (r^block) vanish below double precision, so the result equals the
    recursion to rounding while staying a pair of JVM window passes — O(n),
    no Python and no per-row frame lists.  Expects null-free input per series
    (as after gap filling); an all-null series gives nulls.
    """
    block = block or ewm_block(spans)
    w = Window.partitionBy(key).orderBy(ts)
    idx = F.row_number().over(w) - 1
    out = df.withColumn("_ewm_idx", idx)
    out = out.withColumn("_ewm_blk", F.floor(F.col("_ewm_idx") / block)).withColumn("_ewm_j", F.col("_ewm_idx") % block)
    bw = Window.partitionBy(key, "_ewm_blk").orderBy(ts).rowsBetween(UNB, 0)
    for span in spans:
        r = ewm_decay(span)
        if r ** (-(block - 1)) > 1e300 or r ** block > 1e-17:
            raise ValueError(f"block {block} does not suit span {span}")
        a = 1.0 - r
        weight = F.when(F.col("_ewm_idx") == 0, F.lit(1.0)).otherwise(F.lit(a))
        term = weight * F.col(col) * F.pow(F.lit(r), -F.col("_ewm_j"))
        out = out.withColumn(f"_ewm_local_{span}", F.sum(term).over(bw) * F.pow(F.lit(r), F.col("_ewm_j")))
    for span in spans:
        r = ewm_decay(span)
        local = F.col(f"_ewm_local_{span}")
        carry = F.last(F.when(F.col("_ewm_j") == block - 1, local), ignorenulls=True).over(w.rowsBetween(UNB, -1))
        out = out.withColumn(name.format(col=col, span=span),
                             local + F.coalesce(carry, F.lit(0.0)) * F.pow(F.lit(r), F.col("_ewm_j") + 1))
    return out.drop("_ewm_idx", "_ewm_blk", "_ewm_j", *[f"_ewm_local_{s}" for s in spans])


def ewm_terms_needed(span: int, eps: float = 1e-16) -> int:
    """Rows of history after which a value's weight falls below ``eps`` (for sizing blocks)."""
    return math.ceil(math.log(eps) / math.log(ewm_decay(span)))


# --- DataFrame-level operators ---------------------------------------------------

def fill_forward_backward(df: DataFrame, cols: list[str], key: str = KEY, ts: str = TS) -> DataFrame:
    w = series_window(key, ts)
    return df.withColumns(fill_exprs(cols, w))


def assign_row_ids(df: DataFrame, key: str = KEY, ts: str = TS, name: str = "id") -> DataFrame:
    """id = 1…n per series in time order; unique together with the key."""
    return df.withColumn(name, F.row_number().over(series_window(key, ts)).cast("bigint"))
