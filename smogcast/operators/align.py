"""Deduplication, latest-row selection, joins and unions that align series in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.constants import KEY, TS, WEATHER
from smogcast.functions.timeparse import HOUR_MICROS


def keep_first(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    """One row per ``partition`` key: the first under ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial per-partition
    group limit before the shuffle, shrinking repeated rows map-side.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key under ``order``, numbered 1…k in ``rank_col``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def latest_row(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Each series' row with the greatest timestamp, all columns as they are."""
    return keep_first(df, [key], [F.col(ts).desc()])


def join_covariates(left: DataFrame, right: DataFrame, on: list[str] = (KEY, TS)) -> DataFrame:
    """Left equi-join: every left row once; where both sides carry a column, a non-null left value wins."""
    on = list(on)
    shared = [c for c in right.columns if c in left.columns and c not in on]
    r = right.select(*on, *[F.col(c).alias(f"_r_{c}") if c in shared else F.col(c) for c in right.columns if c not in on])
    joined = left.join(r, on, "left")
    for c in shared:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}"))).drop(f"_r_{c}")
    return joined


def asof_nearest(probe: DataFrame, lookup: DataFrame, *, probe_ts: str, lookup_ts: str, tolerance_hours: float,
                 probe_key: list[str], match_key: list[str] = (KEY,), payload: list[str] = ()) -> DataFrame:
    """Nearest lookup row per probe row within a tolerance (inclusive); ties go to the earlier lookup row.

    Lookup rows are bucketed by time with bucket width equal to the tolerance;
    a probe only needs its own bucket and the two neighbours.  This keeps the
    join an equi-join on (key, bucket) — no range join or per-key cross
    product — and its cost grows with the matches, not with series length.
    The join is inner so an empty neighbour bucket can never shadow a match.

    Returns the probe rows that matched, with ``matched_<lookup_ts>`` and the
    ``payload`` columns of the chosen lookup row, one row per ``probe_key``.
    """
    width = int(tolerance_hours * HOUR_MICROS)
    tol = F.lit(width)
    match_key = list(match_key)
    p = probe.select(*probe_key, *[c for c in match_key if c not in probe_key], F.col(probe_ts).alias("_pts"))
    p = p.withColumn("_bucket", F.floor(F.unix_micros("_pts") / F.lit(width))).withColumn(
        "_probe_bucket", F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)))
    lk = lookup.select(*match_key, F.col(lookup_ts).alias("_lts"), *payload)
    lk = lk.withColumn("_probe_bucket", F.floor(F.unix_micros("_lts") / F.lit(width)))
    cand = p.join(lk, [*match_key, "_probe_bucket"], "inner")
    dist = F.abs(F.unix_micros("_lts") - F.unix_micros("_pts"))
    cand = cand.where(dist <= tol).withColumn("_dist", dist)
    best = (cand.groupBy(*probe_key)
            .agg(F.min_by(F.struct(F.col("_lts").alias("matched"), *payload), F.struct("_dist", "_lts")).alias("_m")))
    return best.select(*probe_key, F.col("_m.matched").alias(f"matched_{lookup_ts}"), *[F.col(f"_m.{c}").alias(c) for c in payload])


def fill_from_nearest_weather(snapshots: DataFrame, weather: DataFrame, *, tolerance_hours: float,
                              measures: list[str] = WEATHER) -> DataFrame:
    """Fill each snapshot's null weather cells from the nearest weather hour within the tolerance.

    All filled cells of one snapshot come from the same weather row, which may itself hold nulls.
    """
    m = asof_nearest(snapshots, weather, probe_ts="timestamp", lookup_ts="timestamp", tolerance_hours=tolerance_hours,
                     probe_key=["snapshot_id"], match_key=[KEY], payload=measures)
    m = m.select("snapshot_id", "matched_timestamp", *[F.col(c).alias(f"_w_{c}") for c in measures])
    out = snapshots.join(m, "snapshot_id", "left")
    for c in measures:
        if c in snapshots.columns:
            out = out.withColumn(c, F.when(F.col("matched_timestamp").isNotNull() & F.col(c).isNull(), F.col(f"_w_{c}")).otherwise(F.col(c)))
        else:
            out = out.withColumn(c, F.col(f"_w_{c}"))
    return out.drop(*[f"_w_{c}" for c in measures])
