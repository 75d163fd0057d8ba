"""Chronological splits per series: earlier rows train, later rows test; no random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.constants import FIT_FRACTION_PCT, KEY, TARGETS, TRAIN_FRACTION_PCT, TS


def labelled(features: DataFrame, targets=TARGETS) -> DataFrame:
    cond = F.lit(True)
    for t in targets:
        cond = cond & F.col(t).isNotNull()
    return features.where(cond)


def _position(df: DataFrame, key: str, ts: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(ts)
    return (df.withColumn("_i", F.row_number().over(w))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key))))


def split_labels(features: DataFrame, train_pct: int = TRAIN_FRACTION_PCT, fit_pct: int | None = None,
                 key: str = KEY, ts: str = TS, targets=TARGETS) -> DataFrame:
    """All labelled rows with ``split`` in train/test (or fit/validation/test) and ``_kept`` per series.

    The first floor(train_pct·n/100) labelled rows of a series are 'train';
    with ``fit_pct`` the first floor(fit_pct·m/100) train rows become 'fit'
    and the other train rows 'validation'.  A series is kept only when no side is empty.
    """
    df = _position(labelled(features, targets), key, ts)
    n_train = F.floor(F.col("_n") * train_pct / 100)
    split = F.when(F.col("_i") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    kept = (n_train >= 1) & (F.col("_n") - n_train >= 1)
    if fit_pct is not None:
        n_fit = F.floor(n_train * fit_pct / 100)
        split = (F.when(F.col("_i") <= n_fit, F.lit("fit")).when(F.col("_i") <= n_train, F.lit("validation"))
                 .otherwise(F.lit("test")))
        kept = kept & (n_fit >= 1) & (n_train - n_fit >= 1)
    return df.withColumn("split", split).withColumn("_kept", kept).drop("_i", "_n")


def chronological_split(features: DataFrame, train_pct: int = TRAIN_FRACTION_PCT, key: str = KEY, ts: str = TS) -> DataFrame:
    """Rows of kept series with their 'train'/'test' split."""
    return split_labels(features, train_pct, None, key, ts).where("_kept").drop("_kept")


def validation_split(features: DataFrame, train_pct: int = TRAIN_FRACTION_PCT, fit_pct: int = FIT_FRACTION_PCT,
                     key: str = KEY, ts: str = TS) -> DataFrame:
    return split_labels(features, train_pct, fit_pct, key, ts).where("_kept").drop("_kept")


def omitted_series(features: DataFrame, train_pct: int = TRAIN_FRACTION_PCT, fit_pct: int | None = None,
                   key: str = KEY, ts: str = TS) -> DataFrame:
    """Series dropped from a split because one side would be empty (series without labelled rows included)."""
    kept = split_labels(features, train_pct, fit_pct, key, ts).where("_kept").select(key).distinct()
    return features.select(key).distinct().join(kept, key, "left_anti")
