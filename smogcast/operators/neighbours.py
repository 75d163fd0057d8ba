"""Features of a row's neighbours in its series, for many rows at once.

A window function visits a row for each feature and each row of a frame.  Here the
rows of all series pass by in time order, and whole columns of them are shifted and added up.
The results are those of the window expressions in :mod:`smogcast.operators.windows`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from smogcast.constants import (HORIZONS, KEY, LAGGED_POLLUTANTS, POLLUTANT_LAGS, ROLL_WINDOWS, TARGET_WINDOWS, TS, WEATHER,
                                WEATHER_LAGS, target_name)
from smogcast.operators.windows import ROLLED

SHIFTED = ({f"{c}_lag_{k}h": (c, -k) for k in POLLUTANT_LAGS for c in LAGGED_POLLUTANTS}
           | {f"{c}_lag_{k}h": (c, -k) for k in WEATHER_LAGS for c in WEATHER}
           | {f"weather_forecast_{c}_t_plus_{h}h": (c, h) for h in HORIZONS for c in WEATHER})  # column and rows ahead
LABELS = {target_name(h): (f"pm2_5_roll_mean_{b - a + 1}h", b) for h, (a, b) in TARGET_WINDOWS.items()}
ROLLING = {f"{c}_roll_{s}_{n}h": (c, s, n) for n in ROLL_WINDOWS for c, stats in ROLLED.items() for s in stats}
REACH = max(*ROLL_WINDOWS, *(abs(k) for _, k in SHIFTED.values()), *(b for _, b in LABELS.values()))  # rows that a feature can look back or ahead


def rolling(column: pa.Array, n: int, place: np.ndarray) -> dict[str, pa.Array]:
    """Statistics of the last ``n`` values, null unless the series has that many and none is null.

    ``place`` counts the rows of a series from 0.  Values are added from the oldest to the newest.
    """
    x, size = column.to_numpy(zero_copy_only=False), max(len(column) - n + 1, 0)
    total, mean, squares = np.zeros((3, size))
    low, high = x[:size].copy(), x[:size].copy()
    with np.errstate(invalid="ignore"):
        for k in range(n):
            value = x[k:k + size]
            total += value
            apart = value - mean
            step = apart / (k + 1)
            mean += step
            squares += apart * (apart - step)
            np.fmin(low, value, out=low)
            np.maximum(high, value, out=high)
        found = {"mean": total / n, "std": np.sqrt(squares / (n - 1)), "min": low, "max": high}
    known = np.concatenate([[0], np.cumsum(column.is_valid().to_numpy(zero_copy_only=False))])
    lacking, before = np.ones(len(x), bool), np.zeros(len(x) - size)
    lacking[len(before):] = (known[n:] - known[:size] < n) | (place[len(before):] < n - 1)
    return {name: pa.array(np.concatenate([before, values]), mask=lacking) for name, values in found.items()}


def neighbour_features(rows: pa.Table, key: str = KEY) -> dict[str, pa.Array]:
    """The features of rows in time order, series after series."""
    series = pc.dictionary_encode(rows.column(key).combine_chunks(), null_encoding="encode").indices.to_numpy()
    at = np.arange(len(series))
    place = at - np.maximum.accumulate(np.where(np.diff(series, prepend=-1) != 0, at, 0))

    def shifted(column: pa.Array, ahead: int) -> pa.Array:
        source = np.clip(at + ahead, 0, len(at) - 1)
        outside = (source != at + ahead) | (series[source] != series)
        return column.take(pa.array(source, mask=outside))

    columns = {c: rows.column(c).combine_chunks() for c in {c for c, _ in SHIFTED.values()} | set(ROLLED)}
    stats = {(c, n): rolling(columns[c], n, place) for c in ROLLED for n in ROLL_WINDOWS}
    features = {name: stats[c, n][s] for name, (c, s, n) in ROLLING.items()}
    features |= {name: shifted(columns[c], k) for name, (c, k) in SHIFTED.items()}
    return features | {name: shifted(features[mean], k) for name, (mean, k) in LABELS.items()}


def with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the features to batches of rows, holding back only the rows that others can reach."""
    held, done = None, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if not held:
            continue
        ready = len(held) if batch is None else max(done, len(held) - REACH)
        if ready > done:
            found = neighbour_features(held)
            table = pa.table([*held.columns, *found.values()], names=[*held.column_names, *found])
            yield from table.slice(done, ready - done).combine_chunks().to_batches()
        start = max(0, ready - REACH)
        held, done = held.slice(start), ready - start


def add_neighbours(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Adds lags, leads, rolling statistics and labels, as the window expressions define them."""
    names = [*ROLLING, *SHIFTED, *LABELS]
    schema = T.StructType([*df.schema.fields, *[T.StructField(name, T.DoubleType()) for name in names]])
    return df.repartition(key).sortWithinPartitions(key, ts).mapInArrow(with_neighbours, schema)
