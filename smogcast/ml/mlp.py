"""A small three-output neural network per location, trained inside grouped pandas tasks.

MLlib has no multi-output regression network, so each series' labelled rows
go to one ``applyInPandas`` task that trains a 128-64 ReLU network with Adam
on mean squared error (25 epochs, batch 256, the last 10% of the fitting
rows held out).  Inputs are not scaled.  A group is one location's hourly
history, which is bounded by its length in hours, and locations train in
parallel across the cluster.  The output is one row per series with
errors and the learned weights.
"""

from __future__ import annotations

import hashlib

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.constants import KEY, SEED, TARGETS, TS

# Grouped functions of this module run in Python workers; ship them by value
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIDDEN = (128, 64)
EPOCHS = 25
BATCH = 256
HOLDOUT = 0.10
LEARNING_RATE = 1e-3

OUTPUT_SCHEMA = ("series_id string, n_fit long, n_holdout long, n_test long, holdout_mse double, "
                 "test_rmse_24h double, test_rmse_48h double, test_rmse_72h double, "
                 "layer_sizes array<int>, weights array<double>")


def _seed(series: str, seed: int) -> int:
    return int.from_bytes(hashlib.sha256(f"{seed}:{series}".encode()).digest()[:4], "little")


def _glorot(rng, fan_in, fan_out):
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def train_network(x: np.ndarray, y: np.ndarray, rng, epochs=EPOCHS, batch=BATCH, hidden=HIDDEN, lr=LEARNING_RATE):
    """Adam on MSE for a ReLU network; returns the parameter list."""
    sizes = [x.shape[1], *hidden, y.shape[1]]
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        params += [_glorot(rng, a, b), np.zeros(b)]
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps, step = 0.9, 0.999, 1e-7, 0
    n = len(x)
    for _ in range(epochs):
        order = rng.permutation(n)
        for start in range(0, n, batch):
            idx = order[start:start + batch]
            acts = [x[idx]]
            for k in range(0, len(params), 2):
                z = acts[-1] @ params[k] + params[k + 1]
                acts.append(np.maximum(z, 0.0) if k + 2 < len(params) else z)
            grad = 2.0 * (acts[-1] - y[idx]) / (len(idx) * y.shape[1])
            grads = [None] * len(params)
            for k in range(len(params) - 2, -1, -2):
                grads[k] = acts[k // 2].T @ grad
                grads[k + 1] = grad.sum(axis=0)
                if k > 0:
                    grad = (grad @ params[k].T) * (acts[k // 2] > 0)
            step += 1
            for i, g in enumerate(grads):
                m[i] = b1 * m[i] + (1 - b1) * g
                v[i] = b2 * v[i] + (1 - b2) * g * g
                mh = m[i] / (1 - b1 ** step)
                vh = v[i] / (1 - b2 ** step)
                params[i] = params[i] - lr * mh / (np.sqrt(vh) + eps)
    return params


def predict(params, x: np.ndarray) -> np.ndarray:
    a = x
    for k in range(0, len(params), 2):
        z = a @ params[k] + params[k + 1]
        a = np.maximum(z, 0.0) if k + 2 < len(params) else z
    return a


def fit_per_series(split_rows: DataFrame, features: list[str], seed: int = SEED) -> DataFrame:
    """One network per series from rows carrying ``split`` ('train' rows fit, 'test' rows score)."""
    cols = [KEY, TS, "split", *features, *TARGETS]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(TS)
        series = pdf[KEY].iloc[0]
        train = pdf[pdf["split"] == "train"]
        test = pdf[pdf["split"] == "test"]
        n_hold = int(len(train) * HOLDOUT)
        fit, hold = train.iloc[:len(train) - n_hold], train.iloc[len(train) - n_hold:]
        rng = np.random.default_rng(_seed(series, seed))
        x = fit[features].to_numpy(float)
        y = fit[TARGETS].to_numpy(float)
        params = train_network(x, y, rng) if len(fit) else []
        hold_mse = float(np.mean((predict(params, hold[features].to_numpy(float)) - hold[TARGETS].to_numpy(float)) ** 2)) if params and len(hold) else None
        rm = [None, None, None]
        if params and len(test):
            err = predict(params, test[features].to_numpy(float)) - test[TARGETS].to_numpy(float)
            rm = [float(np.sqrt(np.mean(err[:, j] ** 2))) for j in range(3)]
        flat = np.concatenate([p.ravel() for p in params]).tolist() if params else []
        return pd.DataFrame([{
            "series_id": series, "n_fit": len(fit), "n_holdout": len(hold), "n_test": len(test), "holdout_mse": hold_mse,
            "test_rmse_24h": rm[0], "test_rmse_48h": rm[1], "test_rmse_72h": rm[2],
            "layer_sizes": [len(features), *HIDDEN, len(TARGETS)], "weights": flat}])

    return split_rows.select(*cols).groupBy(KEY).applyInPandas(per_series, OUTPUT_SCHEMA)
