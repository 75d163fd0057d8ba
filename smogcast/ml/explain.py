"""Local surrogate explanations of a served linear forecast (LIME-style, quartile discretisation).

For each series, the instance is its latest complete feature row and the background is
its newest complete rows, up to a fixed number.  One task per series gets them and draws
all samples as one matrix: a bin per feature with the background's frequencies, cut at its
quartiles, and a value inside it (a normal around the bin's mean with its spread, kept
within its range).  The draws depend only on the seed and the series.  The served model
scores the samples.  A sample's weight is the exponential kernel of its distance to the
instance in the binary "same bin as the instance" space, with width 0.75·√d.  A weighted
ridge (alpha 1) on those indicators is fitted, the features with the largest absolute
weights are kept, and the ridge is refitted on them.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.constants import KEY, SEED, TS
from smogcast.ml.registry import LinearModel
from smogcast.plans.forecast import tail_sample

# Grouped functions of this module run in Python workers; ship them by value
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLES = 5000
TOP_FEATURES = 10
MIN_FEATURES, MAX_FEATURES = 3, 25
KERNEL_FACTOR = 0.75

OUTPUT_SCHEMA = ("series_id string, timestamp timestamp, horizon_h int, prediction double, surrogate_intercept double, "
                 "surrogate_r2 double, rank int, feature string, condition string, explanation_score double, "
                 "abs_explanation_score double")


def draw_samples(background: np.ndarray, quartiles: np.ndarray, n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Values and bins of ``n`` samples; the first is the background's first row."""
    bins = (background > quartiles[:, None]).sum(axis=0)
    values, drawn = np.empty((n, background.shape[1])), np.empty((n, background.shape[1]), np.int64)
    for j, (column, own) in enumerate(zip(background.T, bins.T)):
        kept = np.unique(own)
        inside = [column[own == b] for b in kept]
        mean, spread, low, high = (np.array([f(v) for v in inside]) for f in (np.mean, np.std, np.min, np.max))
        choice = np.minimum(np.searchsorted(np.cumsum([len(v) for v in inside]) / len(column), rng.random(n), side="right"), len(kept) - 1)
        values[:, j] = np.clip(mean[choice] + spread[choice] * rng.normal(size=n), low[choice], high[choice])
        drawn[:, j] = kept[choice]
    values[0], drawn[0] = background[0], bins[0]
    return values, drawn


def weighted_ridge(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Weights, intercept and R² of a ridge with alpha 1."""
    mean, centre = w @ x / w.sum(), w @ y / w.sum()
    xc, yc = x - mean, y - centre
    beta = np.linalg.solve((xc * w[:, None]).T @ xc + np.eye(x.shape[1]), (xc * w[:, None]).T @ yc)
    total = w @ (yc * yc)
    return beta, float(centre - mean @ beta), float(1 - w @ (yc - xc @ beta) ** 2 / total) if total > 0 else 1.0


def condition(name: str, b: int, q: np.ndarray) -> str:
    """The bin of a feature in words."""
    return f"{name} <= {q[0]:.4f}" if b == 0 else f"{name} > {q[2]:.4f}" if b == 3 else f"{q[b - 1]:.4f} < {name} <= {q[b]:.4f}"


def explain_local_surrogate(features: DataFrame, model: LinearModel, horizon: int = 24, samples: int = SAMPLES,
                            top: int = TOP_FEATURES, background_rows: int = 1000, seed: int = SEED) -> DataFrame:
    top = max(MIN_FEATURES, min(MAX_FEATURES, top))
    names = list(model.feature_columns)
    weights = np.array([dict(model.coefficients.get(horizon, [])).get(name, 0.0) for name in names])
    intercept = float(model.intercepts.get(horizon) or 0.0)

    def explain(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(TS, ascending=False)
        series, background = rows[KEY].iloc[0], np.stack(rows["x"])
        quartiles = np.percentile(background, [25, 50, 75], axis=0)
        rng = np.random.default_rng(int.from_bytes(hashlib.sha256(f"{seed}:{series}".encode()).digest()[:8], "little"))
        values, bins = draw_samples(background, quartiles, samples, rng)
        y, same = intercept + values @ weights, (bins == bins[0]).astype(float)
        kernel = np.exp(-(1 - same).sum(axis=1) / (KERNEL_FACTOR**2 * len(names))) ** 0.5
        first, _, _ = weighted_ridge(same, y, kernel)
        chosen = sorted(range(len(names)), key=lambda i: (-abs(first[i]), names[i]))[:top]
        scores, base, r2 = weighted_ridge(same[:, chosen], y, kernel)
        ordered = sorted(zip(chosen, scores), key=lambda t: (-abs(t[1]), names[t[0]]))
        return pd.DataFrame([(series, rows[TS].iloc[0], horizon, y[0], base, r2, k + 1, names[i], condition(names[i], bins[0, i], quartiles[:, i]), b, abs(b))
                             for k, (i, b) in enumerate(ordered)], columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])

    background = tail_sample(features, model, background_rows).select(KEY, TS, F.array(*[F.col(c).cast("double") for c in names]).alias("x"))
    return background.groupBy(KEY).applyInPandas(explain, OUTPUT_SCHEMA)
