"""Walk-forward choice of linear models against a fit per fold on the rows themselves."""

import datetime as dt
import math

import numpy as np
import pytest

from smogcast.constants import TARGETS
from smogcast.ml.registry import load_linear_model
from smogcast.ml.walk_forward import CANDIDATES, choose, segment_products, train_walk_forward
from smogcast.schemas import MODEL_RUNS

INPUTS = ["u", "v", "late", "flat"]
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def made_up_rows():
    """Two long series and two short ones; ``late`` is constant in early blocks, ``flat`` always."""
    rnd, rows = np.random.default_rng(5), []
    for key, train, test in (("a", 700, 90), ("b", 611, 40), ("c", 100, 10), ("d", 4, 1)):
        for i in range(train + test):
            u, v = rnd.normal(1000, 3), rnd.normal(-2, 0.1)
            late = 7.3 if i < train * 0.6 else rnd.normal(7, 2)
            y = [0.5 * u - 4 * v + late + rnd.normal(), u + rnd.normal(), 3 * v + rnd.normal() * 5]
            rows.append((key, T0 + dt.timedelta(hours=i), "train" if i < train else "test", u, v, late, 0.1, *map(float, y)))
    return rows


def plain_fit(x, y, family, alpha, l1_ratio):
    """Coordinate descent on standardised rows; returns a function that predicts."""
    mean, dev = x.mean(axis=0), x.std(axis=0)
    dev = np.where(dev < 1e-9, 1, dev)
    z, n, w = (x - mean) / dev, len(x), np.zeros(x.shape[1])
    l1, l2 = (0, alpha) if family == "ridge" else (n * alpha * l1_ratio, n * alpha * (1 - l1_ratio))
    for _ in range(300):
        for j in range(len(w)):
            rho = z[:, j] @ (y - y.mean() - z @ w + z[:, j] * w[j])
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (z[:, j] @ z[:, j] + l2)
    return lambda q: y.mean() + (q - mean) / dev @ w


def rmse(y, p):
    return float(np.sqrt(np.mean((y - p) ** 2)))


def test_errors_and_ranks_match_fits_on_rows(spark, tmp_path):
    rows, by_fold = made_up_rows(), []
    train = {k: [r for r in rows if r[0] == k and r[2] == "train"] for k in "abcd"}
    for v in range(2, 7):
        fitted, checked = [], []
        for own in train.values():
            block = [1 + math.floor(6 * k / len(own)) for k in range(len(own))]
            before = [r for r, b in zip(own, block) if b < v]
            fitted += before[:-72]
            checked += [r for r, b in zip(own, block) if b == v]
        by_fold.append([np.array([r[3:] for r in part]) for part in (fitted, checked)])
    everything, test = (np.array([r[3:] for r in rows if r[2] == s]) for s in ("train", "test"))
    names = ", ".join(f"{c} double" for c in [*INPUTS, *TARGETS])
    table = spark.createDataFrame(rows, f"series_id string, timestamp timestamp, split string, {names}").repartition(5)
    found = train_walk_forward(table, INPUTS, str(tmp_path / "registry"), "2025-01-01 00:00:00").collect()
    assert len(found) == 3 * len(CANDIDATES)
    model = load_linear_model(spark.read.schema(MODEL_RUNS).parquet(str(tmp_path / "registry")), "pm25_linear_baseline")
    for t, label in enumerate(TARGETS):
        own = sorted((r for r in found if r.target == label), key=lambda r: r["rank"])
        for r in own:
            want = np.mean([rmse(c[:, 4 + t], plain_fit(f[:, :4], f[:, 4 + t], r.family, r.alpha, r.l1_ratio)(c[:, :4])) for f, c in by_fold])
            assert r.folds == 5 and r.val_rmse == pytest.approx(want, rel=1e-7)
        assert [r["rank"] for r in own] == list(range(1, 14)) and own == sorted(own, key=lambda r: r.val_rmse)
        best = own[0]
        predicted = plain_fit(everything[:, :4], everything[:, 4 + t], best.family, best.alpha, best.l1_ratio)(test[:, :4])
        assert best.test_rmse == pytest.approx(rmse(test[:, 4 + t], predicted), rel=1e-7) and {r.test_rmse for r in own[1:]} == {None}
        h = (24, 48, 72)[t]
        served = model.intercepts[h] + test[:, :4] @ np.array([w for _, w in model.coefficients[h]])
        assert served == pytest.approx(predicted, rel=1e-6)


def test_too_few_rows_leave_candidates_in_their_listed_order(spark):
    names = ", ".join(f"{c} double" for c in TARGETS)
    table = spark.createDataFrame([(1, 7, float(i), 1.0, 2.0, float(i)) for i in range(5)], f"block int, joins int, u double, {names}")
    found = choose(spark, segment_products(table, ["u"], TARGETS)).results.where("target like '%72h'").orderBy("rank").collect()
    assert [(r.family, r.alpha, r.l1_ratio) for r in found] == CANDIDATES and {(r.folds, r.val_rmse, r.test_rmse) for r in found} == {(0, None, None)}
    assert choose(spark, segment_products(table.limit(0), ["u"], TARGETS)).results.isEmpty()
