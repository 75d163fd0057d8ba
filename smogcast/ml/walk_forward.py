"""Linear models chosen by walk-forward validation, from one pass over the rows.

Each series' training rows are cut into blocks in time order.  A fold validates on one
block and fits on the blocks before it, without the rows whose labels reach into it.
Every row belongs to one segment: its block and the first fold that may fit on it.  The
sums of products of a segment are all that is needed, as those of a fold's rows are sums
over segments, and so is the squared error of any linear model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.constants import HORIZONS, KEY, LINEAR_MODEL, TARGETS, TS, target_name
from smogcast.ml import linear
from smogcast.ml.training import claim_version, new_run_id
from smogcast.schemas import MODEL_RUNS
from smogcast.session import durable

BLOCKS = 6
TEST = 0                 # the block of test rows
CONSTANT = 1e-9          # inputs that deviate less are constant
CANDIDATES = [(family, alpha, l1_ratio) for family, grid in
              [("ridge", linear.RIDGE_GRID), ("lasso", linear.LASSO_GRID), ("elastic_net", linear.ENET_GRID)] for alpha, l1_ratio in grid]


def segments(split: DataFrame, blocks: int = BLOCKS, gap: int = max(HORIZONS)) -> DataFrame:
    """Adds ``block`` and ``joins``, the first fold that may fit on a row, to rows with their train or test split.

    Block v starts after ceil((v − 1)·m / blocks) of a series' m training rows; the last
    ``gap`` of these are left out when v is validated.
    """
    series = Window.partitionBy(KEY, "split")
    place, size = F.row_number().over(series.orderBy(TS)), F.count(F.lit(1)).over(series)
    rows = split.withColumns({"_k": place, "_m": size})
    joins = F.lit(blocks + 1)
    for fold in range(blocks, 1, -1):
        joins = F.when(F.col("_k") <= F.ceil((fold - 1) * F.col("_m") / blocks) - gap, fold).otherwise(joins)
    block = F.when(F.col("split") == "train", 1 + F.floor(blocks * (F.col("_k") - 1) / F.col("_m"))).otherwise(TEST)
    return rows.withColumns({"block": block.cast("int"), "joins": joins.cast("int")}).drop("_k", "_m")


@dataclass
class SegmentProducts:
    """Z'Z by (block, joins) for Z = [1, inputs, labels], each column moved by ``centre`` and divided by ``scale``."""

    features: list[str]
    targets: list[str]
    centre: np.ndarray
    scale: np.ndarray
    products: dict[tuple[int, int], np.ndarray]
    low: dict[tuple[int, int], np.ndarray]
    high: dict[tuple[int, int], np.ndarray]

    def total(self, chosen) -> np.ndarray:
        m = len(self.centre) + 1
        return sum((p for s, p in self.products.items() if chosen(*s)), np.zeros((m, m)))

    def spread(self, chosen) -> np.ndarray:
        """Largest less smallest value of each column, in its own unit."""
        keys = [s for s in self.products if chosen(*s)]
        return np.max([self.high[s] for s in keys], axis=0) - np.min([self.low[s] for s in keys], axis=0)


def segment_products(rows: DataFrame, features: list[str], targets: list[str]) -> SegmentProducts:
    """Two passes: the range of each column, then products of columns brought to a common scale.

    Raw products of large values would lose the digits that tell nearly constant inputs apart.
    """
    cols = features + targets
    k = len(cols)
    values = rows.select("block", "joins", *[F.col(c).cast("double").alias(f"z{i}") for i, c in enumerate(cols)]).dropna()

    def ranges(batches):
        for pdf in batches:
            for (block, joins), part in pdf.groupby(["block", "joins"]):
                z = part.iloc[:, 2:].to_numpy(dtype=float)
                yield pd.DataFrame({"block": block, "joins": joins, "i": np.arange(k), "n": len(z), "total": z.sum(axis=0), "low": z.min(axis=0), "high": z.max(axis=0)})

    found = values.mapInPandas(ranges, "block int, joins int, i int, n long, total double, low double, high double").groupBy("block", "joins", "i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas().sort_values("i")
    low = {s: g["low"].to_numpy() for s, g in found.groupby(["block", "joins"])}
    high = {s: g["high"].to_numpy() for s, g in found.groupby(["block", "joins"])}
    if not low:
        return SegmentProducts(features, targets, np.zeros(k), np.ones(k), {}, {}, {})
    columns = found.groupby("i")
    centre = (columns["total"].sum() / columns["n"].sum()).to_numpy()
    scale = (columns["high"].max() - columns["low"].min()).to_numpy()
    scale[scale == 0] = 1.0
    upper = np.triu_indices(k + 1)

    def products(batches):
        sums = {}
        for pdf in batches:
            for segment, part in pdf.groupby(["block", "joins"]):
                z = np.hstack([np.ones((len(part), 1)), (part.iloc[:, 2:].to_numpy(dtype=float) - centre) / scale])
                sums[segment] = sums.get(segment, 0) + z.T @ z
        for (block, joins), p in sums.items():
            yield pd.DataFrame({"block": block, "joins": joins, "i": upper[0], "j": upper[1], "v": p[upper]})

    cells = values.mapInPandas(products, "block int, joins int, i int, j int, v double").groupBy("block", "joins", "i", "j").agg(F.sum("v").alias("v")).toPandas()
    whole = {}
    for segment, g in cells.groupby(["block", "joins"]):
        p = np.zeros((k + 1, k + 1))
        p[g["i"], g["j"]] = p[g["j"], g["i"]] = g["v"]
        whole[segment] = p
    return SegmentProducts(features, targets, centre, scale, whole, low, high)


def fit(total: np.ndarray, spread: np.ndarray, sp: SegmentProducts, target: int, family: str, alpha: float, l1_ratio: float) -> np.ndarray:
    """Intercept and weights on the scale of ``total``, fitted on inputs standardised over its own rows."""
    d = len(sp.features)
    n, sums, label = total[0, 0], total[0], 1 + d + target
    centred = total - np.outer(sums, sums) / n
    deviation = np.sqrt(np.maximum(np.diag(centred)[1:d + 1], 0) / n)
    # The range tells constant inputs exactly; their deviation may come out as a rounding error.
    varies = np.flatnonzero((spread[:d] >= CONSTANT) & (deviation * sp.scale[:d] >= CONSTANT))
    by, at = deviation[varies], varies + 1
    # Penalties weigh against errors in the label's own unit.
    unit = sp.scale[label - 1]
    moments = linear.Moments(n, [sp.features[i] for i in varies], [sp.targets[target]], centred[np.ix_(at, at)] / np.outer(by, by),
                             (centred[at, label] / by * unit)[:, None], np.zeros(len(at)), np.zeros(1), np.array([[centred[label, label] * unit ** 2]]))
    weights = np.zeros(d)
    if len(at):
        weights[varies] = linear.fit_one(moments, 0, family, alpha, l1_ratio)[1] / by / unit
    return np.concatenate([[(sums[label] - sums[1:d + 1] @ weights) / n], weights])


def rmse(total: np.ndarray, sp: SegmentProducts, target: int, model: np.ndarray) -> float | None:
    if not total[0, 0]:
        return None
    d = len(sp.features)
    at = [*range(d + 1), 1 + d + target]
    errors = np.append(-model, 1.0)
    squares = errors @ total[np.ix_(at, at)] @ errors
    return float(np.sqrt(max(squares, 0) / total[0, 0]) * sp.scale[d + target])


def in_own_units(sp: SegmentProducts, target: int, model: np.ndarray) -> tuple[float, list[float]]:
    """Intercept and weights for inputs and label as they are."""
    d = len(sp.features)
    weights = model[1:] * sp.scale[d + target] / sp.scale[:d]
    return float(sp.centre[d + target] + model[0] * sp.scale[d + target] - weights @ sp.centre[:d]), weights.tolist()


@dataclass
class Choice:
    """The result of each candidate per label, and the refitted winners: label to (candidate, intercept, weights)."""

    results: DataFrame
    winners: dict[str, tuple]


def choose(spark: SparkSession, sp: SegmentProducts, candidates=CANDIDATES, blocks: int = BLOCKS) -> Choice:
    """Ranks candidates by their mean validation error over the folds, and refits the best of each label.

    Folds without validation rows, or with fewer than two rows to fit per input, are
    skipped.  The fits, which need the products alone, are spread over the cluster.
    """
    folds = {}
    for v in range(2, blocks + 1):
        fitted, checked = sp.total(lambda b, j, v=v: b != TEST and j <= v), sp.total(lambda b, _, v=v: b == v)
        if checked[0, 0] and fitted[0, 0] >= max(1, 2 * len(sp.features)):
            folds[v] = (fitted, sp.spread(lambda b, j, v=v: b != TEST and j <= v), checked)
    tries = [(v, t, c) for c in range(len(candidates)) for t in range(len(sp.targets)) for v in folds]

    def errors(batches):
        for pdf in batches:
            found = []
            for v, t, c in pdf.itertuples(index=False):
                total, spread, checked = folds[v]
                found.append(rmse(checked, sp, t, fit(total, spread, sp, t, *candidates[c])))
            yield pdf.assign(rmse=found)

    means = {}
    if tries:
        asked = spark.createDataFrame(tries, "fold int, target int, candidate int").repartition(min(len(tries), 64), "fold", "target", "candidate")
        found = asked.mapInPandas(errors, "fold int, target int, candidate int, rmse double").toPandas().sort_values("fold")
        means = found.groupby(["target", "candidate"])["rmse"].mean().to_dict()
    train, test = sp.total(lambda b, _: b != TEST), sp.total(lambda b, _: b == TEST)
    rows, winners = [], {}
    for t, label in enumerate(sp.targets if train[0, 0] else []):
        # Candidates are listed in the order that settles ties.
        order = sorted(range(len(candidates)), key=lambda c: (means.get((t, c), np.inf), c))
        best = fit(train, sp.spread(lambda b, _: b != TEST), sp, t, *candidates[order[0]])
        tested = rmse(test, sp, t, best)
        winners[label] = (candidates[order[0]], *in_own_units(sp, t, best), means.get((t, order[0])), tested)
        for rank, c in enumerate(order, start=1):
            family, alpha, l1_ratio = candidates[c]
            rows.append((label, family, float(alpha), float(l1_ratio), len(folds), means.get((t, c)), rank, tested if rank == 1 else None))
    return Choice(spark.createDataFrame(rows, "target string, family string, alpha double, l1_ratio double, folds int, val_rmse double, "
                                              "rank int, test_rmse double"), winners)


def register(spark: SparkSession, choice: Choice, features: list[str], registry_path: str, created_at: str, model_name: str = LINEAR_MODEL) -> None:
    """Appends the refitted models as one run, which serves like any other linear run of the registry."""
    version = claim_version(spark, registry_path, model_name)
    run_id = new_run_id(spark, created_at, version)
    rows = []
    for i, h in enumerate(HORIZONS, start=1):
        (family, alpha, l1_ratio), intercept, weights, validated, tested = choice.winners[target_name(h)]
        rows.append((run_id * 10 + i, run_id, model_name, version, h, "linear", f"{family} alpha={alpha} l1_ratio={l1_ratio}", registry_path, features,
                     intercept, list(zip(features, weights)), None, validated, tested, None, None))
    schema = T.StructType([f for f in MODEL_RUNS.fields if f.name != "created_at"])
    runs = spark.createDataFrame(rows, schema).withColumn("created_at", F.lit(created_at).cast("timestamp"))
    runs.select(*MODEL_RUNS.fieldNames()).write.mode("append").parquet(registry_path)


def train_walk_forward(split: DataFrame, features: list[str], registry_path: str, created_at: str) -> DataFrame:
    """Chooses, refits and registers each horizon's linear model; returns the results of all candidates."""
    spark = split.sparkSession
    rows = durable(segments(split).select("block", "joins", *features, *TARGETS))
    choice = choose(spark, segment_products(rows, features, list(TARGETS)))
    if choice.winners:
        register(spark, choice, features, registry_path, created_at)
    return choice.results
