"""Scoring feature rows with a served linear run, and the error metrics of forecasts.

A linear horizon model predicts ``intercept + Σ weight × value``.  The
coefficients are compiled into one Column expression per horizon, so scoring
is a projection inside whole-stage codegen: no UDF, no model broadcast, no
row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.constants import HAZARD_PM25, HORIZONS, KEY, TS, target_name
from smogcast.functions.numeric import is_finite, usable
from smogcast.ml.registry import LinearModel


def linear_expr(intercept: float, coefficients: list[tuple[str, float]]) -> Column:
    expr = F.lit(float(intercept if intercept is not None else 0.0))
    for name, weight in coefficients:
        expr = expr + F.lit(float(weight)) * F.col(name)
    return expr


def inputs_usable(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & usable(F.col(c))
    return cond


def model_inputs(model: LinearModel) -> list[str]:
    names = list(model.feature_columns)
    for coefs in model.coefficients.values():
        names += [n for n, _ in coefs if n not in names]
    return names


def missing_columns(df: DataFrame, model: LinearModel) -> list[str]:
    have = set(df.columns)
    return [c for c in model_inputs(model) if c not in have]


def wide_predictions(df: DataFrame, model: LinearModel, horizons=HORIZONS, null_reason: str = "null_input") -> DataFrame:
    """Adds ``_ok`` (all inputs usable) and ``_pred_<h>`` / ``_reason_<h>`` for each horizon.

    The input check is one conjunction computed once and only ever used
    positively: negating a wide conjunction makes the optimiser push the
    negation down one level per pass.
    """
    missing = missing_columns(df, model)
    if missing:
        cols = {"_ok": F.lit(False)}
        for h in horizons:
            cols[f"_pred_{h}"] = F.lit(None).cast("double")
            cols[f"_reason_{h}"] = F.lit("missing_column")
        return df.withColumns(cols)
    out = df.withColumn("_ok", inputs_usable(model_inputs(model)))
    raws = {h: linear_expr(model.intercepts.get(h), model.coefficients.get(h, [])) for h in horizons}
    out = out.withColumns({f"_raw_{h}": F.when(F.col("_ok"), raws[h]) for h in horizons})
    cols = {}
    for h in horizons:
        raw = F.col(f"_raw_{h}")
        finite = F.coalesce(is_finite(raw), F.lit(False))
        cols[f"_pred_{h}"] = F.when(finite, raw)
        cols[f"_reason_{h}"] = F.when(F.col("_ok"), F.when(finite, F.lit(None)).otherwise(F.lit("non_finite_output"))).otherwise(
            F.lit(null_reason))
    return out.withColumns(cols).drop(*[f"_raw_{h}" for h in horizons])


def score_horizons(features: DataFrame, model: LinearModel, horizons=HORIZONS, key: str = KEY, ts: str = TS) -> DataFrame:
    """One row per (series, timestamp, horizon) with the prediction and why it is null, if it is."""
    wide = wide_predictions(features.select(key, ts, *[c for c in model_inputs(model) if c in features.columns]),
                            model, horizons)
    items = [F.struct(F.lit(int(h)).alias("horizon_h"), F.col(f"_pred_{h}").alias("prediction"),
                      F.col(f"_reason_{h}").alias("reason")) for h in horizons]
    return wide.select(key, ts, F.inline(F.array(*items)))


def hazardous_alert(scores: DataFrame, threshold: float = HAZARD_PM25, key: str = KEY, ts: str = TS) -> DataFrame:
    """Per scored row: the largest prediction and whether any horizon reaches the hazard threshold."""
    p = F.when(F.col("prediction").isNotNull() & ~F.isnan("prediction"), F.col("prediction"))
    return scores.groupBy(key, ts).agg(
        F.max(p).alias("max_prediction"),
        F.bool_or(p >= F.lit(threshold)).alias("hazardous_alert"))


def hazard_per_row(features: DataFrame, model: LinearModel, threshold: float = HAZARD_PM25, horizons=HORIZONS,
                   key: str = KEY, ts: str = TS) -> DataFrame:
    """The same result as :func:`hazardous_alert` over :func:`score_horizons`, straight from the
    per-horizon prediction columns: ``greatest`` skips nulls, so no long form and no shuffle."""
    wide = wide_predictions(features.select(key, ts, *[c for c in model_inputs(model) if c in features.columns]), model, horizons)
    top = F.greatest(*[F.col(f"_pred_{h}") for h in horizons]) if len(horizons) > 1 else F.col(f"_pred_{horizons[0]}")
    return wide.select(key, ts, top.alias("max_prediction"), (top >= F.lit(threshold)).alias("hazardous_alert"))


def _metric_aggs(y: Column, p: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"),
            F.sum((y - p) * (y - p)).alias("_sse"),
            F.sum(F.abs(y - p)).alias("_sae"),
            F.avg(y).alias("_ybar"),
            F.var_pop(y).alias("_vpop")]


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    sst = F.col("_vpop") * F.col("n")
    r2 = F.when(sst == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - F.col("_sse") / sst)
    return df.select(*keys, "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), (F.col("_sae") / F.col("n")).alias("mae"),
                     r2.alias("r2"))


def labelled_scores(rows: DataFrame, model: LinearModel, horizons=HORIZONS, key: str = KEY, ts: str = TS) -> DataFrame:
    """(series, timestamp, horizon_h, target, y, prediction) of each row and horizon with both a label and a prediction."""
    items = [F.struct(F.lit(int(h)).alias("horizon_h"), F.lit(target_name(h)).alias("target"), F.col(target_name(h)).alias("y"),
                      F.col(f"_pred_{h}").alias("prediction")) for h in horizons]
    pairs = wide_predictions(rows, model, horizons).select(key, ts, F.inline(F.array(*items)))
    return pairs.where(F.col("y").isNotNull() & F.col("prediction").isNotNull())


def regression_metrics(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """RMSE, MAE and R² (1 − SSE/SST; 1 or 0 when SST is 0) per target and optional grouping."""
    by = list(by or [])
    agg = pairs.groupBy(*by, "target").agg(*_metric_aggs(F.col("y"), F.col("prediction")))
    return _finish(agg, [*by, "target"])


def with_overall(metrics: DataFrame) -> DataFrame:
    """Adds target 'overall': the plain mean of the per-label rmse, mae and r2, with n summed."""
    overall = metrics.agg(F.lit("overall").alias("target"), F.sum("n").alias("n"), F.avg("rmse").alias("rmse"),
                          F.avg("mae").alias("mae"), F.avg("r2").alias("r2"))
    return metrics.unionByName(overall)
