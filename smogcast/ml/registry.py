"""The model-run registry: one row per run and horizon.

A run stores its ordered input columns, either linear coefficients or tree
importances, the artifact location of each horizon model, and its
recorded metrics.  Serving resolves a run per model name from this table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.constants import HORIZONS

RUN = ["model_name", "version", "run_id"]


def resolve_model_run(model_runs: DataFrame, horizons=HORIZONS, version: int | None = None) -> DataFrame:
    """Per model name: the highest complete version (ties: latest created_at, then greatest run_id).

    A run is complete when it has a row for every horizon, each with an
    artifact path, and all with identical feature columns.  ``version`` pins one
    version in place of the highest.
    """
    need = [int(h) for h in horizons]
    model_runs = model_runs.where(F.col("horizon_h").isin(need))
    if version is not None:
        model_runs = model_runs.where(F.col("version") == version)
    runs = model_runs.groupBy(*RUN).agg(
        F.sort_array(F.collect_set("horizon_h")).alias("_h"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("artifact_path").alias("_paths"),
        F.count_distinct(F.col("feature_columns")).alias("_feature_sets"),
        F.max("created_at").alias("_created"),
    )
    complete = runs.where(
        (F.col("_h") == F.array(*[F.lit(h) for h in need])) & (F.col("_rows") == len(need))
        & (F.col("_paths") == len(need)) & (F.col("_feature_sets") == 1))
    chosen = complete.groupBy("model_name").agg(
        F.max_by(F.struct("version", "run_id"), F.struct("version", "_created", "run_id")).alias("_c"))
    chosen = chosen.select("model_name", F.col("_c.version").alias("version"), F.col("_c.run_id").alias("run_id"))
    return model_runs.join(chosen, RUN, "inner").select(
        "model_name", "horizon_h", "run_id", "version", "artifact_id", "artifact_path",
        F.size("feature_columns").alias("feature_count"))


def chosen_rows(model_runs: DataFrame, model_name: str, version: int | None = None) -> DataFrame:
    """The full registry rows of the run served for ``model_name``."""
    chosen = resolve_model_run(model_runs, version=version).where(F.col("model_name") == model_name).select("artifact_id")
    return model_runs.join(chosen, "artifact_id", "left_semi")


@dataclass
class LinearModel:
    """A served linear run: per horizon, intercept and coefficient list, plus the run's feature list."""

    run_id: int
    feature_columns: list[str]
    intercepts: dict[int, float]
    coefficients: dict[int, list[tuple[str, float]]]


def load_linear_model(model_runs: DataFrame, model_name: str, version: int | None = None) -> LinearModel:
    """Fetch the chosen run's coefficients (a few hundred numbers) to build scoring expressions."""
    rows = chosen_rows(model_runs, model_name, version).select("run_id", "horizon_h", "feature_columns", "intercept", "coefficients").collect()
    if not rows:
        raise LookupError(f"no complete run for model {model_name!r}")
    return LinearModel(
        run_id=rows[0]["run_id"],
        feature_columns=list(rows[0]["feature_columns"]),
        intercepts={r["horizon_h"]: r["intercept"] for r in rows},
        coefficients={r["horizon_h"]: [(c["feature"], c["weight"]) for c in (r["coefficients"] or [])] for r in rows},
    )


def load_importances(model_runs: DataFrame, model_name: str, horizon: int) -> DataFrame:
    """(feature, importance) of one horizon of the chosen run, as a small table."""
    rows = chosen_rows(model_runs, model_name).where(F.col("horizon_h") == horizon)
    return rows.select(F.inline(F.coalesce(F.col("importances"), F.array().cast("array<struct<feature:string,importance:double>>"))))


def select_best_model(model_runs: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Rank runs with a test RMSE on every horizon by their mean; earlier runs win ties."""
    need = [int(h) for h in horizons]
    per = model_runs.where(F.col("horizon_h").isin(need)).groupBy("run_id").agg(
        F.first("model_name").alias("model_name"),
        F.first("version").alias("version"),
        F.min("created_at").alias("_created"),
        F.sort_array(F.collect_set("horizon_h")).alias("_h"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("test_rmse").alias("_n"),
        F.avg("test_rmse").alias("overall_test_rmse"),
    )
    cand = per.where((F.col("_h") == F.array(*[F.lit(h) for h in need])) & (F.col("_rows") == len(need))
                     & (F.col("_n") == len(need)))
    # The registry holds one row per run, so a global ordering is small.
    w = Window.orderBy(F.col("overall_test_rmse").asc(), F.col("_created").asc(), F.col("run_id").asc())
    return cand.select("run_id", "model_name", "version", "overall_test_rmse", F.row_number().over(w).alias("rank"))


# Expected-result SQL (DuckDB) for the chosen run per model name.
RESOLVED_RUN_SQL = """
WITH runs AS (
    SELECT model_name, version, run_id, max(created_at) AS created,
           count(*) AS n, count(artifact_path) AS paths, count(DISTINCT feature_columns) AS sets,
           list_sort(list(DISTINCT horizon_h)) AS hs
    FROM model_runs GROUP BY model_name, version, run_id
), chosen AS (
    SELECT model_name, version, run_id FROM runs
    WHERE hs = [24, 48, 72] AND n = 3 AND paths = 3 AND sets = 1
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC, created DESC, run_id DESC) = 1
)
SELECT m.model_name, m.horizon_h, m.run_id, m.version, m.artifact_id, m.artifact_path, len(m.feature_columns) AS feature_count
FROM model_runs m JOIN chosen c USING (model_name, version, run_id)
"""

# Expected-result SQL (DuckDB) ranking runs by mean test RMSE.
RANKED_RUNS_SQL = """
WITH per AS (
    SELECT run_id, any_value(model_name) AS model_name, any_value(version) AS version, min(created_at) AS created,
           list_sort(list(DISTINCT horizon_h)) AS hs, count(*) AS n, count(test_rmse) AS k, avg(test_rmse) AS overall_test_rmse
    FROM model_runs GROUP BY run_id
)
SELECT run_id, model_name, version, overall_test_rmse,
       CAST(row_number() OVER (ORDER BY overall_test_rmse, created, run_id) AS INTEGER) AS rank
FROM per WHERE hs = [24, 48, 72] AND n = 3 AND k = 3
"""
