"""Whitening of embeddings: centred, uncorrelated components of unit variance.

Identical vectors are grouped first, and the fit weighs each distinct vector by its
number of copies or by one.  Tasks multiply their centred vectors into partial
covariances, which Spark adds up cell by cell; only sums and one matrix, whose size
depends on the vectors' length, reach the driver.  Each distinct vector is whitened once
and joined back to its rows.

Vectors hold whole numbers, so sums and deviations are exact.  Left out are rows whose
vector is null, empty or has a null entry, and those of another length than most rows
have (the smaller length on ties).  Components without variance are left out too.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.vectors import join_counted, matrix, usable
from smogcast.session import durable

MOST_COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
EXACT = pa.decimal128(38, 0)


def column_sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Sum of ``weight`` and weighted sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                weight = batch.column("weight").to_numpy()
                n, sums = n + weight.sum(), sums + weight @ matrix(batch.column(column))
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums])], ["n", "sums"])

    kind = vectors.schema[column].dataType.simpleString()
    partial = vectors.select("weight", column).mapInArrow(add, f"n long, sums {kind}")
    cells = partial.select("n", F.posexplode("sums").alias("i", "value")).groupBy("i").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    found = sorted(cells.collect())
    return (int(found[0].n) if found else 0), np.array([r.value for r in found])


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; of whole numbers the difference is exact before the division."""
    return (n * x - sums) / n if x.dtype.kind == "i" else x - sums / n


def covariance(vectors: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance with divisor ``n``, centred before multiplying."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                z = centred(matrix(batch.column(column)), n, sums)
                total += (z * batch.column("weight").to_numpy()[:, None]).T @ z
        i, j = np.triu_indices(len(sums))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    out = np.zeros((len(sums), len(sums)))
    for i, j, value in vectors.select("weight", column).mapInArrow(multiply, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value / n
    return out


def squared_lengths(x: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row of whole numbers."""
    if len(x) and np.abs(x).max() ** 2.0 * x.shape[1] >= 2.0 ** 62:
        return pa.array([Decimal(sum(v * v for v in row)) for row in x.tolist()], EXACT)
    return pa.array((x * x).sum(axis=1), pa.int64()).cast(EXACT)


def whitener(n: int, sums: np.ndarray, axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, squared_lengths(n * x - sums), pa.array(list(centred(x, n, sums) @ axes), pa.list_(pa.float64()))],
                    [*batch.schema.names, "deviation", "whitened"])

    return whiten_batches


def whiten(vectors: DataFrame, by_copies: bool = False, most: int = MOST_COMPONENTS) -> DataFrame:
    """Whitened components of rows with vec_id and x (an array of whole numbers).

    Returns vec_id, n (the fit's total weight), deviation (the exact squared length of
    n * x less the sum of all vectors), whitened (up to ``most`` components by falling
    variance), explained (their shares of the variance) and identity_error, the largest
    entry by which the covariance of the whitened vectors differs from the identity.
    With ``by_copies`` the fit weighs each distinct vector by its copies, else by one.
    """
    rows = vectors.select("vec_id", "x").where("size(x) > 0 and forall(x, c -> c is not null)")
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    groups = durable(rows.groupBy("x").agg(F.count("*").alias("copies"), weight.alias("weight")))
    lengths = groups.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("copies")).orderBy(F.desc("copies"), "length").first()
    length, total = lengths or (0, 0)
    groups = groups.where(F.size("x") == length)
    n, sums = column_sums(groups, "x")
    v = covariance(groups, "x", n, sums)
    variances, axes = np.linalg.eigh(v) if n else (np.zeros(0), np.zeros((0, 0)))
    best = np.argsort(-variances)[:most]
    best = best[variances[best] > length * np.finfo(float).eps * variances.max(initial=0)]
    axes = axes[:, best] / np.sqrt(variances[best])

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in groups.schema)}, deviation decimal(38,0), whitened array<double>"
    white = durable(groups.mapInArrow(whitener(n, sums, axes), schema))
    error = 0.0
    if len(best):
        spread = covariance(white, "whitened", *column_sums(white, "whitened"))
        error = float(np.abs(spread - np.eye(len(best))).max())
    explained = F.lit((variances[best] / np.trace(v)).tolist()).cast("array<double>")
    return join_counted(rows, white.drop("weight"), ["x"], "copies", total, "vec_id").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def whole_numbers(vector: F.Column) -> F.Column:
    """Entries in steps of 1/64, counted from far below zero so that all are positive."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    white = whiten(vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("x")))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return white.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
