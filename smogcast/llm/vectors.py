"""Shared steps of the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def usable(vector: Column) -> Column:
    """True for vectors with at least one entry and none that is null, infinite or not a number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row per list of numbers; short lists end in zeros, as wide as the longest list or ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    longest = int(sizes.max()) if len(sizes) else 0
    width = longest if width is None else width
    if len(sizes) and width == longest and sizes.min() == longest:
        return values.reshape(len(sizes), longest)
    out = np.zeros((len(sizes), max(width, longest)), values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out[:, :width]


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], n: str, total: int, spread: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, of which each has ``n`` of the ``total`` rows.

    A group with more than a thousandth of all rows is copied and its rows are dealt to
    the copies by a hash of ``spread``, so no task gets all of them.  There are fewer
    than a thousand such groups, which bounds what is broadcast.
    """
    parts = F.ceil(F.col(n) * SHARE / F.lit(max(total, 1))).cast("int")
    split = groups.withColumn("_parts", parts)
    heavy = F.broadcast(split.where("_parts > 1").select(*keys, "_parts"))
    dealt = rows.join(heavy, keys, "left").withColumn("_part", F.pmod(F.xxhash64(spread), F.coalesce("_parts", F.lit(1))).cast("int"))
    copies = split.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest("_parts", F.lit(1)) - 1)))
    return dealt.drop("_parts").join(copies.drop("_parts"), [*keys, "_part"]).drop("_part")
