"""Near-duplicate vectors by the order of their nearest reference points.

1. Each vector is described by its nearest reference points (pivots).  Identical vectors
   of one label count as one from here on.
2. An inverted list for each pair of pivots holds the vectors that have both among their
   nearest ones, so two vectors meet as soon as they share two pivots.  Long lists are
   split into pairs of blocks, which are separate groups for Spark.
3. Vectors of one list are verified by their cosine in double precision.  A pair that
   shares more pivots meets in several lists; it counts in that of its first two.

Lists report counts and a spanning forest, never all pairs.  Pivots come from a bounded
sample of vectors, no two of them close together, filled up with random directions.  In 64
dimensions, 99% of pairs at cosine 0.93 share two pivots, and nearly all closer ones.

Vectors are compared only if their labels are equal and not null.  A vector that is null,
empty, zero or has a null or non-finite entry links with nothing.  Shorter vectors end in
zeros.  Rows that repeat an id count as further copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.components import components
from smogcast.llm.near_duplicates import BLOCK_TEXTS, pair_blocks, spanning_forest
from smogcast.llm.vectors import join_counted, matrix, usable
from smogcast.session import durable

COSINE = 0.93
PIVOTS, NEAREST = 1024, 7
SAMPLE_VECTORS = 4096
CLOSE = 0.8
GROUP_VECTORS = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; rows of zeros stay."""
    vectors = vectors.astype(np.float64)
    vectors /= np.maximum(np.abs(vectors).max(axis=1, initial=0), np.finfo(float).tiny)[:, None]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)[:, None]


def choose_pivots(vectors: DataFrame, sample: int = SAMPLE_VECTORS, most: int = PIVOTS) -> np.ndarray:
    """Reference directions from the ``sample`` vectors with the smallest hashes."""
    known = vectors.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(sample).toArrow().column(0)
    rows = unit(matrix(known)) if len(known) else np.zeros((0, 1))
    chosen, taken = [], np.zeros(len(rows), bool)
    for i in range(len(rows)):
        if len(chosen) < most and not taken[i]:
            chosen.append(i)
            taken |= rows @ rows[i] > CLOSE
    random = np.random.default_rng(1).normal(size=(most - len(chosen), rows.shape[1]))
    return np.concatenate([rows[chosen], unit(random)])


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(vec_id, label, fp, embedding, near): a fingerprint and the nearest pivots, in order of their numbers."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = unit(matrix(batch.column("embedding"), pivots.shape[1]))
                near = np.sort(np.argpartition(-(x @ pivots.T), NEAREST, axis=1)[:, :NEAREST]).astype(np.int32)
                fp = [hashlib.md5(repr(row).encode()).digest() for row in zip(batch.column("label").to_pylist(), batch.column("embedding").to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(fp, pa.binary()), pa.array(list(near), pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "fp", "near"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(nearest, f"{schema}, fp binary, near array<int>")


def compare(placed: DataFrame, groups: int, threshold: float) -> DataFrame:
    """Compares the vectors of each list or pair of blocks: (fp, links, other) with links found and one of the forest's.

    Most lists are short, so each of the ``groups`` that Spark hands out holds many.
    """

    def pairs(table: pa.Table) -> pa.Table:
        label = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        lists = np.stack([label, *(table.column(c).to_numpy() for c in ("code", "first", "second"))]).astype(np.int64)
        order = np.lexsort(lists)
        table, lists = table.take(pa.array(order)), lists[:, order]
        ends = np.flatnonzero(np.append((lists[:, 1:] != lists[:, :-1]).any(axis=0), True)) + 1
        fp, copies, block = table.column("fp"), table.column("copies").to_numpy(), table.column("block").to_numpy()
        x, near = unit(matrix(table.column("embedding"))), matrix(table.column("near"))
        lower, upper, found = block == lists[2], block == lists[3], []
        for start, end in zip([0, *ends], ends):
            left, right = start + np.flatnonzero(lower[start:end]), start + np.flatnonzero(upper[start:end])
            i, j = np.nonzero(x[left] @ x[right].T >= threshold)
            found.append((left[i], right[j]))
        a, b = map(np.concatenate, zip(*found))
        once = (a < b) | (lists[2, a] != lists[3, a])
        a, b = a[once], b[once]
        # Of all lists in which a pair meets, that of its first two shared pivots counts it.
        shared = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
        one = shared.argmax(axis=1)
        two = (shared & (np.arange(NEAREST) > one[:, None])).argmax(axis=1)
        own = near[a, one].astype(np.int64) * PIVOTS + near[a, two] == lists[1, a]
        a, b = a[own], b[own]
        links = np.bincount(a, copies[b], len(fp)) + np.bincount(b, copies[a], len(fp))
        other = np.arange(len(fp))
        for i, j in spanning_forest(len(fp), a, b):
            other[i] = j
        linked = np.flatnonzero(links)
        return pa.table({"fp": fp.take(pa.array(linked)), "links": pa.array(links[linked].astype(np.int64)), "other": fp.take(pa.array(other[linked]))})

    dealt = F.pmod(F.xxhash64("label", "code", "first", "second"), F.lit(groups)).alias("group")
    return placed.groupBy(dealt).applyInArrow(pairs, "fp binary, links long, other binary")


def in_block_pairs(rows: DataFrame, key: Column, n: Column, size: int = BLOCK_TEXTS) -> DataFrame:
    """Copies of the rows of each list (of ``n`` rows) for every pair of its blocks that they belong to."""
    return pair_blocks(rows, key, n / size)


def similar_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, label, embedding).

    ``n_links`` counts the other vectors at a cosine of ``threshold`` or more, and
    ``component_id`` is the smallest vec_id that links lead to.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    comparable = F.col("label").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda c: c != 0)
    known = rows.where(comparable)
    described = durable(describe(known, choose_pivots(known)))
    groups = durable(described.groupBy("fp").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
                                                 *[F.first(c).alias(c) for c in ("label", "embedding", "near")]))

    codes = F.array(*[F.col("near")[i] * PIVOTS + F.col("near")[j] for i, j in combinations(range(NEAREST), 2)])
    members = groups.select("fp", "label", F.explode(codes).alias("code"))
    lists = durable(members.groupBy("label", "code").agg(F.count("*").alias("n")).where("n > 1"))
    total = lists.agg(F.sum("n")).first()[0] or 0
    met = join_counted(members, lists, ["label", "code"], "n", total, "fp")
    placed = durable(in_block_pairs(met, F.col("code"), F.col("n")).select("fp", "label", "code", "block", "first", "second"))
    compared = placed.join(groups.select("fp", "copies", "embedding", "near"), "fp")
    found = durable(compare(compared, placed.count() // GROUP_VECTORS + 1, threshold))

    roots = components(found.select(F.col("fp").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "fp")
    links = found.groupBy("fp").agg(F.sum("links").alias("links"))
    named = groups.select("fp", "first_id", "copies").join(links, "fp", "left").join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = durable(named)
    least = named.where("links is not null").groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = named.join(least, "root", "left").select(
        "fp", "copies", F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = join_counted(described.select("vec_id", "fp"), result, ["fp"], "copies", described.count(), "vec_id")
    apart = rows.where(~F.coalesce(comparable, F.lit(False)))
    return linked.select("vec_id", "n_links", "component_id").union(apart.select("vec_id", F.lit(0).cast("long"), "vec_id"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding; the one that names its component is kept."""
    found = similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
