"""Hard negatives for contrastive training: the closest vectors with another label, just below a positive.

Anchors meet all candidates in pairs of blocks.  A task multiplies its tiles of whole
numbers by Strassen's recursion, padded with zeros, so scores are exact.  It keeps a short
heap of the best candidates per anchor; Spark merges the heaps of all tasks.

1. The positives of an anchor are its best other vectors of the same label.
2. With their scores known, the tiles are multiplied again to fill each positive's window:
   the best vectors of other labels whose score is a given share of the positive's.

Rows with a null id, label or vector, or with a null entry, take no part.  Shorter vectors
end in zeros.  Of rows that repeat an id, the one with the smallest label, then the smallest
vector, counts.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.llm.vectors import matrix, usable
from smogcast.session import durable

POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT, MOST_PERCENT = 80, 100
BLOCK_ANCHORS, BLOCK_CANDIDATES = 8192, 8192
TILE_ANCHORS = 256
LEAF = 32
SCALE = 256


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two matrices of whole numbers by seven half-size products a level."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return a @ b
    odd = rows % 2, inner % 2, columns % 2
    if any(odd):
        return strassen(np.pad(a, ((0, odd[0]), (0, odd[1]))), np.pad(b, ((0, odd[1]), (0, odd[2]))), leaf)[:rows, :columns]
    i, k, j = rows // 2, inner // 2, columns // 2
    (a11, a12), (a21, a22) = (a[:i, :k], a[:i, k:]), (a[i:, :k], a[i:, k:])
    (b11, b12), (b21, b22) = (b[:k, :j], b[:k, j:]), (b[k:, :j], b[k:, j:])
    out = np.zeros((rows, columns), np.int64)
    c11, c12, c21, c22 = out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:]
    for left, right, plus, minus in (
            (a11 + a22, b11 + b22, (c11, c22), ()), (a21 + a22, b11, (c21,), (c22,)), (a11, b12 - b22, (c12, c22), ()),
            (a22, b21 - b11, (c11, c21), ()), (a11 + a12, b22, (c12,), (c11,)), (a21 - a11, b11 + b12, (c22,), ()),
            (a12 - a22, b21 + b22, (c11,), ())):
        product = strassen(left, right, leaf)
        for part in plus:
            part += product
        for part in minus:
            part -= product
    return out


def one_per_id(table: pa.Table) -> pa.Table:
    """Rows in order of their ids, without repeated ones."""
    table = table.take(pc.sort_indices(table, [("vec_id", "ascending"), ("label", "ascending")]))
    ids = table.column("vec_id").to_pylist()
    if len(set(ids)) == len(ids):
        return table
    least: dict = {}
    for i, row in enumerate(zip(ids, table.column("label").to_pylist(), table.column("x").to_pylist())):
        if row[0] not in least or row < least[row[0]][0]:
            least[row[0]] = row, i
    return table.take(pa.array([i for _, i in least.values()]))


def in_blocks(anchors: DataFrame, candidates: DataFrame, best: Callable, schema: str) -> DataFrame:
    """``best`` of every block of anchors with every block of candidates."""
    parts = [max(1, -(-rows.count() // size)) for rows, size in ((anchors, BLOCK_ANCHORS), (candidates, BLOCK_CANDIDATES))]

    def placed(rows: DataFrame, own: str, n: int, other: str, m: int):
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        own_columns = [F.col(c).alias(c) for c in rows.columns]  # both sides may stem from one table
        return rows.select(*own_columns, block, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)).groupBy("a", "c")

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return best(left.slice(0, 0), right, None)
        left, right = one_per_id(left), one_per_id(right)
        x, y = matrix(left.column("x")), matrix(right.column("x"))
        width = max(x.shape[1], y.shape[1])
        x, y = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, y))
        parts = [best(left.slice(i, TILE_ANCHORS), right, lambda rows, some, i=i: strassen(x[i + rows], y[some].T)) for i in range(0, len(x), TILE_ANCHORS)]
        return pa.concat_tables(parts)

    return placed(anchors, "a", parts[0], "c", parts[1]).cogroup(placed(candidates, "c", parts[1], "a", parts[0])).applyInArrow(tile, schema)


def heap_table(left: pa.Table, right: pa.Table, found: list[tuple[int, int, np.ndarray, np.ndarray]], names: list[str]) -> pa.Table:
    """Rows of (anchor, extra, other's id, score) from (anchor's place, extra, places, scores)."""
    sizes = [len(f[2]) for f in found]
    anchor = np.repeat(np.array([f[0] for f in found], np.int64), sizes)
    place = np.concatenate([f[2] for f in found] or [np.zeros(0, np.int64)])
    score = np.concatenate([f[3] for f in found] or [np.zeros(0, np.int64)])
    extra = np.repeat(np.array([f[1] for f in found], np.int32), sizes)
    return pa.table([left.column("vec_id").take(pa.array(anchor)), pa.array(extra), right.column("vec_id").take(pa.array(place)), pa.array(score)], names=names)


def first_of(rows: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    """Merges heaps: ranks the best ``most`` rows of each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(anchors: DataFrame, candidates: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST_PERCENT, most: int = MOST_PERCENT) -> DataFrame:
    """The hardest negatives for each positive of each anchor.

    Both tables have vec_id, label and x (an array of whole numbers); a score is the inner
    product of two.  Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score, where the negative's score lies between ``least`` and ``most`` percent
    of the positive's.
    """
    def valid(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "label", "x").where("vec_id is not null and label is not null and forall(x, c -> c is not null)")

    anchors, candidates = durable(valid(anchors)), durable(valid(candidates))
    kind = anchors.schema["vec_id"].dataType.simpleString()

    def same_label(left: pa.Table, right: pa.Table, scores: Callable | None) -> pa.Table:
        found = []
        own, others = (np.array(t.column("label").to_pylist()) for t in (left, right))
        anchor_ids, ids = left.column("vec_id").to_pylist(), right.column("vec_id").to_pylist()
        for label in set(own.tolist()):
            rows, some = np.flatnonzero(own == label), np.flatnonzero(others == label)
            if not len(some):
                continue
            # Places follow the ids, so a stable sort leaves ties to the smaller id.
            table = scores(rows, some)
            for row, score in zip(rows, table):
                order = np.argsort(-score, kind="stable")[:positives + 1]
                order = [i for i in order if ids[some[i]] != anchor_ids[row]][:positives]
                found.append((row, 0, some[order], score[order]))
        return heap_table(left, right, found, ["anchor_id", "extra", "positive_id", "positive_score"])

    heaps = in_blocks(anchors, candidates, same_label, f"anchor_id {kind}, extra int, positive_id {kind}, positive_score long")
    best = durable(first_of(heaps, ["anchor_id"], "positive_score", "positive_id", positives).drop("extra"))
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))), lambda p: p.positive_score).alias("limits"))

    def other_label(left: pa.Table, right: pa.Table, scores: Callable | None) -> pa.Table:
        found = []
        if scores:
            own, others = (np.array(t.column("label").to_pylist()) for t in (left, right))
            table = scores(np.arange(len(own)), np.arange(len(others)))
            for row, limits in enumerate(left.column("limits").to_pylist()):
                places = np.flatnonzero((others != own[row]) & (100 * table[row] >= least * min(limits)) & (100 * table[row] <= most * max(limits)))
                score = table[row, places]
                order = np.argsort(-score, kind="stable")
                places, score = places[order], score[order]
                for k, limit in enumerate(limits):
                    start = np.searchsorted(-100 * score, -most * limit)
                    top = score[start:start + negatives]
                    top = top[100 * top >= least * limit]
                    found.append((row, k + 1, places[start:start + len(top)], top))
        return heap_table(left, right, found, ["anchor_id", "place", "negative_id", "negative_score"])

    windows = in_blocks(anchors.join(limits, "vec_id"), candidates, other_label,
                        f"anchor_id {kind}, place int, negative_id {kind}, negative_score long")
    hardest = first_of(windows, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return hardest.join(best.withColumnRenamed("rank", "place"), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_numbers(vector: Column) -> Column:
    """Entries in steps of 1/256."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, among all; every seventh has its label moved by one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    vectors = rows.select("vec_id", label, whole_numbers(F.col("embedding")).alias("x"))
    return hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)
