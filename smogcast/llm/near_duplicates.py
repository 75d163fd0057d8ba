"""Groups of documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

1. Each text gets a fingerprint of its shingle set and a signature of MinHash values.
   Copies share a fingerprint and count as one text from here on.
2. Texts that agree in a band of their signature are candidates.  Pairs of candidates
   are compared in blocks, a few MinHash values at a time.  A pair is dropped once the
   chance that its similarity reaches the threshold, given the matches so far, is below
   a tolerance.  What is left links the candidates into components.
3. Within a component all pairs go through the same pruning, and those left are
   compared by their exact shingle sets.

Large buckets and components are split into pairs of blocks, which are separate groups
for Spark; blocks report counts and a spanning forest, never all pairs.  At similarity
0.8 two texts share no band with a chance of 3 in 100,000.

Texts of one to four words have one shingle, the whole text.  Texts without words, and
documents without an id, have no duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.components import components
from smogcast.llm.shingles import hash_runs, hash_words, mix, slices
from smogcast.session import durable

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 26, 5
VALUES = BANDS * BAND_ROWS
STEP = 26
TOLERANCE = 1e-5
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 8_000_000
TABLE_CELLS = 8_000_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = hash_words(texts)
    runs, whole = hash_runs(words, size)
    sets = []
    for start, end in zip(words.starts, words.starts[1:]):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        elif end > start:
            own = words.hashes[start:end]
            sets.append(mix(np.array([np.bitwise_xor.reduce(mix(own + np.arange(len(own), dtype=np.uint64)))])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of each MinHash value of each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))
    out = np.empty((len(sets), VALUES), np.uint16)
    for k in range(VALUES):
        least = np.minimum.reduceat((joined ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1)), starts)
        out[:, k] = mix(least) & np.uint64(0xFFFF)
    return out


def fingerprint(shingles: np.ndarray) -> bytes:
    return hashlib.md5(shingles.tobytes()).digest()


def sketch_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, fp, signature, n_shingles) of the documents with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    own = [sets[i] for i in full]
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").take(pa.array(full)), pa.array(map(fingerprint, own), pa.binary()),
                        pa.array([row.tobytes() for row in signatures(own)], pa.binary()), pa.array(map(len, own), pa.int64())],
                        ["doc_id", "fp", "signature", "n_shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, fp binary, signature binary, n_shingles long")


def shingle_table(docs: DataFrame) -> DataFrame:
    """(fp, shingles) with the packed shingle hashes of each text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text")) if len(s)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(map(fingerprint, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], ["fp", "shingles"])

    return docs.select("text").mapInArrow(pack, "fp binary, shingles binary")


@cache
def least_matches(threshold: float = SIMILARITY, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(n, m): after n MinHash values, a pair with fewer than m matches is dropped.

    The similarity has a uniform prior; its posterior after m of n matches is a beta
    distribution, summed here on a fine grid.
    """
    grid = (np.arange(10_000) + 0.5) / 10_000
    bounds = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            logs = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(logs - logs.max())
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                break
        bounds.append((n, m))
    return bounds


def likely_pairs(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two signature tables that survive the pruning; i < j within one table."""
    a, b = np.triu_indices(len(left), 1) if same else (x.ravel() for x in np.indices((len(left), len(right))))
    matches, seen = np.zeros(len(a), np.int32), 0
    for n, least in least_matches():
        for k in range(seen, n):
            matches += left[a, k] == right[b, k]
        keep = matches >= least
        a, b, matches, seen = a[keep], b[keep], matches[keep], n
    return a, b


def exact_pairs(left: list[np.ndarray], right: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs reach the threshold by their whole shingle sets."""
    if not len(a):
        return np.zeros(0, bool)
    sets = [*left, *right]
    sizes = np.array(list(map(len, sets)))
    codes, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    useful = counts[inverse] > 1  # a shingle of one text adds to no overlap
    columns = np.cumsum(counts > 1) - 1
    owner, column = owner[useful], columns[inverse[useful]]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = max(1, TABLE_CELLS // len(sets))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int((counts > 1).sum()), width):
        lo, hi = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[lo:hi], column[lo:hi] - start] = 1
        shared += table[:len(left)] @ table[len(left):].T
    both = shared[a, b]
    return both >= SIMILARITY * (sizes[a] + sizes[len(left) + b] - both) - 1e-6


def spanning_forest(n: int, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same rows as all pairs (a, b) do."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return [(i, int(r)) for i, r in enumerate(root) if i != r]
        root = new[root]


def in_block_pairs(rows: DataFrame, key: Column, n: Column, size: int = BLOCK_TEXTS, shingles: Column | None = None) -> DataFrame:
    """Copies of the rows of each group (of ``n`` rows) for every pair of its blocks that they belong to.

    Where shingle sets go along, ``shingles`` is how many the group has, and long texts
    make more blocks.
    """
    return pair_blocks(rows, key, n / size if shingles is None else F.greatest(n / size, shingles / BLOCK_SHINGLES))


def pair_blocks(rows: DataFrame, key: Column, blocks: Column) -> DataFrame:
    """Deals the rows of each group to ``blocks`` blocks, rounded up, and copies them for every pair of blocks with theirs."""
    blocks = F.ceil(blocks).cast("int")
    numbered = rows.withColumns({"grp": key, "blocks": blocks, "block": F.pmod(F.xxhash64("fp"), blocks).cast("int")})
    return (numbered.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("blocks", "other"))


def compare(rows: DataFrame, exact: bool) -> DataFrame:
    """Compares the texts of each block pair: (fp, links, other) with links found and one of the forest's."""

    def pairs(table: pa.Table) -> pa.Table:
        fp = table.column("fp").to_pylist()
        order = sorted(range(len(fp)), key=fp.__getitem__)
        fp = [fp[i] for i in order]
        table = table.take(pa.array(order))
        block = table.column("block").to_numpy()
        same = table.column("first")[0].as_py() == table.column("second")[0].as_py()
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        lower = np.arange(len(fp)) if same else np.flatnonzero(block == table.column("first")[0].as_py())
        upper = lower if same else np.flatnonzero(block != table.column("first")[0].as_py())
        a, b = likely_pairs(signature[lower], signature[upper], same)
        if exact:
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            right = exact_pairs([sets[i] for i in lower], [sets[i] for i in upper], a, b)
            a, b = a[right], b[right]
        a, b = lower[a], upper[b]
        links = np.bincount(a, minlength=len(fp)) + np.bincount(b, minlength=len(fp))
        other = dict(spanning_forest(len(fp), a, b))
        linked = np.flatnonzero(links)
        return pa.table({"fp": pa.array([fp[i] for i in linked], pa.binary()), "links": pa.array(links[linked], pa.int64()),
                         "other": pa.array([fp[other.get(i, i)] for i in linked], pa.binary())})

    return rows.groupBy("grp", "first", "second").applyInArrow(pairs, "fp binary, links long, other binary")


def candidate_components(texts: DataFrame) -> DataFrame:
    """(node, root) for texts (fp, signature) that share a band with one that may be similar."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    code = F.xxhash64("band", F.substring(F.col("signature"), F.col("band") * 2 * BAND_ROWS + 1, F.lit(2 * BAND_ROWS)))
    members = texts.select("fp", "signature", band).select("fp", code.alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("fp")).alias("who")).where("n > 1")
    # Buckets with the same members would repeat each other's work.
    buckets = buckets.groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
    placed = in_block_pairs(members.join(buckets, "bucket"), F.col("bucket"), F.col("n"))
    linked = compare(placed.join(texts, "fp"), exact=False)
    return components(linked.select(F.col("fp").alias("a"), F.col("other").alias("b")))


def similarity_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, n_copies) for every row of ``docs`` (doc_id, text).

    The class of a document is the smallest doc_id that links of similar texts lead
    to.  ``n_links`` counts the other texts that are similar to its own, and
    ``n_copies`` the documents with the same shingles, itself included.
    """
    known = docs.where("doc_id is not null").select("doc_id", "text")
    sketches = durable(sketch_texts(known))
    texts = durable(sketches.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"),
                                               F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")))
    candidates = durable(candidate_components(texts.select("fp", "signature")))
    members = candidates.withColumnRenamed("node", "fp").join(texts.select("fp", "n_shingles"), "fp")
    sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))

    wanted = texts.join(candidates.select(F.col("node").alias("fp")), "fp", "left_semi").select(F.col("first_id").alias("doc_id"))
    shingles = shingle_table(known.join(wanted, "doc_id", "left_semi")).dropDuplicates(["fp"])
    placed = in_block_pairs(candidates.withColumnRenamed("node", "fp").join(sizes, "root"), F.col("root"), F.col("n"), shingles=F.col("total"))
    compared = durable(compare(placed.join(texts.select("fp", "signature"), "fp").join(shingles, "fp"), exact=True))

    roots = components(compared.select(F.col("fp").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "fp")
    links = compared.groupBy("fp").agg(F.sum("links").alias("n_links"))
    named = texts.select("fp", "first_id", "n_copies").join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")).join(links, "fp", "left")
    classes = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    by_text = named.join(classes, "root").select("fp", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    found = sketches.select("doc_id", "fp").distinct().join(by_text, "fp").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"), F.max("n_copies").alias("n_copies"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of their class, unchanged.

    Rows that repeat an id count as one document; those without an id all stay.
    """
    others = similarity_classes(docs).where("class_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return similarity_classes(spark.read.parquet(f"{folder}/documents.parquet"))
