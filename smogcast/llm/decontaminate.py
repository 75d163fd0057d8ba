"""Find benchmark items inside documents, in DataFrame functions alone.

A short item hidden in a long document has almost no Jaccard similarity with it, so
the search is for containment: the share of an item's five-word shingles that the
document has.  Items are put into partitions by size.  Each partition has a sketch
length m, and an item is indexed under its m smallest shingle hashes (a bottom-m
MinHash sketch).  With m above the number of shingles that an item of that partition
may miss, every document at the threshold has one of the sketch's hashes, so the
search loses nothing.  Documents found this way are then compared with the whole
item, shingle by shingle.

Words are runs of letters and digits, in lower case.  Null texts and texts with fewer
than five words have no shingles and match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.session import durable

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
SIZE_GROWTH = 1.5


def exploded_shingles(texts: DataFrame, key: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """(key, h) with the hash of each distinct run of ``size`` words of each text."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    runs = F.transform(
        F.slice("words", F.lit(size), F.greatest(F.size("words") - (size - 1), F.lit(0))),
        lambda last, i: F.xxhash64(*[F.get("words", i + k) for k in range(size - 1)], last))
    # The words are a column of their own, or each run would split the text again.
    return texts.select(key, words.alias("words")).select(key, F.explode(F.array_distinct(runs)).alias("h"))


def sketch_length(n: Column, containment: float) -> Column:
    """Hashes to index for an item of ``n`` shingles: more than the largest of its size partition may miss."""
    partition = F.ceil(F.log(F.greatest(n, F.lit(1)).cast("double")) / F.log(F.lit(SIZE_GROWTH)))
    largest = F.floor(F.pow(F.lit(SIZE_GROWTH), partition) + 1e-6)
    return F.floor((1 - containment) * largest + 1e-9).cast("int") + 1


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for each document that has at least that share of an item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Rows that repeat an id
    count as one text with the shingles of all of them; rows without an id are left out.
    """
    item_shingles = durable(exploded_shingles(items.where("item_id is not null"), "item_id").distinct())
    sizes = item_shingles.groupBy("item_id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("h")).alias("hashes"))
    sketch = sizes.select("item_id", F.explode(F.slice("hashes", F.lit(1), sketch_length(F.col("n"), containment))).alias("h"))

    words = docs.where("doc_id is not null").select("doc_id", "text")
    found = durable(exploded_shingles(words, "doc_id").join(sketch, "h").select("doc_id", "item_id").distinct())

    # Only the documents found are read as shingles again.
    suspects = words.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    wanted = found.join(item_shingles, "item_id")
    shared = (exploded_shingles(suspects, "doc_id").distinct()
              .join(wanted, ["doc_id", "h"]).groupBy("doc_id", "item_id").agg(F.count("*").alias("shared")))
    share = (F.col("shared") / F.col("n")).alias("containment")
    return shared.join(sizes.select("item_id", "n"), "item_id").select("doc_id", "item_id", share).where(F.col("containment") >= containment)


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents without any of the items, unchanged."""
    return docs.join(find_items(docs, items, containment).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
