"""From raw documents to packed token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that the one before it kept, written as Parquet in the
shared checkpoint folder, so a lost executor costs at most one stage's tasks.  A stage's
files are deleted once the next one is written.

Documents without text or words fail the quality rules.  Rows that repeat an id count as
one document for near duplicates; those without an id are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.byte_bpe import encode_column, read_definition
from smogcast.llm.decontaminate import drop_contaminated
from smogcast.llm.near_duplicates import keep_one_of_each
from smogcast.llm.quality_rules import keep_good
from smogcast.llm.secrets import redact_secrets
from smogcast.session import scratch_dir
from smogcast.sources.sinks import file_system


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and n_chars counted anew."""
    clean = docs.withColumn("text", redact_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, with their number."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", encode_column(F.col("text"), definition).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret redaction", redaction),
    ("token encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    written = None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            fs, done = file_system(spark, written)
            fs.delete(done, True)
        written = path
    return docs
