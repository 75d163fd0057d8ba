"""Token counts of whole texts, also of texts too long to encode at once.

A huge text is encoded in overlapping chunks with character offsets.  Two
neighbouring chunks are joined at a boundary that both have, that lies beside an
ASCII space or digit, and after which their tokens agree to the end of the overlap.
The tokenizers served here drop white space and keep each digit alone, so such a
boundary is one in the whole text too.  Without one the overlap doubles and the
chunk is encoded again, up to the end of the text if need be.

The same property lets ordinary texts be counted by their space-separated pieces,
each encoded by the library once and then remembered.  Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.byte_bpe import read_definition

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 256
STABLE = frozenset(" \t\n\x0b\x0c\r0123456789")
PIECE = re.compile(r"[^ \t-\r]+")
REMEMBERED_PIECES = 1_000_000


class TokenCounter:
    """Counts tokens as ``tokenizers`` does without added special tokens."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each Spark task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def tokens(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        """(first character, id) of each token of ``text[start:end]``."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(start + a, i) for (a, _), i in zip(found.offsets, found.ids)]

    def common_boundary(self, text: str, left: list[tuple[int, int]], right: list[tuple[int, int]], end: int) -> int | None:
        """A position from which both chunks have the same tokens, and where tokens always part."""
        # The left chunk may cut its last word short: compare up to the last sure boundary.
        last = next((k for k in range(end - 1, -1, -1) if text[k] in STABLE), 0)
        starts = {a for a, _ in right}
        for at in (a for a, _ in left if a in starts and a < last):
            if text[at - 1] in STABLE or text[at] in STABLE:
                if [t for t in left if at <= t[0] < last] == [t for t in right if at <= t[0] < last]:
                    return at
        return None

    def count_chunked(self, text: str) -> int:
        total, start, kept = 0, 0, 0
        while True:
            cut, overlap = start + self.chunk, self.overlap
            while True:
                end = min(len(text), cut + overlap)
                left = [t for t in self.tokens(text, start, end) if t[0] >= kept]
                if end == len(text):
                    return total + len(left)
                right = self.tokens(text, cut, end)
                at = self.common_boundary(text, [t for t in left if t[0] >= cut], right, end)
                if at is not None:
                    break
                overlap *= 2
            total += sum(t[0] < at for t in left)
            start, kept = cut, at

    def count_all(self, texts: list[str]) -> list[int]:
        known, out = self.known, []
        for text in texts:
            if len(text) > self.chunk:
                out.append(self.count_chunked(text))
                continue
            pieces = PIECE.findall(text)
            if new := [p for p in set(pieces) if p not in known]:
                encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
                known.update(zip(new, map(len, encoded)))
            out.append(sum(map(known.__getitem__, pieces)))
            if len(known) > REMEMBERED_PIECES:  # the frequent pieces came first and stay
                for piece in new:
                    del known[piece]
        return out


_loaded: dict[tuple, TokenCounter] = {}


def counter(definition: str, chunk: int, overlap: int) -> TokenCounter:
    """The counter of a definition, built once in each Python worker."""
    key = (hashlib.sha256(definition.encode()).digest(), chunk, overlap)
    if key not in _loaded:
        _loaded[key] = TokenCounter(definition, chunk, overlap)
    return _loaded[key]


def token_count(text: Column, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Column:
    """Number of tokens of a text column.

    ``definition`` is the JSON of a tokenizer that drops white space and keeps
    digits apart; texts over ``chunk`` characters are encoded in chunks.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        found = counter(definition, chunk, overlap)
        out: list[int] = []
        for start in range(0, len(texts), 500):
            out += found.count_all([t or "" for t in texts.slice(start, 500).to_pylist()])
        return pa.array(out, pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    definition = read_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), definition).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
