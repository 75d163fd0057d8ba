"""Byte-level BPE encoding and decoding of whole texts.

A text is cut where white space begins after a visible character.  No token
crosses such a cut, so the tokens of a piece depend on the piece alone and can be
remembered: words repeat far more often than they are new.  A new word is merged on
two contiguous arrays, its part boundaries and the ranks of adjacent parts.  Words
too long for repeated scans use a heap that picks the same merges.

Null texts encode like empty ones.  Strings of added tokens inside a text become
those tokens, as the tokenizer file asks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Unicode White_Space, the class that \s stands for in the tokenizer's split pattern.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
SCANNED_BYTES = 96
REMEMBERED_PIECES = 400_000
NEVER = 1 << 60


def printable_bytes() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = printable_bytes()

        def raw(token: str) -> bytes:
            return bytes(byte_of[c] for c in token)

        ids = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank_of = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.byte_ids = [ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {text: struct.pack("<I", i) for text, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.bytes_of = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in ids.items():
            self.bytes_of[i] = raw(token)
        for text, i in added.items():
            self.bytes_of[i] = text.encode()

    def scan_merge(self, parts: list[int]) -> list[int]:
        """Token ids of a short word, given the ids of its bytes.

        ``ranks[i]`` is the rank of the boundary between parts i and i + 1.
        """
        rank_of = self.rank_of.get
        ranks = [rank_of(a << 32 | b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < NEVER:
            i = ranks.index(low)
            parts[i] = self.merged[low]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | parts[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 32 | parts[i + 1], NEVER)
        return parts

    def heap_merge(self, parts: list[int]) -> list[int]:
        """What :meth:`scan_merge` finds, in n log n steps."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n:
                pair = parts[i] << 32 | parts[after[i]]
                if pair in self.rank_of:
                    heapq.heappush(heap, (self.rank_of[pair], i, pair))

        for i in range(n - 1):
            offer(i)
        while heap:
            low, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or parts[i] < 0 or parts[i] << 32 | parts[j] != pair:
                continue  # one of the two has changed since
            parts[i], parts[j] = self.merged[low], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode_word(self, text: str) -> bytes:
        parts = [self.byte_ids[b] for b in text.encode("utf-8", "replace")]
        ids = self.scan_merge(parts) if len(parts) <= SCANNED_BYTES else self.heap_merge(parts)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_piece(self, piece: str) -> bytes:
        out = []
        for word in WORD.findall(piece):
            ids = self.words.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= SCANNED_BYTES and len(self.words) < REMEMBERED_PIECES:
                    self.words[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode_plain(self, text: str) -> bytes:
        known = self.pieces
        out = []
        for piece in PIECE.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece)
                if len(piece) <= SCANNED_BYTES and len(known) < REMEMBERED_PIECES:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return self.encode_plain(text)
        return b"".join(self.added.get(part) or self.encode_plain(part) for part in self.added_pattern.split(text))

    def decode(self, ids: bytes) -> str:
        """The text that packed token ids stand for."""
        table = self.bytes_of
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def loaded(definition: str) -> ByteBpe:
    """The tokenizer of a definition, built once in each Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ByteBpe(definition)
    return _loaded[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_column(text: Column, definition: str) -> Column:
    """Packed token ids (little-endian unsigned 32-bit) of a text column."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = loaded(definition)
        return pa.array((bpe.encode(t.as_py() or "") for t in texts), pa.binary())

    return encode(text)


def decode_column(ids: Column, definition: str) -> Column:
    """Texts of a column of packed token ids; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        bpe = loaded(definition)
        return pa.array((bpe.decode(p.as_py() or b"") for p in packed), pa.string())

    return decode(ids)


def round_trip_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    definition = read_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = docs.select("doc_id", encode_column(F.col("text"), definition).alias("token_ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("token_ids"), definition).cast("binary"), 256).alias("decoded_sha256"),
    )
