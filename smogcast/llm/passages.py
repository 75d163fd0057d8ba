"""Find passages that documents repeat, exactly or with edits.

1. Each text is sampled for seeds: of every 16 neighbouring runs of five words, the
   one with the least hash.  Texts that share 20 words in a row share a seed.
2. Every seed, and every pair of neighbouring seeds, is matched with its first appearance
   in the corpus, so a passage that thousands of documents share gives a few matches for
   each of them, not one for each pair of documents.  A common phrase in a passage may
   first stand in an unrelated document; the pairs still lead to the passage itself.
3. In each document, the matches with one earlier document are chained where both
   texts move forward.  A Fenwick tree over positions in the earlier document finds the
   best chain to extend, less a cost for the words skipped.
4. Chains are aligned word by word between their seeds, by codes of one byte a word.
   Each match reaches at least 20 words past its last seed, and so to the passage's end.
   Chains that touch are one passage, as its parts may first appear in different documents.

Repeated passages of 50 words are reported, save a few pieced together from stretches of
12 to 20 words that each stood in another document before.  A passage begins at its first
seed, up to 15 words late, so the shortest ones reported have 35 words.  The document with the
smallest id keeps a passage and is named with it.  Repetition inside one document
doesn't count.  Null texts have no words, and rows without an id are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.shingles import BASE, hash_runs, hash_words, mix, slices

SEED_WORDS = 5
WINDOW = 16
PASSAGE_WORDS = 50
CHAIN_WORDS = 15
SKIP_COST = 0.05
MATCHING_SHARE = 0.35


def window_minima(ranks: np.ndarray) -> np.ndarray:
    """Places of the least value of each ``WINDOW`` neighbours, the last one if equal."""
    if len(ranks) < WINDOW:
        return np.array([len(ranks) - 1 - int(ranks[::-1].argmin())]) if len(ranks) else np.zeros(0, np.int64)
    least, width = ranks, 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    places = np.arange(len(ranks))
    chosen = np.zeros(len(ranks), bool)
    open_windows = np.arange(len(least))
    for back in range(WINDOW - 1, -1, -1):
        found = ranks[open_windows + back] == least[open_windows]
        chosen[open_windows[found] + back] = True
        open_windows = open_windows[~found]
    return places[chosen]


def text_seeds(docs: DataFrame) -> DataFrame:
    """(seed, doc_id, pos, reach): word position of each seed and pair of seeds, and for how many words to compare texts."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"))
                runs, _ = hash_runs(words, SEED_WORDS)
                keys, at, reach, row = [np.zeros(0, np.uint64)], [], [], []
                for i, (start, end) in enumerate(zip(words.starts, words.starts[1:])):
                    own = start + window_minima(runs[start:max(start, end - SEED_WORDS + 1)])
                    # One seed stands for all of a word or phrase said over and over.
                    own = own[np.append(True, runs[own[1:]] != runs[own[:-1]])[:len(own)]]
                    # The last seed of a passage may stand this far before its end.
                    stop = np.maximum(np.append(own[1:], end)[:len(own)], np.minimum(own + WINDOW + SEED_WORDS - 1, end))
                    keys += [runs[own], mix(runs[own[:-1]] * np.uint64(BASE) + runs[own[1:]])]
                    at += [own - start, own[:-1] - start]
                    reach += [stop - own, stop[1:] - own[:-1]]
                    row.append(np.full(len(own) + len(own[1:]), i))
                at, reach, row = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (at, reach, row))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys).view(np.int64)), part.column("doc_id").take(pa.array(row)),
                    pa.array(at.astype(np.int32)), pa.array(reach.astype(np.int32))], ["seed", "doc_id", "pos", "reach"])

    return docs.select("doc_id", "text").mapInArrow(
        seeds, f"seed long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, pos int, reach int")


def word_codes(docs: DataFrame) -> DataFrame:
    """(doc_id, codes): a byte for each word."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"))
                codes = (words.hashes >> np.uint64(40)).astype(np.uint8).tobytes()
                texts = [codes[a:b] for a, b in zip(words.starts.tolist(), words.starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "codes"])

    return docs.select("doc_id", "text").mapInArrow(
        coded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, codes binary")


class PrefixMaximum:
    """Fenwick tree for the greatest (value, label) at or below a place."""

    def __init__(self, n: int):
        self.best = [(float("-inf"), -1)] * (n + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], value)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        place, best = place + 1, self.best[0]
        while place:
            best = max(best, self.best[place])
            place -= place & -place
        return best


def chains(matches: list[tuple[int, int]]) -> list[list[int]]:
    """Best collinear chains of matches (pos, first_pos), which are sorted by pos; each match is in one chain."""
    order = {p: i for i, p in enumerate(sorted({f for _, f in matches}))}
    tree, scores, before = PrefixMaximum(len(order)), [], []
    for _, group in groupby(range(len(matches)), key=lambda i: matches[i][0]):
        group = list(group)
        for i in group:  # read before any match at the same position is entered
            pos, first = matches[i]
            best, previous = tree.up_to(order[first] - 1)
            gain = best - SKIP_COST * (pos + first)
            scores.append(SEED_WORDS + max(gain, 0.0))
            before.append(previous if gain > 0 else -1)
        for i in group:
            pos, first = matches[i]
            tree.put(order[first], (scores[i] + SKIP_COST * (pos + first), i))
    used, out = set(), []
    for i in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def aligned(a: bytes, b: bytes) -> tuple[int, int]:
    """Length of the longest common subsequence, and where its last match ends in ``a``."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if same:
        more, last = aligned(a[same:], b[same:]) if same < min(len(a), len(b)) else (0, 0)
        return same + more, same + last
    row, last = [0] * (len(b) + 1), 0
    for i, x in enumerate(a):
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        if new[-1] > row[-1]:
            last = i + 1
        row = new
    return row[-1], last


def document_passages(rows: Iterable[tuple]) -> list[tuple]:
    """(pos, n_words, first_doc_id, first_pos, matching share) of the passages of one document.

    ``rows`` are (pos, codes, first_doc_id, first_pos, first_codes) in order of pos.
    """
    by_source = defaultdict(dict)
    for row in rows:  # a seed and its pair may lead to the same place; the longer codes are kept
        places = by_source[row[2]]
        if (row[0], row[3]) not in places or len(places[row[0], row[3]][1]) < len(row[1]):
            places[row[0], row[3]] = row
    pieces = []
    for source, places in by_source.items():
        own = list(places.values())
        for chain in chains(list(places)):
            links = [own[i] for i in chain]
            # Each link counts the words up to the next one.
            same = [aligned(r[1][:s[0] - r[0]], r[4][:s[3] - r[3]]) for r, s in zip(links, links[1:])]
            same.append(aligned(links[-1][1], links[-1][4]))
            start, end = links[0][0], links[-1][0] + same[-1][1]
            matching = sum(n for n, _ in same)
            if end - start >= CHAIN_WORDS and matching >= MATCHING_SHARE * (end - start):
                pieces.append((start, end, source, links[0][3], matching))
    found: list[list[tuple]] = []
    reach = 0
    for piece in sorted(pieces):
        if found and piece[0] <= reach + WINDOW:
            found[-1].append(piece)
        else:
            found.append([piece])
            reach = 0
        reach = max(reach, piece[1])
    out = []
    for group in found:
        start, end = group[0][0], max(p[1] for p in group)
        if end - start >= PASSAGE_WORDS - WINDOW + 1:
            longest = max(group, key=lambda p: (p[4], -p[0]))
            out.append((start, end - start, longest[2], longest[3], min(1.0, sum(p[4] for p in group) / (end - start))))
    return out


def own_codes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows for ``document_passages`` from the codes of one document (pos -1), followed by its matches."""
    texts = []
    for _, pos, reach, first_doc_id, first_pos, codes in rows:
        if pos < 0:
            texts.append(codes)
            continue
        for text in texts:  # more than one if an id is used twice
            if text[pos:pos + SEED_WORDS] == codes[:SEED_WORDS]:
                yield pos, text[pos:pos + reach], first_doc_id, first_pos, codes
                break


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, pos, n_words, first_doc_id, first_pos, matching) for passages that an earlier document has."""
    docs = docs.where("doc_id is not null")
    seeds, codes = text_seeds(docs), word_codes(docs)
    first = (seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "pos", "reach")).alias("first"), F.max("doc_id").alias("last"))
             .where("first.doc_id < last").select("seed", F.col("first.doc_id").alias("first_doc_id"),
                                                  F.col("first.pos").alias("first_pos"), F.col("first.reach").alias("first_reach")))
    matches = seeds.join(first, "seed").where("doc_id > first_doc_id").drop("seed")
    coded = matches.join(codes.withColumnRenamed("doc_id", "first_doc_id"), "first_doc_id").withColumn(
        "codes", F.substring("codes", F.col("first_pos") + 1, F.col("first_reach")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "pos", "n_words", "first_doc_id", "first_pos", "matching"]
    columns = ["doc_id", "pos", "reach", "first_doc_id", "first_pos", "codes"]

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def rows() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                ids, small = batch.schema.field("doc_id").type, pa.int32()
                schema = pa.schema(zip(names, [ids, small, small, ids, small, pa.float64()]))
                yield from zip(*(batch.column(c).to_pylist() for c in columns))

        out = []
        for doc_id, own in groupby(rows(), key=itemgetter(0)):
            out += [(doc_id, *p) for p in document_passages(own_codes(own))]
            if len(out) > 5000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema)

    # The codes of the document itself come before its matches.
    own = codes.selectExpr("doc_id", "-1 pos", "0 reach", "doc_id first_doc_id", "0 first_pos", "codes")
    by_doc = (own.unionByName(coded.select(*columns)).repartition("doc_id")
              .sortWithinPartitions("doc_id", "pos", "first_doc_id", "first_pos"))
    return by_doc.mapInArrow(passages, f"doc_id {kind}, pos int, n_words int, first_doc_id {kind}, first_pos int, matching double")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that an earlier document has."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
