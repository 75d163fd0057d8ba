"""Text quality by weak supervision, in DataFrame functions alone.

Simple rules look at counts of a text and each vote for good, vote for bad or abstain.
No text is labelled: expectation-maximisation over the counts of vote patterns finds
how often each rule votes which way on good texts and on each kind of bad ones, and
with that the probability that a text is good.  There are at most 3 to the power of the number of
rules patterns, so only their counts reach the driver.

Words are what stands between ASCII white space.  Null texts have no words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.session import durable

BLANK = r"[ \t-\r]"
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GOOD, BAD, ABSTAIN = 1, -1, 0
MIN_POSTERIOR = 0.5
EM_STEPS = 50
FALSE_ALARMS = 0.02  # a rule accuses at most this share of good texts
PSEUDO_COUNT = 0.05  # keeps chances above zero without blurring rare kinds of faults
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(docs: DataFrame) -> DataFrame:
    """Replaces ``text`` by its counts, keeping the other columns.

    Windows of three words are compared by 64-bit hashes within one text.  Only
    texts with a repeated window need the places of their windows.
    """
    kept = [f"`{c}`" for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def occurrences(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    step = docs.select(
        *kept,
        F.array_remove(F.split(text, BLANK + "+"), "").alias("_words"),
        (F.length(text) - occurrences(BLANK)).alias("word_chars"),
        occurrences(SYMBOL).alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!")))).cast("long").alias("n_shouts"),
        occurrences("[A-Z]").alias("n_capitals"),
        lines.alias("_lines"),
    )
    windows = F.transform(
        F.slice("_words", F.lit(3), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i), F.get("_words", i + 1)))
    step = step.select(
        *kept, "word_chars", "n_symbols", "n_shouts", "n_capitals",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)).drop("_windows")
    repeated = F.filter("_placed", lambda w, k: (w.h == F.get("_placed", k - 1).h) | (w.h == F.get("_placed", k + 1).h))
    step = step.withColumn("_repeated", repeated).drop("_placed")
    covered = F.array_distinct(F.flatten(F.transform("_repeated", lambda w: F.array(w.i, w.i + 1, w.i + 2))))
    return step.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("_repeated")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def vote(value: Column, good_to: float, bad_from: float) -> Column:
    """Good up to one bound, bad from another, abstaining between and on texts without words."""
    return F.when(value <= good_to, GOOD).when(value >= bad_from, BAD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The rules, each a vote on the counts of one text."""
    per_word = {c: F.col(c) / F.when(F.col("n_words") > 0, F.col("n_words")) for c in
                ("n_symbols", "n_shouts", "n_repeat_words", "word_chars")}
    capitals = F.col("n_capitals") / F.when(F.col("word_chars") > 0, F.col("word_chars"))
    repeated_lines = F.col("n_dup_lines") / F.when(F.col("n_lines") > 0, F.col("n_lines"))
    length = per_word["word_chars"]
    return {
        "symbols": vote(per_word["n_symbols"], 0.02, 0.2),
        "shouting": vote(per_word["n_shouts"], 0.02, 0.2),
        "capitals": vote(capitals, 0.1, 0.3),
        "repeats": vote(per_word["n_repeat_words"], 0.15, 0.35),
        "repeated_lines": vote(repeated_lines, 0.2, 0.5),
        "word_length": F.when((length < 2.5) | (length > 12), BAD).otherwise(ABSTAIN),
        "too_short": F.when(F.col("n_words") < MIN_WORDS, BAD).otherwise(ABSTAIN),
    }


def fit_accuracies(patterns: dict[tuple[int, ...], int], n_rules: int, steps: int = EM_STEPS) -> list[tuple[float, list[dict[int, float]]]]:
    """EM over counts of vote patterns: each class's log share and log chances of each rule's votes.

    The first class is the good one.  Bad texts have one class for each rule that can
    find a fault, as a text with one kind of fault is clean by most other rules.
    Good texts start as those without a bad vote.  The bound on false alarms keeps a
    class with a single kind of fault from being taken for good texts with an odd rule.
    """
    classes = range(n_rules + 1)
    member = {}
    for p in patterns:
        faults = [k + 1 for k in range(n_rules) if p[k] == BAD]
        member[p] = [0.9 * (c == 0) if not faults else 0.9 * (c in faults) / len(faults) for c in classes]
        member[p] = [m + 0.1 / len(classes) for m in member[p]]
    model: list[tuple[float, list[dict[int, float]]]] = []
    for _ in range(steps):
        model, everything = [], sum(patterns.values())
        for c in classes:
            size = sum(n * member[p][c] for p, n in patterns.items())
            chances = []
            for k in range(n_rules):
                votes = {v: sum(n * member[p][c] for p, n in patterns.items() if p[k] == v) for v in (GOOD, BAD, ABSTAIN)}
                chances.append({v: math.log((x + PSEUDO_COUNT) / (size + 3 * PSEUDO_COUNT)) for v, x in votes.items()})
                if c == 0:
                    chances[k][BAD] = min(chances[k][BAD], math.log(FALSE_ALARMS))
            model.append((math.log((size + PSEUDO_COUNT) / (everything + len(classes) * PSEUDO_COUNT)), chances))
        for p in patterns:
            logs = [share + sum(chances[k][v] for k, v in enumerate(p)) for share, chances in model]
            weights = [math.exp(x - max(logs)) for x in logs]
            member[p] = [w / sum(weights) for w in weights]
    return model


def learn_posterior(counts: DataFrame) -> Column:
    """Fits the rules' accuracies on all rows of ``counts``; the probability of good as a column."""
    votes = rule_votes()
    rows = counts.groupBy(*[v.alias(name) for name, v in votes.items()]).count().collect()
    model = fit_accuracies({tuple(r)[:-1]: r["count"] for r in rows}, len(votes))

    def log_chance(share: float, chances: list[dict[int, float]]) -> Column:
        total = F.lit(share)
        for v, chance in zip(votes.values(), chances):
            total = total + F.when(v == GOOD, chance[GOOD]).when(v == BAD, chance[BAD]).otherwise(chance[ABSTAIN])
        return total

    good = log_chance(*model[0])
    return 1 / (1 + sum((F.exp(log_chance(*c) - good) for c in model[1:]), F.lit(0.0)))


def judge(counts: DataFrame, posterior: Column) -> DataFrame:
    """Adds base_failed, p_good and kept."""
    return (counts.withColumn("base_failed", base_failed()).withColumn("p_good", posterior)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= MIN_POSTERIOR)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents worth keeping, unchanged.

    The counts are taken twice, once to learn and once to filter, which needs no
    shuffle of texts and no unique document ids.
    """
    posterior = learn_posterior(text_counts(docs.select("text")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = judge(text_counts(docs.select(row, "text")), posterior)
    # A plain filter would be pushed below the counts, and then count anew for each mention of them.
    return judged.select(F.inline(F.when(F.col("kept"), F.array("_row"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = durable(text_counts(docs.select("doc_id", "text")))
    return judge(counts, learn_posterior(counts)).select("doc_id", *COUNTS, "base_failed", "kept", "p_good")
