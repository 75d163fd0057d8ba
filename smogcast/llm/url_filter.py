"""URL filtering by host and path rules, and by a model where no rule fits.

A rule such as ``example.net/en/`` fits its host and all subdomains if the path
starts with the rule's path; the longest fitting rule decides.  The other URLs are
judged by gradient-boosted trees on lexical features, trained on URLs whose verdict
is known.  The trees are fitted to a bounded sample; the shares of blocked URLs by host
suffix, which are among the features, count all of them.  Null URLs and those without ``://`` have an empty host and path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TRAINING_URLS = 20_000
PRIOR_WEIGHT = 5.0
FEATURES = ["n_chars", "depth", "digit_ratio", "entropy", "n_params", "host_parts", "suffix1_rate", "suffix2_rate"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        own = (host == domain) | F.endswith(host, F.lit("." + domain))
        return own & F.startswith(path, F.lit(slash + start))

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Bits per character over the ASCII letters, digits and marks of URLs."""
    n = F.greatest(F.length(text), F.lit(1))
    total = F.lit(0.0)
    for c in "abcdefghijklmnopqrstuvwxyz0123456789-._/=&%":
        p = (F.length(text) - F.length(F.replace(text, F.lit(c)))) / n
        total = total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)
    return total


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features that depend on one URL alone to rows with url, host and path."""
    url = F.coalesce("url", F.lit(""))
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    parts = F.split("host", r"\.")
    return urls.withColumns({
        "n_chars": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(F.lower(url)),
        "n_params": F.size(F.filter(F.split(query, "&"), lambda x: x != "")).cast("double"),
        "host_parts": F.size(parts).cast("double"),
        "suffix1": F.element_at(parts, -1),
        "suffix2": F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), F.lit(2)), "."),
    })


class UrlModel:
    """Boosted trees with the suffix statistics of all labelled URLs."""

    def __init__(self, labelled: DataFrame, max_urls: int = TRAINING_URLS, rounds: int = 10, depth: int = 3):
        """``labelled`` has url, host, path and blocked (0 or 1).

        The trees are fitted to at most ``max_urls`` distinct URLs, chosen by a hash of the URL.
        """
        rows = (labelled.where("blocked is not null and url is not null").groupBy("url")
                .agg(*[F.max(c).alias(c) for c in ("host", "path", "blocked")]))
        share = rows.agg(F.avg("blocked")).first()[0]
        self.prior = share if share is not None else 0.0
        self.rates = {c: self.block_rates(lexical_features(rows), c) for c in ("suffix1", "suffix2")}
        sample = self.with_rates(lexical_features(rows.orderBy(F.xxhash64("url"), "url").limit(max_urls))).select("blocked", *FEATURES)
        # The bounded sample goes through the driver once, so every round trains on the same rows.
        known = sorted(sample.collect())
        self.trees = None
        if len({r.blocked for r in known}) > 1:
            trees = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=depth, seed=1)
            self.trees = trees.fit(self.assembled(labelled.sparkSession.createDataFrame(known, sample.schema).coalesce(1)))

    def block_rates(self, known: DataFrame, suffix: str) -> DataFrame:
        """Share of blocked URLs by suffix, drawn towards the overall share."""
        rate = (F.sum("blocked") + self.prior * PRIOR_WEIGHT) / (F.count("*") + PRIOR_WEIGHT)
        return known.groupBy(suffix).agg(rate.alias(f"{suffix}_rate"))

    def with_rates(self, urls: DataFrame) -> DataFrame:
        for suffix, rates in self.rates.items():
            urls = urls.join(rates, suffix, "left").fillna(self.prior, [f"{suffix}_rate"])
        return urls

    def assembled(self, urls: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls)

    def block_probability(self, urls: DataFrame) -> DataFrame:
        """Adds ``p_block`` to rows with url, host and path; the overall share if only one class was seen."""
        if self.trees is None:
            return urls.withColumn("p_block", F.lit(float(self.prior)))
        scored = self.trees.transform(self.assembled(self.with_rates(lexical_features(urls))))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("p_block"))


def judge_urls(urls: DataFrame, rules: dict[str, str] = RULES, max_urls: int = TRAINING_URLS) -> DataFrame:
    """Host, path, fitting rule and verdict for rows with page_id and url.

    The URLs that a rule fits are the labelled examples for the others.
    """
    host, path = url_parts(F.col("url"))
    parts = urls.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    ruled = ruled.withColumn("by_rule", by_rule)
    labelled = ruled.where("rule is not null").withColumn("blocked", (F.col("by_rule") == "block").cast("int"))
    model = UrlModel(labelled, max_urls)
    verdict = F.coalesce("by_rule", F.when(F.col("p_block") >= 0.5, "block").otherwise("allow"))
    return model.block_probability(ruled).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "p_block")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
