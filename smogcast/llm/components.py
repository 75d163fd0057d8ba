"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.session import durable


SPREAD = 8


def with_least(links: DataFrame, least: DataFrame, node: str, neighbour: str) -> DataFrame:
    """Adds the least node around ``node`` to each of its links.

    A node's links are dealt to several tasks, as the centre of a star has one for every member.
    """
    part = F.pmod(F.xxhash64(neighbour), F.lit(SPREAD)).cast("int")
    copies = least.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return links.withColumn("part", part).join(copies, [node, "part"]).drop("part")


def pull_greater(links: DataFrame) -> DataFrame:
    """Links the greater neighbours of each node to the least node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return with_least(both.where("b > a"), least, "a", "b").select(F.col("m").alias("a"), "b").distinct()


def pull_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the least of these."""
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    moved = with_least(links, least, "b", "a").where("a != m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the least node of its component.

    Each round moves links towards smaller nodes, until every component is a star.
    A node with many links is summed up before the shuffle.
    """
    links = durable(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    while True:
        # In stars, no node both has a smaller neighbour and is one, and none has two.
        inner = links.select("a").distinct().join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        double = links.groupBy("b").count().where("count > 1").select("b")
        if inner.union(double).isEmpty():
            break
        links = durable(pull_smaller(pull_greater(links)))
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(links.select("a", "a").distinct())
