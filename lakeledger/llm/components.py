"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) -> one row per linked node: node, component (its smallest node).

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node around it, until nothing changes.  A round keeps at most
    as many links as it got, and paths shrink to stars in a logarithmic number
    of rounds.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    seen = None
    while (state := _fingerprint(links)) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(least, "a")
                   .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                           F.col("low").alias("b")))
        links = stored(smaller.distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
