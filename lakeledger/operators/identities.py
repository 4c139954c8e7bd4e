"""People behind accounts: users connected through shared documents or emails."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.session import stored


def _priority(node: str, turn: int) -> Column:
    """A number drawn anew in every turn; equal draws are told apart by the node."""
    return F.struct(F.xxhash64(node, F.lit(turn)), F.col(node))


def _hooked(links: DataFrame, turn: int) -> DataFrame:
    """Every linked node with the node that it joins, over all steps.

    A node joins the neighbour with the highest number if that is above its own.
    Numbers rise along these steps, so they end; following them doubles the
    distance with every join.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = both.groupBy("a").agg(F.max(_priority("b", turn)).alias("best"))
    up = F.when(F.col("best") > _priority("a", turn), F.col("best")["b"]).otherwise(F.col("a"))
    steps = stored(best.select(F.col("a").alias("node"), up.alias("root")), "steps")
    while True:
        onward = steps.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(onward, "root").select("node", F.col("next").alias("root"),
                                                         (F.col("next") != F.col("root")).alias("moved")), "steps")
        steps = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return steps


def connected_groups(links: DataFrame) -> DataFrame:
    """``links`` (a, b) -> one row per linked node: node and root, the same for all
    nodes that are connected, directly or through others.

    In each turn a good part of the nodes join a neighbour and only links between
    the groups so made remain, so chains of any length take about as many turns
    as their length has digits in base two.  Nulls and links to itself link nothing.
    """
    links = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    turns: list[DataFrame] = []
    while not turns or not links.isEmpty():
        steps = _hooked(links, len(turns))
        turns.append(steps)
        for end in ("a", "b"):
            links = links.join(steps.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")

    def through(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("root"), F.col("root").alias("last"))
        return earlier.join(onward, "root", "left").select("node", F.coalesce("last", "root").alias("root"))

    return reduce(through, reversed(turns))


def resolve_identities(users: DataFrame, key: str = "user_id",
                       shared: tuple[str, ...] = ("document_id", "email")) -> DataFrame:
    """One row per user: the key, person_id and accounts.

    Users with the same non-null value in one of the ``shared`` columns are linked;
    values of different columns never match.  A person is all users that links
    connect; person_id is their smallest key and accounts their number.

    Each user of a value is linked to the value's smallest user only, so a value
    shared by very many gives as many links as it has users.
    """
    held = users.select(F.col(key).alias("a"), F.posexplode(F.array(*shared)).alias("kind", "value"))
    held = stored(held.filter("value IS NOT NULL"), "shared-values")
    # Stored, so that the join can split the users of a very common value.
    first = stored(held.groupBy("kind", "value").agg(F.min("a").alias("b"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "first-users")
    groups = stored(connected_groups(held.join(first, ["kind", "value"]).select("a", "b")), "groups")
    people = groups.groupBy("root").agg(F.min("node").alias("person_id"), F.count("*").alias("accounts"))
    people = stored(people, "people")
    found = groups.join(people, "root").select(F.col("node").alias(key), "person_id", "accounts")
    return users.select(key).join(found, key, "left").select(
        key, F.coalesce("person_id", key).alias("person_id"), F.coalesce("accounts", F.lit(1)).alias("accounts"))
