"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  A prefix is known by the sum of
digests of its turns, each taken with its position, so the keys of all prefixes
are running sums and a conversation of any length is split over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored
from lakeledger.llm.tree_totals import subtree_totals

LANES = 4                    # a key is so many sums of 40-bit numbers
KEY = [f"key{i}" for i in range(LANES)]
UP = [f"up{i}" for i in range(LANES)]
BLOCK = 1024                 # turns whose digests are summed in one go, ids joined at once


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 1), digest and n_bytes of every turn, and the
    conversation's n_turns.

    Turns are ordered by turn, null first, then by role and text; null roles and
    texts are empty.  Rows are sorted over the whole table, so that positions in
    one long conversation are found by many tasks.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    ordered = stored(
        turns.repartitionByRange("conv_id", "turn", "role")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", F.unhex(F.sha2(content, 256)).alias("digest"),
                F.octet_length("text").cast("long").alias("n_bytes"),
                F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "turns")
    stretches = ordered.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    stretches = stretches.select(
        "conv_id", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("n_turns"))
    return ordered.join(stretches, ["conv_id", "part"]).select(
        "conv_id", (F.col("row") + F.col("shift") + 1).alias("position"), "digest", "n_bytes", "n_turns")


def with_shared_openings(turns: DataFrame, family: int = 5, longest: int = 8) -> DataFrame:
    """Conversations that begin as the first of their family does, in the form of
    ``numbered_turns``.

    The ids of a family lie between two multiples of ``family``.  Conversation c
    takes the first h turns of the family's first id and then its own turns after
    its first h, where h is the CRC-32 of c modulo ``longest`` + 1.  One without
    any turn left is a row with position 0.
    """
    turns = stored(turns, "numbered-turns")
    borrowed = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).alias("borrowed")
    sizes = turns.filter("position = 1").select("conv_id", "n_turns")
    openings = sizes.select(F.col("conv_id").alias("first_id"), F.least("n_turns", F.lit(longest)).alias("opening"))
    plan = stored(
        sizes.select("*", borrowed, (F.col("conv_id") - F.col("conv_id") % family).alias("first_id"))
        .join(openings, "first_id", "left")
        .select("conv_id", "first_id", "borrowed",
                F.least("borrowed", F.coalesce("opening", F.lit(0))).alias("taken"), "n_turns")
        .select("conv_id", "first_id", "borrowed", "taken",
                (F.col("taken") + F.greatest(F.col("n_turns") - F.col("borrowed"), F.lit(0))).alias("n_turns")),
        "openings")
    opening = turns.filter(F.col("position") <= longest).select(
        F.col("conv_id").alias("first_id"), "position", "digest", "n_bytes")
    head = plan.join(opening, "first_id").filter("position <= taken").select(
        "conv_id", "position", "digest", "n_bytes", "n_turns")
    tail = turns.drop("n_turns").join(plan, "conv_id").filter("position > borrowed").select(
        "conv_id", (F.col("position") - F.col("borrowed") + F.col("taken")).alias("position"),
        "digest", "n_bytes", "n_turns")
    empty = plan.filter("n_turns = 0").select("conv_id", F.lit(0).cast("long").alias("position"),
                                              F.lit(None).cast("binary").alias("digest"),
                                              F.lit(0).cast("long").alias("n_bytes"), "n_turns")
    return head.unionByName(tail).unionByName(empty)


def _lane(i: int) -> Column:
    """Forty bits of a turn's digest at its position."""
    placed = F.sha2(F.concat(F.col("position").cast("string").cast("binary"), "digest"), 256)
    return F.coalesce(F.conv(F.substring(placed, 1 + 10 * i, 10), 16, 10).cast("long"), F.lit(0))


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the key of the prefix that it ends, and of the one before it."""
    block = (F.col("position") / BLOCK).cast("long").alias("block")
    own = turns.select("*", block, *[_lane(i).alias(f"own{i}") for i in range(LANES)])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (own.filter(F.col("n_turns") >= BLOCK).groupBy("conv_id", "block")
              .agg(*[F.sum(f"own{i}").alias(f"sum{i}") for i in range(LANES)])
              .select("conv_id", "block", *[F.sum(f"sum{i}").over(earlier).alias(f"before{i}")
                                            for i in range(LANES)]))
    within = Window.partitionBy("conv_id", "block").orderBy("position")
    summed = own.select("*", *[F.sum(f"own{i}").over(within).alias(f"sum{i}") for i in range(LANES)])
    keys = [F.col(f"sum{i}") + F.coalesce(f"before{i}", F.lit(0)) for i in range(LANES)]
    return summed.join(before, ["conv_id", "block"], "left").select(
        "conv_id", "position", "n_bytes", "n_turns", *[key.alias(name) for key, name in zip(keys, KEY)],
        *[(key - F.col(f"own{i}")).alias(UP[i]) for i, key in enumerate(keys)])


def _digests_of_ends(reached: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids.

    Ids are joined in stretches of at most ``BLOCK`` first, so that a node where
    very many conversations end is hashed from few rows, one after the other.
    """
    stretch = F.floor(F.col("conv_id") / BLOCK).alias("stretch")
    joined = (reached.filter("position = n_turns").groupBy(*KEY, stretch)
              .agg(F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch[i].to_pylist() for i in range(LANES + 1)]):
                if key == last:
                    state.update(b"," + ids.encode())
                else:
                    if last:
                        done.append([*last, state.hexdigest()])
                    last, state = key, hashlib.sha256(ids.encode())
            yield _rows(done)
        if last:
            yield _rows([[*last, state.hexdigest()]])

    def _rows(done: list) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * (LANES + 1)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:-1]]
                                          + [pa.array(columns[-1], pa.string())], [*KEY, "ends_sha256"])

    return (joined.repartition(*KEY).sortWithinPartitions(*KEY, "stretch").select(*KEY, "ids")
            .mapInArrow(digest, ", ".join([*[f"{k} long" for k in KEY], "ends_sha256 string"])))


def build_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie over ``turns`` (as ``numbered_turns`` gives them).

    conv_id is the smallest conversation that starts with the node's turns, depth
    their number; parent_conv_id is the parent's conv_id, null for the root.
    n_convs counts the conversations that start so, n_children the next nodes,
    n_leaves the childless nodes of the subtree, the node itself included.
    saved_tokens is what storing each shared turn once saves in the subtree, in
    bytes of text.  ends_sha256 digests the ids of the conversations that end here,
    ascending and joined by commas.  Without conversations there is no node.
    """
    reached = stored(prefixes(turns), "prefixes")
    below = reached.filter("position > 0").groupBy(*KEY, F.col("position").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        *[F.max(c).alias(c) for c in UP])
    root = (reached.filter("position <= 1")
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
            .select("*", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"),
                    *[F.lit(0).cast("long").alias(c) for c in KEY],
                    *[F.lit(None).cast("long").alias(c) for c in UP]))
    nodes = stored(below.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "trie")
    parents = nodes.select(*[F.col(k).alias(u) for k, u in zip(KEY, UP)], F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    linked = stored(nodes.join(parents, UP, "left").drop(*UP), "trie-links")
    children = (linked.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
                .agg(F.count("*").alias("n_children")))
    linked = linked.join(children, "node", "left").fillna(0, ["n_children"])
    totals = subtree_totals(linked.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return linked.join(totals, "node").join(_digests_of_ends(reached), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
