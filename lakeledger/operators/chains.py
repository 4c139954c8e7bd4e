"""Reversal chains, followed by pointer doubling.

A walk is a row ``(id, to, steps, end)``: starting at ``id`` it has taken
``steps`` links and stands at ``to``; ``end`` says why it stopped, null while it
goes on.  Every round lets a walk jump as far as the walk that starts where it
stands, so a chain of n links needs about log2(n) rounds of one equi-join each,
and no walk carries the ids that it passed.  Each round is written to the shared
work folder, so a lost executor never costs the rounds before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.session import stored

ORIGINAL, MISSING, CYCLE = "original", "missing", "cycle"


def _jump(walks: DataFrame) -> DataFrame:
    ahead = walks.select(F.col("id").alias("_at"), F.col("to").alias("_to"),
                         F.col("steps").alias("_steps"), F.col("end").alias("_end"))
    moved = (walks.filter(F.col("end").isNull()).join(ahead, F.col("to") == F.col("_at"))
             .select("id", F.col("_to").alias("to"), (F.col("steps") + F.col("_steps")).alias("steps"),
                     F.col("_end").alias("end")))
    return stored(walks.filter(F.col("end").isNotNull()).unionByName(moved), "chain-walks")


def _follow(walks: DataFrame) -> DataFrame:
    """Jump until a round ends no further walk; those still open run into a cycle.

    A chain has a walk at every distance from its end, so a round in which no
    walk ends shows that none is left at a greater distance either.
    """
    before = None
    while (still_open := walks.filter(F.col("end").isNull()).count()) not in (0, before):
        before, walks = still_open, _jump(walks)
    return walks


def _cycle_members(open_walks: DataFrame) -> DataFrame:
    """The ids that lie on a cycle: the only places where long walks can stand.

    The set of places shrinks with every jump until just the cycles are left.
    """
    before = None
    while True:
        places = open_walks.select(F.col("to").alias("id")).distinct()
        size = places.count()
        if size == before:
            return places
        before, open_walks = size, _jump(open_walks)


def _cycle_lengths(ring: DataFrame) -> DataFrame:
    """``(id, length)`` for every member of a cycle, given its ``(id, to)`` links.

    Members learn the smallest id of their cycle by doubling, then count it.
    """
    ring = ring.select("id", "to", F.col("id").alias("low"), F.lit(True).alias("changed"))
    while not ring.filter("changed").isEmpty():
        ahead = ring.select(F.col("id").alias("_at"), F.col("to").alias("_to"),
                            F.col("low").alias("_low"))
        ring = stored(ring.join(ahead, F.col("to") == F.col("_at"))
                      .select("id", F.col("_to").alias("to"), F.least("low", "_low").alias("low"),
                              (F.col("_low") < F.col("low")).alias("changed")), "chain-cycles")
    lengths = ring.groupBy("low").agg(F.count(F.lit(1)).alias("length"))
    return ring.select("id", "low").join(lengths, "low").select("id", "length")


def _cycle_ends(links: DataFrame, open_walks: DataFrame) -> DataFrame:
    """Walks that never leave a cycle, stopped where they first meet a place again."""
    looping = links.join(open_walks.select("id"), "id", "left_semi").select("id", "to")
    members = _cycle_members(open_walks)
    lengths = stored(_cycle_lengths(looping.join(members, "id", "left_semi")), "chain-lengths")
    on_cycle = lengths.select("id", F.col("id").alias("to"), F.col("length").alias("steps"))
    entries = lengths.select(F.col("id").alias("_entry"), "length")
    tails = (looping.join(lengths, "id", "left_anti")
             .join(entries, F.col("to") == F.col("_entry"), "left")
             .select("id", "to", F.lit(1).cast("long").alias("steps"),
                     F.when(F.col("_entry").isNotNull(), F.lit(CYCLE)).alias("end")))
    arrived = (_follow(stored(tails, "chain-tails")).join(entries, F.col("to") == F.col("_entry"))
               .select("id", "to", (F.col("steps") + F.col("length")).alias("steps")))
    return on_cycle.unionByName(arrived).withColumn("end", F.lit(CYCLE))


def reversal_chain_roots(transactions: DataFrame) -> DataFrame:
    """Follow every reversal's references to the transaction that starts its chain.

    One row per reversal.  ``end`` is ``original`` when the walk meets a
    transaction that is no reversal, ``missing`` when the reference is null or no
    current transaction, and ``cycle`` when it comes back to a place it has been
    to; ``root_id`` is where it stopped and ``depth`` the number of links taken.
    """
    nodes = stored(transactions.select("transaction_id", "reference_id", "is_reverse"), "chain-nodes")
    known = nodes.select(F.col("transaction_id").alias("_known"),
                         F.coalesce("is_reverse", F.lit(False)).alias("_reverses"))
    end = (F.when(F.col("_known").isNull(), F.lit(MISSING))
           .when(~F.col("_reverses"), F.lit(ORIGINAL)))
    links = stored(
        nodes.filter(F.col("is_reverse"))
        .select(F.col("transaction_id").alias("id"), F.col("reference_id").alias("to"))
        .join(known, F.col("to") == F.col("_known"), "left")
        .select("id", "to", F.lit(1).cast("long").alias("steps"), end.alias("end")), "chain-links")
    walks = _follow(links)
    found = walks.filter(F.col("end").isNotNull())
    open_walks = walks.filter(F.col("end").isNull())
    if not open_walks.isEmpty():
        found = found.unionByName(_cycle_ends(links, open_walks))
    return found.select(F.col("id").alias("transaction_id"), F.col("to").alias("root_id"),
                        F.col("steps").cast("int").alias("depth"), "end")
