"""Subtree totals of a tree or forest of any depth and any width.

Parallel tree contraction.  In every round each chain of nodes with one child
is compressed into the node at its end, then all leaves are raked into their
parents.  A tree of n leaves is gone after at most log2(n) + 1 rounds, and a
chain of length m takes log2(m) joins.  Going back through the rounds gives the
total of every node that was taken out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored


def subtree_totals(tree: DataFrame, columns: list[str]) -> DataFrame:
    """One row per node with each of ``columns`` summed over its subtree.

    ``tree`` has node (unique), parent (null for a root) and whole-number
    ``columns``; nulls count as 0.  A parent that is no node makes its children
    roots.  Nodes on a cycle have no subtree, so there must be none: they raise an error.
    """
    nodes = stored(tree.select("node", "parent", *[F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c)
                                                   for c in columns]), "tree")
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    # ``carry`` of a node counts towards its parent only: it belongs to the
    # ancestors that were taken out between the two.
    live = nodes.join(known, "parent", "left").select(
        "node", F.when(F.col("known"), F.col("parent")).alias("parent"), *columns,
        *[F.lit(0).cast("long").alias(f"carry_{c}") for c in columns])
    rounds = []
    while True:
        shaped = stored(_with_children(live), "tree-round")
        leaves, chained, others = shaped.agg(F.count_if(F.expr("children = 0")), F.count_if(_in_chain()),
                                             F.count("*")).first()
        if not others:
            break
        if not leaves:
            raise ValueError("the tree has a cycle")
        chains = _compress(shaped, columns) if chained else None
        if chains is not None:
            shaped = stored(_shorten(shaped, chains, columns), "tree-shortened")
        rounds.append((shaped.filter("children = 0").select("node", *columns), chains))
        live = _rake(shaped, columns)
    return _expand(rounds, columns, nodes)


def _in_chain() -> Column:
    return F.expr("children = 1 AND parent IS NOT NULL")


def _with_children(live: DataFrame) -> DataFrame:
    """The nodes with their number of children, and the child if it is the only one."""
    counts = (live.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
              .agg(F.count("*").alias("children"), F.max("node").alias("child")))
    return live.join(counts, "node", "left").fillna(0, ["children"])


def _compress(shaped: DataFrame, columns: list[str]) -> DataFrame:
    """For each node in a chain the first node below the chain, and what the subtree
    totals of the two differ by.  Every join doubles the distance looked ahead."""
    chain = shaped.filter(_in_chain())
    below = shaped.select(F.col("node").alias("child"), _in_chain().alias("open"),
                          *[F.col(f"carry_{c}").alias(f"_{c}") for c in columns])
    ahead = stored(chain.join(below, "child").select(
        "node", F.col("child").alias("end"), "open", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in columns]),
        "chain")
    ended, going = [ahead.filter("NOT open")], ahead.filter("open")
    while not going.isEmpty():
        onward = reduce(DataFrame.unionByName, [*ended, going]).select(
            F.col("node").alias("end"), F.col("end").alias("_end"), F.col("open").alias("_open"),
            *[F.col(c).alias(f"_{c}") for c in columns])
        moved = stored(going.join(onward, "end").select(
            "node", F.col("_end").alias("end"), F.col("_open").alias("open"),
            *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in columns]), "chain")
        ended.append(moved.filter("NOT open"))
        going = moved.filter("open")
    return reduce(DataFrame.unionByName, ended).drop("open")


def _shorten(shaped: DataFrame, chains: DataFrame, columns: list[str]) -> DataFrame:
    """The nodes outside chains; the end of a chain moves up to the parent of its top."""
    chain = shaped.filter(_in_chain())
    tops = chain.join(chain.select(F.col("child").alias("node")), "node", "left_anti")
    ends = tops.select("node", F.col("parent").alias("_parent"), *[f"carry_{c}" for c in columns]).join(
        chains, "node").select(F.col("end").alias("node"), "_parent",
                               *[(F.col(c) + F.col(f"carry_{c}")).alias(f"_{c}") for c in columns])
    return (shaped.filter(~_in_chain()).join(ends, "node", "left")
            .select("node", F.coalesce("_parent", "parent").alias("parent"), "children", *columns,
                    *[F.coalesce(f"_{c}", f"carry_{c}").alias(f"carry_{c}") for c in columns]))


def _rake(shaped: DataFrame, columns: list[str]) -> DataFrame:
    """The nodes that had children, with the totals of their leaves added."""
    raked = (shaped.filter("children = 0 AND parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
             .agg(*[F.sum(F.col(c) + F.col(f"carry_{c}")).alias(f"_{c}") for c in columns]))
    return (shaped.filter("children > 0").join(raked, "node", "left")
            .select("node", "parent", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns],
                    *[f"carry_{c}" for c in columns]))


def _expand(rounds: list, columns: list[str], nodes: DataFrame) -> DataFrame:
    """The totals of all nodes, from those left last to those taken out first."""
    totals = None
    for leaves, chains in reversed(rounds):
        totals = leaves if totals is None else totals.unionByName(leaves)
        if chains is not None:
            ends = totals.select(F.col("node").alias("end"), *[F.col(c).alias(f"_{c}") for c in columns])
            totals = stored(totals.unionByName(chains.join(ends, "end").select(
                "node", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in columns])), "tree-totals")
    return nodes.select("node", *columns) if totals is None else totals
