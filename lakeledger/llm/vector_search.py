"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of bits, the sides of random planes
on which it lies, and keeps the vectors sorted by it.  A query descends to its
longest matching prefix in each tree.  Then all trees ascend together, a bit at
a time, until the vectors that share the prefixes are enough; these are
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 12, 48
# A forest holds so many vectors at most, so its memory and a query's work in it
# are bounded; every query visits all forests.
FOREST_ROWS = 16_384
QUERY_ROWS = 4_096
# Vectors in reach of a query before its ascent ends, summed over the trees.
ENOUGH = 24_000


def _planes(width: int) -> np.ndarray:
    return np.random.default_rng(width).standard_normal((width, TREES * BITS))


def bit_strings(vectors: np.ndarray) -> np.ndarray:
    """Per tree, the bits of each vector as one number, first bit highest."""
    sides = (vectors @ _planes(vectors.shape[1]) > 0).reshape(len(vectors), TREES, BITS)
    powers = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
    return (sides * powers).sum(axis=2, dtype=np.uint64).T


class Forest:
    def __init__(self, vectors: np.ndarray):
        strings = bit_strings(vectors)
        self.size = len(vectors)
        self.order = np.argsort(strings, axis=1)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def reach(self, queries: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the stretch of the sorted array that shares the
        prefix at which the trees' ascent ends."""
        strings = bit_strings(queries)
        low = np.zeros(strings.shape, np.int64)
        high = np.full(strings.shape, self.size)
        climbing = np.arange(len(queries))
        for free in range(BITS + 1):             # from the whole string up to the root
            first = strings[:, climbing] >> np.uint64(free) << np.uint64(free)
            last = first + np.uint64((1 << free) - 1)
            a = np.stack([np.searchsorted(s, f, "left") for s, f in zip(self.sorted, first)])
            b = np.stack([np.searchsorted(s, f, "right") for s, f in zip(self.sorted, last)])
            low[:, climbing], high[:, climbing] = a, b
            climbing = climbing[(b - a).sum(axis=0) < enough]
            if not len(climbing):
                break
        return low, high


def _searcher(k: int, enough: int):
    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(points) and len(queries):
            ids, vectors = points["vec_id"].to_numpy(), np.stack(points["vector"]).astype(np.float64)
            wanted = np.stack(queries["vector"]).astype(np.float64)
            forest = Forest(vectors)
            low, high = forest.reach(wanted, enough)
            for i, query_id in enumerate(queries["vec_id"]):
                near = np.zeros(len(ids), bool)
                for order, a, b in zip(forest.order, low[:, i], high[:, i]):
                    near[order[a:b]] = True
                near &= ids != query_id
                at = np.flatnonzero(near)
                rough = vectors[at] @ wanted[i]
                if len(at) > k:
                    at = at[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
                # Summed alike for every row, so that equal vectors tie exactly.
                score = (vectors[at] * wanted[i]).sum(axis=1)
                best = np.lexsort((ids[at], -score))[:k]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += ids[at[best]].tolist()
                found["score"] += score[best].tolist()
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, enough: int = ENOUGH) -> DataFrame:
    """The ``k`` nearest found of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the queries.  Score is
    the inner product in double precision, ties go to the smaller vec_id, and a
    query isn't its own neighbour.  Rows with a null vec_id, and vectors that are
    null, empty, zero or hold null or non-finite components, take no part.
    Vectors meet those of their own length only.  Repeated rows count once.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("is_query"))
            .filter(F.col("vec_id").isNotNull() & fine & F.exists("vector", lambda x: x != 0))
            .dropDuplicates(["vec_id", "vector"]))
    count, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    forests, blocks = -(-count // FOREST_ROWS) or 1, -(-queries // QUERY_ROWS) or 1
    spot = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = [F.size("vector").alias("width"), "forest", "block"]
    points = rows.withColumn("forest", spot(forests)).withColumn("block", every(blocks))
    asked = rows.filter("is_query").withColumn("block", spot(blocks)).withColumn("forest", every(forests))
    found = (points.select(*keys, "vec_id", "vector").groupBy("width", "forest", "block")
             .cogroup(asked.select(*keys, "vec_id", "vector").groupBy("width", "forest", "block"))
             .applyInPandas(_searcher(k, enough), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
