"""Ranked lexical search for many queries at once.

Queries share terms, and many share whole sets of them.  Sets that several
queries share are mined first; they form a graph whose leaves are terms, whose
inner nodes add up two smaller sets, and whose tops are the queries.  For every
block of documents each node's partial scores are computed once and used by all
queries above it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored

ITEMS = 500                  # queries that are ranked in one pass over the documents
CELLS = 4_000_000            # partial scores that a task holds at once
SCALE = 1_000_000_000
# Bytes of a term: ASCII letters, in lower case, digits and all of a non-ASCII character.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
                   for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class ScoreGraph:
    """``leaves[i]`` is the term of node i; later nodes add up the two in ``sums``;
    ``tops`` lists the nodes whose values add up to each query's score."""

    leaves: list[int]
    sums: list[tuple[int, int]]
    tops: list[list[int]]


def share_sets(queries: list[Counter]) -> ScoreGraph:
    """A graph over the term counts of queries, in which shared sets are single nodes.

    Each round joins those pairs of nodes that occur together in more queries
    than either does with any other node, until no two queries share a pair.
    A term that a query repeats is that many leaves.
    """
    copies = sorted({(term, i) for query in queries for term, n in query.items() for i in range(n)})
    leaf = {copy: i for i, copy in enumerate(copies)}
    tops = [{leaf[term, i] for term, n in query.items() for i in range(n)} for query in queries]
    sums: list[tuple[int, int]] = []
    while True:
        uses = Counter(node for top in tops for node in top)
        shared = sorted(node for node, n in uses.items() if n > 1)
        if len(shared) < 2:
            break
        column = {node: i for i, node in enumerate(shared)}
        held = np.zeros((len(tops), len(shared)), np.float32)
        for row, top in enumerate(tops):
            held[row, [column[node] for node in top if node in column]] = 1
        together = held.T @ held
        np.fill_diagonal(together, 0)
        partner = together.argmax(axis=1)
        pairs = [(a, b) for a, b in enumerate(partner)
                 if together[a, b] > 1 and (a < b and partner[b] == a)]
        if not pairs:                       # ties in a ring: take the best single pair
            a, b = np.unravel_index(together.argmax(), together.shape)
            if together[a, b] < 2:
                break
            pairs = [(a, b)]
        for a, b in pairs:
            pair = {shared[a], shared[b]}
            node = len(copies) + len(sums)
            sums.append((shared[a], shared[b]))
            for top in tops:
                if pair <= top:
                    top -= pair
                    top.add(node)
    return ScoreGraph([term for term, _ in copies], sums, [sorted(top) for top in tops])


def match(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, number of terms, and the known terms of each document with their counts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary)}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                found = terms(text.as_py())
                known = {number[t]: n for t, n in Counter(found).items() if t in number}
                rows.append((doc_id, len(found), list(known), list(known.values())))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["doc_id", "size", "terms", "counts"]), schema=pa.schema(
                    [("doc_id", pa.int64()), ("size", pa.int64()), ("terms", pa.list_(pa.int32())),
                     ("counts", pa.list_(pa.int64()))]), preserve_index=False)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, size long, terms array<int>, counts array<long>")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest positive scores with their ids; of equal scores the smaller ids."""
    if len(scores) > k:
        least = max(np.partition(scores, -k)[-k], 1)
        scores, ids = scores[scores >= least], ids[scores >= least]
    else:
        scores, ids = scores[scores > 0], ids[scores > 0]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _rank_block(matched: DataFrame, items: list, graph: ScoreGraph, weights: np.ndarray,
                documents: int, total: int, k: int) -> DataFrame:
    """The k best documents that each task finds for each item."""
    leaves_of: dict[int, list[int]] = {}
    for node, term in enumerate(graph.leaves):
        leaves_of.setdefault(term, []).append(node)
    nodes = len(graph.leaves) + len(graph.sums)
    step = max(1, CELLS // max(nodes, 1))
    first = np.full(len(weights), -1)            # a term's first leaf; the others copy it
    for term, leaves in leaves_of.items():
        first[term] = leaves[0]
    copies = [(leaf, leaves[0]) for leaves in leaves_of.values() for leaf in leaves[1:]]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids, sizes = (part[i].to_numpy(zero_copy_only=False) for i in (0, 1))
                found, counts = (part[i].flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
                row = np.repeat(np.arange(len(ids)), part[2].value_lengths().to_numpy())
                damping = 75 + 25 * documents * sizes // total
                values = np.zeros((nodes, len(ids)), np.int64)
                used = first[found] >= 0
                found, counts, row = found[used], counts[used], row[used]
                values[first[found], row] = weights[found] * (
                    SCALE * counts // (1000 * counts + 12 * damping[row]))
                for leaf, source in copies:
                    values[leaf] = values[source]
                for node, (a, b) in enumerate(graph.sums, len(graph.leaves)):
                    np.add(values[a], values[b], out=values[node])
                for i, top in enumerate(graph.tops):
                    if top:
                        scores, hits = _best(values[top].sum(axis=0), ids, k)
                        best[i] = _best(np.append(best[i][0], scores), np.append(best[i][1], hits), k)
        for place, (item, (scores, ids)) in enumerate(zip(items, best)):
            if len(ids):
                yield pa.RecordBatch.from_pydict({
                    "place": pa.array([place] * len(ids), pa.int64()),
                    "item_id": pa.array([item] * len(ids), pa.int64()), "doc_id": ids, "score": scores})

    return matched.mapInArrow(score, "place long, item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text, the ids being whole
    numbers.  Terms are runs of letters and digits, non-ASCII characters counting
    as letters; only A-Z are lower-cased.  A rare term weighs more, repeats in a
    document count less and less, and long documents are damped; all arithmetic
    is in whole numbers, so results are the same everywhere.  Documents score
    above 0 to be found; equal scores rank by ascending doc_id.

    Null texts have no terms.  Rows without an id count in the statistics but are
    never found, and items without an id find nothing.  Repeated rows are ranked
    one by one.  Other columns play no part.  Items are taken to the driver in
    blocks of ``ITEMS``, and each block is one pass over the documents.
    """
    numbered = stored(items.filter("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
                      .withColumn("place", F.monotonically_increasing_id()), "items")
    ranked = []
    after = -1
    while block := numbered.filter(F.col("place") > after).orderBy("place").limit(ITEMS).collect():
        after = block[-1]["place"]
        ranked.append(_search_block(docs, [r["item_id"] for r in block], [r["text"] for r in block], k))
    if not ranked:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = ranked[0]
    for more in ranked[1:]:
        found = found.unionByName(more)
    return found


def _search_block(docs: DataFrame, items: list[int], texts: list[str | None], k: int) -> DataFrame:
    counted = [Counter(terms(text)) for text in texts]
    vocabulary = sorted({term for query in counted for term in query})
    number = {term: i for i, term in enumerate(vocabulary)}
    graph = share_sets([Counter({number[t]: n for t, n in query.items()}) for query in counted])
    matched = stored(match(docs, vocabulary), "matched-terms")
    documents, total = matched.filter("size > 0").agg(F.count("*"), F.sum("size")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holding in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    best = _rank_block(matched.filter("doc_id IS NOT NULL"), items, graph, weights, documents, total or 1, k)
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
