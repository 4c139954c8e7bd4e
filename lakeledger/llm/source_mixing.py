"""Mixing a corpus so that its sources reach target sizes.

Documents may belong to several sources.  They are added up by membership
pattern; a min-cost flow sends the patterns' words to the sources' targets,
where each further repetition of a pattern costs more than the one before;
then seeded documents of each pattern are taken until its share is used up.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.storage import anchored, packed, placed, stored

Pattern = tuple[str | None, ...]
# Documents are ordered by a random slice, and by random number within one.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, int],
                   total: Fraction, most_repeats: int) -> dict[str | None, Fraction]:
    """Share ``total`` by weight; no target exceeds ``most_repeats`` times its
    source's size, and what is cut off goes to the others, again by weight."""
    targets: dict[str | None, Fraction] = {}
    open_, left = set(sizes), Fraction(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: Fraction(most_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(sizes: Mapping[Pattern, int], targets: Mapping[str | None, int],
          most_repeats: int) -> dict[Pattern, int]:
    """Words to take of each pattern so that the sources reach their targets.

    Min-cost flow by cheapest augmenting paths.  The n-th repetition of a
    pattern's words costs n, so words are repeated only where a target needs it.
    """
    arcs: list[list] = []                       # head, capacity left, cost
    at: dict[object, list[int]] = {}

    def connect(tail, head, capacity: int, cost: int) -> None:
        for a, b, c, price in ((tail, head, capacity, cost), (head, tail, 0, -cost)):
            at.setdefault(a, []).append(len(arcs))
            arcs.append([b, c, price])

    at["start"] = []
    for pattern, size in sizes.items():
        for repetition in range(most_repeats):
            connect("start", ("pattern", pattern), size, repetition)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), most_repeats * size, 0)
    for source, target in targets.items():
        connect(("source", source), "end", target, 0)

    while True:
        cost, by, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for arc in at[node]:
                head, capacity, price = arcs[arc]
                if capacity and cost[node] + price < cost.get(head, float("inf")):
                    cost[head], by[head] = cost[node] + price, arc
                    queue.append(head)
        if "end" not in by:
            break
        path, node = [], "end"
        while node != "start":
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        flow = min(arcs[arc][1] for arc in path)
        for arc in path:
            arcs[arc][1] -= flow
            arcs[arc ^ 1][1] += flow
    taken = dict.fromkeys(sizes, 0)
    for arc in at["start"]:
        taken[arcs[arc][0][1]] += arcs[arc ^ 1][1]
    return taken


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: Fraction = Fraction(3, 2),
        most_repeats: int = 2, sources: Column | None = None, seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: place, doc_id, sources, size, source_size, target, taken.

    ``sources`` is an array of the sources of a document (default: its one
    ``source``; null is a source of its own).  In the order of their names, null
    last, sources weigh ``weights``, repeating; together they get ``share`` times
    all words.  ``taken`` counts the words that the mix takes of a document,
    repetitions included; the last document of a pattern may be taken in part.
    source_size and target belong to the document's first source.  Null and
    empty texts have no words.  Equal input and seed give an equal mix.

    The driver gets one row per membership pattern, never one per document.
    """
    columns = {"size": count_words(F.col("text")),
               "sources": F.array("source") if sources is None else sources}
    rows = placed(docs).withColumns(columns).select(
        "place", "doc_id", "sources", "size",
        F.xxhash64(F.lit(seed), "doc_id", "size").alias("ticket"))
    rows = stored(rows.withColumn("slice", F.pmod("ticket", F.lit(SLICES)).cast("int")), "mix-sizes")
    slices = stored(rows.groupBy("sources", "slice").agg(F.sum("size").alias("size")), "mix-slices")
    patterns = {tuple(r.sources): r.size
                for r in slices.groupBy("sources").agg(F.sum("size").alias("size")).collect()}

    names = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s))
    sizes = {s: sum(size for p, size in patterns.items() if s in p) for s in names}
    targets = source_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)},
                             share * sum(patterns.values()), most_repeats) if names else {}
    taken = route(patterns, {s: round(t) for s, t in targets.items()}, most_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(list(p), sizes[p[0]] if p else 0, float(targets[p[0]]) if p else 0.0,
          *(divmod(taken[p], size) if size else (0, 0))) for p, size in patterns.items()],
        "sources array<string>, source_size long, target double, passes long, rest long")

    # Of each pattern, whole passes, then the rest from documents in random order.
    before = F.sum("size").over(Window.partitionBy("sources").orderBy("slice")) - F.col("size")
    starts = slices.select("sources", "slice", before.alias("slice_start"))
    order = Window.partitionBy("sources", "slice").orderBy("ticket", "doc_id", "place")
    earlier = F.col("slice_start") + F.sum("size").over(order) - F.col("size")
    extra = F.greatest(F.lit(0), F.least("size", F.col("rest") - earlier))
    return (rows.join(starts, ["sources", "slice"]).join(F.broadcast(plan), "sources")
            .select("place", "doc_id", "sources", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + extra).cast("long").alias("taken")))


def take(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mix: each row as often as its taken words make it whole.

    ``options`` are those of ``mix``; all columns stay.
    """
    docs = anchored(docs)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0)
    repeats = mix(docs, **options).select("place", times.cast("int").alias("times")).filter("times > 0")
    return (packed(docs).join(repeats, "place")
            .select("body", F.explode(F.sequence(F.lit(1), "times"))).select("body.*"))
