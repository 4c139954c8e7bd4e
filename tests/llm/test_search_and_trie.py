"""Lexical search, tree totals and the conversation trie against brute force.

All texts and chat turns are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from lakeledger.llm import conversation_trie, lexical_search
from lakeledger.llm.tree_totals import subtree_totals

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def best_documents(docs, items, k):
    found = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    filled = sum(1 for _, c in found if c)
    total = sum(sum(c.values()) for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        query, scores = Counter(TERM.findall(lower(text))), []
        for doc, counts in found:
            damping = 75 + 25 * sum(counts.values()) * filled // max(total, 1)
            score = sum(n * math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * damping))
                        for t, n in query.items() if counts[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("block", [500, 7])
def test_search_equals_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "ITEMS", block)
    monkeypatch.setattr(lexical_search, "CELLS", 2_000)
    draw = random.Random(2)
    words = [f"w{int(draw.paretovariate(0.7)) % 60}" for _ in range(400)] + ["Éa", "ÉA", "it's", "1_2", "中文"]

    def text(n):
        return draw.choice([" ", "\n", "--"]).join(draw.choices(words, k=n))

    docs = [(i, text(draw.randint(1, 60))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " .. "), (None, "w1 w2"), (203, docs[0][1]), (204, docs[0][1]),
             (204, docs[0][1])]
    items = [(i, text(draw.randint(1, 25))) for i in range(20)] + [(30, None), (31, "nowhere"), (3, "w1 w1 w2")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    got = Counter(tuple(r) for r in lexical_search.search(frame, queries, k=5).collect())
    assert got == best_documents(docs, items, 5)


def test_shared_sets_add_up_to_the_queries():
    draw = random.Random(3)
    queries = [Counter(draw.choices(range(30), k=draw.randint(0, 40))) for _ in range(25)]
    graph = lexical_search.share_sets(queries)
    parts = [Counter([term]) for term in graph.leaves]
    for a, b in graph.sums:
        parts.append(parts[a] + parts[b])
    assert [sum((parts[node] for node in top), Counter()) for top in graph.tops] == queries
    assert len(graph.sums) + sum(map(len, graph.tops)) < sum(q.total() for q in queries)


def test_search_over_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(items.toDF("doc_id", "text"), items.limit(0)).count() == 0


def totals_of(parents, values):
    totals = dict(values)
    for node in sorted(parents, reverse=True):              # parents come before their children
        if parents[node] is not None and parents[node] in totals:
            totals[parents[node]] += totals[node]
    return totals


@pytest.mark.parametrize("shape", ["chain", "star", "bushy", "forest"])
def test_subtree_totals_of_any_shape(spark, shape):
    draw = random.Random(shape)
    parent = {"chain": lambda i: i - 1, "star": lambda i: 0, "bushy": lambda i: draw.randrange(max(0, i - 9), i),
              "forest": lambda i: draw.choice([None, i - 1, -5, draw.randrange(i)])}[shape]
    parents = {i: parent(i) if i else None for i in range(150)}
    values = {i: draw.randint(-5, 9) for i in parents}
    rows = [(i, parents[i], values[i]) for i in parents]
    tree = spark.createDataFrame(rows, "node long, parent long, amount long")
    assert {r.node: r.amount for r in subtree_totals(tree, ["amount"]).collect()} == totals_of(parents, values)


def test_a_cycle_is_an_error_and_no_tree_has_no_totals(spark):
    tree = spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "node long, parent long, amount long")
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(tree, ["amount"])
    assert subtree_totals(tree.limit(0), ["amount"]).count() == 0


def trie_of(turns):
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(rows)] for c, rows in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in own:
        h = zlib.crc32(str(conv).encode()) % 9
        whole = tuple(own.get(conv - conv % 5, [])[:h] + own[conv][h:])
        ends[whole].append(conv)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                    leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                   for node, convs in members.items())


@pytest.mark.parametrize("block", [1024, 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    draw = random.Random(4)
    texts = ["hi", "hé", "", None, "tell me more"]
    turns = [(c, draw.choice([None, t, t]), draw.choice(["user", "assistant", None]), draw.choice(texts))
             for c in draw.sample(range(80), 50) for t in range(draw.choice([1, 2, 4, 20]))]
    turns += turns[:7] + [(500, t, "user", "on and on") for t in range(60)]
    frame = spark.createDataFrame([(*t, 1) for t in turns],
                                  "conv_id long, turn long, role string, text string, depth int")
    shared = conversation_trie.with_shared_openings(conversation_trie.numbered_turns(frame))
    assert Counter(tuple(r) for r in conversation_trie.build_trie(shared).collect()) == trie_of(turns)


def test_trie_of_no_conversations_is_empty(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    turns = conversation_trie.with_shared_openings(conversation_trie.numbered_turns(none))
    assert conversation_trie.build_trie(turns).count() == 0
