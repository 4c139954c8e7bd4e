"""Corpus operators against brute force, exact round trips and the tokenizer libraries.

All texts are made up for the tests.
"""

import os
import random
from fractions import Fraction

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeledger.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    quality_classifier,
    source_mixing,
    token_counts,
    vector_search,
    warc,
)

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "a", "they'll  go\n\n 12½ Ⅷ² 中文\x1c\x85 é😀", "x" * 3000, "<|endoftext|> b"]


def odd_texts(n=120):
    draw = random.Random(1)
    parts = ["the", " the", "'ll", "'s", " ", "\n", "\t", "é", "ß", "中", "²", "7", "!", "😀", "<|endoftext|>"]
    return ODD + ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")


def frame(spark, texts):
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, place string")


def test_encoding_matches_the_library_and_decodes(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks),
                                special_tokens={})
    texts = odd_texts()
    rows = byte_bpe.encode(frame(spark, texts), ranks).withColumn("back", byte_bpe.decode(F.col("ids"), ranks))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and row.back == text.encode()


def test_prefix_counts_match_the_library(spark):
    content = token_counts.read_tokenizer(f"{FOLDER}/byte_bpe_50k.json")
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    counter = token_counts.prefix_counter(content)
    for text in odd_texts():
        assert counter.total(text) == count(text or "")
        if len(text or "") < 100:
            assert counter.prefixes(text) == [count((text or "")[:i]) for i in range(len(text or "") + 1)]
    row = frame(spark, ["one two three"]).select(
        token_counts.longest_within(token_counts.count_prefixes(F.col("text"), content), 2)).first()
    assert row[0] == len("one two")


def test_targets_and_flow():
    sizes = {"a": 100, "b": 10, None: 50}
    targets = source_mixing.source_targets(sizes, {"a": 3, "b": 1, None: 2}, Fraction(240), 2)
    assert targets == {"a": 132, "b": 20, None: 88}
    # The overlap serves b, which has no other words; a uses its own.
    taken = source_mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 2)
    assert taken == {("a",): 10, ("a", "b"): 10}


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 7), "s" if i % 3 else None) for i in range(60)] + [(None, None, "s")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix(docs).collect()
    assert len(mixed) == 62 and all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    for source in ("s", None):
        own = [r for r in mixed if r.sources == [source]]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    whole = source_mixing.take(docs.withColumn("place", F.lit("mine")))
    assert whole.columns == [*docs.columns, "place"]
    assert abs(whole.selectExpr("sum(doc_id % 7)").first()[0] - sum(r.taken for r in mixed)) <= 12
    assert source_mixing.mix(docs.limit(0)).count() == 0


def test_line_dedup(spark):
    texts = [f"Home \nline {i}" for i in range(3)] + ["home\n", None, "", "\n"]
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text)
             for r in line_dedup.drop_common_lines(frame(spark, texts), min_documents=4).collect()}
    assert found == {0: (2, 1, "line 0"), 1: (2, 1, "line 1"), 2: (2, 1, "line 2"), 3: (2, 1, ""),
                     4: (1, 0, ""), 5: (1, 0, ""), 6: (2, 0, "\n")}


def test_exact_dedup(spark):
    docs = frame(spark, ["Same", "sAME", "É", "é", None, ""])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()}
    assert found == {0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (3, 1, True),
                     4: (5, 2, False), 5: (5, 2, True)}
    repeated = docs.unionByName(docs)
    assert exact_dedup.drop_copies(repeated).count() == 4
    assert exact_dedup.drop_copies(repeated).columns == docs.columns
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_near_dedup_matches_brute_force(spark):
    draw = random.Random(3)
    base = [[f"w{draw.randrange(5000)}" for _ in range(120)] for _ in range(4)]
    texts = [None, "", "one", "ONE", "one two"]
    for i in range(120):
        words = list(base[i % 4])
        for _ in range(draw.randrange(6)):
            words[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    like = near_dedup.Similarity(words=3, percent=85, tile=16, common=4)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_dedup.find_near_copies(frame(spark, texts), like).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert all(r.stays == (r.doc_id == r.component_id) for r in found)
    kept = near_dedup.drop_near_copies(frame(spark, texts), like).collect()
    assert {r.doc_id for r in kept} == set(group) and {r.place for r in kept} == {"mine"}


def test_archive_round_trip(spark):
    rows = [(1, "http://a b", "é"), (2, None, "é"), (3, "u", None), (4, "u", ""), (5, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload)
             for r in warc.archive(pages).collect()}
    assert found == {1: ("revisit", 2, 2, None), 2: ("response", None, 2, "é".encode()),
                     3: ("revisit", 4, 0, None), 4: ("response", None, 0, b""),
                     5: ("response", None, 1, b"x")}


def test_search_recall_and_ties(spark):
    vectors = np.random.default_rng(5).standard_normal((600, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(600, rows[0][1]), (601, None), (602, [0.0] * 8), (603, [float("nan")] * 8), (None, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=5, enough=3000).collect()
    hits, all_ = 0, np.vstack([vectors, vectors[:1]])
    for query in range(0, 601, 20):
        scores = all_ @ all_[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(601), -scores))[:5]
        hits += len(set(best.tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 31 * 5 and hits >= 0.9 * len(found)


def test_language_filters(spark):
    words = {"en": "the cat and the dog were there", "de": "der Hund und die Katze schliefen dort"}
    rows = [(i, f"{words[lang]} {i}", lang) for i in range(20) for lang in words] + [(None, None, None)]
    filters = language_id.train(spark.createDataFrame(rows, "key long, text string, lang string"))
    assert filters.predict("the dog and the cat")[0] == "en"
    assert filters.predict("der Hund und die Katze")[0] == "de"
    assert filters.predict(None) == filters.predict("12 !") == ("und", 0.0)


def test_quality_network_learns_held_out_junk():
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    good = [" ".join(word() for _ in range(30)) for _ in range(80)]
    junk = [" ".join(word() + "$$$" for _ in range(30)) for _ in range(80)]
    network = quality_classifier.fit(good[:60] + junk[:60], [1] * 60 + [0] * 60)
    assert all(network.score(t) > 0.5 for t in good[60:]) and all(network.score(t) < 0.5 for t in junk[60:])
    assert 0 <= network.score(None) <= 1 and 0 <= network.score("é" * 200_000) <= 1
