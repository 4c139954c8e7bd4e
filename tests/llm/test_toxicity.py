"""The toxicity lexicon: folding, harmless phrases and held-out accuracy.

All texts and insults are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from lakeledger.llm import toxicity
from lakeledger.llm.toxicity import Lexicon, fold


def test_disguised_letters_are_folded_and_numbers_are_not():
    assert fold("Gr0bian grоbian GRÖBIAN gro8ian! $lurp") == ["grobian"] * 4 + ["siurp"]
    assert fold("a 105 4,5 b!! $ 7|7 ½") == ["a", "b"]
    assert fold(None) == fold("") == []


def test_harmless_phrases_and_length():
    lexicon = Lexicon({" toad ": 2.0, " grob": 1.0}, {" toad stooi "})
    assert lexicon.hits(fold("toad stool")) == {}
    assert lexicon.hits(fold("You t0ad, toad stool grobber! toads")) == {" toad ": 1, " grob": 1}
    assert lexicon.density("toad") > lexicon.density("toad " + "and so on " * 50) > 0
    assert Lexicon({}).score("toad") == 0.5


def labelled(spark, n=400):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdemnoprstu", k=draw.randint(3, 8))) for _ in range(300)]
    insults = ["zorkel", "flumpus", "grizzak"]
    rows = []
    for i in range(n):
        text, toxic = draw.choices(words, k=draw.randint(5, 200)), int(i % 5 == 0)
        if toxic:
            text += [draw.choice(insults) + draw.choice(["", "en", "ish"]) for _ in range(2)]
        elif i % 3 == 0:
            text += ["zorkel", "cheese"]                    # a harmless phrase
        start = draw.randrange(len(text) - 1) if toxic else 0
        rows.append((i, " ".join(text[start:] + text[:start]), toxic, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_documents_are_told_apart(spark):
    rows = labelled(spark)
    learned = toxicity.train(rows, rows.filter("doc_id % 4 != 1").select("doc_id", "toxic"))
    wrong = (rows.filter("doc_id % 4 = 1")
             .filter((toxicity.score(F.col("text"), learned) >= 0.3).cast("int") != F.col("toxic")).count())
    assert wrong <= 3
    odd = spark.createDataFrame([(None,), ("",), ("zorkel " * 50_000,), ("ZORK3L",)], "text string")
    empty, blank, long, disguised = [r[0] for r in odd.select(toxicity.score(F.col("text"), learned)).collect()]
    assert empty == blank < 0.3 < min(long, disguised)


def test_training_without_both_labels(spark):
    rows = labelled(spark, 10)
    for labels in (rows.limit(0), rows.filter("toxic = 0"), rows.withColumn("toxic", F.lit(None).cast("int"))):
        assert toxicity.train(rows, labels).weights == {}
