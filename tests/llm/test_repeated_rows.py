"""Operators that tell rows apart by place, over a scanned table that an explode repeats.

All texts are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from lakeledger.llm import exact_dedup, line_dedup, near_dedup, source_mixing, warc
from lakeledger.llm.storage import anchored, stored

LONG = "one two three four five six seven eight nine ten"


@pytest.fixture
def doubled(spark):
    """Three documents, each twice."""
    rows = [(1, f"{LONG}\nfoot", "a"), (2, f"other {LONG[::-1]}\nfoot", "a"), (3, "short", "b")]
    scanned = stored(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doubled")
    assert anchored(scanned.filter("doc_id > 0")).inputFiles() == scanned.inputFiles()
    return scanned.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_deduplication_keeps_one_row_of_each(doubled):
    assert ids(exact_dedup.drop_copies(doubled)) == [1, 2, 3]
    assert ids(near_dedup.drop_near_copies(doubled)) == [1, 2, 3]


def test_lines_are_dropped_once_per_row(doubled):
    rows = line_dedup.drop_common_lines(doubled, min_documents=4).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped) for r in rows) == [
        (1, 2, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 1, 0), (3, 1, 0)]


def test_mix_takes_each_row_as_its_own_document(doubled):
    mixed = source_mixing.mix(doubled)
    assert mixed.count() == 6
    assert source_mixing.take(doubled).count() <= 2 * 6


def test_archive_has_a_record_per_row(doubled):
    pages = doubled.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"),
                           F.col("text").alias("html"))
    kinds = [r["record_type"] for r in warc.archive(pages).select("record_type").collect()]
    assert sorted(kinds) == ["response"] * 3 + ["revisit"] * 3


def test_clusters_of_long_texts_are_compared_in_small_tiles(spark):
    """Forty variants of one text, of which every tile may hold about five."""
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[:i], f"x{i}", *words[i + 1:]])) for i in range(40)] + [(40, "something else")]
    like = near_dedup.Similarity(tile_shingles=1_500, common=8)
    found = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), like)
    assert {r.doc_id: r.component_id for r in found.collect()} == {**dict.fromkeys(range(40), 0), 40: 40}
