"""From raw documents to training tokens: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
that go with the documents, and returns the documents that it keeps, with their
columns; the last returns token ids.  Stages handle nulls, empty texts and
repeated rows as their operators say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import byte_bpe, exact_dedup, near_dedup, quality_classifier, queries, source_mixing
from lakeledger.llm.storage import read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    network = queries.train_quality(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_classifier.score(F.col("text"), network) >= queries.GOOD_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return source_mixing.take(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
