"""The corpus operators applied to whole tables, one query each.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
Parquet, and returns one row per document, page or found neighbour.  Texts and
files are summed up by digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import (
    byte_bpe,
    conversation_trie,
    exact_dedup,
    language_id,
    lexical_search,
    line_dedup,
    near_dedup,
    quality_classifier,
    source_mixing,
    token_counts,
    toxicity,
    vector_search,
    warc,
)
from lakeledger.llm.storage import read_table

GOOD_QUALITY = 0.3
TOXIC = 0.3
TOKEN_LIMIT = 1024


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """A document's share of the data, for splits into training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks)
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(numbers, 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources at target weights takes of each document."""
    return source_mixing.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    filters = language_id.train(docs.filter(~held_out)
                                .select(F.col("doc_id").alias("key"), "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.identify(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    return line_dedup.drop_common_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def train_quality(docs: DataFrame, labels: DataFrame) -> quality_classifier.ByteNetwork:
    """A quality network that never saw the labels of a fifth of the documents."""
    return quality_classifier.train(docs, labels.filter(_remainder(5) != 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, folder, "documents")
    network = train_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
                         quality_classifier.score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Exact token counts, and which documents exceed a model's context."""
    tokenizer = token_counts.read_tokenizer(tokenizer_file("byte_bpe_50k.json", tokenizers))
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    like = near_dedup.Similarity(words=3, percent=85)
    return near_dedup.find_near_copies(read_table(spark, folder, "documents"), like).select(
        "doc_id", "n_shingles", "component_id", F.col("stays").alias("kept"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return warc.archive(read_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.train(docs, read_table(spark, folder, "labels").filter(_remainder(4) != 2))
    scored = docs.select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"),
                         toxicity.score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of conversations that borrow their openings within groups of five."""
    turns = conversation_trie.numbered_turns(read_table(spark, folder, "conversations"))
    return conversation_trie.build_trie(conversation_trie.with_shared_openings(turns))


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
