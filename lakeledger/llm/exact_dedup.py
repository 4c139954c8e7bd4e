"""Exact deduplication with keyed streaming state.

The state has one entry per distinct text and never expires: the digest of the
normalised text is its key, and it retains the stable identifier and the
content locator of the row that stays.  It lives in RocksDB on the executors'
disks and is checkpointed to shared storage.  A digest alone never decides:
the texts that share one are compared byte by byte.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.storage import anchored, new_folder, packed, placed, stored, write_new

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # An open store holds disk space that it doesn't use yet.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def update_state(arrivals: DataFrame, checkpoint: str) -> None:
    """Fold a stream of (digest, doc_id, place) rows into the keyed state.

    Processes what has arrived and stops; a later call with the same checkpoint
    takes up only new rows.  Rows of one digest are combined before they are
    shuffled, so a text that very many rows repeat costs one row per task.
    """
    entries = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "place")).alias("retained"), F.count("*").alias("group_size"))
    with _settings(arrivals.sparkSession, STATE_SETTINGS):
        (entries.writeStream.format("noop").outputMode("update")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .start().awaitTermination())


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The entries of the state: digest, retained doc_id and place, rows seen."""
    state = spark.read.format("statestore").load(checkpoint)
    retained, size = state.schema["value"].dataType.fieldNames()
    return state.select("key.digest", F.col(f"value.`{retained}`").alias("retained"),
                        F.col(f"value.`{size}`").alias("group_size"))


def compare_bytes(texts: DataFrame, hits: DataFrame) -> None:
    """Fail if two different texts share a digest.

    ``hits`` (place, digest) names the rows whose digest another row has too.
    The smallest and the largest text of a digest are equal only if all are;
    both are found before the shuffle, so a large group sends few texts.
    """
    spans = (texts.join(hits, "place").groupBy("digest")
             .agg(F.min("text").alias("low"), F.max("text").alias("high")))
    clash = spans.filter("low != high").select(F.hex("digest")).first()
    if clash:
        raise ValueError(f"different texts share the digest {clash[0]}")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: place, doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if identical after lower-casing A-Z; null equals empty.  Of
    equal texts the row with the largest doc_id stays (a null doc_id is the
    smallest); of repeated rows with that doc_id, the last by place.  Other
    columns play no part.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = placed(docs.select("doc_id", "text")).withColumn("text", normalised(F.col("text")))
    rows = texts.select("place", "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    folder, checkpoint = write_new(rows, "dedup-arrivals"), new_folder(spark, "dedup-state")
    update_state(spark.readStream.schema(rows.schema).parquet(folder), checkpoint)
    found = stored(spark.read.schema(rows.schema).parquet(folder)
                   .join(read_state(spark, checkpoint), "digest"), "dedup-groups")
    compare_bytes(texts, found.filter("group_size > 1").select("place", "digest"))
    return found.select(
        "place", "doc_id", F.col("retained.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("retained.place")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row keeps; all columns stay."""
    docs = anchored(docs)
    copies = find_copies(docs).filter("NOT kept").select("place")
    return packed(docs).join(copies, "place", "left_anti").select("body.*")
