"""Keyed current state (type 1 history) and change analysis.

The winner of a key is the change with the greatest
(``_sequence_ts``, ``_source_file``, ``_record_hash``); it replaces the
key's state whole, so its nulls overwrite older values.  Rows are dealt by
key before they are ranked, in the single shuffle that ranking needs.  Spark
would otherwise sort every input split as well, and a split of a well
compressed file holds far more rows than fit in a task's memory, while the
partitions of a shuffle are sized by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.digests import shuffle_packed

SEQUENCE = ("_sequence_ts", "_source_file", "_record_hash")
STATE_AUDIT = ("_source_file", "_ingested_at", "_processed_at", "_load_date")


def _newest_first(sequence: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in sequence]


def latest_by_key(changes: DataFrame, key: str, sequence: Sequence[str] = SEQUENCE) -> DataFrame:
    """One row per key: the change ranked first by the sequence columns."""
    return latest_dealt(changes.repartition(key), [key], sequence)


def latest_dealt(changes: DataFrame, keys: Sequence[str], sequence: Sequence[str] = SEQUENCE) -> DataFrame:
    """``latest_by_key`` for rows that are already dealt by one or more of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*_newest_first(sequence))
    return (changes.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def current_state(valid: DataFrame, key: str, business: Sequence[str],
                  sequence: Sequence[str] = SEQUENCE) -> DataFrame:
    """The latest valid version of every key, with the winner's audit columns.

    The content hash only breaks ties here, so it is shuffled as bytes, which sort
    like their digits and take half the room.
    """
    if "_record_hash" in sequence:
        digits = F.col("_record_hash")
        valid = valid.withColumn("_record_hash", F.coalesce(F.unhex(digits), F.encode(digits, "UTF-8")))
    return latest_by_key(valid, key, sequence).select(*business, *STATE_AUDIT)


def superseded_changes(valid: DataFrame, key: str, detail: str,
                       sequence: Sequence[str] = SEQUENCE) -> DataFrame:
    """Accepted changes that lost to the key's winner, next to that winner.

    The versions are shuffled by key once, with their hashes as bytes; repeats are
    dropped and versions ranked where they lie.
    """
    rows = valid.filter(F.col(key).isNotNull()).select(key, *sequence, detail)
    versions = shuffle_packed(rows, key).dropDuplicates([key, *sequence])
    newest = Window.partitionBy(key).orderBy(*_newest_first(sequence))
    ranked = versions.select("*", F.row_number().over(newest).alias("_rank"),
                             F.first(F.struct(*sequence, detail)).over(newest).alias("_w"))
    return ranked.filter("_rank > 1").select(
        key, *sequence, detail,
        F.col(f"_w.{sequence[0]}").alias("winner_sequence_ts"),
        F.col(f"_w.{sequence[1]}").alias("winner_source_file"),
        F.col(f"_w.{detail}").alias(f"winner_{detail}"))


def redelivered_changes(changes: DataFrame, key: str) -> DataFrame:
    """Change records delivered more than once with identical raw content."""
    return (
        changes.groupBy(key, "_record_hash")
        .agg(F.count(F.lit(1)).alias("deliveries"),
             F.count_distinct("_source_file").alias("files"),
             F.min("_ingested_at").alias("first_ingested_at"),
             F.max("_ingested_at").alias("last_ingested_at"))
        .filter(F.col("deliveries") >= 2)
    )


def change_feed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Row-level differences between two versions of a keyed table.

    A full outer join on the key; rows are compared null-safely on every
    column.  Keys only in ``after`` are inserts, only in ``before`` deletes,
    in both but different updates; unchanged keys give no row.
    """
    columns = after.columns
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in columns])
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in columns])
    joined = a.join(b, F.col(f"_a_{key}") == F.col(f"_b_{key}"), "full_outer")
    in_a = F.col(f"_a_{key}").isNotNull()
    in_b = F.col(f"_b_{key}").isNotNull()
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}"))
    change_type = (F.when(in_a & ~in_b, F.lit("insert"))
                   .when(~in_a & in_b, F.lit("delete"))
                   .when(~same, F.lit("update")))
    return (
        joined.select(change_type.alias("change_type"),
                      *[F.when(in_a, F.col(f"_a_{c}")).otherwise(F.col(f"_b_{c}")).alias(c)
                        for c in columns])
        .filter(F.col("change_type").isNotNull())
    )
