"""Checks that add up: landed rows, refunds, values outside the catalogues, user versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.digests import shuffle_packed
from lakeledger.operators.cdc import SEQUENCE, latest_by_key, superseded_changes
from lakeledger.payments import Feed

FILE_COUNTS = ("landed_rows", "rejected_rows", "repeated_rows", "superseded_rows", "current_rows")


def feed_reconciliation(feed: Feed, raw: DataFrame, invalid: DataFrame, valid: DataFrame,
                        current: DataFrame) -> DataFrame:
    """What became of every landed row of each file of a feed.

    A row is rejected, repeats an accepted change, is superseded by a later change
    of its key, or is current.  Every number is counted in its own table, so
    unaccounted_rows is 0 only if no table has lost or gained rows.
    """
    changes = shuffle_packed(valid.select(feed.key, *SEQUENCE), feed.key).groupBy(feed.key, *SEQUENCE).agg(
        F.count("*").alias("n"))
    lost = superseded_changes(valid, feed.key, "is_valid")
    counted = {
        "landed_rows": raw.groupBy("_source_file").agg(F.count("*").alias("n")),
        "rejected_rows": invalid.groupBy("_source_file").agg(F.count("*").alias("n")),
        "repeated_rows": changes.groupBy("_source_file").agg(F.sum(F.col("n") - 1).alias("n")),
        "superseded_rows": lost.groupBy("_source_file").agg(F.count("*").alias("n")),
        "current_rows": current.groupBy("_source_file").agg(F.count("*").alias("n")),
    }
    rows = reduce(DataFrame.unionByName, [
        part.select(F.col("_source_file").alias("source_file"), F.lit(name).alias("name"), "n")
        for name, part in counted.items()])
    files = rows.groupBy("source_file").agg(*[
        F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).alias(name) for name in FILE_COUNTS])
    left = reduce(lambda total, name: total - F.col(name), FILE_COUNTS[1:], F.col("landed_rows"))
    return files.select(F.lit(feed.name).alias("source_name"), "source_file", *FILE_COUNTS,
                        left.alias("unaccounted_rows"))


def uncatalogued_values(feed: Feed, validated: DataFrame, catalogues: Mapping[str, Sequence[str]]) -> DataFrame:
    """Values of a feed outside their catalogues, with the rows that they cost.

    blocked_rows counts the rows that are rejected for this value alone, which an
    alias for it would bring back.
    """
    outside = [F.when(~F.col(field).isin(list(known)), F.struct(
        F.lit(field).alias("field"), F.col(field).alias("value"),
        (F.col("quality_errors") == F.array(F.lit(f"{field} fuera de catálogo"))).alias("blocked")))
        for field, known in catalogues.items()]
    found = validated.select("_source_file", "_ingested_at",
                             F.explode(F.array_compact(F.array(*outside))).alias("v"))
    return found.groupBy("v.field", "v.value").agg(
        F.count("*").alias("rows"), F.count_distinct("_source_file").alias("files"),
        F.min("_ingested_at").alias("first_seen"), F.max("_ingested_at").alias("last_seen"),
        F.count_if("v.blocked").alias("blocked_rows")).select(F.lit(feed.name).alias("source_name"), "*")


def key_history(valid: DataFrame, key: str, business: Sequence[str]) -> DataFrame:
    """Every state of each key with the period in which it was valid (type 2 history).

    Of several changes at the same time the last counts; changes that repeat the
    state before them start no period.  valid_to is null for the current state.
    """
    time = SEQUENCE[0]
    states = latest_by_key(valid.withColumn("_moment", F.struct(key, time)), "_moment")
    order = Window.partitionBy(key).orderBy(time)
    state = F.struct(*business)
    changed = ~state.eqNullSafe(F.lag(state).over(order))
    periods = states.withColumn("_new", changed).filter("_new")
    valid_to = F.lead(time).over(order)
    return periods.select(
        key, F.row_number().over(order).alias("version"), *[c for c in business if c != key],
        F.col(time).alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def refund_audit(current: DataFrame) -> DataFrame:
    """Approved reversals next to the transactions that they return money for.

    Refunds in another currency are counted and never added.  Only an approved
    original was paid, so refunds of any other are excess as a whole.
    """
    refunds = (current.filter("is_reverse AND status = 'aprobado'")
               .groupBy(F.col("reference_id").alias("transaction_id"), F.col("currency").alias("refund_currency"))
               .agg(F.count("*").alias("n"), F.sum("amount").alias("returned")))
    same = F.col("refund_currency") == F.col("currency")
    originals = current.select("transaction_id", "merchant_id", "currency", "status", "amount")
    rows = originals.join(refunds, "transaction_id").groupBy(*originals.columns).agg(
        F.sum("n").alias("refunds"),
        F.coalesce(F.sum(F.when(same, F.col("returned"))), F.lit(0)).cast("decimal(28,2)").alias("refunded_amount"),
        F.coalesce(F.sum(F.when(~same, F.col("n"))), F.lit(0)).alias("other_currency_refunds"))
    paid = F.when(F.col("status") == "aprobado", F.col("amount")).otherwise(0)
    return rows.withColumn("excess_amount", F.greatest(F.col("refunded_amount") - paid, F.lit(0))
                           .cast("decimal(28,2)"))
