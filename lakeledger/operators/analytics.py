"""Business and operational analytics over the silver and gold tables.

All aggregations group on business keys and combine partially on the map
side, so a hot merchant or user (a tenth of all rows in the sample feeds) is
reduced before the shuffle.  Approximate operators (HyperLogLog distinct
counts, Greenwald-Khanna percentiles) keep per-group state bounded however
large a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.cleaning import parse_date

APPROVED = "aprobado"


def orphan_transactions(transactions: DataFrame, merchants: DataFrame,
                        users: DataFrame) -> DataFrame:
    """Current transactions whose merchant or user has no current record.

    The dimension sides contribute only their keys (one row per key), so the
    left joins keep one row per transaction.
    """
    m = merchants.select(F.col("merchant_id").alias("_m_id"), F.lit(True).alias("_m_found"))
    u = users.select(F.col("user_id").alias("_u_id"), F.lit(True).alias("_u_found"))
    joined = (transactions.select("transaction_id", "merchant_id", "user_id")
              .join(m, F.col("merchant_id") == F.col("_m_id"), "left")
              .join(u, F.col("user_id") == F.col("_u_id"), "left"))
    missing_m = F.col("_m_found").isNull()
    missing_u = F.col("_u_found").isNull()
    return (joined.filter(missing_m | missing_u)
            .select("transaction_id", "merchant_id", "user_id",
                    missing_m.alias("missing_merchant"), missing_u.alias("missing_user")))


def unmatched_reversals(transactions: DataFrame) -> DataFrame:
    """Current reversals whose reference is not a current transaction (anti join)."""
    ids = transactions.select(F.col("transaction_id").alias("_ref"))
    reversals = transactions.filter(F.col("is_reverse"))
    return (reversals.join(ids, reversals["reference_id"] == ids["_ref"], "left_anti")
            .select("transaction_id", "reference_id", "transaction_date", "amount", "currency"))


def user_activity_summary(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("merchant_id").alias("merchants"),
                 F.sum("reverse_transaction_count").cast("bigint").alias("reversals"),
                 F.sum("rejected_transaction_count").cast("bigint").alias("rejected"),
                 F.max("risk_score").alias("max_risk_score")))


def approx_distinct_users_by_merchant_month(enriched: DataFrame,
                                            log_size: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct users per merchant and month.

    The sketch of a small group stays small and is exact; it grows to at most
    2 ** ``log_size`` registers, which gives an error of about 1.6 % for 12.
    """
    return (enriched.groupBy("merchant_id", "year", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).cast("bigint")
                 .alias("users_estimate"),
                 F.count(F.lit(1)).alias("transactions")))


def amount_quantiles_by_currency(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of approved amounts per currency.

    ``percentile_approx`` returns amounts that occur in the group, with a rank
    error of at most n / accuracy.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.filter(F.col("status") == APPROVED).groupBy("currency")
            .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("currency", "transactions",
                    F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(18,2)").alias("p99")))


def daily_transaction_summary(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("transaction_date", "currency", "channel", "status")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount_total"),
                 F.sum("reverse_transaction_count").cast("bigint").alias("reversals"),
                 F.sum("approved_transaction_count").cast("bigint").alias("approved")))


def _approved_amount():
    return F.coalesce(F.sum(F.when(F.col("status") == APPROVED, F.col("amount"))),
                      F.lit(0)).cast("decimal(28,2)")


def merchant_monthly_summary(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("merchant_id", "year", "month", "currency")
            .agg(F.max("merchant_name").alias("merchant_name"),
                 F.count(F.lit(1)).alias("transactions"),
                 _approved_amount().alias("approved_amount"),
                 (F.sum("reverse_transaction_count").cast("double")
                  / F.count(F.lit(1)).cast("double")).alias("reverse_rate"),
                 F.avg("risk_score").cast("double").alias("avg_risk_score")))


def top_merchants_by_amount(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Top-k merchants by approved amount per month and currency.

    Amounts are aggregated first; the ranking window then sees one row per
    merchant and month, and Spark plans a per-partition top-k before the
    exchange.
    """
    sums = (enriched.filter(F.col("status") == APPROVED)
            .groupBy("year", "month", "currency", "merchant_id")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("approved_amount"),
                 F.max("merchant_name").alias("merchant_name")))
    w = Window.partitionBy("year", "month", "currency").orderBy(
        F.col("approved_amount").desc(), F.col("merchant_id").asc_nulls_last())
    return (sums.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("year", "month", "currency", F.col("rank").cast("int").alias("rank"),
                    "merchant_id", "merchant_name", "approved_amount"))


def segment_channel_mix(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("user_segment", "channel")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("user_id").alias("users"),
                 F.sum("reverse_transaction_count").cast("bigint").alias("reversals")))


def risk_score_distribution(enriched: DataFrame) -> DataFrame:
    """Transactions per (risk level, score) and their share of all rows.

    The grouped result is bounded by the score domain (0-100 per level), so
    the grand total is a window over that small result, not over the data.
    """
    counts = (enriched.groupBy("risk_level", "risk_score")
              .agg(F.count(F.lit(1)).alias("transactions")))
    total = F.sum("transactions").over(Window.partitionBy())
    return counts.select("risk_level", "risk_score", "transactions",
                         (F.col("transactions").cast("double") / total.cast("double"))
                         .alias("share"))


def late_transaction_files(txn_landing: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Transaction files that landed long after their earliest business date."""
    landed = F.col("landed_at").cast("timestamp")
    per_file = (txn_landing.groupBy("source_file")
                .agg(F.max(landed).alias("landed_at"),
                     F.count(F.lit(1)).alias("rows"),
                     F.min(parse_date("transaction_date")).alias("min_transaction_date")))
    lag = F.datediff(F.to_date("landed_at"), F.col("min_transaction_date")).cast("int")
    return (per_file.select("source_file", "landed_at", "rows", "min_transaction_date",
                            lag.alias("lag_days"))
            .filter(F.col("lag_days") > max_lag_days))


def rescued_rows_per_file(raw: DataFrame, source_name: str) -> DataFrame:
    return (raw.groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.count(F.lit(1)).alias("data_rows"),
                 F.count_if(F.col("_rescued_data").isNotNull()).alias("rescued_rows"))
            .select(F.lit(source_name).alias("source_name"), "source_file", "data_rows",
                    "rescued_rows"))


def schema_drift_report(raw_transactions: DataFrame, raw_merchants: DataFrame,
                        raw_users: DataFrame, user_landing: DataFrame,
                        expected_user_header: str) -> DataFrame:
    """Rows per landing file whose layout differs from the feed schema.

    For users, files are also checked for a header in the expected order; a
    file holding only its header still appears, with zero data rows.
    """
    txn = rescued_rows_per_file(raw_transactions, "transactions") \
        .withColumn("header_matches", F.lit(None).cast("boolean"))
    mer = rescued_rows_per_file(raw_merchants, "merchants") \
        .withColumn("header_matches", F.lit(None).cast("boolean"))
    header_ok = F.when(F.col("line_no") == 0, F.col("line") == F.lit(expected_user_header))
    files = user_landing.groupBy("source_file").agg(F.max(header_ok).alias("header_matches"))
    usr = (files.join(rescued_rows_per_file(raw_users, "users").drop("source_name"),
                      "source_file", "left")
           .select(F.lit("users").alias("source_name"), "source_file",
                   F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
                   F.coalesce("rescued_rows", F.lit(0)).cast("bigint").alias("rescued_rows"),
                   "header_matches"))
    return txn.unionByName(mer).unionByName(usr)


def quarantine_recovery(validated: DataFrame, key: str) -> DataFrame:
    """Keys first rejected and later accepted, with the time it took.

    Per key: the earliest rejected change, its joined reasons, the number of
    rejected changes, and the first accepted change at or after that first
    rejection.  Rejections and acceptances are each aggregated per key with
    map-side combining (a hot key is reduced before any shuffle); the
    accepted changes are then joined to their key's first rejection, and the
    final aggregation reuses the join's partitioning on the key.
    """
    ts = F.col("_ingested_at")
    keyed = validated.filter(F.col(key).isNotNull())
    rejected = (keyed.filter(~F.col("is_valid")).groupBy(key)
                .agg(F.min(ts).alias("first_rejected_at"),
                     F.count(F.lit(1)).alias("rejected_changes"),
                     F.min_by(F.array_join("quality_errors", "; "), ts)
                     .alias("first_rejection_reason")))
    accepted = keyed.filter(F.col("is_valid")).select(F.col(key).alias("_a_key"),
                                                      ts.alias("_accepted_at"))
    firsts = (rejected.join(accepted, (rejected[key] == accepted["_a_key"])
                            & (accepted["_accepted_at"] >= rejected["first_rejected_at"]))
              .groupBy(key).agg(F.min("_accepted_at").alias("first_accepted_at")))
    delay = F.unix_seconds("first_accepted_at") - F.unix_seconds("first_rejected_at")
    return (rejected.join(firsts, key)
            .select(key, "rejected_changes", "first_rejected_at", "first_rejection_reason",
                    "first_accepted_at", delay.cast("bigint").alias("delay_seconds")))


def merchant_risk_changes(valid_merchants: DataFrame) -> DataFrame:
    """Accepted merchant versions whose risk level or status differs from the
    previous accepted version of the same merchant (null-safe comparison)."""
    versions = valid_merchants.select("merchant_id", "_sequence_ts", "_source_file",
                                      "_record_hash", "risk_level", "status") \
        .dropDuplicates(["merchant_id", "_sequence_ts", "_source_file", "_record_hash"])
    w = Window.partitionBy("merchant_id").orderBy("_sequence_ts", "_source_file", "_record_hash")
    with_prev = versions.select(
        "*", F.lag("risk_level").over(w).alias("previous_risk_level"),
        F.lag("status").over(w).alias("previous_status"),
        F.row_number().over(w).alias("_version"))
    changed = ~F.col("risk_level").eqNullSafe(F.col("previous_risk_level")) \
        | ~F.col("status").eqNullSafe(F.col("previous_status"))
    return (with_prev.filter((F.col("_version") > 1) & changed)
            .select("merchant_id", F.col("_sequence_ts").alias("changed_at"),
                    F.col("_source_file").alias("source_file"), "previous_risk_level",
                    "risk_level", "previous_status", "status"))
