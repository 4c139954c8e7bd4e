"""Star schema over the enriched transactions: one fact and four dimensions.

Dimensions are computed from what the gold table actually contains, so a
merchant or user without transactions is absent and a transaction whose
merchant has no current row yields a dimension row with null attributes.
Every dimension is a single aggregation with map-side partial aggregation,
so a hot merchant or user is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import measures as M

FACT_COLUMNS = (
    "transaction_id", "date_key", "transaction_date", "user_id", "merchant_id", "channel_id",
    "channel", "channel_name", "currency", "transaction_type", "status", "amount",
    "transaction_count", "approved_transaction_count", "rejected_transaction_count",
    "pending_transaction_count", "reverse_transaction_count", "reverse_rate", "risk_score",
    "is_reverse", "reference_id", "_source_file", "_ingested_at", "_processed_at", "_load_date",
)


def fact_transactions(enriched: DataFrame) -> DataFrame:
    """Narrow fact table; a pure projection and filter of the gold table."""
    rate = F.when(F.col("transaction_count") == 0, F.lit(0.0)).otherwise(
        F.col("reverse_transaction_count").cast("double") / F.col("transaction_count").cast("double"))
    cols = {"reverse_rate": rate}
    return (enriched.filter(F.col("transaction_id").isNotNull())
            .select(*[cols[c].alias(c) if c in cols else F.col(c) for c in FACT_COLUMNS]))


def dim_merchant(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("merchant_id").isNotNull())
            .select("merchant_id", "merchant_name",
                    F.col("merchant_category").alias("category"),
                    F.col("merchant_country").alias("country"),
                    "affiliation_date",
                    F.col("merchant_status").alias("affiliation_status"),
                    "risk_level")
            .distinct())


def dim_user(enriched: DataFrame) -> DataFrame:
    """Per user: independent maxima of the attributes and the preferred channel.

    The preferred channel is the most frequent non-null channel, ties going
    to the smallest text (``mode`` in deterministic form), so the dimension
    is one aggregation instead of a count, a rank and a join.
    """
    return (
        enriched.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("full_name").alias("full_name"),
             F.max("document_id").alias("document_id"),
             F.max("email").alias("email"),
             F.max("phone").alias("phone"),
             F.max("user_country").alias("country"),
             F.max("user_segment").alias("risk_segment"),
             F.mode("channel", deterministic=True).alias("preferred_channel"),
             F.max("registration_date").alias("registration_date"))
    )


def dim_channel(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("channel_id").isNotNull())
            .select("channel_id", F.col("channel").alias("channel_code"), "channel_name",
                    M.channel_group(F.col("channel")).alias("channel_group"))
            .distinct())


def dim_date(enriched: DataFrame) -> DataFrame:
    d = F.col("calendar_date")
    cal = M.calendar_columns(d)
    return (enriched.filter(F.col("transaction_date").isNotNull())
            .select(F.col("transaction_date").alias("calendar_date")).distinct()
            .select(cal["date_key"].alias("date_key"), "calendar_date",
                    cal["day_of_month"].alias("day_of_month"),
                    cal["week_of_year"].alias("week_of_year"),
                    cal["month"].alias("month"),
                    M.month_name(d).alias("month_name"),
                    cal["quarter"].alias("quarter"),
                    cal["year"].alias("year")))


STAR_TABLES = {
    "fact_transactions": fact_transactions,
    "dim_merchant": dim_merchant,
    "dim_user": dim_user,
    "dim_channel": dim_channel,
    "dim_date": dim_date,
}
