"""Gold layer: transactions enriched with merchant, user, calendar and measures.

Both joins are left equi-joins on the business key against current-state
tables that hold one row per key, so the output has exactly one row per
transaction.  Users are joined first: theirs is the larger table, for which the
transactions are shuffled sooner, and they then travel without the merchants'
columns.  The planner chooses the strategy: the merchant state stays
small and is broadcast once AQE has measured it, while users grow with the
business and are shuffle-joined unless their measured size is small.  A hot
merchant (a tenth of all rows in the sample feeds) is harmless on the
broadcast side and is split by AQE's skew handling on a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import measures as M

GOLD_COLUMNS = (
    "transaction_id", "transaction_date", "date_key", "year", "quarter", "month",
    "week_of_year", "day_of_month", "user_id", "merchant_id", "channel_id", "channel",
    "channel_name", "amount", "currency", "transaction_count", "approved_transaction_count",
    "rejected_transaction_count", "pending_transaction_count", "reverse_transaction_count",
    "risk_score", "transaction_type", "status", "reference_id", "is_reverse", "merchant_name",
    "merchant_category", "merchant_country", "affiliation_date", "merchant_status",
    "risk_level", "full_name", "document_id", "email", "phone", "user_country",
    "user_segment", "registration_date", "_source_file", "_ingested_at", "_processed_at",
    "_load_date",
)


def merchant_attributes(merchants: DataFrame) -> DataFrame:
    """Merchant columns used by the gold table, with their gold names."""
    return merchants.select(
        F.col("merchant_id").alias("_m_id"),
        "merchant_name",
        F.col("category").alias("merchant_category"),
        F.col("country").alias("merchant_country"),
        "affiliation_date",
        F.col("status").alias("merchant_status"),
        "risk_level",
    )


def user_attributes(users: DataFrame) -> DataFrame:
    """User columns used by the gold table, with their gold names."""
    return users.select(
        F.col("user_id").alias("_u_id"),
        "full_name", "document_id", "email", "phone",
        F.col("country").alias("user_country"),
        F.col("segment").alias("user_segment"),
        "registration_date",
    )


def status_measures() -> dict[str, F.Column]:
    status = F.col("status")
    return {
        "transaction_count": F.lit(1).cast("int"),
        "approved_transaction_count": M.flag(status == "aprobado"),
        "rejected_transaction_count": M.flag(status == "rechazado"),
        "pending_transaction_count": M.flag(status == "pendiente"),
        "reverse_transaction_count": M.flag(F.col("is_reverse")),
    }


def enrich_transactions(transactions: DataFrame, merchants: DataFrame,
                        users: DataFrame) -> DataFrame:
    """Left-join merchant and user state and derive the gold measures.

    ``transactions`` may be a batch or a streaming DataFrame (stream-static
    joins), so the same code builds the gold table and its streaming form.
    """
    m = merchant_attributes(merchants)
    u = user_attributes(users)
    joined = (transactions
              .join(u, transactions["user_id"] == u["_u_id"], "left")
              .join(m, transactions["merchant_id"] == m["_m_id"], "left"))
    date = F.col("transaction_date")
    derived = {
        **M.calendar_columns(date),
        "channel_id": M.channel_id(F.col("channel")),
        "channel_name": M.channel_name(F.col("channel")),
        **status_measures(),
        "risk_score": M.risk_score(F.col("risk_level"), F.col("status"), F.col("is_reverse")),
    }
    return joined.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in GOLD_COLUMNS])
