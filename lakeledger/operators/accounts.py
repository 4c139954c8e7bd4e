"""Accounts and audits: merchant balances, closed months, risk as it was known.

Sums are exact decimals and currencies are never added together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.measures import risk_score
from lakeledger.operators.analytics import APPROVED
from lakeledger.operators.cdc import SEQUENCE

PAYMENT, REVERSAL = "pago", "reversa"
RISK_INPUTS = ("transaction_id", "merchant_id", "user_id", "_ingested_at", "status", "is_reverse", "risk_score")
CUBE_COLUMNS = ("year", "category", "country", "channel_group")


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")


def currency_daily_approval_rate(fact: DataFrame) -> DataFrame:
    """Approved share of all transactions per currency and day."""
    approved = F.sum("approved_transaction_count").cast("bigint")
    total = F.count(F.lit(1))
    return (fact.groupBy("currency", "transaction_date")
            .agg(total.alias("transactions"), approved.alias("approved"),
                 (approved.cast("double") / total.cast("double")).alias("approval_rate")))


def user_contact_quality(users: DataFrame) -> DataFrame:
    """Users per country with a malformed email or phone.

    An email is malformed without exactly one ``@``, a phone when cleaning left
    bare digits, without a country prefix.  A missing value is not malformed.
    """
    bad_email = F.coalesce(F.regexp_count("email", F.lit("@")) != 1, F.lit(False))
    bad_phone = F.coalesce(~F.col("phone").startswith("+"), F.lit(False))
    bad = F.count_if(bad_email | bad_phone)
    users_count = F.count(F.lit(1))
    return (users.groupBy("country")
            .agg(users_count.alias("users"), F.count_if(bad_email).alias("bad_email"),
                 F.count_if(bad_phone).alias("bad_phone"),
                 F.count_if(F.col("email").isNull()).alias("missing_email"),
                 F.count_if(F.col("phone").isNull()).alias("missing_phone"),
                 bad.alias("bad_contact"),
                 (bad.cast("double") / users_count.cast("double")).alias("bad_contact_share")))


def merchant_settlement_ledger(transactions: DataFrame) -> DataFrame:
    """Daily payments, reversals and running balance per merchant and currency.

    Transactions are summed per day first, so the running window of even the
    busiest merchant holds one row a day.
    """
    def total(kind: str) -> Column:
        return _money(F.sum(F.when(F.col("transaction_type") == kind, F.col("amount"))))

    days = (transactions.filter((F.col("status") == APPROVED)
                                & F.col("transaction_type").isin(PAYMENT, REVERSAL))
            .groupBy("merchant_id", "currency", "transaction_date")
            .agg(total(PAYMENT).alias("payments"), total(REVERSAL).alias("reversals"))
            .withColumn("net_amount", (F.col("payments") - F.col("reversals")).cast("decimal(28,2)")))
    so_far = (Window.partitionBy("merchant_id", "currency").orderBy("transaction_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("balance", F.sum("net_amount").over(so_far).cast("decimal(28,2)"))


def _approved_by_month(rows: DataFrame, state: str) -> DataFrame:
    return (rows.filter(F.col("status") == APPROVED)
            .groupBy(F.trunc("transaction_date", "month").alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias(f"{state}_transactions"),
                 _money(F.sum("amount")).alias(f"{state}_amount")))


def month_close_restatement(valid: DataFrame, transactions: DataFrame,
                            close_day: int = 5) -> DataFrame:
    """Approved totals of each month when its books closed, and as they stand now.

    A month closes at midnight on ``close_day`` of the next one.  The changes of
    a transaction are first reduced to its latest per closing period; then each
    month that the transaction was ever dated in takes the latest change from
    before its close.  So a transaction with very many changes costs no more
    than one row per month before the join.
    """
    order = F.struct(*SEQUENCE)
    state = F.struct("status", "amount", "currency", "transaction_date")
    first_close = F.trunc(F.date_sub(F.to_date("_sequence_ts"), close_day - 1), "month")
    versions = (valid.groupBy(F.col("transaction_id").alias("id"), first_close.alias("known_in"))
                .agg(F.max(order).alias("at"), F.max_by(state, order).alias("state")))
    dated = valid.select("transaction_id", F.trunc("transaction_date", "month").alias("closing")).distinct()
    closed = (dated.join(versions, (F.col("transaction_id") == F.col("id"))
                         & (F.col("known_in") <= F.col("closing")))
              .groupBy("transaction_id", "closing").agg(F.max_by("state", "at").alias("state"))
              .select("closing", "state.*")
              .filter(F.trunc("transaction_date", "month") == F.col("closing")))
    both = _approved_by_month(closed, "closed").unionByName(
        _approved_by_month(transactions, "latest"), allowMissingColumns=True)

    def count(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)

    return (both.groupBy("month", "currency")
            .agg(count("closed_transactions"), _money(F.sum("closed_amount")).alias("closed_amount"),
                 count("latest_transactions"), _money(F.sum("latest_amount")).alias("latest_amount"))
            .withColumn("restated_amount", (F.col("latest_amount") - F.col("closed_amount"))
                        .cast("decimal(28,2)")))


def _known_at(times: DataFrame, versions: DataFrame, key: str, attributes: dict[str, str]) -> DataFrame:
    """For each (key, ingestion time): the newest version that had arrived by then."""
    order = F.struct(*SEQUENCE)
    found = F.struct("_sequence_ts", *attributes)
    facts = versions.select(F.col(key).alias("_key"), order.alias("_order"), found.alias("_found"))
    return (times.join(facts, (F.col(key) == F.col("_key"))
                       & (F.col("_order._sequence_ts") <= F.col("_ingested_at")))
            .groupBy(key, "_ingested_at").agg(F.max_by("_found", "_order").alias("_found"))
            .select(key, "_ingested_at", F.col("_found._sequence_ts").alias(f"{key[:-3]}_known_since"),
                    *[F.col(f"_found.{c}").alias(name) for c, name in attributes.items()]))


def point_in_time_risk(enriched: DataFrame, valid_merchants: DataFrame,
                       valid_users: DataFrame) -> DataFrame:
    """Each transaction's risk by what was known when it arrived, next to today's.

    Transactions of one file share their ingestion time, so versions are matched
    to the distinct times of a merchant or user, and the answer is joined back
    by equality.  Later merchant and user files never change ``risk_score_then``.
    """
    rows = enriched.select(*RISK_INPUTS).withColumnRenamed("risk_score", "risk_score_now")
    merchants = _known_at(rows.select("merchant_id", "_ingested_at").distinct(), valid_merchants,
                          "merchant_id", {"status": "merchant_status", "risk_level": "risk_level"})
    users = _known_at(rows.select("user_id", "_ingested_at").distinct(), valid_users, "user_id",
                      {"segment": "user_segment"})
    then = risk_score(F.col("risk_level"), F.col("status"), F.col("is_reverse"))
    return (rows.join(merchants, ["merchant_id", "_ingested_at"], "left")
            .join(users, ["user_id", "_ingested_at"], "left")
            .select("transaction_id", "merchant_id", "user_id", "_ingested_at", "merchant_known_since",
                    "merchant_status", "risk_level", "user_known_since", "user_segment",
                    then.alias("risk_score_then"), "risk_score_now"))


def star_sales_cube(fact: DataFrame, dim_date: DataFrame, dim_merchant: DataFrame,
                    dim_user: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Transactions, approved amounts and users for every subset of four attributes.

    Facts are shuffled by user once and summed per user and attribute combination.
    All rows of a user then lie together for each of the 16 subsets too, so its users
    are counted without sending them, and only sums are shuffled again.
    """
    wide = (fact.join(dim_date.select("date_key", "year"), "date_key", "left")
            .join(dim_merchant.select("merchant_id", "category"), "merchant_id", "left")
            .join(dim_channel.select("channel_id", "channel_group").distinct(), "channel_id", "left"))
    own = [c for c in CUBE_COLUMNS if c != "country"]
    measures = [F.sum(c).alias(c) for c in ("n", "approved", "reversed")]
    per_user = (wide.select("currency", *own, "user_id", F.lit(1).alias("n"),
                            F.when(F.col("status") == APPROVED, F.col("amount")).alias("approved"),
                            F.col("reverse_transaction_count").alias("reversed"))
                .repartition("user_id").groupBy("currency", *own, "user_id").agg(*measures)
                .join(dim_user.select("user_id", "country"), "user_id", "left"))
    subsets = [[c for i, c in enumerate(CUBE_COLUMNS) if mask >> i & 1] for mask in range(2 ** len(CUBE_COLUMNS))]
    split = F.explode(F.array(*[F.struct(
        F.lit(",".join(subset)).alias("split_by"),
        *[F.when(F.lit(c in subset), F.col(c)).alias(c) for c in CUBE_COLUMNS]) for subset in subsets]))
    groups = ["split_by", "currency", *CUBE_COLUMNS]
    return (per_user.select("user_id", "currency", "n", "approved", "reversed", split.alias("_split"))
            .select("user_id", "currency", "n", "approved", "reversed", "_split.*")
            .groupBy(*groups, "user_id").agg(*measures)
            .groupBy(*groups)
            .agg(F.sum("n").cast("bigint").alias("transactions"),
                 _money(F.sum("approved")).alias("approved_amount"),
                 F.sum("reversed").cast("bigint").alias("reversals"),
                 F.count("user_id").alias("users"))
            .select("split_by", "currency", *CUBE_COLUMNS, "transactions", "approved_amount",
                    "reversals", "users"))
