"""Ready-made queries over a folder of landing tables.

Each function takes ``(spark, folder)`` - ``folder`` holds the landing
tables (``txn_landing``, ``merchant_landing``, ``user_landing``,
``flow_events``, ``feed_descriptors``) as Parquet - and returns a lazy
DataFrame.  Batch queries rebuild the layers they need from the landing
tables with :class:`MedallionPlan`; report parameters have keyword defaults.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import payments as P
from lakeledger.operators import (
    accounts, analytics, audit, cdc, chains, identities, privacy, quality,
    reports, star,
)
from lakeledger.plans.medallion import MedallionPlan
from lakeledger.session import checkpoint_root, stored
from lakeledger.sources import landing
from lakeledger.sources.descriptors import resolve_descriptors

# A caller outside the privileged group, used by the registered secured reads.
ANALYST_GROUPS = ("analistas",)


def plan(spark: SparkSession, folder: str) -> MedallionPlan:
    return MedallionPlan(spark, folder)


# -- configuration ---------------------------------------------------------
def resolve_feed_descriptor(spark, folder):
    return resolve_descriptors(landing.read_table(spark, folder, "feed_descriptors"))


# -- bronze ----------------------------------------------------------------
def raw_transactions(spark, folder):
    return plan(spark, folder).raw(P.TRANSACTIONS)


def raw_merchants(spark, folder):
    return plan(spark, folder).raw(P.MERCHANTS)


def raw_users(spark, folder):
    return plan(spark, folder).raw(P.USERS)


def transaction_changes(spark, folder):
    return plan(spark, folder).changes(P.TRANSACTIONS)


def merchant_changes(spark, folder):
    return plan(spark, folder).changes(P.MERCHANTS)


def user_changes(spark, folder):
    return plan(spark, folder).changes(P.USERS)


def typed_transactions(spark, folder):
    return plan(spark, folder).typed(P.TRANSACTIONS)


def typed_merchants(spark, folder):
    return plan(spark, folder).typed(P.MERCHANTS)


def typed_users(spark, folder):
    return plan(spark, folder).typed(P.USERS)


def validated_transaction_changes(spark, folder):
    return plan(spark, folder).validated(P.TRANSACTIONS)


def validated_merchant_changes(spark, folder):
    return plan(spark, folder).validated(P.MERCHANTS)


def validated_user_changes(spark, folder):
    return plan(spark, folder).validated(P.USERS)


def valid_transaction_changes(spark, folder):
    return plan(spark, folder).valid(P.TRANSACTIONS)


def invalid_transaction_changes(spark, folder):
    return plan(spark, folder).invalid(P.TRANSACTIONS)


def valid_merchant_changes(spark, folder):
    return plan(spark, folder).valid(P.MERCHANTS)


def invalid_merchant_changes(spark, folder):
    return plan(spark, folder).invalid(P.MERCHANTS)


def valid_user_changes(spark, folder):
    return plan(spark, folder).valid(P.USERS)


def invalid_user_changes(spark, folder):
    return plan(spark, folder).invalid(P.USERS)


def schema_drift_report(spark, folder):
    p = plan(spark, folder)
    return analytics.schema_drift_report(
        p.raw(P.TRANSACTIONS), p.raw(P.MERCHANTS), p.raw(P.USERS), p.landing(P.USERS),
        "|".join(P.USERS.columns))


def late_transaction_files(spark, folder, max_lag_days: int = 2):
    rows = landing.read_landing(spark, folder, P.TRANSACTIONS.landing_table)
    return analytics.late_transaction_files(rows, max_lag_days)


def redelivered_transaction_changes(spark, folder):
    return cdc.redelivered_changes(plan(spark, folder).changes(P.TRANSACTIONS), "transaction_id")


# -- silver ----------------------------------------------------------------
def current_transactions(spark, folder):
    return plan(spark, folder).current(P.TRANSACTIONS)


def current_merchants(spark, folder):
    return plan(spark, folder).current(P.MERCHANTS)


def current_users(spark, folder):
    return plan(spark, folder).current(P.USERS)


def quarantine_records(spark, folder):
    return plan(spark, folder).quarantine


def superseded_transaction_changes(spark, folder):
    return cdc.superseded_changes(plan(spark, folder).valid(P.TRANSACTIONS),
                                  "transaction_id", "status")


def orphan_transactions(spark, folder):
    p = plan(spark, folder)
    return analytics.orphan_transactions(p.current(P.TRANSACTIONS), p.current(P.MERCHANTS),
                                         p.current(P.USERS))


def unmatched_reversals(spark, folder):
    return analytics.unmatched_reversals(plan(spark, folder).current(P.TRANSACTIONS))


def reversal_chain_roots(spark, folder):
    return chains.reversal_chain_roots(plan(spark, folder).current(P.TRANSACTIONS))


# -- gold and star schema --------------------------------------------------
def transactions_enriched(spark, folder):
    return plan(spark, folder).transactions_enriched


def fact_transactions(spark, folder):
    return plan(spark, folder).star("fact_transactions")


def dim_merchant(spark, folder):
    return plan(spark, folder).star("dim_merchant")


def dim_user(spark, folder):
    return plan(spark, folder).star("dim_user")


def dim_channel(spark, folder):
    return plan(spark, folder).star("dim_channel")


def dim_date(spark, folder):
    return plan(spark, folder).star("dim_date")


# -- privacy ---------------------------------------------------------------
def secured_users(spark, folder, caller_groups: Iterable[str] = ANALYST_GROUPS,
                  row_filter: bool = True,
                  privileged_group: str = privacy.PRIVILEGED_GROUP):
    policy = privacy.AccessPolicy(privileged_group=privileged_group, row_filter=row_filter)
    return privacy.secured_view(plan(spark, folder).current(P.USERS), caller_groups, policy)


def preview_secured_users(spark, folder, n: int = 20, **kwargs):
    return privacy.preview(secured_users(spark, folder, **kwargs), "user_id", n)


def masked_dim_user(spark, folder, caller_groups: Iterable[str] = ANALYST_GROUPS,
                    privileged_group: str = privacy.PRIVILEGED_GROUP):
    policy = privacy.AccessPolicy(privileged_group=privileged_group, row_filter=False)
    return privacy.secured_view(dim_user(spark, folder), caller_groups, policy)


def masked_transactions_enriched(spark, folder, caller_groups: Iterable[str] = ANALYST_GROUPS,
                                 privileged_group: str = privacy.PRIVILEGED_GROUP):
    policy = privacy.AccessPolicy(privileged_group=privileged_group, row_filter=False)
    return privacy.secured_view(transactions_enriched(spark, folder), caller_groups, policy)


# -- event log -------------------------------------------------------------
def _log(spark, folder):
    return landing.read_table(spark, folder, "flow_events")


# -- data-quality reports --------------------------------------------------
def _report_rows(spark, folder, as_of=None) -> DataFrame:
    """Processed and rejected counts of all feeds, each landing table cleaned once."""
    p = plan(spark, folder)
    parts = [reports.feed_report_rows(f, p.validated(f), as_of) for f in P.FEEDS.values()]
    return reduce(DataFrame.unionByName, parts)


def processed_records_by_layer(spark, folder, as_of=None):
    return reports.processed_rows(_report_rows(spark, folder, as_of))


def rejected_records(spark, folder):
    return reports.rejected_records(plan(spark, folder).quarantine)


def rejection_rate_by_layer(spark, folder, as_of=None):
    return reports.rejection_rate_by_layer(_report_rows(spark, folder, as_of))


def observability_summary(spark, folder, as_of=None):
    return reports.observability_summary(_report_rows(spark, folder, as_of))


def object_counts(spark, folder, as_of=None):
    return reports.object_counts(_report_rows(spark, folder, as_of))


def report_filter_values(spark, folder, as_of=None, date_from=None, date_to=None, layers=None):
    return reports.report_filter_values(processed_records_by_layer(spark, folder, as_of),
                                        date_from, date_to, layers)


def processed_by_layer(spark, folder, as_of=None):
    return reports.processed_by_layer(processed_records_by_layer(spark, folder, as_of))


def rejected_by_source(spark, folder):
    return reports.rejected_by_source(rejected_records(spark, folder))


def rejection_rate_trend(spark, folder, as_of=None):
    return reports.rejection_rate_trend(rejection_rate_by_layer(spark, folder, as_of))


def processed_by_flow(spark, folder, as_of=None):
    return reports.processed_by_flow(processed_records_by_layer(spark, folder, as_of))


def overall_rejection_rate(spark, folder, as_of=None):
    return reports.overall_rejection_rate(rejection_rate_by_layer(spark, folder, as_of))


def total_rejected(spark, folder):
    return reports.total_rejected(rejected_records(spark, folder))


def total_processed(spark, folder, as_of=None):
    return reports.total_processed(processed_records_by_layer(spark, folder, as_of))


def filtered_layer_report(spark, folder, as_of=None, date_from=None, date_to=None,
                          layers: Iterable[str] = ("Bronze", "Silver", "Gold")):
    """Processed records in a date range and set of layers (default: today, all)."""
    return reports.filtered_layer_report(processed_by_layer(spark, folder, as_of),
                                         date_from or as_of, date_to or as_of, layers)


def rejected_report(spark, folder):
    return reports.rejected_report(rejected_records(spark, folder))


def rejection_rate_report(spark, folder, as_of=None):
    return reports.rejection_rate_report(rejection_rate_by_layer(spark, folder, as_of))


def quality_rule_failures(spark, folder):
    return reports.quality_rule_failures(plan(spark, folder).quarantine)


def file_quality(spark, folder):
    p = plan(spark, folder)
    return reports.file_quality({f.name: p.validated(f) for f in P.FEEDS.values()})


# -- business analytics ----------------------------------------------------
def user_activity_summary(spark, folder):
    return analytics.user_activity_summary(plan(spark, folder).enriched_with(P.MERCHANTS))


def approx_distinct_users_by_merchant_month(spark, folder):
    return analytics.approx_distinct_users_by_merchant_month(plan(spark, folder).enriched_with())


def amount_quantiles_by_currency(spark, folder):
    return analytics.amount_quantiles_by_currency(plan(spark, folder).enriched_with())


def daily_transaction_summary(spark, folder):
    return analytics.daily_transaction_summary(plan(spark, folder).enriched_with())


def merchant_monthly_summary(spark, folder):
    return analytics.merchant_monthly_summary(plan(spark, folder).enriched_with(P.MERCHANTS))


def top_merchants_by_amount(spark, folder, k: int = 10):
    return analytics.top_merchants_by_amount(plan(spark, folder).enriched_with(P.MERCHANTS), k)


def segment_channel_mix(spark, folder):
    return analytics.segment_channel_mix(plan(spark, folder).enriched_with(P.USERS))


def risk_score_distribution(spark, folder):
    return analytics.risk_score_distribution(plan(spark, folder).enriched_with(P.MERCHANTS))


def currency_daily_approval_rate(spark, folder):
    return accounts.currency_daily_approval_rate(plan(spark, folder).enriched_with())


def user_contact_quality(spark, folder):
    return accounts.user_contact_quality(current_users(spark, folder))


def merchant_settlement_ledger(spark, folder):
    return accounts.merchant_settlement_ledger(current_transactions(spark, folder))


def month_close_restatement(spark, folder, close_day: int = 5):
    p = plan(spark, folder)
    return accounts.month_close_restatement(p.valid(P.TRANSACTIONS), p.current(P.TRANSACTIONS), close_day)


def point_in_time_risk(spark, folder):
    """The columns of the enriched table that are read several times are stored, so
    transactions are cleaned once."""
    p = plan(spark, folder)
    enriched = stored(p.enriched_with(P.MERCHANTS).select(*accounts.RISK_INPUTS), "enriched")
    return accounts.point_in_time_risk(enriched, p.valid(P.MERCHANTS), p.valid(P.USERS))


def star_sales_cube(spark, folder):
    """The cube over the star tables, all built from one stored enriched table."""
    enriched = stored(transactions_enriched(spark, folder), "enriched")
    tables = ("fact_transactions", "dim_date", "dim_merchant", "dim_user", "dim_channel")
    return accounts.star_sales_cube(*[star.STAR_TABLES[name](enriched) for name in tables])


def feed_reconciliation(spark, folder):
    """What became of every landed row, per file; each feed is cleaned once."""
    p, parts = plan(spark, folder), []
    for f in P.FEEDS.values():
        # Only rejected rows need their raw record.
        checked = stored(p.validated(f).withColumn("_raw_record", F.when(~F.col("is_valid"), F.col("_raw_record"))),
                         "validated")
        valid, invalid = (split(checked, f.typed_columns) for split in (quality.valid_changes, quality.invalid_changes))
        parts.append(audit.feed_reconciliation(f, p.raw(f), invalid, valid,
                                               cdc.current_state(valid, f.key, f.typed_columns)))
    return reduce(DataFrame.unionByName, parts)


def uncatalogued_values(spark, folder):
    p = plan(spark, folder)
    return reduce(DataFrame.unionByName, [audit.uncatalogued_values(f, p.validated(f), P.CATALOGUES[f.name])
                                          for f in P.FEEDS.values()])


def user_history(spark, folder):
    return audit.key_history(plan(spark, folder).valid(P.USERS), P.USERS.key, P.USERS.typed_columns)


def refund_audit(spark, folder):
    return audit.refund_audit(stored(current_transactions(spark, folder), "current"))


def resolve_user_identities(spark, folder):
    """The person behind each current user, by shared documents and emails."""
    return identities.resolve_identities(current_users(spark, folder))


# -- publication -------------------------------------------------------------
def refresh_star_schema(spark, folder, warehouse: str | None = None):
    """Publish gold and the five star tables into ``warehouse``.

    Without a warehouse, a new folder under the session's shared checkpoint
    folder is used.
    """
    import uuid

    from lakeledger.plans.publish import refresh_star_schema as publish
    target = warehouse or f"{checkpoint_root(spark)}/star-schema-{uuid.uuid4().hex}"
    return publish(spark, transactions_enriched(spark, folder), target)


def quarantine_recovery(spark, folder):
    """Transaction keys first rejected and later accepted, with the delay."""
    return analytics.quarantine_recovery(plan(spark, folder).validated(P.TRANSACTIONS),
                                         "transaction_id")


def merchant_risk_changes(spark, folder):
    """Risk level or status changes between consecutive accepted merchant versions."""
    return analytics.merchant_risk_changes(plan(spark, folder).valid(P.MERCHANTS))
