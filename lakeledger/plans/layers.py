"""Batch runs that write the tables of a warehouse, layer by layer.

Each function takes ``(spark, folder, warehouse)``, builds its table from the
landing tables in ``folder``, writes it under ``warehouse`` and returns what is
stored.  Without a warehouse a new one is made in the session's shared work folder.

Raw tables, change tables and the quarantine only grow: a run adds the rows of
landing files that the table doesn't hold yet, so repeating it adds nothing.  All
other tables are replaced: a new version appears when it is complete, and readers
of the one before are not disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeledger import payments as P
from lakeledger.plans.medallion import MedallionPlan
from lakeledger.plans.publish import publish_snapshot
from lakeledger.session import checkpoint_root
from lakeledger.sources.tables import AppendTable


def table_path(warehouse: str, table: str) -> str:
    """The folder of a table named ``layer.name``."""
    return f"{warehouse.rstrip('/')}/{table.replace('.', '/')}"


def append_new_files(table: AppendTable, rows: DataFrame, file: str = "_source_file") -> DataFrame:
    """Add the rows whose landing file, named in column ``file``, the table doesn't hold
    yet; return the whole table.

    All rows of a file are added in one batch, which counts once it is complete, so a
    run that was stopped is repeated without loss or repeats.
    """
    batches = table.committed_batches()
    if batches:
        rows = rows.join(table.read().select(file).distinct(), file, "left_anti").select(*rows.columns)
    if not batches or not rows.isEmpty():
        table.write_batch(rows, f"{len(batches):012d}")
    return table.read()


def _append(spark: SparkSession, rows: DataFrame, table: str, warehouse: str | None,
            file: str = "_source_file") -> DataFrame:
    path = table_path(warehouse or _new_warehouse(spark), table)
    return append_new_files(AppendTable(spark, path, rows.schema), rows, file)


def _replace(spark: SparkSession, rows: DataFrame, table: str, warehouse: str | None) -> DataFrame:
    return publish_snapshot(spark, rows, table_path(warehouse or _new_warehouse(spark), table))


def _new_warehouse(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/warehouse-{uuid.uuid4().hex}"


# -- bronze ----------------------------------------------------------------
def raw_transactions(spark, folder, warehouse=None):
    return _append(spark, MedallionPlan(spark, folder).raw(P.TRANSACTIONS), P.TRANSACTIONS.raw_table, warehouse)


def raw_merchants(spark, folder, warehouse=None):
    return _append(spark, MedallionPlan(spark, folder).raw(P.MERCHANTS), P.MERCHANTS.raw_table, warehouse)


def raw_users(spark, folder, warehouse=None):
    return _append(spark, MedallionPlan(spark, folder).raw(P.USERS), P.USERS.raw_table, warehouse)


def transaction_changes(spark, folder, warehouse=None):
    return _append(spark, MedallionPlan(spark, folder).changes(P.TRANSACTIONS), P.TRANSACTIONS.changes_table, warehouse)


def merchant_changes(spark, folder, warehouse=None):
    return _append(spark, MedallionPlan(spark, folder).changes(P.MERCHANTS), P.MERCHANTS.changes_table, warehouse)


def user_changes(spark, folder, warehouse=None):
    return _append(spark, MedallionPlan(spark, folder).changes(P.USERS), P.USERS.changes_table, warehouse)


def valid_transaction_changes(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).valid(P.TRANSACTIONS), P.TRANSACTIONS.valid_table, warehouse)


def invalid_transaction_changes(spark, folder, warehouse=None):
    changes = MedallionPlan(spark, folder).invalid(P.TRANSACTIONS)
    return _replace(spark, changes, P.TRANSACTIONS.invalid_table, warehouse)


def valid_merchant_changes(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).valid(P.MERCHANTS), P.MERCHANTS.valid_table, warehouse)


def invalid_merchant_changes(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).invalid(P.MERCHANTS), P.MERCHANTS.invalid_table, warehouse)


def valid_user_changes(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).valid(P.USERS), P.USERS.valid_table, warehouse)


def invalid_user_changes(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).invalid(P.USERS), P.USERS.invalid_table, warehouse)


# -- silver ----------------------------------------------------------------
def current_transactions(spark, folder, warehouse=None):
    current = MedallionPlan(spark, folder).current(P.TRANSACTIONS)
    return _replace(spark, current, P.TRANSACTIONS.current_table, warehouse)


def current_merchants(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).current(P.MERCHANTS), P.MERCHANTS.current_table, warehouse)


def current_users(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).current(P.USERS), P.USERS.current_table, warehouse)


def quarantine_records(spark, folder, warehouse=None):
    return _append(spark, MedallionPlan(spark, folder).quarantine, "silver.quarantine", warehouse, "source_file")


# -- gold and star schema --------------------------------------------------
def transactions_enriched(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).transactions_enriched, "gold.transactions_enriched", warehouse)


def fact_transactions(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).star("fact_transactions"), "star.fact_transactions", warehouse)


def dim_merchant(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).star("dim_merchant"), "star.dim_merchant", warehouse)


def dim_user(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).star("dim_user"), "star.dim_user", warehouse)


def dim_channel(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).star("dim_channel"), "star.dim_channel", warehouse)


def dim_date(spark, folder, warehouse=None):
    return _replace(spark, MedallionPlan(spark, folder).star("dim_date"), "star.dim_date", warehouse)
