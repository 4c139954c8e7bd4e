"""Batch runs store their tables, add each landing file once and replace whole versions."""

import shutil

import pytest

from lakeledger.plans import layers
from lakeledger.plans import queries as Q
from lakeledger.sources.tables import AppendTable, SnapshotTable
from tests.compare import spark_rows

APPENDED = {"raw_transactions": "bronze/transactions", "raw_merchants": "bronze/merchants",
            "raw_users": "bronze/users", "transaction_changes": "bronze/transactions_changes",
            "merchant_changes": "bronze/merchants_changes", "user_changes": "bronze/users_changes",
            "quarantine_records": "silver/quarantine"}
REPLACED = {"valid_transaction_changes": "bronze/transactions_valid_changes",
            "invalid_transaction_changes": "bronze/transactions_invalid_changes",
            "valid_merchant_changes": "bronze/merchants_valid_changes",
            "invalid_merchant_changes": "bronze/merchants_invalid_changes",
            "valid_user_changes": "bronze/users_valid_changes",
            "invalid_user_changes": "bronze/users_invalid_changes",
            "current_transactions": "silver/transactions", "current_merchants": "silver/merchants",
            "current_users": "silver/users", "transactions_enriched": "gold/transactions_enriched",
            "fact_transactions": "star/fact_transactions", "dim_merchant": "star/dim_merchant",
            "dim_user": "star/dim_user", "dim_channel": "star/dim_channel", "dim_date": "star/dim_date"}


def rows(df):
    return sorted(spark_rows(df)[1], key=repr)


@pytest.mark.parametrize("name", APPENDED)
def test_a_rerun_adds_nothing(spark, odd, tmp_path, name):
    run = getattr(layers, name)
    first = rows(run(spark, odd, str(tmp_path)))
    assert first == rows(getattr(Q, name)(spark, odd)) and first
    assert rows(run(spark, odd, str(tmp_path))) == first
    assert AppendTable(spark, f"{tmp_path}/{APPENDED[name]}").committed_batches() == ["000000000000"]


@pytest.mark.parametrize("name", REPLACED)
def test_a_run_writes_the_table(spark, odd, tmp_path, name):
    getattr(layers, name)(spark, odd, str(tmp_path))
    table = SnapshotTable(spark, f"{tmp_path}/{REPLACED[name]}")
    assert rows(table.read()) == rows(getattr(Q, name)(spark, odd))


def test_a_rerun_replaces_the_table(spark, odd, tmp_path):
    first = rows(layers.current_users(spark, odd, str(tmp_path)))
    assert rows(layers.current_users(spark, odd, str(tmp_path))) == first
    assert SnapshotTable(spark, f"{tmp_path}/silver/users").committed_versions() == [1, 2]
