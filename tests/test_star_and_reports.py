"""The star schema, the change rules and the reports on small hand-made rows.

All transactions, merchants, users and events are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeledger import payments as P
from lakeledger.operators import quality, reports, star
from lakeledger.operators.enrich import enrich_transactions
from lakeledger.plans.publish import refresh_star_schema
from lakeledger.sources.tables import SnapshotTable

D1, D2 = dt.date(2024, 1, 5), dt.date(2024, 12, 30)
T0 = dt.datetime(2024, 1, 6, 12)
AUDIT = "_source_file string, _ingested_at timestamp, _processed_at timestamp, _load_date date"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def enriched(spark):
    tail = ("f.csv", T0, T0, T0.date())
    transactions = [
        ("T1", "U1", "M1", "web", "pago", Decimal("10.00"), "PEN", D1, "aprobado", None, False, *tail),
        ("T2", "U1", "M1", "pos", "reversa", Decimal("4.00"), "PEN", D1, "rechazado", "T1", True, *tail),
        ("T3", "U1", "M9", "pos", "pago", Decimal("5.00"), "USD", D2, "pendiente", None, False, *tail),
        ("T4", "U9", "M1", "atm", "pago", Decimal("1.00"), "USD", D2, "aprobado", None, None, *tail),
    ]
    merchants = [("M1", "Uno", "retail", "PE", D1, "activo", "alto", *tail)]
    users = [("U1", "Ana", "1", "a@x", "+519", "PE", "premium", D1, *tail)]
    return enrich_transactions(
        spark.createDataFrame(transactions, "transaction_id string, user_id string, merchant_id string, "
                              "channel string, transaction_type string, amount decimal(18,2), currency string, "
                              "transaction_date date, status string, reference_id string, is_reverse boolean, " + AUDIT),
        spark.createDataFrame(merchants, "merchant_id string, merchant_name string, category string, country string, "
                              "affiliation_date date, status string, risk_level string, " + AUDIT),
        spark.createDataFrame(users, "user_id string, full_name string, document_id string, email string, "
                              "phone string, country string, segment string, registration_date date, " + AUDIT))


def test_status_measures(enriched):
    counts = enriched.select("transaction_id", *[f"{c}transaction_count" for c in (
        "", "approved_", "rejected_", "pending_", "reverse_")])
    assert rows_of(counts) == [("T1", 1, 1, 0, 0, 0), ("T2", 1, 0, 1, 0, 1), ("T3", 1, 0, 0, 1, 0),
                               ("T4", 1, 1, 0, 0, 0)]


def test_fact_rows(enriched):
    fact = star.fact_transactions(enriched)
    assert rows_of(fact.select("transaction_id", "date_key", "channel_id", "channel_name", "reverse_rate",
                               "risk_score", "amount")) == [
        ("T1", 20240105, 1, "Web", 0.0, 60, Decimal("10.00")), ("T2", 20240105, 3, "POS", 1.0, 100, Decimal("4.00")),
        ("T3", 20241230, 3, "POS", 0.0, 25, Decimal("5.00")), ("T4", 20241230, 0, "Unknown", 0.0, 60, Decimal("1.00"))]
    assert star.fact_transactions(enriched.withColumn("transaction_id", F.lit(None).cast("string"))).count() == 0


def test_dimensions(enriched):
    assert rows_of(star.dim_merchant(enriched)) == [
        ("M1", "Uno", "retail", "PE", D1, "activo", "alto"), ("M9", None, None, None, None, None, None)]
    assert rows_of(star.dim_user(enriched)) == [
        ("U1", "Ana", "1", "a@x", "+519", "PE", "premium", "pos", D1),
        ("U9", None, None, None, None, None, None, "atm", None)]
    assert rows_of(star.dim_date(enriched)) == [
        (20240105, D1, 5, 1, 1, "January", 1, 2024), (20241230, D2, 30, 1, 12, "December", 4, 2024)]
    channels = {r.channel_code: (r.channel_id, r.channel_name) for r in star.dim_channel(enriched).collect()}
    assert channels == {"web": (1, "Web"), "pos": (3, "POS"), "atm": (0, "Unknown")}


def test_preferred_channel_takes_the_smaller_name_on_a_tie(enriched):
    tied = enriched.filter("transaction_id IN ('T1', 'T3')")
    assert star.dim_user(tied).first().preferred_channel == "pos"
    silent = enriched.withColumn("channel", F.lit(None).cast("string"))
    assert {r.preferred_channel for r in star.dim_user(silent).collect()} == {None}


def test_star_schema_is_published_whole_and_anew(spark, enriched, tmp_path):
    for version, rows in ((1, enriched), (2, enriched.filter("merchant_id = 'M1'"))):
        counts = {r.table_name: r["rows"] for r in refresh_star_schema(spark, rows, str(tmp_path)).collect()}
        expected = [4, 2, 2, 3, 2] if version == 1 else [3, 1, 2, 3, 2]
        assert counts == dict(zip(star.STAR_TABLES, expected))
        fact = SnapshotTable(spark, f"{tmp_path}/star/fact_transactions")
        assert fact.latest_version() == version and fact.read().count() == expected[0]


def test_user_rules(spark):
    users = [("U1", "Ana", D1, []), (None, "Bo", D1, ["user_id nulo"]), ("U3", None, None, [
        "full_name vacío o nulo", "registration_date inválida"])]
    frame = spark.createDataFrame(users, "user_id string, full_name string, registration_date date, e array<string>")
    for row in frame.select("e", quality.quality_errors(P.USERS.rules).alias("found")).collect():
        assert row.found == row.e


def test_dashboard_totals(spark):
    processed = reports.processed_records_by_layer({
        "bronze.a": ("Bronze", spark.range(3)), "bronze.b": ("Bronze", spark.range(4)),
        "gold.c": ("Gold", spark.range(0))}, "2024-01-05")
    assert rows_of(processed) == [(D1, "Bronze", "bronze.a", "COMPLETED", 3, 3),
                                  (D1, "Bronze", "bronze.b", "COMPLETED", 4, 4),
                                  (D1, "Gold", "gold.c", "COMPLETED", 0, 0)]
    assert rows_of(reports.processed_by_layer(processed)) == [(D1, "Bronze", 7), (D1, "Gold", 0)]
    assert rows_of(reports.processed_by_flow(processed)) == [
        ("Bronze", "bronze.a", 3), ("Bronze", "bronze.b", 4), ("Gold", "gold.c", 0)]
    assert reports.total_processed(processed).first()[0] == 7

    rejected = spark.createDataFrame(
        [(D2, "Silver", "users", "silver.users", "x", 2), (D1, "Silver", "users", "silver.users", "x", 1),
         (D1, "Silver", "merchants", "silver.merchants", "y", 4)],
        "event_date date, layer string, source_name string, target_table string, rejection_reason string, "
        "rejected_records long")
    assert rows_of(reports.rejected_by_source(rejected)) == [("merchants", "y", 4), ("users", "x", 3)]
    assert [tuple(r) for r in reports.rejected_report(rejected).collect()] == [
        (D1, "Silver", "merchants", "y", 4), (D1, "Silver", "users", "x", 1), (D2, "Silver", "users", "x", 2)]
    combined = reports.combined(processed, rejected)
    assert rows_of(reports.object_counts(combined)) == [
        ("v_processed_records_by_layer", 3), ("v_rejected_records", 3), ("v_rejection_rate_by_layer", 4)]


def test_rate_reports(spark):
    rates = spark.createDataFrame([(D2, "Silver", 10, 5, 0.5), (D1, "Silver", 4, 1, 0.25), (D1, "Bronze", 4, 0, 0.0),
                                   (D1, "Silver", 4, 3, 0.75)], "event_date date, layer string, "
                                  "processed_records long, rejected_records long, rejection_rate double")
    assert rows_of(reports.rejection_rate_trend(rates)) == [
        ("Bronze", D1, 0.0), ("Silver", D1, 0.5), ("Silver", D2, 0.5)]
    assert [tuple(r)[:2] for r in reports.rejection_rate_report(rates).collect()] == [
        (D1, "Bronze"), (D1, "Silver"), (D1, "Silver"), (D2, "Silver")]
