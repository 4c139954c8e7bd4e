"""Validation rules: every failed rule is listed, in rule order."""

from pyspark.sql import functions as F

from lakeledger import payments as P
from lakeledger.operators import changes

TXN_COLS = ", ".join(f"{c} string" for c in P.TRANSACTIONS.columns)


def test_split_is_a_partition(spark, small):
    from lakeledger.plans.medallion import MedallionPlan
    p = MedallionPlan(spark, small)
    for feed in P.FEEDS.values():
        total = p.validated(feed).count()
        assert p.valid(feed).count() + p.invalid(feed).count() == total
        assert p.valid(feed).filter(F.size("quality_errors") > 0).count() == 0


def test_change_hash_is_sha256_of_raw_record(spark):
    import hashlib
    df = spark.createDataFrame([("a", "é", None)], "transaction_id string, user_id string, x string")
    raw = df.select("transaction_id", "user_id", F.lit(None).cast("string").alias("merchant_id"),
                    *[F.lit(None).cast("string").alias(c) for c in P.TRANSACTIONS.columns[3:]],
                    F.lit(None).cast("string").alias("_rescued_data"),
                    F.to_json(F.struct("transaction_id", "user_id")).alias("_raw_record"),
                    F.lit("f").alias("_source_file"), F.current_timestamp().alias("_ingested_at"),
                    F.current_date().alias("_load_date"))
    row = changes.change_records(raw, P.TRANSACTIONS).first()
    assert row._raw_record == '{"transaction_id":"a","user_id":"é"}'
    assert row._record_hash == hashlib.sha256(row._raw_record.encode()).hexdigest()
    assert row._cdc_operation == "UPSERT"
