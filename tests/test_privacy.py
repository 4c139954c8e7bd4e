"""Access policy: masks for outsiders, clear values for the privileged group."""

from lakeledger.operators import privacy

# made-up personal data for the test
ROWS = [("USR-000001", "Ana Pérez", "123", "ana@x.com", "+51999888777", "PE")]
SCHEMA = "user_id string, full_name string, document_id string, email string, phone string, " \
         "country string"


def test_policy(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    open_policy = privacy.AccessPolicy(row_filter=False)
    assert privacy.secured_view(df, ["ingenieria"], open_policy).first() == df.first()
    masked = privacy.secured_view(df, ["ventas"], open_policy).first()
    assert (masked.full_name, masked.document_id, masked.email, masked.phone, masked.country) == (
        "***MASKED***", "***MASKED***", "***@x.com", "******8777", "PE")
    filtered = privacy.AccessPolicy()
    assert privacy.secured_view(df, ["ventas"], filtered).count() == 0
    assert privacy.secured_view(df, ["ingenieria"], filtered).count() == 1
    # group names compare exactly
    assert privacy.secured_view(df, ["Ingenieria"], open_policy).first().email == "***@x.com"


def test_preview_is_ordered_and_short(spark, small):
    from lakeledger.plans import queries as Q
    rows = Q.preview_secured_users(spark, small, n=5, row_filter=False).collect()
    ids = [r.user_id for r in rows]
    assert len(rows) == 5 and ids == sorted(ids)
    assert all(r.full_name in (None, "***MASKED***") for r in rows)

