"""Raw layer: header binding, rescue of off-schema content, audit columns."""

import datetime as dt
import json

from lakeledger import payments as P
from lakeledger.operators import raw
from lakeledger.sources.landing import MERCHANT_LANDING_SCHEMA, USER_LANDING_SCHEMA

T0 = dt.datetime(2024, 1, 2, 3, 4, 5)
HEADER = "|".join(P.USERS.columns)


def test_users_bind_by_each_files_header(spark):
    swapped = "segment|full_name|document_id|email|phone|country|user_id|registration_date"
    # made-up user lines for the test
    rows = [
        ("/u/a.txt", 0, T0, HEADER),
        ("/u/a.txt", 1, T0, "USR-000001|Ana|1|a@x|9|PE|vip|2024-01-01"),
        ("/u/a.txt", 2, T0, "USR-000002|Bo|2|b@x|9|PE|std|2024-01-01|extra"),
        ("/u/a.txt", 3, T0, "USR-000003|Cy|3"),
        ("/u/b.txt", 0, T0, swapped),
        ("/u/b.txt", 1, T0, "vip|Di|4|d@x|9|CO|USR-000004|2024-01-01"),
        ("/u/b.txt", 2, T0, "||||||USR-000005|"),
    ]
    df = spark.createDataFrame(rows, USER_LANDING_SCHEMA)
    out = {r.user_id: r for r in raw.raw_from_text_lines(df, P.USERS.columns).collect()}
    assert out["USR-000001"].segment == "vip" and out["USR-000001"]._rescued_data is None
    assert out["USR-000002"]._rescued_data is not None
    assert out["USR-000003"].document_id == "3" and out["USR-000003"].email is None
    assert out["USR-000003"]._rescued_data is not None
    assert out["USR-000004"].segment == "vip" and out["USR-000004"].country == "CO"
    assert out["USR-000005"].full_name == "" and out["USR-000005"]._rescued_data is None
    assert out["USR-000001"]._load_date == T0.date()
    assert len(out) == 5


def test_merchants_take_exact_keys_and_rescue_the_rest(spark):
    rows = [
        ("/m/1.json", 0, T0, json.dumps({"merchant_id": "MCH-00001", "Merchant_Name": "X",
                                         "status": "Active", "website": "w", "n": 1.5})),
        ("/m/1.json", 1, T0, '{"merchant_id": "MCH-00002", "merchant_name": "T\\u00e9"}'),
        ("/m/1.json", 2, T0, "not json"),
    ]
    df = spark.createDataFrame(rows, MERCHANT_LANDING_SCHEMA)
    out = raw.raw_from_json_records(df, P.MERCHANTS.columns).collect()
    assert out[0].merchant_name is None and out[0].status == "Active"
    assert json.loads(out[0]._rescued_data) == {"Merchant_Name": "X", "website": "w", "n": 1.5}
    assert out[1].merchant_name == "Té" and out[1]._rescued_data is None
    assert out[1]._raw_record == '{"merchant_id":"MCH-00002","merchant_name":"Té"}'
    assert out[2].merchant_id is None and out[2]._rescued_data is not None


def test_every_landing_row_reaches_the_raw_table(spark, odd):
    from lakeledger.plans.medallion import MedallionPlan
    from lakeledger.sources import landing
    p = MedallionPlan(spark, odd)
    assert p.raw(P.TRANSACTIONS).count() == landing.read_landing(spark, odd, "txn_landing").count()
    assert p.raw(P.MERCHANTS).count() == landing.read_landing(spark, odd, "merchant_landing").count()


def test_lines_without_a_header_are_rescued_whole(spark):
    from datetime import datetime

    from lakeledger.operators.raw import raw_from_text_lines
    rows = [("elsewhere/u.txt", 1, datetime(2026, 1, 2), "VIP|USR-000001")]
    df = spark.createDataFrame(rows, "source_file string, line_no int, landed_at timestamp, line string")
    row = raw_from_text_lines(df, ["user_id", "segment"]).first()
    assert row.user_id is None and row.segment is None and "VIP|USR-000001" in row._rescued_data
