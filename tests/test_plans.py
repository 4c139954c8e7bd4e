"""Plan shape: no Python evaluation, no shuffle while cleaning, pushdown to the scan."""

from lakeledger import payments as P
from lakeledger.plans import queries as Q
from lakeledger.plans.medallion import MedallionPlan


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_path_has_no_keyed_shuffle_and_no_python(spark, small):
    p = MedallionPlan(spark, small)
    for stage in (p.validated(P.TRANSACTIONS), p.validated(P.MERCHANTS)):
        text = plan_text(stage)
        keyed = [line for line in text.split("\n") if "hashpartitioning" in line
                 and "hashpartitioning(source_file" not in line]
        assert not keyed and "rangepartitioning" not in text
        assert "Python" not in text and "ArrowEval" not in text


def test_validation_is_not_pushed_into_the_scan(spark, small):
    text = plan_text(MedallionPlan(spark, small).valid(P.TRANSACTIONS))
    scan_line = [line for line in text.split("\n") if "FileScan" in line][0]
    assert "inválido" not in scan_line


def test_gold_has_no_python_evaluation(spark, small):
    text = plan_text(Q.transactions_enriched(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_landing_scan_is_pruned(spark, small):
    df = Q.raw_transactions(spark, small).select("transaction_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "amount" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_reports_read_only_the_feeds_that_they_show(spark, small):
    assert plan_text(Q.daily_transaction_summary(spark, small)).count("FileScan") == 1
    assert "user_landing" not in plan_text(Q.fact_transactions(spark, small))
    assert "merchant_landing" not in plan_text(Q.dim_user(spark, small))


def test_rows_are_dealt_by_key_before_they_are_sorted(spark, small):
    text = plan_text(MedallionPlan(spark, small).current(P.TRANSACTIONS))
    before_shuffle = text.split("hashpartitioning(transaction_id")[1]
    assert "Sort " not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_transactions_are_shuffled_by_user_without_merchant_columns(spark, small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(Q.transactions_enriched(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # A plan names the last step first.
    assert text.index("hashpartitioning(merchant_id") < text.index("hashpartitioning(user_id")


def test_point_in_time_risk_cleans_transactions_once(spark, small):
    assert "txn_landing" not in plan_text(Q.point_in_time_risk(spark, small))      # all branches read stored rows
