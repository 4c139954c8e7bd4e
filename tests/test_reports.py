"""Report edge cases on small hand-made inputs."""

import datetime as dt

from lakeledger.operators import reports

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
PROCESSED = "event_date date, layer string, flow_name string, flow_status string, " \
            "input_records long, processed_records long"
REJECTED = "event_date date, layer string, source_name string, target_table string, " \
           "rejection_reason string, rejected_records long"


def test_rates_fill_missing_sides_with_zero(spark):
    processed = spark.createDataFrame([(D1, "Silver", "silver.t", "COMPLETED", 10, 10),
                                       (D1, "Gold", "gold.t", "COMPLETED", 0, 0)], PROCESSED)
    rejected = spark.createDataFrame([(D1, "Silver", "transactions", "silver.transactions", "x", 4),
                                      (D2, "Silver", "users", "silver.users", "y", 3)], REJECTED)
    rates = {(r.event_date, r.layer): (r.processed_records, r.rejected_records, r.rejection_rate)
             for r in reports.rejection_rate_by_layer(reports.combined(processed, rejected)).collect()}
    assert rates == {(D1, "Silver"): (10, 4, 0.4), (D1, "Gold"): (0, 0, 0.0),
                     (D2, "Silver"): (0, 3, 0.0)}
    stacked = reports.observability_summary(reports.combined(processed, rejected)).collect()
    assert len(stacked) == 4 and all(r.rejection_rate == 0.0 for r in stacked)
    overall = reports.overall_rejection_rate(
        reports.rejection_rate_by_layer(reports.combined(processed, rejected))).first()[0]
    assert overall == 7 / 10


def test_empty_inputs(spark):
    rates = spark.createDataFrame([], "event_date date, layer string, processed_records long, "
                                      "rejected_records long, rejection_rate double")
    assert reports.overall_rejection_rate(rates).first()[0] is None
    zero = spark.createDataFrame([(D1, "Gold", 0, 0, 0.0)], rates.schema)
    assert reports.overall_rejection_rate(zero).first()[0] == 0.0
    rejected = spark.createDataFrame([], REJECTED)
    assert reports.total_rejected(rejected).first()[0] is None


def test_filtered_report_and_value_counts(spark):
    by_layer = spark.createDataFrame([(D1, "Bronze", 5), (D2, "Silver", 7), (D2, "Gold", 1)],
                                     "event_date date, layer string, processed_records long")
    got = reports.filtered_layer_report(by_layer, D2, D2, ["Silver", "Gold"]).collect()
    assert sorted(r.layer for r in got) == ["Gold", "Silver"]
    assert reports.filtered_layer_report(by_layer, D1, D1, ["Gold"]).count() == 0
    values = {(r.filter_name, r.filter_value): r.matching_rows
              for r in reports.report_filter_values(by_layer, D2, None, ["Silver"]).collect()}
    assert values == {("event_date", "2024-01-01"): 0, ("event_date", "2024-01-02"): 1,
                      ("layer", "Bronze"): 0, ("layer", "Silver"): 1, ("layer", "Gold"): 1}
