"""Data-quality reports: processed and rejected counts, rates, dashboards.

Processed counts are lifetime row counts of the pipeline tables, stamped
with a report date (``as_of``, today by default), while rejected counts are
dated by the load date of the quarantined rows; so rejects of other days get
a rate of zero, as in the original dashboards.  All inputs are DataFrames:
the same report runs over stored tables or over a freshly built plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.quarantine import REASON_SEPARATOR
from lakeledger.payments import TRANSACTIONS, Feed

GOLD_TABLE = "gold.transactions_enriched"
COMPLETED = "COMPLETED"
SILVER = "Silver"


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def processed_records_by_layer(tables: Mapping[str, tuple[str, DataFrame]],
                               as_of: dt.date | str | None = None) -> DataFrame:
    """One row per table: its lifetime row count, stamped with the report date.

    ``tables`` maps a table name to (layer, DataFrame).  Each count is a
    global aggregate (one row even for an empty table) and the counts are
    unioned, so the whole report is one job.
    """
    parts = []
    for name, (layer, df) in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
            _as_of(as_of).alias("event_date"), F.lit(layer).alias("layer"),
            F.lit(name).alias("flow_name"), F.lit(COMPLETED).alias("flow_status"),
            F.col("n").alias("input_records"), F.col("n").alias("processed_records")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_records(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per load date, source, target and whole joined reason."""
    return (quarantine.groupBy(F.col("load_date").alias("event_date"), "source_name",
                               "target_table", "rejection_reason")
            .agg(F.count(F.lit(1)).alias("rejected_records"))
            .select("event_date", F.lit(SILVER).alias("layer"), "source_name",
                    "target_table", "rejection_reason", "rejected_records"))


def feed_report_rows(feed: Feed, validated: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Processed and rejected counts of one feed from one pass over its changes.

    Rows with a ``flow_name`` count what a table holds: the raw table all rows,
    the table of valid changes the rows that pass every rule, the current table
    one row per accepted key, and the enriched table one per transaction.  Rows
    with a ``source_name`` count the rejected changes per load date and reason.
    """
    ok = F.col("is_valid")
    counts = (validated.groupBy("is_valid", F.when(ok, F.col(feed.key)).alias("key"),
                                F.when(~ok, F.col("_load_date")).alias("load_date"),
                                F.when(~ok, F.array_join("quality_errors", REASON_SEPARATOR)).alias("reason"))
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("is_valid", "load_date", "reason")
              .agg(F.sum("n").alias("n"), F.count("key").alias("keys")))
    nothing = validated.sparkSession.range(1).select(F.lit(True).alias("is_valid"), F.lit(0).alias("n"),
                                                     F.lit(0).alias("keys"))
    tables = [("Bronze", feed.raw_table, F.col("n")),
              ("Bronze", feed.valid_table, F.when(ok, F.col("n")).otherwise(0)),
              (SILVER, feed.current_table, F.col("keys"))]
    if feed is TRANSACTIONS:
        tables.append(("Gold", GOLD_TABLE, F.col("keys")))

    def entry(date, layer, flow, source, target, reason, processed, rejected) -> Column:
        values = {"event_date": date, "layer": F.lit(layer), "flow_name": flow, "source_name": source,
                  "target_table": target, "rejection_reason": reason}
        return F.struct(*[v.cast("date" if k == "event_date" else "string").alias(k)
                          for k, v in values.items()],
                        processed.cast("bigint").alias("processed_records"),
                        rejected.cast("bigint").alias("rejected_records"))

    none = F.lit(None)
    held = [entry(_as_of(as_of), layer, F.lit(name), none, none, none, n, F.lit(0))
            for layer, name, n in tables]
    refused = entry(F.col("load_date"), SILVER, none, F.lit(feed.name), F.lit(feed.current_table),
                    F.col("reason"), F.lit(0), F.col("n"))
    rows = counts.unionByName(nothing, allowMissingColumns=True).select(
        F.explode(F.when(ok, F.array(*held)).otherwise(F.array(*held, refused))).alias("r"))
    return (rows.select("r.*")
            .groupBy("event_date", "layer", "flow_name", "source_name", "target_table", "rejection_reason")
            .agg(F.sum("processed_records").alias("processed_records"),
                 F.sum("rejected_records").alias("rejected_records")))


def processed_rows(report_rows: DataFrame) -> DataFrame:
    """The processed-records report, one row per table, out of the combined rows."""
    n = F.col("processed_records")
    return (report_rows.filter(F.col("flow_name").isNotNull())
            .select("event_date", "layer", "flow_name", F.lit(COMPLETED).alias("flow_status"),
                    n.alias("input_records"), n.alias("processed_records")))


def combined(processed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Stored processed and rejected reports as one set of combined rows."""
    return processed.unionByName(rejected, allowMissingColumns=True)


def _sum(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)


def rejection_rate_by_layer(report_rows: DataFrame) -> DataFrame:
    """Processed and rejected records per date and layer; a missing side is 0."""
    rejected, processed = F.col("rejected_records"), F.col("processed_records")
    rate = F.when(processed == 0, F.lit(0.0)).otherwise(
        rejected.cast("double") / processed.cast("double"))
    return (report_rows.groupBy("event_date", "layer")
            .agg(_sum("processed_records"), _sum("rejected_records"))
            .withColumn("rejection_rate", rate))


def observability_summary(report_rows: DataFrame) -> DataFrame:
    """Processed sums and rejected sums stacked, without merging equal dates and layers."""
    return (report_rows.groupBy("event_date", "layer", F.col("flow_name").isNull().alias("_refused"))
            .agg(_sum("processed_records"), _sum("rejected_records"))
            .select("event_date", "layer", "processed_records", "rejected_records",
                    F.lit(0.0).alias("rejection_rate")))


def object_counts(report_rows: DataFrame) -> DataFrame:
    """(object_name, total) row counts of the three monitoring views."""
    totals = report_rows.agg(
        F.count("flow_name").alias("v_processed_records_by_layer"),
        F.count_if(F.col("flow_name").isNull()).alias("v_rejected_records"),
        F.count_distinct(F.struct("event_date", "layer")).alias("v_rejection_rate_by_layer"))
    return totals.unpivot([], totals.columns, "object_name", "total")


def processed_by_layer(processed: DataFrame) -> DataFrame:
    return (processed.groupBy("event_date", "layer")
            .agg(F.sum("processed_records").cast("bigint").alias("processed_records")))


def rejected_by_source(rejected: DataFrame) -> DataFrame:
    return (rejected.groupBy("source_name", "rejection_reason")
            .agg(F.sum("rejected_records").cast("bigint").alias("rejected_records")))


def rejection_rate_trend(rates: DataFrame) -> DataFrame:
    return rates.groupBy("layer", "event_date").agg(
        F.avg("rejection_rate").alias("rejection_rate"))


def processed_by_flow(processed: DataFrame) -> DataFrame:
    return (processed.groupBy("layer", "flow_name")
            .agg(F.sum("processed_records").cast("bigint").alias("processed_records")))


def overall_rejection_rate(rates: DataFrame) -> DataFrame:
    """Σ rejected ÷ Σ processed; 0 when nothing was processed, null on no rows."""
    rej = F.sum("rejected_records")
    proc = F.sum("processed_records")
    rate = F.when(proc.isNull(), F.lit(None).cast("double")).when(proc == 0, F.lit(0.0)) \
        .otherwise(rej.cast("double") / proc.cast("double"))
    return rates.agg(rate.alias("overall_rejection_rate"))


def total_rejected(rejected: DataFrame) -> DataFrame:
    return rejected.agg(F.sum("rejected_records").cast("bigint").alias("total_rejected"))


def total_processed(processed: DataFrame) -> DataFrame:
    return processed.agg(F.sum("processed_records").cast("bigint").alias("total_processed"))


def filtered_layer_report(by_layer: DataFrame, date_from: dt.date | str | None,
                          date_to: dt.date | str | None,
                          layers: Iterable[str]) -> DataFrame:
    """Dashboard filter: a date range (inclusive; today where unset) and a set of layers."""
    layers = list(layers)
    if not layers:
        raise ValueError("layers must name at least one layer")
    return by_layer.filter(F.col("event_date").between(_as_of(date_from), _as_of(date_to))
                           & F.col("layer").isin(layers))


def report_filter_values(processed: DataFrame, date_from: dt.date | str | None = None,
                         date_to: dt.date | str | None = None,
                         layers: Iterable[str] | None = None) -> DataFrame:
    """Pick lists of the date and layer filters with the report rows behind each value.

    A row counts for a value when it passes the other filter, so a filter never
    hides its own values; a value without matching rows stays, with 0.
    """
    in_range = F.lit(True)
    if date_from is not None:
        in_range = in_range & (F.col("event_date") >= F.lit(str(date_from)).cast("date"))
    if date_to is not None:
        in_range = in_range & (F.col("event_date") <= F.lit(str(date_to)).cast("date"))
    in_layers = F.lit(True) if layers is None else F.col("layer").isin(list(layers))
    values = F.array(*[F.struct(F.lit(name).alias("filter_name"),
                                F.col(name).cast("string").alias("filter_value"), other.alias("matches"))
                       for name, other in (("event_date", in_layers), ("layer", in_range))])
    return (processed.select(F.explode(values).alias("v")).select("v.*")
            .groupBy("filter_name", "filter_value").agg(F.count_if("matches").alias("matching_rows")))


def rejected_report(rejected: DataFrame) -> DataFrame:
    """Rejected rows per date, layer, source and reason, in report order."""
    return (rejected.groupBy("event_date", "layer", "source_name", "rejection_reason")
            .agg(F.sum("rejected_records").cast("bigint").alias("rejected_records"))
            .orderBy("event_date", "layer", "source_name"))


def rejection_rate_report(rates: DataFrame) -> DataFrame:
    return rates.orderBy("event_date", "layer")


def quality_rule_failures(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per rule message, source and load date.

    Messages are exploded in place; each message counts once per row.
    """
    return (quarantine.select("source_name", "load_date",
                              F.explode(F.array_distinct("quality_errors")).alias("rule"))
            .groupBy("source_name", "load_date", "rule")
            .agg(F.count(F.lit(1)).alias("rejected_rows")))


def file_quality(validated_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Share of each landing file's change rows that fail validation."""
    parts = []
    for name, df in validated_by_source.items():
        parts.append(
            df.groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.count(F.lit(1)).alias("change_rows"),
                 F.count_if(F.col("is_valid")).alias("valid_rows"),
                 F.count_if(~F.col("is_valid")).alias("invalid_rows"))
            .select(F.lit(name).alias("source_name"), "source_file", "change_rows",
                    "valid_rows", "invalid_rows",
                    (F.col("invalid_rows").cast("double") / F.col("change_rows").cast("double"))
                    .alias("invalid_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
