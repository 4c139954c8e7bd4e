"""Declarative quality rules and the valid / invalid split.

A rule is a message plus a predicate that is true when a row breaks it.  All
rules of a feed are evaluated in one projection; ``quality_errors`` lists the
messages of every broken rule in rule order and ``is_valid`` says whether the
list is empty.  Valid rows continue to the keyed upsert, invalid ones go to
the quarantine with their raw record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``broken()`` builds a boolean Column; null is read as "not broken"."""

    message: str
    broken: Callable[[], Column]


def matches(c: str, pattern: str) -> Column:
    """True when the column is non-null and matches the regular expression."""
    return F.coalesce(F.col(c).rlike(pattern), F.lit(False))


def one_of(c: str, values: Sequence[str]) -> Column:
    """True when the column is non-null and in the catalogue."""
    return F.coalesce(F.col(c).isin(list(values)), F.lit(False))


def quality_errors(rules: Sequence[Rule]) -> Column:
    """Array of the messages of all broken rules, in rule order."""
    flagged = [F.when(F.coalesce(r.broken(), F.lit(False)), F.lit(r.message)) for r in rules]
    return F.array_compact(F.array(*flagged))


# Audit columns of a change record after typing, in stored order.
CHANGE_AUDIT = ("_cdc_operation", "_sequence_ts", "_record_hash", "_raw_record",
                "_source_file", "_ingested_at", "_load_date")


def validate(typed: DataFrame, business: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """Attach ``quality_errors``, ``is_valid`` and ``_processed_at``.

    Rows are processed as they land, so the processing time is the ingestion
    time and the load date is its date; the result does not depend on when
    the job runs, which keeps reruns and restarts reproducible.
    """
    # The rule list is produced by a one-row generator.  A filter on the
    # outcome (valid or invalid rows) cannot be pushed below a generator, so
    # the rules are evaluated once per row, after the typing projection,
    # instead of being inlined into a scan filter and evaluated again.  The list is
    # computed before the generator, whose own arguments Spark doesn't compile.
    broken = typed.select("*", quality_errors(rules).alias("_broken"))
    checked = broken.select("*", F.explode(F.array("_broken")).alias("quality_errors"))
    return checked.select(
        *[F.col(c) for c in business],
        "quality_errors",
        (F.size("quality_errors") == 0).alias("is_valid"),
        F.col("_ingested_at").alias("_processed_at"),
        "_cdc_operation", "_sequence_ts", "_record_hash", "_raw_record",
        "_source_file", "_ingested_at",
        F.to_date("_ingested_at").alias("_load_date"),
    )


_SPLIT_TAIL = ("_cdc_operation", "_sequence_ts", "_record_hash")
_SPLIT_AUDIT = ("_source_file", "_ingested_at", "_processed_at", "_load_date")


def valid_changes(validated: DataFrame, business: Sequence[str]) -> DataFrame:
    """Rows that pass every rule, without the raw record."""
    return validated.filter(F.col("is_valid")).select(
        *business, "is_valid", "quality_errors", *_SPLIT_TAIL, *_SPLIT_AUDIT)


def invalid_changes(validated: DataFrame, business: Sequence[str]) -> DataFrame:
    """Rows that break at least one rule, with the raw record kept."""
    return validated.filter(~F.col("is_valid")).select(
        *business, "is_valid", "quality_errors", *_SPLIT_TAIL, "_raw_record", *_SPLIT_AUDIT)
