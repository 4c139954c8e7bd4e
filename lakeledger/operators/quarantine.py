"""Dead-letter table: rejected changes of every feed with readable reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARANTINE_COLUMNS = ("source_name", "target_table", "rejection_reason", "quality_errors",
                      "processed_at", "raw_record", "source_file", "load_date")
REASON_SEPARATOR = "; "


def quarantine_rows(invalid: DataFrame, source_name: str, target_table: str) -> DataFrame:
    """One feed's invalid changes in the common quarantine layout."""
    return invalid.select(
        F.lit(source_name).alias("source_name"),
        F.lit(target_table).alias("target_table"),
        F.array_join("quality_errors", REASON_SEPARATOR).alias("rejection_reason"),
        "quality_errors",
        F.col("_processed_at").alias("processed_at"),
        F.col("_raw_record").alias("raw_record"),
        F.col("_source_file").alias("source_file"),
        F.col("_load_date").alias("load_date"),
    )


def quarantine(invalid_by_source: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union of the reject streams of all feeds (no shuffle, repeats kept).

    ``invalid_by_source`` maps a source name to its invalid changes and the
    table the rows were meant for.
    """
    parts = [quarantine_rows(df, name, target) for name, (df, target) in invalid_by_source.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
