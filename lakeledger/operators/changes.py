"""Change envelopes and typing.

Every raw row becomes an UPSERT change: the feeds carry no deletes.  The
sequence is the ingestion time and the content hash is the SHA-256 of the raw
record, so equal raw content always gives an equal hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.cleaning import clean_string
from lakeledger.payments import Feed

UPSERT = "UPSERT"


def change_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows plus ``_cdc_operation``, ``_sequence_ts`` and ``_record_hash``."""
    return raw.select(
        *feed.columns,
        F.lit(UPSERT).alias("_cdc_operation"),
        F.col("_ingested_at").alias("_sequence_ts"),
        F.sha2(F.col("_raw_record"), 256).alias("_record_hash"),
        "_rescued_data", "_raw_record", "_source_file", "_ingested_at", "_load_date",
    )


def typed_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Clean, then type the business fields; audit columns kept.

    Cleaning (trim and placeholder tokens) runs once per field in its own
    projection; the typing projection reads the cleaned value several times
    (date layouts, amount forms), and Catalyst keeps the two projections
    apart instead of repeating the cleaning for every use.  Both stay in one
    generated stage.
    """
    tail = ("_cdc_operation", "_sequence_ts", "_record_hash", "_raw_record",
            "_source_file", "_ingested_at", "_load_date")
    cleaned = changes.select(*[clean_string(c).alias(c) for c in feed.columns], *tail)
    typed = feed.typing()
    return cleaned.select(
        *[typed[c].alias(c) for c in feed.typed_columns],
        "_cdc_operation", "_sequence_ts", "_record_hash", "_raw_record",
        "_source_file", "_ingested_at", "_load_date",
    )
