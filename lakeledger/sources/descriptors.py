"""Feed descriptors: which landing folder, format and options a feed uses.

The descriptor list may hold several rows per feed; only active rows count
and the first active one (smallest ``position``) wins.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DESCRIPTOR_COLUMNS = ("position", "source_name", "source_path", "file_format", "delimiter",
                      "header", "multiline", "schema_location", "checkpoint_path",
                      "partition_by", "target_table")


@dataclass(frozen=True)
class FeedDescriptor:
    position: int
    source_name: str
    source_path: str
    file_format: str
    delimiter: str | None
    header: bool
    multiline: bool
    schema_location: str
    checkpoint_path: str
    partition_by: str | None
    target_table: str

    @classmethod
    def from_json(cls, text: str) -> FeedDescriptor:
        """Build a descriptor from a JSON object with the descriptor fields."""
        data = json.loads(text)
        return cls(**{k: data.get(k) for k in DESCRIPTOR_COLUMNS})


def resolve_descriptors(descriptors: DataFrame) -> DataFrame:
    """Effective settings of every feed that has an active descriptor.

    ``text`` is read as CSV for the users feed; unset header means true,
    unset multiline false, and CSV without a delimiter uses a comma.
    """
    first = (
        descriptors.filter(F.col("active"))
        .groupBy("source_name")
        .agg(F.min_by(F.struct(*DESCRIPTOR_COLUMNS), F.col("position")).alias("d"))
        .select("d.*")
    )
    fmt = (F.when((F.col("file_format") == "text") & (F.col("source_name") == "users"), F.lit("csv"))
           .otherwise(F.col("file_format")))
    return first.select(
        "position", "source_name", "source_path",
        fmt.alias("file_format"),
        F.when((fmt == "csv") & F.col("delimiter").isNull(), F.lit(","))
        .otherwise(F.col("delimiter")).alias("delimiter"),
        F.coalesce("header", F.lit(True)).alias("header"),
        F.coalesce("multiline", F.lit(False)).alias("multiline"),
        "schema_location", "checkpoint_path", "partition_by", "target_table",
    )


def descriptor_for(descriptors: DataFrame, source_name: str) -> FeedDescriptor:
    """The effective descriptor of one feed; an error names a feed without one.

    The descriptor list is configuration (a handful of rows), so bringing one
    resolved row to the driver is bounded.
    """
    rows = resolve_descriptors(descriptors).filter(F.col("source_name") == source_name).collect()
    if not rows:
        raise LookupError(f"no active feed descriptor for source '{source_name}'")
    return FeedDescriptor(**rows[0].asDict())


def read_descriptors(spark: SparkSession, path: str) -> DataFrame:
    """Read a descriptor table stored as Parquet."""
    return spark.read.parquet(path)
