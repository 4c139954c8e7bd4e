"""Which fields the feeds have carried, since when, and which file brought each first."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.sources.tables import AppendTable

SIGHTINGS = "source_file string, landed_at timestamp, field_name string, field_type string"


def fields_seen(landing: DataFrame, delimiter: str = "|") -> DataFrame:
    """The fields of every landing file: the keys of JSON objects with the types of
    their values, or the names in the header line of delimited text."""
    if "record_json" in landing.columns:
        keys = landing.select("source_file", "landed_at", F.explode(
            F.from_json("record_json", "map<string,variant>")).alias("field_name", "value"))
        spark_type = F.schema_of_variant("value")
        kind = (F.when(spark_type.isNull() | (spark_type == "VOID"), "null").when(spark_type == "STRING", "string")
                .when(spark_type == "BOOLEAN", "boolean").when(spark_type.startswith("OBJECT"), "object")
                .when(spark_type.startswith("ARRAY"), "array").otherwise("number"))
        found = keys.select("source_file", "landed_at", "field_name", kind.alias("field_type"))
    else:
        names = F.explode(F.split("line", re.escape(delimiter), -1)).alias("field_name")
        found = landing.filter("line_no = 0").select("source_file", "landed_at", names,
                                                     F.lit("string").alias("field_type"))
    return found.withColumn("landed_at", F.col("landed_at").cast("timestamp")).distinct()


def extend_history(history: AppendTable, landing: DataFrame, delimiter: str = "|") -> None:
    """Add the fields of files that the history doesn't know yet; nothing is ever removed."""
    batches = history.committed_batches()
    if batches:
        known = history.read().select("source_file").distinct()
        landing = landing.join(known, "source_file", "left_anti")
    history.write_batch(fields_seen(landing, delimiter), f"{len(batches):012d}")


def schema_history(history: AppendTable, columns: Sequence[str]) -> DataFrame:
    """One row per field and type: whether it is one of the feed's ``columns``, the
    first file with it, and when it came first and last."""
    first = F.min(F.struct("landed_at", "source_file"))
    return (history.read().groupBy("field_name", "field_type")
            .agg(first.alias("first"), F.max("landed_at").alias("last_landed_at"),
                 F.count_distinct("source_file").alias("files"))
            .select("field_name", "field_type", F.col("field_name").isin(list(columns)).alias("in_schema"),
                    F.col("first.source_file").alias("first_file"), F.col("first.landed_at").alias("first_landed_at"),
                    "last_landed_at", "files"))
