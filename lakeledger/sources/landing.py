"""Landing tables: the feeds as the file reader hands them over.

* transactions: one row per data line of a comma CSV file, already split into
  the ten business fields, with the raw line in ``bad_record`` when its field
  count was wrong;
* merchants: one row per object of a multiline JSON array file, as text;
* users: one row per physical line of a pipe-delimited file, header included.

Each row carries its ``source_file`` and the ``landed_at`` time of the file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "transaction_id", "user_id", "merchant_id", "channel", "transaction_type", "amount",
        "currency", "transaction_date", "status", "reference_id", "source_file")]
    + [T.StructField("line_no", T.IntegerType()),
       T.StructField("landed_at", T.TimestampNTZType()),
       T.StructField("bad_record", T.StringType())]
)

MERCHANT_LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("record_json", T.StringType()),
])

USER_LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

FLOW_EVENTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("origin", T.StructType([
        T.StructField(c, T.StringType())
        for c in ("pipeline_id", "pipeline_name", "update_id", "flow_name", "cluster_id")])),
    T.StructField("details", T.StringType()),
])

LANDING_SCHEMAS = {
    "txn_landing": TXN_LANDING_SCHEMA,
    "merchant_landing": MERCHANT_LANDING_SCHEMA,
    "user_landing": USER_LANDING_SCHEMA,
}


def table_path(folder: str, table: str) -> str:
    """Location of a table stored as ``<folder>/<table>.parquet``."""
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def read_landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Batch read of a landing table with its fixed schema."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(table_path(folder, table))


def read_landing_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Batch read of a landing folder that is otherwise streamed."""
    schema = LANDING_SCHEMAS[table]
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_landing(spark: SparkSession, path: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental read of a landing folder: each run sees only new files."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
