"""Raw layer: conform landing rows to the fixed all-text feed schema.

Business fields stay text exactly as they landed.  Content that does not fit
the schema (a wrong CSV field count, JSON keys outside the feed) is kept in
``_rescued_data`` instead of being dropped or evolving the table.  Audit
columns record the raw record, its file and its ingestion clock, which is
the landing time of the file, so reruns reproduce the same rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.json_text import mark_numbers, restore_numbers

RAW_AUDIT = ("_rescued_data", "_raw_record", "_source_file", "_ingested_at", "_load_date")


def raw_record(columns: Sequence[str]) -> Column:
    """Compact JSON object of the business fields; null fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def _audit(rescued: Column, columns: Sequence[str]) -> list[Column]:
    ingested = F.col("landed_at").cast("timestamp")
    return [
        rescued.alias("_rescued_data"),
        raw_record(columns).alias("_raw_record"),
        F.col("source_file").alias("_source_file"),
        ingested.alias("_ingested_at"),
        F.to_date(ingested).alias("_load_date"),
    ]


def raw_from_delimited_rows(landing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """CSV rows already split into fields; ``bad_record`` holds misfit lines."""
    rescued = F.when(
        F.col("bad_record").isNotNull(),
        F.to_json(F.struct(F.col("bad_record").alias("_corrupt_record"))),
    )
    return landing.select(*[F.col(c).cast("string") for c in columns], *_audit(rescued, columns))


def raw_from_json_records(landing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One JSON object per row, bound to the feed fields by exact key.

    A string value gives its text, any other value its JSON text with numbers as
    they are written.  All other keys, differently cased names included, are
    rescued with their typed values.
    """
    marked = mark_numbers(F.col("record_json"))
    rows = landing.select("*", F.from_json(marked, "map<string,string>").alias("_texts"),
                          F.from_json(marked, "map<string,variant>").alias("_obj"))
    obj = F.col("_obj")

    def field(name: str) -> Column:
        return restore_numbers(F.try_element_at("_texts", F.lit(name)))

    extras = F.map_filter(obj, lambda k, v: ~k.isin(list(columns)))
    rescued = (
        F.when(obj.isNull(), F.to_json(F.struct(F.col("record_json").alias("_corrupt_record"))))
        .when(F.size(extras) > 0, restore_numbers(F.to_json(extras)))
    )
    bound = rows.select("*", *[field(c).alias(c) for c in columns])
    return bound.select(*columns, *_audit(rescued, columns))


def raw_from_text_lines(landing: DataFrame, columns: Sequence[str], delimiter: str = "|") -> DataFrame:
    """Delimited text lines bound to fields by each file's own header line.

    Line 0 of a file names its columns; data lines follow that order.  The
    header of every file is joined back to its data lines on the file name:
    one small row per file, so adaptive execution broadcasts it when small
    and splits a hot file on the data side when large.  Lines whose
    header is missing have no known order and are rescued whole.
    """
    headers = (landing.filter(F.col("line_no") == 0)
               .groupBy("source_file").agg(F.max("line").alias("_header")))
    data = landing.filter(F.col("line_no") >= 1).join(headers, "source_file", "left")
    sep = re.escape(delimiter)
    names = F.split(F.col("_header"), sep, -1)
    fields = F.split(F.col("line"), sep, -1)
    split = data.select("*", names.alias("_names"), fields.alias("_fields"))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_names"), name).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))

    rescued = F.when(
        F.col("_names").isNull() | (F.size("_fields") != F.size("_names")),
        F.to_json(F.struct(F.col("line").alias("_corrupt_record"),
                           F.size("_names").alias("_expected_fields"),
                           F.size("_fields").alias("_found_fields"))),
    )
    bound = split.select("*", *[field(c).alias(c) for c in columns])
    return bound.select(*columns, *_audit(rescued, columns))
