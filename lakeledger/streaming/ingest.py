"""Incremental ingestion of one landing feed into its raw table.

The file source's checkpoint remembers which landing files were committed,
so a run reads only new files; each micro-batch is written idempotently
under its batch id, so a run that crashes mid-way and is started again adds
every file's rows exactly once.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.payments import Feed
from lakeledger.sources import landing as L
from lakeledger.sources.descriptors import FeedDescriptor
from lakeledger.sources.tables import AppendTable
from lakeledger.streaming.event_log import COMPLETED, log_progress
from lakeledger.streaming.medallion import raw_projection
from lakeledger.streaming.upsert import PlannedStop, drop_stream_partitions, run_foreach_batch


def ingest_raw(spark: SparkSession, feed: Feed, landing_path: str, raw_table: AppendTable,
               checkpoint: str, descriptor: FeedDescriptor | None = None,
               max_files_per_trigger: int | None = None, max_batches: int | None = None,
               events: AppendTable | None = None) -> int:
    """Append the rows of all new landing files to the raw table.

    Returns the number of micro-batches committed by this run.
    ``max_batches`` ends the run early, as a crash between batches would.
    Every batch that adds rows leaves an event in the log ``events``, which
    ``monitoring.ingest_batches`` reads: its rows and files, the newest load date,
    the rows that were still to come, and how long it took.
    """
    run_id = str(uuid.uuid4())
    expected = 0
    if events is not None:
        landed = L.read_landing_files(spark, landing_path, feed.landing_table)
        expected = raw_projection(feed, landed, descriptor).count()
    stream = drop_stream_partitions(
        L.stream_landing(spark, landing_path, feed.landing_table, max_files_per_trigger),
        L.LANDING_SCHEMAS[feed.landing_table].fieldNames())
    done = {"n": 0}

    def apply(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and done["n"] >= max_batches:
            raise PlannedStop()
        start = time.monotonic()
        raw_table.write_batch(raw_projection(feed, batch, descriptor), f"{batch_id:012d}")
        done["n"] += 1
        if events is not None:
            record(batch_id, start)

    def record(batch_id: int, start: float) -> None:
        added = spark.read.parquet(raw_table.batch_path(f"{batch_id:012d}")).agg(
            F.count("*").alias("rows"), F.count_distinct("_source_file").alias("files"),
            F.max("_load_date").alias("newest")).first()
        if added["rows"]:
            metrics = {"num_output_rows": added["rows"], "files": added["files"], "newest": str(added["newest"]),
                       "backlog_rows": max(expected - raw_table.read().count(), 0),
                       "duration_ms": round(1000 * (time.monotonic() - start))}
            log_progress(events, [(feed.raw_table, COMPLETED, {"metrics": metrics})], run_id,
                         f"{feed.name}-{batch_id:012d}")

    run_foreach_batch(stream, apply, checkpoint)
    return done["n"]


def reload_load_dates(raw_table: AppendTable, feed: Feed, landing: DataFrame,
                      first: dt.date | None = None, last: dt.date | None = None,
                      descriptor: FeedDescriptor | None = None) -> DataFrame:
    """Read the files of some load dates again and replace these dates in the raw table.

    ``first`` and ``last`` are both included; by default they are the first and last
    day of the calendar month of the latest load date.  Other dates keep their files,
    and readers see either the old or the new rows of all the dates.  Returns a row
    per load date of the table: _load_date, rows, files, reloaded.
    """
    if first is None or last is None:
        month = raw_table.read().agg(F.trunc(F.max("_load_date"), "month").alias("first")).select(
            "first", F.last_day("first").alias("last")).first()
        first, last = first or month["first"], last or month["last"]
    landed = F.col("landed_at").cast("timestamp").cast("date")
    raw_table.replace(raw_projection(feed, landing.filter(landed.between(F.lit(first), F.lit(last))), descriptor),
                      first, last)
    return raw_table.read().groupBy("_load_date").agg(
        F.count("*").alias("rows"), F.count_distinct("_source_file").alias("files")).select(
        "*", F.col("_load_date").between(F.lit(first), F.lit(last)).alias("reloaded"))
