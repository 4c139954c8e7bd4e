"""Alerts for transactions that stay pending too long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.session import stored
from lakeledger.sources.tables import AppendTable, SnapshotTable
from lakeledger.streaming.upsert import run_foreach_batch

PENDING = "pendiente"
CHANGE = (T.StructType().add("transaction_id", "string").add("_sequence_ts", "timestamp")
          .add("_source_file", "string").add("_record_hash", "string").add("status", "string"))
EVENT = (T.StructType().add("transaction_id", "string").add("pending_since", "timestamp")
         .add("alert_at", "timestamp").add("settled_at", "timestamp").add("settled_status", "string"))


def pending_periods(changes: DataFrame) -> DataFrame:
    """transaction_id, pending_since, settled_at and settled_status of every period in
    which a transaction was pending; the last two are null while it still is.

    Of several changes of a transaction at the same time the last counts.
    """
    moments = changes.groupBy("transaction_id", "_sequence_ts").agg(
        F.max_by("status", F.struct("_source_file", "_record_hash")).alias("status"))
    order = Window.partitionBy("transaction_id").orderBy("_sequence_ts")
    pending = F.coalesce(F.col("status") == PENDING, F.lit(False))
    turns = (moments.withColumn("pending", pending)
             .withColumn("before", F.coalesce(F.lag("pending").over(order), F.lit(False)))
             .filter("pending != before"))
    return turns.select(
        "transaction_id", F.col("_sequence_ts").alias("pending_since"), "pending",
        F.lead("_sequence_ts").over(order).alias("settled_at"),
        F.lead("status").over(order).alias("settled_status")).filter("pending").drop("pending")


class StalledTransactions:
    """Watches a stream of accepted changes that arrives in order of ``_sequence_ts``.

    That time is the only clock.  An alert is raised once it has passed ``max_days``
    after the start of a pending period, and the settlement is added when it comes.
    Changes of one time may be spread over several batches.

    What is kept between batches is small: the starts of open periods and the changes
    at the latest time, which later changes of the same time can still overrule.  It is
    published as a version per batch, after the batch's events, so a batch that is
    replayed raises no alert twice.
    """

    def __init__(self, spark: SparkSession, path: str, max_days: int = 7):
        self.max_days = max_days
        self.open = SnapshotTable(spark, f"{path}/open", CHANGE)
        self.events = AppendTable(spark, f"{path}/events", EVENT)

    def _alert_at(self) -> Column:
        wait = self.max_days * 24 * 3600 * 1_000_000
        return F.timestamp_micros(F.unix_micros("pending_since") + F.lit(wait))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Take in one batch; raises ``ValueError`` if it holds a change older than the clock."""
        latest = self.open.latest_version()
        if latest is not None and latest >= batch_id:
            return
        rows = changes.select(*CHANGE.names)
        # Times travel as numbers, which no time zone can shift on the way.
        time = F.unix_micros("_sequence_ts")
        first, clock = rows.agg(F.min(time), F.max(time)).first()
        if clock is None:
            return
        kept = self.open.read(latest)
        last = kept.agg(F.max(time)).first()[0]
        if last is not None and first < last:
            raise ValueError("changes must arrive in order of _sequence_ts")
        rows = kept.unionByName(rows)
        now, before = F.timestamp_micros(F.lit(clock)), F.timestamp_micros(F.lit(last))

        def is_new(moment: str) -> Column:
            return F.lit(True) if last is None else F.col(moment) >= before

        periods = stored(pending_periods(rows).withColumn("alert_at", self._alert_at()), "periods")
        late = periods.filter(F.col("alert_at") < F.coalesce("settled_at", now))
        alerts = late.filter(is_new("alert_at")).withColumns(
            {"settled_at": F.lit(None).cast("timestamp"), "settled_status": F.lit(None).cast("string")})
        settled = late.filter((F.col("settled_at") < now) & is_new("settled_at"))
        self.events.write_batch(alerts.unionByName(settled).select(*EVENT.names), f"{batch_id:012d}")

        unsettled = F.col("settled_at").isNull() | (F.col("settled_at") == now)
        starts = periods.filter((F.col("pending_since") < now) & unsettled).select(
            "transaction_id", F.col("pending_since").alias("_sequence_ts"), F.lit("").alias("_source_file"),
            F.lit("").alias("_record_hash"), F.lit(PENDING).alias("status"))
        self.open.publish(starts.unionByName(rows.filter(F.col("_sequence_ts") == now)), batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Take in everything that the stream has now, resuming from ``checkpoint``."""
        run_foreach_batch(stream, self.add, checkpoint)

    def report(self) -> DataFrame:
        """One row per alert, with the settlement if there is one."""
        at_clock = pending_periods(self.open.read()).withColumn("alert_at", self._alert_at()).filter(
            "settled_at > alert_at")
        return (self.events.read().unionByName(at_clock).groupBy("transaction_id", "pending_since", "alert_at")
                .agg(F.max("settled_at").alias("settled_at"), F.max("settled_status").alias("settled_status")))
