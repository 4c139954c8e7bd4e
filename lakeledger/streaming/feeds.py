"""Append-only streams over change tables: quarantine and enrichment.

Both are stateless per row, so they use the file sink, whose commit log
gives exactly-once output across restarts without any extra bookkeeping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakeledger.operators.enrich import enrich_transactions
from lakeledger.operators.quarantine import quarantine_rows


def _drain(stream: DataFrame, sink: str, checkpoint: str) -> None:
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()


def run_quarantine_stream(invalid_streams: Mapping[str, tuple[DataFrame, str]], sink: str,
                          checkpoint: str) -> None:
    """One append stream over the reject streams of every feed.

    ``invalid_streams`` maps a source name to its streaming invalid changes
    and the table the rows were meant for.
    """
    parts = [quarantine_rows(df, name, target) for name, (df, target) in invalid_streams.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    _drain(out, sink, checkpoint)


def run_enrich_stream(valid_changes: DataFrame, merchants: DataFrame, users: DataFrame,
                      sink: str, checkpoint: str) -> None:
    """Enrich each accepted change against merchant and user state.

    A stream-static left join: the state tables are read when each
    micro-batch is planned; the output has one row per change.
    """
    _drain(enrich_transactions(valid_changes, merchants, users), sink, checkpoint)
