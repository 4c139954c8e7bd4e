"""Publish the gold table and the star schema as new table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import star
from lakeledger.sources.tables import SnapshotTable


def publish_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``; return that version."""
    table = SnapshotTable(spark, path)
    version = (table.latest_version() or 0) + 1
    table.publish(df, version)
    return table.read(version)


def refresh_star_schema(spark: SparkSession, enriched: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild the fact table and the four dimensions and publish each whole.

    The enriched table is published first and every star table is computed
    from that stored version, so the five tables describe the same data.
    Readers keep seeing the previous versions until each new one commits.
    Returns (table_name, rows) of the new versions.
    """
    gold = publish_snapshot(spark, enriched, f"{warehouse}/gold/transactions_enriched")
    parts = []
    for name, build in star.STAR_TABLES.items():
        stored = publish_snapshot(spark, build(gold), f"{warehouse}/star/{name}")
        parts.append(stored.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
