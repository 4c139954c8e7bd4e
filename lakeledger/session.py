"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on: UTC so that dates derived from
# landing timestamps do not depend on the machine, AQE for runtime coalescing,
# skew splitting and size-checked broadcast joins.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lakeledger", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, published table versions and intermediate
    tables under it, so they survive the loss of any executor.  Where the
    setting is absent, a folder in the session's warehouse serves, which all
    executors share as well; the library never uses a machine's own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return root.rstrip("/")


def stored(df: DataFrame, label: str, divide_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and return what was written.

    With ``divide_by``, its last column, a filter on that column reads only the rows it names.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=divide_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
