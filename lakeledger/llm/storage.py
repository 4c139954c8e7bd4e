"""Tables, intermediate tables in the cluster's shared folder, and row places."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that nothing else uses."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_new(df: DataFrame, label: str) -> str:
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table.

    Later steps read the files, so a lost executor costs a reread and never a
    recomputation, and row order or generated ids cannot change between reads.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_new(df, label))


def _place(df: DataFrame) -> Column:
    file = df.metadataColumn("_metadata")
    return F.struct(file["file_path"].alias("file"), file["row_index"].alias("row")).alias("place")


def _is_plain_read(df: DataFrame) -> bool:
    """Whether each row of ``df`` is one row of a scanned file: columns may be chosen
    or computed and rows filtered, but nothing repeats or combines them."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias") and node.deterministic():
        node = node.children().head()
    return node.getClass().getSimpleName() == "LogicalRelation"


def anchored(df: DataFrame) -> DataFrame:
    """A frame with the rows of ``df`` whose places are the same at every read, and no two alike.

    That is ``df`` itself if it only reads a table, else a copy in the shared folder.
    """
    if _is_plain_read(df):
        try:
            df.select(_place(df))
            return df
        except AnalysisException:                # a projection has dropped the file's metadata
            pass
    return stored(df, "input")


def placed(df: DataFrame) -> DataFrame:
    """``df`` with a column ``place``: the file and row number that hold each row.

    It tells repeated rows apart.  To match rows of two frames by place, make
    both from one ``anchored`` frame.
    """
    df = anchored(df)
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() != "place"], _place(df))


def packed(df: DataFrame) -> DataFrame:
    """The place of each row of an ``anchored`` frame, and all its columns as the
    struct ``body``, so that no column's name can clash."""
    return df.select(_place(df), F.struct("*").alias("body"))
