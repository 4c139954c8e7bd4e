"""Published tables on any Hadoop-compatible file system, without MERGE.

Two layouts cover every table of the pipeline:

* :class:`AppendTable` - an append-only table written by streaming
  micro-batches.  Each batch lands in its own ``batch=<id>`` folder and a
  replayed batch overwrites exactly that folder, so a batch is applied once
  however often Spark replays it after a failure.  Rows can be divided further
  by a date column, and chosen dates or whole batches can be replaced at once.
* :class:`SnapshotTable` - a keyed or derived table published as whole
  versions ``version=<n>``.  A version counts once Spark's job commit has
  written its ``_SUCCESS`` marker; readers always see the newest committed
  version, never a partial write, and older versions stay readable while a
  new one is written.

File-system calls go through Hadoop's ``FileSystem`` API of the session, so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.functions.digests import shuffle_packed

SUCCESS_MARKER = "_SUCCESS"
# Raw records, hashes and ids make up most of a table; zstd stores them in far less
# room than Parquet's default codec.
COMPRESSION = "zstd"


class FileSystem:
    """Minimal listing, existence checks and clean-up through the JVM Hadoop API."""

    made: set[str] = set()       # folders that this process has written first

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def note_new(self, path: str) -> None:
        """Remember a folder that is about to be written for the first time."""
        if not self.exists(path):
            self.made.add(path)

    def remove_own(self, paths: Iterable[str]) -> list[str]:
        """Delete those folders that this process made; return the others, which are
        left to whoever runs the warehouse."""
        left = []
        for path in paths:
            if any(path == made or path.startswith(f"{made}/") for made in self.made):
                self._fs(path).delete(self._path(path), True)
            elif self.exists(path):
                left.append(path)
        return left

    def parents_of(self, pattern: str) -> list[str]:
        """Names of the folders whose child matches a glob pattern, found in one call."""
        found = self._fs(pattern).globStatus(self._path(pattern)) or []
        return sorted(status.getPath().getParent().getName() for status in found)

    def child_dirs(self, path: str, prefix: str) -> list[str]:
        """Names of the sub-folders of ``path`` whose names start with ``prefix``."""
        if not self.exists(path):
            return []
        out = []
        for status in self._fs(path).listStatus(self._path(path)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                out.append(name)
        return sorted(out)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class AppendTable:
    """Append-only table made of idempotent per-batch folders.

    With ``divide_by``, a date column, every batch is divided into a folder per
    date, so a filter on it reads only the dates that it names.
    """

    PARTITION = "batch"
    REPLACEMENT = "replacement-"
    _COVERED = "batch string, first date, last date"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 divide_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.divide_by = divide_by

    def batch_path(self, batch: str) -> str:
        return f"{self.path}/{self.PARTITION}={batch}"

    def write_batch(self, df: DataFrame, batch: str) -> None:
        """Write (or rewrite, on replay) the rows of one batch."""
        FileSystem(self.spark).note_new(self.batch_path(batch))
        writer = df.write
        if self.divide_by:
            # Rows of a date go to one file, or to several if they are many.
            writer = df.hint("rebalance", self.divide_by).write.partitionBy(self.divide_by)
        (writer.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(self.batch_path(batch), compression=COMPRESSION))

    def committed_batches(self) -> list[str]:
        names = FileSystem(self.spark).parents_of(f"{self.path}/{self.PARTITION}=*/{SUCCESS_MARKER}")
        return [n.split("=", 1)[1] for n in names]

    def replace(self, rows: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> list[str]:
        """Put ``rows`` in the place of all stored rows, at once for every reader.

        With ``first`` and ``last`` only the rows of these dates, both included, are
        replaced.  A replacement that was stopped has no effect and can be started
        again.  Returns the folders that no reader needs any longer.
        """
        dated = first is not None
        if dated:
            rows = rows.filter(F.col(self.divide_by).between(F.lit(first), F.lit(last)))
        covered = self.committed_batches()
        tried = FileSystem(self.spark).child_dirs(f"{self.path}/replaced", self.REPLACEMENT)
        name = f"{self.REPLACEMENT}{len(tried) + 1:06d}"
        (self.spark.createDataFrame([(b, first, last) for b in covered], self._COVERED)
         .coalesce(1).write.parquet(f"{self.path}/replaced/{name}"))
        self.write_batch(rows, name)
        return [] if dated else [self.batch_path(b) for b in covered]

    def _replaced(self, batches: list[str]) -> tuple[set[str], dict[tuple, list[str]]]:
        """Batches replaced as a whole, and by range of dates those replaced in part."""
        paths = [f"{self.path}/replaced/{b}" for b in batches if b.startswith(self.REPLACEMENT)]
        whole: set[str] = set()
        parts: dict[tuple, list[str]] = {}
        for row in self.spark.read.schema(self._COVERED).parquet(*paths).collect() if paths else []:
            if row["first"] is None:
                whole.add(row["batch"])
            else:
                parts.setdefault((row["first"], row["last"]), []).append(row["batch"])
        return whole, parts

    def read(self, after: str = "", until: str | None = None) -> DataFrame:
        """All rows, or those of the batches whose names follow ``after``, up to ``until``."""
        batches = [b for b in self.committed_batches() if b > after and (until is None or b <= until)]
        whole, parts = self._replaced(batches)
        batches = [b for b in batches if b not in whole]
        if not batches:
            if self.schema is None:
                raise FileNotFoundError(f"table {self.path} has no committed batch")
            return _empty(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(T.StructType(
                list(self.schema.fields) + [T.StructField(self.PARTITION, T.StringType())]))
        rows = reader.parquet(*[self.batch_path(b) for b in batches])
        for (first, last), covered in parts.items():
            replaced = F.col(self.PARTITION).isin(covered) & F.col(self.divide_by).between(F.lit(first), F.lit(last))
            rows = rows.filter(~F.coalesce(replaced, F.lit(False)))
        return rows.select(*self.schema.names) if self.schema is not None else rows.drop(self.PARTITION)


class SnapshotTable:
    """Table published as whole, immutable versions."""

    PARTITION = "version"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def version_path(self, version: int) -> str:
        return f"{self.path}/{self.PARTITION}={version:012d}"

    def committed_versions(self) -> list[int]:
        names = FileSystem(self.spark).parents_of(f"{self.path}/{self.PARTITION}=*/{SUCCESS_MARKER}")
        return [int(n.split("=", 1)[1]) for n in names]

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self.committed_versions() if before is None or v < before]
        return max(versions) if versions else None

    def publish(self, df: DataFrame, version: int) -> None:
        """Write a complete new version; it becomes visible at job commit."""
        FileSystem(self.spark).note_new(self.version_path(version))
        df.write.mode("overwrite").parquet(self.version_path(version), compression=COMPRESSION)

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            if self.schema is None:
                raise FileNotFoundError(f"table {self.path} has no committed version")
            return _empty(self.spark, self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(v))


class BucketedTable:
    """Keyed table split into hash buckets, versioned per bucket.

    Rows live under ``data/version=<v>/bucket=<b>``; a version's manifest
    (``manifest/version=<v>``, committed by Spark's ``_SUCCESS`` marker)
    names, for every bucket, the version folder that holds it.  A new version
    rewrites only the buckets it changes and points at the previous folders
    for all others, so an update touching a few keys costs a few buckets, not
    the whole table.  Readers follow the newest committed manifest, so they
    never see a partial version.  The manifest has one row per bucket and is
    read on the driver (bounded by the bucket count).

    The manifest also keeps the number of buckets that the keys were dealt
    over.  ``buckets`` sets it for a new table; later versions keep the stored one.
    """

    BUCKET = "bucket"
    PARTS = 32                   # parts of a bucket that different tasks can write

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.buckets = buckets

    def _manifests(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/manifest", T.StructType([
            T.StructField(self.BUCKET, T.IntegerType()), T.StructField("version", T.LongType()),
            T.StructField("buckets", T.IntegerType())]))

    def bucket_count(self, version: int | None) -> int:
        """The number of buckets that the keys of ``version`` are dealt over."""
        stored = None if version is None else self._manifests().read(version).first()
        return stored["buckets"] if stored and stored["buckets"] else self.buckets

    def data_path(self, version: int) -> str:
        return f"{self.path}/data/version={version:012d}"

    def latest_version(self, before: int | None = None) -> int | None:
        return self._manifests().latest_version(before)

    def manifest(self, version: int | None = None) -> dict[int, int]:
        v = self.latest_version() if version is None else version
        if v is None:
            return {}
        return {r[self.BUCKET]: r["version"] for r in self._manifests().read(v).collect()}

    def read_buckets(self, manifest: dict[int, int], buckets=None) -> DataFrame:
        chosen = sorted(manifest if buckets is None else set(buckets) & set(manifest))
        if not chosen:
            if self.schema is None:
                raise FileNotFoundError(f"table {self.path} has no committed version")
            return _empty(self.spark, self.schema)
        paths = [f"{self.data_path(manifest[b])}/{self.BUCKET}={b}" for b in chosen]
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_buckets(self.manifest(version))

    def outdated(self) -> list[str]:
        """Folders of buckets and manifests that the newest version doesn't need."""
        fs, current = FileSystem(self.spark), self.manifest()
        needed = {f"{self.data_path(v)}/{self.BUCKET}={b}" for b, v in current.items()}
        data, manifests = f"{self.path}/data", self._manifests()
        held = [f"{data}/{v}/{b}" for v in fs.child_dirs(data, "version=")
                for b in fs.child_dirs(f"{data}/{v}", f"{self.BUCKET}=")]
        return ([path for path in held if path not in needed]
                + [manifests.version_path(v) for v in manifests.committed_versions()[:-1]])

    def dealt(self, rows: DataFrame, key: str, buckets: int) -> DataFrame:
        """``rows`` with their ``bucket``, shuffled by it and by ``_part``, a part of a bucket.

        All rows of a key are in one task, in which they can be ranked by bucket, part
        and key and then written, without a further shuffle or sort.
        """
        part = F.pmod(F.xxhash64(key), F.lit(buckets * self.PARTS)).cast("int")
        rows = rows.withColumn("_part", part).withColumn(self.BUCKET, F.col("_part") % buckets)
        return shuffle_packed(rows, "_part")

    def publish_buckets(self, rows: DataFrame, version: int, previous: dict[int, int],
                        buckets: int) -> None:
        """Write the rows of the touched buckets (column ``bucket``) as ``version``.

        ``previous`` names the folders of the buckets that stay as they are.  Rows come
        dealt by parts of buckets (``dealt``), so a bucket has few files.
        """
        fs, path = FileSystem(self.spark), self.data_path(version)
        fs.note_new(path)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(self.BUCKET)
         .parquet(path, compression=COMPRESSION))
        filled = [int(name.split("=", 1)[1]) for name in fs.child_dirs(path, f"{self.BUCKET}=")]
        entries = {**previous, **{b: version for b in filled}}
        manifest = self.spark.createDataFrame([(b, v, buckets) for b, v in sorted(entries.items())],
                                              f"{self.BUCKET} int, version long, buckets int")
        self._manifests().publish(manifest.coalesce(1), version)
