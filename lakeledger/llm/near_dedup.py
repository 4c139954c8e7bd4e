"""Near-duplicate documents by word shingles.

Each document's set of shingles has a signature of b-bit min-hashes.  The
signature is split into chunks; by the pigeonhole principle two signatures
that differ in fewer than twice as many places as there are chunks have a chunk
with at most one difference.  So every chunk is filed once for each place left
out, and documents that share a filed key are compared on their full sets.

Identical word sequences are compared once.  Documents that share keys form
clusters, which are compared in tiles of bounded size.  In a cluster of many
tiles the first pass links each tile to a few members that all tiles have in
common; the second compares only members left apart with the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm.components import connected_components
from lakeledger.llm.storage import anchored, packed, placed, stored

MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33))


@dataclass(frozen=True)
class Similarity:
    """Documents are alike if 100 * shared shingles >= percent * all shingles of both."""

    words: int = 5
    percent: int = 80
    chunks: int = 8              # parts of the signature
    places: int = 6              # min-hashes in a part
    bits: int = 16               # kept of each min-hash
    tile: int = 800              # members compared at once
    tile_shingles: int = 4_000_000   # about as many shingles do they have at most
    common: int = 48             # members that all tiles of a cluster share


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers."""
    x = (x ^ (x >> MIX[2])) * MIX[0]
    x = (x ^ (x >> MIX[2])) * MIX[1]
    return x ^ (x >> MIX[2])


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; shorter texts are one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        total = _mixed(total + hashes[i:len(words) - run + 1 + i])
    return np.unique(total)


def signature(found: np.ndarray, like: Similarity) -> np.ndarray:
    """The b-bit min-hashes of a set, one row per chunk."""
    count = like.chunks * like.places
    seeds = _mixed(np.arange(1, count + 1, dtype=np.uint64))[:, None]
    lows = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        part = (found[start:start + 4096] ^ seeds) * MIX[0]
        np.minimum(lows, part.min(axis=1), out=lows)
    return (_mixed(lows) & np.uint64((1 << like.bits) - 1)).reshape(like.chunks, like.places)


def chunk_keys(signed: np.ndarray) -> np.ndarray:
    """For each chunk and each place in it, a key of the other places."""
    chunks, places = signed.shape
    own = _mixed((signed << np.uint64(16)) + np.arange(1, signed.size + 1, dtype=np.uint64)
                 .reshape(signed.shape))
    left_out = own.sum(axis=1, keepdims=True) - own
    where = np.arange(signed.size, dtype=np.uint64).reshape(signed.shape)
    return _mixed(left_out + _mixed(where + np.uint64(977))).reshape(-1).view(np.int64)


def _signed(texts: DataFrame, like: Similarity) -> DataFrame:
    schema = T.StructType([texts.schema["place"], texts.schema["doc_id"],
                           T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()),
                           T.StructField("keys", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(2):
                words = words_of(text.as_py())
                found = shingles(words, like.words)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                keys.append(chunk_keys(signature(found, like)) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=schema.fieldNames())

    return texts.select("place", "doc_id", "text").mapInArrow(run, schema)


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    renumbered = np.cumsum(common) - 1
    owner, column = owner[common[column]], renumbered[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), min(4096, int(common.sum()) - start)), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def _linker(like: Similarity):
    def link(tile: pd.DataFrame) -> pd.DataFrame:
        """Ties the members that links connect to the first of them."""
        tile = tile.drop_duplicates("digest")
        digests = tile["digest"].to_numpy()
        sets = [shingles(words_of(t), like.words) for t in tile["text"]]
        size = np.array([len(s) for s in sets])
        shared = shared_shingles(sets)
        alike = 100 * shared >= like.percent * (size[:, None] + size[None, :] - shared)
        left, links = np.ones(len(sets), bool), []
        while left.any():
            first = int(np.argmax(left))
            left[first], todo = False, [first]
            while todo:
                found = np.flatnonzero(alike[todo].any(axis=0) & left)
                left[found] = False
                links += [(digests[first], digests[i]) for i in found]
                todo = found.tolist()
        return pd.DataFrame(links, columns=["a", "b"])
    return link


def _in_tiles(members: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Links within each (cluster, tile) of ``members``."""
    return (members.join(texts, "digest").groupBy("cluster", "tile")
            .applyInPandas(_linker(like), "a binary, b binary"))


def find_links(rows: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Links (a, b) of digests that connect all documents which are alike."""
    keyed = (rows.filter("n_shingles > 0").groupBy("digest")
             .agg(F.any_value("keys").alias("keys"), F.any_value("n_shingles").cast("int").alias("size"))
             .select("digest", "size", F.explode("keys").alias("key")))
    keyed = stored(keyed, "near-keys")
    shared = (keyed.groupBy("key").agg(F.min("digest").alias("cluster"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    members = stored(keyed.join(shared, "key").select("cluster", "digest", "size").distinct(), "near-clusters")
    needed = (rows.join(members.select("digest").distinct(), "digest", "left_semi")
              .groupBy("digest").agg(F.min("place").alias("place")))
    texts = stored(texts.join(needed, "place").select("digest", "text"), "near-texts")

    # Tiles hold few members where these are long, so their memory is bounded.
    needed_tiles = F.ceil(F.greatest(F.count("*") / like.tile, F.sum("size") / like.tile_shingles))
    sizes = members.groupBy("cluster").agg(needed_tiles.alias("tiles"))
    sized = members.join(sizes, "cluster")
    draw = F.pmod(F.xxhash64("digest"), F.col("tiles") * like.tile)
    everywhere = (F.col("tiles") > 1) & (draw < like.common)
    first = sized.withColumn("tile", F.explode(
        F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
        .otherwise(F.array(F.pmod(draw, F.col("tiles"))))))
    links = stored(_in_tiles(first.select("cluster", "tile", "digest"), texts, like), "near-links")

    large = sized.filter("tiles > 1")
    if large.isEmpty():
        return links
    known = connected_components(links)
    parts = stored(large.join(known, large.digest == known.node, "left")
                   .select("cluster", "digest", "size", "tiles",
                           F.coalesce("component", "digest").alias("component")), "near-parts")
    counts = parts.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    parts = parts.join(main, "cluster")
    apart = parts.filter("component != main")
    rounds = apart.groupBy("cluster").agg(needed_tiles.alias("groups"))
    parts, apart = parts.join(rounds, "cluster"), apart.join(rounds, "cluster")
    # Every tile of all members meets every group of those left apart.
    spot = lambda by, n: F.pmod(F.xxhash64("digest", F.lit(by)), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one = parts.withColumn("t", spot(1, "tiles")).withColumn("g", every("groups"))
    two = apart.withColumn("g", spot(2, "groups")).withColumn("t", every("tiles"))
    both = one.select("cluster", "t", "g", "digest").unionByName(two.select("cluster", "t", "g", "digest"))
    second = both.distinct().select("cluster", F.struct("t", "g").alias("tile"), "digest")
    return links.unionByName(stored(_in_tiles(second, texts, like), "near-links"))


def find_near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs``: place, doc_id, n_shingles, component_id, stays.

    A document's set holds its distinct runs of ``like.words`` words, or all its
    words if it has fewer.  Alike documents, and those connected through others,
    form a component, named by its smallest doc_id; the first row with that id
    stays.  Null texts and texts without words have empty sets and are alone.  A
    null doc_id counts as the largest.  Other columns play no part.  A pair just
    at the limit is missed with a chance of about one in a hundred thousand.
    """
    texts = placed(docs.select("doc_id", "text"))
    rows = stored(_signed(texts, like), "near-rows")
    components = connected_components(find_links(rows, texts, like))
    rows = rows.drop("keys").join(components, rows.digest == components.node, "left")
    rows = rows.withColumn("group", F.coalesce("component", "digest")).select(
        "place", "doc_id", "n_shingles", "group")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")).alias("first")
    groups = rows.filter("n_shingles > 0").groupBy("group").agg(first)
    alone = F.col("first").isNull()
    return (rows.join(groups, ["group"], "left")
            .withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")))
            .select("place", "doc_id", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    (alone | (F.col("place") == F.col("first.place"))).alias("stays")))


def drop_near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each component; all columns stay."""
    docs = anchored(docs)
    copies = find_near_copies(docs, like).filter("NOT stays").select("place")
    return packed(docs).join(copies, "place", "left_anti").select("body.*")
