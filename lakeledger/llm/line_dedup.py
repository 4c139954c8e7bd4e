"""Removal of lines that many documents repeat, such as menus and licence notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.exact_dedup import LOWER, UPPER
from lakeledger.llm.storage import placed, stored

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines, n_dropped, kept_text.

    Texts are split at newlines; null and empty texts are one empty line.
    Lines whose key has at least ``min_chars`` characters and is found in at
    least ``min_documents`` documents are dropped everywhere, the others are
    joined again in their order.  Every row counts as a document, repeated
    rows too.  Other columns play no part; an empty table gives none.
    """
    texts = placed(docs.select("doc_id", "text"))
    rows = texts.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n", -1)).drop("text")
    keyed = (rows.select("place", F.posexplode("lines").alias("position", "line"))
             .withColumn("key", line_key(F.col("line")))
             .filter(F.length("key") >= min_chars)
             .select("place", "position", F.unhex(F.md5("key")).alias("digest")))
    keyed = stored(keyed, "line-keys")
    common = (keyed.groupBy("digest").agg(F.count_distinct("place").alias("documents"))
              .filter(F.col("documents") >= min_documents).select("digest"))
    # Stored, so that the join below can split the rows of a very common line.
    common = stored(common, "common-lines")
    dropped = (keyed.join(common, "digest").groupBy("place")
               .agg(F.collect_list("position").alias("dropped")))
    whole = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_except(whole, F.coalesce("dropped", F.array().cast("array<int>")))
    return (rows.join(dropped, "place", "left")
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
                    .alias("kept_text")))
