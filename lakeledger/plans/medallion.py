"""The payments medallion as one lazily built DataFrame graph.

``MedallionPlan`` wires the operators from the landing tables to the gold
table and the star schema.  Each stage is a method returning a DataFrame; a
stage is built once and shared by every later stage, so Catalyst sees one
plan per query and prunes columns and pushes filters all the way to the
landing scan.  Nothing here triggers an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import payments as P
from lakeledger.operators import cdc, changes, enrich, quality, raw, star
from lakeledger.operators.quarantine import quarantine
from lakeledger.payments import Feed
from lakeledger.sources import landing
from lakeledger.sources.descriptors import FeedDescriptor, resolve_descriptors


class MedallionPlan:
    """All layers of the payments lakehouse over one folder of landing tables."""

    def __init__(self, spark: SparkSession, folder: str, use_descriptors: bool = True):
        self.spark = spark
        self.folder = folder
        self.use_descriptors = use_descriptors
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def _memo(self, stage: str, feed: Feed, build) -> DataFrame:
        key = (stage, feed.name)
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # -- configuration --------------------------------------------------
    @cached_property
    def descriptors(self) -> DataFrame:
        return landing.read_table(self.spark, self.folder, "feed_descriptors")

    @cached_property
    def _resolved(self) -> dict[str, FeedDescriptor]:
        """Every feed's effective descriptor, resolved in one small job.

        The descriptor list is configuration (a handful of rows), so the
        resolved rows are brought to the driver once per plan.
        """
        return {r.source_name: FeedDescriptor(**r.asDict())
                for r in resolve_descriptors(self.descriptors).collect()}

    def descriptor(self, feed: Feed) -> FeedDescriptor | None:
        """The feed's effective descriptor; a feed without an active one is an error."""
        if not self.use_descriptors:
            return None
        if feed.name not in self._resolved:
            raise LookupError(f"no active feed descriptor for source '{feed.name}'")
        return self._resolved[feed.name]

    def landing(self, feed: Feed) -> DataFrame:
        return landing.read_landing(self.spark, self.folder, feed.landing_table)

    # -- bronze -----------------------------------------------------------
    def raw(self, feed: Feed) -> DataFrame:
        def build():
            d = self.descriptor(feed)
            rows = self.landing(feed)
            if feed is P.TRANSACTIONS:
                return raw.raw_from_delimited_rows(rows, feed.columns)
            if feed is P.MERCHANTS:
                return raw.raw_from_json_records(rows, feed.columns)
            delimiter = (d.delimiter if d and d.delimiter else "|")
            return raw.raw_from_text_lines(rows, feed.columns, delimiter)
        return self._memo("raw", feed, build)

    def changes(self, feed: Feed) -> DataFrame:
        return self._memo("changes", feed, lambda: changes.change_records(self.raw(feed), feed))

    def typed(self, feed: Feed) -> DataFrame:
        return self._memo("typed", feed, lambda: changes.typed_changes(self.changes(feed), feed))

    def validated(self, feed: Feed) -> DataFrame:
        return self._memo("validated", feed, lambda: quality.validate(
            self.typed(feed), feed.typed_columns, feed.rules))

    def valid(self, feed: Feed) -> DataFrame:
        return self._memo("valid", feed, lambda: quality.valid_changes(
            self.validated(feed), feed.typed_columns))

    def invalid(self, feed: Feed) -> DataFrame:
        return self._memo("invalid", feed, lambda: quality.invalid_changes(
            self.validated(feed), feed.typed_columns))

    # -- silver -----------------------------------------------------------
    def current(self, feed: Feed) -> DataFrame:
        return self._memo("current", feed, lambda: cdc.current_state(
            self.valid(feed), feed.key, feed.typed_columns))

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine({f.name: (self.invalid(f), f.current_table) for f in P.FEEDS.values()})

    # -- gold -------------------------------------------------------------
    @cached_property
    def transactions_enriched(self) -> DataFrame:
        return enrich.enrich_transactions(
            self.current(P.TRANSACTIONS), self.current(P.MERCHANTS), self.current(P.USERS))

    def enriched_with(self, *feeds: Feed) -> DataFrame:
        """The enriched table for readers of columns from ``feeds`` and transactions only.

        The other feeds count as empty, so their landing tables are neither cleaned
        nor joined, and their columns are null.
        """
        return enrich.enrich_transactions(self.current(P.TRANSACTIONS), *[
            self.current(f) if f in feeds else self.current(f).filter(F.lit(False)) for f in (P.MERCHANTS, P.USERS)])

    # Whose attributes each star table shows.
    STAR_FEEDS = {"fact_transactions": (P.MERCHANTS,), "dim_merchant": (P.MERCHANTS,), "dim_user": (P.USERS,),
                  "dim_channel": (), "dim_date": ()}

    def star(self, table: str) -> DataFrame:
        return star.STAR_TABLES[table](self.enriched_with(*self.STAR_FEEDS[table]))

    # -- the tables a full run writes, by published name ------------------
    def written_tables(self) -> dict[str, DataFrame]:
        out: dict[str, DataFrame] = {}
        for f in P.FEEDS.values():
            out[f.raw_table] = self.raw(f)
        for f in P.FEEDS.values():
            out[f.changes_table] = self.changes(f)
        for f in P.FEEDS.values():
            out[f.valid_table] = self.valid(f)
            out[f.invalid_table] = self.invalid(f)
        for f in P.FEEDS.values():
            out[f.current_table] = self.current(f)
        out["silver.quarantine"] = self.quarantine
        out["gold.transactions_enriched"] = self.transactions_enriched
        return out
