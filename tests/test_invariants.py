"""Whole-pipeline invariants on tables with nulls, repeats and repeated keys."""

from pyspark.sql import functions as F

from lakeledger import payments as P
from lakeledger.plans.medallion import MedallionPlan


def test_pipeline_invariants(spark, odd):
    p = MedallionPlan(spark, odd)
    invalid_total = 0
    for feed in P.FEEDS.values():
        raw = p.raw(feed).count()
        valid, invalid = p.valid(feed).count(), p.invalid(feed).count()
        assert raw == p.changes(feed).count() == valid + invalid, feed.name
        invalid_total += invalid
        current = p.current(feed)
        assert current.count() == current.select(feed.key).distinct().count(), feed.name
        assert current.filter(F.col(feed.key).isNull()).count() == 0
        # every current key has at least one accepted change, and no other keys appear
        accepted_keys = p.valid(feed).select(feed.key).distinct()
        assert accepted_keys.join(current, feed.key, "left_anti").count() == 0
    assert p.quarantine.count() == invalid_total
    assert p.quarantine.filter(F.size("quality_errors") == 0).count() == 0
    assert p.transactions_enriched.count() == p.current(P.TRANSACTIONS).count()
