import pytest

from lakeledger.plans import queries as Q
from lakeledger.sources import landing
from lakeledger.sources.descriptors import descriptor_for


def test_first_active_descriptor_wins(spark, small):
    got = {r.source_name: r for r in Q.resolve_feed_descriptor(spark, small).collect()}
    assert set(got) == {"transactions", "merchants", "users"}
    assert got["users"].file_format == "csv" and got["users"].delimiter == "|"
    assert got["merchants"].header is True and got["merchants"].multiline is True


def test_unknown_feed_is_an_error_naming_it(spark, small):
    descriptors = landing.read_table(spark, small, "feed_descriptors")
    with pytest.raises(LookupError, match="refunds"):
        descriptor_for(descriptors, "refunds")
