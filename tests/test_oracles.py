"""Every query with reference SQL agrees with DuckDB running that SQL."""

import pytest

from lakeledger.plans import queries as Q
from lakeledger.plans.reference_sql import ORACLES
from tests.compare import diff, duck

JSON_COLUMNS = ("_rescued_data", "metrics_json", "data_quality_json", "expectations_json",
                "details")


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.fixture(scope="module")
def duck_small(small):
    return duck(small)


# Queries of the library's query module; streaming jobs are checked where they run.
LIBRARY_QUERIES = sorted(name for name in ORACLES if hasattr(Q, name))


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    problem = diff(getattr(Q, name)(spark, odd), duck_odd, ORACLES[name], JSON_COLUMNS)
    assert not problem, problem
