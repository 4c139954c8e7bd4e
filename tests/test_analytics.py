"""Queries without a SQL statement, checked by brute force or by bounds."""

import math

import pytest
from pyspark.sql import functions as F

from lakeledger.operators import analytics, chains
from lakeledger.plans import queries as Q

SCHEMA = "transaction_id string, reference_id string, is_reverse boolean"


def walk(rows):
    """Plain-Python chain walk, the definition of a chain root."""
    nodes = {t: (ref, rev) for t, ref, rev in rows}
    out = {}
    for t, ref, rev in rows:
        if not rev:
            continue
        path, x, depth = [t], ref, 1
        while True:
            if x is None or x not in nodes:
                out[t] = (x, depth, "missing")
                break
            if x in path:
                out[t] = (x, depth, "cycle")
                break
            if not nodes[x][1]:
                out[t] = (x, depth, "original")
                break
            path.append(x)
            x, depth = nodes[x][0], depth + 1
    return out


def test_chain_roots_on_made_up_chains(spark):
    rows = [("o1", None, False), ("r1", "o1", True), ("r2", "r1", True), ("r3", "r2", True),
            ("c1", "c2", True), ("c2", "c1", True), ("s1", "s1", True), ("m1", "zz", True),
            ("m2", None, True)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.transaction_id: (r.root_id, r.depth, r.end)
           for r in chains.reversal_chain_roots(df).collect()}
    assert got == walk(rows)
    assert got["r3"] == ("o1", 3, "original") and got["c1"] == ("c1", 2, "cycle")


def test_chain_roots_on_current_transactions(spark, odd):
    current = Q.current_transactions(spark, odd).select("transaction_id", "reference_id",
                                                         "is_reverse")
    rows = [tuple(r) for r in current.collect()]
    got = {r.transaction_id: (r.root_id, r.depth, r.end)
           for r in Q.reversal_chain_roots(spark, odd).collect()}
    assert got == walk(rows)


def test_approx_distinct_within_bounds(spark, odd):
    enriched = Q.transactions_enriched(spark, odd)
    exact = {(r.merchant_id, r.year, r.month): r.n for r in enriched.groupBy(
        "merchant_id", "year", "month").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {(r.merchant_id, r.year, r.month): r.users_estimate
           for r in analytics.approx_distinct_users_by_merchant_month(enriched).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - v) <= 0.15 * v + 2 for k, v in exact.items())


def test_quantiles_are_observed_amounts_near_target_rank(spark, small):
    fact = Q.fact_transactions(spark, small).filter(F.col("status") == "aprobado")
    amounts = {}
    for r in fact.select("currency", "amount").collect():
        amounts.setdefault(r.currency, []).append(r.amount)
    for r in Q.amount_quantiles_by_currency(spark, small).collect():
        values = sorted(amounts[r.currency])
        n = len(values)
        assert r.transactions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("k", [1, 3])
def test_top_merchants_ranks(spark, small, k):
    top = Q.top_merchants_by_amount(spark, small, k=k).collect()
    groups = {}
    for r in top:
        groups.setdefault((r.year, r.month, r.currency), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= k
        assert all(a.approved_amount >= b.approved_amount for a, b in zip(rows, rows[1:]))


def test_long_chains_and_long_cycles_return_every_row(spark):
    links = (spark.range(20_000).selectExpr("concat('T', id) transaction_id",
                                            "concat('T', id + 1) reference_id", "true is_reverse")
             .union(spark.createDataFrame([("T20000", None, False)], SCHEMA))
             .union(spark.createDataFrame([(f"C{i}", f"C{i + 1 if i < 49 else 20}", True)
                                           for i in range(50)], SCHEMA)))
    found = {r.transaction_id: (r.root_id, r.depth, r.end)
             for r in chains.reversal_chain_roots(links).collect()}
    expected = {f"T{i}": ("T20000", 20_000 - i, "original") for i in range(20_000)}
    expected |= {f"C{i}": (f"C{max(i, 20)}", max(20 - i, 0) + 30, "cycle") for i in range(50)}
    assert found == expected
