"""Audit queries against plain Python over the tables that they describe."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lakeledger import payments as P
from lakeledger.plans import queries as Q
from lakeledger.plans.medallion import MedallionPlan

SEQUENCE = ("_sequence_ts", "_source_file", "_record_hash")


@pytest.fixture(scope="module")
def plan(spark, odd):
    return MedallionPlan(spark, odd)


def result(df):
    return Counter(map(tuple, df.collect()))


def test_reconciliation(spark, odd, plan):
    expected = Counter()
    for feed in P.FEEDS.values():
        files = defaultdict(lambda: [0] * 5)
        accepted = Counter()
        for row in plan.validated(feed).select("is_valid", feed.key, *SEQUENCE).collect():
            files[row._source_file][0] += 1
            files[row._source_file][1] += not row.is_valid
            if row.is_valid:
                accepted[tuple(row[1:])] += 1
        last = {}
        for change in sorted(accepted):
            last[change[0]] = change
        for change, n in accepted.items():
            counts = files[change[2]]
            counts[2] += n - 1
            counts[4 if last[change[0]] == change else 3] += 1
        expected += Counter((feed.name, file, *counts, 0) for file, counts in files.items())
    assert result(Q.feed_reconciliation(spark, odd)) == expected


def test_values_outside_the_catalogues(spark, odd, plan):
    found = {}
    for feed in P.FEEDS.values():
        for row in plan.validated(feed).collect():
            for field, known in P.CATALOGUES[feed.name].items():
                if row[field] is not None and row[field] not in known:
                    found.setdefault((feed.name, field, row[field]), []).append(row)
    assert result(Q.uncatalogued_values(spark, odd)) == Counter(
        (*key, len(rows), len({r._source_file for r in rows}), min(r._ingested_at for r in rows),
         max(r._ingested_at for r in rows), sum(r.quality_errors == [f"{key[1]} fuera de catálogo"] for r in rows))
        for key, rows in found.items())


def test_user_versions(spark, odd, plan):
    changes = defaultdict(dict)
    for row in sorted(plan.valid(P.USERS).collect(), key=lambda r: tuple(r[c] for c in SEQUENCE)):
        changes[row.user_id][row._sequence_ts] = tuple(row[c] for c in P.USERS.typed_columns[1:])
    expected = []
    for user, times in changes.items():
        periods = []
        for time, state in times.items():
            if not periods or periods[-1][1] != state:
                periods.append((time, state))
        ends = [time for time, _ in periods[1:]] + [None]
        expected += [(user, n, *state, time, end, end is None)
                     for n, ((time, state), end) in enumerate(zip(periods, ends), 1)]
    history = Q.user_history(spark, odd)
    assert result(history) == Counter(expected)
    current = history.filter("is_current").select(*P.USERS.typed_columns)
    assert result(current) == result(plan.current(P.USERS).select(*P.USERS.typed_columns))


def test_refunds(spark, odd, plan):
    rows = {r.transaction_id: r for r in plan.current(P.TRANSACTIONS).collect()}
    refunds = defaultdict(list)
    for row in rows.values():
        if row.is_reverse and row.status == "aprobado" and row.reference_id in rows:
            refunds[row.reference_id].append(row)
    expected = Counter()
    for key, returned in refunds.items():
        row = rows[key]
        total = sum((r.amount for r in returned if r.currency == row.currency), Decimal("0.00"))
        paid = row.amount if row.status == "aprobado" else 0
        expected[key, row.merchant_id, row.currency, row.status, row.amount, len(returned), total,
                 sum(r.currency != row.currency for r in returned), max(total - paid, Decimal("0.00"))] += 1
    assert expected and result(Q.refund_audit(spark, odd)) == expected
