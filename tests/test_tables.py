"""Published tables: batches, dates that are replaced as a whole, and clean-up."""

import datetime as dt
from collections import Counter

import pytest

from lakeledger import payments as P
from lakeledger.session import stored
from lakeledger.sources import landing as L
from lakeledger.sources.tables import AppendTable, FileSystem
from lakeledger.streaming.ingest import raw_projection, reload_load_dates

DAYS = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "day date, n long")


def contents(table):
    return sorted((r.day, r.n) for r in table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), frame(spark, []).schema, divide_by="day")
    table.write_batch(frame(spark, [(d, 1) for d in DAYS]), "a")
    table.write_batch(frame(spark, [(DAYS[1], 2), (DAYS[2], 2)]), "b")
    return table


def test_chosen_dates_are_replaced_and_the_others_stay(spark, table):
    new = frame(spark, [(d, 9) for d in DAYS])
    table.replace(new, DAYS[1], DAYS[1])
    expected = [(DAYS[0], 1), (DAYS[1], 9), (DAYS[2], 1), (DAYS[2], 2)]
    assert contents(table) == expected
    table.replace(new, DAYS[1], DAYS[1])
    assert contents(table) == expected
    table.write_batch(frame(spark, [(DAYS[1], 3)]), "c")        # a later batch adds to a replaced date
    assert contents(table) == sorted([*expected, (DAYS[1], 3)])


def test_a_stopped_replacement_changes_nothing(spark, table):
    before = contents(table)
    broken = frame(spark, [(DAYS[1], 0)]).selectExpr("day", "1 div n AS n")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(broken, DAYS[1], DAYS[1])
    assert contents(table) == before
    table.replace(frame(spark, [(DAYS[1], 7)]), DAYS[0], DAYS[1])
    assert contents(table) == [(DAYS[1], 7), (DAYS[2], 1), (DAYS[2], 2)]


def test_batches_are_replaced_whole_and_only_own_folders_removed(spark, table):
    unused = table.replace(frame(spark, [(DAYS[0], 5)]))
    assert contents(table) == [(DAYS[0], 5)]
    FileSystem.made.discard(table.batch_path("b"))               # as if an earlier run had written it
    assert FileSystem(spark).remove_own(unused) == [table.batch_path("b")]
    assert not FileSystem(spark).exists(table.batch_path("a"))
    assert contents(table) == [(DAYS[0], 5)]


def test_a_date_filter_reads_only_its_folders(table):
    plan = table.read().filter("day = DATE'2024-02-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_reloaded_table_equals_one_reading(spark, odd, tmp_path):
    landing = L.read_landing(spark, odd, "txn_landing").filter("landed_at >= '2026-10-01'")
    once = raw_projection(P.TRANSACTIONS, landing, None)
    table = AppendTable(spark, str(tmp_path), once.schema, divide_by="_load_date")
    table.write_batch(once, "0")
    table.write_batch(once.filter("_load_date >= '2026-12-01'"), "1")
    for _ in range(2):
        report = reload_load_dates(table, P.TRANSACTIONS, landing, dt.date(2026, 12, 1), dt.date(2027, 1, 31))
        assert Counter(map(tuple, table.read().collect())) == Counter(map(tuple, once.collect()))
        assert sum(r["rows"] for r in report.collect()) == once.count()
        assert {r.reloaded for r in report.filter("_load_date < '2026-12-01'").collect()} == {False}


def test_a_divided_work_table_reads_only_the_rows_that_a_filter_names(spark):
    rows = stored(frame(spark, [(d, i) for i, d in enumerate(DAYS)]).select("day", "n"), "divided", "n")
    chosen = rows.filter("n = 1")
    assert [tuple(r) for r in chosen.collect()] == [(DAYS[1], 1)]
    assert "PartitionFilters: [isnotnull(n" in chosen._jdf.queryExecution().executedPlan().toString()
