"""Latest version per key and change analysis on hand-made changes."""

import datetime as dt

from lakeledger.operators import cdc

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
SCHEMA = "k string, v string, _sequence_ts timestamp, _source_file string, _record_hash string"


def test_latest_by_key_ordering_and_nulls(spark):
    rows = [
        ("a", "old", T1, "f2", "h9"), ("a", "new", T2, "f1", "h1"),       # later time wins
        ("b", "x", T1, "f1", "h9"), ("b", "y", T1, "f2", "h1"),           # tie: greater file
        ("c", "x", T1, "f1", "h1"), ("c", "y", T1, "f1", "h2"),           # tie: greater hash
        ("d", "v", T1, "f1", "h1"), ("d", None, T2, "f1", "h1"),          # nulls overwrite
        ("e", "r", T1, "f1", "h1"), ("e", "r", T1, "f1", "h1"),           # repeats collapse
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: r.v for r in cdc.latest_by_key(df, "k").collect()}
    assert got == {"a": "new", "b": "y", "c": "y", "d": None, "e": "r"}


def test_superseded_and_change_feed(spark):
    rows = [("a", "s1", T1, "f1", "h1"), ("a", "s2", T2, "f2", "h2"), ("a", "s2", T2, "f2", "h2"),
            ("b", "s1", T1, "f1", "h1")]
    df = spark.createDataFrame(rows, SCHEMA)
    sup = cdc.superseded_changes(df, "k", "v").collect()
    assert [(r.k, r.v, r.winner_v, r.winner_source_file) for r in sup] == [("a", "s1", "s2", "f2")]

    before = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None)], "k string, v string")
    after = spark.createDataFrame([("a", "1"), ("b", "3"), ("c", None), ("d", "4")],
                                  "k string, v string")
    feed = {r.k: (r.change_type, r.v) for r in cdc.change_feed(before, after, "k").collect()}
    assert feed == {"b": ("update", "3"), "d": ("insert", "4")}


def test_redelivered(spark):
    rows = [("a", "x", T1, "f1", "h1"), ("a", "x", T2, "f2", "h1"), ("a", "y", T2, "f2", "h2"),
            (None, "z", T1, "f1", "h3"), (None, "z", T1, "f1", "h3")]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("_sequence_ts", "_ingested_at")
    got = {(r.k, r._record_hash): (r.deliveries, r.files)
           for r in cdc.redelivered_changes(df, "k").collect()}
    assert got == {("a", "h1"): (2, 2), (None, "h3"): (2, 1)}


def test_superseded_changes_are_shuffled_once(spark):
    df = spark.createDataFrame([("a", "s1", T1, "f1", "h1"), ("a", "s2", T2, None, "h2"), (None, "x", T1, "f1", "h1"),
                                (None, "y", T2, "f1", "h1")], SCHEMA)
    lost = cdc.superseded_changes(df, "k", "v")
    assert lost._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [(r.v, r.winner_v, r.winner_source_file) for r in lost.collect()] == [("s1", "s2", None)]
