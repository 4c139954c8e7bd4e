"""Edge cases of the cleaning, measure and masking functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lakeledger.functions import measures as M


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("risk,status,rev,score", [
    (None, "aprobado", False, 25), ("bajo", "rechazado", False, 40),
    ("alto", "rechazado", True, 100), ("medio", "pendiente", True, 50)])
def test_risk_score(spark, risk, status, rev, score):
    df = spark.createDataFrame([(risk, status, rev)], "r string, s string, v boolean")
    assert df.select(M.risk_score(F.col("r"), F.col("s"), F.col("v"))).first()[0] == score


def test_calendar_iso_week_pairs_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date")
    row = df.select(*[c.alias(n) for n, c in M.calendar_columns(F.col("d")).items()]).first()
    assert (row.date_key, row.year, row.quarter, row.month, row.week_of_year,
            row.day_of_month) == (20241230, 2024, 4, 12, 1, 30)
