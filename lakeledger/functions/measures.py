"""Derived measures of the gold layer: risk score, calendar parts, channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base risk score per merchant risk level; any other value (or no merchant).
RISK_BASE = {"alto": 60, "medio": 35, "bajo": 15}
RISK_DEFAULT = 25
RISK_REJECTED = 25
RISK_REVERSAL = 15
RISK_CAP = 100

# Channel code -> (channel id, display name, channel group).
CHANNELS = {
    "web": (1, "Web", "Digital"),
    "app": (2, "App", "Digital"),
    "pos": (3, "POS", "Physical"),
}
UNKNOWN_CHANNEL = (0, "Unknown", "Unknown")


def risk_score(risk_level: Column, status: Column, is_reverse: Column) -> Column:
    """Base score by merchant risk, plus penalties, capped at 100."""
    base = None
    for level, score in RISK_BASE.items():
        cond = risk_level == level
        base = F.when(cond, F.lit(score)) if base is None else base.when(cond, F.lit(score))
    base = base.otherwise(F.lit(RISK_DEFAULT))
    rejected = F.when(status == "rechazado", F.lit(RISK_REJECTED)).otherwise(F.lit(0))
    reversal = F.when(is_reverse, F.lit(RISK_REVERSAL)).otherwise(F.lit(0))
    return F.least(base + rejected + reversal, F.lit(RISK_CAP)).cast("int")


def calendar_columns(date: Column) -> dict[str, Column]:
    """Calendar parts of a date; the ISO week is paired with the calendar year."""
    return {
        "date_key": F.date_format(date, "yyyyMMdd").cast("int"),
        "year": F.year(date).cast("int"),
        "quarter": F.quarter(date).cast("int"),
        "month": F.month(date).cast("int"),
        "week_of_year": F.weekofyear(date).cast("int"),
        "day_of_month": F.dayofmonth(date).cast("int"),
    }


def month_name(date: Column) -> Column:
    return F.date_format(date, "MMMM")


def _channel_lookup(channel: Column, pick: int, default) -> Column:
    out = None
    for code, values in CHANNELS.items():
        cond = channel == code
        out = F.when(cond, F.lit(values[pick])) if out is None else out.when(cond, F.lit(values[pick]))
    return out.otherwise(F.lit(default))


def channel_id(channel: Column) -> Column:
    return _channel_lookup(channel, 0, UNKNOWN_CHANNEL[0]).cast("int")


def channel_name(channel: Column) -> Column:
    return _channel_lookup(channel, 1, UNKNOWN_CHANNEL[1])


def channel_group(channel: Column) -> Column:
    return _channel_lookup(channel, 2, UNKNOWN_CHANNEL[2])


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
