"""Threshold filters and data-point projections over decoded readings.

Inputs are decoded readings (``time`` TIMESTAMP, ``name``, ``score``, ``tags``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def above(
    df: DataFrame,
    threshold: int = 50,
    tags: tuple[str, ...] = ("host", "rack"),
    prefix: str = "",
) -> DataFrame:
    """Readings with ``score > threshold`` as flat data points.

    Columns: ``metric, _value, _timestamp`` (event time in epoch milliseconds)
    and one column per tag, named ``prefix + tag``.  A null score never passes.
    """
    return df.where(F.col("score") > F.lit(threshold)).select(
        F.col("name").alias("metric"),
        F.col("score").alias("_value"),
        F.unix_millis(F.col("time")).alias("_timestamp"),
        *[F.col("tags")[t].alias(prefix + t) for t in tags],
    )


def to_points(df: DataFrame, low: int = 1, high: int = 100, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings with ``low < score < high`` (both strict) as time-series points.

    Columns: those named by ``keep``, ``metric, value, timestamp`` (whole epoch
    seconds, rounded down) and the nested ``tags``.
    """
    return df.where((F.col("score") > F.lit(low)) & (F.col("score") < F.lit(high))).select(
        *keep,
        F.col("name").alias("metric"),
        F.col("score").alias("value"),
        F.unix_seconds(F.col("time")).alias("timestamp"),
        F.col("tags"),
    )


def as_instant(instant: int | dt.datetime) -> F.Column:
    """A typed timestamp literal from epoch milliseconds or an aware datetime."""
    if isinstance(instant, dt.datetime):
        if instant.tzinfo is None:
            raise ValueError("instant must carry a time zone")
        ms = int(instant.timestamp() * 1000)
    else:
        ms = int(instant)
    return F.timestamp_millis(F.lit(ms))


def since(df: DataFrame, instant: int | dt.datetime) -> DataFrame:
    """Readings whose event time is at or after ``instant``; no upper bound."""
    return df.where(F.col("time") >= as_instant(instant))
