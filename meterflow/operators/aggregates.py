"""Running counts and event-time window aggregates.

All aggregates are algebraic (count, sum/count for means), so Spark combines
them map-side before the shuffle: a hot metric name or device costs one
partial row per task, not one row per reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.filters import since

# The cutoff instant of the count-since job, in epoch milliseconds.
DEFAULT_CUTOFF_MS = 1465376157017


def count_all(df: DataFrame) -> DataFrame:
    """One row, ``total``: every message counts, malformed ones too."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """``keys..., total``: messages per key; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))


def count_since(df: DataFrame, instant: int | dt.datetime = DEFAULT_CUTOFF_MS, by: str = "name") -> DataFrame:
    """Readings per ``by`` with event time at or after ``instant``."""
    return count_by(since(df, instant), by)


def _windowed(df: DataFrame, size: str, slide: str | None, watermark: str | None, time: str):
    if watermark:
        df = df.withWatermark(time, watermark)
    w = F.window(F.col(time), size, slide) if slide else F.window(F.col(time), size)
    return df, w


def window_avg(
    df: DataFrame,
    size: str = "10 seconds",
    *,
    by: list[str] | str | None = "name",
    watermark: str | None = None,
    time: str = "time",
    value: str = "score",
    with_count: str | None = None,
    with_last: str | None = None,
) -> DataFrame:
    """Mean ``value`` per epoch-aligned tumbling window (and per ``by`` keys).

    Columns: ``by..., start, end, score_avg`` (plus ``with_count``, the number
    of readings, and ``with_last``, the latest event time, when named).
    Readings with a null time fall in no window; null scores are ignored and
    an all-null window has a null mean.
    """
    keys = [by] if isinstance(by, str) else list(by or [])
    df, w = _windowed(df, size, None, watermark, time)
    aggs = [F.avg(value).alias("score_avg")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias(with_count))
    if with_last:
        aggs.append(F.max(F.col(time)).alias(with_last))
    out = df.groupBy(w.alias("window"), *keys).agg(*aggs)
    tail = ([with_count] if with_count else []) + ["score_avg"] + ([with_last] if with_last else [])
    return out.select(*keys, F.col("window.start").alias("start"), F.col("window.end").alias("end"), *tail)


def window_count(
    df: DataFrame,
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    *,
    by: list[str] | str | None = "name",
    watermark: str | None = None,
    time: str = "time",
    counted: str = "name",
) -> DataFrame:
    """``by..., start, end, c_count`` per sliding window.

    ``c_count`` counts non-null ``counted`` values, so a null-name group shows 0.
    """
    keys = [by] if isinstance(by, str) else list(by or [])
    df, w = _windowed(df, size, slide, watermark, time)
    out = df.groupBy(w.alias("window"), *keys).agg(F.count(F.col(counted)).alias("c_count"))
    return out.select(*keys, F.col("window.start").alias("start"), F.col("window.end").alias("end"), "c_count")
