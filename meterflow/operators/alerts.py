"""Threshold alerts on window aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.alerts import alert_json, alert_text
from meterflow.session import checkpoint_base


def alerts(agg: DataFrame, min_avg: float = 30, *, form: str = "text") -> DataFrame:
    """Windows whose mean is at least ``min_avg`` as alert records.

    ``agg`` has ``name, start, end, score_avg``.  Output:
    ``key`` (the name), ``window_start, window_end, score_avg`` and ``value``,
    the alert text -- ``{start, end, name, score_avg}`` in UTC when ``form`` is
    ``"text"``, a JSON object when it is ``"json"``.
    """
    render = {"text": alert_text, "json": alert_json}.get(form)
    if render is None:
        raise ValueError(f"unknown alert form {form!r}")
    return agg.where(F.col("score_avg") >= F.lit(min_avg)).select(
        F.col("name").alias("key"),
        F.col("start").alias("window_start"),
        F.col("end").alias("window_end"),
        F.col("score_avg"),
        render("start", "end", "name", "score_avg").alias("value"),
    )


def kafka_records(alerts_df: DataFrame) -> DataFrame:
    """The ``(key, value)`` shape the Kafka sink takes."""
    return alerts_df.select("key", "value")


def bursts(agg: DataFrame, min_count: int = 2) -> DataFrame:
    """Sliding-count rows with ``c_count >= min_count``."""
    return agg.where(F.col("c_count") >= F.lit(min_count))


def closed_windows(agg: DataFrame, delay_ms: int = 5000, last: str = "last_time") -> DataFrame:
    """Batch form of append output: keep windows that the final watermark has closed.

    ``agg`` carries each window's latest event time in ``last`` (see
    ``window_avg(with_last=...)``).  The final watermark is the largest of
    them minus ``delay_ms``; a window is closed when its end is at or before
    it.  The aggregate -- one row per window, small next to the readings -- is
    checkpointed so that the watermark and the filter both read it and the
    readings are decoded once.  ``last`` is dropped from the result.
    """
    checkpoint_base(agg.sparkSession)
    agg = agg.checkpoint()
    mark = agg.select(F.timestamp_micros(F.max(F.unix_micros(F.col(last))) - F.lit(delay_ms * 1000))).scalar()
    return agg.where(F.col("end") <= mark).drop(last)
