"""Operators over alert topic records: parsing, summaries, latest alert per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.alerts import parse_alert
from meterflow.functions.readings import payload


def parse_records(records: DataFrame) -> DataFrame:
    """``partition, offset, key, window_start, window_end, name, score_avg, parsed`` per record."""
    return records.select(
        "partition",
        "offset",
        payload("key").alias("key"),
        F.inline(F.array(parse_alert(payload("value")))),
    )


def counts_by_metric(parsed: DataFrame) -> DataFrame:
    """``name, records, windows, max_avg`` over parsed alerts."""
    return (
        parsed.where(F.col("parsed"))
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("window_start").alias("windows"),
            F.max("score_avg").alias("max_avg"),
        )
    )


def latest_alerts(records: DataFrame) -> DataFrame:
    """The latest alert per ``(name, window_start)``.

    The winner has the latest broker timestamp, then the higher partition, then
    the higher offset.  It is picked with a ``max`` over a struct that leads
    with those three, an algebraic aggregate Spark combines map-side, so a
    window alerted many times never gathers in one place.  Replaying records
    cannot change the winner.
    """
    return merge_latest(parsed_alerts(records)).drop("broker_ts")


def parsed_alerts(records: DataFrame) -> DataFrame:
    """Alert records that parse with a name and window: the rows an alert table merges."""
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_ts"),
        F.inline(F.array(parse_alert(payload("value")))),
    ).where(F.col("parsed") & F.col("name").isNotNull() & F.col("window_start").isNotNull())


def merge_latest(rows: DataFrame) -> DataFrame:
    """Latest row per ``(name, window_start)`` of parsed alert rows (see ``latest_alerts``)."""
    best = rows.groupBy("name", "window_start").agg(
        F.max(F.struct("broker_ts", "partition", "offset", "window_end", "score_avg")).alias("w")
    )
    return best.select(
        "name",
        "window_start",
        F.col("w.window_end").alias("window_end"),
        F.col("w.score_avg").alias("score_avg"),
        F.col("w.partition").alias("partition"),
        F.col("w.offset").alias("offset"),
        F.col("w.broker_ts").alias("broker_ts"),
    )


def repeated_alerts(records: DataFrame) -> DataFrame:
    """Windows alerted more than once: ``name, window_start, alerts, first_avg, last_avg``.

    Update-mode alerting publishes a window again whenever its mean changes;
    this lists those windows with the first and the last mean published (by
    broker time, then partition, then offset).  Exact repeated records count once.
    """
    rows = parsed_alerts(records).dropDuplicates(["partition", "offset"])
    order = F.struct("broker_ts", "partition", "offset", "score_avg")
    per_window = rows.groupBy("name", "window_start").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    )
    return per_window.where(F.col("alerts") > 1).select(
        "name",
        "window_start",
        "alerts",
        F.col("first.score_avg").alias("first_avg"),
        F.col("last.score_avg").alias("last_avg"),
    )
