"""Stretches of time: alert incidents, the hosts behind them, and silent devices.

Readings are reduced to one row per window or time bucket before anything is
put in order, so a metric or device that sends a third of all records costs as
little as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import checkpoint_base


def with_incident(alerts: DataFrame) -> DataFrame:
    """Window alerts (``name, start, end``, ...) plus ``incident``, the start of the first window of their incident.

    Alerts of one name belong together while each window ends where the next
    one starts.  A null name is a name of its own.
    """
    in_order = Window.partitionBy("name").orderBy("start")
    opens = F.when(~F.lag("end").over(in_order).eqNullSafe(F.col("start")), F.col("start"))
    return alerts.withColumn("_opens", opens).withColumn("incident", F.last("_opens", ignorenulls=True).over(in_order)).drop("_opens")


def incidents(alerts: DataFrame) -> DataFrame:
    """``name, start, end, windows, peak_avg, peak_start``: one row per run of touching window alerts.

    ``alerts`` has ``name, start, end, score_avg``.  Of equal peaks the earliest counts.
    """
    peak = F.max(F.struct("score_avg", -F.unix_micros("start"))).alias("peak")
    found = with_incident(alerts).groupBy("name", "incident").agg(F.max("end").alias("end"), F.count("*").alias("windows"), peak)
    return found.select(
        "name", F.col("incident").alias("start"), "end", "windows", F.col("peak.score_avg").alias("peak_avg"), F.timestamp_micros(-F.col("peak.col2")).alias("peak_start")
    )


def incident_hosts(readings: DataFrame, threshold: int = 30, size: str = "10 seconds") -> DataFrame:
    """``name, start, host, rank, readings, excess``: which hosts pushed an incident's mean over the threshold.

    A host's ``excess`` is the sum of ``score - threshold`` over its readings in
    the incident; hosts with none above 0 are left out, and equal ones share a
    rank.  The readings are decoded once: alerts and hosts both come from the
    sums per host and window.
    """
    checkpoint_base(readings.sparkSession)
    scored = readings.where("time is not null and score is not null")
    window = F.window("time", size)
    sums = scored.groupBy("name", F.col("tags.host").alias("host"), window.start.alias("start"), window.end.alias("end"))
    sums = sums.agg(F.sum("score").alias("total"), F.count("*").alias("readings")).checkpoint()
    means = sums.groupBy("name", "start", "end").agg((F.sum("total") / F.sum("readings")).alias("score_avg"))
    alerts = with_incident(means.where(F.col("score_avg") >= threshold)).select(F.col("name").alias("_name"), F.col("start").alias("_start"), "incident")
    inside = sums.join(alerts, F.col("name").eqNullSafe(F.col("_name")) & (F.col("start") == F.col("_start")))
    excess = (F.sum("total") - threshold * F.sum("readings")).alias("excess")
    hosts = inside.groupBy("name", F.col("incident").alias("start"), "host").agg(F.sum("readings").alias("readings"), excess).where("excess > 0")
    rank = F.rank().over(Window.partitionBy("name", "start").orderBy(F.desc("excess")))
    return hosts.select("name", "start", "host", rank.alias("rank"), "readings", "excess")


def silences(records: DataFrame, device: Column, gap_ms: int = 300_000) -> DataFrame:
    """``device_id, silent_from, silent_until, silent_ms``: stretches longer than ``gap_ms`` without a record of a device.

    ``records`` have a broker ``timestamp``; those with a null ``device`` belong
    to none, but like all others they show how far the topic reaches: a device
    silent until then has a null ``silent_until``.  No stretch longer than the
    gap lies within a time bucket as long as the gap, so the first and last
    record of each bucket are all that is needed.
    """
    checkpoint_base(records.sparkSession)
    at = F.unix_micros("timestamp")
    seen = records.groupBy(device.alias("device_id"), F.floor(at / (gap_ms * 1000)).alias("bucket")).agg(F.min(at).alias("first"), F.max(at).alias("last")).checkpoint()
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("bucket"))
    latest = seen.agg(F.max("last")).scalar()
    stretches = seen.where("device_id is not null").select("device_id", "last", following.alias("next"))
    length = F.coalesce("next", latest) - F.col("last")
    return stretches.where(length > gap_ms * 1000).select(
        "device_id", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"), F.floor(length / 1000).alias("silent_ms")
    )
