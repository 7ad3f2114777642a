"""Traffic and delivery audits over raw topic records and decoded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.readings import decode_readings, device_id, payload


def device_message_counts(records: DataFrame, bucket: str = "minute") -> DataFrame:
    """``device_id, minute, messages``: records per device key per broker-time bucket.

    Every record counts.  A null key, or one not four bytes long, is the null
    device.  A hot device costs one partial count per task before the shuffle.
    """
    return records.groupBy(
        device_id("key").alias("device_id"),
        F.date_trunc(bucket, F.col("timestamp")).alias("minute"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def ingest_lag(readings: DataFrame, bucket: str = "minute") -> DataFrame:
    """How far broker time trails event time per topic partition and broker-time bucket.

    ``readings`` are decoded records carrying ``partition``, ``timestamp``
    (broker time) and ``time`` (event time).  Output: ``partition, minute,
    messages, timed, avg_lag_ms, max_lag_ms``; lags only over timed records.
    """
    lag = F.unix_millis(F.col("timestamp")) - F.unix_millis(F.col("time"))
    return readings.groupBy(
        "partition", F.date_trunc(bucket, F.col("timestamp")).alias("minute")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.col("time")).alias("timed"),
        F.avg(lag).alias("avg_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
    )


def redelivered(records: DataFrame) -> DataFrame:
    """Readings delivered more than once: same key bytes and same value bytes.

    Input: raw records with ``key, value, partition, offset``.  Output:
    ``device_id, value, copies, offsets`` for groups of two or more whose value
    has an event time.
    Almost every record is unique.  Counting hashes finds those that may not be,
    in a few bytes a record; only these are grouped, on the raw bytes and so
    exactly, and only one value of each group is decoded.
    """
    hashed = records.select("key", "value", "partition", "offset", F.xxhash64("key", "value").alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).select("_hash")
    # Hashing the few repeated ones spares a sort of all payloads.
    groups = hashed.join(repeated.hint("shuffle_hash"), "_hash", "left_semi").groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition", "offset").alias("offsets"),
    )
    decoded = decode_readings(groups.where(F.col("copies") > 1), keep=["key", "value", "copies", "offsets"])
    return decoded.where(F.col("time").isNotNull()).select(
        device_id("key").alias("device_id"),
        payload("value").alias("value"),
        "copies",
        "offsets",
    )


def close_events(messages: DataFrame, marker: str = "close", bucket: str = "minute") -> DataFrame:
    """``minute, messages, closes`` per arrival-time bucket; closes are exact ``marker`` payloads."""
    return messages.groupBy(F.date_trunc(bucket, F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value") == F.lit(marker), 1)).alias("closes"),
    )
