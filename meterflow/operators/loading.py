"""Loading topic records into a typed readings table, with a quarantine.

A record is named by ``(partition, offset)``; exact repeated records (a
consumer replay) are one record.  Each record is classified once:

* ``not_object``: null, empty, or not one JSON object;
* ``bad_type``: a known field has the wrong JSON type;
* ``missing_field``: name, score or time absent or null;
* otherwise it is a valid reading.

Valid readings go to the readings table and the rest to the quarantine, so the
two tables together hold every distinct record exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.readings import decode_readings, device_id, payload
from meterflow.operators.json_batches import holds_object

REASONS = ("not_object", "bad_type", "missing_field")

READINGS_COLUMNS = [
    "partition",
    "offset",
    "device_id",
    "broker_ts",
    "time",
    "name",
    "score",
    "host",
    "rack",
    "other",
]
QUARANTINE_COLUMNS = ["partition", "offset", "broker_ts", "value", "reason"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``: copies of a record are identical."""
    return records.dropDuplicates(["partition", "offset"])


def classify(records: DataFrame) -> DataFrame:
    """Decode records and attach ``reason`` (null for a loadable reading)."""
    text = payload("value")
    decoded = decode_readings(
        records.select("key", "partition", "offset", "timestamp", text.alias("text")),
        "text",
        keep=["key", "partition", "offset", "timestamp", "text"],
        corrupt="corrupt",
    )
    is_object = F.coalesce(holds_object("text"), F.lit(False))
    reason = (
        F.when(F.col("text").isNull() | (F.col("text") == "") | ~is_object, F.lit("not_object"))
        .when(F.col("corrupt"), F.lit("bad_type"))
        .when(
            F.col("name").isNull() | F.col("score").isNull() | F.col("time").isNull(),
            F.lit("missing_field"),
        )
    )
    return decoded.withColumn("reason", reason)


def valid_readings(classified: DataFrame) -> DataFrame:
    """The typed readings table rows of classified records."""
    return classified.where(F.col("reason").isNull()).select(
        "partition",
        "offset",
        device_id("key").alias("device_id"),
        F.col("timestamp").alias("broker_ts"),
        "time",
        "name",
        "score",
        F.col("tags.host").alias("host"),
        F.col("tags.rack").alias("rack"),
        F.col("tags.other").alias("other"),
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Refused records with their payload text and reason, and the device that sent them."""
    return classified.where(F.col("reason").isNotNull()).select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_ts"),
        F.col("text").alias("value"),
        "reason",
        device_id("key").alias("device_id"),
    )


def quality_by_minute(classified: DataFrame, bucket: str = "minute") -> DataFrame:
    """``minute, records, valid, not_object, bad_type, missing_field`` per broker-time bucket.

    Counts classified records (see ``classify``) by outcome, to watch the
    share of refused payloads over time.
    """
    reason = F.col("reason")
    return classified.groupBy(F.date_trunc(bucket, F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(reason.isNull(), 1)).alias("valid"),
        *[F.count(F.when(reason == F.lit(r), 1)).alias(r) for r in REASONS],
    )
