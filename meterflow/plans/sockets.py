"""Jobs over socket text lines (``socket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.readings import encode_reading, int_key
from meterflow.operators import aggregates as agg
from meterflow.operators import json_batches
from meterflow.plans.common import SOCKET_LINES, socket_readings, topic
from meterflow.sources.kafka import READINGS_TOPIC


def socket_stream_read(spark: SparkSession, folder: str) -> DataFrame:
    """Lines as received, with arrival time, nothing parsed or filtered."""
    return topic(spark, folder, SOCKET_LINES).select("value", "timestamp")


def socket_running_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per metric name; lines that do not decode count under the null name."""
    return agg.count_by(socket_readings(spark, folder), "name")


def socket_batch_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per metric name within each 5-second arrival batch."""
    return json_batches.batch_name_counts(topic(spark, folder, SOCKET_LINES), "5 seconds")


def reading_records(readings, key=None, topic_name: str = READINGS_TOPIC):
    """Kafka records ``key, value, topic`` for decoded readings with any non-null field.

    ``key`` is a column holding an integer 0 <= k < 2**31 for the 4-byte key;
    by default a 31-bit hash of the host tag, so one device keeps one key.
    """
    k = key if key is not None else F.pmod(F.xxhash64(F.col("tags.host")), F.lit(2**31))
    has_any = F.col("name").isNotNull() | F.col("score").isNotNull() | F.col("tags").isNotNull() | F.col("time").isNotNull()
    return readings.where(has_any).select(
        int_key(k).alias("key"),
        encode_reading().cast("binary").alias("value"),
        F.lit(topic_name).alias("topic"),
    )


def socket_to_kafka_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Socket lines that decode to a reading, as readings-topic records."""
    return reading_records(socket_readings(spark, folder))
