"""Kafka topics as streams: the readings topic and the alert topic.

Needs the Spark Kafka connector on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``); the returned DataFrames have the
standard Kafka columns ``key, value, topic, partition, offset, timestamp,
timestampType``, the same as the captured topic tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS_TOPIC = "things"
ALERTS_TOPIC = "iot-warn"


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str = READINGS_TOPIC,
    *,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` on ``servers``; a new query starts at ``starting_offsets``."""
    if not servers:
        raise ValueError("bootstrap servers are required")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def record_payloads(records: DataFrame) -> DataFrame:
    """``partition, offset, value``: each record's payload as UTF-8 text."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("value"))


def payload_only(records: DataFrame) -> DataFrame:
    """Just the payload text, the input of the reading decoders."""
    return records.select(F.col("value").cast("string").alias("value"))


def alert_texts(records: DataFrame) -> DataFrame:
    """``key, value, partition``: alert records as text, for display."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
    )
