"""Shared steps of the jobs: reading topics and decoding readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.readings import decode_readings
from meterflow.session import use_utc
from meterflow.sources.tables import read_table

KAFKA_READINGS = "kafka_readings"
MQTT_READINGS = "mqtt_readings"
SOCKET_LINES = "socket_lines"
TOKEN_MESSAGES = "token_messages"
ALERT_RECORDS = "alert_records"


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def kafka_readings(spark: SparkSession, folder: str, keep: list[str] | None = None, corrupt: str | None = None) -> DataFrame:
    """Decoded readings of the readings topic, one row per record."""
    return decode_readings(topic(spark, folder, KAFKA_READINGS), "value", keep=keep, corrupt=corrupt)


def mqtt_readings(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Decoded MQTT messages with the fixed sample schema."""
    return decode_readings(topic(spark, folder, MQTT_READINGS), "value", keep=keep)


def socket_readings(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Socket lines decoded with the fixed reading schema, white space around each line ignored."""
    return decode_readings(topic(spark, folder, SOCKET_LINES), "value", keep=keep, trim=True)


def capture_partitions(spark: SparkSession, folder: str, name: str) -> int:
    """Partitions for a job's state or scan ranges over one capture.

    The session's shuffle partitions are sized for its largest shuffle; a job
    over one capture needs no more than the capture's input splits (at least
    twice the cores), and never more than the session's setting.  Used for
    the state of stateful replays (fixed at a query's first start) and for
    range-partitioned scans, which adaptive execution does not coalesce.
    """
    splits = read_table(spark, folder, name, spread=False).rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(current, max(2 * cores, splits))
