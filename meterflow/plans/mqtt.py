"""Jobs over one MQTT topic (``mqtt_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import aggregates as agg
from meterflow.operators import alerts as al
from meterflow.operators import filters, json_batches, traffic
from meterflow.plans.common import MQTT_READINGS, mqtt_readings, topic


def decode_mqtt_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings with arrival time: ``timestamp, time, name, score, tags``."""
    return mqtt_readings(spark, folder, keep=["timestamp"])


def mqtt_stream_read(spark: SparkSession, folder: str) -> DataFrame:
    """Messages as received, with arrival time, nothing parsed or filtered."""
    return topic(spark, folder, MQTT_READINGS).select("value", "timestamp")


def mqtt_host_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """MQTT readings above 50 with the host tag as ``tags_host``."""
    return filters.above(mqtt_readings(spark, folder), 50, ("host",), prefix="tags_")


def mqtt_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for 10-second metric windows of MQTT readings with a mean of at least 30."""
    windows = agg.window_avg(mqtt_readings(spark, folder), "10 seconds", by="name")
    return al.alerts(windows, 30, form="text")


def mqtt_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total number of MQTT messages, malformed and repeated ones included."""
    return agg.count_all(mqtt_readings(spark, folder))


def mqtt_close_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and last-will ``close`` messages per arrival minute."""
    return traffic.close_events(topic(spark, folder, MQTT_READINGS))


def schema_drift_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Fields seen, non-JSON and decimal-score payloads per 10-second arrival batch."""
    return json_batches.schema_drift(topic(spark, folder, MQTT_READINGS), "10 seconds")


def mqtt_batch_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10-second arrival batch, readings whose numeric score is above 50."""
    return json_batches.batch_threshold(topic(spark, folder, MQTT_READINGS), "10 seconds", 50)


def json_infer_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All MQTT payloads parsed under one schema inferred from all of them.

    Columns: the arrival ``timestamp`` and one column per inferred field.
    """
    return json_batches.infer_and_parse(topic(spark, folder, MQTT_READINGS), "value", keep=["timestamp"])

