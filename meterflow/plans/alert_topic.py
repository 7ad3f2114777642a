"""Jobs over the alert topic (``alert_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import alert_topic as at
from meterflow.plans.common import ALERT_RECORDS, topic
from meterflow.sources.kafka import alert_texts


def alert_topic_read(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records as text: ``key, value, partition``."""
    return alert_texts(topic(spark, folder, ALERT_RECORDS))


def alert_records_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records parsed back into name, window bounds and mean."""
    return at.parse_records(topic(spark, folder, ALERT_RECORDS))


def alert_counts_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records, distinct windows and highest mean per metric."""
    return at.counts_by_metric(alert_records_parse(spark, folder))


def alert_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest alert per metric and window."""
    return at.latest_alerts(topic(spark, folder, ALERT_RECORDS))


def repeated_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows alerted more than once, with the first and last mean published."""
    return at.repeated_alerts(topic(spark, folder, ALERT_RECORDS))
