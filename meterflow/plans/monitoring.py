"""Jobs for the people who watch the devices: incidents, silences, deviations and audits of the alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.readings import device_id
from meterflow.operators import baseline, episodes, replays, series
from meterflow.plans import readings
from meterflow.plans.common import KAFKA_READINGS, kafka_readings, topic
from meterflow.session import work_dir


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Each metric's touching window alerts as one incident with its start, end and peak."""
    alerts = readings.tumbling_avg_by_name(spark, folder).where("score_avg >= 30")
    return episodes.incidents(alerts)


def incident_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The hosts behind each alert incident, ranked by how far they pushed its mean over the threshold."""
    return episodes.incident_hosts(kafka_readings(spark, folder))


def device_silences(spark: SparkSession, folder: str, gap_ms: int = 300_000) -> DataFrame:
    """Stretches of more than five minutes in which a device sent nothing, to spot outages."""
    return episodes.silences(topic(spark, folder, KAFKA_READINGS), device_id("key"), gap_ms)


def host_deviation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows in which a host's metric departs from that host's own level of the past hour."""
    return baseline.deviations(readings.host_window_avg(spark, folder), "host", "name")


def _judged(spark: SparkSession, folder: str, size: str) -> DataFrame:
    return replays.judged_by_batch(kafka_readings(spark, folder, keep=["partition", "offset", "timestamp"]).drop("tags"), size)


def late_rows_by_batch(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """Readings that a running 5-second watermark refuses in each micro-batch, to audit what window alerts drop."""
    refused = _judged(spark, folder, size).where("refused")
    return refused.select("batch_start", "watermark", "partition", "offset", "name", "time", "score")


def alert_corrections(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """Window alerts of a running job that the complete data withdraw, add or change."""
    return replays.corrections(_judged(spark, folder, size))


def series_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every time series in hourly blocks, written as a table for bulk loading."""
    table = work_dir(spark, "series-blocks")
    series.hourly_blocks(kafka_readings(spark, folder, keep=["partition", "offset", "timestamp"])).write.parquet(table)
    return spark.read.parquet(table)
