"""Jobs over the readings topic (``kafka_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.readings import encode_reading
from meterflow.functions.text import lowercase
from meterflow.operators import aggregates as agg
from meterflow.operators import alerts as al
from meterflow.operators import approx, filters, lateness, loading, traffic
from meterflow.plans.common import KAFKA_READINGS, capture_partitions, kafka_readings, topic
from meterflow.sources.kafka import record_payloads


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings, one row per record: ``partition, offset, time, name, score, tags``."""
    return kafka_readings(spark, folder, keep=["partition", "offset"])


def decode_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings plus ``corrupt``: non-JSON-object text or a field of the wrong type."""
    return kafka_readings(spark, folder, keep=["partition", "offset"], corrupt="corrupt")


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded reading rendered back to compact JSON: ``partition, offset, json``."""
    r = kafka_readings(spark, folder, keep=["partition", "offset"])
    return r.select("partition", "offset", encode_reading().alias("json"))


def lowercase_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per lower-cased metric name: ``name, total``."""
    r = kafka_readings(spark, folder)
    return agg.count_by(r.select(lowercase("name").alias("name")), "name")


def late_readings(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Readings more than ``delay_ms`` behind the latest event time seen before them."""
    r = kafka_readings(spark, folder, keep=["timestamp", "partition", "offset"])
    return lateness.late_readings(r, delay_ms, partitions=capture_partitions(spark, folder, KAFKA_READINGS))


def threshold_flat_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Readings scoring above 50 with flat host and rack columns."""
    return filters.above(kafka_readings(spark, folder), 50, ("host", "rack"))


def range_points(spark: SparkSession, folder: str) -> DataFrame:
    """Time-series points of readings scoring strictly between 1 and 100."""
    return filters.to_points(kafka_readings(spark, folder), 1, 100)


def count_since(spark: SparkSession, folder: str, cutoff_ms: int = agg.DEFAULT_CUTOFF_MS) -> DataFrame:
    """Readings per metric name from the cutoff instant on."""
    return agg.count_since(kafka_readings(spark, folder), cutoff_ms)


def count_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per metric name, malformed messages in the null group."""
    return agg.count_by(kafka_readings(spark, folder), "name")


def tumbling_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score over all metrics per 5-second window."""
    return agg.window_avg(kafka_readings(spark, folder), "5 seconds", by=None)


def tumbling_avg_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per metric per 10-second window."""
    return agg.window_avg(kafka_readings(spark, folder), "10 seconds", by="name")


def sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per metric in 10-second windows starting every 5 seconds."""
    return agg.window_count(kafka_readings(spark, folder), "10 seconds", "5 seconds", by="name")


def sliding_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding windows in which a metric was seen at least twice."""
    return al.bursts(sliding_count(spark, folder), 2)


def final_alerts_append(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts emitted once the final 5-second watermark has closed the window."""
    windows = agg.window_avg(kafka_readings(spark, folder), "10 seconds", by="name", with_last="last_time")
    return al.closed_windows(windows, 5000).where(F.col("score_avg") >= 30)


def kafka_avg_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for 10-second metric windows with a mean of at least 30, with struct text."""
    windows = agg.window_avg(kafka_readings(spark, folder), "10 seconds", by="name")
    return al.alerts(windows, 30, form="text")


def avg_alerts_json(spark: SparkSession, folder: str) -> DataFrame:
    """The same alerts with the alert text as a JSON object."""
    windows = agg.window_avg(kafka_readings(spark, folder), "10 seconds", by="name")
    return al.alerts(windows, 30, form="json")


def host_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and readings per host, metric and 10-second window."""
    r = kafka_readings(spark, folder).withColumn("host", F.col("tags.host"))
    return agg.window_avg(r, "10 seconds", by=["host", "name"], with_count="readings")


def rack_threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above 50 per rack and metric."""
    r = kafka_readings(spark, folder).where(F.col("score") > 50)
    return agg.count_by(r.select(F.col("tags.rack").alias("rack"), "name"), "rack", "name")


def host_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 10-second windows in which a host sent a metric at least twice."""
    r = kafka_readings(spark, folder).withColumn("host", F.col("tags.host"))
    return al.bursts(agg.window_count(r, "10 seconds", "5 seconds", by=["host", "name"]), 2)


def device_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per device key per broker minute."""
    return traffic.device_message_counts(topic(spark, folder, KAFKA_READINGS))


def ingest_lag_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Broker-time lag behind event time per topic partition and minute."""
    r = kafka_readings(spark, folder, keep=["partition", "timestamp"])
    return traffic.ingest_lag(r)


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered more than once: identical key and value bytes."""
    return traffic.redelivered(topic(spark, folder, KAFKA_READINGS))


def kafka_stream_read(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload as text: ``partition, offset, value``."""
    return record_payloads(topic(spark, folder, KAFKA_READINGS))


def kafka_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total number of records read from the readings topic."""
    return agg.count_all(topic(spark, folder, KAFKA_READINGS).select("value"))


def distinct_hosts_per_window_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts per one-minute event-time window."""
    return approx.distinct_per_window(kafka_readings(spark, folder), "1 minute")


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 95th percentile score per metric and minute."""
    return approx.quantiles_per_window(kafka_readings(spark, folder), "1 minute")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return loading.classify(loading.distinct_records(topic(spark, folder, KAFKA_READINGS)))


def load_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings as a typed table keyed by ``(partition, offset)``."""
    return loading.valid_readings(_classified(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records the readings table refuses, with the reason."""
    return loading.quarantined(_classified(spark, folder)).select(loading.QUARANTINE_COLUMNS)



def payload_quality_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records per broker minute by load outcome: valid or the refusal reason."""
    return loading.quality_by_minute(loading.classify(topic(spark, folder, KAFKA_READINGS)))
