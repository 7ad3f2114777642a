"""Long-running applications over live sources.

Each ``*_app`` function wires a live source to its transforms and sinks and
returns the started queries; ``python -m meterflow <app> ...`` runs one until
it stops.  They need the live systems (a Kafka cluster with the Spark Kafka
connector, an MQTT broker with a client library, a socket server, an HTTP
endpoint); the same transforms run on captured topics through
``meterflow.plans``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.readings import decode_readings
from meterflow.functions.text import tokenize
from meterflow.operators import aggregates as agg
from meterflow.operators import filters
from meterflow.operators.alerts import kafka_records
from meterflow.plans.sockets import reading_records
from meterflow.session import streaming_defaults, use_utc
from meterflow.sources.kafka import ALERTS_TOPIC, READINGS_TOPIC, alert_texts, kafka_stream, payload_only
from meterflow.sources.mqtt import MQTT_BATCH_INTERVAL, mqtt_stream
from meterflow.sources.socket import SOCKET_BATCH_INTERVAL, socket_stream
from meterflow.streaming import jobs, sinks
from meterflow.streaming.per_batch import as_readings, per_batch, show


def _ckpt(root: str, name: str) -> str:
    if not root:
        raise ValueError("a checkpoint root folder is required")
    return root.rstrip("/") + "/" + name


def monitor_app(
    spark: SparkSession,
    servers: str,
    rest_url: str,
    checkpoint_root: str,
    *,
    alert_topic: str = ALERTS_TOPIC,
    starting_offsets: str = "latest",
    alert_form: str = "text",
    late_rows_path: str | None = None,
) -> list[StreamingQuery]:
    """Readings topic -> running count (printed), data points (HTTP), window alerts (Kafka).

    The count and the export share one query, so each batch is read once; the
    alerts are a second, stateful query.  Both resume from their checkpoints.
    ``alert_form`` is ``"text"`` (``{start, end, name, mean}``) or ``"json"``.
    With ``late_rows_path`` a third query writes the rows the alerts' watermark
    refuses there (``late_rows_writer``).
    """
    if not rest_url:
        raise ValueError("restUrl is required")
    use_utc(spark)
    streaming_defaults(spark)
    readings = decode_readings(payload_only(kafka_stream(spark, servers, READINGS_TOPIC, starting_offsets=starting_offsets)))
    queries = jobs.monitor(
        readings,
        count_and_export_writer=lambda df: jobs.count_and_export_writer(
            df,
            _ckpt(checkpoint_root, "running-count"),
            rest_url,
            _ckpt(checkpoint_root, "count-export"),
            show=True,
        ),
        alert_writer=lambda df: sinks.to_kafka(
            kafka_records(df), servers, _ckpt(checkpoint_root, "window-alerts"), alert_topic
        ),
        alert_form=alert_form,
    )
    if late_rows_path:
        queries.append(jobs.late_rows_writer(readings, late_rows_path, _ckpt(checkpoint_root, "late-rows")).start())
    return queries


def kafka_count_app(spark: SparkSession, servers: str, *, starting_offsets: str = "latest") -> StreamingQuery:
    """Print the number of records read from the readings topic after each trigger.

    Complete output of the whole count to the console, keeping only the
    payload; no checkpoint is kept, so a restart counts from zero.
    """
    records = payload_only(kafka_stream(spark, servers, READINGS_TOPIC, starting_offsets=starting_offsets))
    return sinks.to_console(agg.count_all(records), "complete").start()


def mqtt_alerts_app(
    spark: SparkSession,
    broker_url: str,
    topic: str,
    servers: str,
    checkpoint_root: str,
    client_id: str = "meterflow",
    *,
    alert_topic: str = ALERTS_TOPIC,
    client_factory=None,
) -> StreamingQuery:
    """MQTT readings -> 10-second window means (5-second watermark) -> alerts on the Kafka alert topic."""
    use_utc(spark)
    streaming_defaults(spark)
    log = _ckpt(checkpoint_root, "mqtt-alerts-log")
    readings = decode_readings(mqtt_stream(spark, broker_url, topic, client_id, client_factory=client_factory, log_path=log))
    alerts = kafka_records(jobs.window_alerts(readings))
    return sinks.to_kafka(alerts, servers, _ckpt(checkpoint_root, "mqtt-alerts"), alert_topic).start()


def mqtt_threshold_app(
    spark: SparkSession, broker_url: str, topic: str, client_id: str = "meterflow", *, client_factory=None
) -> StreamingQuery:
    """Every 10 s of MQTT arrivals: infer the batch schema, show readings above 50; errors are logged."""
    lines = mqtt_stream(spark, broker_url, topic, client_id, client_factory=client_factory).select("value")
    return (
        lines.writeStream.foreachBatch(per_batch(lambda table: filters.above(as_readings(table)), show()))
        .trigger(processingTime=MQTT_BATCH_INTERVAL)
        .start()
    )


def socket_count_app(spark: SparkSession, host: str, port: int) -> StreamingQuery:
    """Every 5 s of socket lines: infer the batch schema, show counts per metric name.

    A batch in which no JSON object has a ``name`` field has nothing to count;
    it is logged and skipped.
    """
    lines = socket_stream(spark, host, port).select(F.regexp_replace("value", r"^\s+|\s+$", "").alias("value"))
    return (
        lines.writeStream.foreachBatch(per_batch(lambda table: agg.count_by(table, "name"), show()))
        .trigger(processingTime=SOCKET_BATCH_INTERVAL)
        .start()
    )


def mqtt_count_app(
    spark: SparkSession, broker_url: str, topic: str, client_id: str = "meterflow", *, client_factory=None
) -> StreamingQuery:
    """Decode MQTT readings and print the running message count after each trigger."""
    readings = decode_readings(mqtt_stream(spark, broker_url, topic, client_id, client_factory=client_factory))
    return sinks.to_console(agg.count_all(readings), "update").start()


def mqtt_token_app(
    spark: SparkSession, broker_url: str, topic: str, client_id: str = "meterflow", *, client_factory=None
) -> StreamingQuery:
    """Split comma-separated MQTT messages and print all token counts after each trigger."""
    words = tokenize(mqtt_stream(spark, broker_url, topic, client_id, client_factory=client_factory).select("value"), "value", keep=[])
    return sinks.to_console(agg.count_by(words.select("word"), "word"), "complete").start()


def socket_name_count_app(spark: SparkSession, host: str, port: int) -> StreamingQuery:
    """Running count of socket lines per metric name, printed in full after each trigger."""
    readings = decode_readings(socket_stream(spark, host, port), trim=True)
    return sinks.to_console(agg.count_by(readings, "name"), "complete").start()


def socket_bridge_app(spark: SparkSession, host: str, port: int, servers: str, checkpoint_root: str) -> StreamingQuery:
    """Publish readings typed into a socket to the readings topic (acks from all replicas)."""
    readings = decode_readings(socket_stream(spark, host, port), trim=True)
    records = reading_records(readings).select("key", "value")
    return sinks.to_kafka(records, servers, _ckpt(checkpoint_root, "socket-bridge"), READINGS_TOPIC, mode="append").start()


def mqtt_bridge_app(
    spark: SparkSession,
    broker_url: str,
    topic: str,
    servers: str,
    checkpoint_root: str,
    client_id: str = "meterflow",
    *,
    client_factory=None,
) -> StreamingQuery:
    """Publish MQTT readings to the Kafka readings topic, where they can be replayed and read in parallel."""
    log = _ckpt(checkpoint_root, "mqtt-bridge-log")
    readings = decode_readings(mqtt_stream(spark, broker_url, topic, client_id, client_factory=client_factory, log_path=log))
    records = reading_records(readings).select("key", "value")
    return sinks.to_kafka(records, servers, _ckpt(checkpoint_root, "mqtt-bridge"), READINGS_TOPIC, mode="append").start()


def mqtt_archive_app(
    spark: SparkSession, broker_url: str, topic: str, path: str, checkpoint_root: str, client_id: str = "meterflow", *, client_factory=None
) -> StreamingQuery:
    """Keep every MQTT message in a table by arrival hour, from which jobs can be replayed."""
    log = _ckpt(checkpoint_root, "mqtt-archive-log")
    messages = mqtt_stream(spark, broker_url, topic, client_id, client_factory=client_factory, log_path=log)
    return jobs.archive_writer(messages, path, _ckpt(checkpoint_root, "mqtt-archive")).start()


def points_files_app(spark: SparkSession, servers: str, path: str, checkpoint_root: str) -> StreamingQuery:
    """Append the readings topic's data points to JSON files, resumable from the checkpoint."""
    readings = decode_readings(payload_only(kafka_stream(spark, servers)))
    return sinks.to_json_files(filters.to_points(readings), path, _ckpt(checkpoint_root, "points-files")).start()


def alert_tail_app(spark: SparkSession, servers: str, topic: str = ALERTS_TOPIC) -> StreamingQuery:
    """Print each alert record's key, value and partition as it arrives."""
    return sinks.to_console(alert_texts(kafka_stream(spark, servers, topic)), "append").start()


def alert_table_app(spark: SparkSession, servers: str, table_path: str, checkpoint_root: str) -> StreamingQuery:
    """Upsert the alert topic into a table of the latest alert per metric and window."""
    records = kafka_stream(spark, servers, ALERTS_TOPIC, starting_offsets="earliest")
    return jobs.alert_upsert_writer(records, table_path, _ckpt(checkpoint_root, "alert-table")).start()


def loader_app(spark: SparkSession, servers: str, readings_path: str, quarantine_path: str, checkpoint_root: str) -> StreamingQuery:
    """Load the readings topic into the readings table and the quarantine."""
    records = kafka_stream(spark, servers, READINGS_TOPIC, starting_offsets="earliest")
    return jobs.loader_writer(records, readings_path, quarantine_path, _ckpt(checkpoint_root, "loader")).start()


def await_any(spark: SparkSession) -> None:
    """Block until any active query stops (and raise its error, if any)."""
    spark.streams.awaitAnyTermination()

