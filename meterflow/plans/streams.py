"""Jobs that run as Structured Streaming queries over a replayed capture.

The captured topic is replayed as a file stream (``replay_table``), the job's
query runs with ``trigger(availableNow=True)`` and a checkpoint in a fresh
folder under the session's checkpoint dir, and the job returns what the
query's sink holds afterwards.  Against a live topic the same writers run
with a processing-time trigger instead.
"""

from __future__ import annotations

import functools
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions import readings as reading_fns
from meterflow.functions.readings import TAGS_TYPE
from meterflow.functions.text import tokenize as split_rows
from meterflow.operators import aggregates as agg
from meterflow.operators import filters, loading
from meterflow.operators.sql import sql_over
from meterflow.plans.common import (
    ALERT_RECORDS,
    KAFKA_READINGS,
    MQTT_READINGS,
    SOCKET_LINES,
    TOKEN_MESSAGES,
    capture_partitions,
    kafka_readings,
)
from meterflow.session import shuffle_partitions, use_utc, work_dir
from meterflow.sources.tables import replay_table
from meterflow.streaming import jobs, sinks
from meterflow.streaming.per_batch import per_batch_sql as per_batch_runner
from meterflow.streaming.rest import DEFAULT_MAX_PACKET, packets, post_rows, rest_sink

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("tags", TAGS_TYPE),
    ]
)


def _stream_points(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    records = replay_table(spark, folder, KAFKA_READINGS)
    return filters.to_points(jobs.decoded(records.select("value")))


def _dry_run_url(spark: SparkSession, name: str) -> str:
    """A dry-run endpoint folder under the session's (shared) checkpoint dir."""
    path = work_dir(spark, name)
    return path if "://" in path else "file://" + os.path.abspath(path)


def read_delivered(spark: SparkSession, url: str) -> DataFrame:
    """Rows delivered to a dry-run endpoint (each line one request body, a JSON array)."""
    if url.startswith(("http://", "https://")):
        raise ValueError("only dry-run endpoints can be read back")
    try:
        return spark.read.schema(POINTS_SCHEMA).json(url)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], POINTS_SCHEMA)  # Without points nothing is sent.


def kafka_points_export(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Stream data points (1 < score < 100) of the readings topic to an HTTP endpoint.

    Without ``url`` the points go to a dry-run endpoint, whose delivered rows
    are returned; with a real ``url`` the job returns nothing after delivery.
    """
    target = url or _dry_run_url(spark, "points-endpoint")
    ckpt = work_dir(spark, "points-export-ckpt")
    jobs.run_available(jobs.points_export_writer(_stream_points(spark, folder), target, ckpt))
    if not target.startswith(("http://", "https://")):
        return read_delivered(spark, target)
    return spark.createDataFrame([], POINTS_SCHEMA)


def rest_sink_retry(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Deliver each micro-batch of data points with retries; returns the delivery log.

    One row per delivered packet: ``batch_id, packet_no, rows, bytes, attempts``.
    """
    target = url or _dry_run_url(spark, "retry-endpoint")
    ckpt = work_dir(spark, "retry-ckpt")
    log_path = work_dir(spark, "retry-log")
    writer = (
        _stream_points(spark, folder)
        .writeStream.foreachBatch(rest_sink(target, log_path=log_path))
        .outputMode("append")
        .option("checkpointLocation", ckpt)
    )
    jobs.run_available(writer)
    return sinks.read_appended(spark, log_path).select("batch_id", "packet_no", "rows", "bytes", "attempts")


def rest_sink_packets(spark: SparkSession, folder: str, limit: int = DEFAULT_MAX_PACKET) -> DataFrame:
    """Data points packed into JSON array packets within ``limit`` bytes."""
    return packets(filters.to_points(kafka_readings(spark, folder)), limit)


def rest_post_rows(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Post each data point as its own document: ``body, status`` per point."""
    target = url or _dry_run_url(spark, "rows-endpoint")
    return post_rows(filters.to_points(kafka_readings(spark, folder)), target)


# Range of each metric's scores within a batch.
SCORE_RANGE_SQL = "SELECT name, min(score) AS lowest, max(score) AS highest FROM readings GROUP BY name"


def per_batch_sql(spark: SparkSession, folder: str, sql: str = SCORE_RANGE_SQL) -> DataFrame:
    """Run ``sql`` on each micro-batch of socket lines with a schema inferred per batch.

    Returns ``batch_id, row``, each result row as JSON text: inferred types and
    fields may differ from batch to batch.
    """
    use_utc(spark)
    out = work_dir(spark, "per-batch-out")
    ckpt = work_dir(spark, "per-batch-ckpt")

    def keep(result: DataFrame, batch_id: int) -> None:
        sinks.write_batch(result.select(F.lit(batch_id).alias("batch_id"), F.to_json(F.struct("*")).alias("row")), batch_id, out)

    lines = replay_table(spark, folder, SOCKET_LINES).select(
        F.regexp_replace("value", r"^\s+|\s+$", "").alias("value")
    )
    writer = lines.writeStream.foreachBatch(per_batch_runner(sql, keep)).option("checkpointLocation", ckpt)
    jobs.run_available(writer)
    # Skipped batches write nothing; an empty result of its own keeps the table readable.
    sinks.write_batch(spark.createDataFrame([], "batch_id int, row string"), -1, out)
    return sinks.read_appended(spark, out, "batch_id int, row string, batch int")


# When each host was last heard, and how often.
HOSTS_SEEN_SQL = "SELECT tags.host AS host, max(time) AS last_time, count(*) AS readings FROM readings GROUP BY tags.host"


def sql_over_stream(
    spark: SparkSession,
    folder: str,
    sql: str = HOSTS_SEEN_SQL,
    *,
    view: str = "readings",
    mode: str = "complete",
) -> DataFrame:
    """Register the decoded readings stream as ``view`` and run ``sql`` on it as an unbounded table.

    ``mode`` is the output mode: ``complete`` for aggregates without a
    watermark, ``append`` for row-by-row queries.
    """
    use_utc(spark)
    readings = jobs.decoded(replay_table(spark, folder, KAFKA_READINGS).select("value"))
    result = sql_over(readings, view, sql)
    out = work_dir(spark, "sql-over-stream")
    with shuffle_partitions(spark, capture_partitions(spark, folder, KAFKA_READINGS)):
        jobs.run_available(sinks.to_table(result, out, work_dir(spark, "sql-over-stream-ckpt"), mode))
    return sinks.read_complete(spark, out) if mode == "complete" else sinks.read_appended(spark, out)


def alert_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the alert topic, as a stream, into a table of the latest alert per metric and window."""
    use_utc(spark)
    table = work_dir(spark, "alert-table")
    records = replay_table(spark, folder, ALERT_RECORDS)
    jobs.run_available(jobs.alert_upsert_writer(records, table, work_dir(spark, "alert-table-ckpt")))
    return jobs.read_upserted(spark, table).drop("broker_ts")


def _load(spark: SparkSession, folder: str) -> tuple[str, str]:
    use_utc(spark)
    readings = work_dir(spark, "readings-table")
    quarantine = work_dir(spark, "quarantine-table")
    records = replay_table(spark, folder, KAFKA_READINGS)
    jobs.run_available(jobs.loader_writer(records, readings, quarantine, work_dir(spark, "loader-ckpt")))
    return readings, quarantine


def load_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings topic into the typed readings table; returns the table."""
    readings, _ = _load(spark, folder)
    return jobs.read_loaded(spark, readings)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings topic through the loader; returns the quarantine table."""
    _, quarantine = _load(spark, folder)
    return jobs.read_loaded(spark, quarantine).select(loading.QUARANTINE_COLUMNS)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Usable readings in quarantined records, recovered into a table of their own beside the readings table."""
    readings, quarantine = _load(spark, folder)
    jobs.replay_quarantine(spark, quarantine, jobs.recovered_path(readings))
    return jobs.read_recovered(spark, jobs.recovered_path(readings))


def host_current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's latest reading per metric, kept up to date by a stream: a status board of all devices."""
    use_utc(spark)
    table = work_dir(spark, "host-board")
    records = replay_table(spark, folder, KAFKA_READINGS)
    jobs.run_available(jobs.host_board_writer(records, table, work_dir(spark, "host-board-ckpt")))
    return jobs.read_host_board(spark, table).select("host", "name", "time", "score", "rack", "partition", "offset", "readings")


def final_alerts_append(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts in append mode: each emitted once, after the watermark closes its window."""
    use_utc(spark)
    readings = jobs.decoded(replay_table(spark, folder, KAFKA_READINGS).select("value"))
    windows = agg.window_avg(readings, "10 seconds", by="name", watermark="5 seconds")
    alerts = windows.where(F.col("score_avg") >= 30)
    out = work_dir(spark, "final-alerts")
    with shuffle_partitions(spark, capture_partitions(spark, folder, KAFKA_READINGS)):
        jobs.run_available(sinks.to_table(alerts, out, work_dir(spark, "final-alerts-ckpt"), "append"))
    return sinks.read_appended(spark, out)


def monitor_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Run the count, export and alert queries together on one decoded readings stream.

    The count and the export share one query (one read per batch); the window
    alerts run as their own stateful query.  Returns one row per output:
    ``output, rows`` -- the final running count, the points delivered and the
    alert rows emitted.
    """
    use_utc(spark)
    readings = jobs.decoded(replay_table(spark, folder, KAFKA_READINGS).select("value"))
    count_out = work_dir(spark, "monitor-count")
    alert_out = work_dir(spark, "monitor-alerts")
    url = _dry_run_url(spark, "monitor-endpoint")
    with shuffle_partitions(spark, capture_partitions(spark, folder, KAFKA_READINGS)):
        queries = jobs.monitor(
            readings,
            count_and_export_writer=lambda df: jobs.count_and_export_writer(
                df, count_out, url, work_dir(spark, "monitor-count-export-ckpt")
            ).trigger(availableNow=True),
            alert_writer=lambda df: sinks.to_table(df, alert_out, work_dir(spark, "monitor-alerts-ckpt"), "update").trigger(availableNow=True),
        )
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(f"stream {q.id} failed: {q.exception()}")
    outputs = {
        "running_count": jobs.read_running_count(spark, count_out).agg(F.max("total").alias("rows")),
        "points_export": read_delivered(spark, url).agg(F.count("*").alias("rows")),
        "window_alerts": sinks.read_appended(spark, alert_out).agg(F.count("*").alias("rows")),
    }
    counts = [rows.select(F.lit(output).alias("output"), "rows") for output, rows in outputs.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def _run_update(
    spark: SparkSession, result: DataFrame, keys: list[str], name: str, folder: str, capture: str = KAFKA_READINGS
) -> DataFrame:
    """Run an update-mode stream to the end of the replay; return the latest row per key."""
    out = work_dir(spark, name)
    with shuffle_partitions(spark, capture_partitions(spark, folder, capture)):
        jobs.run_available(sinks.to_table(result, out, work_dir(spark, f"{name}-ckpt"), "update"))
    return sinks.read_updated(spark, out, keys)


def _replayed_readings(spark: SparkSession, folder: str, name: str = KAFKA_READINGS) -> DataFrame:
    use_utc(spark)
    return jobs.decoded(replay_table(spark, folder, name).select("value"))


def kafka_avg_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts of the readings topic as a stream: 5-second watermark, update output.

    Returns the alert records as the alert topic would hold them last: one per
    (key, window), with the latest mean published.
    """
    alerts = jobs.window_alerts(_replayed_readings(spark, folder))
    return _run_update(spark, alerts, ["key", "window_start"], "kafka-alerts", folder)


def avg_alerts_json(spark: SparkSession, folder: str) -> DataFrame:
    """The same alert stream with the alert text as a JSON object."""
    alerts = jobs.window_alerts(_replayed_readings(spark, folder), form="json")
    return _run_update(spark, alerts, ["key", "window_start"], "kafka-alerts-json", folder)


def mqtt_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts of the MQTT topic as a stream: 5-second watermark, update output."""
    alerts = jobs.window_alerts(_replayed_readings(spark, folder, MQTT_READINGS))
    return _run_update(spark, alerts, ["key", "window_start"], "mqtt-alerts", folder, MQTT_READINGS)


def tumbling_avg_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per metric and 10-second window as a stream with a 5-second watermark."""
    means = agg.window_avg(_replayed_readings(spark, folder), "10 seconds", by="name", watermark="5 seconds")
    return _run_update(spark, means, ["name", "start"], "window-means", folder)


def sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per metric in sliding windows as a stream: 20-second watermark, update output."""
    counts = jobs.sliding_name_counts(_replayed_readings(spark, folder))
    return _run_update(spark, counts, ["name", "start"], "sliding-counts", folder)


def sliding_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding windows with at least two readings of a metric, as a stream in update mode."""
    bursts = jobs.name_bursts(_replayed_readings(spark, folder))
    return _run_update(spark, bursts, ["name", "start"], "sliding-bursts", folder)


def _run_complete(spark: SparkSession, result: DataFrame, name: str, folder: str, capture: str) -> DataFrame:
    """Run a complete-mode stream to the end of the replay; return the last complete result."""
    out = work_dir(spark, name)
    with shuffle_partitions(spark, capture_partitions(spark, folder, capture)):
        jobs.run_available(sinks.to_table(result, out, work_dir(spark, f"{name}-ckpt"), "complete"))
    return sinks.read_complete(spark, out)


def kafka_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records read from the readings topic as a stream, keeping only the payload; complete output."""
    use_utc(spark)
    records = replay_table(spark, folder, KAFKA_READINGS).select("value")
    return _run_complete(spark, agg.count_all(records), "kafka-count", folder, KAFKA_READINGS)


def mqtt_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the MQTT topic as a stream, decoded with the sample schema; update output."""
    counts = agg.count_all(_replayed_readings(spark, folder, MQTT_READINGS))
    return _run_update(spark, counts, [], "mqtt-count", folder, MQTT_READINGS)


def mqtt_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per token of the comma-separated messages as a stream; complete output."""
    use_utc(spark)
    messages = replay_table(spark, folder, TOKEN_MESSAGES).select("value")
    words = split_rows(messages, "value", keep=[]).select("word")
    return _run_complete(spark, agg.count_by(words, "word"), "token-counts", folder, TOKEN_MESSAGES)


def socket_running_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of socket lines per decoded metric name as a stream; complete output."""
    use_utc(spark)
    lines = replay_table(spark, folder, SOCKET_LINES).select("value")
    readings = reading_fns.decode_readings(lines, "value", trim=True)
    return _run_complete(spark, agg.count_by(readings, "name"), "socket-name-counts", folder, SOCKET_LINES)
