"""Streaming pipelines of the telemetry jobs.

Each function takes a streaming DataFrame (from Kafka, MQTT, a socket or a
replayed capture) and returns a configured writer or started queries.  The
transforms are the same operators the batch jobs use.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterflow.functions.readings import decode_readings
from meterflow.operators import aggregates as agg
from meterflow.operators import alerts as al
from meterflow.operators import boards, filters, loading, offsets, repair
from meterflow.operators.alert_topic import merge_latest, parsed_alerts
from meterflow.session import utc_from_text, utc_text
from meterflow.streaming import sinks
from meterflow.streaming.rest import rest_sink


def decoded(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode a stream of topic records (or text lines) into readings."""
    return decode_readings(records, "value", keep=keep)


def window_alerts(
    readings: DataFrame,
    *,
    size: str = "10 seconds",
    watermark: str = "5 seconds",
    min_avg: float = 30,
    form: str = "text",
) -> DataFrame:
    """Mean score per metric and window with a watermark, filtered to alerts.

    Run in update mode, a window alerts again whenever its mean changes while
    at or above ``min_avg``, and is never retracted; in append mode each
    window alerts once, after the watermark closes it.
    """
    windows = agg.window_avg(readings, size, by="name", watermark=watermark)
    return al.alerts(windows, min_avg, form=form)


def sliding_name_counts(
    readings: DataFrame, *, size: str = "10 seconds", slide: str = "5 seconds", watermark: str = "20 seconds"
) -> DataFrame:
    """Readings per metric in sliding windows with a watermark; run in update mode."""
    return agg.window_count(readings, size, slide, by="name", watermark=watermark)


def name_bursts(readings: DataFrame, min_count: int = 2, **window) -> DataFrame:
    """Sliding windows in which a metric was seen at least ``min_count`` times; update mode."""
    return al.bursts(sliding_name_counts(readings, **window), min_count)


def window_means(readings: DataFrame, *, size: str = "10 seconds", watermark: str = "5 seconds") -> DataFrame:
    """``name, window_start, window_end, score_avg`` with a watermark (the alert query's state)."""
    w = agg.window_avg(readings, size, by="name", watermark=watermark)
    return w.select("name", F.col("start").alias("window_start"), F.col("end").alias("window_end"), "score_avg")


def run_available(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Process everything available now (in one or more micro-batches), then stop."""
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
    return q


def monitor(
    readings: DataFrame,
    *,
    count_writer=None,
    export_writer=None,
    alert_writer,
    count_and_export_writer=None,
    alert_form: str = "text",
) -> list[StreamingQuery]:
    """Start the running count, point export and window alert queries on one decoded stream.

    Each writer argument is a function ``DataFrame -> DataStreamWriter`` that
    receives its query's input.  Either ``count_writer`` and ``export_writer``
    (two queries: the count in complete mode, the export in append mode), or
    ``count_and_export_writer`` (one query doing both from a single read of
    each batch, see ``count_and_export_writer``).  The alerts are stateful and
    always run as their own query.  Use ``spark.streams.awaitAnyTermination()``
    to run until one of them stops.
    """
    alerts = window_alerts(readings, form=alert_form)
    if count_and_export_writer is not None:
        return [count_and_export_writer(readings).start(), alert_writer(alerts).start()]
    if count_writer is None or export_writer is None:
        raise ValueError("give count_writer and export_writer, or count_and_export_writer")
    return [
        count_writer(agg.count_all(readings)).start(),
        export_writer(filters.to_points(readings)).start(),
        alert_writer(alerts).start(),
    ]


def count_and_export_writer(
    readings: DataFrame,
    count_path: str,
    url: str,
    checkpoint: str,
    *,
    show: bool = False,
    **rest_options,
) -> DataStreamWriter:
    """The running count and the point export of the monitor as one query: one read per batch.

    Each micro-batch is persisted once; its row count is added to the previous
    batch's running total and written to ``count_path`` as ``batch=<id>``
    (rewritten on a re-run, so the total stays exact), and its data points are
    posted as the HTTP export does (at least once).  ``read_running_count``
    reads the latest total; ``show`` prints it after each batch.
    """
    post = rest_sink(url, **rest_options)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            n = batch.count()
            before = _previous_total(spark, count_path, batch_id)
            total = spark.createDataFrame([(before + n,)], "total long")
            sinks.write_batch(total, batch_id, count_path)
            if show:
                print(f"-------- batch {batch_id}: total {before + n} --------")
            post(filters.to_points(batch), batch_id)
        finally:
            batch.unpersist()

    return readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def _previous_total(spark: SparkSession, count_path: str, batch_id: int) -> int:
    if batch_id == 0:
        return 0
    # A missing folder fails the batch: starting again at 0 would publish a wrong total.
    return int(spark.read.parquet(sinks.batch_dir(count_path, batch_id - 1)).first()["total"])


def read_running_count(spark: SparkSession, count_path: str) -> DataFrame:
    """The latest running total written by ``count_and_export_writer``."""
    return sinks.read_complete(spark, count_path)


def late_rows_writer(
    readings: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    size: str = "10 seconds",
    delay_ms: int = 5000,
    time: str = "time",
) -> DataStreamWriter:
    """Side output of a window query's watermark: the rows it refuses, per micro-batch.

    A watermarked window aggregate drops late rows without a trace.  Spark
    judges lateness per window and one batch behind: in batch N a row is
    refused when its ``size`` window ends at or before the largest event time
    seen up to batch N-2, minus ``delay_ms``.  This query applies that rule to
    the same stream and writes the refused rows, with ``batch_id``, to
    ``out_path/batch=<id>``; it matches a window query that sees the same
    micro-batches.  The running maximum is one small row per batch, kept
    beside ``out_path``.
    """
    marks_path = out_path.rstrip("/") + "_max_event_time"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            earlier = _max_event_time(spark, marks_path, batch_id - 2)
            if earlier is not None:
                mark = F.timestamp_micros(F.lit(earlier - delay_ms * 1000))
                late = batch.where(F.col(time).isNotNull() & (F.window(F.col(time), size).end <= mark))
                sinks.write_batch(late.withColumn("batch_id", F.lit(batch_id)), batch_id, out_path)
            previous = _max_event_time(spark, marks_path, batch_id - 1)
            seen = batch.agg(F.max(F.unix_micros(F.col(time))).alias("m")).first()["m"]
            values = [v for v in (previous, seen) if v is not None]
            top = max(values) if values else None
            sinks.write_batch(spark.createDataFrame([(top,)], "max_us long"), batch_id, marks_path)
        finally:
            batch.unpersist()

    return readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def _max_event_time(spark: SparkSession, marks_path: str, batch_id: int) -> int | None:
    """Largest event time (micros) seen up to ``batch_id``; None before the first batch."""
    if batch_id < 0:
        return None
    try:
        row = spark.read.parquet(sinks.batch_dir(marks_path, batch_id)).first()
    except AnalysisException:  # that batch ran before this query's first batch
        return None
    return None if row is None else row["max_us"]


def points_export_writer(points: DataFrame, url: str, checkpoint: str, **rest_options) -> DataStreamWriter:
    """Append-mode export of data points to an HTTP endpoint, resumable from ``checkpoint``."""
    return (
        points.writeStream.foreachBatch(rest_sink(url, **rest_options))
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )


def archive_writer(messages: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append messages (``timestamp, value``) as received to a table partitioned by UTC arrival ``hour``.

    The file sink's log and the checkpoint make restarts exactly-once.  MQTT
    keeps no messages itself, so jobs are replayed from this archive.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return (
        messages.select(utc_text(hour, "yyyy-MM-dd-HH").alias("hour"), "timestamp", "value")
        .writeStream.format("parquet")
        .partitionBy("hour")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``hour, timestamp, value`` of an archive; a filter on ``hour`` reads only its partitions."""
    rows = spark.read.schema("timestamp timestamp, value string, hour string").parquet(path)
    return rows.select(utc_from_text(F.col("hour"), "yyyy-MM-dd-HH").alias("hour"), "timestamp", "value")


def index_path(readings_path: str) -> str:
    """Where the loader keeps the offsets it has loaded into a readings table."""
    return readings_path.rstrip("/") + "_offsets"


def loader_writer(
    records: DataFrame,
    readings_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Load topic records into the readings table and the quarantine, each record once.

    Each micro-batch writes its valid readings, its refused records and the
    offsets of both to folders of its own, rewritten if the batch is re-run.
    Records whose offsets are known from other batches are left out, also those
    of earlier queries on the same tables; so a topic can be read again from the
    beginning to fill gaps.
    """
    # Batches are numbered per checkpoint; the tables may outlive it.
    query = f"{zlib.crc32(checkpoint.encode()):08x}"

    def load(batch: DataFrame, batch_id: int) -> None:
        name, spark = f"{query}-{batch_id}", batch.sparkSession
        known = sinks.read_batches(spark, index_path(readings_path), offsets.INDEX).where(F.col("batch") != name)
        fresh = loading.distinct_records(offsets.missing(batch, known))
        # Both tables and the index need the classified records, but only refused ones need their payloads.
        refused = F.when(F.col("reason").isNotNull(), F.col("text"))
        classified = loading.classify(fresh).drop("corrupt").withColumn("text", refused).persist(StorageLevel.DISK_ONLY)
        try:
            sinks.write_batch(loading.valid_readings(classified), name, readings_path)
            sinks.write_batch(loading.quarantined(classified), name, quarantine_path)
            sinks.write_batch(offsets.runs(classified), name, index_path(readings_path))
        finally:
            classified.unpersist()

    return records.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The readings table or the quarantine."""
    return sinks.read_appended(spark, path)


def recovered_path(readings_path: str) -> str:
    """Where the readings recovered from the quarantine lie beside a readings table."""
    return readings_path.rstrip("/") + "_recovered"


def replay_quarantine(spark: SparkSession, quarantine_path: str, out_path: str) -> None:
    """Add the usable readings in quarantined records to the table at ``out_path``, unless they are there already."""
    there = read_recovered(spark, out_path).select("partition", "offset", "item")
    fresh = repair.recovered(read_loaded(spark, quarantine_path)).join(there, ["partition", "offset", "item"], "left_anti")
    sinks.write_batch(fresh, uuid.uuid4().hex, out_path)


def read_recovered(spark: SparkSession, path: str) -> DataFrame:
    """The readings recovered so far."""
    return sinks.read_batches(spark, path, repair.RECOVERED).drop("batch")


def read_load_index(spark: SparkSession, readings_path: str) -> DataFrame:
    """Unbroken runs of the offsets loaded into a readings table, with what they held."""
    return offsets.gaps_between(sinks.read_batches(spark, index_path(readings_path), offsets.INDEX).drop("batch"))


def host_board_writer(records: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Keep a table of each host's latest reading per metric, from topic records in any order.

    Each micro-batch merges its readings into the table of the batch before it
    and writes the result as a new version, together with the offsets counted so
    far; records read again are known by these and change nothing.  The table is
    as small as there are hosts and metrics.  A version is removed by the query
    that wrote it once two newer ones exist.
    """
    table, known_path = path.rstrip("/") + "/board", path.rstrip("/") + "/offsets"
    written: list[int] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, F.col("batch") == str(batch_id - 1)
        known = sinks.read_batches(spark, known_path, offsets.INDEX).where(before).drop("batch")
        board = sinks.read_batches(spark, table, boards.BOARD).where(before).drop("batch")
        # The table and the offsets need the fields of a record, not its payload.
        classified = loading.classify(loading.distinct_records(offsets.missing(batch, known))).drop("text", "corrupt").persist(StorageLevel.DISK_ONLY)
        try:
            news = boards.counted(loading.valid_readings(classified))
            sinks.write_batch(boards.merged(board.unionByName(news)), batch_id, table)
            sinks.write_batch(offsets.compacted(known.unionByName(offsets.runs(classified))), batch_id, known_path)
        finally:
            classified.unpersist()
        written.append(batch_id)
        while len(written) > 2:
            old = written.pop(0)
            sinks.remove_batch(table, old)
            sinks.remove_batch(known_path, old)

    return records.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)


def read_host_board(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by ``host_board_writer``."""
    versions = sinks.read_batches(spark, path.rstrip("/") + "/board", boards.BOARD)
    # The folders' names tell which is the newest; no row has to be read for it.
    numbers = [int(file.rsplit("/batch=", 1)[1].split("/")[0]) for file in versions.inputFiles()]
    return versions.where(F.col("batch") == str(max(numbers, default=-1))).drop("batch")


def alert_upsert_writer(records: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Merge alert topic records into a table of the latest alert per metric and window.

    Merge on read: each micro-batch writes only its own winners per
    ``(name, window_start)`` into ``batch=<id>`` (rewritten if the batch is
    re-run), so a batch costs O(batch), not O(table).  ``read_upserted``
    merges all batches with the same winner rule -- latest broker time, then
    higher partition, then higher offset -- an aggregate Spark combines
    map-side.  The rule does not depend on arrival order, so replays and
    re-runs leave the table unchanged.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(merge_latest(parsed_alerts(batch)), batch_id, table_path)

    return records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest alert per metric and window of a table written by ``alert_upsert_writer``."""
    return merge_latest(sinks.read_appended(spark, table_path))
