"""Jobs that stop and go on from their checkpoint, over a capture of their topic.

The capture is received in two parts: the first run reads what arrived before
an instant and stops; the rest arrives while nothing runs, and the second run
goes on from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import filters
from meterflow.plans.common import KAFKA_READINGS, MQTT_READINGS, capture_partitions, kafka_readings
from meterflow.plans.streams import POINTS_SCHEMA
from meterflow.session import shuffle_partitions, use_utc, work_dir
from meterflow.sources.tables import read_table, replay_table
from meterflow.streaming import jobs, ledger, sinks
from meterflow.streaming.rest import BusyEndpoint

# Arrival instant at which the first run stops.
STOP_AT = dt.datetime(2026, 3, 2, 9, 0, 0, tzinfo=dt.timezone.utc)


def run_twice(spark: SparkSession, folder: str, name: str, run: Callable[[DataFrame], None], stop_at: dt.datetime = STOP_AT) -> None:
    """Call ``run`` with a stream of the capture ``name`` up to ``stop_at``, and again when the rest has arrived."""
    use_utc(spark)
    records = read_table(spark, folder, name)
    received = work_dir(spark, f"{name}-received")
    first = records["timestamp"] < filters.as_instant(stop_at)
    for part in (first, ~first):
        records.where(part).write.mode("append").parquet(received)
        run(spark.readStream.schema(records.schema).parquet(received))


def kafka_alerts_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Window means of the readings topic after a stop and restart: no record is lost or counted twice."""
    out, ckpt = work_dir(spark, "restart-means"), work_dir(spark, "restart-means-ckpt")

    def run(stream: DataFrame) -> None:
        means = jobs.window_means(jobs.decoded(stream.select("value")))
        with shuffle_partitions(spark, capture_partitions(spark, folder, KAFKA_READINGS)):
            jobs.run_available(sinks.to_table(means, out, ckpt, "update"))

    run_twice(spark, folder, KAFKA_READINGS, run)
    return sinks.read_updated(spark, out, ["name", "window_start"])


def points_to_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data points appended to a JSON folder across a stop and restart, read back."""
    out, ckpt = work_dir(spark, "restart-points"), work_dir(spark, "restart-points-ckpt")

    def run(stream: DataFrame) -> None:
        jobs.run_available(sinks.to_json_files(filters.to_points(jobs.decoded(stream.select("value"))), out, ckpt))

    run_twice(spark, folder, KAFKA_READINGS, run)
    return spark.read.schema(POINTS_SCHEMA).json(out)


def readings_load_index(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets loaded from each topic partition by a first run and a second one from the beginning; gaps are lost records."""
    use_utc(spark)
    table, quarantine = work_dir(spark, "indexed-readings"), work_dir(spark, "indexed-quarantine")
    records = read_table(spark, folder, KAFKA_READINGS)
    early = work_dir(spark, "early-records")
    records.where(records["timestamp"] < filters.as_instant(STOP_AT)).write.parquet(early)
    for stream in (spark.readStream.schema(records.schema).parquet(early), replay_table(spark, folder, KAFKA_READINGS)):
        jobs.run_available(jobs.loader_writer(stream, table, quarantine, work_dir(spark, "indexed-loader-ckpt")))
    return jobs.read_load_index(spark, table)


def mqtt_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every MQTT message by arrival hour, archived across a stop and restart, so that jobs can be replayed."""
    out, ckpt = work_dir(spark, "mqtt-archive"), work_dir(spark, "mqtt-archive-ckpt")
    run_twice(spark, folder, MQTT_READINGS, lambda stream: jobs.run_available(jobs.archive_writer(stream, out, ckpt)))
    return jobs.read_archive(spark, out)


def points_delivery_ledger(spark: SparkSession, folder: str, size: int = ledger.DEFAULT_SIZE) -> DataFrame:
    """Packets of data points after two deliveries of the whole topic with one ledger: the second sends nothing.

    A stand-in endpoint refuses some requests, so ``requests`` and ``refused`` show the retries.
    """
    record = ["partition", "offset"]
    points = filters.to_points(kafka_readings(spark, folder, keep=record), keep=tuple(record))
    accepted = work_dir(spark, "delivery-ledger")
    for _ in range(2):
        ledger.deliver_once(points, "stand-in://points/{partition}/{packet_no}", accepted, size=size, transport=BusyEndpoint())
    return ledger.read_ledger(spark, accepted)
