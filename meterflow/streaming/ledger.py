"""Delivery of numbered packets with a ledger, so that no accepted packet is sent again.

A packet holds the points of ``size`` consecutive offsets of one topic
partition, so it is the same packet in every run.  A task notes each packet in
a file of its own as soon as the endpoint has answered.  When Spark runs the
task again it goes on behind those notes, and so does the next run if the whole
job stops.  After a complete run the ledger table holds the notes and their
files go.

Only a packet whose task dies between the answer and its note is sent twice,
or one that speculative execution gives to two tasks at a time.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.readings import encode_row
from meterflow.sources.mqtt import Log
from meterflow.streaming.rest import DEFAULT_ATTEMPTS, DEFAULT_WAIT_STEP_MS, DeliveryError, Transport, close, deliver, http_transport

#: Offsets of a packet.
DEFAULT_SIZE = 100

#: Packet numbers of a block.  Runs of accepted packets end with their block, so that a packet's run is found by an equality join.
BLOCK = 256

POINT = ("metric", "value", "timestamp", "tags")

ENTRY = "entry string, partition int, packet_no long, points long, requests long, refused long"
_COLUMNS = [field.split()[0] for field in ENTRY.split(", ")]


def numbered_packets(points: DataFrame, size: int = DEFAULT_SIZE, tasks: int | None = None) -> DataFrame:
    """``partition, packet_no, points, body`` of points that carry their record's ``partition`` and ``offset``.

    ``body`` is a JSON array in the order of offsets; a repeated record counts once.
    The packets are spread over ``tasks`` tasks, or as many as their bytes ask for.
    """
    docs = points.select("partition", F.floor(F.col("offset") / size).alias("packet_no"), F.struct("offset", encode_row(*POINT).alias("doc")).alias("point"))
    if tasks:
        docs = docs.repartition(tasks, "partition", "packet_no")
    # A packet has at most ``size`` different points.
    packets = docs.groupBy("partition", "packet_no").agg(F.array_sort(F.collect_set("point")).alias("points"))
    body = F.concat(F.lit("["), F.array_join("points.doc", ","), F.lit("]"))
    return packets.select("partition", "packet_no", F.size("points").cast("long").alias("points"), body.alias("body"))


class Notes:
    """What one task of a run has sent so far, in shared storage."""

    def __init__(self, folder: str):
        self.log = Log(folder)

    def read(self) -> pd.DataFrame:
        files = self.log.files.get_file_info(fs.FileSelector(self.log.folder, allow_not_found=True))
        whole = [f.base_name for f in files if f.base_name.endswith(".json")]
        found = [pd.read_json(io.StringIO(self.log.read_text(name)), lines=True, dtype=False) for name in whole]
        return pd.concat(found)[_COLUMNS] if found else pd.DataFrame(columns=_COLUMNS)

    def add(self, partition: int, packet_no: int, points: int, requests: int, refused: int) -> tuple:
        note = (uuid.uuid4().hex, partition, packet_no, points, requests, refused)
        # pandas has NaN for a missing value; it is left out, which reads back as null.
        fields = {column: value for column, value in zip(_COLUMNS, note, strict=True) if value == value}
        self.log.write(f"{note[0]}.json", json.dumps(fields).encode())
        return note


def send_packets(
    packets: Iterator[pd.DataFrame], url: str, notes: Notes, send: Transport, attempts: int, wait_step_ms: int
) -> Iterator[pd.DataFrame]:
    """Send what ``notes`` do not list as accepted; returns all notes of the task, earlier ones first."""
    earlier = notes.read()
    yield earlier
    accepted = earlier[earlier["requests"] > earlier["refused"]]
    known = set(zip(accepted["partition"], accepted["packet_no"], strict=True))
    try:
        for batch in packets:
            sent = []
            for partition, packet_no, points, body in batch.itertuples(index=False):
                if (partition, packet_no) in known:
                    continue
                target = url.format(partition=partition, packet_no=packet_no)
                try:
                    used = deliver(send, target, body.encode(), attempts=attempts, wait_step_ms=wait_step_ms)
                except DeliveryError:
                    notes.add(partition, packet_no, points, attempts, attempts)
                    raise
                sent.append(notes.add(partition, packet_no, points, used, used - 1))
            if sent:
                yield pd.DataFrame(sent, columns=_COLUMNS)
    finally:
        close(send)


def _entries(spark: SparkSession, ledger: str) -> DataFrame:
    for part in ("table", "notes"):
        log = Log(f"{ledger}/{part}")
        log.files.create_dir(log.folder, recursive=True)
    # Notes of runs that stopped; a file cut off while it was written has no entry.
    notes = spark.read.schema(ENTRY).option("recursiveFileLookup", "true").json(f"{ledger}/notes").where("entry IS NOT NULL")
    return spark.read.schema(ENTRY).parquet(f"{ledger}/table").union(notes).dropDuplicates(["entry"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """``partition, packet_no, points, requests, refused`` per packet over all runs; it was accepted if ``requests > refused``."""
    sums = [F.max("points").alias("points"), F.sum("requests").alias("requests"), F.sum("refused").alias("refused")]
    return _entries(spark, ledger).groupBy("partition", "packet_no").agg(*sums)


def accepted_runs(spark: SparkSession, ledger: str) -> DataFrame:
    """``topic_partition, block, first_no, last_no``: accepted packets whose numbers follow on each other, one row per run."""
    accepted = read_ledger(spark, ledger).where("requests > refused").withColumn("block", F.floor(F.col("packet_no") / BLOCK))
    in_order = Window.partitionBy("partition", "block").orderBy("packet_no")
    numbered = accepted.withColumn("run", F.col("packet_no") - F.row_number().over(in_order))
    ends = [F.min("packet_no").alias("first_no"), F.max("packet_no").alias("last_no")]
    return numbered.groupBy(F.col("partition").alias("topic_partition"), "block", "run").agg(*ends).drop("run")


def not_accepted(points: DataFrame, runs: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Points of packets that are not in ``runs``.

    As a condition on the record's ``partition`` and ``offset`` alone, it is
    checked where the records are read, before their payloads are parsed.
    """
    packet_no = F.floor(F.col("record.offset").outer() / size)
    same_block = (F.col("topic_partition") == F.col("record.partition").outer()) & (F.col("block") == F.floor(packet_no / BLOCK))
    accepted = runs.where(same_block & packet_no.between(F.col("first_no"), F.col("last_no")))
    return points.alias("record").where(~accepted.exists())


def deliver_once(
    points: DataFrame,
    url: str,
    ledger: str,
    *,
    size: int = DEFAULT_SIZE,
    transport: Transport | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
    wait_step_ms: int = DEFAULT_WAIT_STEP_MS,
    tasks: int | None = None,
) -> None:
    """POST the packets of ``points`` that the ledger in folder ``ledger`` does not list as accepted.

    ``url`` may hold ``{partition}`` and ``{packet_no}``, for endpoints that want
    to know a packet again.  ``size`` must stay the same for a ledger.  On a topic
    that still grows, read up to an offset that ``size`` divides: what comes later
    for an accepted packet is taken as sent.  One run at a time may use a ledger.
    Sending is mostly waiting, so it is spread over ``tasks`` tasks even if there
    is little to send; without a number, over the session's shuffle partitions.
    """
    spark, run, send = points.sparkSession, uuid.uuid4().hex, transport or http_transport()

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        notes = Notes(f"{ledger}/notes/{run}/{TaskContext.get().partitionId()}")
        return send_packets(batches, url, notes, send, attempts, wait_step_ms)

    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = accepted_runs(spark, ledger).persist()
    try:
        runs.count()  # Spark then knows how small they are, and need not shuffle the records to compare them.
        due = not_accepted(points, runs, size)
        numbered_packets(due, size, tasks).mapInPandas(task, ENTRY).write.mode("append").parquet(f"{ledger}/table")
    finally:
        runs.unpersist()
    own = Log(f"{ledger}/notes/{run}")
    if own.files.get_file_info(own.folder).type == fs.FileType.Directory:
        own.files.delete_dir(own.folder)
