"""HTTP delivery of data points: retries, byte-bounded packets, per-row posts.

Rows are rendered to JSON on the JVM (``to_json``), then each Spark partition
packs its rows into JSON arrays that stay within ``max_packet_size`` bytes and
POSTs them from the executor.  Nothing is collected to the driver, and empty
partitions (so empty micro-batches) send nothing.

Delivery is at least once: a failed packet is retried (only the accepted
statuses succeed; by default only 200), and when the attempts run out the task
fails, Spark re-runs it and its packets are sent again.

A URL that is not ``http(s)://`` -- ``file://``, ``hdfs://``, ``s3://`` and
the other ``pyarrow.fs`` file systems -- is a dry-run endpoint: each request
body is appended as one line to a file of the sending task in that folder and
answered with 200.  It lets a pipeline run end to end against shared storage
before a real endpoint exists; the folder reads back with ``spark.read.json``.
"""

from __future__ import annotations

import http.client
import os
import time
import urllib.parse
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.readings import encode_row

# Default packet size limit in bytes (10 MiB).
DEFAULT_MAX_PACKET = 10 * 1024 * 1024
# Bytes of packets at which a task hands them on.
TABLE_BYTES = 1024 * 1024
# Attempts per request and the wait step: waits of 100, 200, 300 and 400 ms.
DEFAULT_ATTEMPTS = 5
DEFAULT_WAIT_STEP_MS = 100

Transport = Callable[[str, bytes], int]


class DeliveryError(RuntimeError):
    """A request was refused on every attempt."""


class HttpTransport:
    """POST ``application/json; charset=utf-8`` bodies; calling it returns the status code.

    One keep-alive connection is kept per endpoint host, so per-row posting
    does not open a connection per row.  A URL that is not ``http(s)://`` is a
    dry-run endpoint on a file system (``file://``, ``hdfs://``, ``s3://`` ...,
    through ``pyarrow.fs``): each body is appended as one line to this task's
    file in that folder and answered with 200.  ``close()`` ends connections
    and files; the task code calls it when its partition is done.
    """

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout
        self._connections: dict = {}
        self._files: dict = {}

    def __getstate__(self) -> dict:
        return {"timeout": self.timeout, "_connections": {}, "_files": {}}

    def __call__(self, url: str, body: bytes) -> int:
        scheme = urllib.parse.urlsplit(url).scheme
        if scheme not in ("http", "https"):
            return self._write(url, body)
        u = urllib.parse.urlsplit(url)
        key = (u.scheme, u.hostname or "", u.port)
        conn = self._connections.get(key)
        if conn is None:
            cls = http.client.HTTPSConnection if u.scheme == "https" else http.client.HTTPConnection
            conn = self._connections[key] = cls(u.hostname, u.port, timeout=self.timeout)
        path = (u.path or "/") + (f"?{u.query}" if u.query else "")
        try:
            conn.request("POST", path, body=body, headers={"Content-Type": "application/json; charset=utf-8"})
            resp = conn.getresponse()
            resp.read()
            return int(resp.status)
        except (http.client.HTTPException, OSError):
            conn.close()
            self._connections.pop(key, None)
            raise

    def _write(self, url: str, body: bytes) -> int:
        out = self._files.get(url)
        if out is None:
            from pyarrow import fs

            target = url.replace("s3a://", "s3://", 1).replace("s3n://", "s3://", 1)
            if "://" not in target:
                target = "file://" + os.path.abspath(target)
            filesystem, folder = fs.FileSystem.from_uri(target)
            filesystem.create_dir(folder, recursive=True)
            out = self._files[url] = filesystem.open_output_stream(f"{folder}/part-{uuid.uuid4().hex}.json")
        out.write(body.replace(b"\n", b" ") + b"\n")
        return 200

    def close(self) -> None:
        for conn in self._connections.values():
            conn.close()
        for out in self._files.values():
            out.close()
        self._connections.clear()
        self._files.clear()


class BusyEndpoint:
    """A stand-in endpoint that is too busy at times, to try out retries.

    The URL ends in a packet's number.  Packets 1 to 4 are answered 503 as many
    times as their number says, then 200; all others are answered 200 at once.
    """

    def __init__(self):
        self._requests: dict[str, int] = {}

    def __call__(self, url: str, body: bytes) -> int:
        packet_no = int(url.rsplit("/", 1)[1])
        if not 1 <= packet_no <= 4:
            return 200
        self._requests[url] = self._requests.get(url, 0) + 1
        return 503 if self._requests[url] <= packet_no else 200


def http_transport(timeout: float = 30.0) -> HttpTransport:
    """The default transport (see ``HttpTransport``)."""
    return HttpTransport(timeout)


def close(send: Transport) -> None:
    """End what a transport keeps open, if it has anything to end."""
    end = getattr(send, "close", None)
    if end is not None:
        end()


def deliver(
    send: Transport,
    url: str,
    body: bytes,
    *,
    attempts: int = DEFAULT_ATTEMPTS,
    wait_step_ms: int = DEFAULT_WAIT_STEP_MS,
    accepted: frozenset[int] = frozenset({200}),
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Send ``body``; retry with waits of ``step, 2*step, ...`` ms; raise after the last attempt.

    Returns the number of attempts used.  A transport exception counts as a
    failed attempt.
    """
    last = None
    for attempt in range(1, attempts + 1):
        try:
            status = send(url, body)
            if status in accepted:
                return attempt
            last = f"status {status}"
        except Exception as e:  # a failed connection is a failed attempt
            last = f"{type(e).__name__}: {e}"
        if attempt < attempts:
            sleep(wait_step_ms * attempt / 1000.0)
    raise DeliveryError(f"{url}: refused after {attempts} attempts ({last})")


def pack(rows: Iterable[str], limit: int = DEFAULT_MAX_PACKET) -> Iterator[tuple[int, bytes]]:
    """Group JSON documents into JSON array bodies of at most ``limit`` bytes.

    Yields ``(row_count, body)``.  A document whose own array exceeds the limit
    is sent alone; no body is empty.
    """
    parts: list[bytes] = []
    size = 1  # the closing bracket; each document adds its bytes plus '[' or ','
    for row in rows:
        b = row.encode("utf-8")
        if parts and size + len(b) + 1 > limit:
            yield len(parts), b"[" + b",".join(parts) + b"]"
            parts, size = [], 1
        parts.append(b)
        size += len(b) + 1
    if parts:
        yield len(parts), b"[" + b",".join(parts) + b"]"


_PACKETS = T.StructType(
    [
        T.StructField("packet_no", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)


def _partition_id() -> int:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    return ctx.partitionId() if ctx is not None else 0


def packet_tables(docs: Iterable[str], limit: int = DEFAULT_MAX_PACKET, first_no: int = 0) -> Iterator[pd.DataFrame]:
    """Rows of packed JSON documents, numbered from ``first_no``.

    Small packets share a table; it is handed on at ``TABLE_BYTES``, so no more
    than that and one packet is held, however many there are.
    """
    out, held = [], 0
    for i, (n, body) in enumerate(pack(docs, limit), first_no):
        out.append((i, n, len(body), body.decode("utf-8")))
        held += len(body)
        if held >= TABLE_BYTES:
            yield pd.DataFrame(out, columns=_PACKETS.names)
            out, held = [], 0
    if out:
        yield pd.DataFrame(out, columns=_PACKETS.names)


def packets(points: DataFrame, limit: int = DEFAULT_MAX_PACKET) -> DataFrame:
    """``packet_no, rows, bytes, body``: the points packed into byte-bounded JSON arrays.

    Packets never span Spark partitions; ``packet_no`` is the partition index
    times 2**32 plus the packet's number within the partition.
    """
    docs = points.select(encode_row(*points.columns).alias("doc"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from packet_tables((doc for pdf in batches for doc in pdf["doc"]), limit, _partition_id() << 32)

    return docs.mapInPandas(run, _PACKETS)


_DELIVERY = T.StructType(
    [
        T.StructField("packet_no", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)


def post_packets(
    points: DataFrame,
    url: str,
    *,
    limit: int = DEFAULT_MAX_PACKET,
    transport: Transport | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
    wait_step_ms: int = DEFAULT_WAIT_STEP_MS,
    accepted: frozenset[int] = frozenset({200}),
) -> DataFrame:
    """POST the points as packets from the executors; one row per delivered packet.

    The posts happen when the result is computed, once per evaluation.
    """
    if not url:
        raise ValueError("an endpoint URL is required")
    send = transport or http_transport()
    docs = points.select(encode_row(*points.columns).alias("doc"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = _partition_id() << 32

        def rows() -> Iterator[str]:
            for pdf in batches:
                yield from pdf["doc"]

        out = []
        try:
            for i, (n, body) in enumerate(pack(rows(), limit)):
                used = deliver(send, url, body, attempts=attempts, wait_step_ms=wait_step_ms, accepted=accepted)
                out.append((base + i, n, len(body), used))
        finally:
            close(send)
        if out:
            yield pd.DataFrame(out, columns=["packet_no", "rows", "bytes", "attempts"])

    return docs.mapInPandas(run, _DELIVERY)


def rest_sink(
    url: str,
    *,
    max_packet_size: int = DEFAULT_MAX_PACKET,
    transport: Transport | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
    wait_step_ms: int = DEFAULT_WAIT_STEP_MS,
    accepted: frozenset[int] = frozenset({200}),
    log_path: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that POSTs each micro-batch's rows as JSON arrays.

    The URL is checked when the sink is built, before any query starts.
    ``log_path``, when given, receives one delivery row per packet per batch.
    """
    if not url:
        raise ValueError("restUrl is required")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = post_packets(
            batch,
            url,
            limit=max_packet_size,
            transport=transport,
            attempts=attempts,
            wait_step_ms=wait_step_ms,
            accepted=accepted,
        )
        if log_path:
            log.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                log_path.rstrip("/") + f"/batch={batch_id}"
            )
        else:
            log.write.format("noop").mode("overwrite").save()

    return sink


_POSTED = T.StructType([T.StructField("body", T.StringType()), T.StructField("status", T.StringType())])


def post_rows(
    points: DataFrame,
    url: str,
    *,
    transport: Transport | None = None,
) -> DataFrame:
    """POST each row as its own JSON document: ``body`` and ``status``, the code or the failure text.

    The posts happen when the result is computed, once per evaluation: write
    or persist the result rather than computing it twice.
    """
    if not url:
        raise ValueError("an endpoint URL is required")
    send = transport or http_transport()
    docs = points.select(encode_row(*points.columns).alias("body"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            for pdf in batches:
                status = []
                for doc in pdf["body"]:
                    try:
                        status.append(str(send(url, doc.encode("utf-8"))))
                    except Exception as e:  # reported per row, not raised
                        status.append(f"{type(e).__name__}: {e}")
                yield pdf.assign(status=status)
        finally:
            close(send)

    return docs.mapInPandas(run, _POSTED)
