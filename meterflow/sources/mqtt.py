"""MQTT topic as a stream, through a Python data source that keeps what it receives.

MQTT has no offsets: once a message is acknowledged, the broker forgets it.  So
time is cut into slices, and the messages of a slice are written to a log in
shared storage before they are acknowledged or handed to Spark.  A micro-batch
that runs again reads the log, and a query that restarts from its checkpoint
goes on with the next slice, so each logged message is delivered once.  Between
slices and while the query is stopped the broker keeps the messages for the
client's session (QoS 1); one that it sends twice appears twice.

The executors receive: each of ``shares`` clients takes its share of the topic
through a shared subscription, and no message passes through the driver.

The client comes from ``paho-mqtt`` (version 2) when it is installed.  A
different one can be given as ``client_factory``: a function, or its
``"module:function"`` path importable on the executors.  It takes ``(client_id,
broker_url, topic, on_message)`` and returns an object with ``stop()`` and, if
it can acknowledge messages later, ``acknowledge(n)`` for the first ``n``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import random
import threading
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from meterflow.session import file_system, work_dir

# Processing-time interval of the per-batch MQTT jobs.
MQTT_BATCH_INTERVAL = "10 seconds"

# A slice ends after this many messages; the broker keeps the rest for the next one.
MOST_MESSAGES = 200_000

_ARROW = pa.schema([("value", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC"))])


def client_id_with_suffix(client_id: str) -> str:
    """The client id with a random 0-9999 suffix, so that two queries do not clash on the broker."""
    return f"{client_id}{random.randint(0, 9999)}"


def _paho_client(client_id: str, broker_url: str, topic: str, on_message):
    try:
        import paho.mqtt.client as mqtt
    except ImportError as e:  # pragma: no cover - depends on the environment
        raise ImportError("the mqtt source needs paho-mqtt, or a clientFactory option") from e
    from urllib.parse import urlparse

    u, received = urlparse(broker_url), []
    client = mqtt.Client(mqtt.CallbackAPIVersion.VERSION2, client_id=client_id, clean_session=False, manual_ack=True)

    def keep(_client, _userdata, message) -> None:
        received.append((message.mid, message.qos))
        on_message(message.payload.decode("utf-8", "replace"))

    client.on_message = keep
    client.connect(u.hostname, u.port or 1883)
    client.subscribe(topic, qos=1)
    client.loop_start()

    class _Handle:
        def acknowledge(self, n: int) -> None:
            for message in received[:n]:
                client.ack(*message)

        def stop(self) -> None:
            client.disconnect()
            client.loop_stop()

    return _Handle()


def _load_factory(path: str | None):
    if not path:
        return _paho_client
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class Log:
    """Received messages in shared storage: one file per slice and share."""

    def __init__(self, path: str):
        self.files, self.folder = file_system(path)

    def read_text(self, name: str) -> str | None:
        path = f"{self.folder}/{name}"
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.files.open_input_stream(path) as f:
            return f.read().decode()

    def write(self, name: str, content: bytes) -> None:
        """Write a file whole or not at all."""
        path = f"{self.folder}/{name}"
        self.files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        part = f"{path}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(part) as f:
            f.write(content)
        self.files.move(part, path)

    def messages(self, name: str) -> Iterator[pa.RecordBatch] | None:
        path = f"{self.folder}/{name}"
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.files.open_input_stream(path) as f:
            return iter(pa.ipc.open_stream(f.read()))


class Share(InputPartition):
    """One client's part of one slice."""

    def __init__(self, slice_no: int, share: int, client_id: str):
        super().__init__((slice_no, share))
        self.name, self.share, self.client_id = f"slice={slice_no}/share={share}.arrow", share, client_id


class MqttStreamReader(DataSourceStreamReader):
    """Numbers the slices on the driver and receives their messages on the executors."""

    def __init__(self, options, factory=None):
        self.broker = options.get("brokerUrl") or options.get("path")
        self.topic = options.get("topic")
        self.log_path = options.get("logPath")
        if not self.broker or not self.topic or not self.log_path:
            raise ValueError("the mqtt source needs the brokerUrl, topic and logPath options")
        self.client_id = options.get("clientId", "meterflow")
        self.shares = int(options.get("shares", 1))
        self.seconds = float(options.get("sliceSeconds", 5))
        self.factory = factory or options.get("clientFactory")

    def initialOffset(self) -> dict:
        return {"slice": 0}

    def latestOffset(self) -> dict:
        """The slice after the last one begun, also by an earlier run."""
        return {"slice": int(Log(self.log_path).read_text("begun") or 0) + 1}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        log = Log(self.log_path)
        client_id = log.read_text("client")
        if client_id is None:
            # The broker knows a stopped query again by its client id.
            client_id = client_id_with_suffix(self.client_id)
            log.write("client", client_id.encode())
        log.write("begun", str(max(end["slice"], int(log.read_text("begun") or 0))).encode())
        return [Share(n, share, client_id) for n in range(start["slice"] + 1, end["slice"] + 1) for share in range(self.shares)]

    def read(self, partition: Share) -> Iterator[pa.RecordBatch]:
        log = Log(self.log_path)
        logged = log.messages(partition.name)
        if logged is None:
            self._receive(log, partition)
            logged = log.messages(partition.name)
        return logged

    def _receive(self, log: Log, partition: Share) -> None:
        values, times, full = [], [], threading.Event()

        def keep(value: str) -> None:
            times.append(dt.datetime.now(dt.timezone.utc))
            values.append(value)
            if len(values) >= MOST_MESSAGES:
                full.set()

        make = self.factory if callable(self.factory) else _load_factory(self.factory)
        alone = self.shares == 1
        client_id = partition.client_id if alone else f"{partition.client_id}-{partition.share}"
        topic = self.topic if alone else f"$share/{partition.client_id}/{self.topic}"
        client = make(client_id, self.broker, topic, keep)
        try:
            full.wait(self.seconds)
            n = len(values)  # Later ones are not acknowledged, so the broker sends them again.
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, _ARROW) as stream:
                stream.write_table(pa.table([values[:n], times[:n]], schema=_ARROW))
            log.write(partition.name, out.getvalue().to_pybytes())
            if hasattr(client, "acknowledge"):
                client.acknowledge(n)
        finally:
            client.stop()

    def commit(self, end: dict) -> None:
        """The log stays: it is the only copy of the messages."""


class MqttDataSource(DataSource):
    """``spark.readStream.format("mqtt")``: ``value, timestamp`` per message."""

    @classmethod
    def name(cls) -> str:
        return "mqtt"

    def schema(self) -> str:
        return "value string, timestamp timestamp"

    def streamReader(self, schema):
        return MqttStreamReader(self.options, getattr(type(self), "client_factory", None))


def mqtt_stream(
    spark: SparkSession,
    broker_url: str,
    topic: str,
    client_id: str = "meterflow",
    *,
    client_factory=None,
    log_path: str | None = None,
    shares: int = 1,
    slice_seconds: float = 5,
) -> DataFrame:
    """Subscribe to one MQTT topic: ``value`` as received and ``timestamp`` of arrival.

    ``log_path`` is a folder in shared storage.  A query that shall go on after
    a restart needs the same one again, as it needs the same checkpoint;
    without it the log goes to a new folder under the session's checkpoint dir.
    """
    source = MqttDataSource
    if callable(client_factory):
        source = type("MqttDataSourceWithClient", (MqttDataSource,), {"client_factory": staticmethod(client_factory)})
    spark.dataSource.register(source)
    log_path = log_path or work_dir(spark, "mqtt-log")
    options = {"brokerUrl": broker_url, "topic": topic, "clientId": client_id, "logPath": log_path, "shares": shares, "sliceSeconds": slice_seconds}
    reader = spark.readStream.format("mqtt").options(**options)
    if isinstance(client_factory, str):
        reader = reader.option("clientFactory", client_factory)
    return reader.load()
