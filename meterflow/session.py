"""Session helpers shared by the jobs."""

from __future__ import annotations

import contextlib
import os
import uuid

from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Window bounds and minute buckets are epoch-aligned instants either way,
    but text renderings of times and streaming watermarks on converted
    columns are easiest to reason about in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def utc_text(ts: Column, pattern: str) -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_from_text(text: Column, pattern: str) -> Column:
    """Parse UTC wall-clock text into an instant, whatever the session zone.

    Text that does not match the pattern gives null.
    """
    return F.from_utc_timestamp(F.try_to_timestamp(text, F.lit(pattern)), F.current_timezone())


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when it is unset.

    Uses ``spark.checkpoint.dir`` (a folder every executor can reach on a
    cluster).  Only a local session (``local[...]`` master, as in tests) falls
    back to a new folder under the system temp directory; on a cluster a
    machine-local folder would lose data, so an unset setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        base = tempfile.mkdtemp(prefix="meterflow-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:") and not base.startswith("file://"):
        base = base[len("file:") :]  # Hadoop's form of a local path
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for checkpoints and job outputs under the shared checkpoint dir."""
    return _join(checkpoint_base(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder in shared storage, for use outside Spark's readers and writers."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1).replace("s3n://", "s3://", 1))


def _join(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def streaming_defaults(spark: SparkSession, *, state_partitions: int | None = None, rocksdb: bool = True) -> None:
    """Settings to apply before a stateful query first starts.

    The number of state partitions is fixed by a query's first checkpoint, so
    ``state_partitions`` (the shuffle partitions of stateful operators) must be
    chosen for the largest expected state up front.  RocksDB keeps window and
    count state off the JVM heap, so state can outgrow executor memory.  A
    setting the session already has is left alone.
    """
    if state_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if rocksdb and (not current or current.endswith("HDFSBackedStateStoreProvider")):
        spark.conf.set(key, ROCKSDB_STATE_STORE)


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Use another value of a session setting inside the block."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shuffle_partitions(spark: SparkSession, n: int):
    """Use ``n`` shuffle partitions inside the block (for a stateful query's first start).

    A stateful query fixes its state partition count at its first start, so
    this only needs to hold while the query starts and runs.
    """
    return setting(spark, "spark.sql.shuffle.partitions", str(n))
