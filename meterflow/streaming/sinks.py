"""Stream sinks: console, Kafka, JSON files and materialized result tables.

A result table keeps every micro-batch's output in its own folder
``batch=<id>``, written with overwrite.  A batch re-run after a failure
rewrites the same folder, so the table is exactly-once even though
``foreachBatch`` is at-least-once.  Readers pick the rows they need:
all batches for append output, the last batch for complete output and the
latest row per key for update output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterflow.session import file_system
from meterflow.sources.kafka import ALERTS_TOPIC


def to_console(df: DataFrame, mode: str = "append", *, truncate: bool = False, rows: int = 20) -> DataStreamWriter:
    """Print each trigger's result (no checkpoint: a restart starts over)."""
    return (
        df.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", truncate)
        .option("numRows", rows)
    )


def to_kafka(
    df: DataFrame,
    servers: str,
    checkpoint: str,
    topic: str = ALERTS_TOPIC,
    *,
    mode: str = "update",
    acks: str = "all",
) -> DataStreamWriter:
    """Publish ``key, value`` rows to ``topic``, waiting for ``acks`` replicas."""
    if not servers:
        raise ValueError("bootstrap servers are required")
    return (
        df.writeStream.format("kafka")
        .outputMode(mode)
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", acks)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )


def publish(df: DataFrame, servers: str, topic: str, *, acks: str = "all") -> None:
    """Batch-publish ``key, value`` rows to a Kafka topic, waiting for ``acks`` replicas."""
    if not servers:
        raise ValueError("bootstrap servers are required")
    (
        df.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", acks)
        .option("topic", topic)
        .save()
    )


def to_json_files(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append rows as JSON lines files; the file sink's log makes restarts exactly-once."""
    if not path:
        raise ValueError("an output path is required")
    return (
        df.writeStream.format("json")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )


def batch_dir(path: str, batch_id: int | str) -> str:
    """Folder of one micro-batch's rows in a result table."""
    return path.rstrip("/") + f"/batch={batch_id}"


def write_batch(batch: DataFrame, batch_id: int | str, path: str) -> None:
    """Write one micro-batch's rows to its own folder (idempotent on re-run)."""
    batch.write.mode("overwrite").parquet(batch_dir(path, batch_id))


def remove_batch(path: str, batch_id: int | str) -> None:
    """Remove one micro-batch's rows.  Only for batches that the caller wrote itself."""
    files, folder = file_system(batch_dir(path, batch_id))
    files.delete_dir(folder)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows with the name of their ``batch`` as text; none if nothing has been written yet."""
    with_batch = f"{schema}, batch string"
    try:
        return spark.read.schema(with_batch).option("basePath", path).parquet(path.rstrip("/") + "/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The filter tells the optimizer that there are no rows, so that joins with them cost nothing.
        return spark.createDataFrame([], with_batch).where(F.lit(False))


def to_table(df: DataFrame, path: str, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    """Materialize a stream's output under ``path``, one folder per micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)

    return (
        df.writeStream.foreachBatch(sink)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )


def _batches(spark: SparkSession, path: str, schema) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path.rstrip("/") + "/batch=*")


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows of an append-mode table."""
    return _batches(spark, path, schema).drop("batch")


def read_complete(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The last batch of a complete-mode table: the whole result at that trigger."""
    rows = _batches(spark, path, schema)
    last = rows.select(F.max("batch")).scalar()
    return rows.where(F.col("batch") == last).drop("batch")


def read_updated(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The latest row per key of an update-mode table.

    A ``max`` over ``struct(batch, row)`` per key: an aggregate Spark combines
    map-side, so a key updated in every batch never gathers in one task.
    """
    rows = _batches(spark, path, schema)
    cols = [c for c in rows.columns if c != "batch"]
    values = [c for c in cols if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_latest"))
    return latest.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in cols])
