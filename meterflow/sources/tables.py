"""Topic tables kept as Parquet, read as batch tables or replayed as streams.

A folder holds one Parquet data set per topic capture (``kafka_readings``,
``mqtt_readings``, ``socket_lines``, ``token_messages``, ``alert_records``)
with the same columns a live source returns, so every job runs unchanged on
a capture or on the live stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the ``name`` data set in ``folder``."""
    if "://" in folder:
        return folder.rstrip("/") + f"/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *, spread: bool = True) -> DataFrame:
    """Batch read of one captured topic; Parquet pushdown and pruning apply.

    With ``spread``, a data set with fewer input splits than the cluster's
    default parallelism (a small capture stored as one row group) is spread
    round-robin over that many partitions, so decoding uses every core.
    Large data sets already have more splits than cores and are left as read.
    """
    df = spark.read.parquet(table_path(folder, name))
    return _spread(spark, df, df) if spread else df


def _spread(spark: SparkSession, df: DataFrame, batch: DataFrame) -> DataFrame:
    cores = spark.sparkContext.defaultParallelism
    splits = batch.rdd.getNumPartitions()
    return df.repartition(cores) if splits < cores else df


def replay_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay a captured topic as a stream (a file source over its Parquet files).

    The schema is taken from the data set's footer, since a streaming file
    source needs it up front.  A data set stored as a single file is picked out
    of its folder with ``pathGlobFilter``.  The whole capture is one
    micro-batch, so results do not depend on how it is cut into files; with
    ``max_files_per_trigger`` event-time state and watermarks advance batch by
    batch as they would on the live topic.
    Micro-batches of a capture with fewer splits than cores are spread as in
    ``read_table``.
    """
    path = table_path(folder, name)
    batch = spark.read.parquet(path)
    schema = batch.schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(batch, name):
        stream = reader.parquet(path)
    else:
        parent = path.rsplit("/", 1)[0]
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(parent)
    return _spread(spark, stream, batch)


def _is_dir(batch: DataFrame, name: str) -> bool:
    """Whether the data set is a directory of part files rather than one ``<name>.parquet`` file."""
    single = f"/{name}.parquet"
    return not all(f.rstrip("/").endswith(single) for f in batch.inputFiles())
