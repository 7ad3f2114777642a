"""Late readings: rows a watermark on event time would refuse.

A reading is late when the largest event time among all readings before it
in broker order exceeds its own event time by more than the delay.  That is
a prefix maximum over one global order, which a plain unpartitioned window
would compute in a single task.  Here it is a parallel prefix scan:

1. range-partition the narrow ``(broker_ts, partition, offset, time)`` rows
   by the order key and sort within partitions (Spark samples the key, so a
   hot device or a burst is split across partitions like any other range);
2. checkpoint, which fixes the partition boundaries for the two passes below (the
   narrow rows are checkpointed before partitioning too, so the range sampler and the
   shuffle do not decode the payloads twice);
3. take each partition's maximum event time -- one row per partition -- and
   turn it into a carry-in, the maximum over all earlier partitions;
4. scan each partition in order with its carry-in (Arrow batches, pandas
   ``cummax``) and keep rows behind by more than the delay.

Records equal in all three order columns are copies with the same event
time, so whether one copy counts as "before" the other cannot change the
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.session import checkpoint_base

ORDER = ["broker_ts", "partition", "offset"]

_OUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("time_us", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("behind_us", T.LongType()),
    ]
)


def late_readings(
    readings: DataFrame,
    delay_ms: int = 5000,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """``partition, offset, time, broker_ts, behind_ms`` for late readings.

    ``readings`` are decoded records with ``timestamp`` (broker time),
    ``partition``, ``offset`` and ``time`` (event time).  Readings with a null
    event time are never late and move no maximum, so they are left out of
    the scan.  ``partitions`` sets the number of scan ranges (default: the
    session's shuffle partitions).
    """
    spark = readings.sparkSession
    checkpoint_base(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    narrow = readings.where(F.col("time").isNotNull()).select(
        F.col("timestamp").alias("broker_ts"),
        "partition",
        "offset",
        F.unix_micros(F.col("time")).alias("time_us"),
    )
    # Range partitioning samples its input and then shuffles it; reading a checkpoint of the
    # narrow rows decodes the payloads once instead of twice.
    narrow = narrow.checkpoint()
    ranged = narrow.repartitionByRange(n, *ORDER).sortWithinPartitions(*ORDER).checkpoint()
    ranged = ranged.withColumn("_pid", F.spark_partition_id())

    maxima = ranged.groupBy("_pid").agg(F.max("time_us").alias("_pmax"))
    # One row per range: small and bounded by n, so a single-partition window is fine.
    carry = maxima.select(
        "_pid",
        F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    with_carry = ranged.join(F.broadcast(carry), "_pid", "left")

    delay_us = delay_ms * 1000

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running = None
        for pdf in batches:
            if pdf.empty:
                continue
            if running is None:
                c = pdf["_carry"].iloc[0]
                running = None if pd.isna(c) else int(c)
            t = pdf["time_us"].astype("int64")
            prev = t.cummax().shift(1)
            if running is not None:
                prev = prev.fillna(running).clip(lower=running)
                prev.iloc[0] = running
            behind = prev - t
            late = behind > delay_us
            if late.any():
                out = pdf.loc[late, ["partition", "offset", "time_us", "broker_ts"]].copy()
                out["behind_us"] = behind[late].astype("int64")
                yield out
            top = int(t.max())
            running = top if running is None else max(running, top)

    out = with_carry.select("partition", "offset", "time_us", "broker_ts", "_carry").mapInPandas(scan, _OUT)
    return out.select(
        "partition",
        "offset",
        F.timestamp_micros("time_us").alias("time"),
        "broker_ts",
        F.floor(F.col("behind_us") / 1000).cast("long").alias("behind_ms"),
    )
