"""TCP socket lines as a stream (Spark's built-in socket source).

The socket source keeps no offsets: lines sent while the query is stopped are
not replayed.  It is meant for tests and demos, as in Spark itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``value, timestamp``: one row per text line with its arrival time."""
    if not host or not port:
        raise ValueError("host and port are required")
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
    )


# Processing-time interval of the per-batch socket jobs.
SOCKET_BATCH_INTERVAL = "5 seconds"
