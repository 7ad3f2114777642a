"""Time series packed into blocks for bulk loading into a time-series database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["metric", "host", "other", "rack"]


def hourly_blocks(readings: DataFrame, low: int = 1, high: int = 100) -> DataFrame:
    """``metric, host, other, rack, hour, timestamps, values, points``: one row per series and hour.

    Takes readings with ``low < score < high`` and their ``timestamp,
    partition, offset``.  The database keeps one value per series and second,
    that of the latest event; ties go to the later broker time, then the higher
    partition and offset.  So a block holds at most 3,600 values, however many
    ``points`` were sent.
    """
    kept = readings.where((F.col("score") > low) & (F.col("score") < high) & F.col("time").isNotNull())
    tags = [F.col("tags")[t].alias(t) for t in SERIES[1:]]
    newest = F.max(F.struct(F.unix_millis("time"), "timestamp", "partition", "offset", "score"))["score"].alias("value")
    seconds = kept.groupBy(F.col("name").alias("metric"), *tags, F.unix_seconds("time").alias("second")).agg(newest, F.count("*").alias("sent"))
    hour = F.timestamp_seconds(F.floor(F.col("second") / 3600) * 3600).alias("hour")
    blocks = seconds.groupBy(*SERIES, hour).agg(F.array_sort(F.collect_list(F.struct("second", "value"))).alias("kept"), F.sum("sent").alias("points"))
    return blocks.select(*SERIES, "hour", F.col("kept.second").alias("timestamps"), F.col("kept.value").alias("values"), "points")
