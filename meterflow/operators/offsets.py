"""Which records of a topic have been taken in: runs of consecutive offsets.

Records are named by ``(partition, offset)``.  An index keeps one row per
unbroken run, so it stays small however long the topic is.  Runs are kept
within blocks of offsets, which turns the search for a record's run into an
equality join and splits a busy topic partition over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20

INDEX = "partition int, block long, first_offset long, last_offset long, loaded long, refused long, first_time timestamp, last_time timestamp"


def _block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", F.floor(F.col("offset") / BLOCK))


def runs(records: DataFrame) -> DataFrame:
    """Index rows of distinct records with their ``reason`` of refusal (null: loaded) and event ``time``."""
    in_order = Window.partitionBy("partition", "block").orderBy("offset")
    numbered = _block(records).withColumn("run", F.col("offset") - F.row_number().over(in_order))
    loaded = F.col("reason").isNull()
    found = numbered.groupBy("partition", "block", "run").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.when(loaded, 1)).alias("loaded"),
        F.count(F.when(~loaded, 1)).alias("refused"),
        F.min(F.when(loaded, F.col("time"))).alias("first_time"),
        F.max(F.when(loaded, F.col("time"))).alias("last_time"),
    )
    return found.drop("run")


def missing(records: DataFrame, index: DataFrame) -> DataFrame:
    """Records that no run of ``index`` holds."""
    known = index.select(F.col("partition").alias("_partition"), F.col("block").alias("_block"), "first_offset", "last_offset")
    inside = (F.col("partition") == F.col("_partition")) & (F.col("block") == F.col("_block")) & F.col("offset").between(F.col("first_offset"), F.col("last_offset"))
    return _block(records).join(known, inside, "left_anti").drop("block")


def _merged(index: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``index`` whose offsets follow on each other made one, within ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("first_offset")
    starts = ~(F.lag("last_offset").over(in_order) + 1).eqNullSafe(F.col("first_offset"))
    first = F.last(F.when(starts, F.col("first_offset")), ignorenulls=True).over(in_order)
    totals = [F.max("last_offset").alias("last_offset"), F.sum("loaded").alias("loaded"), F.sum("refused").alias("refused")]
    times = [F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")]
    return index.withColumn("_first", first).groupBy(*keys, "_first").agg(*totals, *times).withColumnRenamed("_first", "first_offset")


def compacted(index: DataFrame) -> DataFrame:
    """The same index with as few rows as its blocks allow."""
    return _merged(index, "partition", "block")


def gaps_between(index: DataFrame) -> DataFrame:
    """One row per longest unbroken run of a topic partition; where one ends and another starts, records are missing."""
    return _merged(compacted(index), "partition")
