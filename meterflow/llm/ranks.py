"""Positions in one global order, without sending all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import saved


def ranked(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` plus ``at``, each row's position from 0 in ``order``.

    Rows are dealt over tasks by ranges of the order, so that a frequent first
    key is split by the keys after it.  Only the row count of each range, one
    number per task, passes through a single task.  Rows that are equal in
    ``order`` take neighbouring positions in either sequence.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Saved twice: the range sampler reads its input once more, and the ranges must not change between the two passes.
    rows = saved(saved(df).repartitionByRange(ranges, *order).sortWithinPartitions(*order))
    rows = rows.withColumn("_id", F.monotonically_increasing_id())  # The range's number, then 33 bits for the row's.
    part = F.shiftright("_id", 33)
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    at = F.col("_before") + F.col("_id").bitwiseAND(2**33 - 1)
    return rows.withColumn("_part", part).join(F.broadcast(counts), "_part").withColumn("at", at).drop("_part", "_id", "_before")
