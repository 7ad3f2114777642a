"""What a running window query does with a topic that arrives in micro-batches.

A capture is cut into batches of broker time, and every record is judged by the
watermark that a running query has when its batch arrives.  One distributed
pass answers this for the whole capture; only one row per batch is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import checkpoint_base


def judged_by_batch(readings: DataFrame, size: str = "1 minute", *, window: str = "10 seconds", delay_ms: int = 5000) -> DataFrame:
    """Timed readings plus ``batch_start, watermark, window_start, window_end, refused``.

    ``readings`` carry their broker ``timestamp``.  The records of one
    epoch-aligned ``size`` of broker time arrive as one batch; empty batches are
    none.  A query judges a batch by the latest event time up to two batches
    before it, minus ``delay_ms``, and refuses readings whose window ends by then.
    """
    checkpoint_base(readings.sparkSession)
    # Saved, so that the watermarks and the judgement decode the payloads once.
    readings = readings.withColumn("batch_start", F.window("timestamp", size).start).checkpoint()
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -2)
    latest = readings.groupBy("batch_start").agg(F.max(F.unix_micros("time")).alias("latest"))
    marks = latest.select("batch_start", F.timestamp_micros(F.max("latest").over(earlier) - delay_ms * 1000).alias("watermark"))
    # One row per batch, so a few thousand for a day of the topic.
    timed = readings.where("time is not null").join(F.broadcast(marks), "batch_start")
    ends = F.window("time", window)
    judged = timed.withColumn("window_start", ends.start).withColumn("window_end", ends.end)
    return judged.withColumn("refused", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def corrections(judged: DataFrame, min_avg: float = 30) -> DataFrame:
    """``name, start, end, action, published_avg, final_avg``: window alerts that a running query got wrong.

    After each batch the query publishes the mean of every window that gained
    an accepted reading, if it is at least ``min_avg``.  ``action`` says how to
    put right the last one published, given all readings: ``withdraw``, ``add``
    or ``change`` it.
    """
    accepted = ~F.col("refused")
    sums = judged.groupBy("name", "window_start", "window_end", "batch_start").agg(
        F.sum("score").alias("total"),
        F.count("score").alias("n"),
        F.sum(F.when(accepted, F.col("score"))).alias("seen_total"),
        F.count(F.when(accepted, F.col("score"))).alias("seen_n"),
        F.max(accepted).alias("gained"),
    )
    so_far = Window.partitionBy("name", "window_start").orderBy("batch_start")
    mean = F.try_divide(F.sum("seen_total").over(so_far), F.sum("seen_n").over(so_far))
    published = F.when(F.col("gained") & (F.col("mean") >= min_avg), F.struct("batch_start", "mean"))
    windows = sums.withColumn("mean", mean).groupBy("name", "window_start", "window_end").agg(
        F.max(published)["mean"].alias("published_avg"), F.try_divide(F.sum("total"), F.sum("n")).alias("final_avg")
    )
    action = (
        F.when(F.col("published_avg").isNull(), F.when(F.col("final_avg") >= min_avg, "add"))
        .when(F.col("final_avg") < min_avg, "withdraw")
        .when(F.col("final_avg") != F.col("published_avg"), "change")
    )
    wrong = windows.withColumn("action", action).where("action is not null")
    return wrong.select("name", F.col("window_start").alias("start"), F.col("window_end").alias("end"), "action", "published_avg", "final_avg")
