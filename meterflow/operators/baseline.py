"""Alerts on departures from a series' own recent level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deviations(windows: DataFrame, *keys: str, span_s: int = 3600, least: int = 10, width: float = 3, narrowest: float = 1) -> DataFrame:
    """``keys..., start, end, score_avg, baseline_avg, band`` for windows far from their series' level.

    A window is compared with those of the same ``keys`` that start in the
    ``span_s`` seconds before it, if there are at least ``least``.  It is far
    off when it differs from their mean by more than ``band``: ``width``
    population standard deviations, but at least ``narrowest``.  Windows that
    gave an alert stay in later baselines; rows with a null key or mean are
    left out.
    """
    whole = windows.dropna(subset=[*keys, "score_avg"])
    before = Window.partitionBy(*keys).orderBy(F.unix_seconds("start")).rangeBetween(-span_s, -1)
    judged = whole.select(
        *keys,
        "start",
        "end",
        "score_avg",
        F.avg("score_avg").over(before).alias("baseline_avg"),
        F.greatest(width * F.stddev_pop("score_avg").over(before), F.lit(float(narrowest))).alias("band"),
        F.count("*").over(before).alias("known"),
    )
    return judged.where((F.col("known") >= least) & (F.abs(F.col("score_avg") - F.col("baseline_avg")) > F.col("band"))).drop("known")
