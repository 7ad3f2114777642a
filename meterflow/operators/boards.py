"""A board of each host's latest reading per metric, merged from any number of parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST = ["time", "broker_ts", "partition", "offset", "score", "rack"]

BOARD = "host string, name string, time timestamp, broker_ts timestamp, partition int, offset long, score long, rack string, readings long"


def counted(readings: DataFrame) -> DataFrame:
    """Rows of the readings table as boards of one reading each."""
    return readings.select("host", "name", *LATEST, F.lit(1).cast("long").alias("readings"))


def merged(boards: DataFrame) -> DataFrame:
    """One row per ``host`` and ``name``: the latest event, and all ``readings`` counted.

    Ties go to the later broker time, then the higher partition and offset, so
    the order of the rows does not matter.
    """
    found = boards.groupBy("host", "name").agg(F.max(F.struct(*LATEST)).alias("latest"), F.sum("readings").alias("readings"))
    return found.select("host", "name", "latest.*", "readings")
