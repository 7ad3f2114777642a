"""Connected components of a link table, by repeatedly pointing nodes at their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; ``links`` has long columns ``a, b``.

    ``root`` is the smallest node of the component.  Each pass first hangs the
    larger neighbours of a node on its smallest one, then the smaller ones, so
    chains shorten by half and a few passes suffice.  No pass adds links.
    """
    own = Window.partitionBy("a")
    links = saved(links.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        hung = (
            both.withColumn("least", F.least(F.min("b").over(own), "a"))
            .where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        links = saved(
            hung.withColumn("least", F.min("b").over(own))
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
