"""SQL over DataFrames and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, view: str, text: str) -> DataFrame:
    """Register ``df`` (a table, a stream, or an aggregate of a stream) as ``view`` and run ``text``.

    On a streaming DataFrame the result is itself a stream; write it with the
    output mode its shape allows (append for row-by-row queries, update or
    complete for aggregates).
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(text)
