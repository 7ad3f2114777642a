"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import checkpoint_base

#: A word is a run of characters other than ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; null or blank text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_BREAK))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no rework."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers few rows at a time from now on: whole texts are long, and a worker holds several copies of a batch."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def join_small(left: DataFrame, right: DataFrame, on: str | list[str], how: str, most_rows: int = 1_000_000) -> DataFrame:
    """Join that broadcasts ``right`` only when it has at most ``most_rows`` rows.

    ``right`` should hold a few narrow columns and be cheap to count (a saved
    table).  Above the bound Spark shuffles both sides.
    """
    small = right.limit(most_rows + 1).count() <= most_rows
    return left.join(F.broadcast(right) if small else right.hint("merge"), on, how)


class PerWord(dict):
    """Results of a function of one word, computed once per distinct word of a task.

    Corpora repeat their words, so per-word work costs one lookup per
    occurrence.  The table starts afresh at ``most`` words to bound memory.
    """

    def __init__(self, function, most: int = 300_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.function(word)
        return value
