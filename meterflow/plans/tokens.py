"""Jobs over comma-separated token messages (``token_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import tokenize as split_rows
from meterflow.operators import aggregates as agg
from meterflow.operators import approx
from meterflow.plans.common import TOKEN_MESSAGES, topic


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: ``timestamp, value, pos, word``."""
    return split_rows(topic(spark, folder, TOKEN_MESSAGES).select("timestamp", "value"), "value")


def mqtt_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per token over all messages: ``word, total``."""
    return agg.count_by(tokenize(spark, folder).select("word"), "word")


def token_counts_by_minute(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """Occurrences per token per arrival window: ``word, start, end, total``."""
    t = tokenize(spark, folder)
    return (
        t.groupBy("word", F.window("timestamp", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("total"))
        .select("word", F.col("w.start").alias("start"), F.col("w.end").alias("end"), "total")
    )


def token_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent tokens (at least 0.1% of all tokens) with estimated counts."""
    return approx.frequent_tokens(tokenize(spark, folder).select("word"), support=0.001, error=0.0005)
