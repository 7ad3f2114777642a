"""Exact token-length statistics for choosing a context limit.

Documents are encoded once and reduced to a histogram of their encoded
lengths.  Suffix sums over the histogram then answer, for every context limit,
how many documents are longer, how many tokens survive truncation, and which
quantile a length stands for, without touching the texts again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.byte_pieces import encoding, token_ids
from meterflow.llm.common import read_table, saved

#: Lengths per block of the two-level suffix sums.
BLOCK = 1024


def token_lengths(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """One row ``n_tokens`` per document; null and empty texts have length 0.

    ``rank_file`` is read on the driver and shipped to the tasks, so it need
    not exist on the executors.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.pandas_udf("long")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoding(ranks.value)
        for texts in batches:
            yield pd.Series([len(token_ids(encoder, t)) if t else 0 for t in texts], dtype="int64")

    return docs.select(length(F.col(text_col)).alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each length."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_table(histogram: DataFrame) -> DataFrame:
    """Suffix sums of a length histogram, one row per length that occurs.

    Returns ``n_tokens, n_docs, docs_longer, tokens_longer, tokens_kept,
    quantile``: the documents longer than ``n_tokens`` and their tokens, the
    tokens left when every document is cut at ``n_tokens``, and the share of
    documents no longer than it.  An empty histogram gives no rows.

    Lengths are summed in blocks of ``BLOCK``; only one row per block passes
    through a single task.
    """
    hist = saved(histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    tokens = F.col("n_docs") * F.col("n_tokens")
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        hist.groupBy("block")
        .agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_docs"),
            F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_docs"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("later_docs")
    tokens_longer = F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("later_tokens")
    all_tokens = hist.agg(F.sum(tokens).alias("all_tokens")).scalar()
    return (
        hist.join(blocks, "block")
        .select("n_tokens", "n_docs", "all_docs", docs_longer.alias("docs_longer"), tokens_longer.alias("tokens_longer"))
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (all_tokens - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_kept"),
            ((F.col("all_docs") - F.col("docs_longer")) / F.col("all_docs")).alias("quantile"),
        )
    )


def truncated_totals(table: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit, docs_longer, tokens_kept`` for any limits, read off a context table.

    Between two lengths that occur no document ends, so the longest length up
    to the limit answers it: each longer document adds one token per step.
    """
    spark = table.sparkSession
    asked = spark.createDataFrame([(int(c),) for c in limits], "context_limit long")
    all_docs = table.agg(F.sum("n_docs")).scalar()
    best = (
        F.broadcast(asked)
        .join(table, F.col("n_tokens") <= F.col("context_limit"), "left")
        .groupBy("context_limit")
        .agg(F.max_by(F.struct("n_tokens", "docs_longer", "tokens_kept"), "n_tokens").alias("r"))
    )
    longer = F.coalesce(F.col("r.docs_longer"), all_docs, F.lit(0))
    return best.select(
        "context_limit",
        longer.alias("docs_longer"),
        (F.coalesce(F.col("r.tokens_kept"), F.lit(0)) + longer * (F.col("context_limit") - F.coalesce(F.col("r.n_tokens"), F.lit(0)))).alias("tokens_kept"),
    )


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Context table of the ``documents`` of a corpus folder, with the multilingual byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return context_table(length_histogram(token_lengths(read_table(spark, folder, "documents"), ranks)))
