"""Bounded-memory estimates: frequent tokens, distinct hosts, score quantiles."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.session import checkpoint_base

_SUMMARY = T.StructType([T.StructField("word", T.StringType()), T.StructField("c", T.LongType())])


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch is counted exactly and merged into the running summary;
    when more than ``k`` counters remain, the (k+1)-th largest count is
    subtracted from all and non-positive counters are dropped.  Estimates
    are never above the true count and at most ``n / (k + 1)`` below it.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            if pdf.empty:
                continue
            seen += int(pdf["word"].notna().sum())
            vc = pdf["word"].value_counts(dropna=True)
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        # The partition's token total rides along as the one row with a null word.
        words = list(counts.index.astype(object)) + [None]
        yield pd.DataFrame({"word": words, "c": list(counts.values.astype("int64")) + [seen]})

    return summarize


def frequent_tokens(tokens: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """``word, est_total`` for tokens that make up at least ``support`` of all tokens.

    A mergeable Misra-Gries sketch: every partition keeps at most ``k``
    counters (``k + 1 > 2 / error``), the partition summaries are summed per
    word by an ordinary distributed aggregation, and the merged summary is
    reduced by its (k+1)-th largest count, found with a bounded top-k.
    Estimates are at most ``n / (k + 1) <= error * n / 2`` below the truth, so
    reporting estimates at or above ``(support - error / 2) * n`` reports every
    token with true share ``support`` and none below ``support - error``.
    Memory per task is ``O(k)`` whatever the data size.
    """
    k = int(2.0 / error)
    checkpoint_base(tokens.sparkSession)
    words = tokens.select(F.col("word").cast("string").alias("word"))
    # One pass over the tokens; the small summaries (k + 1 rows per partition) are kept so the
    # total and the merge both read them instead of the tokens.
    summaries = words.mapInPandas(_misra_gries(k), _SUMMARY).checkpoint()
    total = summaries.where(F.col("word").isNull()).select(F.sum("c")).scalar()
    merged = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("c").alias("c"))
    top = merged.orderBy(F.desc("c")).limit(k + 1)
    cut = top.select(F.when(F.count(F.lit(1)) > F.lit(k), F.min("c")).otherwise(F.lit(0))).scalar()
    est = merged.select("word", (F.col("c") - cut).alias("est_total"))
    floor = (F.lit(support) - F.lit(error) / 2) * total
    return est.where((F.col("est_total") > 0) & (F.col("est_total") >= floor))


def distinct_per_window(
    readings: DataFrame,
    size: str = "1 minute",
    *,
    value: str = "tags.host",
    time: str = "time",
    rsd: float = 0.01,
    alias: str = "hosts",
) -> DataFrame:
    """``start, end, <alias>``: HyperLogLog++ estimate of distinct non-null ``value`` per window."""
    return (
        readings.groupBy(F.window(F.col(time), size).alias("w"))
        .agg(F.approx_count_distinct(F.col(value), rsd).alias(alias))
        .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), alias)
    )


def quantiles_per_window(
    readings: DataFrame,
    size: str = "1 minute",
    *,
    by: str = "name",
    value: str = "score",
    time: str = "time",
    accuracy: int = 1000,
) -> DataFrame:
    """``by, start, end, n, p50, p95`` per window from a mergeable quantile sketch.

    ``percentile_approx`` returns values that occur in the group with rank
    error at most ``n / accuracy``; groups without a non-null value are left out.
    """
    q = F.percentile_approx(F.col(value), [0.5, 0.95], accuracy)
    return (
        readings.where(F.col(value).isNotNull())
        .groupBy(by, F.window(F.col(time), size).alias("w"))
        .agg(F.count(F.col(value)).alias("n"), q.alias("q"))
        .select(
            by,
            F.col("w.start").alias("start"),
            F.col("w.end").alias("end"),
            "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p95"),
        )
    )
