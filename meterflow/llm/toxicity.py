"""Toxicity as ordinal severity: a cumulative-link regression on sparse text features.

Features are words and word beginnings (insults take endings) that labelled
toxic texts use far more often than others.  One weight vector serves all
severity thresholds: ``P(grade > k) = sigmoid(score - threshold_k)``; the sum of
these probabilities is the expected severity of a text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import PerWord, read_table, saved

#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 10_000

#: Features of the model, at most.
FEATURES = 4096

#: Toxic documents a feature must occur in.
MIN_SUPPORT = 4

#: Lengths of the word beginnings used as features besides whole words.
PREFIXES = range(3, 9)

LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if n < len(word))]


@dataclass(frozen=True)
class SeverityModel:
    """Weights shared by all thresholds, and the rising thresholds between the grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def exceeding(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for every score (rows) and threshold (columns)."""
        return 1 / (1 + np.exp(np.clip(np.asarray(self.thresholds)[None, :] - scores[:, None], -60, 60)))


def _feature_counts(sample: DataFrame) -> DataFrame:
    """``feature, n_toxic, n``: labelled documents with each feature, summed per task first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, toxic = Counter(), Counter()
        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"], strict=True):
                found = {f for w in set(LETTERS.findall((text or "").lower())) for f in word_features(w)}
                every.update(found)
                if is_toxic:
                    toxic.update(found)
        names = pd.Series(list(every), dtype=object)
        yield pd.DataFrame({"feature": names, "n": list(every.values()), "n_toxic": [toxic[f] for f in every]})

    return (
        sample.mapInPandas(count, "feature string, n long, n_toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    )


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS, grade_count: int = 3) -> SeverityModel:
    """Model from rows ``doc_id, text, toxic``; only the ``training_rows`` first by id hash are used.

    Labels say toxic or not.  Toxic texts are graded 1 to ``grade_count - 1`` by
    how many of their words are telling features, in equally large groups.
    Without toxic rows the model finds nothing toxic.
    """
    sample = saved(
        labelled.where("toxic is not null").select("doc_id", "text", (F.col("toxic") > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).repartition(16)
    )
    rows, toxic_rows = sample.agg(F.count("*"), F.count_if("toxic")).first()
    base = toxic_rows / max(rows, 1)
    excess = (F.col("n_toxic") - base * F.col("n")) / F.sqrt(F.col("n") * (base * (1 - base) + 1e-9))
    chosen = (
        _feature_counts(sample).where((F.col("n_toxic") >= MIN_SUPPORT) & (F.col("n_toxic") > 0.6 * F.col("n")))
        .orderBy(F.desc(excess), "feature").limit(FEATURES).select("feature").collect()
    )
    names = [r["feature"] for r in chosen]
    index = {name: i for i, name in enumerate(names)}

    @F.pandas_udf("array<int>")
    def hits(texts: pd.Series) -> pd.Series:
        known = PerWord(lambda w: [index[f] for f in word_features(w) if f in index])
        return texts.map(lambda t: [i for w in LETTERS.findall((t or "").lower()) for i in known[w]])

    found = sample.select("toxic", hits("text").alias("hits")).toPandas()
    return _fit_weights(names, found["hits"].tolist(), found["toxic"].to_numpy(dtype=bool), grade_count)


def _fit_weights(names: list[str], hits: list, toxic: np.ndarray, grade_count: int, steps: int = 800) -> SeverityModel:
    """Maximum likelihood of the cumulative-link model with a ridge penalty, by Adam steps."""
    doc = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    feature = np.concatenate([np.asarray(h, dtype=np.int64) for h in hits]) if len(doc) else np.zeros(0, np.int64)
    cell, counts = np.unique(doc * max(len(names), 1) + feature, return_counts=True)
    doc, feature, value = cell // max(len(names), 1), cell % max(len(names), 1), np.log2(1 + counts)
    grades = np.zeros(len(hits), dtype=np.int64)
    if toxic.any():
        ranks = pd.Series([len(h) for h in np.array(hits, dtype=object)[toxic]]).rank(method="first").to_numpy() - 1
        grades[toxic] = 1 + (ranks * (grade_count - 1) // toxic.sum()).astype(np.int64)
    # Parameters: weights, first threshold, logarithms of the steps to the next ones.
    theta = np.concatenate([np.zeros(len(names)), [2.0], np.zeros(grade_count - 2)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, cuts = theta[: len(names)], _cuts(theta[len(names) :])
        score = np.bincount(doc, w[feature] * value, len(hits))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        with np.errstate(over="ignore"):
            upper, lower = (1 / (1 + np.exp(score - edges[grades + i])) for i in (1, 0))
        p = np.maximum(upper - lower, 1e-12)
        pull = upper + lower - 1
        by_cut = np.bincount(grades, upper * (1 - upper) / p, grade_count)[:-1] - np.bincount(grades, lower * (1 - lower) / p, grade_count)[1:]
        by_step = np.concatenate([[by_cut.sum()], np.exp(theta[len(names) + 1 :]) * np.cumsum(by_cut[::-1])[::-1][1:]])
        gradient = np.concatenate([np.bincount(feature, pull[doc] * value, len(names)) - 0.01 * w, by_step]) / max(len(hits), 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return SeverityModel(dict(zip(names, theta[: len(names)].tolist(), strict=True)), _cuts(theta[len(names) :]).tolist())


def _cuts(free: np.ndarray) -> np.ndarray:
    return free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` (all columns) plus ``severity``, ``grade`` and ``toxic``.

    ``severity`` is the expected grade, ``grade`` the number of thresholds
    passed with a probability of at least one half, ``toxic`` whether that is
    any.  Null and empty texts have no features.  The added names replace
    columns that ``docs`` already has under them.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = weights.value
        known = PerWord(lambda w: [f for f in word_features(w) if f in model.weights])
        for texts in batches:
            scores = []
            for text in texts:
                counts = Counter(f for w in LETTERS.findall((text or "").lower()) for f in known[w])
                scores.append(sum(model.weights[f] * np.log2(1 + n) for f, n in sorted(counts.items())))
            above = model.exceeding(np.asarray(scores, dtype=float))
            yield pd.DataFrame({"severity": above.sum(axis=1), "grade": (above >= 0.5).sum(axis=1)})

    return (
        docs.withColumn("severity", grade(F.col("text")))
        .withColumn("grade", F.col("severity.grade"))
        .withColumn("severity", F.col("severity.severity"))
        .withColumn("toxic", F.col("grade") > 0)
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, text, toxic`` of the first ``rows`` labels by id hash that ``docs`` has a text for."""
    chosen = (
        labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(saved(chosen)), "doc_id")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every row of ``documents``, learned from ``labels``: ``doc_id, severity, grade, toxic``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return severity(docs, fit(labelled_texts(docs, read_table(spark, folder, "labels")))).drop("text")
