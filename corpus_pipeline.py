"""Corpus pipeline: from raw documents to sampled token pieces.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, personal data is replaced, and the rest is cut
into pieces.  Every stage takes ``(spark, docs, folder)`` and returns the
documents it keeps; between stages they lie in Parquet under the session's
checkpoint folder, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontamination, near_duplicates, pieces, surrogates, toxicity
from meterflow.llm.common import join_small, read_table, saved, short_batches
from meterflow.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without toxic language; the model learns from the labelled ones among them."""
    short_batches(spark)
    labels = read_table(spark, folder, "labels")
    judged = toxicity.severity(docs.select("doc_id", "text"), toxicity.fit(toxicity.labelled_texts(docs, labels)))
    return join_small(docs, saved(judged.where("toxic").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    short_batches(spark)
    copies = near_duplicates.similar_groups(docs).where("doc_id != component_id").select("doc_id")
    kept = join_small(docs, saved(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    # Of rows with the same id the first in column order stays.
    once = join_small(kept, repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return join_small(kept, repeated, "doc_id", "left_anti").select(docs.columns).union(once.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return join_small(docs, saved(leaks), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data; ``n_chars`` follows the new text."""
    short_batches(spark)
    replaced = surrogates.replace_entities(docs, surrogates.DEFAULT_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the ``pieces`` of their text."""
    short_batches(spark)
    return pieces.encode(docs, F.col("doc_id"), pieces.model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs, out = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
