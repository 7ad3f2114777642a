"""Quality filter: does a document read like the trusted part of the corpus?

Words and word pairs are hashed into a fixed number of buckets.  One pass
counts the buckets over all documents and over a trusted sample; a document's
score is the mean log-likelihood ratio of its n-grams under the two smoothed
multinomials, so long and short texts compare.  Plain word statistics go first:
texts that are too short or mostly repeat themselves fail whatever the score.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import read_table, saved, words

#: Hash buckets of the two multinomials; bounds the model at 512 KB.
BUCKETS = 1 << 16

#: Trusted documents that define the target distribution, at most.
TRUSTED_ROWS = 20_000

#: Weight of the corpus distribution in the trusted one, in n-grams.
SMOOTHING = 10_000

#: Lowest mean log-likelihood ratio that is kept.
MIN_SCORE = -0.1


def _hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def _buckets(hashes: str) -> Column:
    """Buckets of all words and word pairs, from a column of word hashes; the last word pairs with the end."""
    return F.transform(F.concat(F.col(hashes), _pairs(hashes)), lambda h: _bucket(h))


def _bucket(h: Column) -> Column:
    return F.pmod(h, F.lit(BUCKETS)).cast("int")


def _pairs(hashes: str) -> Column:
    """Hashes of each word with the next one."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.lit(2)))


def likelihood_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row with ``ratios``: per bucket, log P(bucket | trusted) - log P(bucket | corpus).

    ``trusted_ids`` holds at most ``TRUSTED_ROWS`` ids, so it is broadcast.
    The trusted counts are smoothed towards the corpus, so a bucket that the
    trusted texts never use counts against a document only if the corpus uses it.
    """
    trusted = trusted_ids.select(F.col(id_col).alias("id"), F.lit(1).alias("trusted")).distinct()
    counts = saved(
        docs.select(F.col(id_col).alias("id"), _hashes(words(F.col(text_col))).alias("h"))
        .join(F.broadcast(trusted), "id", "left")
        .select("trusted", F.explode(_buckets("h")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("trusted").alias("t"))
    )
    totals = counts.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))
    corpus = (F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("all_n", F.lit(0)) + BUCKETS)
    target = (F.coalesce("t", F.lit(0)) + SMOOTHING * corpus) / (F.coalesce("all_t", F.lit(0)) + SMOOTHING)
    return (
        docs.sparkSession.range(BUCKETS)
        .select(F.col("id").cast("int").alias("bucket"))
        .join(counts, "bucket", "left")
        .select("*", totals.select(F.struct("all_n", "all_t")).scalar().alias("all"))
        .select("bucket", "n", "t", "all.*")
        .select("bucket", F.log(target / corpus).alias("ratio"))
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "ratio")))["ratio"].alias("ratios"))
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word statistics per document: ``doc_id, h`` (hashes of its words) and five counts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to an earlier
    line), ``n_repeat_words`` (words inside three-word windows that occur
    twice or more in the text).  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    triples = F.transform(
        F.when(F.size("h") >= 3, F.sequence(F.lit(0), F.size("h") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get("h", i), F.get("h", i + 1), F.get("h", i + 2)),
    )
    found = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter(
        "found",
        lambda x, j: (F.get("found", j - 1)["h"] == x["h"]) | (F.get("found", j + 1)["h"] == x["h"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return (
        docs.select(
            F.col(id_col).alias("doc_id"),
            _hashes(words(text)).alias("h"),
            F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            lines.alias("lines"),
        )
        .select(
            "doc_id",
            "h",
            F.size("h").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            triples.alias("triples"),
        )
        .withColumn("found", F.when(F.size(F.array_distinct("triples")) < F.size("triples"), found))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("triples", "found")
    )


def judge(docs: DataFrame, ratios: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every document, ``base_failed``, ``score`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in
    repeated windows.  ``score`` is the mean log-likelihood ratio of the
    document's n-grams (null without words); documents below ``min_score`` go.
    """
    summed = F.aggregate("h", F.lit(0.0), lambda acc, h: acc + F.get("ratios", _bucket(h))) + F.aggregate(
        _pairs("h"), F.lit(0.0), lambda acc, h: acc + F.get("ratios", _bucket(h))
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        text_statistics(docs, id_col, text_col)
        .withColumn("ratios", ratios.scalar())
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed.alias("base_failed"),
            F.when(F.col("n_words") > 0, summed / (2 * F.col("n_words"))).alias("score"),
        )
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= min_score, F.lit(False)))
    )


def trusted_sample(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Ids of up to ``rows`` documents labelled as good, the same ones on every run."""
    return labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every row of ``documents``, with ``labels`` naming the trusted texts."""
    docs = read_table(spark, folder, "documents")
    ratios = likelihood_ratios(docs, saved(trusted_sample(read_table(spark, folder, "labels"))))
    return judge(docs, saved(ratios))
