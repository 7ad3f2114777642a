"""Benchmark decontamination that also catches re-parameterised questions.

Texts are brought to a template: numbers, units after numbers and names become
typed placeholders, the rest lower-case words.  Windows of template words are
hash-joined with those of the benchmark, once with names as placeholders and once
with names as words, which finds copies in any letter case.  Windows with the
item's own values always count.  Those with changed values count when they agree
along the alignment of a document with an item: one value of the item stands for
one value of the document throughout.  A document is contaminated when the
windows that count cover enough of an item.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import join_small, read_table, saved

#: Template words in a window; shorter items are one window of their own length.
WINDOW = 8

#: Windows need at least this many plain words, so that placeholders alone never match.
PLAIN_WORDS = 4

#: Share of an item's windows that a contaminated document holds.
MIN_COVERAGE = 0.5

#: Private-use characters that open a placeholder.
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
MARKS = f"[{NUMBER}{UNIT}{NAME}]"

#: Units recognised after a number.
UNITS = (
    "mm|cm|km|m|mg|kg|g|ml|cl|l|lb|lbs|oz|ft|inch|inches|mile|miles|meter|meters|metre|metres|litre|litres|"
    "second|seconds|minute|minutes|hour|hours|day|days|week|weeks|month|months|year|years|"
    "dollar|dollars|euro|euros|cent|cents|percent|degrees"
)


#: Words that open a question.  In an item of one short window they never stand for a name.
QUESTION_WORDS = ("what", "who", "whom", "whose", "which", "when", "where", "why", "how")


def marked_words(text: Column) -> Column:
    """The words of a text in order; numbers, units and names carry their type's mark before the value."""
    out = F.regexp_replace(F.coalesce(text, F.lit("")), MARKS, " ")
    out = F.regexp_replace(out, r"(?<![\p{L}\p{N}])\p{Lu}[\p{Ll}\p{M}]+(?![\p{L}\p{N}])", f"{NAME}$0")
    out = F.regexp_replace(out, r"(\p{N})[.,](?=\p{N})", "$1_")
    out = F.regexp_replace(out, r"\p{N}[\p{N}_]*", f" {NUMBER}$0 ")
    out = F.regexp_replace(out, rf"({NUMBER}[\p{{N}}_]+\s+){NAME}?((?i:{UNITS}))(?![\p{{L}}\p{{N}}])", f"$1{UNIT}$2")
    return F.filter(F.split(F.lower(out), rf"[^\p{{L}}\p{{M}}\p{{N}}_{NUMBER}{UNIT}{NAME}]+"), lambda w: w != "")


def _value(marked_word: Column) -> Column:
    """A marked word without its mark."""
    return F.ltrim(marked_word, F.lit(NUMBER + UNIT + NAME))


def _hash_arrays(df: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``n`` words, and hashes of 1, 2 and 4 words from each word on.

    Numbers and units count as placeholders everywhere.  Names are placeholders
    in ``typed_*`` and lower-case words in ``spoken_*``, so that a copy in
    another letter case has windows in common with its source.
    """
    first = lambda w: w.substr(1, 1)
    spoken = lambda w: F.when(first(w).isin(NUMBER, UNIT), first(w)).otherwise(F.ltrim(w, F.lit(NAME)))
    typed = lambda w: F.when(first(w).isin(NUMBER, UNIT, NAME), first(w)).otherwise(w)
    out = df.select(
        *keep,
        F.size("marked").alias("n"),
        F.transform("marked", lambda w: F.xxhash64(typed(w))).alias("typed_1"),
        F.transform("marked", lambda w: F.xxhash64(spoken(w))).alias("spoken_1"),
    )
    for half in (1, 2):
        out = out.select("*", *[_joined(f"{form}_{half}", half).alias(f"{form}_{2 * half}") for form in ("typed", "spoken")])
    return out


def _joined(hashes: str, step: int, *more: Column) -> Column:
    """Every hash combined with the one ``step`` places on; past the end the result equals no full window's."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step), *more))


def _windows(df: DataFrame, key: str, at: str, lengths: Iterable[int]) -> DataFrame:
    """``key, at, length, spoken, h``: position and hashes of ``df``'s ``marked`` words in template windows of all ``lengths``."""
    shapes = [(length, form) for length in lengths for form in ("typed", "spoken")]
    arrays = []
    for length, form in shapes:
        half = 1 if length <= 2 else 2 if length <= 4 else 4
        arrays.append(_joined(f"{form}_{half}", length - half, F.lit(length)))
    shape = F.floor(F.col("place") / F.col("n")).cast("int")
    return _hash_arrays(df, key).select(key, "n", F.posexplode(F.concat(*arrays)).alias("place", "h")).select(
        key,
        (F.col("place") % F.col("n")).alias(at),
        F.get(F.array(*[F.lit(length) for length, _ in shapes]), shape).alias("length"),
        (shape % 2 == 1).alias("spoken"),
        "h",
    )


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``item_id, item_at, h, n_windows`` of the benchmark; windows of mostly placeholders are left out.

    Windows that are mostly names count, as words, for items that have no others.
    """
    size, length = F.size("marked"), F.least(F.size("marked"), F.lit(WINDOW))
    window = F.slice("marked", F.col("item_at") + 1, length)
    plain = lambda marks: F.size(F.filter(window, lambda w: ~w.rlike(f"^[{marks}]")))
    typed_enough = plain(NUMBER + UNIT + NAME) >= F.least(F.lit(PLAIN_WORDS), F.greatest(size - 1, F.lit(1)))
    spoken_enough = plain(NUMBER + UNIT) >= F.ceil(length * PLAIN_WORDS / WINDOW)
    here, anywhere = Window.partitionBy("item_id", "item_at"), Window.partitionBy("item_id")
    found = (
        _windows(items, "item_id", "item_at", range(1, WINDOW + 1))
        .join(items, "item_id")
        .where((F.col("length") == length) & (F.col("item_at") <= size - length))
        .where(F.when(F.col("spoken"), spoken_enough).otherwise(typed_enough))
        .withColumn("here", F.max(~F.col("spoken")).over(here))
        .withColumn("anywhere", F.max(~F.col("spoken")).over(anywhere))
        .where("here = anywhere")
    )
    sizes = found.groupBy("item_id").agg(F.count_distinct("item_at").alias("n_windows"))
    return found.select("item_id", "item_at", "h").distinct().join(sizes, "item_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage`` of every document that holds enough of a benchmark item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` ``item_id, text``; null and
    empty texts hold nothing.  Repeated benchmark rows count once.
    """
    items = saved(
        benchmark.select("item_id", "text").distinct().groupBy("item_id").agg(F.min("text").alias("text"))
        .select("item_id", marked_words(F.col("text")).alias("marked"))
    )
    marked = docs.select("doc_id", marked_words(F.col("text")).alias("marked"))
    size = F.size("marked")
    short = [r["n"] for r in items.where((size > 0) & (size < WINDOW)).select(size.alias("n")).distinct().collect()]
    hits = join_small(_windows(marked, "doc_id", "doc_at", [*sorted(short), WINDOW]), saved(benchmark_windows(items)), "h", "inner")
    # An edit shifts the rest of a passage, so a document can align with an item at several shifts.
    aligned = hits.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.sort_array(F.collect_set("item_at")).alias("starts"), F.max("n_windows").alias("n_windows")
    )
    covered = F.sum(F.size("starts")).over(Window.partitionBy("doc_id", "item_id")) / F.col("n_windows")
    likely = saved(aligned.withColumn("covered", covered).where(F.col("covered") >= min_coverage).drop("covered"))
    texts = join_small(docs.select("doc_id", "text"), saved(likely.select("doc_id").distinct()), "doc_id", "left_semi")
    pairs = (
        likely.join(texts.select("doc_id", marked_words(F.col("text")).alias("doc_words")), "doc_id")
        .join(items, "item_id")
        .withColumn("changed", _changed())
        .withColumn("slots", _slots("changed"))
    )
    asked_otherwise = F.exists("slots", lambda s: _value(s["item"]).isin(*QUESTION_WORDS) & (s["doc"] != _value(s["item"])))
    consistent = (F.size(F.array_distinct("slots.item")) == F.size("slots")) & ~((F.size("marked") < WINDOW) & asked_otherwise)
    return (
        pairs.withColumn("starts", F.when(consistent, F.col("starts")).otherwise(F.array_except("starts", "changed")))
        .groupBy("doc_id", "item_id")
        .agg((F.size(F.array_distinct(F.flatten(F.collect_list("starts")))) / F.max("n_windows")).alias("coverage"))
        .where(F.col("coverage") >= min_coverage)
    )


def _places(start: Column) -> Column:
    """Positions in the item of the window that begins at ``start``."""
    return F.sequence(start, start + F.least(F.size("marked"), F.lit(WINDOW)) - 1)


def _doc_value(place: Column) -> Column:
    return _value(F.get("doc_words", place + F.col("shift")))


def _changed() -> Column:
    """The matching windows in which some value differs from the item's own."""
    return F.filter("starts", lambda s: F.exists(_places(s), lambda p: _value(F.get("marked", p)) != _doc_value(p)))


def _slots(starts: str) -> Column:
    """The distinct pairs of item value and document value behind the placeholders of the windows at ``starts``."""
    places = F.array_distinct(F.flatten(F.transform(starts, _places)))
    pairs = F.transform(places, lambda p: F.struct(F.get("marked", p).alias("item"), _doc_value(p).alias("doc")))
    return F.array_distinct(F.filter(pairs, lambda s: s["item"].rlike(f"^{MARKS}")))


def contamination(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Every document once: ``doc_id, contaminated, item_id, coverage`` of the item it covers best.

    Among equally covered items the smallest id is named; clean documents have
    a null item and coverage 0.
    """
    best = find_leaks(docs, benchmark, min_coverage).groupBy("doc_id").agg(
        F.max(F.struct("coverage", (-F.col("item_id")).alias("minus"))).alias("best")
    )
    return (
        docs.select("doc_id")
        .join(best, "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            (-F.col("best.minus")).alias("item_id"),
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        )
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination verdict of every row of ``documents`` against the whole ``benchmark`` table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
