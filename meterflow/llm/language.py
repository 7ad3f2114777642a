"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds the substrings of a sample of
labelled text.  A word is parsed greedily into the longest pieces found there:
text in the language of the sample needs few pieces, text in another one many.
The language that needs the fewest pieces over the whole document wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import PerWord, read_table

#: Labelled documents and characters that a language's automaton is built from, at most.
SAMPLE_DOCUMENTS = 80
SAMPLE_CHARS = 60_000

#: Runs of word characters; signs such as fractions and circled numbers are among them and are no letters.
WORDS = re.compile(r"[^\W\d_]+")


def letters(text: str) -> list[str]:
    """The runs of letters in a text."""
    return [run for word in WORDS.findall(text) for run in ([word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split())]


class SuffixAutomaton:
    """The substrings of a text as a deterministic automaton of at most twice its length."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new = len(self.next)
            self.next.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and c not in self.next[at]:
                self.next[at][c] = new
                at = link[at]
            if at >= 0:
                to = self.next[at][c]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[to]))
                    link.append(link[to])
                    length.append(length[at] + 1)
                    link[to] = link[new] = copy
                    while at >= 0 and self.next[at].get(c) == to:
                        self.next[at][c] = copy
                        at = link[at]
            last = new

    def phrases(self, text: str) -> int:
        """Pieces of the greedy parse of ``text``; a character the sample lacks is a piece of its own."""
        steps, count, at = self.next, 0, 0
        for c in text:
            to = steps[at].get(c)
            if to is None:
                count += at != 0
                to = steps[0].get(c)
                if to is None:
                    count, to = count + 1, 0
            at = to
        return count + (at != 0)


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """Lower-case words of up to ``SAMPLE_DOCUMENTS`` texts per language, from rows ``doc_id, text, lang``.

    The same rows are taken on every run; rows without a language or a text are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCUMENTS)
        .select("lang", "n", F.substring("text", 1, SAMPLE_CHARS).alias("text")).orderBy("lang", "n")
    )
    samples: dict[str, str] = {}
    for row in chosen.toLocalIterator():
        so_far = samples.get(row["lang"], " ")
        if len(so_far) < SAMPLE_CHARS:
            samples[row["lang"]] = (so_far + " ".join(letters(row["text"].lower())) + " ")[:SAMPLE_CHARS]
    return samples


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``docs`` (all columns) plus ``lang_pred`` and ``score``; only ``text`` is looked at.

    ``score`` (0 to 1) is the share of pieces saved against the runner-up.  A
    text that is null or has no letter is ``und`` with score 0.  Ties go to the
    first language by name.
    """
    names = sorted(samples)
    shared = docs.sparkSession.sparkContext.broadcast([samples[n] for n in names])

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automata = [SuffixAutomaton(text) for text in shared.value]
        # One number holds the piece counts of all languages, 40 bits each.
        pieces = PerWord(lambda w: sum(a.phrases(f" {w} ") << (40 * i) for i, a in enumerate(automata)))
        for texts in batches:
            yield pd.DataFrame([one(text, pieces) for text in texts], columns=["lang_pred", "score"])

    def one(text: str | None, pieces: PerWord) -> tuple[str, float]:
        found = letters((text or "").lower())
        if not found or not names:
            return "und", 0.0
        total = sum(map(pieces.__getitem__, found))
        counts = [(total >> (40 * i)) & (2**40 - 1) for i in range(len(names))]
        best, runner_up = sorted(counts)[:2] if len(counts) > 1 else (counts[0], 2 * counts[0])
        return names[counts.index(best)], 1 - best / runner_up

    return (
        docs.withColumn("lang_pred", predict(F.col("text")))
        .withColumn("score", F.col("lang_pred.score"))
        .withColumn("lang_pred", F.col("lang_pred.lang_pred"))
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from those that are not held out.

    ``held_out`` marks the quarter by id checksum that training never sees.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = language_samples(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), samples).drop("text")
