"""Spelling variants: which rare words are slips of a frequent one.

Words are arranged in a trie by how often each group of letters occurs in them.
Two words that differ by one letter differ in at most one surplus and one
deficit among these counts, so a depth-first search that may spend one of each
reaches every near word and few others.  The letters of a reached leaf's words
are then checked.

The trie is split over tasks by the counts of its first groups, as many as it
takes for every part to hold at most ``MOST_WORDS`` words; a word visits all
parts that its own counts can reach.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import saved, short_batches

LETTERS = "A-Za-zÀ-ÿ"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

#: Letters counted together; frequent ones first, so that few groups split the trie well.  Others form a last group.
GROUPS = [*"ehatinrsoludcmgpbfyvwzkjxq", "àáâãäåæç", "èéêëìíîï", "ðñòóôõöø", "ùúûüýþÿß"]
OTHERS = len(GROUPS)
GROUP_OF = {c: i for i, letters in enumerate(GROUPS) for c in letters}

#: Most words that one part of the trie may hold, unless their counts are equal in all groups.
MOST_WORDS = 20_000

#: Characters of a text searched at a time, and distinct words counted before they are handed on.
SLICE, MOST_COUNTS = 1 << 20, 150_000


def lowered(word: str) -> str:
    """``word`` with A to Z in lower case and all other letters as they are."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def slices(text: str) -> Iterator[str]:
    """Parts of a text that end between words, so that a very long text needs little memory."""
    border, start = re.compile(f"[^{LETTERS}]"), 0
    while len(text) - start > SLICE:
        end = border.search(text, start + SLICE)
        if not end:
            break
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word, n``: runs of at least ``shortest`` letters found at least ``least`` times in ``text``.

    Only A to Z are lower-cased.  Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_words = re.compile(f"[{LETTERS}]{{{shortest},}}")
        found: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            total: Counter[str] = Counter()
            for word, n in found.items():
                total[lowered(word)] += n
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for part in slices(text.as_py() or ""):
                    found.update(long_words.findall(part))
                if len(found) > MOST_COUNTS:
                    yield table()
        yield table()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_counts(word: str) -> array:
    counts = array("I", bytes(4 * (OTHERS + 1)))
    for c in word:
        counts[GROUP_OF.get(c, OTHERS)] += 1
    return counts


def one_letter_off(word: str, lost: int, gained: int, letters: list[str]) -> set[str]:
    """Words made from ``word`` by one change that takes a letter of group ``lost`` and adds one of ``gained`` (-1: none)."""
    if lost < 0 and gained < 0:  # Equal counts: one letter can only give way to another of its own group.
        places = [(i, letters[GROUP_OF.get(c, OTHERS)]) for i, c in enumerate(word)]
        return {word[:i] + c + word[i + 1 :] for i, group in places if len(group) > 1 for c in group if c != word[i]}
    if lost < 0:
        return {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters[gained]}
    added = [""] if gained < 0 else letters[gained]
    return {word[:i] + c + word[i + 1 :] for i, own in enumerate(word) if GROUP_OF.get(own, OTHERS) == lost for c in added}


class Trie:
    """Words by the counts of their letter groups from ``depth`` on."""

    def __init__(self, depth: int, words: Iterable[str]):
        self.depth, self.root = depth, {}
        self.leaves: defaultdict[bytes, set[str]] = defaultdict(set)
        self.letters = [*GROUPS, "".join(sorted({c for word in words for c in word if c not in GROUP_OF}))]
        for word in words:
            counts = letter_counts(word)[depth:]
            leaf = self.leaves[counts.tobytes()]
            if not leaf:
                node = self.root
                for n in counts:
                    node = node.setdefault(n, {})
            leaf.add(word)

    def near(self, word: str, lost: int = -1, gained: int = -1) -> list[str]:
        """Words one change away from ``word`` that come after it.

        One word comes after another if it has more letters of the first group
        whose counts differ, or the same counts and a later spelling; so each
        pair is found once.  ``lost`` and ``gained`` are the groups before this
        trie whose counts the search has already changed.
        """
        found: list[str] = []
        counts = letter_counts(word)[self.depth :]
        if lost >= 0:
            self._check(found, word, counts, lost, gained)
        elif gained >= 0:
            self._lose(found, word, counts, self.root, 0, gained)
        else:
            node = self.root
            for group, n in enumerate(counts):
                if n + 1 in node:
                    counts[group] = n + 1
                    self._lose(found, word, counts, node[n + 1], group + 1, self.depth + group)
                    counts[group] = n
                node = node[n]
            equal: list[str] = []
            self._check(equal, word, counts, -1, -1)
            found += (other for other in equal if other > word)
        return found

    def _lose(self, found: list[str], word: str, counts: array, node: dict, start: int, gained: int) -> None:
        """Go down from ``node`` with one letter to lose at most."""
        for group in range(start, len(counts)):
            n = counts[group]
            if n and n - 1 in node:
                counts[group] = n - 1
                self._check(found, word, counts, self.depth + group, gained)
                counts[group] = n
            if n not in node:
                return
            node = node[n]
        self._check(found, word, counts, -1, gained)

    def _check(self, found: list[str], word: str, counts: array, lost: int, gained: int) -> None:
        """With nothing left to spend one leaf remains: take those of its words that one change of a letter gives."""
        leaf = self.leaves.get(counts.tobytes())
        if leaf:
            found.extend(leaf & one_letter_off(word, lost, gained, self.letters))


def _split_depth(counted: DataFrame) -> int:
    """How many letter groups split the trie into parts of at most ``MOST_WORDS`` words."""
    for depth in range(1, OTHERS + 1):
        largest = counted.groupBy(F.slice("counts", 1, depth)).count().agg(F.max("count")).first()[0] or 0
        if largest <= MOST_WORDS:
            return depth
    return OTHERS + 1


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of words one inserted, deleted or replaced letter apart, both ways round.

    Each word also has one row without a ``near``.  ``words`` has distinct
    ``word`` and their ``n``.
    """
    groups = [F.regexp_count("word", F.lit(f"[{letters}]")) for letters in GROUPS]
    others = F.regexp_count("word", F.lit(f"[^{''.join(GROUPS)}]"))
    counted = saved(words.select("word", "n", F.array(*groups, others).alias("counts")))
    depth = _split_depth(counted)
    moves = [(-1, -1), *((lost, gained) for gained in range(depth) for lost in (-1, *range(gained + 1, depth)))]
    reach = F.explode(F.array(*[F.struct(F.lit(lost).alias("lost"), F.lit(gained).alias("gained")) for lost, gained in moves]))
    part = F.transform(F.slice("counts", 1, depth), lambda n, i: n + (i == F.col("gained")).cast("int") - (i == F.col("lost")).cast("int"))
    visits = counted.select("word", "n", "counts", reach.alias("move")).select("word", "n", "counts", "move.*")
    visits = visits.select("word", "n", "lost", "gained", part.alias("part")).where(~F.exists("part", lambda n: n < 0))

    def search(visitors: pd.DataFrame) -> pd.DataFrame:
        at_home = visitors[visitors["gained"] < 0]
        home = dict(zip(at_home["word"], at_home["n"], strict=True))
        trie = Trie(depth, home)
        rows = [(word, n, None, None) for word, n in home.items()]
        for word, n, lost, gained in zip(*(visitors[c] for c in ("word", "n", "lost", "gained")), strict=True) if home else ():
            for near in trie.near(word, lost, gained):
                rows += (word, n, near, home[near]), (near, home[near], word, n)
        return pd.DataFrame(rows, columns=["word", "n", "near", "near_n"]).astype({"near_n": "Int64"})

    return visits.groupBy("part").applyInPandas(search, "word string, n long, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` again and again ends.  Forms must not lead in a circle."""
    found = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        # Each pass doubles the steps taken.
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        found = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return found


def variant_forms(docs: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``word_counts``.

    ``form`` is the most frequent near word (of equal ones the first in
    code-point order) if it occurs at least ``ratio`` times as often, and
    ``root`` the last of the forms that lead on from a word, or the word itself.
    """
    short_batches(docs.sparkSession)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near"))).alias("best")
    judged = near_words(word_counts(docs)).groupBy("word", "n").agg(F.count("near").alias("n_near"), best)
    known = -F.col("best.col1") >= ratio * F.col("n")
    judged = saved(judged.select("word", "n", "n_near", F.when(known, F.col("best.near")).alias("form"), F.when(known, -F.col("best.col1")).alias("form_n")))
    return judged.join(roots(judged.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
