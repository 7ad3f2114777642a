"""Removal of long byte strings that occur earlier in the corpus.

Every byte covered by a ``LENGTH``-byte string that also starts earlier goes.

Each such string contains an anchor: the least hashed 32-byte string of the
window, which its copies select as well.  Anchors that occur once are done.
Where the whole surroundings of an anchor equal earlier ones, they go whole.
The remaining surroundings are short fragments, merged like the
Burrows-Wheeler transforms of a string collection: the interleave of all their
suffixes is refined by two preceding characters per round.  After h of them,
suffixes that agree on h bytes form an interval; suffixes alone in theirs are
dropped, so only repeats are carried on, and no suffix is sorted by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import join_small, read_table, saved

#: Bytes of a repeated string.
LENGTH = 100

#: Bytes of an anchor, and how many anchors start within a repeated string.
ANCHOR = 32
CHOICES = LENGTH - ANCHOR + 1

#: Bytes hashed at a time; bounds a task's memory.
CHUNK = 1 << 21

#: Fragments merged in one group.  Strings around anchors with more are compared by hash, spread over all tasks.
GROUP = 20_000

#: Stands for a missing id while texts are joined.
NO_ID = -(2**63)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sliding(x: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = choose(x[:-step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts that lie one after the other in ``data`` and end at ``ends``.

    Returns per anchor its text, position in the text, hash, and the hash of
    its surroundings: up to ``CHOICES - 1`` bytes before and after it.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE, len(data) - 1), dtype=np.uint64)])
    back = _powers(_INVERSE, len(data))
    grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: len(data) - ANCHOR + 1])
    least = _sliding(grams, CHOICES, np.minimum)
    edge = np.zeros(CHOICES - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), CHOICES, np.maximum) == grams)
    text = np.searchsorted(ends, chosen, side="right")
    start, end = np.concatenate([[0], ends])[text], ends[text]
    inside = (chosen + ANCHOR <= end) & (end - start >= LENGTH)
    chosen, text, start, end = chosen[inside], text[inside], start[inside], end[inside]
    left, right = np.maximum(chosen - CHOICES + 1, start), np.minimum(chosen + LENGTH, end)
    shape = ((chosen - left) * 1000 + right - left).astype(np.uint64)
    around = _mixed((sums[right] - sums[left]) * back[left] + shape * np.uint64(0xD6E8FEB86659FD93))
    return text, chosen - start, grams[chosen].view(np.int64), around.view(np.int64)


def _anchor_table(docs: DataFrame) -> DataFrame:
    """``anchor, around, doc_id, start, width`` of every anchor and its surroundings.

    Most of the work on a corpus is to shuffle these rows, so they are kept
    small: 48 bits of an anchor's hash do, as a clash only puts more fragments
    into one group, and surroundings are nearly always equally wide.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("data").cast(pa.large_binary())
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff((bounds[1:] - bounds[0]) // CHUNK)) + 1):
                if len(rows):
                    ends = bounds[rows + 1] - bounds[rows[0]]
                    text, at, anchor, around = anchors(data[bounds[rows[0]] : bounds[rows[-1] + 1]], ends)
                    start = np.maximum(at - (CHOICES - 1), 0)
                    width = np.minimum(at + LENGTH, np.diff(ends, prepend=0)[text]) - start
                    columns = anchor >> 16, around, ids[rows][text], start, width.astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "around", "doc_id", "start", "width"])

    return docs.mapInArrow(run, "anchor long, around long, doc_id long, start long, width int")


def repeated_intervals(fragments: list[bytes]) -> np.ndarray:
    """A class number for every byte position of the joined fragments: equal where ``LENGTH`` bytes agree.

    Positions whose next ``LENGTH`` bytes are not repeated, or leave the fragment, have class -1.
    """
    data = np.frombuffer(b"".join(fragments), np.uint8)
    sizes = np.fromiter(map(len, fragments), np.int64, len(fragments))
    # Round 0: where strings of full length end, all in one interval.
    room = np.maximum(sizes - LENGTH + 1, 0)
    first_end = np.cumsum(sizes) - sizes + LENGTH
    order = (np.arange(room.sum()) + np.repeat(first_end - (np.cumsum(room) - room), room)).astype(np.int32)
    interval = np.zeros(len(order), np.int32)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    for _ in range(0, LENGTH, 2):
        # Put the two preceding characters in front; suffixes keep their order within each pair.
        order = order - 2
        before = pairs[order]
        by_pair = np.argsort(before, kind="stable")
        order, interval, before = order[by_pair], interval[by_pair], before[by_pair]
        fresh = np.concatenate([[True], (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])])[: len(order)]
        together = ~(fresh & np.append(fresh[1:], True)[: len(order)])
        interval = np.cumsum(fresh, dtype=np.int32)
        order, interval = order[together], interval[together]
    classes = np.full(len(data), -1, np.int64)
    classes[order] = interval
    return classes


def _later_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """``doc_id, start, end`` of the strings in ``rows``' fragments that start earlier elsewhere."""
    fragments = rows["fragment"].tolist()
    classes = repeated_intervals(fragments)
    sizes = [len(f) for f in fragments]
    found = np.flatnonzero(classes >= 0)
    row = np.repeat(np.arange(len(rows)), sizes)[found]
    begins = np.cumsum(sizes) - sizes
    strings = pd.DataFrame(
        {"class": classes[found], "doc_id": rows["doc_id"].to_numpy()[row], "start": rows["start"].to_numpy()[row] + found - begins[row]}
    ).sort_values(["class", "doc_id", "start"])
    # Neighbouring fragments hold the same place twice: only what differs from the earliest place is a copy.
    opens = np.flatnonzero(np.diff(strings["class"], prepend=-1))
    first = np.repeat(opens, np.diff(np.append(opens, len(strings))))
    doc_ids, starts = strings["doc_id"].to_numpy(), strings["start"].to_numpy()
    later = strings[(doc_ids != doc_ids[first]) | (starts != starts[first])]
    later = later[["doc_id", "start"]].drop_duplicates().sort_values(["doc_id", "start"])
    joined = (later["doc_id"].diff() == 0) & (later["start"].diff() <= LENGTH)
    runs = later.groupby((~joined).cumsum()).agg(doc_id=("doc_id", "first"), start=("start", "first"), end=("start", "last"))
    return runs.assign(end=runs["end"] + LENGTH)


def _fragments(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, anchor, start, fragment``: the bytes at ``places`` (``doc_id, anchor, start, width``)."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "width")).alias("wanted"))
    fragment = F.substring(F.col("data"), F.col("w.start").cast("int") + 1, F.col("w.width"))
    found = docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "data", F.explode("wanted").alias("w"))
    return found.select("doc_id", "w.anchor", "w.start", fragment.alias("fragment"))


def _later_copies_by_hash(fragments: DataFrame) -> DataFrame:
    """The same as ``_later_copies`` for anchors too frequent for one task: equal strings meet by anchor and hash."""
    string = F.substring(F.col("fragment"), F.col("skip") + 1, F.lit(LENGTH))
    strings = (
        fragments.where(F.length("fragment") >= LENGTH)
        .withColumn("skip", F.explode(F.sequence(F.lit(0), F.length("fragment") - LENGTH)))
        .select("anchor", F.xxhash64(string).alias("h"), "doc_id", F.col("start").alias("fragment_start"), (F.col("start") + F.col("skip")).alias("start"))
    )
    place = F.struct("doc_id", "start")
    first = strings.groupBy("anchor", "h").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = strings.join(first.drop("last"), ["anchor", "h"]).where(place != F.col("first"))
    # All strings of a fragment hold its anchor, so they overlap and make one span.
    return later.groupBy("doc_id", "anchor", "fragment_start").agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")).select("doc_id", "start", "end")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte ranges (possibly overlapping) of ``docs`` (``doc_id, data``) that also start earlier in the corpus."""
    same = Window.partitionBy("anchor")
    sorted_same = same.orderBy("around", "doc_id", "start")
    found = saved(
        _anchor_table(docs)
        .withColumn("copy", F.coalesce(F.lag("around").over(sorted_same) == F.col("around"), F.lit(False)))
        .withColumn("low", F.min("around").over(same)).withColumn("high", F.max("around").over(same))
        .where("copy or low != high")
        .select("doc_id", "start", "width", "copy", "anchor")
    )
    open_ends = found.where("not copy")
    counts = open_ends.groupBy("anchor").count()
    frequent = saved(counts.where(F.col("count") > GROUP).select("anchor"))
    spans = found.where("copy").where(F.col("width") >= LENGTH).select("doc_id", "start", (F.col("start") + F.col("width")).alias("end"))
    fragments = _fragments(docs, open_ends)
    if not frequent.isEmpty():
        spans = spans.union(_later_copies_by_hash(join_small(fragments, frequent, "anchor", "left_semi")))
        fragments = join_small(fragments, frequent, "anchor", "left_anti")
    groups = max(1, open_ends.count() // GROUP)
    grouped = fragments.withColumn("group", F.pmod("anchor", F.lit(groups))).drop("anchor").groupBy("group")
    return spans.union(grouped.applyInPandas(_later_copies, "doc_id long, start long, end long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) as ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` holds the remaining UTF-8 bytes joined together.  Strings are
    judged on the input, never across documents; a null text counts as empty.
    Between repeated ids the earlier start wins.
    """
    # Fragments and results are joined to the same columns by the same key, never null, so Spark shuffles the texts once for both.
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    docs = docs.select(doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, s, e) for t, s, e in zip(texts, starts, ends, strict=True)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    cut_docs = docs.join(spans, "doc_id", "left").select("doc_id", cut("data", "spans.start", "spans.end").alias("c"))
    return cut_docs.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "c.*")


def _cut(data: bytes, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[int, int, int, bytes]:
    if starts is None or not len(starts):
        return len(data), 0, 0, data
    reached = np.maximum.accumulate(ends)
    opens = np.concatenate([[True], starts[1:] > reached[:-1]])
    begin, end = starts[opens], reached[np.append(opens[1:], True)]
    kept = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)], strict=True))
    return len(data), len(data) - len(kept), len(begin), kept


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with counts and the SHA-256 of what stays after removing repeats."""
    cut = without_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
