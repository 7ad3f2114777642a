"""Near-duplicate documents by an exact Jaccard join of word shingles.

A document is the set of hashes of its five-word shingles.  Documents with the
same set count once.  Ordered by hash, two similar sets share a known number of
their first shingles.  Sets that have too few shared ones among them drop out,
and chains of shared first shingles split the rest into clusters.

Within a cluster a T-occurrence search finds the sets that share at least T
shingles with a query: short inverted lists are merged, long ones are only
probed for the sets that can still reach T.  Sets already known to be connected
leave the lists, so large groups of copies cost one query, not all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import PerWord, join_small, read_table, saved
from meterflow.llm.components import connected_components

SHINGLE_WORDS = 5

#: Percent of the union that two similar sets share.
SIMILARITY = 80

#: One in so many shingles is looked at beyond those that must hold a shared one.
SPARE = 10

#: Times that sets with too few shared shingles are dropped before clusters are formed.
PRUNINGS = 1

#: Shingles that one task searches at a time; larger clusters are searched block pair by block pair.
BLOCK_SHINGLES = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes() -> PerWord:
    import xxhash

    return PerWord(xxhash.xxh64_intdigest)


def shingle_sets(texts: Iterable[str | None], hashes: PerWord) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct shingle hashes.

    ASCII letters are lower-cased, words end at ASCII white space.  A text of
    fewer than five words is one shingle; without words the set is empty.
    """
    texts = iter(texts)
    while some := list(itertools.islice(texts, 256)):
        split = [(t or "").encode().lower().split() for t in some]
        sizes = [len(w) for w in split]
        ids = np.fromiter(map(hashes.__getitem__, itertools.chain.from_iterable(split)), np.uint64, sum(sizes))
        long = _shingles(ids, SHINGLE_WORDS)
        end = 0
        for size in sizes:
            start, end = end, end + size
            if size >= SHINGLE_WORDS:
                found = np.sort(long[start : end - SHINGLE_WORDS + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                yield _shingles(ids[start:end], size) if size else np.zeros(0, np.uint64)


def _shingles(ids: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` word hashes."""
    out = np.full(max(len(ids) - width + 1, 0), width, np.uint64)
    for i in range(width):
        out ^= ids[i : i + len(out)]
        out *= _MIX
        out ^= out >> np.uint64(29)
    return out


def least_overlap(size: int) -> int:
    """Shingles that a set of this size shares with any similar set, at least."""
    return (SIMILARITY * size + 99) // 100


def spare(size: int) -> int:
    """First shingles a set adds to the ``size - least_overlap(size) + 1`` that hold one shared shingle."""
    return size // SPARE


def _outlines(docs: DataFrame) -> DataFrame:
    """``doc_id, set_id, n_shingles, first``: equal sets have equal ids; ``first`` holds the first shingles as bytes.

    An empty set has a null id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes = _word_hashes()
        for batch in batches:
            ids, sizes, first = [], [], []
            for found in shingle_sets((t.as_py() for t in batch.column("text")), hashes):
                n = len(found)
                ids.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63 if n else None)
                sizes.append(n)
                first.append(found[: n - least_overlap(n) + 1 + spare(n)].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.binary())],
                ["doc_id", "set_id", "n_shingles", "first"],
            )

    return docs.mapInArrow(run, "doc_id long, set_id long, n_shingles long, first binary")


def _candidate_links(outlines: DataFrame) -> DataFrame:
    """``a, b``: pairs of sets whose chains connect every two similar sets.

    Two similar sets share at least ``spare(size) + 1`` first shingles, with the
    smaller size they can have; sets with fewer shared ones are left out.  Per
    shingle a set is then tied to the next smaller one if their sizes allow
    similarity: whatever lies between two such sizes allows it too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = [np.frombuffer(b.as_buffer(), np.int64) for b in batch.column("first")]
            counts = [len(f) for f in first]
            columns = [np.repeat(batch.column(c).to_numpy(), counts) for c in ("set_id", "n_shingles")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.concatenate([np.zeros(0, np.int64), *first]), *columns)], ["shingle", "set_id", "size"])

    rows = outlines.select("set_id", "n_shingles", "first").mapInArrow(run, "shingle long, set_id long, size long")
    tied = saved(_tied(rows))
    smallest = F.floor((F.col("size") * SIMILARITY + 99) / 100)
    for _ in range(PRUNINGS):
        # Sets that go leave others with fewer shared shingles, so a second look drops more.
        able = tied.groupBy("set_id", "size").agg(F.count("*").alias("n")).where(F.col("n") > F.floor(smallest / SPARE))
        tied = saved(_tied(join_small(tied.drop("before"), saved(able.select("set_id")), "set_id", "left_semi")))
    # Of the shared shingles two similar sets have so many in common that one is among the rarest of each.
    own = Window.partitionBy("set_id")
    rarest = (
        tied.drop("before").withColumn("sharers", F.count("*").over(Window.partitionBy("shingle")))
        .withColumn("rank", F.row_number().over(own.orderBy("sharers", "shingle"))).withColumn("n", F.count("*").over(own))
        .where(F.col("rank") <= F.col("n") - F.floor(smallest / SPARE)).select("shingle", "set_id", "size")
    )
    return _tied(rarest).where("before is not null").select(F.col("before").alias("a"), F.col("set_id").alias("b")).distinct()


def _tied(rows: DataFrame) -> DataFrame:
    """Rows ``shingle, set_id, size`` that have a set of similar size beside them, with the next smaller one as ``before``."""
    by_size = Window.partitionBy("shingle").orderBy("size", "set_id")
    before, after = F.lag(F.struct("set_id", "size")).over(by_size), F.lead("size").over(by_size)
    return (
        rows.withColumn("before", before).withColumn("after", after)
        .withColumn("before", F.when(100 * F.col("before.size") >= SIMILARITY * F.col("size"), F.col("before.set_id")))
        .where(F.col("before").isNotNull() | (100 * F.col("size") >= SIMILARITY * F.col("after")))
        .drop("after")
    )


def linked_sets(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs ``(i, j)`` of similar sets that connect all sets connected by similarity.

    Breadth-first: each newly reached set is a query against the sets not yet
    reached.  The inverted lists are rebuilt whenever half of their sets are.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.concatenate(sets), kind="stable")
    tokens, owners = np.concatenate(sets)[order], owners[order]
    left, indexed = np.ones(len(sets), bool), 0
    while indexed != left.sum():
        # Sets that share too few shingles with all others together are similar to none.
        indexed = left.sum()
        equal = tokens[1:] == tokens[:-1]
        shared = np.append(equal, False)[: len(tokens)] | np.insert(equal, 0, False)[: len(tokens)]
        left &= 100 * np.bincount(owners[shared], minlength=len(sets)) >= SIMILARITY * sizes
        keep = left[owners]
        tokens, owners = tokens[keep], owners[keep]
    for seed in np.argsort(sizes, kind="stable")[::-1]:
        if not left[seed]:
            continue
        left[seed] = False
        queue = [seed]
        while queue:
            query = queue.pop()
            remaining = int(left.sum())
            if not remaining:
                return
            if 2 * remaining <= indexed:
                keep = left[owners]
                tokens, owners, indexed = tokens[keep], owners[keep], remaining
            for match in t_occurrence(sets[query], sizes, tokens, owners, left):
                left[match] = False
                queue.append(match)
                yield query, match


def t_occurrence(query: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, owners: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The sets among ``left`` similar to ``query``, by DivideSkip over the lists in ``tokens, owners``."""
    begin, end = np.searchsorted(tokens, query), np.searchsorted(tokens, query, side="right")
    by_length = np.argsort(end - begin, kind="stable")
    begin, end, query = begin[by_length], end[by_length], query[by_length]
    needed = least_overlap(len(query))
    longest = int(end[-1] - begin[-1])
    aside = min(needed - 1, int(needed / (0.01 * np.log(longest + 1) + 1)))
    short = len(query) - aside
    lengths = end[:short] - begin[:short]
    merged = owners[np.arange(lengths.sum()) + np.repeat(begin[:short] - (np.cumsum(lengths) - lengths), lengths)]
    possible, overlap = np.unique(merged[left[merged]], return_counts=True)
    for i in range(short, len(query)):
        # ``needed`` is the least overlap with any similar set; lists still to come can add one each.
        enough = overlap >= needed - (len(query) - i)
        possible, overlap = possible[enough], overlap[enough]
        if not len(possible):
            return possible
        part = owners[begin[i] : end[i]]
        if len(part):
            at = np.minimum(np.searchsorted(part, possible), len(part) - 1)
            overlap = overlap + (part[at] == possible)
    return possible[100 * overlap >= SIMILARITY * (len(query) + sizes[possible] - overlap)]


def _search(clusters: DataFrame) -> DataFrame:
    """``a, b``: links found within each ``part`` of rows ``part, set_id, shingles``."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        ids = rows["set_id"].to_numpy()
        found = list(linked_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"]]))
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return clusters.groupBy("part").applyInPandas(run, "a long, b long")


def _with_shingles(docs: DataFrame) -> DataFrame:
    """``docs`` with ``shingles`` (the set as bytes) in place of ``text``."""

    @F.pandas_udf("binary")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _word_hashes()
        for texts in batches:
            yield pd.Series([found.tobytes() for found in shingle_sets(texts, hashes)])

    return docs.withColumn("shingles", shingles("text")).drop("text")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) as ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that links of at least ``SIMILARITY``
    percent reach, the document's own included.  Null and blank texts have no
    shingles and link with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = saved(_outlines(docs))
    firsts = saved(known.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")))
    clusters = connected_components(_candidate_links(join_small(known, firsts.select("set_id", "doc_id"), ["set_id", "doc_id"], "left_semi")))
    members = clusters.select(F.col("node").alias("set_id"), F.col("root").alias("cluster")).union(
        clusters.select(F.col("root"), F.col("root")).distinct()
    )
    # Sets are dealt to blocks of a bounded number of shingles; a cluster of several blocks is searched pair by pair.
    weight = F.sum("n").over(Window.partitionBy("cluster"))
    n_blocks = F.ceil(F.col("weight") / BLOCK_SHINGLES)
    block = F.pmod(F.xxhash64("set_id"), n_blocks)
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), n_blocks - 1),
        lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")),
    )
    placed = saved(
        members.join(firsts, "set_id").withColumn("weight", weight).select("doc_id", "set_id", "cluster", others.alias("parts"))
    )
    sets = _with_shingles(join_small(docs, placed, "doc_id", "inner"))
    searched = sets.withColumn("at", F.explode("parts")).select(F.struct("cluster", "at").alias("part"), "set_id", "shingles")
    groups = connected_components(_search(searched))
    named = known.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")
    )
    named = saved(named)
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``documents``."""
    return similar_groups(read_table(spark, folder, "documents"))
