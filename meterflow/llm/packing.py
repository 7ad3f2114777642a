"""Packing token pieces into training sequences of a fixed size with almost no padding.

Documents are cut into pieces no longer than a sequence, and only the number of
pieces of each length matters for packing.  Few lengths that together fill a
sequence make a pattern; non-negative least squares finds how often to repeat
each pattern so that together they use up the histogram.  Repeats are rounded,
the lengths left over are solved again, and what still remains is laid end to
end, where a piece that crosses the end of a sequence is cut.

The solver sees one number per length, however many documents there are.  The
pieces are then dealt to their places by their position among equal lengths.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.byte_pieces import encoding, token_ids
from meterflow.llm.common import join_small, read_table, saved
from meterflow.llm.ranks import ranked

#: Id that ends each document.
END = 0

#: Times the lengths left over are solved again, and steps of one solution.
ROUNDS, STEPS = 4, 300

PIECES = "doc_id long, text_hash long, start long, length long, doc_tokens long, ids_crc32 long"


def fillings(size: int) -> np.ndarray:
    """All ways to fill ``size`` with up to three lengths, one row each; 0 stands for no piece."""
    first, second = np.meshgrid(np.arange(size // 3 + 1), np.arange(1, size // 2 + 1), indexing="ij")
    third = size - first - second
    ordered = (first <= second) & (second <= third)
    return np.stack([first[ordered], second[ordered], third[ordered]], axis=1)


def repeats(histogram: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares against the histogram.

    Multiplying by the ratio of wanted to reached counts keeps every number
    positive and never makes the fit worse.  Errors weigh less for frequent lengths.
    """
    weight = 1 / (histogram + 1.0)
    weight[0] = 0

    def used(times: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, times, len(histogram)) for column in patterns.T)

    wanted = (weight * histogram)[patterns].sum(axis=1)
    times = np.full(len(patterns), histogram[1:].sum() / len(patterns) / 3)
    for _ in range(STEPS):
        times *= wanted / np.maximum((weight * used(times))[patterns].sum(axis=1), 1e-12)
    return times


def plan(histogram: np.ndarray) -> tuple[pd.DataFrame, int]:
    """Places for pieces: ``length, first, last, sequence, position``.

    ``histogram`` counts the pieces of each length from 0 to the size of a
    sequence.  Of the pieces of one ``length``, those from ``first`` up to but
    not including ``last`` go to sequences ``sequence``, ``sequence + 1`` and so
    on, at ``position`` in each.  A ``sequence`` of -1 marks the pieces that are laid
    end to end; ``position`` is then the first one's place among them.  Also
    returns the number of sequences filled so far.
    """
    size = len(histogram) - 1
    left, taken = histogram.astype(np.int64), np.zeros(size + 1, np.int64)
    # Full sequences first.
    rows, sequences = [(size, 0, left[size], 0, 0)], left[size]
    taken[size], left[size] = left[size], 0
    patterns = fillings(size)
    for _ in range(ROUNDS):
        times = repeats(left.astype(float), patterns)
        # A pattern that is needed less than once is still tried once, the likeliest first.
        for i in np.argsort(-times, kind="stable")[: np.count_nonzero(times > 0.1)]:
            lengths, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = min(max(round(times[i]), 1), (left[lengths] // each).min())
            if n:
                position = 0
                for length in np.repeat(lengths, each):
                    rows.append((length, taken[length], taken[length] + n, sequences, position))
                    taken[length] += n
                    position += length
                left[lengths] -= n * each
                sequences += n
    position = 0
    for length in np.flatnonzero(left[1:]) + 1:
        rows.append((length, taken[length], taken[length] + left[length], -1, position))
        position += length * left[length]
    table = pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "position"])
    return table[table["last"] > table["first"]].astype("int64"), int(sequences)


def _read_ranks(rank_file: str, spark: SparkSession):
    return spark.sparkContext.broadcast(Path(rank_file).read_bytes())


def cut_documents(docs: DataFrame, rank_file: str, size: int) -> DataFrame:
    """Every document's ids, and ``END`` after them, in pieces of ``size`` and one of what remains.

    Columns: ``doc_id, text_hash, start, length, doc_tokens, ids_crc32``.  A null text counts as empty.
    """
    ranks = _read_ranks(rank_file, docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = np.append(token_ids(encoder, text or ""), END).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, text_hash, start, len(piece), len(ids), zlib.crc32(piece)))
            columns = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_hash", "start", "length", "doc_tokens", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(cut, PIECES)


def cut_again(pieces: DataFrame, docs: DataFrame, rank_file: str) -> DataFrame:
    """``pieces`` with the checksum of their own ids, after they were cut shorter; the texts are read from ``docs``."""
    ranks = _read_ranks(rank_file, docs.sparkSession)

    @F.pandas_udf("long")
    def checksum(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        encoder = encoding(ranks.value)
        for texts, starts, lengths in batches:
            known, sums = (None, None), []
            for text, start, length in zip(texts, starts, lengths, strict=True):
                if known[0] != (text or ""):
                    known = (text or ""), np.append(token_ids(encoder, text or ""), END).astype("<u4")
                sums.append(zlib.crc32(known[1][start : start + length]))
            yield pd.Series(sums, dtype="int64")

    # Rows are told apart by id and text, so repeated ids are no trouble; null ids join as a value of their own.
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    texts = docs.select(F.to_json(key).alias("key"), "text")
    wanted = saved(pieces.withColumn("key", F.to_json(F.struct("doc_id", "text_hash"))))
    texts = join_small(texts, wanted.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    return join_small(texts, wanted, "key", "inner").withColumn("ids_crc32", checksum("text", "start", "length")).select(*pieces.columns)


def pack(docs: DataFrame, rank_file: str, size: int = 1024) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: one row per piece of a document.

    All sequences but the last are exactly ``size`` ids long.  Pieces of a
    repeated row are packed like those of any other.  No documents give no rows.
    """
    spark = docs.sparkSession
    pieces = ranked(cut_documents(docs, rank_file, size), "length", "doc_id", "start", "text_hash")
    found = {r["length"]: r for r in pieces.groupBy("length").agg(F.count("*").alias("n"), F.min("at").alias("before")).collect()}
    histogram = np.array([found[n]["n"] if n in found else 0 for n in range(size + 1)])
    places, packed = plan(histogram)
    before = places["length"].map(lambda n: found[n]["before"] if n in found else 0)
    places["first"], places["last"] = places["first"] + before, places["last"] + before
    # At most three rows per pattern and round.
    table = F.broadcast(spark.createDataFrame(places.to_numpy().tolist(), "length long, first long, last long, sequence long, position long"))
    placed = pieces.join(table, "length").where("at >= first and at < last").withColumn("nth", F.col("at") - F.col("first"))
    whole = placed.where("sequence >= 0").withColumn("sequence_id", F.col("sequence") + F.col("nth")).withColumn("offset", F.col("position"))

    begin = F.col("position") + F.col("nth") * F.col("length")
    rest = placed.where("sequence < 0").withColumn("begin", begin).withColumn("room", size - F.col("begin") % size)
    parts = F.when(F.col("length") <= F.col("room"), F.array(F.struct(F.lit(0).cast("long").alias("skip"), F.col("length").alias("part")))).otherwise(
        F.array(F.struct(F.lit(0).cast("long").alias("skip"), F.col("room").alias("part")), F.struct(F.col("room").alias("skip"), (F.col("length") - F.col("room")).alias("part")))
    )
    rest = rest.select("*", F.inline(parts)).withColumn("at", F.col("begin") + F.col("skip"))
    rest = rest.withColumn("sequence_id", F.floor(F.col("at") / size) + packed).withColumn("offset", F.col("at") % size)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    uncut = rest.where("part = length").select(columns)
    cut = rest.where("part < length").withColumn("start", F.col("start") + F.col("skip")).withColumn("length", F.col("part"))
    return whole.select(columns).union(uncut).union(cut_again(cut.select(*columns, "text_hash"), docs, rank_file).select(columns))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 1,024 ids."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
