"""SentencePiece segmentation sampled from the piece lattice, and lossless decoding.

For subword regularisation a text should be cut differently from epoch to epoch,
yet the same way whenever a row is read again.  The lattice of vocabulary pieces
over a text is filtered forward (the summed probability of all ways to
reach a position) and a segmentation is sampled backward.  The random numbers
are a hash of the row's key, the seed and the position, so results do not depend
on partitions or retries.  No piece holds a space or line break after another
character, so the lattice falls apart there, and equal parts are filtered once.

Spaces are written as the vocabulary's space sign.  Characters without a piece,
and that sign itself, become byte pieces; decoding gives back the exact text.
"""

from __future__ import annotations

import functools
import itertools
import math
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.common import read_table

SPACE = "▁"

#: Stands for a literal space sign while a text is cut; no vocabulary has it.
LITERAL = "\U000f0000"

#: Parts of a text that no piece crosses: spaces with the word after them, and line breaks.
PARTS = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

#: A space or line break that starts a new part.
BORDER = re.compile(r"(?<! ) |\n")

#: Longest part that is filtered together with others; a longer one is filtered by itself.
LONGEST = 255

#: Characters cut at a time; bounds a task's memory.
CHUNK = 1 << 17

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLICE_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Vocabulary:
    """Pieces of a SentencePiece model, indexed by the hashes of all their prefixes."""

    def __init__(self, model: bytes, sharpness: float):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        names = [sp.id_to_piece(i) for i in ids]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.decoded = [b"" if sp.is_control(i) else names[i].replace(SPACE, " ").encode() for i in ids]
        usable = {}
        for i in ids:
            if sp.is_byte(i):
                self.byte_ids[int(names[i][3:5], 16)] = i
                self.decoded[i] = bytes([int(names[i][3:5], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                usable[names[i]] = i
        if any(PARTS.fullmatch(name) is None for name in usable):
            raise ValueError("the vocabulary has pieces that cross a space or line break")
        self.ids = usable
        scores = np.array([sp.get_score(i) for i in ids])
        if scores.min() < -1000:  # Merge ranks instead of log-probabilities: weigh them by Zipf's law.
            scores = -np.log(2.0 - scores)
        self.weights = sharpness * scores  # Logarithms.
        self.fallback_weight = float(self.weights[list(usable.values())].min())
        prefixes = [dict() for _ in range(max(map(len, usable)) + 1)]
        for name, i in usable.items():
            h = 0
            for n, c in enumerate(name, 1):
                h = (h * int(MULTIPLIER) + ord(c) + 1) % 2**64
                prefixes[n].setdefault(h, -1)
            prefixes[len(name)][h] = i
        self.levels = []
        for level in prefixes[1:]:
            keys = np.array(sorted(level), dtype=np.uint64)
            self.levels.append((keys, np.array([level[int(k)] for k in keys], dtype=np.int32)))


@functools.lru_cache(maxsize=2)
def _vocabulary(model: bytes, sharpness: float) -> Vocabulary:
    return Vocabulary(model, sharpness)


class Lattice:
    """All ways to cut each of some distinct parts, with the chances for sampling them from the end."""

    def __init__(self, parts: list[str], vocabulary: Vocabulary):
        lengths = np.fromiter(map(len, parts), np.int32, len(parts))
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        first = np.cumsum(lengths, dtype=np.int32) - lengths
        numbers = np.arange(len(parts), dtype=np.int32)
        part = np.repeat(numbers, lengths)
        offsets = np.arange(len(chars), dtype=np.int32) - np.repeat(first, lengths)
        room = np.repeat(lengths, lengths) - offsets
        # Every part has one node more than characters.
        at, h = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.uint64)
        starts, spans, ids = [], [], []
        for n, (keys, piece) in enumerate(vocabulary.levels, 1):
            inside = room[at] >= n
            at, h = at[inside], h[inside]
            h = h * MULTIPLIER + chars[at + (n - 1)] + np.uint64(1)
            i = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            known = keys[i] == h
            at, h, i = at[known], h[known], i[known]
            whole = piece[i] >= 0
            starts.append(at[whole]), ids.append(piece[i[whole]])
            spans.append(np.full(len(starts[-1]), n, np.int32))
            if n == 1:
                lacking = np.ones(len(chars), bool)
                lacking[starts[0]] = False
                starts.append(np.flatnonzero(lacking).astype(np.int32))
                spans.append(np.ones(len(starts[-1]), np.int32))
                ids.append(np.full(len(starts[-1]), -1, np.int32))
        # Longest pieces first: they are the likeliest, so sampling looks at few others.
        start, span, ids = (np.concatenate(x[::-1]) for x in (starts, spans, ids))
        weight = np.where(ids >= 0, vocabulary.weights[ids], vocabulary.fallback_weight)
        source = start + part[start]
        target = source + span
        # Logarithms, as the chance of one way through a long part is too small for a number.
        reach = np.full(len(chars) + len(parts), -np.inf)
        reach[first + numbers] = 0.0
        offset = offsets[start].astype(np.uint8)
        for group in np.split(np.argsort(offset, kind="stable"), np.cumsum(np.bincount(offset))[:-1]):
            # The pieces from one place end at different ones, so no target occurs twice.
            reach[target[group]] = np.logaddexp(reach[target[group]], reach[source[group]] + weight[group])
        del offset, offsets, room, span, part
        order = np.argsort(target, kind="stable")
        target, self.source = target[order], source[order]
        chance = np.exp(reach[self.source] + weight[order] - reach[target])
        del weight, reach
        total = np.cumsum(chance)
        begins = np.concatenate([[True], target[1:] != target[:-1]])
        before = np.repeat((total - chance)[begins], np.diff(np.append(np.flatnonzero(begins), len(target))))
        closes = np.append(begins[1:], True)
        self.bounds = np.where(closes, 1.0, total - before)
        self.first_edge = np.zeros(len(chars) + len(parts), np.int32)
        self.first_edge[target[begins]] = np.flatnonzero(begins)
        self.ids, self.chars = ids[order], chars[start[order]]
        self.begin, self.end = first + numbers, first + lengths + numbers

    def sample(self, codes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges of one segmentation for each occurrence in ``codes``, in order, and how many each has."""
        active, node = np.arange(len(codes)), self.end[codes]
        picked, owners = [], []
        counts = np.zeros(len(codes), np.int64)
        while len(active):
            u = _uniform(seeds[active] + counts[active].astype(np.uint64))
            edge = self.first_edge[node]
            beyond = np.flatnonzero(u >= self.bounds[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[u[beyond] >= self.bounds[edge[beyond]]]
            picked.append(edge), owners.append(active)
            counts[active] += 1
            node = self.source[edge]
            going = node > self.begin[codes[active]]
            active, node = active[going], node[going]
        edges, ends = np.empty(counts.sum(), np.int64), np.cumsum(counts)
        for step, (edge, owner) in enumerate(zip(picked, owners, strict=True), 1):
            edges[ends[owner] - step] = edge
        return edges, counts


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes of unsigned integers as numbers from 0 up to 1."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53


def sample_long(part: str, seed: np.uint64, vocabulary: Vocabulary) -> list[int]:
    """Piece ids of one segmentation of a single long part; keeps one number per character."""
    longest, reach = len(vocabulary.levels), array("d", [0.0])

    def ways(end: int) -> list[tuple[float, int, int]]:
        """Pieces that end at ``end``: logarithm of their chance up to a factor, start and id."""
        found = []
        for start in range(max(end - longest, 0), end):
            piece = vocabulary.ids.get(part[start:end])
            if piece is not None:
                found.append((reach[start] + float(vocabulary.weights[piece]), start, piece))
        if not found or found[-1][1] < end - 1:
            found.append((reach[end - 1] + vocabulary.fallback_weight, end - 1, -1))
        return found

    for end in range(1, len(part) + 1):
        logs = [log for log, _, _ in ways(end)]
        top = max(logs)
        reach.append(top + math.log(sum(math.exp(log - top) for log in logs)))
    ids, end = [], len(part)
    with np.errstate(over="ignore"):
        while end:
            seed += np.uint64(1)
            left, options = float(_uniform(np.array([seed]))[0]), ways(end)
            for log, start, piece in options:
                left -= math.exp(log - reach[end])
                if left < 0:
                    break
            # Byte ids are put in backwards, as all pieces are turned round at the end.
            ids.extend([piece] if piece >= 0 else vocabulary.byte_ids[list(_spelled(part[start]))][::-1].tolist())
            end = start
    return ids[::-1]


def _spelled(char: str) -> bytes:
    return (SPACE if char == LITERAL else char).encode()


def segment(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts one after the other, and the number of ids of each text."""
    parts = [PARTS.findall(t.replace(SPACE, LITERAL).replace(" ", SPACE)) for t in texts]
    per_text = np.fromiter(map(len, parts), np.int64, len(parts))
    if not per_text.sum():
        return np.zeros(0, np.int32), per_text
    known: defaultdict[str, int] = defaultdict(itertools.count().__next__)
    codes = np.fromiter(map(known.__getitem__, itertools.chain.from_iterable(parts)), np.int64, per_text.sum())
    # A line break, which is one piece, holds the place of a very long part.
    long_parts = {code: part for part, code in known.items() if len(part) > LONGEST}
    lattice = Lattice(["\n" if code in long_parts else part for part, code in known.items()], vocabulary)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    part_seeds = np.repeat(seeds, per_text) + place.astype(np.uint64) * MULTIPLIER
    edges, counts = lattice.sample(codes, part_seeds)
    text_of = np.repeat(np.repeat(np.arange(len(texts)), per_text), counts)
    ids = lattice.ids[edges]
    plain, ends = ids >= 0, np.arange(1, len(ids) + 1)
    if not plain.all():
        # A character without a piece is spelled with one id per byte.
        missing, which = np.unique(lattice.chars[edges[~plain]], return_inverse=True)
        spelled = [_spelled(chr(int(c))) for c in missing]
        sizes = np.ones(len(ids), np.int64)
        sizes[~plain] = np.fromiter(map(len, spelled), np.int64, len(spelled))[which]
        table = np.zeros((len(spelled), 4), np.int32)
        for row, name in zip(table, spelled, strict=True):
            row[: len(name)] = vocabulary.byte_ids[list(name)]
        rows = np.full(len(ids), -1)
        rows[~plain] = which
        ends = np.cumsum(sizes)
        rows, text_of = np.repeat(rows, sizes), np.repeat(text_of, sizes)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = np.where(rows >= 0, table[rows, within], np.repeat(ids, sizes))
    totals = np.bincount(text_of, minlength=len(texts))
    if long_parts:
        held = np.flatnonzero(np.isin(codes, list(long_parts)))
        at = ends[np.cumsum(counts)[held] - 1] - 1
        filled, before = [], 0
        for occurrence, here in zip(held, at, strict=True):
            found = np.array(sample_long(long_parts[codes[occurrence]], part_seeds[occurrence], vocabulary), np.int32)
            filled += ids[before:here], found
            totals[text_of[here]] += len(found) - 1
            before = here + 1
        ids = np.concatenate([*filled, ids[before:]])
    return ids, totals


def slices(text: str) -> Iterator[tuple[int, str]]:
    """A long text in slices of about ``CHUNK`` characters that end where a part does, with their starts."""
    start = 0
    while len(text) - start > CHUNK:
        border = BORDER.search(text, start + CHUNK)
        if not border:
            break
        yield start, text[start : border.start()]
        start = border.start()
    yield start, text[start:]


def encode(docs: DataFrame, key: Column, model_file: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``docs`` (all columns) plus ``pieces``: sampled piece ids of ``text``.

    ``key`` names the row; the same key, seed and text always give the same
    pieces.  A higher ``sharpness`` favours likely segmentations.  Null texts
    have null pieces, empty texts none.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    kept = [c for c in docs.columns if c != "pieces"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value, sharpness)
        for batch in batches:
            texts, seeds = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            chunk = np.cumsum(pc.utf8_length(texts.fill_null("")).to_numpy(), dtype=np.int64) // CHUNK
            borders = [0, *(np.flatnonzero(np.diff(chunk)) + 1), batch.num_rows] if batch.num_rows else []
            for start, end in itertools.pairwise(borders):
                own = seeds[start:end].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                found = [(i, at, part) for i, text in enumerate(texts[start:end].to_pylist()) for at, part in slices(text or "")]
                ids, counts = [], np.zeros(end - start, np.int64)
                # Texts are cut together, but the slices of a long one each by itself.
                for together in [found] if len(found) == end - start else [[one] for one in found]:
                    rows, starts, parts = zip(*together, strict=True)
                    part_ids, part_counts = segment(list(parts), own[list(rows)] + np.array(starts, np.uint64) * SLICE_MULTIPLIER, vocabulary)
                    ids.append(part_ids)
                    np.add.at(counts, list(rows), part_counts)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()), mask=texts[start:end].is_null())
                yield pa.RecordBatch.from_arrays([*(c[start:end] for c in batch.columns[:-2]), pieces], [*kept, "pieces"])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return docs.select(*kept, F.col("text").alias("_text"), F.xxhash64(key, F.lit(seed)).alias("_seed")).mapInArrow(cut, schema)


def decode(pieces: Column, model_file: str, spark: SparkSession) -> Column:
    """The text that ``pieces`` spell; null stays null."""
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("string")
    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = _vocabulary(model.value, 1.0).decoded.__getitem__
        for batch in batches:
            yield pa.array([None if not ids.is_valid else b"".join(map(spelled, ids.values.to_numpy())).decode() for ids in batch], pa.string())

    return spell(pieces)


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` as ``doc_id, n_pieces, pieces, lossless``: sampled, decoded and compared."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode(docs, F.col("doc_id"), model_file())
    return coded.select(
        "doc_id",
        F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
        "pieces",
        decode(F.col("pieces"), model_file(), spark).eqNullSafe(F.col("text")).alias("lossless"),
    )
