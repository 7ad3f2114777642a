"""Sequence packing on made-up texts, checked id by id."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterflow.llm import byte_pieces, packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_long_white_space_has_the_usual_ids(tokenizer):
    encoder = byte_pieces.encoding(open(RANKS, "rb").read())
    for text in ["", "a b", "a" + " " * 5000 + "b", " \t" * 2000 + "x", "a\n" + "\n" * 3000, "　" * 1500 + " é"]:
        assert byte_pieces.token_ids(encoder, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(byte_pieces.token_ids(encoder, "a" + " " * 2_000_000 + "b")) == 2_000_001


def test_plan_uses_every_piece_once():
    histogram = np.array([0, 5, 0, 9, 1, 700, 2, 0, 40, 3, 0, 0, 12])
    places, filled = packing.plan(histogram)
    for length, rows in places.groupby("length"):
        covered = sorted(n for first, last in zip(rows["first"], rows["last"], strict=True) for n in range(first, last))
        assert covered == list(range(histogram[length]))
    whole = places[places["sequence"] >= 0]
    ids = np.zeros(filled, int)
    for row in whole.itertuples():
        ids[row.sequence : row.sequence + row.last - row.first] += row.length
    assert (ids == 12).all()


def test_every_id_lies_in_one_piece(spark, tokenizer):
    rng = np.random.default_rng(1)
    texts = [None, "", "same text", "same text", "x" * 300, " ".join(f"w{n}" for n in range(400)), *(" ".join(["word"] * n) for n in rng.integers(0, 150, 60))]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)] + [(2, "same text", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, start int").repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, RANKS, 64).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.pop(2) == [pieces[3][0]] * 2  # The repeated row is packed twice.
    for i, found in pieces.items():
        ids, at = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for start, length, crc, doc_tokens in sorted(found):
            assert (start, doc_tokens, crc) == (at, len(ids), zlib.crc32(ids[at : at + length].tobytes()))
            at += length
        assert at == len(ids)
    ends = []
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        ends.append(end)
    assert max(ends) <= 64 and sum(end < 64 for end in ends) <= 1
    assert packing.pack(docs.limit(0), RANKS).count() == 0
