"""Byte-level BPE encoding from a rank file, safe for texts with very long white space."""

from __future__ import annotations

import base64
import functools
import re

import numpy as np

#: Split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that the split pattern takes as one part but cannot match when they are very long.
LONG_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{1000,}")


@functools.lru_cache(maxsize=2)
def encoding(rank_text: bytes):
    """The encoder of a rank file's content; strings of control tokens are ordinary text."""
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_text.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoder, text: str) -> np.ndarray:
    """The ids of one text, exactly as the split pattern and the ranks define them."""
    found, at = [], 0
    for run in LONG_SPACE.finditer(text):
        found.append(encoder.encode_to_numpy(text[at : run.start()]))
        # The last sign of a run belongs to the word after it.
        at = run.end() - (run.end() < len(text))
        found.append(np.array(encoder._encode_single_piece(text[run.start() : at].encode()), np.uint32))
    found.append(encoder.encode_to_numpy(text[at:]))
    return np.concatenate(found)
