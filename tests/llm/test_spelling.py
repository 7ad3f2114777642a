"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(b[i + 1 :] == a[i + (len(a) == len(b)) :] and a[:i] == b[:i] for i in range(len(b)))


@pytest.mark.parametrize("most_words", [5, 20_000])
def test_forms_match_all_pairs(spark, monkeypatch, most_words):
    monkeypatch.setattr(spelling, "MOST_WORDS", most_words)
    rng = np.random.default_rng(3)
    base = ["".join(rng.choice(list("abéèÉ×z"), rng.integers(6, 9))) for _ in range(25)]
    made_up = [*base, *(w[:i] + c + w[i + 1 :] for w in base for i, c in zip(rng.integers(0, 6, 3), ["", "é", "ab"], strict=True)), "a" * 300, "a" * 301]
    texts = [" ".join([w] * int(n)) for w, n in zip(made_up, rng.choice([1, 5, 6, 30, 200], len(made_up)), strict=True)]
    texts += [None, "", "12 34\n", "Capital capital CAPITAL, capital;Capital capita1 short"]
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, n string").repartition(3)
    counts = Counter(spelling.lowered(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    n = {w: c for w, c in counts.items() if c >= 5}
    beside = {w: [o for o in n if near(w, o)] for w in n}
    best = {w: min(others, key=lambda o: (-n[o], o)) for w, others in beside.items() if others}
    form = {w: o for w, o in best.items() if n[o] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {r["word"]: tuple(r)[1:] for r in spelling.variant_forms(docs).collect()}
    assert got == {w: (form.get(w), root(w), n[w], len(beside[w]), n[form[w]] if w in form else None) for w in n}
    assert form and spelling.variant_forms(docs.limit(0)).count() == 0


def test_slices_keep_words_whole(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 10)
    text = "one twothree fourfivesixseven eight, nine" * 5
    assert "".join(spelling.slices(text)) == text
    words = re.compile("[a-z]+")
    assert [w for part in spelling.slices(text) for w in words.findall(part)] == words.findall(text)
