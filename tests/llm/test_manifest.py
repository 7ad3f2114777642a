"""Merkle proofs against a plain tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from meterflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the joined siblings on its way up."""
    nodes, beside = [(d, [i]) for i, d in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for own, other in zip(pair, reversed(pair), strict=True):
                for i in own[1] if len(pair) == 2 else ():
                    beside[i] += other[0]
        nodes = [(sha(*(d for d, _ in pair)), [i for _, below in pair for i in below]) for pair in pairs]
    return nodes[0][0], beside


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    langs = [None, "", "en", "en", "en", "é", "en"]
    rows = [(i, None if i % 5 == 0 else "s:1", langs[i % 7], None if i == 3 else i, ["", None, "été\0", "x" * 5000][i % 4]) for i in range(60)]
    rows.append((99, "only", "zz", 1, "lone leaf"))
    docs = spark.createDataFrame([(*r, "p", "r") for r in rows], SCHEMA).repartition(5)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [[r for r in rows if r[2] == lang] for lang in order]
    below = [tree([sha(*map(field, r)) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in below])
    want = {r[0]: (subroot, root, sha(path + rest)) for group, (subroot, paths), rest in zip(groups, below, above, strict=True) for r, path in zip(group, paths, strict=True)}
    proven = manifest.proofs(docs).withColumn("proof", manifest.path_digest(F.col("path"))).withColumn("again", manifest.folded(F.col("leaf"), F.col("path")))
    found = proven.collect()
    assert {r["doc_id"]: (r["subroot"], r["root"], r["proof"]) for r in found} == want
    assert all(r["again"] == root for r in found)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a", "p", "r")] * 3 + [(None, None, None, None, None, None, None)], SCHEMA)
    found = manifest.proofs(docs).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == 4 and all(r["again"] == r["root"] for r in found)
    assert manifest.proofs(docs.limit(0)).count() == 0
