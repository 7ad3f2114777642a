"""A Merkle tree over a table of documents: proofs that a row is unchanged.

Each language has a binary tree over its documents in order of ``doc_id``, and
one more tree joins the languages.  A reader who knows only the root can check
any document with the digests of its siblings on the way up.

Every node is labelled with the interval of leaf positions it covers.  A node's
ancestors are those whose intervals contain its own; its sibling covers what is
left of the parent's interval.  Trees are built in bands of ``LEVELS`` levels:
one row holds all nodes of a band below one of its top nodes, so containment is
an equality join on that node's position, and no row outgrows ``2 ** LEVELS``
leaves however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import join_small, saved
from meterflow.llm.ranks import ranked

#: Tree levels in one band.
LEVELS = 10

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text, 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each as its byte count, a colon and its value, or ``-`` for null.

    ``changed`` gives other values for some fields.
    """
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(F.concat(*parts))


def _parents(nodes: Column) -> Column:
    """The level above ``nodes``: each two neighbours, or a last single one, make a node."""

    def parent(i: Column) -> Column:
        left, right = F.get(nodes, 2 * i), F.get(nodes, 2 * i + 1)
        return F.struct(
            left["lo"].alias("lo"),
            F.coalesce(right["hi"], left["hi"]).alias("hi"),
            digest(F.concat(left["digest"], F.coalesce(right["digest"], F.lit("")))).alias("digest"),
        )

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), parent)


def _siblings(levels: Column, i: Column) -> Column:
    """For each level of a band, the digests beside the ``i``-th bottom node's ancestor: ``left, right``."""

    def beside(level: Column, depth: Column) -> Column:
        place = F.floor(i / F.pow(F.lit(2), depth)).cast("int")
        own, parent = F.get(level, place), F.get(F.get(levels, depth + 1), F.floor(place / 2).cast("int"))
        none = F.lit("")
        return F.struct(
            F.when(parent["lo"] < own["lo"], F.get(level, place - 1)["digest"]).otherwise(none).alias("left"),
            F.when(own["hi"] < parent["hi"], F.get(level, place + 1)["digest"]).otherwise(none).alias("right"),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _band(nodes: DataFrame, number: int) -> DataFrame:
    """All nodes of band ``number``, from its bottom ``nodes`` up: one row per top node."""
    height = F.when(F.col("leaves") > 1, F.length(F.bin(F.col("leaves") - 1))).otherwise(0)
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), F.least(F.lit(LEVELS), height - number * LEVELS))
    top = F.shiftright("lo", (number + 1) * LEVELS)
    grouped = nodes.groupBy("tree", "leaves", top.alias("top")).agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", "row"))).alias("found"))
    bottom = F.transform("found", lambda n: F.struct(n["lo"].alias("lo"), n["hi"].alias("hi"), n["digest"].alias("digest")))
    levels = F.aggregate(steps, F.array(bottom), lambda built, _: F.concat(built, F.array(_parents(F.element_at(built, -1)))))
    return saved(grouped.select("tree", "leaves", "top", F.transform("found", lambda n: n["row"]).alias("rows"), levels.alias("levels")))


def with_paths(leaves: DataFrame) -> DataFrame:
    """``tree, row, path, root`` for each of ``leaves``: ``tree, leaves`` (the tree's size), ``place, digest, row``.

    ``path`` lists the sibling digests from the leaf up.  A tree of one leaf has
    an empty path and the leaf as its root.
    """
    nodes = leaves.select("tree", "leaves", F.col("place").alias("lo"), (F.col("place") + 1).alias("hi"), "digest", "row")
    largest = leaves.agg(F.max("leaves")).first()[0] or 1
    bands = []
    while not bands or (largest - 1) >> (len(bands) * LEVELS):
        number = len(bands)
        bands.append(_band(nodes, number))
        unfinished = bands[-1].where(F.shiftright(F.col("leaves") - 1, (number + 1) * LEVELS) > 0)
        node = F.get(F.element_at("levels", -1), F.lit(0))
        nodes = unfinished.select("tree", "leaves", node["lo"].alias("lo"), node["hi"].alias("hi"), node["digest"].alias("digest"), F.col("top").alias("row"))
    above = None
    for band in reversed(bands):
        root, rest = F.get(F.element_at("levels", -1), F.lit(0))["digest"], F.array().cast("array<struct<left:string,right:string>>")
        if above is not None:
            band = band.join(above.select("tree", F.col("row").alias("top"), F.col("path").alias("rest"), "root"), ["tree", "top"], "left")
            root, rest = F.coalesce("root", root), F.coalesce("rest", rest)
        beside = F.transform("rows", lambda row, i: F.struct(row.alias("row"), _siblings(F.col("levels"), i).alias("path")))
        each = band.select("tree", rest.alias("rest"), root.alias("root"), F.inline(beside))
        above = each.select("tree", "row", F.concat("path", "rest").alias("path"), "root")
    return above


def proofs(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep..., doc_id, leaf, subroot, root, path`` for every document.

    ``subroot`` is the root of the document's language.  Documents without a
    language have a tree of their own, which comes first; equal rows have
    neighbouring leaves.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    row = F.struct("doc_id", *keep)
    placed = ranked(docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"), row.alias("row")), "tree", "doc_id", "digest")
    trees = saved(placed.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("leaves")))
    leaves = join_small(placed, trees, "tree", "inner").withColumn("place", F.col("at") - F.col("first"))
    leaves = leaves.withColumn("row", F.struct("digest", F.col("row").alias("document")))
    proven = with_paths(leaves)
    subroots = saved(proven.groupBy("tree").agg(F.first("root").alias("digest")))
    count = F.lit(subroots.count())
    joined = with_paths(ranked(subroots, "tree").select(F.lit("").alias("tree"), count.alias("leaves"), F.col("at").alias("place"), "digest", F.col("tree").alias("row")))
    joined = saved(joined.select(F.col("row").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("top_root")))
    return join_small(proven, joined, "tree", "inner").select(
        "row.document.*",
        F.col("row.digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("top_root").alias("root"),
        F.concat("path", "rest").alias("path"),
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings on its ``path`` give."""
    return F.aggregate(path, leaf, lambda below, beside: digest(F.concat(beside["left"], below, beside["right"])))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, in order."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""))
