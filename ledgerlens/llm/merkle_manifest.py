"""A manifest that proves what a dataset holds, document by document.

Every document is a leaf, named by a digest of its fields. Leaves of one language form a
tree in order of their ids: eight consecutive nodes become their digest, level by level,
until one is left, the subroot. Subroots, in order of language, form one more tree, and
its root names the whole dataset. A copy of a document is proven with the digests beside
its path to the root; if any character changed, the path ends at another root.

Proofs of neighbours share most of their digests. So documents are proven by partition,
each a complete subtree of 4,096 leaves (an octopus multiproof):

1. a partition lists the nodes that its documents lack together. Everything inside it can
   be derived, so these are the neighbours of the path above it, at most seven a level;
2. they are fetched once per partition, by one join on their coordinates;
3. the partition derives the nodes inside it and expands the proofs of its documents.

Texts are read once, to hash them. Everything after that moves digests only.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import store

_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_FAN_BITS = 3  # eight nodes become one
_PART_LEVELS = 4  # a partition holds the leaves below one node of this level
_TOP = "*"  # the tree of subroots; trees of languages start with "=", that of null is ""


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """The digest of a document's fields, each with its length, so no two documents write alike."""
    fields = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: one row per document, with its place in its tree and the digest of the copy
    to check. ``nodes``: all nodes above the leaves. ``trees``: the size, subroot and place of
    every language. ``root`` names the dataset; it is null for an empty one."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame
    root: str | None


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place, from 0, among those of their tree, and the tree's size.

    Rows are sorted across the cluster. A tree may span many partitions, so each
    stretch of a tree in a partition adds the sizes of the stretches before it.
    """
    by = [F.asc_nulls_first(c) for c in ["tree", *order]]
    placed = store(
        rows.orderBy(*by).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "numbered",
    )
    stretches = placed.groupBy("tree", "part").agg(F.min("at").alias("from"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("from")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return placed.join(stretches, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _joined(nodes: Column) -> Column:
    """The digests of structs (place, digest), joined by place."""
    return F.array_join(F.transform(F.array_sort(nodes), lambda n: n["digest"]), "")


def _levels_above(leaves: DataFrame, largest: int) -> DataFrame:
    """All nodes above ``leaves`` (tree, place, size, digest), with their level from 1."""
    above = leaves.select("tree", "place", "size", "digest", F.lit(0).alias("level")).where("false")
    level, below = 0, leaves
    while largest > 1:
        level, largest = level + 1, (largest - 1 >> _FAN_BITS) + 1
        below = store(
            below.where("size > 1")
            .groupBy("tree", F.shiftright("place", _FAN_BITS).alias("place"))
            .agg(
                (F.shiftright(F.first("size") - 1, _FAN_BITS) + 1).alias("size"),
                F.sha2(_joined(F.collect_list(F.struct("place", "digest"))), 256).alias("digest"),
            ),
            f"level_{level}",
        )
        above = above.unionByName(below.withColumn("level", F.lit(level)))
    return above


def build_manifest(docs: DataFrame, received_text: str = "text") -> Manifest:
    """The manifest of ``docs``, ready to prove copies whose text is in ``received_text``.

    Reads doc_id, source, lang, n_chars and text; other columns are ignored. Nulls are
    values of their own and come first. Rows that repeat an id are ordered by digest, so
    the order of the table changes nothing.
    """
    c = F.col
    fields = [c(name) for name in _FIELDS]
    own = leaf_digest(*fields)
    copy = F.when(c(received_text).eqNullSafe(c("text")), own).otherwise(leaf_digest(*fields[:4], c(received_text)))
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    hashed = store(docs.select("doc_id", tree.alias("tree"), own.alias("digest"), copy.alias("received")), "leaves")
    leaves = store(_numbered(hashed, ["doc_id", "digest", "received"]), "leaves")
    nodes = _levels_above(leaves, leaves.agg(F.max("size")).first()[0] or 0)

    # A tree's last node is its subroot, at whatever level; a lone leaf is one too.
    lone = leaves.where("size = 1").select("tree", "digest", F.lit(0).alias("level"))
    tops = lone.unionByName(nodes.where("place = 0").select("tree", "digest", "level"))
    tops = tops.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"), F.max("level").alias("height"))
    subroots = _numbered(tops.select(F.lit(_TOP).alias("tree"), F.col("tree").alias("of"), "digest", "height"), ["of"])
    subroots = store(subroots, "subroots")
    n_trees = subroots.count()
    top = _levels_above(subroots.select("tree", "place", "size", "digest"), n_trees)
    # Subroots are looked up like nodes, as level 0 of their tree.
    top_leaves = subroots.select("tree", "place", "size", "digest", F.lit(0).alias("level"))
    root = top.unionByName(top_leaves).where("size = 1").select("digest").first()
    trees = subroots.select(F.col("of").alias("tree"), "height", F.col("digest").alias("subroot"), F.col("place").alias("tree_place"))
    return Manifest(leaves, nodes.unionByName(top).unionByName(top_leaves), trees, root[0] if root else None)


def _paths(manifest: Manifest) -> DataFrame:
    """Per partition (in_tree, in_part) the digests before and after its path, from its own node to the root."""
    parts = manifest.leaves.groupBy("tree", F.shiftright("place", 3 * _PART_LEVELS).alias("part")).agg(F.first("size").alias("size"))
    parts = parts.join(manifest.trees, "tree")
    levels = F.sequence(F.lit(0), F.lit(21))
    lacking = parts.select("tree", "part", "height", "tree_place", F.explode(levels).alias("level"))
    in_tree = lacking.where((F.col("level") >= _PART_LEVELS) & (F.col("level") < F.col("height"))).select(
        "tree", "part", F.col("tree").alias("of"), "level", F.expr(f"shiftright(part, 3 * (level - {_PART_LEVELS}))").alias("own")
    )
    in_top = lacking.select("tree", "part", F.lit(_TOP).alias("of"), "level", F.expr("shiftright(tree_place, 3 * level)").alias("own"))
    nodes = manifest.nodes.where("size > 1").select(
        F.col("tree").alias("of"), "level", F.shiftright("place", 3).alias("run"), "place", "digest"
    )
    beside = in_tree.unionByName(in_top).withColumn("run", F.shiftright("own", 3)).join(nodes, ["of", "level", "run"])
    node = F.struct("place", "digest")
    steps = beside.groupBy("tree", "part", "of", "level").agg(
        _joined(F.collect_list(F.when(F.col("place") < F.col("own"), node))).alias("before"),
        _joined(F.collect_list(F.when(F.col("place") > F.col("own"), node))).alias("after"),
    )
    path = F.array_sort(F.collect_list(F.struct((F.col("of") == _TOP).alias("top"), "level", "before", "after")))
    found = steps.groupBy("tree", "part").agg(path.alias("path"))
    return parts.join(found, ["tree", "part"], "left").select(
        F.col("tree").alias("in_tree"), F.col("part").alias("in_part"), F.least("height", F.lit(_PART_LEVELS)).alias("inner"), "subroot", "path"
    )


def _prove_part(leaves: pd.DataFrame, paths: pd.DataFrame) -> pd.DataFrame:
    """Proofs and folded roots of all documents of one partition."""
    leaves = leaves.sort_values("place")
    path = [(s["before"], s["after"]) for s in (paths["path"][0] if paths["path"][0] is not None else [])]
    levels, nodes = [], leaves["digest"].tolist()
    for _ in range(paths["inner"][0]):
        levels.append(nodes)
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]

    def above(node: str) -> str:
        for before, after in path:
            node = digest(before + node + after)
        return node

    def fold(node: str, i: int) -> str:
        for level in levels:
            run = level[i - i % 8 : i - i % 8 + 8]
            run[i % 8] = node
            node, i = digest("".join(run)), i // 8
        return above(node)

    proofs = ["".join(before + after for before, after in path)]
    for level in reversed(levels):
        proofs = [
            "".join(level[i - i % 8 : i] + level[i + 1 : i - i % 8 + 8]) + proofs[i // 8] for i in range(len(level))
        ]
    # Unchanged copies share all their nodes, so they share the fold.
    unchanged = above(nodes[0])
    copies = zip(leaves["digest"], leaves["received"])
    return pd.DataFrame(
        {
            "doc_id": leaves["doc_id"],
            "leaf": leaves["digest"],
            "subroot": paths["subroot"][0],
            "proof": proofs,
            "folded_root": [unchanged if own == copy else fold(copy, i) for i, (own, copy) in enumerate(copies)],
        }
    )


def check_copies(manifest: Manifest) -> DataFrame:
    """Every document's proof and whether its received copy leads to the dataset's root.

    ``proof`` holds the digests beside the path, 64 characters each, from the leaf to
    the root and from left to right; ``folded_root`` is where the copy leads. One row per
    row of the dataset, with its ``doc_id``; an empty dataset has none.
    """
    doc_id = manifest.leaves.schema["doc_id"].dataType
    # Ids travel as text: pandas would turn a column of numbers with a null into floats.
    leaves = manifest.leaves.select(
        "tree", F.shiftright("place", 3 * _PART_LEVELS).alias("part"), "place", F.col("doc_id").cast("string").alias("doc_id"), "digest", "received"
    )
    proven = (
        leaves.groupBy("tree", "part")
        .cogroup(_paths(manifest).groupBy("in_tree", "in_part"))
        .applyInPandas(_prove_part, "doc_id string, leaf string, subroot string, proof string, folded_root string")
    )
    root = F.lit(manifest.root).cast("string")
    return proven.select(
        F.col("doc_id").cast(doc_id).alias("doc_id"),
        "leaf",
        "subroot",
        root.alias("root"),
        "proof",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
