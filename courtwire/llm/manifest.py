"""Merkle manifest of a dataset: one root that vouches for every document, and a witness for each.

A document's leaf is the hash of its columns. Leaves of a source are appended
in the order of their ids; every three nodes become one node above them. The
open subtrees hold the nodes that still wait for siblings. When a run of
siblings is complete, the witnesses of all leaves below it grow by the
siblings they lacked.

A source can hold a large part of all documents, so it is cut into aligned
blocks that are appended side by side. The roots of the blocks are then
appended in the same way, block by block, until one root is left, and so are
the roots of the sources. Only hashes move, never texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtwire.operators.numbering import number_within
from courtwire.sources.staging import stage

SIBLINGS = 3
#: Levels of a block; it has up to SIBLINGS ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 8
#: What stands left and right of the node at each level, from the leaf up.
ADDED = "block long, witness array<struct<before:string,after:string>>, root string"


def leaf(text: Column | str = "text") -> Column:
    """Hash of a document: each column as its length in bytes and its value, or ``-`` for null."""
    text = F.col(text) if isinstance(text, str) else text
    values = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")] + [text.cast("string")]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(node: Column | str, witness: Column | str = "witness") -> Column:
    """The root that follows from a leaf and its witness."""
    node = F.col(node) if isinstance(node, str) else node
    return F.aggregate(witness, node, lambda below, w: F.sha2(F.concat(w["before"], below, w["after"]), 256))


def levels(nodes: int, siblings: int = SIBLINGS) -> int:
    """How many levels stand above so many nodes."""
    found = 0
    while nodes > 1:
        nodes, found = -(-nodes // siblings), found + 1
    return found


class OpenSubtrees:
    """A tree of a known height that nodes are appended to, from left to right."""

    def __init__(self, nodes: int, height: int, siblings: int = SIBLINGS):
        self.siblings = siblings
        self.open: list[list[tuple[str, int, int]]] = [[] for _ in range(height + 1)]
        #: Siblings before and after a node, and for each appended node which of these it has at each level.
        self.before: list[str] = []
        self.after: list[str] = []
        self.steps = np.zeros((nodes, height), dtype=np.int64)

    def append(self, node: str, first: int, end: int, level: int = 0) -> None:
        """Add a node over the appended nodes from ``first`` to ``end``."""
        self.open[level].append((node, first, end))
        if len(self.open[level]) == self.siblings and level < len(self.open) - 1:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Turn the open run of a level into one node above it and extend the witnesses below."""
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _, _ in run]
        for k, (_, first, end) in enumerate(run):
            self.steps[first:end, level] = len(self.before)
            self.before.append("".join(nodes[:k]))
            self.after.append("".join(nodes[k + 1:]))
        self.append(hashlib.sha256("".join(nodes).encode()).hexdigest(), run[0][1], run[-1][2], level + 1)

    def close(self) -> str:
        """Complete all runs that have fewer nodes, and return the root."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self.complete(level)
        return self.open[-1][0][0]

    def witnesses(self) -> pa.Array:
        steps = pa.array(self.steps.ravel())
        sides = [pa.array(side, pa.string()).take(steps) for side in (self.before, self.after)]
        ends = np.arange(len(self.steps) + 1, dtype=np.int32) * self.steps.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(sides, ["before", "after"]))


def append_all(nodes: DataFrame, most: int, siblings: int = SIBLINGS, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``witness`` and ``root`` to ``nodes(tree, place, size, node)``.

    ``place`` counts from 0 within a tree, ``size`` is the tree's number of
    nodes and ``most`` the largest of these. Other columns are kept.
    """
    block = siblings**block_levels
    schema = StructType([*nodes.schema.fields, *StructType.fromDDL(ADDED).fields])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        height = min(block_levels, levels(rows["size"][0].as_py(), siblings))
        tree = OpenSubtrees(len(rows), height, siblings)
        for k, node in enumerate(rows["node"].to_pylist()):
            tree.append(node, k, k + 1)
        root = tree.close()
        return rows.append_column("witness", tree.witnesses()).append_column("root", pa.array([root] * len(rows)))

    placed = nodes.withColumn("block", F.floor(F.col("place") / block))
    done = stage(placed.groupBy("tree", "block").applyInArrow(run, schema), "witnesses")
    if most <= block:
        return done.drop("block")
    roots = done.groupBy("tree", F.col("block").alias("place")).agg(
        F.ceil(F.first("size") / block).alias("size"), F.first("root").alias("node"))
    above = append_all(roots, -(-most // block), siblings, block_levels).select(
        "tree", F.col("place").alias("block"), F.col("witness").alias("more"), F.col("root").alias("top"))
    return done.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "more")).withColumn(
        "root", F.col("top")).drop("block", "more", "top")


def manifest(docs: DataFrame, now: Column | str = "text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, roots and witness of every document.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``,
    ``witness`` (siblings from the leaf up) and ``leaf_now``, the leaf that
    the row would have with the text ``now``. Folding that one with the
    witness gives the root only if the text is unchanged.

    Sources are trees of their own, also the null one, and follow each other
    in byte order, null first. Documents follow their ids, null first; rows
    with one id follow their leaves. Repeated rows are leaves of their own.
    An empty table gives an empty result.
    """
    leaves = stage(docs.select(F.struct("source").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                               leaf().alias("node"), leaf(now).alias("leaf_now")), "leaves")
    sizes = stage(leaves.groupBy("tree").agg(F.count("*").alias("size")), "sizes")
    most, trees = sizes.agg(F.max("size"), F.count("*")).first()
    placed = number_within(leaves, ["tree"], ["doc_id", "node"], "place", out_type="long")
    rows = append_all(placed.join(sizes, "tree").withColumn("place", F.col("place") - 1), most or 0, block_levels=block_levels)
    subroots = rows.groupBy("tree").agg(F.first("root").alias("node")).select(
        F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree.source").alias("source"), "node",
        F.lit(trees).cast("long").alias("size"))
    ordered = number_within(stage(subroots, "subroots"), ["tree"], ["source"], "place", out_type="long")
    above = append_all(ordered.withColumn("place", F.col("place") - 1), trees, block_levels=block_levels).select(
        F.struct("source").alias("tree"), F.col("node").alias("subroot"), F.col("witness").alias("more"),
        F.col("root").alias("top"))
    return rows.join(above, "tree").select(
        "doc_id", F.col("node").alias("leaf"), "subroot", F.col("top").alias("root"),
        F.concat("witness", "more").alias("witness"), "leaf_now")
