"""Near-duplicate embeddings by counting collisions of projections.

Two vectors that are almost parallel lie close together on every random line.
Each vector is projected on many lines. Sorted on one of them, a window around
each vector holds its possible partners; a pair then counts one collision for
every line on which both lie within the window. The count that nearly all true
pairs reach follows from the binomial distribution, and the pairs that reach
it are verified by their cosine.

So that windows stay small at any size, vectors first meet in cells: each of
several tables cuts a few other lines into cells, more of them for larger
labels. A pair counts in the first table where it meets. Identical vectors
enter once, with their number. Cells with very many vectors are split into
chunks, and each pair of chunks is a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwire.llm.components import connected_components
from courtwire.llm.vectors import cosines, is_usable, matrix
from courtwire.sources.staging import stage

LINES = 24
#: Half a window in units of the largest distance of a pair, and the width of a cell on unit vectors.
WINDOW = 2.25
CELL = 1.0
#: Chance that two unrelated vectors share a cell on one line, roughly.
CHANCE = 0.35
MISSED = 0.001
CHUNK = 4096
PAIRS_AT_ONCE = 1 << 16


def least_count(lines: int = LINES, window: float = WINDOW, missed: float = MISSED) -> int:
    """The collision count that a pair at the largest distance reaches but for a chance of ``missed``."""
    p, below = math.erf(window / math.sqrt(2)), 0.0
    for n in range(lines + 1):
        below += math.comb(lines, n) * p**n * (1 - p) ** (lines - n)
        if below > missed:
            return n
    return lines


def table_shape(vectors: int, distance: float) -> tuple[int, int]:
    """Cell lines for each table and number of tables for labels of up to ``vectors``."""
    lines = max(1, math.ceil(math.log(max(1, vectors) / CHUNK) / math.log(1 / CHANCE)))
    together = (1 - distance * math.sqrt(2 / math.pi) / CELL) ** lines * math.erf(WINDOW / math.sqrt(2))
    return lines, max(2, math.ceil(math.log(MISSED) / math.log(1 - together)))


def _lines(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))


def linked_pairs(rows: np.ndarray, leads: np.ndarray, cells: np.ndarray, table: int, similarity: float):
    """Index pairs with the wanted cosine that meet in ``table`` and in none before it, in batches."""
    unit = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    window = WINDOW * math.sqrt(2 - 2 * similarity)
    places = unit @ _lines(rows.shape[1], LINES, seed=1)
    order = np.argsort(leads[:, table], kind="stable")
    lead = leads[order, table]
    after = np.searchsorted(lead, lead + window, side="right") - np.arange(len(lead)) - 1
    first, least = 0, least_count()
    while first < len(order):
        last = max(first + 1, int(np.searchsorted(np.cumsum(after[first:]), PAIRS_AT_ONCE)) + first)
        counts = after[first:last]
        left = np.repeat(np.arange(first, last), counts)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        a, b = order[left], order[right]
        hits = np.zeros(len(a), dtype=np.int64)
        for k in range(LINES):
            hits += np.abs(places[a, k] - places[b, k]) <= window
            possible = hits + (LINES - 1 - k) >= least
            a, b, hits = a[possible], b[possible], hits[possible]
        same = cosines(rows[a], rows[b]) >= similarity
        a, b = a[same], b[same]
        for earlier in range(table):
            met = (cells[a, earlier] == cells[b, earlier]) & (np.abs(leads[a, earlier] - leads[b, earlier]) <= window)
            a, b = a[~met], b[~met]
        yield a, b
        first = last


class Groups:
    """Groups of the rows of one cell that links connect."""

    def __init__(self, rows: int):
        self.root = np.arange(rows)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Each pass hangs higher roots below lower ones; a pass is needed only while links still cross groups."""
        while True:
            x, y = self.root[a], self.root[b]
            crossing = x != y
            if not crossing.any():
                return
            a, b, x, y = a[crossing], b[crossing], x[crossing], y[crossing]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _links_of_cell(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """For each vector of a cell its links there and the smallest vector that they connect it to."""
    group = group.sort_values("vec_id", kind="stable")
    table, apart = int(group["table"].iloc[0]), bool(group["low"].iloc[0] != group["high"].iloc[0])
    ids, copies, chunk = (group[c].to_numpy() for c in ("vec_id", "copies", "chunk"))
    links, groups = np.zeros(len(ids), dtype=np.int64), Groups(len(ids))
    for a, b in linked_pairs(matrix(group["embedding"]), np.stack(group["leads"].to_numpy()),
                             np.stack(group["cells"].to_numpy()), table, similarity):
        if apart:
            crossing = chunk[a] != chunk[b]
            a, b = a[crossing], b[crossing]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        groups.connect(a, b)
    found = pd.DataFrame({"vec_id": ids, "links": links, "hub": ids[groups.root]})
    return found[found["links"] > 0]


def near_duplicates(vectors: DataFrame, similarity: float = 0.98, chunk: int = CHUNK) -> DataFrame:
    """Links and group of every vector of ``vectors(vec_id, embedding, label)``.

    Only vectors of one label (and one length) are compared. Returns
    ``vec_id``, ``n_links`` (other rows linked directly, copies included),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (whether that
    is the row itself). A vector that is null, zero or has a null or
    non-finite component, and one without a label or an id, links with
    nothing. Repeated rows are copies of each other.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    usable = is_usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = stage(vectors.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct")
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    distance = math.sqrt(2 - 2 * similarity)
    lines, tables = table_shape(most, distance)

    @F.pandas_udf("leads array<double>, cells array<long>")
    def meet(embeddings: pd.Series) -> pd.DataFrame:
        leads, cells = pd.Series(index=embeddings.index, dtype=object), pd.Series(index=embeddings.index, dtype=object)
        for length, own in embeddings.groupby(embeddings.map(len)):
            rows = matrix(own)
            unit = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
            lead = unit @ _lines(length, tables, seed=2)
            shift = np.random.default_rng(3).random(lines * tables) * CELL
            cut = np.floor((unit @ _lines(length, lines * tables, seed=4) + shift) / CELL).astype(np.int64)
            mixed = np.full((len(own), tables), length, dtype=np.int64)
            for k in range(lines):
                mixed = mixed * 1_000_003 + cut[:, k::lines]
            leads[own.index], cells[own.index] = list(lead), list(mixed)
        return pd.DataFrame({"leads": leads, "cells": cells})

    met = stage(distinct.select("label", "embedding", F.col("first_id").alias("vec_id"), "copies",
                                meet("embedding").alias("met")).select("*", "met.*").drop("met"), "met")
    placed = met.select("*", F.posexplode("cells").alias("table", "cell"))
    crowded = placed.groupBy("label", "table", "cell").count().where(F.col("count") > chunk).withColumn(
        "chunks", F.ceil(F.col("count") / chunk)).drop("count")
    own = F.pmod(F.xxhash64("vec_id"), F.coalesce("chunks", F.lit(1)))
    dealt = placed.join(crowded, ["label", "table", "cell"], "left").withColumn("chunk", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("chunks", F.lit(1)) - 1))).withColumn(
        "low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
    found = stage(dealt.groupBy("label", "table", "cell", "low", "high").applyInPandas(
        lambda group: _links_of_cell(group, similarity), "vec_id long, links long, hub long"), "found")

    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("hub").alias("b")))
    known = stage(distinct.join(counts, "first_id", "left").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
                  .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "first_id").alias("component_id")), "known")
    linked = vectors.where(usable).join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
