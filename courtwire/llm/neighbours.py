"""Nearest neighbours through forests of hash prefixes.

Rows are dealt into shards. Each shard keeps a few trees; a tree is the sorted
array of 64-bit strings that random hyperplanes give its rows. A query goes
down each tree to the rows with the longest common prefix and then comes up in
all trees at once, one bit at a time, until enough candidates share a prefix
with it. Candidates are ranked by their true cosine.

How many are enough depends on the data: each shard finds it by comparing the
answers for some of its own rows with a full comparison. Where vectors have
real neighbours that is a small part of a shard; for evenly spread vectors it
comes close to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtwire.llm.vectors import cosines, is_usable, matrix
from courtwire.sources.staging import stage

TREES = 6
BITS = 64
#: Rows of a shard that its candidate number is fitted on, and the recall that they must reach.
TRIALS = 48
RECALL = 0.97
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 20_000
#: Rough cosines this close to the last place are ranked by the exact one.
ROUGH = 1e-9


class Forest:
    """The trees over the rows of one shard."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, trees: int = TREES, wanted: int = 5):
        self.ids, self.rows, self.wanted = ids, rows, wanted
        self.unit = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
        self.planes = np.random.default_rng([5, rows.shape[1]]).standard_normal((rows.shape[1], trees * BITS))
        strings = self.strings(self.unit)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)
        self.enough = self.calibrate()

    def strings(self, unit: np.ndarray) -> np.ndarray:
        """One 64-bit string for each tree (row) and vector (column)."""
        bits = np.packbits((unit @ self.planes > 0).reshape(len(unit), -1, BITS), axis=2)
        return bits.view(">u8")[:, :, 0].astype(np.uint64).T.copy()

    def ranges(self, strings: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the rows with the longest common prefix that gives ``enough`` over all trees."""
        low, high = np.zeros(strings.shape, dtype=np.int64), np.zeros(strings.shape, dtype=np.int64)
        open_queries = np.arange(strings.shape[1])
        for depth in range(BITS, -1, -1):
            rest = np.uint64((1 << (BITS - depth)) - 1)
            for tree, keys in enumerate(self.sorted):
                asked = strings[tree, open_queries]
                low[tree, open_queries] = np.searchsorted(keys, asked & ~rest, side="left")
                high[tree, open_queries] = np.searchsorted(keys, asked | rest, side="right")
            open_queries = open_queries[(high - low)[:, open_queries].sum(axis=0) < enough]
            if not len(open_queries):
                break
        return low, high

    def search(self, ids: np.ndarray, rows: np.ndarray, enough: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of each query's nearest candidates, without the query's own row."""
        unit = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
        strings = self.strings(unit)
        low, high = self.ranges(strings, enough)
        marked = np.zeros(len(self.ids), dtype=bool)

        def others(q: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            marked[:] = False
            for tree in range(len(self.order)):
                marked[self.order[tree, low[tree]: high[tree]]] = True
            return np.flatnonzero(marked & (self.ids != ids[q]))

        for q in range(len(ids)):
            near, counted = others(q, low[:, q], high[:, q]), enough
            # The trees can all hold the same few rows; then the search goes on upwards.
            while len(near) < self.wanted and counted < self.order.size:
                counted *= 2
                ends = self.ranges(strings[:, q: q + 1], min(counted, self.order.size))
                near = others(q, *(end[:, 0] for end in ends))
            rough = self.unit[near] @ unit[q]
            if len(near) > self.wanted:
                last = np.partition(rough, -self.wanted)[-self.wanted]
                near = near[rough >= last - ROUGH]
            score = cosines(self.rows[near], np.broadcast_to(rows[q], (len(near), rows.shape[1])))
            best = np.lexsort((self.ids[near], -score))[: self.wanted]
            yield near[best], score[best]

    def calibrate(self) -> int:
        """The least number of candidates, in steps of a half more, that finds nearly all true neighbours of the trials."""
        trials = np.linspace(0, len(self.ids) - 1, min(TRIALS, len(self.ids))).astype(np.int64)
        most = len(self.order) * len(self.ids)
        true = [set(near) for near, _ in self.search(self.ids[trials], self.rows[trials], most)]
        enough = 4 * self.wanted
        while enough < most:
            found = [set(near) for near, _ in self.search(self.ids[trials], self.rows[trials], enough)]
            if sum(len(a & b) for a, b in zip(true, found)) >= RECALL * sum(map(len, true)):
                return enough
            enough += enough // 2
        return most


def nearest(vectors: DataFrame, queries: DataFrame, wanted: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``wanted`` nearest rows of ``vectors(vec_id, embedding)`` for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine; ties go to the smaller vec_id. A query isn't its own neighbour.
    Rows without an id, and vectors that are null, zero or hold a null or
    non-finite component, take no part. Only vectors of one length are
    compared. Repeated rows count once.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(is_usable() & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length"))

    rows = stage(usable(vectors).dropDuplicates(["vec_id"]), "rows")
    asked = stage(usable(queries).dropDuplicates(["vec_id"]), "queries")
    shards = -(-rows.count() // shard_rows) or 1
    blocks = -(-asked.count() // QUERIES_AT_ONCE) or 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("block", every(blocks))
    sent = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", every(shards))

    def answer(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            shard = shard.sort_values("vec_id")
            forest = Forest(shard["vec_id"].to_numpy(), matrix(shard["embedding"]), wanted=wanted)
            ids = block["vec_id"].to_numpy()
            for query, (near, score) in zip(ids, forest.search(ids, matrix(block["embedding"]), forest.enough)):
                found.append(pd.DataFrame({"query_id": query, "vec_id": forest.ids[near], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["length", "shard", "block"]
    found = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(
        answer, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
