"""Pack documents into training sequences of several permitted lengths.

Best-fit decreasing with bins of variable capacity: each piece goes to the
open sequence with the least room that still fits it. If there is none, a new
sequence opens in the size with the least cost for each token it can be
expected to hold, given the pieces still to come. In the end every sequence
shrinks to the smallest permitted length that holds its contents.

Documents longer than the longest sequence are cut there; nothing is dropped.
Pieces are dealt evenly into shards of bounded size that are packed side by
side. Only ids and lengths move, never texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwire.llm.secrets import encoding, read_ranks
from courtwire.sources.staging import stage

CAPACITIES = (1024, 2048, 4096, 8192)
#: Sequence length at which attention costs as much as everything else together.
ATTENTION_EQUALS = 32768
PIECES_A_SHARD = 100_000
#: No token of the vocabulary spans such a place, so what lies between can be counted alone.
WORD_START = re.compile(r"(?<=\S)(?= \S)")


class TokenCounts(dict):
    """Tokens of a short string, remembered for the words that come again and again."""

    def __init__(self, tokens: tiktoken.Encoding, most: int = 500_000):
        super().__init__()
        self.tokens, self.most = tokens, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        n = len(self.tokens.encode_ordinary(word))
        if len(word) <= 64:
            self[word] = n
        return n

    def of(self, text: str | None) -> int:
        return sum(map(self.__getitem__, WORD_START.split(text))) if text else 0


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; 0 for a null or empty text."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TokenCounts(encoding(ranks.value))
        for batch in batches:
            found = pa.array([counts.of(t) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, n_tokens long")


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, and the capacity of every sequence.

    No length may exceed the largest capacity.
    """
    sizes = sorted(capacities)
    cost = {c: c * (1 + c / ATTENTION_EQUALS) for c in sizes}
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    # Tokens in all pieces from a place in this order to the end; those still to come are the shorter ones.
    to_come = np.append(np.cumsum(falling[::-1])[::-1], 0)
    place = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    used: list[int] = []
    rooms: list[int] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    opened: list[int] = []

    def new_size(n: int, at: int) -> int:
        def cost_a_token(c: int) -> float:
            first = max(at + 1, int(np.searchsorted(-falling, n - c)))
            return cost[c] / min(c, n + int(to_come[first]))
        return min((c for c in sizes if c >= n), key=lambda c: (cost_a_token(c), c))

    for at, n in enumerate(falling.tolist()):
        i = bisect_left(rooms, n)
        if i < len(rooms):
            room = rooms[i]
            k = with_room[room].pop()
            if not with_room[room]:
                rooms.pop(i)
        else:
            k, room = len(used), new_size(n, at)
            used.append(0)
            opened.append(room)
        place[order[at]], offset[order[at]] = k, used[k]
        used[k] += n
        if room > n:
            if not with_room[room - n]:
                insort(rooms, room - n)
            with_room[room - n].append(k)
    shrunk = np.array(sizes)[np.searchsorted(sizes, np.array(used, dtype=np.int64))] if used else np.zeros(0, int)
    return place, offset, shrunk


def pack(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
         pieces_a_shard: int = PIECES_A_SHARD) -> DataFrame:
    """Sequences for the rows of ``lengths(doc_id, n_tokens)``.

    Returns one row for each piece: ``doc_id``, ``first_token`` and
    ``n_tokens`` (which tokens of the document), ``sequence_id``,
    ``start`` (place in the sequence) and ``capacity`` (its final length).
    A document without tokens has one row with a null sequence. Repeated
    rows are packed as often as they occur.
    """
    longest = max(capacities)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.col("n_tokens") - 1).cast("long"), F.lit(longest).cast("long"))
    pieces = stage(lengths.select("doc_id", "n_tokens", F.explode(starts).alias("first_token")).select(
        "doc_id", "first_token", F.least(F.lit(longest), F.col("n_tokens") - F.col("first_token")).cast("long").alias("n_tokens")),
        "pieces")
    filled = pieces.where("n_tokens > 0")
    shards = 1 + filled.count() // pieces_a_shard
    # Row numbers of a written table are the same in every attempt.
    dealt = filled.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id", "first_token"], ascending=[False, True, True], kind="stable")
        place, offset, capacity = best_fit(rows["n_tokens"].to_numpy(), capacities)
        return pd.DataFrame({"doc_id": rows["doc_id"], "first_token": rows["first_token"], "n_tokens": rows["n_tokens"],
                             "sequence_id": rows["shard"].to_numpy() * (1 << 32) + place, "start": offset,
                             "capacity": capacity[place]})

    schema = "doc_id long, first_token long, n_tokens long, sequence_id long, start long, capacity long"
    empty = pieces.where("n_tokens = 0").select("*", *[F.lit(None).cast("long").alias(c)
                                                       for c in ("sequence_id", "start", "capacity")])
    return dealt.groupBy("shard").applyInPandas(run, schema).union(empty)
