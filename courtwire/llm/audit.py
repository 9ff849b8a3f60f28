"""How filters of documents interact: what each one removes, alone and after the others.

Five filters have 32 subsets. Each document becomes a 32-bit word with one bit
for each subset that it survives. Counting the set bits at each position over
all words gives the survivors of every subset, and with them the effect of
every order of the filters. Words are added up with carry-save adders: three
words become one of sums and one of carries, so one operation counts 32
subsets at once.

Tasks return such counts for each part and label, never documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwire.sources.staging import stage

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS = 100
#: Percentages of different words and of capital letters.
LEAST_DIFFERENT = 80
MOST_CAPITALS = 10
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")
#: Texts are split into words in pieces of at least so many bytes.
PIECE = re.compile(rb".{,1048576}[^\x20\x09-\x0D]*", re.DOTALL)
#: For each set of filters that a document fails, a bit for every subset that it survives.
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], dtype=np.uint32)


def failed_filters(text: str | None) -> int:
    """Which of the filters that look at one text it fails, as bits; null counts as empty.

    A: fewer than 100 words. B: under 80% different words. C: over 10%
    capital letters A-Z. D: one of the characters #$%&*|.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words, different = 0, set()
    for piece in PIECE.finditer(data):
        found = piece.group().split()
        words += len(found)
        different.update(found)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((words < LEAST_WORDS) | (100 * len(different) < LEAST_DIFFERENT * words) << 1
            | (100 * capitals > MOST_CAPITALS * len(text or "")) << 2 | (SYMBOLS.search(data) is not None) << 3)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many words have each of the 32 bits set."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third: 2 * third], words[2 * third: 3 * third], words[3 * third:]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, rest])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``good``, ``toxic`` and ``alive``: the number of documents that survive each subset of the filters.

    Filter E removes a text that a smaller doc_id has too. Rows without an id
    aren't removed by it and remove nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = pa.array([failed_filters(t.as_py()) for t in batch.column(3)], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], failed], ["doc_id", "part", "text_hash", "failed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tested = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                               F.unhex(F.sha2(text, 256)).alias("text_hash"), text.alias("text")
                               ).mapInArrow(run, "doc_id long, part string, text_hash binary, failed int"), "tested")
    # Written, so that both sides of the join are plain scans and Spark can split the rows of one text.
    copied = stage(tested.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where(
        "first_id < last_id").drop("last_id"), "copied")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    words = tested.join(copied, "text_hash", "left").join(known, "doc_id", "left").select(
        "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
        (F.col("failed") + F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).cast("int") * 16).alias("failed"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, failed in batch.groupby(["part", "good", "toxic"])["failed"]:
                yield pd.DataFrame([[*key, positional_popcount(SURVIVED[failed.to_numpy()])]],
                                   columns=["part", "good", "toxic", "alive"])

    counted = words.mapInPandas(count, "part string, good boolean, toxic boolean, alive array<long>")
    return counted.groupBy("part", "good", "toxic").agg(
        F.array(*[F.sum(F.get("alive", F.lit(s))) for s in range(SUBSETS)]).alias("alive"))


def steps(alive: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """Every step of every order of the filters, from the survivors of each subset."""
    rows, removed_by = [], dict.fromkeys(FILTERS, 0)
    whole = SUBSETS - 1
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            after = before | own
            removed = alive[before] - alive[after]
            removed_by[name] += removed
            rows.append((order, step, name, alive[after], removed, alive[0] - alive[own] - removed,
                         alive[whole ^ own] - alive[whole], good[before] - good[after], toxic[before] - toxic[after]))
            before = after
    found = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost"])
    found["shapley"] = found.pop("filter").map(removed_by)
    return found


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for every language.

    Returns for each ``part`` (``lang``; null counts as empty), each
    ``filter_order`` and ``step``: documents ``kept`` after it, ``removed``
    by it, ``redundant`` (failing it but removed earlier), ``unique_fails``
    (failing it alone), ``good_lost`` and ``toxic_lost`` (labelled ones
    removed) and ``shapley`` (removed by this filter, over all orders).
    Labels are joined by doc_id; a document counts as good or toxic if any
    of its labels says so. Repeated rows count as often as they occur.
    """
    def total(which: str) -> list:
        own = F.col(which) if which else F.lit(True)
        return [F.sum(F.when(own, F.get("alive", F.lit(s))).otherwise(0)) for s in range(SUBSETS)]

    parts = survivors(docs, labels).groupBy("part").agg(
        F.array(*total("")).alias("alive"), F.array(*total("good")).alias("good"), F.array(*total("toxic")).alias("toxic"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = steps(row.alive, row.good, row.toxic)
                found.insert(0, "part", row.part)
                yield found

    return parts.mapInPandas(run, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                  "unique_fails long, good_lost long, toxic_lost long, shapley long")
