"""Remove every passage that occurs more than once in the corpus.

A passage is any string of ``length`` bytes. Suffix arrays of shards find the
repeated ones exactly. So that equal passages come to the same shard, texts
are first cut into runs: each passage has an anchor, the 32 bytes in it with
the lowest hash, and neighbouring passages with one anchor form a run. Equal
passages have equal anchors, so a run whose anchor occurs once holds no
repeated passage, and a run with an exact copy is repeated as a whole. Only
the different runs around one anchor need comparing.

An anchor with very many different runs is spread over several shards. Those
are merged in pairs: the passages of one shard are looked up in the suffix
array of the other by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwire.llm.licenses import BASE, INVERSE
from courtwire.llm.suffixes import binary_search, common_prefixes, octets, suffix_array
from courtwire.sources.staging import stage

LENGTH = 200
ANCHOR = 32
SHARD_RUNS = 12_000
#: Bytes of a text that are cut at once; a place within them fits the low bits of a hash.
PIECE = 1 << 20
PLACE_BITS = np.uint64((1 << 20) - 1)
_POWER = np.cumprod(np.full(PIECE, BASE), dtype=np.uint64)
_SHIFT = np.cumprod(np.full(PIECE, INVERSE), dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from minima towards both ends of fixed blocks."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    onwards = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], onwards[width - 1: n])


def cut_runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first passage and number of passages of each run of a text."""
    found = []
    for first in range(0, len(text) - length + 1, PIECE - length + 1):
        data = np.frombuffer(text, dtype=np.uint8, offset=first, count=min(PIECE, len(text) - first))
        # One more than the byte, so that zero bytes count too.
        sums = np.concatenate([np.zeros(1, dtype=np.uint64),
                               np.cumsum((data + np.uint64(1)) * _POWER[: len(data)], dtype=np.uint64)])
        grams = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _SHIFT[: len(data) - ANCHOR + 1])
        placed = (grams & ~PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_window_minimum(placed, length - ANCHOR + 1) & PLACE_BITS).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.append(start[1:], len(anchor))
        content = _mix((sums[end + length - 1] - sums[start]) * _SHIFT[start]) + (end - start).astype(np.uint64)
        found.append((grams[anchor[start]].view(np.int64), content.view(np.int64), start + first, end - start))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, dtype=np.int64) for _ in range(4))


def corpus_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of all ``texts(doc, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, step = batch.column(0).to_numpy(), 500
            for k in range(0, batch.num_rows, step):
                cut = [cut_runs(t, length) for t in batch.column(1)[k: k + step].to_pylist()]
                columns = [np.concatenate(x) for x in zip(*cut)]
                doc = np.repeat(docs[k: k + step], [len(x[0]) for x in cut])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)),
                     pa.array(columns[3].astype(np.int32))], ["doc", "anchor", "content", "first", "passages"])

    return texts.mapInArrow(run, "doc long, anchor long, content long, first int, passages int")


class Shard:
    """Suffix array over a few runs, with the suffixes grouped by their first ``length`` bytes."""

    def __init__(self, runs: list[bytes], length: int):
        sizes = np.array([len(r) for r in runs], dtype=np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.words = octets(np.frombuffer(b"".join(runs), dtype=np.uint8))
        self.order, rank = suffix_array(self.words)
        shared = common_prefixes(self.words, self.order, rank, self.starts, length)
        self.group_at = np.cumsum(shared < length)
        self.group = self.group_at[rank]
        #: Where a passage lies within one run, and the run of each.
        within = np.arange(len(self.words)) - np.repeat(self.starts, sizes)
        self.passages = np.flatnonzero(within <= np.repeat(sizes, sizes) - length)
        self.counts = np.bincount(self.group[self.passages], minlength=len(self.words) + 1)

    def repeated(self) -> np.ndarray:
        return self.passages[self.counts[self.group[self.passages]] > 1]

    def shared_with(self, other: "Shard", length: int) -> tuple[np.ndarray, np.ndarray]:
        """Passages of this shard and of the other one that both have."""
        places = binary_search(self.words, self.order, other.words, other.passages, length)
        common = np.zeros(len(self.words) + 1, dtype=bool)
        common[self.group_at[places[places >= 0]]] = True
        common &= self.counts > 0
        hit = places >= 0
        hit[hit] = common[self.group_at[places[hit]]]
        return self.passages[common[self.group[self.passages]]], other.passages[hit]

    def spans(self, passages: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each run its stretches of the given passages as (first, behind the last)."""
        spans: list[list[tuple[int, int]]] = [[] for _ in self.starts]
        if len(passages):
            run = np.searchsorted(self.starts, passages, side="right") - 1
            new = np.flatnonzero(np.concatenate([[True], (np.diff(passages) != 1) | (np.diff(run) != 0)]))
            for a, b in zip(new, np.append(new[1:], len(passages))):
                start = self.starts[run[a]]
                spans[run[a]].append((int(passages[a] - start), int(passages[b - 1] - start) + 1))
        return spans


def compare_runs(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Stretches of repeated passages in the runs of one shard, or of a pair of shards."""
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    parts = [rows[rows["part"] == k] for k in ([low] if low == high else [low, high])]
    parts = [p for p in parts if len(p)]
    shards = [Shard(p["text"].tolist(), length) for p in parts]
    if low == high:
        passages = [s.repeated() for s in shards]
    else:
        passages = shards[0].shared_with(shards[1], length) if len(shards) == 2 else []
    found = [(anchor, content, [{"from": a, "to": b} for a, b in spans])
             for part, shard, own in zip(parts, shards, passages)
             for anchor, content, spans in zip(part["anchor"], part["content"], shard.spans(own)) if spans]
    return pd.DataFrame(found, columns=["anchor", "content", "spans"])


def repeated_spans(texts: DataFrame, length: int = LENGTH, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """``doc`` and ``spans``, the places ``from`` and ``to`` of bytes in repeated passages; they may overlap."""
    runs = stage(corpus_runs(texts, length), "runs")
    distinct = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first", "passages")).alias("one"))
    shared = runs.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1")
    distinct = stage(distinct.join(shared, "anchor").drop("uses"), "distinct-runs")
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    compared = stage(distinct.join(variants, "anchor").select("anchor", "content", "variants", "one.*"), "compared")

    cuts = compared.groupBy("doc").agg(F.collect_list(F.struct("anchor", "content", "variants", "first", "passages")).alias("cuts"))
    pieces = texts.join(cuts, "doc").dropDuplicates(["doc"]).select("text", F.explode("cuts").alias("cut")).select(
        "cut.anchor", "cut.content", "cut.variants",
        F.expr(f"substring(text, cut.first + 1, cut.passages + {length - 1})").alias("text"))
    shards = 1 + compared.count() // shard_runs
    crowded = F.col("variants") > shard_runs
    parts = F.when(crowded, F.ceil(F.col("variants") / shard_runs)).otherwise(1)
    dealt = pieces.select(
        "anchor", "content", "text", crowded.alias("crowded"),
        F.when(crowded, F.col("anchor")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards))).alias("shard"),
        F.pmod("content", parts).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other")
    found = dealt.groupBy("crowded", "shard", "low", "high").applyInPandas(
        lambda rows: compare_runs(rows, length), "anchor long, content long, spans array<struct<from:int,to:int>>")

    whole = distinct.where("copies > 1").select(
        "anchor", "content", F.array(F.struct(F.lit(0).alias("from"), F.col("one.passages").alias("to"))).alias("spans"))
    repeated = stage(found.unionByName(whole), "repeated")
    return runs.join(repeated, ["anchor", "content"]).select("doc", "first", F.explode("spans").alias("span")).groupBy("doc").agg(
        F.collect_list(F.struct((F.col("first") + F.col("span.from")).alias("from"),
                                (F.col("first") + F.col("span.to") + length - 1).alias("to"))).alias("spans"))


def keep_rest(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of stretches that were taken out."""
    kept, at, stretches = [], 0, 0
    for start, end in sorted((s["from"], s["to"]) for s in spans or []):
        if start > at or not stretches:
            kept.append(text[at:start])
            stretches += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), stretches


def remove_repeats(docs: DataFrame, length: int = LENGTH, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Every text without the bytes that repeated passages cover.

    Texts are UTF-8 bytes and passages lie within one text. All occurrences
    go, the first one too. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches taken out), ``kept_sha256`` and ``kept`` (the bytes
    that stay, which may cut a character). A null text counts as empty; one
    shorter than ``length`` stays. Repeated rows are copies of each other, so
    nothing of them stays if they are long enough.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    # Rows with equal id and text have equal spans, so this names a row well enough.
    texts = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = stage(repeated_spans(texts.select("doc", "text"), length, shard_runs), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            rest = [keep_rest(t, s) for t, s in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([len(t) - len(k) for t, (k, _) in zip(texts, rest)], pa.int64()),
                pa.array([n for _, n in rest], pa.int64()),
                pa.array([hashlib.sha256(k).hexdigest() for k, _ in rest], pa.string()),
                pa.array([k for k, _ in rest], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
