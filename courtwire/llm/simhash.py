"""SimHash near-duplicates through an inverted index on positional bytes.

A fingerprint has eight bytes. Two fingerprints that differ in at most two
bits share at least six bytes at the same positions, and so agree on four
known positions in one of six fixed ways. The index posts each distinct
fingerprint under these six keys; pairs that meet are kept when the tally of
shared positional bytes reaches six, then verified by their bit distance.

Copies share a fingerprint and enter the index once. A posting list that is
longer than ``longest_list`` isn't paired: its members are linked through the
fingerprints at one bit's distance, which two members share exactly when they
differ in at most two bits. That costs 65 rows a member instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtwire.llm.components import connected_components
from courtwire.sources.staging import stage

MAX_BITS = 2
#: The bits of each byte value, most significant first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: The bytes that stay when two of the four byte pairs are left out.
KEPT_BYTES = [(a, a + 1, b, b + 1) for a in (0, 2, 4) for b in (2, 4, 6) if a < b]


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    shingles = map(b" ".join, zip(*runs))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``row`` (id and hash of the text) and ``bits`` (the fingerprint as a signed long) of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["row", "bits"])

    texts = docs.select(_row().alias("row"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "row struct<doc_id:long,text_hash:long>, bits long")


def _row() -> Column:
    """Tells rows apart, also those that share an id or have none; rows with equal id and text are repeated ones."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def link_fingerprints(distinct: DataFrame, longest_list: int = 200) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``bits`` within two bits of each other.

    Members of a long posting list may be linked through a third one.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("way"), F.col("bits").bitwiseAND(_mask(kept)).alias("octets"))
                     for k, kept in enumerate(KEPT_BYTES)])
    posted = distinct.select("bits", F.explode(keys).alias("key")).select("key.way", "key.octets", "bits")
    sizes = posted.groupBy("way", "octets").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(posted.join(sizes, ["way", "octets"]), "postings")

    short = shared.where(F.col("n") <= longest_list).drop("n")
    pairs = (short.withColumnRenamed("bits", "a").join(short.withColumnRenamed("bits", "b"), ["way", "octets"])
             .where("a < b").where(_shared_bytes(F.col("a"), F.col("b")) >= 8 - MAX_BITS)
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS).select("a", "b"))

    members = shared.where(F.col("n") > longest_list).select("bits").distinct()
    flips = [F.col("bits").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)]
    near = stage(members.select("bits", F.explode(F.array("bits", *flips)).alias("between")), "between")
    hubs = near.groupBy("between").agg(F.min("bits").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(near.join(hubs, "between").where("bits != hub").select("bits", "hub").distinct())


def grouped(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``row``, ``bits``, ``component`` (a fingerprint that names the group) and ``component_id`` of every document."""
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    groups = stage(prints.groupBy("bits").agg(F.min("row.doc_id").alias("first_id")), "distinct")
    found = connected_components(link_fingerprints(groups.select("bits")))
    labelled = groups.join(found.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stage(labelled.join(smallest, "component").select("bits", "component", "component_id"), "groups")
    return prints.join(named, "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links of at most two
    differing bits. Texts that are null, empty or blank have fingerprint zero
    and link like any other. Repeated rows stay repeated; a null doc_id is
    kept and never names a group unless the group has no other.
    """
    return grouped(docs, shingle_words).select(
        "row.doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest doc_id.

    A document without an id stays only if its whole group has none. Repeated
    rows are copies too. Different texts that share an id don't stand for
    each other.
    """
    first = grouped(docs, shingle_words).groupBy("component").agg(
        F.min(F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row")).alias("first")).select("first.row")
    whole = docs.select(F.struct("*").alias("doc"), _row().alias("row"))
    return whole.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def _mask(kept: tuple[int, ...]) -> Column:
    return F.lit(_signed(sum(0xFF << 8 * i for i in kept)))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight positional bytes two fingerprints share."""
    differing = a.bitwiseXOR(b)
    return sum(F.when(differing.bitwiseAND(_mask((i,))) == 0, 1).otherwise(0) for i in range(8))
