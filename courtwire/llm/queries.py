"""One query for each operator, over the whole table it is meant for.

Every function takes ``(spark, folder)``, where the folder holds one Parquet
file or directory for each table. Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwire.llm import (
    audit, bpe, embedding_copies, language, licenses, manifest, mixing, neighbours, packing, pages, repeats, secrets, simhash,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary that lengths and token ratios are measured with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no language model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that has not seen the held-out quarter."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out())
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by pattern and by token efficiency."""
    return secrets.scan(table(spark, folder, "documents"), vocabulary()).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with weighted sources takes each document."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences that hold all documents."""
    return packing.pack(packing.count_tokens(table(spark, folder, "documents"), vocabulary()))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, within its label."""
    return embedding_copies.near_duplicates(table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return pages.main_text(table(spark, folder, "pages"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    return repeats.remove_repeats(table(spark, folder, "documents")).drop("kept")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes at each step of each order, for every language."""
    return audit.interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in the dataset's manifest, tried on texts of which half have lost their line breaks."""
    docs = table(spark, folder, "documents")
    broken = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    now = F.when(broken, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    siblings = F.array_join(F.transform("witness", lambda w: F.concat(w["before"], w["after"])), "")
    return manifest.manifest(docs, now).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.folded("leaf_now").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and the text that they give back, as hashes."""
    tokens = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), tokens), tokens)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
