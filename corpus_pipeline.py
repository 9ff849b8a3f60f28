"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns them
with its decisions applied: documents without a recognised language go, one
document of each group of near copies stays, secrets are replaced, sources are
mixed to their weights, and the last stage packs what remains into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtwire.llm import language, mixing, packing, secrets, simhash
from courtwire.llm.queries import table, vocabulary
from courtwire.sources.staging import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the model, fitted on the labelled ones, recognises."""
    return language.keep_known(docs, language.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs)


def replace_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with each secret replaced by its kind."""
    return secrets.without_secrets(spark, docs, vocabulary())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each piece of a document in the training sequences."""
    return packing.pack(packing.count_tokens(docs, vocabulary()))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", replace_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
