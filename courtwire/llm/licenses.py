"""Licence notices found by voting on diagonals.

Every run of three words in the corpus is joined to the places where the
licence templates have the same run. A copy of a template then shows as many
hits with one offset between text and template: a diagonal. Votes are counted
for each diagonal, diagonals that lie a few words apart (a word was added or
left out) are merged, and a span is kept if it covers enough of the template
without being much longer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
#: Phrases that must stand word for word, and the label each one gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices and openings of licences of which most words must stand in order, and their labels.
#: Words in brackets tell a licence from others with much the same text and must all be there.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under the bsd 3 clause license": "bsd-3",
    "licensed under the creative commons attribution sharealike": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "you may not use this file except in compliance with the license": "apache-2",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
    "under the terms of the [gnu general public] license as published by the free software foundation": "gpl",
    "under the terms of the [gnu general public] license as published by the free software foundation "
    "either [version 3 of] the license": "gpl-3",
    "under the terms of the [gnu general public] license as published by the free software foundation "
    "either [version 2 of] the license": "gpl-2",
    "under the terms of the [gnu general public license version 3] as published by the free software foundation": "gpl-3",
    "under the terms of the [gnu general public license version 2] as published by the free software foundation": "gpl-2",
    "under the terms of the [gnu lesser general] public license as published by the free software foundation": "lgpl",
    "under the terms of the [gnu library general] public license as published by the free software foundation": "lgpl",
    "under the terms of the [gnu affero general] public license as published by the free software foundation": "agpl",
    "[gnu general public license version 3] 29 june 2007 copyright c 2007 free software foundation inc": "gpl-3",
    "[gnu general public license version 2] june 1991 copyright c 1989 1991 free software foundation inc": "gpl-2",
    "[gnu lesser general public license version] 3 29 june 2007 copyright c 2007 free software foundation inc": "lgpl",
    "[gnu lesser general public license version] 2 1 february 1999 copyright c 1991 1999 free software foundation inc":
        "lgpl",
    "[gnu affero general public license version] 3 19 november 2007 copyright c 2007 free software foundation inc": "agpl",
    "[apache license version 2] 0 january 2004 http www apache org licenses terms and conditions for use reproduction "
    "and distribution": "apache-2",
    "this source code form is subject to the terms of the [mozilla public license v 2] 0 if a copy of the mpl was not "
    "distributed with this file": "mpl-2",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-3",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "permission is hereby granted free of charge to any [person or organization] obtaining a copy of the software and "
    "accompanying documentation covered by this license": "bsl-1",
    "this software is provided as is without any express or implied warranty in no event will the authors be held "
    "liable for any damages arising from the use of this software": "zlib",
    "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
    "compile sell or distribute this software": "unlicense",
    "this program and the accompanying materials are made available under the terms of the [eclipse public license]": "epl",
    "under a creative commons attribution sharealike": "cc-by-sa",
    "under the creative commons attribution sharealike": "cc-by-sa",
    "under a creative commons attribution noncommercial": "cc-by-nc",
    "under the creative commons attribution noncommercial": "cc-by-nc",
    "under a creative commons attribution 4 0 international": "cc-by",
    "under the creative commons attribution 4 0 international": "cc-by",
    "under a creative commons attribution 3 0 unported": "cc-by",
    "under the creative commons attribution 3 0 unported": "cc-by",
}
#: Share of a notice's word runs that a span must have; short notices often differ in one telling word.
COVERAGE = 0.8
SHORT_RUNS = 10
#: How many words apart two diagonals of one copy may lie.
DRIFT = 3

#: Bytes of text that are hashed at once, and rows that are handed on at once.
PIECE = 1 << 20
ROWS_AT_ONCE = 200_000

#: Odd multiplier of the byte hash and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Each byte in lower case, or 0 where no word goes on; all bytes of non-ASCII characters belong to words.
WORD_BYTE = np.array([b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 128 else
                      b + 32 if 65 <= b <= 90 else 0 for b in range(256)], dtype=np.uint8)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 byte array, in order."""
    lower = WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], lower > 0, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(len(data), BASE), dtype=np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(lower * power, dtype=np.uint64)])
        shift = np.cumprod(np.full(len(data), INVERSE), dtype=np.uint64)
        h = (sums[ends] - sums[starts]) * shift[starts]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def long_text_hashes(data: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """``word_hashes`` taken piece by piece, cut between words: the hashing needs many times a piece's bytes."""
    found, start = [np.zeros(0, dtype=np.uint64)], 0
    while start < len(data):
        end = start + piece
        while end < len(data) and WORD_BYTE[data[end]]:
            end += 1
        found.append(word_hashes(data[start:end]))
        start = end
    return np.concatenate(found)


def gram_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of three words."""
    with np.errstate(over="ignore"):
        mixed = words[: max(0, len(words) - GRAM + 1)].copy()
        for k in range(1, GRAM):
            mixed = mixed * BASE + words[k: k + len(mixed)]
    return mixed.view(np.int64)


def template_places(spark: SparkSession) -> DataFrame:
    """``gram``, its ``place`` in a template, and the template's number, label, kind and number of runs.

    ``bit`` is set for runs within brackets, and ``telling`` has all these bits of the template.
    """
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        grams = gram_hashes(word_hashes(np.frombuffer(text.encode(), dtype=np.uint8))).tolist()
        bits, at = [0] * len(grams), 0
        for k, part in enumerate(re.split(r"[\[\]]", text)):
            words = len(part.split())
            if k % 2:
                bits[at: at + words - GRAM + 1] = [1 << place for place in range(at, at + words - GRAM + 1)]
            at += words
        rows += [(g, place, number, label, number < len(PHRASES), len(grams), bits[place], sum(bits))
                 for place, g in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, place int, template int, label string, phrase boolean, runs int, "
                                       "bit long, telling long")


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All word runs of each text; a row at word -1 holds the number of words."""
    names = ["row", "doc_id", "word", "gram"]
    for batch in batches:
        ids, held, size = batch.column(1), [], 0
        rows = batch.column(0).to_numpy()

        def gathered() -> pa.RecordBatch:
            at = np.repeat([k for k, _, _ in held], [len(g) for _, _, g in held])
            words = np.concatenate([np.arange(first, first + len(g), dtype=np.int32) for _, first, g in held])
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[at]), ids.take(pa.array(at)), pa.array(words), pa.array(np.concatenate([g for _, _, g in held]))],
                names)

        for k, text in enumerate(batch.column(2)):
            data = text.as_buffer() if text.is_valid else b""
            words = long_text_hashes(np.frombuffer(data or b"", dtype=np.uint8))
            grams = np.concatenate([[np.int64(len(words))], gram_hashes(words)])
            for start in range(0, len(grams), ROWS_AT_ONCE):
                held.append((k, start - 1, grams[start: start + ROWS_AT_ONCE]))
                size += len(held[-1][2])
                if size >= ROWS_AT_ONCE:
                    yield gathered()
                    held, size = [], 0
        if held:
            yield gathered()


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of every text.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z in lower case. Returns ``doc_id``, ``n_words``, ``n_base``
    (places of the exact phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, null without one), ``base_labels`` and
    ``labels`` (distinct, sorted, comma-joined) and ``score``, the largest
    share of a template found. A null or empty text has no words and score 0.
    Every row gives one row, repeated ones too.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("binary").alias("text"))
    grams = texts.mapInArrow(_rolling, "row long, doc_id long, word int, gram long")
    # The templates are a fixed table of this module.
    hits = grams.join(F.broadcast(template_places(docs.sparkSession)), "gram", "left").where(
        "template is not null or word = -1").where("template is null or word >= 0")
    diagonals = hits.groupBy("row", "doc_id", "template", "label", "phrase", "runs",
                             (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.bit_or("bit").alias("bits"), F.max("telling").alias("telling"), F.min("word").alias("first"), F.max("word").alias("last"),
        F.max(F.when(F.col("word") == -1, F.col("gram"))).alias("n_words"))

    # Phrases must match whole, so their diagonals stay apart.
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT)
    numbered = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("apart").over(in_order))
    spans = numbered.groupBy("row", "doc_id", "template", "label", "phrase", "runs", "span").agg(
        F.least(F.lit(1.0), F.sum("votes") / F.first("runs")).alias("share"),
        (F.bit_or("bits") == F.max("telling")).alias("told"), F.min("first").alias("first"),
        (F.max("last") - F.min("first") + 1).alias("length"), F.max("n_words").alias("n_words"))

    exact = F.col("phrase") & (F.col("share") == 1)
    near = ~F.col("phrase") & F.col("told") & (
        F.col("share") >= F.when(F.col("runs") < SHORT_RUNS, 1.0).otherwise(COVERAGE)) & (F.col("length") <= F.col("runs") + 2 * DRIFT)
    found = exact | near
    return spans.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first"))).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(exact, F.col("label"))))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(found, F.col("label"))))).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
