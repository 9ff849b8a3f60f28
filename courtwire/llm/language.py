"""Language of a text from its character n-grams.

Model: sparse multinomial logistic regression on TF-IDF weights of hashed
character n-grams, trained with follow-the-regularised-leader under an
elastic-net penalty, with one temperature fitted afterwards so that the
probabilities match observed accuracy.

Document frequencies are counted over every training text. The weights are
fitted on a bounded sample of them, ``per_language`` different texts of each
language at most; the table of weights has a fixed size and is sent to the executors.
Predictions read whole texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
SLOTS = 1 << 16
GRAMS = (1, 2, 3)
#: Weight of a text's n-grams together, so that learning rates suit any length.
SCALE = 20.0
#: Characters handled at once; longer texts are read in pieces.
PIECE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has one row for each n-gram slot (IDF included) and one column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    """The n-gram slots of a code point array, one array for each n-gram length."""
    found, mixed = [], np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(GRAMS) + 1):
        mixed = mixed[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in GRAMS:
            found.append((mixed * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(16))
    return found


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point 2 if it is a letter, 1 if it is a mark that joins one, else 0."""
    kinds = (category(chr(i))[0] for i in range(sys.maxunicode + 1))
    return np.fromiter(({"L": 2, "M": 1}.get(kind, 0) for kind in kinds), dtype=np.uint8, count=sys.maxunicode + 1)


def _letters(text: str | None) -> np.ndarray:
    """Lower-case code points with every run of other characters as one space; empty without a letter.

    Marks count only next to letters: those on their own, digits and symbols are other characters.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = _kinds()[codes]
    if not (kinds == 2).any():
        return codes[:0]
    letter = kinds > 0
    if (kinds == 1).any():
        first = np.flatnonzero(np.diff(letter, prepend=~letter[0]))
        letter = np.repeat(np.maximum.reduceat(kinds, first) == 2, np.diff(first, append=len(codes)))
    codes = np.where(letter, codes, np.uint32(32))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.concatenate([[np.uint32(32)], codes[keep]])


def _pieces(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Overlapping pieces that hold each n-gram of the longest length once."""
    step = PIECE - max(GRAMS) + 1
    for start in range(0, max(1, len(codes) - max(GRAMS) + 1), step):
        yield codes[start: start + PIECE]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``text`` values each slot occurs, and the number of texts with a letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(SLOTS, dtype=np.int64), 0
        seen = np.zeros(SLOTS, dtype=bool)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                codes = _letters(text)
                if not len(codes):
                    continue
                seen[:] = False
                for piece in _pieces(codes):
                    for slots in _slots(piece):
                        seen[slots] = True
                counts += seen
                rows += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1).astype(np.int32)), pa.array(np.append(counts[used], rows))], ["slot", "n"])

    counted = texts.select("text").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    found = np.zeros(SLOTS + 1, dtype=np.int64)
    found[table["slot"].to_numpy()] = table["n"].to_numpy()
    return found[:-1], int(found[-1])


def _features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of one text and their TF-IDF weights; TF is the share among the n-grams of all lengths."""
    counts = np.zeros(SLOTS)
    for piece in _pieces(_letters(text)):
        for slots in _slots(piece):
            counts += np.bincount(slots, minlength=SLOTS)
    used = np.flatnonzero(counts)
    return used, SCALE * counts[used] / max(1.0, counts.sum()) * idf[used]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, alpha: float = 0.5,
             beta: float = 0.1, l1: float = 0.002, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias after ``epochs`` passes; ``rows`` holds slots, values and class of each text."""
    z, n = np.zeros((SLOTS + 1, classes)), np.zeros((SLOTS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, values, label = rows[i]
            at, x = np.append(slots, SLOTS), np.append(values, 1.0)[:, None]
            w = weights(at)
            error = _softmax((w * x).sum(axis=0))
            error[label] -= 1
            gradient = x * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on texts that the weights weren't fitted on."""
    grid = np.geomspace(0.05, 20, 121)
    losses = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train(labelled: DataFrame, per_language: int = 1500, calibration: float = 0.2) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null or the text has no letter teach nothing.

    The sample takes the texts whose hash is lowest in each language, so
    reruns agree, and copies of a text count once; the share ``calibration`` of it only sets the temperature.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts, total = document_frequencies(rows)
    idf = np.log((1 + total) / (1 + counts)) + 1
    order = F.xxhash64("text")
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", order).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((SLOTS, 0), dtype=np.float32), np.zeros(0), 1.0)
    languages = tuple(sorted(sizes))
    share = F.pmod(order, F.lit(1 << 30)) / F.lit(float(1 << 30))
    wanted = F.create_map(*[F.lit(x) for k in languages for x in (k, 1.2 * per_language / sizes[k])])
    sampled = rows.where(share < wanted[F.col("lang")]).distinct().withColumn("order", order)
    texts = [r for k in languages
             for r in sampled.where(F.col("lang") == k).orderBy("order", "text").limit(per_language).collect()]
    data = [(*_features(r["text"], idf), languages.index(r["lang"])) for r in texts]
    data = [x for x in data if len(x[0])]
    held = np.random.default_rng(11).random(len(data)) < calibration
    weights, bias = fit_ftrl([x for x, h in zip(data, held) if not h], len(languages))
    rest = [x for x, h in zip(data, held) if h]
    temperature = 1.0
    if rest:
        logits = np.array([x[1] @ weights[x[0]] + bias for x in rest])
        temperature = fit_temperature(logits, np.array([x[2] for x in rest]))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, temperature)


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The most likely language of a whole text and its calibrated probability."""
    codes = _letters(text)
    if not len(codes) or not model.languages:
        return UNKNOWN, 0.0
    total, grams = np.zeros(len(model.languages)), 0
    for piece in _pieces(codes):
        for slots in _slots(piece):
            total += model.weights[slots].sum(axis=0, dtype=np.float64)
            grams += len(slots)
    p = _softmax((SCALE * total / max(1, grams) + model.bias) / model.temperature)
    best = int(np.argmax(p))
    return model.languages[best], float(p[best])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    A text that is null, empty or without a letter is ``und`` with score 0.
    Every row is kept, repeated ones too.
    """
    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = rest.index(text)
        for batch in batches:
            found = [predict(shared.value, t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*rest, "lang_pred", "score"])

    kept = docs.select(*rest)
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def keep_known(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """``docs`` without those whose language isn't recognised with a probability of ``least_score``.

    Every column stays as it is, whatever its name.
    """
    others = [c for c in docs.columns if c != "text"]
    found = identify(docs.select("text", F.struct(*others).alias("others")), model)
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return known.select("text", "others.*").select(*[f"`{c}`" for c in docs.columns])
