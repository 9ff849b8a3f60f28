"""Credentials in text: known patterns and strings that a tokenizer finds random.

A public byte-pair vocabulary packs words into few tokens and random strings
into many. A run of key characters with few characters for each token is
reported as ``random``, unless it is a known digest (hexadecimal of a usual
digest length, UUID) or an identifier made of words and numbers. The same
vocabulary tells whether the letters of an identifier are words.

Each text is read whole in one task on its own; the vocabulary has a fixed
size and is sent to the executors.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: Name, sign and value of an assignment; the value counts from eight characters.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_CHARS = 8
#: One of these stands in every assignment; looking for them first is much faster than the pattern.
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
#: An access key id has 16 characters or more.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Runs that the token test looks at.
KEY_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_CHARS = {32, 40, 56, 64, 96, 128}
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
SEPARATORS = re.compile(r"[_/+=-]+")
#: Parts of an identifier: letters of one case, with or without a capital, or digits.
WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
NUMBER = re.compile(r"[0-9]+")
#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a tiktoken vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_identifier(run: str, tokens: tiktoken.Encoding, chars_per_token: float = 2.0) -> bool:
    """Whether all parts between separators are words or numbers; single letters count as neither for nor against."""
    parts = [p for p in SEPARATORS.split(run) if p and not NUMBER.fullmatch(p)]
    if not all(WORD.fullmatch(p) for p in parts):
        return False
    words = [p for p in parts if len(p) > 1]
    return sum(map(len, words)) >= chars_per_token * sum(len(tokens.encode_ordinary(p)) for p in words)


def is_known(run: str, tokens: tiktoken.Encoding, chars_per_token: float = 2.0) -> bool:
    """Whether a run of key characters is a digest or an identifier rather than a secret."""
    digest = len(run) in DIGEST_CHARS and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", run)
    return bool(digest or UUID.fullmatch(run)) or is_identifier(run, tokens, chars_per_token)


def find_secrets(text: str | None, tokens: tiktoken.Encoding, chars_per_token: float = 2.0) -> list[Span]:
    """All spans of a text as (start, kind number, end), in order."""
    text = text or ""
    spans, lower = [], text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= ASSIGN_CHARS]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in KEY_RUN.finditer(text):
        run = m.group()
        if len(run) < chars_per_token * len(tokens.encode_ordinary(run)) and not is_known(run, tokens, chars_per_token):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, vocabulary: str, chars_per_token: float = 2.0) -> DataFrame:
    """Secrets of every text, with a redacted copy of it.

    ``vocabulary`` is the path of a tiktoken rank file that this process can
    read. Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``n_random``, ``base_sha256`` (digest of the pattern spans), ``spans``
    (``kind:start:end`` in code points) and ``redacted``. Null and empty texts
    have no spans, and a null text stays null. Every row gives one row.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [find_secrets(t, tokens, chars_per_token) for t in texts]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in found], pa.int64())
                      for kind in range(len(KINDS))]
            digests = [hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest()
                       for spans in found]
            clean = [redact(t, spans) if spans else t for t, spans in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()),
                 pa.array([_listed(spans) for spans in found], pa.string()), pa.array(clean, pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "redacted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, "
                                         "base_sha256 string, spans string, redacted string")


def without_secrets(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced and ``n_chars``, if there, counted anew."""
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))
    state: dict[str, tiktoken.Encoding] = {}

    @F.pandas_udf("string")
    def clean(texts):
        tokens = state.get("tokens") or state.setdefault("tokens", encoding(ranks.value))
        return texts.map(lambda t: None if t is None else redact(t, find_secrets(t, tokens)))

    cleaned = docs.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned
