"""Byte-level BPE by speculation: propose tokens greedily, verify their joints, merge only where that fails.

A word is first cut into the longest tokens that fit. Tokens are the right
ones exactly if no merge across the joint of two neighbours would have come
before the merges that made them. That test looks at two tokens only, so it
runs over all joints of a batch at once in numpy. Words with a failing joint
are merged step by step. Words are remembered within a task.

The vocabulary has a fixed size and is sent to the executors. Long texts are
cut into bounded lists of words, and every text is read whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from courtwire.llm.secrets import SPLIT

NEVER = np.iinfo(np.int64).max
WORDS_AT_ONCE = 1 << 17
#: Texts of more characters are cut into lists of words; words of more bytes aren't remembered.
LONG_TEXT = 1 << 19
LONG_WORD = 64
REMEMBERED = 500_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def new_letters() -> frozenset[str]:
    """Characters that ``regex`` takes for letters or numbers and the tokenizer's older Unicode tables don't."""
    letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(f"!{c}" for c in letters))
    alone = {a for _, (a, b) in words if b - a == 1}
    return frozenset(c for k, c in enumerate(letters) if 2 * k not in alone)


class Vocabulary:
    """Tokens and merges of a tokenizer file with byte-level BPE."""

    def __init__(self, content: str):
        """``content`` is the JSON text of the file; options that change the text itself are refused."""
        spec = json.loads(content)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        odd_tokens = [t for t in spec["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]
                or not split.get("use_regex", True) or model.get("ignore_merges") or odd_tokens):
            raise ValueError("only plain byte-level BPE is supported")
        to_byte = {ord(s): b for b, s in enumerate(byte_symbols())}
        named = {name: bytes(name.translate(to_byte), "latin-1") for name in model["vocab"]}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*model["vocab"].values(), *self.added.values()])
        self.texts: list[bytes] = [b""] * size
        for name, token in model["vocab"].items():
            self.texts[token] = named[name]
        for text, token in self.added.items():
            self.texts[token] = text.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: Parts of each token and the rank of the merge that makes it; bytes come before all merges.
        self.left, self.right = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self.made = np.full(size, -1, dtype=np.int64)
        joined = np.empty(len(pairs), dtype=np.int64)
        for rank, (a, b) in enumerate(pairs):
            token = joined[rank] = model["vocab"][a + b]
            self.left[token], self.right[token], self.made[token] = model["vocab"][a], model["vocab"][b], rank
        self.joined = joined.tolist()
        keys = self.left[joined] * size + self.right[joined]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.single = [model["vocab"][s] for s in byte_symbols()]
        if (np.maximum(self.made[self.left[joined]], self.made[self.right[joined]]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge uses a token that a later one makes")
        #: Steps from each start of a token to one byte more, and the token that ends there or -1.
        self.steps, self.ends = self._tree()
        self.new_letters = new_letters()

    def _tree(self) -> tuple[np.ndarray, np.ndarray]:
        """All starts of tokens, shorter ones first; tokens that merging never reaches are left out."""
        merged = np.flatnonzero(self.made >= 0)
        reached = self.made < 0
        reached[merged] = self.joints_hold(self.left[merged], self.right[merged], self.made[merged])
        for token in self.joined:
            reached[token] &= reached[self.left[token]] and reached[self.right[token]]
        proposed = {self.texts[t]: t for t in [*self.single, *(t for t in self.joined if reached[t])]}
        starts = sorted({text[:k] for text in proposed for k in range(1, len(text) + 1)}, key=lambda s: (len(s), s))
        number = {b"": 0} | {start: k for k, start in enumerate(starts, 1)}
        return (np.array([number[s[:-1]] * 256 + s[-1] for s in starts], dtype=np.int64),
                np.array([-1, *(proposed.get(s, -1) for s in starts)], dtype=np.int64))

    @cached_property
    def pairs(self) -> dict[tuple[int, int], int]:
        """Rank of the merge of two tokens."""
        return {(int(self.left[t]), int(self.right[t])): rank for rank, t in enumerate(self.joined)}

    def merge_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a * len(self.texts) + b
        at = np.minimum(np.searchsorted(self.keys, wanted), max(0, len(self.keys) - 1))
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER) if len(self.keys) else np.full(len(a), NEVER)

    def joints_hold(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging the bytes of each ``a`` and ``b`` keeps them apart up to the rank ``before``.

        Merges are undone from the last one on, so that the parts next to the
        joint are seen as they stood side by side. A merge across it wins if
        it comes before the merges that used up either part; among equal
        ranks the one further left wins.
        """
        holds = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        end_a = np.broadcast_to(before, len(a)).astype(np.int64)
        end_b = end_a.copy()
        while len(at):
            rank = self.merge_ranks(a, b)
            lost = (rank != NEVER) & (rank < end_a) & (rank <= end_b)
            holds[at[lost]] = False
            made_a, made_b = self.made[a], self.made[b]
            on = ~lost & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            a, b, end_a, end_b = (np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b]),
                                  np.where(undo_a, made_a, end_a), np.where(undo_a, end_b, made_b))
            at, a, b, end_a, end_b = at[on], a[on], b[on], end_a[on], end_b[on]
        return holds

    def propose(self, words: list[bytes]) -> list[list[int]]:
        """For each word the longest token at each place, from left to right."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        stop = np.repeat(ends, sizes)
        longest = np.empty(len(data), dtype=np.int64)
        at, node, depth = np.arange(len(data)), np.zeros(len(data), dtype=np.int64), 0
        while len(at):
            step = node * 256 + data[at + depth]
            node = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            on = self.steps[node] == step
            at, node, depth = at[on], node[on] + 1, depth + 1
            ends_here = self.ends[node] >= 0
            longest[at[ends_here]] = self.ends[node[ends_here]]
            on = at + depth < stop[at]
            at, node = at[on], node[on]
        tokens, texts, at, found = longest.tolist(), self.texts, 0, []
        for end in ends.tolist():
            ids = []
            while at < end:
                ids.append(tokens[at])
                at += len(texts[tokens[at]])
            found.append(ids)
        return found

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """For each word, join the pair with the lowest rank, the leftmost of equals, until no pair can be joined.

        Each pass takes the lowest pair of every word, wherever it occurs there.
        """
        tokens = np.array(self.single)[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        joined, ready = np.array(self.joined, dtype=np.int64), []
        while len(tokens):
            rank = np.full(len(tokens), NEVER)
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            rank[inside] = self.merge_ranks(tokens[inside], tokens[inside + 1])
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(owner)))
            final = lowest == NEVER
            ready.append((owner[final], tokens[final]))
            at = np.flatnonzero((rank == lowest) & ~final)
            # Of pairs that overlap in a run of equal tokens, every other one is joined.
            start = np.diff(at, prepend=-2) != 1
            at = at[(at - at[start][np.cumsum(start) - 1]) % 2 == 0]
            tokens[at] = joined[rank[at]]
            final[at + 1] = True
            tokens, owner = tokens[~final], owner[~final]
        owners, tokens = (np.concatenate(x) for x in zip(*ready))
        ends = np.cumsum(np.bincount(owners, minlength=len(words)))
        return [ids.tolist() for ids in np.split(tokens[np.argsort(owners, kind="stable")], ends[:-1])]

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word of any length, with a queue of its pairs."""
        tokens = [self.single[b] for b in word]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        pairs = self.pairs
        queue = [(pairs[p], k, p) for k, p in enumerate(zip(tokens, tokens[1:])) if p in pairs]
        heapify(queue)
        while queue:
            rank, at, pair = heappop(queue)
            next_ = after[at]
            if next_ >= len(word) or (tokens[at], tokens[next_]) != pair:
                continue
            tokens[at], tokens[next_] = self.joined[rank], -1
            after[at] = after[next_]
            if after[at] < len(word):
                before[after[at]] = at
            for k in (before[at], at):
                if k >= 0 and after[k] < len(word) and (p := (tokens[k], tokens[after[k]])) in pairs:
                    heappush(queue, (pairs[p], k, p))
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The tokens of each word, each word on its own."""
        found = self.propose(words)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        tokens = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(found)), sizes)
        inside = owner[:-1] == owner[1:]
        joints, of = np.unique((tokens[:-1] * len(self.texts) + tokens[1:])[inside], return_inverse=True)
        holds = self.joints_hold(*np.divmod(joints, len(self.texts)))
        failing = np.unique(owner[:-1][inside][~holds[of]]).tolist()
        short = [k for k in failing if len(words[k]) <= LONG_WORD]
        for k, ids in zip(short, self.merge([words[k] for k in short]) if short else ()):
            found[k] = ids
        for k in failing:
            if len(words[k]) > LONG_WORD:
                found[k] = self.merge_long(words[k])
        return found


class Encoder:
    """Turns texts into tokens and remembers the words that come again."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.words = regex.compile(SPLIT)
        self.added = regex.compile("|".join(map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))) or r"(?!)")

    def parts(self, text: str) -> Iterator[list[str]]:
        """Lists of the words of a text in order; an added token is a list on its own."""
        at = 0
        for m in self.added.finditer(text):
            yield from self.plain_parts(text[at: m.start()])
            yield [m.group()]
            at = m.end()
        yield from self.plain_parts(text[at:] if at else text)

    def plain_parts(self, text: str) -> Iterator[list[str]]:
        if not text.isascii() and not self.vocabulary.new_letters.isdisjoint(text):
            yield [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        elif len(text) <= LONG_TEXT:
            yield self.words.findall(text)
        else:
            found = self.words.finditer(text)
            while part := [m.group() for m in islice(found, WORDS_AT_ONCE)]:
                yield part

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The tokens of each text as little-endian unsigned 32-bit integers."""
        found: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []
        held = 0
        for k, text in enumerate(texts):
            found.append([])
            for words in self.parts(text or ""):
                waiting.append((k, words))
                held += len(words)
                if held >= WORDS_AT_ONCE:
                    self.finish(waiting, found)
                    waiting, held = [], 0
        self.finish(waiting, found)
        return [b"".join(parts) for parts in found]

    def finish(self, waiting: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        for text, token in self.vocabulary.added.items():
            self.known[text] = np.uint32(token).astype("<u4").tobytes()
        new = list(set().union(*(words for _, words in waiting)) - self.known.keys())
        tokens = self.vocabulary.encode_words([w.encode() for w in new])
        packed = np.fromiter(chain.from_iterable(tokens), dtype="<u4").tobytes()
        ends = [0, *accumulate(4 * len(t) for t in tokens)]
        self.known.update((w, packed[a:b]) for w, a, b in zip(new, ends, ends[1:]))
        for k, words in waiting:
            found[k].append(b"".join(map(self.known.__getitem__, words)))
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs(doc_id, text)``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers; it is
    empty for a text that is null or empty. The strings of added tokens become
    those tokens. Repeated rows stay repeated, other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            ids = encoder.encode(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded(doc_id, ids)`` with the ``text`` of the tokens; bytes that aren't UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(text_of, np.frombuffer(ids.as_py() or b"", dtype="<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
