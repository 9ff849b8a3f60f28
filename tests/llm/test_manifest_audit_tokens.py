"""Manifest, filter interactions and tokens against plain versions, on odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtwire.llm import audit, bpe, manifest

#: Beyond the columns of documents, names that the operators use for their own results.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, ids string, node string, root string, "
          "part string, good string, place string")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Nulls in every column, shared ids, repeated rows, copies of a text, and one source with most documents."""
    draw = random.Random(4)
    made = []
    for k in range(140):
        words = [draw.choice(["stone", "River", "ünder", "LOUD", "a", "b#1"]) + str(draw.randrange(400)) for _ in range(k)]
        made.append((k, " ".join(words) if k % 9 else "copied text", "en" if k % 3 else "de", "big" if k % 4 else f"s{k % 3}", k))
    made += [(500, None, None, None, None), (501, "", None, "", 0), (502, "x\ny " * 30_000, "en", "big", 1), (None, "no id", "en", "big", 5),
             (None, "copied text", "en", None, 5), (7, "shares an id", "de", "big", 5), made[12], made[12], (503, "copied text", "", "ü", 3)]
    return [(*r, *"abcdef") for r in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    witnesses, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                sides = "".join(nodes[run[0]:k]), "".join(nodes[k + 1: run[-1] + 1])
                for leaf in below[k]:
                    witnesses[leaf].append(sides)
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], witnesses


@pytest.mark.parametrize("block_levels", [8, 1])
def test_manifest_matches_a_plain_tree(docs, rows, block_levels):
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[3], []).append((-1 if row[0] is None else row[0], plain_leaf(row)))
    trees = [plain_tree([leaf for _, leaf in sorted(sources[s])]) for s in sorted(sources, key=lambda s: (s is not None, s or ""))]
    root, above = plain_tree([subroot for subroot, _ in trees])
    want = Counter()
    for source, (subroot, witnesses), top in zip(sorted(sources, key=lambda s: (s is not None, s or "")), trees, above):
        for (doc_id, leaf), witness in zip(sorted(sources[source]), witnesses):
            want[None if doc_id < 0 else doc_id, leaf, subroot, root, tuple(witness + top)] += 1
    found = manifest.manifest(docs, block_levels=block_levels)
    got = Counter((*r[:4], tuple(map(tuple, r.witness))) for r in found.collect())
    assert got == want


def test_witnesses_tell_changed_texts(docs):
    now = F.when(F.col("doc_id") == 502, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest.manifest(docs, now).withColumn("holds", manifest.folded("leaf_now") == F.col("root"))
    assert [r.doc_id for r in found.where("not holds").collect()] == [502]


def plain_failures(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             bool(re.search(r"[#$%&*|]", text))]
    return "".join(name for name, f in zip("ABCD", fails) if f)


def test_filter_interactions_match_a_run_of_every_order(spark, docs, rows):
    labels = spark.createDataFrame([(k, k % 2, k % 5 == 0 and 1 or 0) for k in range(0, 140, 2)] + [(3, 1, None), (3, 0, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    marks = {k: (k % 2 == 1, k % 5 == 0) for k in range(0, 140, 2)} | {3: (True, True)}
    first: dict = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    known = [(lang or "", plain_failures(text or "") + ("E" if doc_id is not None and first[text or ""] < doc_id else ""),
              *marks.get(doc_id, (False, False))) for doc_id, text, lang, *_ in rows]
    want = {}
    for part in {k[0] for k in known}:
        shapley, steps = Counter(), {}
        own = [k for k in known if k[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in k[1]]
                left = [k for k in left if name not in k[1]]
                shapley[name] += len(gone)
                steps[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in k[1] for k in own) - len(gone), sum(k[1] == name for k in own),
                    sum(k[2] for k in gone), sum(k[3] for k in gone))
        want |= {k: (*v, shapley[k[1][k[2] - 1]]) for k, v in steps.items()}
    found = audit.interactions(docs, labels).collect()
    assert len(found) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in found} == want


@pytest.mark.parametrize("size", [0, 1, 2, 3, 1000])
def test_bits_are_counted_by_position(size):
    words = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
    assert audit.positional_popcount(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return bpe.read_vocabulary(tokenizer_file)


def test_tokens_equal_those_of_the_tokenizer(vocabulary, tokenizer_file, monkeypatch):
    """Words put together from tokens, runs of few characters, all scripts, new letters, and texts read in parts."""
    monkeypatch.setattr(bpe, "LONG_TEXT", 200)
    monkeypatch.setattr(bpe, "WORDS_AT_ONCE", 50)
    draw = random.Random(6)
    pieces = [t.decode("utf-8", "ignore") for t in vocabulary.texts]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(1, 7))) for _ in range(20_000)]
    texts += ["".join(draw.choice("aab =") for _ in range(draw.randrange(90))) for _ in range(3000)]
    texts += [c * n for c in "a= \n-" for n in range(1, 200)]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 0x3000), draw.randrange(0x10000, 0x20000)])) for _ in range(20)) for _ in range(900)]
    texts += ["", "a<|endoftext|> b<|endoftext|>", "<|endoftext|", "   x  y\t\n z ", " ".join(pieces[:3000]), "\U000323b0a ࢏1"]
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)
    got = bpe.Encoder(vocabulary).encode(texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == [e.ids for e in expected]


def test_texts_come_back_from_their_tokens(docs, rows, vocabulary):
    found = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[1] or "") for r in rows)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_tables_give_empty_results(spark, docs, vocabulary):
    none = docs.where("false")
    assert manifest.manifest(none).count() == 0 and bpe.decode(bpe.encode(none, vocabulary), vocabulary).count() == 0
    assert audit.interactions(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
