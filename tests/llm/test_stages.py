"""Each stage of the corpus pipeline on odd rows: nulls, shared ids, repeated rows, clashing column names.

All texts, the credential among them, are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

#: Beyond the columns of documents, names that the operators use for their own results.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, "
          "copies string, size string, draw string, `of` string, `row` string, bits string, doc string")
WORDS = {"en": "the house stands near river with many old trees and birds where children play after school".split(),
         "de": "das haus steht nahe dem fluss mit vielen alten bäumen und vögeln wo kinder nach der schule spielen".split()}
SECRET = "token=Zq81mmP0aa"


def prose(seed: int, lang: str = "en", words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(words))


def row(doc_id: int | None, text: str | None, lang: str | None = "en", source: str | None = "a") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text), *"abcdefghi"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [row(k, prose(k, "de" if k % 2 else "en"), "de" if k % 2 else "en", "ab"[k % 2]) for k in range(40)]
    found += [row(3, prose(100)), row(3, prose(3, "de"), "de", "b"), row(50, prose(4)), row(None, prose(4)), row(None, prose(101)),
              row(None, prose(101), None, None), row(60, None), row(61, ""), row(62, "12 34"), row(63, prose(102) + " " + SECRET)]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_only_texts_without_a_known_language_go(spark, docs, rows):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert counted(kept) == Counter(r for r in rows if r[0] not in (60, 61, 62))


def test_one_of_each_group_stays_and_shared_ids_are_told_apart(spark, docs, rows):
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r[0], r[1]) for r in counted(kept).elements())
    want = {(r[0], r[1]) for r in rows} - {(50, prose(4)), (None, prose(4)), (61, "")}
    assert found == Counter(want)


def test_secrets_go_and_all_rows_stay(spark, docs, rows):
    kept = corpus_pipeline.replace_secrets(spark, docs, "")
    clean = [r if r[0] != 63 else row(63, r[1].replace(SECRET, "[assign]")) for r in rows]
    assert kept.columns == docs.columns and counted(kept) == Counter(clean)


def test_the_mix_repeats_whole_rows(spark, docs, rows):
    kept = corpus_pipeline.mix_sources(spark, docs, "")
    found = counted(kept)
    assert kept.columns == docs.columns and set(found) <= set(rows)
    assert all(n <= 3 * rows.count(r) for r, n in found.items())
    assert found == counted(corpus_pipeline.mix_sources(spark, docs.repartition(5), ""))
    # The nameless source is far below its share and so taken three times.
    assert found[row(None, prose(101), None, None)] == 3


def test_packing_holds_every_document(spark, docs, rows):
    packed = corpus_pipeline.pack_sequences(spark, docs, "").where("first_token = 0").collect()
    assert Counter(r.doc_id for r in packed) == Counter(r[0] for r in rows)


@pytest.mark.parametrize("step", [step for _, step in corpus_pipeline.STAGES])
def test_no_documents_give_none(spark, docs, step):
    assert step(spark, docs.where("false"), "").count() == 0
