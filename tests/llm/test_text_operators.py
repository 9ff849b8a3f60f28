"""Language, secrets, licences, fingerprints, repeats and page texts against plain versions.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash

from courtwire.llm import language, licenses, pages, queries, repeats, secrets, simhash
from courtwire.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, score string, component_id string"
WORDS = {"en": "the house stands near river with many old trees and birds".split(),
         "de": "das haus steht nahe dem fluss mit vielen alten bäumen und vögeln".split()}


def prose(lang: str, seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and very long texts, copies, repeated rows and a null id."""
    long = prose("en", 1, 60_000)
    found = [(i, prose("de" if i % 3 else "en", i)) for i in range(60)]
    found += [(100, None), (101, ""), (102, " \n "), (103, "12 34"), (104, long), (105, long[:5000]), (106, found[3][1]),
              (None, found[4][1]), (107, "ümlaut 𝔘 " * 40), (108, found[5][1] + " extra"), (109, "x"), (109, "x")]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "de" if i is not None and i % 3 and i < 60 else "en", None, "s", "c") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def test_languages_are_told_apart(docs):
    labelled = docs.where("doc_id < 40")
    model = language.train(labelled)
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == ("de" if i % 3 else "en") and 0.5 < found[i].score <= 1 for i in range(40, 60))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (100, 101, 102, 103))
    assert language.identify(docs, model).count() == docs.count()


def test_copies_of_a_text_count_once_in_training(spark, monkeypatch):
    learnt = []
    fit = language.fit_ftrl
    monkeypatch.setattr(language, "fit_ftrl", lambda rows, classes: learnt.append(len(rows)) or fit(rows, classes))
    rows = [(prose("en", 0), "en")] * 900 + [(prose("en", k), "en") for k in range(1, 100)]
    language.train(spark.createDataFrame(rows, "text string, lang string"), per_language=150, calibration=0)
    assert learnt == [100]


@pytest.mark.parametrize("text", ["\U0001f600", "١٢٣ ४५", "\u0301", "\u0301 12", "\U0001d7ce", "\u2167 \u2460", "", None])
def test_texts_without_a_letter_have_no_language(text):
    model = language.LanguageModel(("en",), np.zeros((language.SLOTS, 1)), np.zeros(1), 1.0)
    assert language.predict(model, text) == ("und", 0.0)
    assert language.predict(model, f"{text or ''} é")[0] == language.predict(model, "\U0001d51e")[0] == "en"


def test_held_out_documents_teach_nothing(spark, tiny, monkeypatch):
    taught = []
    train = language.train
    monkeypatch.setattr(language, "train", lambda rows: taught.append({r.doc_id for r in rows.select("doc_id").collect()}) or train(rows))
    found = {r.doc_id: r.held_out for r in queries.document_languages(spark, tiny).collect()}
    assert found == {k: crc32(str(k).encode()) % 4 == 2 for k in found} and taught == [{k for k, held in found.items() if not held}]


def test_no_labels_teach_nothing(docs):
    model = language.train(docs.where("false"))
    assert language.predict(model, "text") == ("und", 0.0)


def test_secrets_by_pattern_and_by_token_efficiency(spark):
    digest, key = hashlib.sha1(b"x").hexdigest(), "AKIA" + "Q7" * 8
    random_run = "q7Zk2Vx9Lm4Tp8Wd3Rb6Yh1N"
    text = f'é PassWord = "{"a1" * 4}" {key} {digest} {random_run} token=short snake_case_identifier_name'
    rows = spark.createDataFrame([(1, text), (2, None), (3, "plain words")], "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.scan(rows, vocabulary()).collect()}
    kinds = [(kind, text[int(a): int(b)]) for kind, a, b in (s.split(":") for s in found[1].spans.split(","))]
    assert [k for k in kinds if k[0] != "random"] == [("assign", f'PassWord = "{"a1" * 4}'), ("access", key), ("hex", digest)]
    assert ("random", random_run) in kinds and not any("snake" in t or t == digest for k, t in kinds if k == "random")
    assert found[2].redacted is None and found[3].redacted == "plain words"
    assert found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert digest not in found[1].redacted and "snake_case_identifier_name" in found[1].redacted


def test_keys_in_groups_are_found_and_long_runs_end():
    tokens = secrets.encoding(secrets.read_ranks(vocabulary()))
    key = "XKQWZPLM-83920175-QJXVKTRW"  # made up for the test
    assert secrets.find_secrets(f"id {key}", tokens) == [(3, 3, 3 + len(key))]
    for name in ("snake_case_identifier_name", "2026-03-31-12-45-30-000123", "-" * 40, "MAX_HTTP_REQUEST_SIZE_MB"):
        assert secrets.find_secrets(name, tokens) == []
    secrets.find_secrets("-" * 5000 + "7d33a816d302b6 " + "some-long-slug-" * 500 + "3d", tokens)


def test_secret_patterns_match_a_plain_search(spark):
    rnd = random.Random(11)
    # Made-up pieces of credentials, put together at random.
    parts = ["password", "Api_Key", "apikey", "TOKEN", "secret", '"', "'", " ", "  ", ":", "=", "\n", "AKIA", "Q7Z", "A" * 9,
             "0123456789abcdef", "deadbeef" * 2, "f", "x/+_.=-", "é", "😀", "ſecret"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(3000)]
    found = {r.doc_id: r for r in secrets.scan(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary()).collect()}
    name = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""\
           r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    counts = Counter()
    for k, text in enumerate(texts):
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(name, text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        want = ",".join(span for _, _, span in sorted(spans))
        kinds = Counter(kind for _, kind, _ in spans)
        assert (found[k].n_assign, found[k].n_access, found[k].n_hex) == (kinds[0], kinds[1], kinds[2])
        assert found[k].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(found[k].spans.split(","))
        counts += kinds
    assert min(counts[kind] for kind in range(3)) > 20


def test_licence_phrases_match_a_plain_search(spark):
    rnd = random.Random(12)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    parts = [*phrases, *phrases, "under the MIT", "cc", "by", "nc", "license", "Version", "2", "é", "ÉTÉ", "mit"]
    texts = [rnd.choice([" ", "-", ", "]).join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(300)]
    texts.append("mit " * 250_000 + "cc by nc")
    found = {r.doc_id: r for r in licenses.find_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                  if words[at] == phrase.split()[0] and words[at: at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert tuple(found[k])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                        ",".join(sorted({label for _, label in places}))), text[:200]


@pytest.mark.parametrize("piece", [1, 7, 64, 10_000])
def test_words_hash_alike_in_pieces(piece):
    data = np.frombuffer((prose("en", 5) + " été,, " + "x" * 90 + " 日本語 ").encode(), dtype=np.uint8)
    assert licenses.long_text_hashes(data, piece).tolist() == licenses.word_hashes(data).tolist()


def test_licence_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    rows = spark.createDataFrame(
        [(1, "Under the MIT-License. under the mit license"), (2, notice), (3, "under the mit"), (4, None),
         (5, "Licensed under the GNU General Public License, version 3.")], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in licenses.find_licenses(rows).collect()}
    assert found[1][:6] == (8, 2, 0, 4, "mit", "mit")
    assert found[2][4:6] == ("", "mit") and found[3][4:] == ("", "", 0.0) and found[4][:4] == (0, 0, None, None)
    assert found[5][5] == "gpl-3"


def test_standard_licence_notices(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation, either version {} of the License, or any later version.")
    want = {gnu.format("General", 3): "gpl,gpl-3", gnu.format("General", 2).replace(", either", "; either"): "gpl,gpl-2",
            gnu.format("General", 3).replace("published by the", "published by"): "gpl-3",
            gnu.format("Lesser General", "2.1"): "lgpl", gnu.format("Affero General", 3): "agpl",
            "This text is licensed under a Creative Commons Attribution-ShareAlike 4.0 licence.": "cc-by-sa",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted": "isc", "GNU General Public License as published in the news": ""}
    rows = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.n_base) for r in licenses.find_licenses(rows).collect()}
    assert [found[k] for k in range(len(want))] == [(label, 0) for label in want.values()]


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("longest_list", [200, 1])
def test_fingerprint_links_match_all_pairs(spark, longest_list):
    draw = random.Random(5)
    bits = {0}
    for _ in range(40):
        base = draw.getrandbits(64)
        bits |= {base, base ^ 1 << draw.randrange(64), base ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64),
                 base ^ 7 << draw.randrange(60)}
    rows = spark.createDataFrame([(simhash._signed(b),) for b in bits], "bits long")
    found = simhash.connected_components(simhash.link_fingerprints(rows, longest_list))
    got = {r.node: r.component for r in found.collect()}
    want = {simhash._signed(b): simhash._signed(b) for b in bits}
    changed = True
    while changed:
        changed = False
        for a in want:
            low = min(want[b] for b in want if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
            changed |= low < want[a]
            want[a] = min(low, want[a])
    assert {b: got.get(b, b) for b in want} == want


def test_near_copies_of_documents(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    assert sorted(r.fingerprint for r in rows) == sorted(f"{plain_fingerprint(t):016x}" for _, t in texts)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[106] == 3 and group[None] == 4 and group[100] == group[101] == group[102] == 100


@pytest.mark.parametrize("shard_runs", [12_000, 3])
def test_repeated_passages_match_a_count_of_all(spark, shard_runs):
    draw = random.Random(2)
    shared = ["".join(draw.choice("ab é") for _ in range(n)) for n in (150, 230, 400)]
    made = ["".join(draw.choice(["lorem", " ", "é", *shared]) for _ in range(12)) for _ in range(9)]
    made += [None, "", "z" * 900, made[0], "short", "short"]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3)
    data, n = [(t or "").encode() for t in made], repeats.LENGTH
    uses = Counter(t[i: i + n] for t in data for i in range(len(t) - n + 1))
    want = []
    for k, t in enumerate(data):
        gone = {j for i in range(len(t) - n + 1) if uses[t[i: i + n]] > 1 for j in range(i, i + n)}
        kept = bytes(b for j, b in enumerate(t) if j not in gone)
        want.append((k, len(t), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest(), kept))
    assert by_id(repeats.remove_repeats(rows, shard_runs=shard_runs).collect()) == by_id(want)


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    def page(body: str, k: int) -> str:
        return (f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><header>Site</header>"
                f"<nav><ul><li><a href=x>Menu {k}</a></li></ul></nav>{body}<footer>&copy; Site</footer></body></html>")

    article = ("<article><h1>A &amp; B</h1><div class=ad>Buy</div><p>One\n <b>two</b><br>three<p>Four&nbsp;five</p>"
               "<section class='comments'><p>Me too</p></section></article>")
    plain = "<div id=story><p>Text {0} of a page without an article element.</p><p>More {0}.</p></div>"
    rows = [(k, "http://a.example/x", page(article, k)) for k in range(3)]
    rows += [(k, "http://b.example/", page(plain.format(k), k)) for k in range(3, 6)]
    rows += [(6, None, None), (7, "http://a.example/", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_text(df).collect()}
    assert got[1] == "A & B\nOne two three\nFour five"
    assert got[4] == "Text 4 of a page without an article element.\nMore 4."
    assert got[6] == got[7] == ""


def page_texts(spark, *bodies: str, host: str = "http://c.example/") -> list[str]:
    rows = [(k, host, f"<html><body>{body}</body></html>") for k, body in enumerate(bodies)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_page_text_leaves_out_what_every_page_repeats(spark):
    story = "<article><p>Story {0}.</p><p>Join our club today!</p><p>End {0}.</p></article>"
    assert page_texts(spark, *map(story.format, range(4))) == [f"Story {k}.\nEnd {k}." for k in range(4)]


def test_each_page_shows_where_its_article_is(spark):
    assert page_texts(spark, "<article><p>One.</p></article><p>Out.</p>", "<main><p>Two.</p></main><p>Out.</p>",
                      "<div><p>Three.</p></div>", host="no host") == ["One.", "Two.", "Three."]


def test_page_text_keeps_blocks_that_occur_once(spark):
    assert page_texts(spark, "<h1>Title</h1><p>One.</p><blockquote>Said once.</blockquote>", "<p>Two.</p>") == [
        "Title\nOne.\nSaid once.", "Two."]


def test_page_text_in_elements_with_layout_classes(spark):
    page = '<div class="{}">{}</div><div class="sidebar"><p>Short.</p></div>'
    text = "<p>A text that is longer than what stands beside it.</p>"
    want = "A text that is longer than what stands beside it."
    assert page_texts(spark, page.format("elementor-widget", text), page.format("ad-free x", f"<main>{text}</main>"),
                      page.format("menu-open", f"<article><div class=widget>{text}</div></article>"),
                      f'</body><body class="right-sidebar">{text}') == [want] * 4


def test_layouts_of_a_site(spark):
    """What stays and what goes on sites with several layouts; each body is filled for four pages."""
    many = " ".join(f"<p>Step {{0}}{c}.</p>" for c in "abc")
    steps = [f"Step {{0}}{c}." for c in "abc"]
    layouts = {
        '<article class="post comments-open"><p>A{0}.</p></article>': ["A{0}."],
        '<article id="newsletter-42"><p>B{0}.</p><section class="comments"><article class="comment"><p>Me too {0}</p></article></section></article>': ["B{0}."],
        '<main class="with-comments"><p>C{0}.</p></main>': ["C{0}."],
        "<article><h1>Soup {0}</h1><h2>Ingredients</h2><ul><li>Salt {0}</li></ul><h2>Method</h2><p>Stir {0}.</p></article>":
            ["Soup {0}", "Ingredients", "Salt {0}", "Method", "Stir {0}."],
        "<article><p>D{0}.</p><h3>Newsletter</h3><p>Join our club today!</p></article>": ["D{0}."],
        f"<article>{many}<div>Share this page</div>{many}</article>": steps + steps,
        "<article><dl><dt>Born</dt><dd>18{0}</dd></dl><table><tr><td>Height</td><td>{0} m</td></tr></table></article>":
            ["Born", "18{0}", "Height", "{0} m"],
        '<div class="promo"><main><p>E{0}.</p></main></div><div class="promo"><p>Buy {0}!</p></div>': ["E{0}."],
        "<article><p>F{0}.<p>Unclosed {0}<blockquote>Said {0}</blockquote></article><aside>Also {0}</aside>": ["F{0}.", "Unclosed {0}", "Said {0}"],
        "<div><p>G{0}, a page of plain blocks.</p></div><div><p>All rights reserved.</p></div>": ["G{0}, a page of plain blocks."],
        '<article><p title="a > b">H{0}.</p><p class="x>I{0}.</p></article>': ["H{0}.", "I{0}."],
    }
    rows = [(10 * site + k, f"http://s{site}.example/{k}", f"<html><body>{body.format(k)}</body></html>")
            for site, body in enumerate(layouts) for k in range(4)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_text(df).collect()}
    assert got == {10 * site + k: "\n".join(want).format(k) for site, want in enumerate(layouts.values()) for k in range(4)}


def test_near_copies_of_a_page_keep_their_text(spark):
    texts = [[f"Paragraph {n} that all copies have." for n in range(30)] for _ in range(5)]
    for k, paragraphs in enumerate(texts):
        paragraphs[7 * k] = f"A paragraph that only copy {k} has."
    bodies = ["<article>" + "".join(f"<p>{t}</p>" for t in paragraphs) + "</article>" for paragraphs in texts]
    assert page_texts(spark, *bodies) == ["\n".join(paragraphs) for paragraphs in texts]


@pytest.mark.parametrize("sections", [5, 500])
def test_long_layouts_are_aligned_like_short_ones(spark, sections):
    names = ["".join(letters) for letters in itertools.islice(itertools.product("bcdfghjklm", repeat=3), sections)]
    long = "".join(f"<div class={name}>Part {name} of {{0}}.</div>" for name in names)
    bodies = [f"<article><p>Story {{0}}.</p>{long}{'<h3>Club</h3><p>Join our club today!</p>' * (k < 3)}</article>".format(k)
              for k in range(8)]
    assert page_texts(spark, *bodies) == ["\n".join([f"Story {k}.", *(f"Part {name} of {k}." for name in names)]) for k in range(8)]


def test_paths_of_single_pages_stay_out_of_the_wrapper(spark):
    rows = [("s", k, [1, 2, 100 + k, 2, 3], 1) for k in range(60)]
    found = pages.wrappers(spark.createDataFrame(rows, "site string, layout long, paths array<long>, n long")).collect()
    assert [[g.label for g in pages._read(r.wrapper)] for r in found] == [[1, 2, 3]]


@pytest.mark.parametrize("table_bits", [pages.TABLE_BITS, 40, 0])
def test_common_subsequence_is_a_longest_one(table_bits):
    draw = random.Random(3)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(20))] for _ in range(2))
        longest = [0] * (len(b) + 1)
        for x in a:
            before = longest[:]
            for j, y in enumerate(b):
                longest[j + 1] = before[j] + 1 if x == y else max(before[j + 1], longest[j])
        found = pages.common(a, b, table_bits)
        assert len(found) == longest[-1] and all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < n for (i, j), (k, n) in zip(found, found[1:]))


def test_repeated_blocks_become_groups_and_missing_ones_optional():
    def plain(groups):
        return " ".join(g.label + "+" * g.repeated + "?" * g.optional for g in groups)

    def read(paths):
        return pages.layout([(path, "", 0) for path in paths.split()])

    assert plain(read("h p p p h p h p p f")) == "(h p)+ f"
    assert plain(pages.align(read("t h p h p f"), read("t h p x f"))) == "t (h p)+ x? f"
    assert plain(pages.align(read("t p"), read("t p p q"))) == "t p+ q?"


@pytest.mark.parametrize("broken", ["a <b ", 'a <b "', "<p>a <b '", "<!-- ", "<script>", "<", "</", "<p><div>", "<!a "])
def test_long_broken_markup_ends(broken):
    begin = time.monotonic()
    pages.layout(pages.article_blocks(pages.blocks(broken * (1_000_000 // len(broken)))))
    assert time.monotonic() - begin < 30


@pytest.mark.parametrize("operator", [simhash.near_duplicates, licenses.find_licenses, repeats.remove_repeats])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.where("false")).count() == 0


def test_no_pages_give_none(spark):
    assert pages.main_text(spark.createDataFrame([], "page_id long, url string, html string, site string, wrapper string")).count() == 0


def test_vocabulary_is_given_by_the_environment():
    assert os.path.dirname(vocabulary()) == os.environ["TOKENIZER_DIR"]
