"""Main text of web pages, with a wrapper inferred for each site.

Each page shows by itself where its article is: in an article element, else in
main, else outside menus and the like. What stands there on every page of a
site, notices and adverts, is told from the article by the site's wrapper: a
regular expression without alternatives over the blocks of its pages. Pages
are folded, so that repeated blocks become repeated groups, and aligned with
each other; blocks that some pages lack become optional groups. Each block of
a page then belongs to a slot, and text that most articles have in one slot is
the site's, not the article's.

Layouts are merged a few dozen at a time, each different layout is placed in
the wrapper once, and texts are counted by hash over all pages, so a site with
very many pages is spread over all tasks.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import blake2b
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwire.sources.staging import stage

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+>.*?(?:</\1\s*+>|$)"
    # An attribute whose quote isn't closed ends with the tag.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+|[^>]*+)>|<[!?][^>]*+>", re.DOTALL | re.IGNORECASE)
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag that ends an open element of these names.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
ENDS |= {name: {"p"} for name in "article aside div footer form h1 h2 h3 h4 h5 h6 header main nav ol section table ul "
                                 "blockquote pre figure".split()}
#: Elements, and words in a class or id, that aren't part of an article.
ASIDE = frozenset("nav footer header aside button dialog menu head".split())
ASIDE_WORDS = re.compile(r"(?:^|[ _-])(?:ads?|advert\w*|sponsor\w*|promo|breadcrumbs?|comments?|replies|cookies?|consent|"
                         r"popup|newsletter|subscribe)(?:$|[ _-])", re.IGNORECASE)
#: Words that also stand in the classes of elements around a whole page.
LAYOUT_WORDS = re.compile(r"(?:^|[ _-])(?:banner|nav\w*|menu|side-?bar|footer|header|masthead|notice|alert|modal|share|"
                          r"social|related|widget)(?:$|[ _-])", re.IGNORECASE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that name what follows them; their text can be the same on all pages.
LABELS = HEADINGS | frozenset("dt th td caption summary legend".split())
#: Text in fewer articles of a site isn't taken for a notice of the site.
SEVERAL = 3
WITNESSES = 3
#: Numbers of blocks that can repeat together.
PERIODS = range(1, 7)
#: Layouts that one call merges, and layouts that one call places in a wrapper.
LAYOUTS_AT_ONCE = 50
PLACED_AT_ONCE = 500
#: Bits of the table by which two layouts are aligned; longer ones are aligned half by half.
TABLE_BITS = 1 << 28

Block = tuple[str, str, int]


def blocks(page: str | None) -> list[Block]:
    """Path, text and length of link text of every block with text, in page order."""
    found: list[Block] = []
    open_elements: list[tuple[str, str]] = []
    parts: list[str] = []
    links = in_link = at = 0

    def close_block() -> None:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(("/".join(label for _, label in open_elements), text, links))
            parts.clear()
            links = 0

    page = page or ""
    # Without a later ">" no tag can end, and each "<" is text.
    marked = page.rfind(">") + 1
    if (cut := page.find("<!--", marked)) >= 0:
        page = page[:cut]
    for m in TOKEN.finditer(page, 0, marked):
        if m.start() > at:
            parts.append(page[at: m.start()])
            links += (m.start() - at) * in_link
        at = m.end()
        name = (m.group(3) or "").lower()
        if name in INLINE:
            in_link = (not m.group(2)) if name == "a" else in_link
            if name == "br":
                parts.append(" ")
        elif name:
            close_block()
            if m.group(2):
                names = [n for n, _ in open_elements]
                if name in names:
                    del open_elements[len(names) - 1 - names[::-1].index(name):]
            else:
                while open_elements and open_elements[-1][0] in ENDS.get(name, ()):
                    open_elements.pop()
                if name not in VOID:
                    marks = " ".join(x.strip("\"'") for x in NAMED.findall(m.group(4)))
                    open_elements.append((name, f"{name}.{re.sub(r'[/0-9]+', '', marks)}" if marks else name))
    parts.append(page[at:])
    close_block()
    return found


@lru_cache(maxsize=1 << 14)
def _asides(path: str) -> tuple[tuple[str, bool, bool], ...]:
    """Elements of a path that don't look like part of an article.

    Each one as the path down to it, whether it may be mere layout, and
    whether a page's main element or the title of an article is in it.
    """
    elements = path.split("/")
    names = [e.partition(".")[0] for e in elements]
    found = []
    for k, element in enumerate(elements):
        marks = element.partition(".")[2]
        if names[k] in ("html", "body") or names[k] in ("article", "main") and {"article", "main"}.isdisjoint(names[:k]):
            continue
        if names[k] == "header" and names[-1] in HEADINGS and not {"article", "main"}.isdisjoint(names[:k]):
            continue
        never = names[k] in ASIDE
        words = bool(ASIDE_WORDS.search(marks))
        if never or words or names[k] == "form" or LAYOUT_WORDS.search(marks):
            below = names[k + 1:]
            article = "main" in below or "article" in below and names[-1] == "h1"
            found.append(("/".join(elements[: k + 1]), not never and not words, not never and article))
    return tuple(found)


@lru_cache(maxsize=1 << 14)
def _names(path: str) -> frozenset[str]:
    return frozenset(e.partition(".")[0] for e in path.split("/"))


def article_blocks(found: list[Block]) -> list[Block]:
    """The blocks of a page's article, in page order.

    An element whose class speaks of a menu or the like still counts if it
    holds the article or most of the page's text.
    """
    sizes: dict[str, list[int]] = {}
    for path, text, links in found:
        size = sizes.setdefault(path, [0, 0])
        size[0] += len(text)
        size[1] += links
    held: dict[str, int] = {}
    around, total = set(), 0
    for path, (chars, links) in sizes.items():
        asides = _asides(path)
        around.update(at for at, _, article in asides if article)
        if all(layout for _, layout, _ in asides):
            own = max(0, chars - links)
            total += own
            for at, _, _ in asides:
                held[at] = held.get(at, 0) + own
    around.update(at for at, own in held.items() if 2 * own > total)
    paths = [p for p in sizes if all(at in around for at, _, _ in _asides(p))]
    for holder in ("article", "main"):
        if inside := {p for p in paths if holder in _names(p)}:
            return [b for b in found if b[0] in inside]
    plain = {p for p in paths if 2 * sizes[p][1] < sizes[p][0]}
    return [b for b in found if b[0] in plain]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest())


def _signed(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, dtype=np.uint64).view(np.int64)


class Group:
    """A part of a layout: blocks of one path, or parts that come together."""

    __slots__ = ("label", "repeated", "optional", "parts", "blocks")

    def __init__(self, label: str | int, repeated: bool = False, optional: bool = False, parts: tuple[Group, ...] = (), blocks=()):
        self.label, self.repeated, self.optional, self.parts, self.blocks = label, repeated, optional, parts, list(blocks)

    def joined(self, other: Group, repeated: bool = False) -> Group:
        return Group(self.label, repeated or self.repeated or other.repeated, self.optional or other.optional,
                     tuple(a.joined(b) for a, b in zip(self.parts, other.parts)), self.blocks + other.blocks)

    def plain(self) -> list:
        return [self.label, self.repeated, self.optional, [p.plain() for p in self.parts]]


def _together(parts: list[Group]) -> Group:
    return Group("(" + " ".join(str(p.label) for p in parts) + ")", parts=tuple(parts))


def _read_group(plain: list) -> Group:
    return Group(*plain[:3], tuple(map(_read_group, plain[3])))


def fold(groups: list[Group]) -> list[Group]:
    """Turn parts that follow themselves into repeated groups, short ones first."""
    for period in PERIODS:
        found, at = [], 0
        labels = [g.label for g in groups]
        while at < len(groups):
            end = at + period
            if labels[at:end] == labels[end: end + period]:
                own = groups[at] if period == 1 else _together(groups[at:end])
                while labels[at: at + period] == labels[end: end + period]:
                    own = _extend(own, groups[end] if period == 1 else _together(groups[end: end + period]))
                    end += period
                found.append(own)
                at = end
            else:
                found.append(groups[at])
                at += 1
        groups = found
    return groups


def _extend(own: Group, more: Group) -> Group:
    """Add another turn to a repeated group, in place: a page can repeat a block very often."""
    own.repeated = True
    own.blocks += more.blocks
    for a, b in zip(own.parts, more.parts):
        repeated = a.repeated or b.repeated
        _extend(a, b).repeated = repeated
    return own


def _gather(groups: list[Group], others: list[Group]) -> list[Group]:
    """Join parts that stand alone here but are a repeated group in the other layout."""
    wanted = {tuple(p.label for p in g.parts) for g in others if g.parts}
    sizes = sorted({len(labels) for labels in wanted}, reverse=True)
    labels = [g.label for g in groups]
    found, at = [], 0
    while at < len(groups):
        size = next((n for n in sizes if tuple(labels[at: at + n]) in wanted), 0)
        found.append(_together(groups[at: at + size]) if size else groups[at])
        at += size or 1
    return found


def _table(a: list, b: list) -> Iterator[int]:
    """For each beginning of ``a``, the places of ``b`` at which their longest common subsequence grows, as bits."""
    places: dict = {}
    for k, label in enumerate(b):
        places[label] = places.get(label, 0) | 1 << k
    every = (1 << len(b)) - 1
    same = every
    for label in a:
        both = same & places.get(label, 0)
        same = (same + both | same - both) & every
        yield same ^ every


def _lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    *_, last = _table(a, b)
    grows = np.unpackbits(np.frombuffer(last.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(grows[: len(b)], dtype=np.int64)])


def common(a: list, b: list, table_bits: int = TABLE_BITS) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of a longest common subsequence."""
    if len(a) > 1 and len(a) * len(b) > table_bits:
        half = len(a) // 2
        cut = int((_lengths(a[:half], b) + _lengths(a[:half - 1:-1], b[::-1])[::-1]).argmax())
        after = common(a[half:], b[cut:], table_bits)
        return common(a[:half], b[:cut], table_bits) + [(i + half, j + cut) for i, j in after]
    table = list(_table(a, b))
    found, end = [], len(b)
    for i in reversed(range(len(a))):
        end = (table[i] & (1 << end) - 1).bit_length()
        if not end:
            break
        if not i or not table[i - 1] >> end - 1 & 1:
            end -= 1
            found.append((i, end))
    return found[::-1]


def _matches(a: list[Group], b: list[Group]) -> list[tuple[int, int]]:
    both = {g.label for g in a} & {g.label for g in b}
    of_a, of_b = ([k for k, g in enumerate(groups) if g.label in both] for groups in (a, b))
    return [(of_a[i], of_b[j]) for i, j in common([a[k].label for k in of_a], [b[k].label for k in of_b])]


def align(a: list[Group], b: list[Group]) -> list[Group]:
    """One layout that both fit: what only one of them has becomes optional."""
    a, b = _gather(a, b), _gather(b, a)
    found: list[Group] = []
    after_a = after_b = 0
    for i, j in [*_matches(a, b), (len(a), len(b))]:
        found += [Group(g.label, g.repeated, True, g.parts) for g in a[after_a:i] + b[after_b:j]]
        if i < len(a):
            found.append(a[i].joined(b[j]))
        after_a, after_b = i + 1, j + 1
    return found


def layout(article: list[tuple]) -> list[Group]:
    """The folded layout of blocks, whose first item is their path."""
    return fold([Group(block[0], blocks=[k]) for k, block in enumerate(article)])


def _write(groups: list[Group]) -> str:
    return json.dumps([g.plain() for g in groups])


def _read(wrapper: str) -> list[Group]:
    return [_read_group(g) for g in json.loads(wrapper)]


def _paths(groups: Iterable[Group]) -> set:
    return set().union(*(_paths(g.parts) if g.parts else {g.label} for g in groups))


def slots(paths: list[int], wrapper: list[Group], known: set[int]) -> list[str]:
    """The slot of each block in the site's wrapper, which has the ``known`` paths; a block that doesn't fit has its path only."""
    found = [str(path) for path in paths]
    at = [k for k, path in enumerate(paths) if path in known]

    def place(group: Group, slot: str) -> None:
        for k in group.blocks:
            found[at[k]] = f"{slot} {found[at[k]]}"
        for k, part in enumerate(group.parts):
            place(part, f"{slot}.{k}")

    own = _gather(layout([(paths[k],) for k in at]), wrapper)
    for i, j in _matches(own, wrapper):
        place(own[i], str(j))
    return found


def read_articles(pages: DataFrame) -> DataFrame:
    """The blocks of every page's article, by hash, from ``pages(page, site, html)``.

    ``paths``, ``texts`` and ``others`` have an item for each block; ``others``
    stands for the other texts of the article and ``every`` for all of them.
    ``layout`` is the same for pages of a site with the same paths.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, texts, others, every, ends = [], [], [], [], [0]
            for page in batch.column(2):
                article = article_blocks(blocks(page.as_py()))
                own = [_hash(text) for _, text, _ in article]
                least = sorted(set(own))[: WITNESSES + 1]
                of_path = {path: _hash(path) for path, _, _ in article}
                paths += [of_path[path] for path, _, _ in article]
                texts += own
                others += [reduce(xor, [h for h in least if h != text][:WITNESSES], 0) for text in own]
                every.append(reduce(xor, least, 0))
                ends.append(len(texts))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_signed(x))) for x in (paths, texts, others)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists, pa.array(_signed(every))],
                                             ["page", "site", "paths", "texts", "others", "every"])

    found = pages.mapInArrow(read, "page long, site string, paths array<long>, texts array<long>, others array<long>, every long")
    return stage(found.withColumn("layout", F.xxhash64("site", "paths")), "articles")


def _spread(rows: DataFrame) -> DataFrame:
    """Deal ``rows`` out by site and share; given a number, Spark doesn't gather such small rows with much work into one task."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "site", "share")


def wrappers(layouts: DataFrame) -> DataFrame:
    """``site`` and its ``wrapper``, from all ``layouts(site, layout, paths, n)`` that ``n`` pages have.

    Paths that fewer than ``SEVERAL`` pages of a site have, as with a heading
    whose id only one page has, can't hold text that several articles share,
    and are left out.
    """

    @F.pandas_udf("string")
    def folded(paths: pd.Series) -> pd.Series:
        return pd.Series([_write(layout([(path,) for path in own.tolist()])) for own in paths], dtype=object)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(align, map(_read, sorted(rows["wrapper"])))
        return pd.DataFrame({"site": rows["site"].iloc[:1], "wrapper": [_write(merged)]})

    used = layouts.select("site", "layout", "n", F.posexplode("paths").alias("at", "path"))
    several = used.select("site", "layout", "path", "n").distinct().groupBy("site", "path").agg(
        F.sum("n").alias("pages")).where(F.col("pages") >= SEVERAL).select("site", "path")
    paths = used.join(several, ["site", "path"]).groupBy("site", "layout").agg(
        F.sort_array(F.collect_list(F.struct("at", "path"))).alias("blocks")).select("site", F.col("blocks.path").alias("paths"))
    found = stage(paths.distinct().select("site", folded("paths").alias("wrapper")).distinct(), "layouts")
    while True:
        most = found.groupBy("site").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            return found
        share = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // LAYOUTS_AT_ONCE)))
        found = stage(_spread(found.withColumn("share", share)).groupBy("site", "share").applyInPandas(
            merge, "site string, wrapper string"), "wrappers")


def layout_slots(layouts: DataFrame, inferred: DataFrame) -> DataFrame:
    """Each ``layout`` with the hashes of its blocks' ``slots``; a wrapper is sent with many layouts, not with each page."""

    def place(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(own):
            site, wrapper = own["site"].iloc[0], _read(own["wrapper"].iloc[0])
            known = _paths(wrapper)
            found = [(key, _signed([_hash(f"{site}\n{slot}") for slot in slots(paths.tolist(), wrapper, known)]))
                     for key, paths in zip(rows["layout"], rows["paths"])]
        return pd.DataFrame(found, columns=["layout", "slots"])

    shares = layouts.groupBy("site").agg(F.ceil(F.count("*") / PLACED_AT_ONCE).alias("shares"))
    rows = layouts.join(shares, "site").select("site", "layout", "paths", F.pmod("layout", "shares").alias("share"))
    numbers = F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)
    sent = inferred.join(shares, "site").select("site", "wrapper", F.explode(numbers).alias("share"))
    return stage(_spread(rows).groupBy("site", "share").cogroup(_spread(sent).groupBy("site", "share")).applyInPandas(
        place, "layout long, slots array<long>"), "slots")


def shared_blocks(articles: DataFrame, placed: DataFrame) -> DataFrame:
    """``page`` and the places of its blocks whose text most articles of the site have in the same slot, as ``shared``.

    The path alone counts as a slot too, since articles that differ much can have one notice in several slots.

    For each text, articles count once if the ``WITNESSES`` least hashes of
    their other texts are the same. That holds for most near copies, so
    copied articles don't turn into notices, but not for articles that share
    their notices only.
    """
    used = articles.join(placed, "layout").select(
        "site", "page", "every", F.posexplode(F.arrays_zip("slots", "paths", "texts", "others")).alias("at", "block")).select(
        "page", "every", "at", F.explode(F.array("block.slots", F.xxhash64("site", "block.paths"))).alias("slot"),
        F.col("block.texts").alias("text"), F.col("block.others").alias("others"))
    uses = used.select("slot", "text", "others").distinct().groupBy("slot", "text").agg(
        F.count("*").alias("n")).where(F.col("n") >= SEVERAL)
    of = used.select("slot", "every").distinct().groupBy("slot").agg(F.count("*").alias("of"))
    shared = stage(uses.join(of, "slot").where("2 * n > of").select("slot", "text"), "shared-texts")
    return stage(used.join(shared, ["slot", "text"]).groupBy("page").agg(F.collect_set("at").alias("shared")), "shared-blocks")


def own_text(article: list[Block], shared: set[int]) -> list[str]:
    """The texts of an article without the blocks that the site's articles share.

    Headings and labels can be the same everywhere; they stay if text of the article follows them.
    """
    kept: list[str] = []
    waiting: list[str] = []
    for k, (path, text, _) in enumerate(article):
        if k not in shared:
            kept += [*waiting, text]
            waiting = []
        elif path.rpartition("/")[2].partition(".")[0] in LABELS:
            waiting.append(text)
        else:
            waiting = []
    return kept


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, one on each
    line, with white space in a block as one space) and ``n_chars``. A page
    that is null, empty or has no article gives an empty text; one that has
    only text shared with other pages keeps it. Pages without a host in their
    url form one site. Every row gives one row.
    """
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    wanted = pages.select("page_id", "url", site.alias("site"), F.col("html").cast("string").alias("html")).withColumn(
        "page", F.xxhash64("site", "html"))
    articles = read_articles(wanted.select("page", "site", "html"))
    layouts = stage(articles.groupBy("site", "layout").agg(F.first("paths").alias("paths"), F.count("*").alias("n")), "page-layouts")
    shared = shared_blocks(articles, layout_slots(layouts, wrappers(layouts)))

    def text_of(page: str | None, left_out: np.ndarray | None) -> str:
        article = article_blocks(blocks(page))
        texts = [text for _, text, _ in article]
        if left_out is not None:
            texts = own_text(article, set(left_out.tolist())) or texts
        return "\n".join(texts)

    @F.pandas_udf("string")
    def article(page: pd.Series, left_out: pd.Series) -> pd.Series:
        return pd.Series([text_of(*row) for row in zip(page, left_out)], dtype=object)

    texts = wanted.join(shared, "page", "left").select("page_id", "url", article("html", "shared").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
