"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text slots, each named by the elements around it.
Runs of equal slots, or of equal groups of slots, become repeated groups. The
streams of one host are aligned one after another: where they differ, the slots
that only some pages have become optional groups. The result is a regular
expression without alternatives, the host's wrapper, for example::

    nav!/ul/li+ div! article/h1 article/p+ footer!

Its slots are weighed by the text that the host's pages have in them: the articles
stand in the container of most text, be it ``article``, ``main`` or neither. Text
that nearly all pages of the host repeat in the same slot belongs to the wrapper
itself, such as a menu made of plain ``div`` elements; what varies is the page's own.
Element and class names only mark the menus, notices, adverts, forms and comments
whose text varies too.

Streams are counted before they are aligned, and alignments are merged in rounds of
bounded groups, so a host with most of the pages does not end up in one task.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import free_name, read_table, stored

# So many streams of a host are aligned in one group; their wrappers are merged in further rounds.
MERGE_STREAMS = 256
# Text in the same slot on this share of a host's different pages, and on three at least, is part of the wrapper.
FIXED_SHARE = 0.8
FIXED_PAGES = 3
_LONGEST_GROUP = 6
# Deeper elements don't lengthen the name of a slot.
_DEEPEST = 512

# Quotes count only after an equals sign, and a tag that never ends takes the rest of the page: one forward pass reads all.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(script|style|noscript|template|svg|textarea|title|iframe)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that start and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and class, id or role words whose text is never part of an article.
_ASIDE = frozenset("nav header footer aside form menu dialog head select button".split())
# These parts of a name mark an aside, wherever they stand.
_ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter"
    r"|pagination|promos?|sidebar|sponsor\w*", re.I)
# These do so only alone or beside words of layout: "social-links" is an aside, "social-policy" may be an article.
_LIKELY_ASIDE_NAMES = re.compile(
    r"complementary|header|modal|notices?|pager|popup|promotions?|related|repl(?:y|ies)|search|share|sharing|social|subscribe"
    r"|toolbar|widget", re.I)
_LAYOUT_NAMES = re.compile(
    r"|\d+|area|bar|block|body|bottom|box|buttons?|column|container|form|global|group|icons?|inner|items?|layer|left|links?|list"
    r"|main|outer|overlay|page|panel|posts?|primary|right|row|secondary|section|site|slot|thread|top|unit|user|wrap|wrapper", re.I)
_CONTAINERS = ("article", "main")
_SIZES = ("in_article", "in_main", "in_neither")


def _names_aside(names: str) -> bool:
    """Whether one of the class, id or role names marks text that is never part of an article."""
    for name in names.split():
        parts = re.split(r"[_-]+", name)
        likely = [p for p in parts if not _LAYOUT_NAMES.fullmatch(p)]
        if any(map(_ASIDE_NAMES.fullmatch, parts)) or (likely and all(map(_LIKELY_ASIDE_NAMES.fullmatch, likely))):
            return True
    return False


def text_slots(page: str | None) -> Iterator[tuple[str, str]]:
    """(slot, text) of every non-empty block of text, in page order.

    A slot is the path of block elements around the text; an element in which no
    article text can stand is marked with ``!``.
    """
    page = page or ""
    # Open elements, each with the length that the path had before it; the open blocks among them; open elements by name.
    elements: list[tuple[str, int]] = []
    blocks: list[int] = []
    counts: Counter[str] = Counter()
    path: list[str] = []
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield "/".join(path), text

    def close(size: int) -> None:
        while len(elements) > size:
            name, length = elements.pop()
            counts[name] -= 1
            del path[length:]
        while blocks and blocks[-1] >= size:
            blocks.pop()

    for tag in _MARKUP.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            yield from block()
        elif name == "br":
            parts.append(" ")
        if tag[2]:
            if counts[name]:
                size = len(elements) - 1
                while elements[size][0] != name:
                    size -= 1
                close(size)
        elif name not in _EMPTY and not tag[4].endswith("/"):
            named = " ".join(a or b or c for a, b, c in _NAMES.findall(tag[4])) if tag[4] else ""
            aside = name in _ASIDE or (named and name not in ("html", "body", *_CONTAINERS) and _names_aside(named))
            if name in _BLOCKS:
                # A new block ends an open paragraph, and a list item or cell the one before it.
                around = elements[blocks[-1]][0] if blocks else ""
                if around == "p" or around == name in ("li", "dd", "dt", "td", "th", "tr", "option"):
                    close(blocks[-1])
                blocks.append(len(elements))
            elements.append((name, len(path)))
            counts[name] += 1
            if aside and (len(path) < _DEEPEST or not path[-1].endswith("!")):
                path.append(f"{name}!")
            elif name in _BLOCKS and len(path) < _DEEPEST:
                path.append(name)
    parts.append(page[at:])
    yield from block()


def fold_repeats(slots: list[str]) -> list[str]:
    """The stream with runs of equal slots, or of equal groups of up to six slots, folded into ``group+``."""
    for size in range(1, _LONGEST_GROUP + 1):
        folded, at = [], 0
        while at < len(slots):
            group = slots[at : at + size]
            end = at + size
            while len(group) == size and slots[end : end + size] == group:
                end += size
            if end > at + size:
                joined = group[0] if size == 1 else f"({' '.join(group)})"
                folded.append(joined if joined.endswith("+") else f"{joined}+")
                at = end
            else:
                folded.append(slots[at])
                at += 1
        slots = folded
    return slots


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper that matches all that ``wrapper`` matches, and ``stream``."""

    def plain(item: str) -> str:
        return item.rstrip("+?")

    def joined(a: str, b: str) -> str:
        repeated = "+" in a[len(plain(a)) :] or "+" in b[len(plain(b)) :]
        return plain(a) + "+" * repeated + "?" * (a.endswith("?") or b.endswith("?"))

    def optional(items: list[str]) -> list[str]:
        return [i if i.endswith("?") else f"{i}?" for i in items]

    merged: list[str] = []
    matcher = SequenceMatcher(None, [plain(i) for i in wrapper], [plain(i) for i in stream], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [joined(x, y) for x, y in zip(wrapper[a:b], stream[c:d])]
        else:
            merged += optional(wrapper[a:b]) + optional(stream[c:d])
    return fold_repeats(merged)


def host_of(url: str | None) -> str:
    """The host name in a URL, in lower case; empty if there is none."""
    found = re.match(r"(?:[a-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", url or "", re.I)
    return found[1].lower() if found else ""


def container_of(slot: str) -> str | None:
    """The container that a slot stands in: ``article``, ``main``, neither (empty), or none in parts that are no article."""
    if "!" in slot:
        return None
    steps = slot.split("/")
    return next((c for c in _CONTAINERS if c in steps), "")


def read_pages(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """What the wrappers need of every page that has text, stored.

    (host, page, stream, in_article, in_main, in_neither, texts): the page's digest, its stream of slots, its
    characters by container, and the digests of its texts outside ``article`` and ``main``.
    """

    @F.pandas_udf(f"host string, page binary, stream string, {', '.join(f'{c} long' for c in _SIZES)}, texts array<binary>")
    def read(urls: pd.Series, htmls: pd.Series) -> pd.DataFrame:
        rows = []
        for u, h in zip(urls, htmls):
            slots, texts, size = [], set(), Counter()
            for slot, text in text_slots(h):
                slots.append(slot)
                kind = container_of(slot)
                size[kind] += len(text)
                if kind == "":
                    texts.add(text_digest(slot, text))
            rows.append((host_of(u), text_digest("", h or ""), "\n".join(fold_repeats(slots)),
                         size["article"], size["main"], size[""], list(texts)))
        return pd.DataFrame(rows, columns=["host", "page", "stream", *_SIZES, "texts"])

    return stored(pages.select(read(F.col(url), F.col(page)).alias("p")).select("p.*").where("stream != ''"), "page-streams")


def infer_wrappers(streams: DataFrame) -> DataFrame:
    """(host, wrapper, container) from :func:`read_pages`: each host's wrapper, as slots separated by line feeds.

    ``container`` is where the wrapper's slots hold the most text: ``article``, ``main`` or, if empty, neither.
    """

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[str] | None = None
        for text in group.sort_values(["pages", "stream"], ascending=[False, True])["stream"]:
            slots = text.split("\n")
            wrapper = slots if wrapper is None else align(wrapper, slots)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "stream": ["\n".join(wrapper)],
                             **{c: [int(group[c].sum())] for c in ("pages", *_SIZES)}})

    wrappers = streams.groupBy("host", "stream").agg(F.count("*").alias("pages"), *[F.sum(c).alias(c) for c in _SIZES])
    left = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while left > 1:
        left = -(-left // MERGE_STREAMS)
        part = F.pmod(F.xxhash64("stream"), F.lit(left))
        wrappers = wrappers.withColumn("part", part).groupBy("host", "part").applyInPandas(merge, wrappers.schema)
    most = F.greatest(*_SIZES)
    container = F.when(F.col("in_article") == most, "article").when(F.col("in_main") == most, "main").otherwise("")
    return wrappers.select("host", F.col("stream").alias("wrapper"), container.alias("container"))


def fixed_texts(streams: DataFrame) -> DataFrame:
    """(host, fixed) from :func:`read_pages`: digests of the texts that nearly all pages of a host have in the same slot.

    Copies of a page count once. A host has at most 1.25 times as many such texts as its pages have on average.
    """
    found = streams.where(F.size("texts") > 0).groupBy("host", "page").agg(F.first("texts").alias("texts"))
    totals = found.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= FIXED_PAGES)
    counts = found.select("host", F.explode("texts").alias("text")).groupBy("host", "text").count().where(F.col("count") >= FIXED_PAGES)
    return counts.join(totals, "host").where(F.col("count") >= FIXED_SHARE * F.col("pages")).groupBy("host").agg(
        F.collect_list("text").alias("fixed"))


def text_digest(slot: str, text: str) -> bytes:
    """A digest of a text and its slot."""
    return hashlib.blake2b(f"{slot}\n{text}".encode("utf-8", "replace"), digest_size=12).digest()


def main_text(page: str | None, container: str | None, fixed: Collection[bytes] = ()) -> str:
    """The blocks of a page that stand in its host's container, joined by empty lines.

    A page that has nothing there gives its blocks in any container. Where that is neither
    ``article`` nor ``main``, ``fixed`` texts are left out, unless the page has no others.
    """
    blocks = [(container_of(slot), slot, text) for slot, text in text_slots(page)]
    blocks = [b for b in blocks if b[0] is not None]
    inside = [b for b in blocks if b[0] == container] or blocks
    own = [text for kind, slot, text in inside if kind or not fixed or text_digest(slot, text) not in fixed]
    return "\n\n".join(own or [text for _, _, text in inside])


def with_main_text(pages: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """Adds the main text of every page; it is empty for null, empty and text-free pages.

    Pages without a host share one wrapper. An existing column ``out`` is replaced.
    """
    streams = read_pages(pages, url, page)
    wrappers = stored(infer_wrappers(streams).join(fixed_texts(streams), "host", "left"), "wrappers")
    host, container, fixed = (free_name(pages, f"host_{c}") for c in ("name", "container", "fixed"))

    @F.pandas_udf("string")
    def hosts(urls: pd.Series) -> pd.Series:
        return urls.map(host_of)

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, containers: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, c, frozenset(t) if t is not None else ())
                          for h, c, t in zip(htmls, containers, texts)], dtype=object)

    return (
        pages.withColumn(host, hosts(F.col(url)))
        .join(wrappers.select(F.col("host").alias(host), F.col("container").alias(container), F.col("fixed").alias(fixed)), host, "left")
        .withColumn(out, extract(F.col(page), F.col(container), F.col(fixed))).drop(host, container, fixed)
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read_table(spark, tables, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
