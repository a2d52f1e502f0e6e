"""Main text of web pages, freed of what their site repeats.

One parse per page yields its text blocks and a hash for every container element
among them. Spark counts on how many different pages of a host each hash occurs; subtrees that
recur across a good share of them are the site's template and are deleted.
What marks itself as boilerplate (navigation, adverts, forms, scripts, reader comments
and the like, by element or by class, id or role) goes at parsing, because its words
may differ from page to page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.tables import stored

#: Elements whose content is never part of the article.
BOILERPLATE = set(
    "aside audio button canvas datalist dialog embed footer form head iframe map math menu nav noscript "
    "object option script select style svg template textarea title video".split()
)
#: Words in an element's class, id or role that mark it as boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo promotion related respond replies search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold an article's prose, which a site template never consists of.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Elements too small to tell a template from a sentence that several pages share, and those around whole pages.
NO_CONTAINERS = INLINE | PROSE | set("li dt dd tr td th figcaption html body main article".split())
#: Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Elements whose content holds no markup; it goes with them.
RAW = set("script style textarea title noscript iframe svg".split())
TAG = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
NAME_END, QUOTE_OR_END = re.compile(r"[\s/>]"), re.compile(r"[>\"']")
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
#: Words of class names such as comments-open or has-sidebar, which tell what a page has and not what the element is.
STATES = set("allow closed disabled enabled has no open with without".split())


def is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    given: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), value.strip("\"'"))
    words = set()
    for name in ("class", "role") if tag in PROSE else ("class", "id", "role"):
        for part in given.get(name, "").split():
            found = {w.lower() for w in NAME_WORD.findall(part)}
            if not found & STATES:
                words |= found
    if tag == "article":
        return bool(words & {"comment", "comments"})
    if words & BOILERPLATE_NAMES or ("header" in words and not in_article):
        return True
    return "hidden" in given or given.get("aria-hidden", "").strip().lower() == "true" or bool(NOT_SHOWN.search(given.get("style", "")))


def finder(pattern: re.Pattern, html: str) -> Callable[[int], int]:
    """The place of the first match from a place on; asking again within the stretch last searched costs nothing."""
    start = found = -1

    def find(at: int) -> int:
        nonlocal start, found
        if not start <= at <= found:
            m = pattern.search(html, at)
            start, found = at, m.start() if m else len(html)
        return found

    return find


def tags(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Markup as (start, end, element name, whether it is an end tag, attributes), in time that grows with the page.

    Comments, declarations and elements without markup inside have no name. A ``<`` whose tag never ends is text.
    """
    name_end, quote_or_end = finder(NAME_END, html), finder(QUOTE_OR_END, html)
    hopeless: set[int] = set()  # quotes from which no end of a tag is reached
    raw_ends: dict[str, Callable[[int], int]] = {}
    last, at = html.rfind(">"), 0

    def tag_end(place: int) -> int:
        """The place of the ``>`` outside quotes that ends a tag, or -1."""
        passed = []
        while (place := quote_or_end(place)) < len(html) and place not in hopeless:
            if html[place] == ">":
                return place
            passed.append(place)
            place = html.find(html[place], place + 1) + 1 or len(html)
        hopeless.update(passed)
        return -1

    while m := TAG.search(html, at):
        start, at = m.start(), m.end()
        if m[0] == "<!--":
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, "", False, ""
            continue
        if start > last:
            continue
        if m[0][1] in "!?":
            at = html.index(">", at) + 1
            yield start, at, "", False, ""
            continue
        after_name = name_end(at)
        end = tag_end(after_name)
        if end < 0:
            continue
        closing, name = m[0][1] == "/", html[at - 1 : after_name].lower()
        at = end + 1
        if name in RAW and not closing:
            if name not in raw_ends:
                raw_ends[name] = finder(re.compile(rf"</{name}\s*+>", re.I), html)
            found = raw_ends[name](at)
            at = html.index(">", found) + 1 if found < len(html) else found
            name = ""
        yield start, at, name, closing, html[after_name:end]


class Element:
    __slots__ = ("tag", "dropped", "article", "first", "block", "digest", "prose")

    def __init__(self, tag: str, dropped: bool, article: bool, first: int, block: int):
        """``block`` is the depth of the innermost element around a text here that is not inline."""
        self.tag, self.dropped, self.article, self.first, self.block = tag, dropped, article, first, block
        self.digest, self.prose = 0, False


def page_blocks(html: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """A page's text blocks and its containers as (hash, first block, end block).

    If the page has an article or main element with text, only blocks inside it count.
    """
    blocks: list[tuple[str, bool]] = []
    containers: list[tuple[int, int, int, bool]] = []
    line: list[str] = []
    stack = [Element("", False, False, 0, 0)]
    is_open: Counter[str] = Counter()

    def end_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            blocks.append((text, stack[-1].article))
            stack[-1].digest = xxhash.xxh3_64_intdigest(text, stack[-1].digest)

    def close(element: Element) -> None:
        """Takes the innermost element off the stack."""
        if element.tag not in INLINE:
            end_block()
        stack.pop()
        is_open[element.tag] -= 1
        outer = stack[-1]
        if element.digest:
            outer.digest = xxhash.xxh3_64_intdigest(element.digest.to_bytes(8, "little"), outer.digest)
        outer.prose |= element.prose or element.tag in PROSE
        if element.tag not in NO_CONTAINERS and len(blocks) > element.first and not (element.article and element.prose):
            containers.append((element.digest, element.first, len(blocks), element.article))

    def text(part: str) -> None:
        if part and not stack[-1].dropped:
            line.append(unescape(part))

    at = 0
    for start, end, tag, closing, attributes in tags(html):
        text(html[at:start])
        at = end
        if not tag:
            continue
        if closing:
            if is_open[tag]:
                while stack[-1].tag != tag:
                    close(stack[-1])
                close(stack[-1])
            continue
        if tag in VOID or attributes.endswith("/") and tag in INLINE:
            if tag == "hr":
                end_block()
            elif tag == "br":
                text(" ")
            continue
        if tag not in INLINE:
            end_block()
            ended = ENDS.get(tag, {"p"} if tag not in ("td", "th") else set())
            depth = stack[-1].block
            while depth and stack[depth].tag not in ended and stack[depth].tag in ("p", "td", "th"):
                depth = stack[depth - 1].block
            if depth and stack[depth].tag in ended:
                while len(stack) > depth:
                    close(stack[-1])
        outer = stack[-1]
        dropped = outer.dropped or is_boilerplate(tag, attributes, outer.article)
        block = outer.block if tag in INLINE else len(stack)
        stack.append(Element(tag, dropped, outer.article or tag in ("article", "main"), len(blocks), block))
        is_open[tag] += 1
    text(html[at:])
    while len(stack) > 1:
        close(stack[-1])
    end_block()

    if any(inside for _, inside in blocks):
        place = [0]
        for _, inside in blocks:
            place.append(place[-1] + inside)
        kept = [(digest, place[a], place[b]) for digest, a, b, inside in containers if inside]
        return [t for t, inside in blocks if inside], kept
    return [t for t, _ in blocks], [c[:3] for c in containers]


PARSED = (
    "page_id long, url string, host string, blocks array<string>, "
    "containers array<struct<digest: long, first: int, end: int>>"
)


def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks and containers of each page of batches with the columns page_id, url, host, html."""
    kind = pa.list_(pa.struct([("digest", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        texts, found = [], []
        for html in batch.column(3):
            blocks, containers = page_blocks(html.as_py() or "")
            texts.append(blocks)
            found.append([{"digest": d - (1 << 64) if d >> 63 else d, "first": a, "end": b} for d, a, b in containers])
        arrays = [*batch.columns[:3], pa.array(texts, pa.list_(pa.string())), pa.array(found, kind)]
        yield pa.record_batch(arrays, ["page_id", "url", "host", "blocks", "containers"])


def host_of(url: Column) -> Column:
    """The host of an address in lower case, empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_text(pages: DataFrame, share: float = 0.05, min_pages: int = 3) -> DataFrame:
    """Main text of every page of ``pages(page_id, url, html)``.

    Returns ``page_id, url, text, n_chars``, one row for each input row. Blocks are joined
    by two line breaks; character references are decoded and white space inside a block
    becomes one space. A null, empty or textless page has an empty text. Pages without a
    host form one host of their own. A container whose content occurs on ``share`` of the
    different pages of its host, and on ``min_pages`` at least, is deleted as part of the site's
    template; in an article only containers without prose can be. Pages with the same text count
    once, so a page served under many addresses does not become a template.
    """
    given = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), host_of(F.col("url")).alias("host"), F.col("html").cast("string")
    )
    parsed = stored(
        given.mapInArrow(parse_pages, PARSED).withColumn("row", F.monotonically_increasing_id()), "page-blocks"
    )
    page = F.xxhash64("blocks").alias("page")
    sizes = parsed.select("host", page).groupBy("host").agg(F.count_distinct("page").alias("pages"))
    seen = parsed.select("row", "host", page, F.inline("containers"))
    often = seen.groupBy("host", "digest").agg(F.count_distinct("page").alias("on")).where(F.col("on") >= min_pages)
    template = often.join(sizes, "host").where(F.col("on") >= share * F.col("pages")).select("host", "digest")
    cuts = (
        seen.join(template, ["host", "digest"], "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "end")).alias("cuts"))
    )
    uncertain = parsed.where(F.size("containers") > 0).join(cuts, "row", "left")
    blocks = F.filter(
        "blocks",
        lambda _, i: ~F.exists(F.coalesce("cuts", F.array()), lambda c: (c["first"] <= i) & (i < c["end"])),
    )
    plain = parsed.where(F.size("containers") == 0).select("page_id", "url", "blocks")
    cleaned = uncertain.select("page_id", "url", blocks.alias("blocks"))
    text = F.array_join("blocks", "\n\n")
    return plain.unionByName(cleaned).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
