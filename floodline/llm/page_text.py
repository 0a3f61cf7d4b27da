"""Main text of web pages, without what belongs to the site rather than the page.

A page's markup says much about its parts: menus, footers, forms, adverts and
comments have elements or names of their own, and an article or main element
holds the text.  The site's other pages tell the rest: every element subtree is
hashed, Spark counts on how many pages of the host each hash stands, and
subtrees that many of them share are deleted.  Articles quote and repeat each
other, so inside a main part only containers can go, never single paragraphs,
and never all of it.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.llm.tables import prepare, written
from floodline.llm.url_rules import host_of

#: A subtree is the site's if it stands on this many pages of the host and this share of them.
COMMON_PAGES, COMMON_SHARE = 5, 0.02

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MAIN = {"article", "main"}
_SITE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "object", "canvas"}
_NEVER_SITE = {"html", "body", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Whole names of the site's parts, with words that often stand before or after them.
_SITE_NAME = re.compile(
    r"(?:(?:site|page|global|main|top|bottom|left|right|post|user|reader|google|cookie)[_-])*"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|promotion|related|replies|respond|share|sharing|sidebar|social|sponsor|sponsored|subscribe"
    r"|toolbar|widget)"
    r"(?:[_-](?:area|articles|banner|bar|block|box|buttons|container|content|form|inner|left|links|list|posts|right|section|slot"
    r"|top|bottom|unit|widget|wrapper|\d+))*", re.I)
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
           "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CLOSED_BY_LIKE = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements that group others; inside a main part only these can be the site's.
_CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "fieldset", "details", "figure", "center"}


@dataclass
class Element:
    tag: str
    site: bool
    main: bool
    parts: list = field(default_factory=list)  # text, elements, and None for a block's limit
    mark: int = 0  # see mark_subtrees


def parse(page: str) -> Element:
    """The page's elements as a tree; what is never closed ends with its parent."""
    root = Element("", False, False)
    stack = [root]
    blocks_open = [0]  # for each element of the stack, where the nearest one that is a block stands
    count = Counter()  # open elements by tag

    def close(place: int) -> None:
        count.subtract(e.tag for e in stack[place:])
        del stack[place:], blocks_open[place:]

    tags_end = page.rfind(">") + 1  # what follows can hold no tag
    for m in _TOKEN.finditer(page, 0, tags_end):
        tag = (m[3] or "").lower()
        if not tag:
            if m[1] is None and m[0][:2] not in ("<!", "<?"):
                stack[-1].parts.append(entities.unescape(m[0]))
        elif m[2]:
            if count[tag] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
            if tag not in _INLINE:
                stack[-1].parts.append(None)
        else:
            if tag == "br":
                stack[-1].parts.append(" ")
            if tag in _VOID:
                continue
            if tag not in _INLINE:  # a block ends an open paragraph and what was left open in it
                if blocks_open[-1] and stack[blocks_open[-1]].tag in ({"p"} if tag not in _CLOSED_BY_LIKE else {"p", tag}):
                    close(blocks_open[-1])
                stack[-1].parts.append(None)
            names = " ".join(next(filter(None, n), "") for n in _NAMED.findall(m[4]))
            site = tag in _SITE or tag not in _NEVER_SITE and any(map(_SITE_NAME.fullmatch, names.split()))
            element = Element(tag, site, tag in _MAIN or names.lower() == "main")
            stack[-1].parts.append(element)
            if not m[4].endswith("/"):
                blocks_open.append(blocks_open[-1] if tag in _INLINE else len(stack))
                stack.append(element)
                count[tag] += 1
    if page[tags_end:]:
        stack[-1].parts.append(entities.unescape(page[tags_end:]))
    return root


def _walk(element: Element) -> Iterator[Element]:
    """An element and those in it, without the site's."""
    work = [element]
    while work:
        now = work.pop()
        if not now.site:
            yield now
            work += [p for p in reversed(now.parts) if isinstance(p, Element)]


def blocks(element: Element, dropped: frozenset[int] = frozenset(), tags: set[str] | None = None) -> list[str]:
    """The text blocks of an element in page order, without the site's parts and subtrees in ``dropped``.

    With ``tags``, only subtrees of these tags are left out.
    """
    found, line = [], []

    def end() -> None:
        text = " ".join("".join(line).split())
        if text:
            found.append(text)
        line.clear()
    work: list = [element]
    while work:
        part = work.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif not part.site and not (part.mark in dropped and (tags is None or part.tag in tags)):
            work += reversed([*part.parts, *([] if part.tag in _INLINE else [None])])
    end()
    return found


def mark_subtrees(root: Element) -> list[Element]:
    """Gives each element a 63-bit hash of its tag, text and elements, 0 without text; returns those outside the site's parts."""
    found = list(_walk(root))
    for element in reversed(found):  # what an element holds comes after it
        content = [part.mark.to_bytes(8, "big") if isinstance(part, Element) else " ".join(part.split()).encode("utf-8", "replace")
                   for part in element.parts if part is not None and not (isinstance(part, Element) and not part.mark)]
        if any(content):
            content = b"\0".join([element.tag.encode(), *filter(None, content)])
            element.mark = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "big") >> 1 or 1
    return found


def _main_parts(root: Element) -> list[Element]:
    """The outermost main elements, in page order."""
    found, work = [], [root]
    while work:
        now = work.pop()
        if now.site:
            continue
        if now.main:
            found.append(now)
        else:
            work += [p for p in reversed(now.parts) if isinstance(p, Element)]
    return found


def main_text(page: str, dropped: frozenset[int] = frozenset()) -> str:
    """The text of the main elements, or of the whole page if it has none, without the subtrees in ``dropped``.

    Where these hold half of the main text or more, whole articles recur, and all of it is kept.
    """
    root = parse(page)
    if dropped:
        mark_subtrees(root)
    mains = _main_parts(root)
    if not mains:
        return "\n".join(blocks(root, dropped))
    whole = "\n".join(b for m in mains for b in blocks(m))
    own = "\n".join(b for m in mains for b in blocks(m, dropped, _CONTAINERS)) if dropped else whole
    return own if 2 * len(own) > len(whole) else whole


def site_subtrees(page: str) -> set[int]:
    """Hashes of the elements with text that can be the site's: blocks outside the main parts, containers inside."""
    root = parse(page)
    mark_subtrees(root)
    work, found = [(root, False)], set()
    while work:
        now, inside = work.pop()
        if now.site:
            continue
        if now.mark and not now.main and (now.tag in _CONTAINERS or not (
                inside or now.tag in _INLINE or now.tag in ("", "html", "body"))):
            found.add(now.mark)
        work += [(part, inside or now.main) for part in now.parts if isinstance(part, Element)]
    return found


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [sorted(site_subtrees(page.as_py() or "")) for page in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.list_(pa.int64()))], ["host", "hashes"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", frozenset(drop.as_py() or ()))
                 for page, drop in zip(batch["html"], batch["dropped"], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                 keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page: the columns ``keep`` with ``text``.

    Blocks are joined by line breaks; white space within one is a single space.
    A NULL or empty page has an empty text.  Pages without an address count as
    one site.  Repeated rows are pages of their own.
    """
    prepare(pages.sparkSession)
    rows = pages.select(F.struct(*keep).alias("row"), host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    hashed = rows.select("host", "html").mapInArrow(_hash_pages, "host string, hashes array<long>")
    sizes = rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    common = (hashed.select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= COMMON_PAGES).join(sizes, "host")
              .where(F.col("n") >= COMMON_SHARE * F.col("pages"))
              .groupBy("host").agg(F.collect_list("hash").alias("dropped")))
    # A small table reaches the pages without moving them.
    asked = rows.join(written(common, "site_subtrees"), "host", "left").select("row", "html", "dropped")
    return asked.mapInArrow(_extract, rows.select("row").schema.add("text", "string")).select("row.*", "text")
