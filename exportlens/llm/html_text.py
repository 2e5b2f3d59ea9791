"""Main text of web pages, with removal of each site's template.

A page is read as a tree. Elements whose tag, role or class says that they are menus, headers, footers,
sidebars, notices, adverts, forms or comments are left out. What a site repeats without saying so is found by
counting: the subtrees of all pages are hashed and counted per host in Spark, and a subtree that recurs on
many different pages of a host is template and is deleted there. Paragraphs, headings and lists inside an
article are never taken for template, however often they recur, and neither is a single paragraph elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.llm.storage import checkpointed
from exportlens.llm.words import blocks as slices

#: Different pages of a host that have to share a subtree before it counts as template.
TEMPLATE_PAGES = 10

_TAG = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+>|[^>]*(?:>|$))""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Class names such as has-sidebar describe the page around the article.
_LAYOUT = re.compile(r"\b(?:no|has|with|without)[-_][\w-]+")

_RAW = frozenset("script style noscript template iframe svg textarea title canvas".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("nav header footer aside form button select menu dialog head".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption figure figcaption".split())
_CONTAINERS = _LEFT_OUT | frozenset("html body article main div section address details summary fieldset center".split())
_BLOCK = _PROSE | _CONTAINERS
_SCOPE = frozenset("html body div section article main aside nav header footer form td th".split())
#: A start tag on the left ends an open element on the right.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Words in class, id or role that mark an element as something other than the article.
_MARKS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer contentinfo copyright sidebar
    complementary widget toolbar ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent notice notices alert popup modal overlay newsletter subscribe subscription signup login search
    comment comments commentlist disqus respond replies share sharing social related recommended""".split()
)


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text, its main text with one line a block.

    pages: page_id, url, html; other columns are ignored. Character references are decoded and white space
    inside a block becomes one space. If article elements hold most of a page's text, only these are read, or else its main
    element if it has one with text outside articles.
    NULL, empty and text-free pages give an empty text. Markup may be broken or cut off anywhere. A repeated page
    counts once towards its site's template. Pages without a URL count as one host.
    """
    parsed = pages.select("page_id", "url", "html").mapInArrow(
        _parse, "page_id long, url string, host string, page long, blocks array<struct<text:string,parts:array<long>>>"
    )
    parts = checkpointed(
        parsed.select("page_id", "host", "page", F.explode(F.array_distinct(F.flatten("blocks.parts"))).alias("part"))
    )
    template = parts.groupBy("host", "part").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    deleted = parts.join(template, ["host", "part"]).groupBy("page_id").agg(F.collect_set("part").alias("deleted"))
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["parts"], F.col("deleted")), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return parsed.join(deleted, "page_id", "left").select("page_id", "url", text.alias("text"))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("parts", pa.list_(pa.int64()))]))
    for batch in (part for whole in batches for part in slices(whole, "html")):
        found = [page_blocks(html or "") for html in batch["html"].to_pylist()]
        hosts = [re.sub(r"^[a-z]+://|[/?#].*", "", (url or "").lower(), flags=re.DOTALL) for url in batch["url"].to_pylist()]
        pages = [_signed(xxhash.xxh3_64_intdigest("\n".join(text for text, _ in page))) for page in found]
        rows = [[{"text": text, "parts": parts} for text, parts in page] for page in found]
        yield pa.record_batch(
            [batch["page_id"].cast(pa.int64()), batch["url"].cast(pa.string()), pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(rows, kind)],
            ["page_id", "url", "host", "page", "blocks"],
        )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class _Element:
    __slots__ = ("tag", "left_out", "within", "hash", "size", "template")

    def __init__(self, tag: str, left_out: bool, within: str, template: bool):
        self.tag, self.left_out, self.within, self.template = tag, left_out, within, template
        self.hash, self.size = xxhash.xxh3_64_intdigest(tag), 0


def page_blocks(html: str) -> list[tuple[str, list[int]]]:
    """The page's blocks of main text in order, each with the hashes of the subtrees it would go with as template."""
    root = _Element("", False, "", False)
    stack, found, pieces = [root], [], []

    def flush() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text and not stack[-1].left_out:
                in_main = any(e.tag == "main" for e in stack)
                found.append((text, stack[-1].within, in_main, [e for e in stack if e.template]))
                stack[-1].hash = xxhash.xxh3_64_intdigest(text, stack[-1].hash)
                stack[-1].size += len(text)

    def close(depth: int) -> None:
        while len(stack) > depth:
            flush()
            element = stack.pop()
            stack[-1].hash = xxhash.xxh3_64_intdigest(element.hash.to_bytes(8), stack[-1].hash)
            stack[-1].size += element.size

    def opened(tags: tuple[str, ...] | frozenset[str], scope: frozenset[str]) -> int:
        """Depth of the innermost open element of these tags, looked for inside the scope; 0 if there is none."""
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                return depth
            if stack[depth].tag in scope:
                return 0
        return 0

    at = 0
    while match := _TAG.search(html, at):
        if match.start() > at:
            pieces.append(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in _RAW and not match[1]:
            end = re.compile(rf"</{tag}[^>]*(?:>|$)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag in _VOID:
            pieces.append(" ")
            if tag == "hr":
                flush()
        elif match[1]:
            if depth := opened((tag,), frozenset() if tag in _CONTAINERS else _SCOPE):
                close(depth)
        elif tag in _BLOCK:
            flush()
            if depth := opened(("p",), _SCOPE) or (tag == "body" and opened(("head",), frozenset())):
                close(depth)
            if tag in _ENDS and (depth := opened(_ENDS[tag], _SCOPE | {"ul", "ol", "dl", "table"} - {*_ENDS[tag]})):
                close(depth)
            stack.append(_opened(tag, match[3], stack[-1]))
        elif match[3] != ">" and _marked(match[3], "class"):
            at = _end_of(tag, html, at)
    pieces.append(html[at:])
    close(1)
    flush()
    size = lambda blocks: sum(len(text) for text, *_ in blocks)
    articles = [block for block in found if block[1] == "article"]
    if 2 * size(articles) > size(found):
        found = articles
    elif any(within == "main" for _, within, *_ in found):
        found = [block for block in found if block[2]]
    half = size(found) / 2
    return [(text, [_signed(e.hash) for e in parts if e.size < half]) for text, *_, parts in found]


def _end_of(tag: str, html: str, at: int) -> int:
    """Where the inline element that begins before `at` ends; `at` itself if it isn't closed."""
    depth = 1
    for match in re.compile(rf"<(/?){re.escape(tag)}\b[^>]*>", re.IGNORECASE).finditer(html, at):
        depth += -1 if match[1] else 1
        if not depth:
            return match.end()
    return at


def _marked(attributes: str, *names: str) -> bool:
    """Whether one of these attributes says that the element isn't part of the article."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() in names and not _MARKS.isdisjoint(w.lower() for w in _NAME.findall(_LAYOUT.sub("", "".join(values)))):
            return True
    return False


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    names = ("class",) if tag in _PROSE else ("class", "id", "role")  # ids of headings are often made of their text
    left_out = parent.left_out or tag in _LEFT_OUT or attributes != ">" and tag not in ("html", "body", "main") and _marked(attributes, *names)
    within = "article" if tag == "article" or parent.within == "article" else "main" if tag == "main" else parent.within
    template = tag not in _PROSE | {"html", "body", "article", "main"} or not within and tag in ("ul", "ol", "dl", "table")
    return _Element(tag, left_out, within, template)
