"""The main text of web pages, by a minimum cut between content and boilerplate."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.textscan import blocks

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose text is never shown, or is no text.
SILENT = frozenset("script style noscript template title textarea select option button svg iframe object audio video canvas".split())
#: Silent elements that hold plain characters up to their own closing tag, whatever looks like markup in them.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in ("script", "style", "textarea", "title", "iframe")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Whole class names, ids and roles of elements that hold no article text. Parts of names prove nothing: "has-sidebar" is often the whole page.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs cookie cookies consent disclaimer footer header login menu "
    "modal nav navbar navigation newsletter notice notification pagination popup promo promoted related search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper adsbygoogle cookie-banner cookie-bar cookie-consent cookie-notice login-form main-menu main-nav "
    "main-navigation nav-links nav-menu newsletter-signup page-footer post-navigation related-articles related-posts search-form share-buttons "
    "site-footer site-header site-nav site-navigation social-links social-share widget-area".split()
)
#: The same for readers' remarks, each of which may be an article element.
REMARK_NAMES = frozenset(
    "comment comments replies reply respond comment-form comment-list comment-respond comments-area comments-list comments-section".split())
#: Elements that hold no article text, even around an article element.
OTHER_TAGS = frozenset("nav aside footer dialog menu".split())
#: Elements that hold the article, whatever their names say.
HOLDERS = frozenset("html body main article".split())

#: Words in names and in short texts that hint at notices and adverts, which the texts around them can outweigh.
HINT_NAMES = frozenset(
    "ad adsense adslot ads advert consent cookie cookies dfp gdpr gpt newsletter outbrain promo promoted related share sharing sponsor sponsored "
    "subscribe subscription taboola".split())
NOTICE = re.compile(
    r"\b(?:accept (?:all|cookies)|advertisement|all rights reserved|cookie (?:policy|settings)|(?:we|site) uses? cookies|privacy policy|sign up for|"
    r"sponsored|subscribe (?:now|to)|terms of (?:use|service))\b", re.I)
#: Longer texts may speak of such things.
NOTICE_CHARS = 400

#: What a block's features add to the log-odds that it is article text.
WEIGHTS = {
    "bias": 0.3, "article": 5.0, "outside": -6.0, "other": -12.0, "links": -4.0, "length": 0.35, "sentence": 0.8, "heading": 0.5,
    "hint": -8.0, "notice": -4.0,
}
#: Cost of giving different labels to blocks that follow each other, and to such blocks of the same parent.
NEIGHBOUR, SIBLING = 0.6, 1.2


@dataclass
class Block:
    """A run of text between block elements."""

    parent: int
    article: bool
    other: bool
    heading: bool
    boxed: bool = False
    hint: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class _Element:
    tag: str
    number: int
    article: bool
    other: bool
    apart: bool
    link: bool
    boxed: bool = False
    hint: bool = False


def _names_article(name: str) -> bool:
    """Whether a class name, id or role is that of an article: "article-body", but not "article-sidebar"."""
    words = set(re.split(r"[^a-z]+", name))
    return bool(words & {"article", "main"}) and not words & (OTHER_NAMES | REMARK_NAMES)


def _hints(name: str) -> bool:
    """Whether a part of a class name or id hints at an advert or notice: "dfp-slot", but not "has-ads"."""
    words = re.split(r"[^a-z]+", name)
    return words[0] not in ("has", "no", "with", "without", "hide") and not HINT_NAMES.isdisjoint(words)


def page_blocks(source: str) -> list[Block]:
    """The blocks of a page in order, with decoded text and single spaces.

    The time is in proportion to the page's length, however broken its markup.
    A tag that never ends takes the rest of the page with it.
    """
    found: list[Block] = []
    stack = [_Element("", 0, False, False, False, False)]
    number, at, fresh, skip = 0, 0, True, ""
    opened: Counter[str] = Counter()
    unended: set[str] = set()

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    def add(raw: str) -> None:
        nonlocal fresh
        top = stack[-1]
        if not raw or fresh and not raw.strip():
            return
        if fresh:
            depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in BLOCKS or not i)
            parent = stack[depth]
            holder = stack[depth - 1].number if depth and parent.tag[:1] in ("p", "h", "l") else parent.number
            heading = parent.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            found.append(Block(holder, top.article, top.other or top.apart, heading, top.boxed, top.hint))
            fresh = False
        text = html.unescape(raw)
        found[-1].parts.append(text)
        found[-1].linked += len(text) * top.link

    seen, last = 0, source.rfind(">")
    while seen <= last and (m := _MARKUP.search(source, seen)):
        seen = m.end()
        closing, tag, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        tag = (tag or "").lower()
        if tag in RAW_END and not closing and not rest.endswith("/"):
            end = None if tag in unended else RAW_END[tag].search(source, seen)
            if not end:
                unended.add(tag)
            if end or not skip:
                seen = end.end() if end else len(source)
        if skip:
            if closing and tag == skip:
                skip, at = "", seen
            continue
        add(source[at : m.start()])
        at = seen
        if not tag:
            continue
        if tag == "br":
            add(" ")
        if tag in BLOCKS:
            fresh = True
        if closing:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag in SILENT:
            skip = "" if rest.endswith("/") or tag in RAW_END else tag
        elif tag not in VOID:
            if tag in BLOCKS and stack[-1].tag not in BLOCKS:  # a paragraph ends where the next block begins
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCKS), 0)
                if stack[depth].tag == "p":
                    close(depth)
            elif tag in BLOCKS and stack[-1].tag == "p":
                close(len(stack) - 1)
            number += 1
            top = stack[-1]
            names = {re.sub("[-_]+", "-", w).rstrip("-0123456789") for x in _NAMES.findall(rest) for w in "".join(x).lower().split()}
            article = top.article or tag in ("article", "main") or any(map(_names_article, names))
            marks = set() if tag in HOLDERS else names | {tag}
            apart = top.apart or tag in OTHER_TAGS or bool(marks & REMARK_NAMES)
            # An article or main element in a marked box may be a teaser, or the article itself if the page has no other.
            holds = tag in ("article", "main") or "main" in names
            inherited = top.other and not holds
            boxed = top.boxed or top.other and holds
            hint = top.hint or tag not in HOLDERS and any(map(_hints, names))
            other = inherited or tag == "form" or bool(marks & OTHER_NAMES - ({"header"} if top.article else set()))
            stack.append(_Element(tag, number, article, other, apart, top.link or tag == "a", boxed, hint))
            opened[tag] += 1
    if not skip:
        add(re.split("<[a-zA-Z/!?]", source[at:], maxsplit=1)[0])
    for block in found:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in found if b.text]


def content_odds(block: Block, marked: bool, free: bool) -> float:
    """Log-odds that a block is article text.

    ``marked``: the page says where its article is; ``free``: in such a place
    outside menus, sidebars and the like, so that articles in those are others.
    """
    size = len(block.text)
    return (
        WEIGHTS["bias"] + WEIGHTS["outside"] * (marked and not block.article) + WEIGHTS["article"] * block.article
        + WEIGHTS["other"] * (block.other or block.boxed and free) + WEIGHTS["heading"] * block.heading
        + WEIGHTS["links"] * min(1.0, block.linked / size) + WEIGHTS["length"] * math.log1p(size / 20)
        + WEIGHTS["sentence"] * (block.text[-1] in ".!?") + WEIGHTS["hint"] * block.hint
        + WEIGHTS["notice"] * (size <= NOTICE_CHARS and min(2, len(NOTICE.findall(block.text))))
    )


def label_blocks(odds: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """The labels of least total cost: a block against its odds costs these, a link between labels its weight.

    This is a minimum cut between a source, joined to blocks with positive
    odds, and a sink, joined to the others. Blocks whose odds outweigh all
    their links keep their own label in some best solution, so the flow is
    computed only among the rest.
    """
    odds, near = list(odds), [{} for _ in odds]
    for i, j, weight in links:
        near[i][j] = near[i].get(j, 0) + weight
        near[j][i] = near[j].get(i, 0) + weight
    label: list[bool | None] = [None] * len(odds)
    waiting = deque(range(len(odds)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(odds[i]) >= sum(near[i].values()):
            label[i] = odds[i] > 0
            for j, weight in near[i].items():
                odds[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i, x in enumerate(label) if x is None]
    if rest:
        content = _source_side({i: odds[i] for i in rest}, {i: near[i] for i in rest})
        for i in rest:
            label[i] = i in content
    return [bool(x) for x in label]


def _source_side(odds: dict[int, float], near: dict[int, dict[int, float]]) -> set[int]:
    """Blocks on the source's side of a minimum cut, by shortest augmenting paths."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(x) for i, x in near.items()} | {source: {}, sink: {}}
    for i, x in odds.items():
        room[source][i], room[i][source] = max(x, 0.0), 0.0
        room[i][sink], room[sink][i] = max(-x, 0.0), 0.0
    while True:
        before, queue = {source: source}, deque([source])
        while queue and sink not in before:
            i = queue.popleft()
            for j, left in room[i].items():
                if left > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        if sink not in before:
            return set(before) - {source}
        path, j = [], sink
        while j != source:
            path.append((before[j], j))
            j = before[j]
        flow = min(room[i][j] for i, j in path)
        for i, j in path:
            room[i][j] -= flow
            room[j][i] += flow


def main_text(source: str) -> str:
    """The article text of one page: its content blocks, one on each line."""
    found = page_blocks(source)
    links, last = [], {}
    for i, block in enumerate(found):
        if i:
            links.append((i - 1, i, NEIGHBOUR))
        if block.parent in last:
            links.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    marked = any(b.article for b in found)
    free = any(b.article and not (b.other or b.boxed) for b in found)
    labels = label_blocks([content_odds(b, marked, free) for b in found], links)
    return "\n".join(b.text for b, content in zip(found, labels, strict=True) if content)


def extract_page_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Returns ``page_id, url, text`` for each row. Character references
    are decoded, white space within a block becomes one space, and blocks are
    joined by line ends. The text is empty for a null or empty page, and for
    one that has nothing but menus, notices and the like.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in blocks(batches, "html"):
            texts = [main_text(x) if x else "" for x in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (
        pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
        .mapInArrow(extract, "page_id long, url string, text string")
    )
