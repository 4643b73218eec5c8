"""Main text of web pages, without what the site repeats on its pages.

A page is read into a tree of elements. Menus, headers, footers, sidebars, notices, adverts,
forms, scripts and comments that their tags or class names declare are left out. Every subtree,
also inside of articles, is hashed and counted per host, and one that recurs on a large share of
its host's pages belongs to the site's template and goes as well. A subtree is hashed by its
content, and a list of links outside of articles also by its place, tags and classes, as menus
change their words from page to page.

Pages are read twice: the first pass gives hashes only, the second one the texts, so no page is
written or sorted on the way.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.common import written

# Elements that start a new block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol
option p pre section summary table tbody td tfoot th thead title tr ul""".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = set("""aside button dialog footer form head iframe menu nav noscript object script
select style svg template textarea title""".split())
# Whole class names, ids and roles that mark what isn't part of the article.
MARKS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment
comments consent cookie cookies disqus menu modal nav navbar navigation newsletter notice popup
promo promotion related replies share sharing sidebar social sponsor sponsored subscribe widget
ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice
main-menu main-navigation nav-menu related-posts share-buttons site-footer social-links widget-area
""".split())

# Elements whose content isn't read as markup.
RAW = set("script style template noscript textarea title iframe svg".split())

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(>?)""")
_ATTRIBUTE = re.compile(r"""([^\s"'=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?""")


def _attributes(extra: str) -> tuple[bool, str]:
    """Whether a tag's attributes hide it or call it something else than the article, and its
    classes."""
    marked, classes = False, ""
    for name, *values in _ATTRIBUTE.findall(extra.lower()):
        value = "".join(values)
        marked |= name == "hidden" and value != "false" \
            or name in ("class", "id", "role") and not MARKS.isdisjoint(value.split())
        if name == "class":
            classes = value
    return marked, classes


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of every tag; comments have no name.

    One step for each character at most: a quote that is never closed ends the reading of
    quotes, and a tag that is never closed ends the page.
    """
    quotes, at = True, page.find("<")
    while at >= 0:
        kind, end = page[at + 1:at + 2], at + 1
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            yield at, end if end > 2 else len(page), False, "", ""
            if end < 3:
                return
        elif kind.isascii() and (kind.isalpha() or kind in ("/", "!", "?") and kind):
            tag = _TAG.match(page, at) if quotes and kind not in "!?" else None
            if tag and tag[4]:
                end, closing, name, extra = tag.end(), bool(tag[1]), tag[2].lower(), tag[3]
            else:
                quotes &= tag is None
                end = page.find(">", at) + 1
                if not end:
                    yield at, len(page), False, "", ""
                    return
                closing = kind == "/"
                name, _, extra = page[at + 1 + closing:end - 1].replace("/", " ").partition(" ")
                name = name.lower() if name[:1].isalpha() else ""
            if name in RAW and not closing:
                inside = re.compile(f"</{name}(?=[\\s/>])", re.I).search(page, end)
                end = inside.start() if inside else len(page)
            yield at, end, closing, name, extra
        at = page.find("<", end)


def _code(*parts: str | bytes) -> bytes:
    data = b"\0".join(p if isinstance(p, bytes) else p.encode("utf-8", "replace") for p in parts)
    return blake2b(data, digest_size=8).digest()


class _Element:
    """An element with what its subtree holds: hashes of content and of tags, and other text
    than links."""
    __slots__ = ("tag", "above", "article", "out", "cut", "name", "place", "parts", "shapes",
                 "plain", "holds", "codes")

    def __init__(self, tag: str, above: _Element | None, article=False, out=False, cut=False,
                 classes=""):
        self.tag, self.above, self.article, self.out, self.cut = tag, above, article, out, cut
        self.name = f"{tag} {classes}"
        self.place = _code(above.place, self.name) if above else b""
        self.parts, self.shapes, self.plain, self.holds, self.codes = [], set(), False, article, ()


class Page:
    """The blocks of a page's text and the elements that they lie in."""

    def __init__(self, page: str | None):
        self.blocks: list[tuple[str, _Element]] = []
        self.elements: list[_Element] = []
        self._top, self._open = _Element("", None), Counter()
        page, at, pending, linked, link = page or "", 0, [], 0, False
        for start, end, closing, tag, extra in _tags(page):
            if start > at:
                pending.append(page[at:start])
                linked += link * (start - at)
            at = end
            if tag not in BLOCKS and tag not in LEFT_OUT:
                if tag == "a":
                    link = not closing
                elif tag == "br":
                    pending.append(" ")
                continue
            self._end_block(pending, linked)
            pending, linked = [], 0
            if not closing:
                self._start(tag, extra)
                if tag in RAW:
                    self._close()
            elif self._open[tag]:
                while self._top.tag != tag:
                    self._close()
                self._close()
        pending.append(page[at:])
        self._end_block(pending, linked + link * (len(page) - at))
        while self._top.above:
            self._close()

    def _start(self, tag: str, extra: str) -> None:
        if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") \
                and self._top.tag == tag or self._top.tag == "p":
            self._close()
        above = self._top
        marked, classes = _attributes(extra) if extra else (False, "")
        own = tag in LEFT_OUT or tag == "header" and not above.article \
            or tag not in ("html", "body") and marked
        self._top = _Element(tag, above, above.article or tag in ("article", "main"),
                             above.out or own, above.cut or own and above.article, classes)
        self._open[tag] += 1
        self.elements.append(self._top)

    def _end_block(self, pending: list[str], linked: int) -> None:
        raw = "".join(pending)
        text = " ".join(html.unescape(raw).split())
        if text:
            self.blocks.append((text, self._top))
            self._top.parts.append(_code(text))
            self._top.plain |= 2 * linked < len(raw)

    def _close(self) -> None:
        element, above = self._top, self._top.above
        self._top = above
        self._open[element.tag] -= 1
        above.holds |= element.holds
        if element.parts:
            content, shape = _code(element.tag, *element.parts), _code(element.name,
                                                                       *sorted(element.shapes))
            element.codes = (content,)
            if not element.plain and not element.holds and element.tag not in ("html", "body"):
                element.codes += (_code(above.place, shape),)
            above.parts.append(content)
            above.shapes.add(shape)
            above.plain |= element.plain

    def codes(self) -> set[int]:
        """Hashes of all subtrees that hold text."""
        return {int.from_bytes(c, "big", signed=True) for e in self.elements for c in e.codes}

    def texts(self, template: set[int] = frozenset()) -> list[str]:
        """Blocks of the page's own text in order, without subtrees of the ``template``.

        That is the text of its articles, if it has any. Articles inside of furniture are
        teasers, unless the page has no other article and less text elsewhere: then the
        furniture is only a wrapper with a misleading name.
        """
        gone = set()
        if template:
            for e in self.elements:  # an element stands before those inside of it
                if e.above in gone or any(int.from_bytes(c, "big", signed=True) in template
                                          for c in e.codes):
                    gone.add(e)
        own = [(t, e) for t, e in self.blocks if not (e.cut if e.article else e.out)]
        articles = [(t, e) for t, e in own if e.article and not e.out]
        if articles:
            return [t for t, e in articles if e not in gone]
        return max(([t for t, e in own if e.out == out and e not in gone] for out in (False, True)),
                   key=lambda texts: sum(map(len, texts)))


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html",
            many: int = 10, share: float = 0.5) -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text``.

    Blocks are joined by line breaks, white space inside a block is one space. If a page has
    articles, only they count as its text. Declared furniture is left out, and so are subtrees
    found on ``many`` or more pages of the host that are at least ``share`` of them. A null or
    empty page has an empty text, and so has one of nothing but furniture. A tag that is cut off
    at the end isn't text. Pages of a host with equal texts count as one page and give a row each.
    """
    source = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("page"),
        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[a-zA-Z]+://([^/?#]*)", 1))
        .alias("host"))

    def hashes(batches):
        for batch in batches:
            codes, contents = [], []
            for value in batch.column(1):
                read = Page(value.as_py())
                # Code 0 stands for the page itself, to count all pages of a host.
                codes.append([0, *read.codes()])
                contents.append(int.from_bytes(_code(*read.texts()), "big", signed=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(contents, pa.int64()), pa.array(codes, pa.list_(pa.int64()))],
                names=["host", "content", "codes"])

    seen = source.select("host", "page").mapInArrow(hashes, "host string, content long, codes array<long>")
    often = written(seen.groupBy("host", "content").agg(F.first("codes").alias("codes"))
                    .select("host", F.explode("codes").alias("code")).groupBy("host", "code")
                    .agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= many), "subtrees")
    hosts = often.where("code = 0").select("host", F.col("pages").alias("all"))
    # At most 1 / share times the subtrees of one page for each host. Spark sends this table to
    # all tasks if it is small, and otherwise sorts both sides by host, splitting large hosts.
    template = written(often.where("code != 0").join(hosts, "host")
                       .where(F.col("pages") >= share * F.col("all"))
                       .groupBy("host").agg(F.collect_list("code").alias("template")), "templates")

    def run(batches):
        for batch in batches:
            texts = ["\n".join(Page(value.as_py()).texts(set(codes.as_py() or ())))
                     for value, codes in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kind = source.schema["page_id"].dataType.simpleString()
    return (source.join(template, "host", "left").select("page_id", "url", "page", "template")
            .mapInArrow(run, f"page_id {kind}, url string, text string"))
