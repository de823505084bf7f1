"""Extract the main text of web pages by scoring the tree of blocks.

Every paragraph earns points for its length and its commas and passes them to its
ancestors, less to farther ones; text inside links counts against it. The container with
the most points is the article. If the page marks an article or main element around it,
all blocks of that element are kept. Siblings are kept too unless they are mostly links or
stand beside a main element, which holds all of a page's own content.

Page furniture is left out before: some elements always, others if their class, id or role
says so. A name alone doesn't condemn an element that holds the page's own heading or
article, or all of its text: such wrappers are often named after what the layout shows or hides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {"p", "li", "td", "th", "dt", "dd", "blockquote", "pre", "figcaption", "caption"}
BLOCKS = PARAGRAPHS | {
    "html", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "tbody", "thead", "tfoot",
    "tr", "figure", "address", "hgroup", "details", "summary", "center", "fieldset", "form",
}
#: Elements whose whole content is not article text.
DROPPED = {
    "head", "title", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "button",
    "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu",
}
#: Words in a class, id or role that mark page furniture.
FURNITURE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "alert", "popup", "modal", "overlay", "newsletter",
    "subscribe", "signup", "login", "search", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb",
    "breadcrumbs", "footer", "header", "masthead", "share", "sharing", "social", "related", "recommended", "widget", "pagination", "pager", "toolbar", "complementary",
    "contentinfo", "hidden",
}
#: Words that mark what readers wrote, which may be longer than the article.
READERS = {"comment", "comments", "disqus", "respond", "replies"}
#: First words of names that say how a layout treats furniture, not that this is some.
LAYOUT = {"no", "has", "with", "without", "hide", "hidden", "show", "is", "not"}
#: Elements that tell the article from the rest of the page.
OWN = {"h1", "article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Open elements that a start tag closes, up to the nearest of the elements after it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


def furniture(attrs: list[tuple[str, str | None]]) -> str:
    """``readers``, ``page`` or nothing, by the names in an element's class, id and role."""
    found = ""
    for name in " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split():
        words = re.findall("[a-z]+", name)
        if len(words) > 1 and words[0] in LAYOUT:
            continue
        if not READERS.isdisjoint(words):
            return "readers"
        if not FURNITURE.isdisjoint(words):
            found = "page"
    return found


class BlockTree(HTMLParser):
    """Collects a page's text blocks and the tree of block elements that holds them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.end, self.furniture = [-1], [""], [0], [""]  # of each block element, in page order
        self.open: list[tuple[str, int, int]] = []  # tag; its number, or -1 for an inline element; links around it
        self.depths: dict[str, list[int]] = defaultdict(list)  # where in open each tag is
        self.open_blocks: list[int] = []  # where in open the block elements are
        self.dropped = 0  # how deep in open the outermost dropped element is, 0 if none
        self.links = 0
        self.text: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[str, int, int]] = []  # text, element, characters in links
        self.here = 0

    def flush(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((text, self.here, min(self.link_chars, len(text))))
            self.text, self.link_chars = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections other than CDATA mean nothing in HTML; browsers read them as comments."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        end = self.parse_bogus_comment(i)
        return end if end > 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if not self.dropped:
                self.text.append(" ")
            return
        if tag in BLOCKS or tag in DROPPED:
            self._close_to({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close_to(*CLOSES[tag])
        # An article's own header holds its heading.
        kept_header = tag == "header" and (self.depths["article"] or self.depths["main"])
        number, links = -1, self.links
        if not self.dropped:
            named = "" if tag in ("html", "body", "main", "article", "header") else furniture(attrs)
            if tag in BLOCKS:
                self.flush()
                number = len(self.tag)
                self.parent.append(self.here)
                self.tag.append(tag)
                self.end.append(0)
                self.furniture.append(named or "page" * (tag == "form"))
                self.here = number
            elif tag in DROPPED and not kept_header or named:
                self.flush()
                self.dropped = len(self.open) + 1
            self.links += tag == "a"
        if number > 0:
            self.open_blocks.append(len(self.open))
        self.depths[tag].append(len(self.open))
        self.open.append((tag, number, links))

    def _close_to(self, tags: set[str], stop: set[str]) -> None:
        for depth in reversed(self.open_blocks):
            if depth < self.dropped or self.open[depth][0] in stop:
                return
            if self.open[depth][0] in tags:
                return self._cut(depth)

    def _cut(self, depth: int) -> None:
        """Close all open elements from ``depth`` on."""
        if depth >= len(self.open):
            return
        for tag, number, _ in reversed(self.open[depth:]):
            self.depths[tag].pop()
            if number > 0:
                self.flush()
                self.end[number] = len(self.tag)
                self.here = self.parent[number]
                self.open_blocks.pop()
        self.links = self.open[depth][2]
        del self.open[depth:]
        if self.dropped > depth:
            self.dropped = 0

    def handle_endtag(self, tag: str) -> None:
        if not self.depths[tag]:
            return
        depth = self.depths[tag][-1]
        # An inline end tag closes nothing outside its block.
        if tag in BLOCKS or tag in DROPPED or not self.open_blocks or depth > self.open_blocks[-1]:
            self._cut(depth)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
            if self.links > 0:
                self.link_chars += len(data)

    def finish(self) -> None:
        self.close()
        self._cut(0)
        self.flush()
        self.end[0] = len(self.tag)

    def sums(self) -> tuple[list[int], list[int]]:
        """Characters of text, and of text in links, inside each element."""
        chars, linked = [0] * len(self.tag), [0] * len(self.tag)
        for text, element, link_chars in self.blocks:
            chars[element] += len(text)
            linked[element] += link_chars
        for i in range(len(self.tag) - 1, 0, -1):  # children come after their parents
            chars[self.parent[i]] += chars[i]
            linked[self.parent[i]] += linked[i]
        return chars, linked

    def _drop(self, unwanted: Callable[[int], bool]) -> None:
        out, i = bytearray(len(self.tag)), 1
        while i < len(self.tag):
            if unwanted(i):
                out[i : self.end[i]] = b"\1" * (self.end[i] - i)
                i = self.end[i]
            else:
                i += 1
        self.blocks = [block for block in self.blocks if not out[block[1]]]

    def drop_furniture(self) -> None:
        """Leave out readers' texts, then elements named as furniture but for those that are the page itself."""
        self._drop(lambda i: self.furniture[i] == "readers")
        chars, _ = self.sums()
        own = [tag in OWN for tag in self.tag]
        for i in range(len(self.tag) - 1, 0, -1):
            own[self.parent[i]] |= own[i]
        most = lambda i: chars[i] == chars[0] or 2 * chars[i] > chars[0] and (own[i] or self.tag[i] == "form")
        self._drop(lambda i: bool(self.furniture[i]) and not most(i))


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line; empty if the page has no text."""
    tree = BlockTree()
    tree.feed(html)
    tree.finish()
    tree.drop_furniture()
    n = len(tree.tag)
    chars, linked = tree.sums()
    points = [0.0] * n
    for text, element, link_chars in tree.blocks:
        if tree.tag[element] in HEADINGS:
            continue
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - link_chars / len(text))
        container = tree.parent[element] if tree.tag[element] in PARAGRAPHS else element
        for share in (1, 0.5, 0.25):
            if container < 0:
                break
            points[container] += worth * share
            container = tree.parent[container]
    density = lambda i: linked[i] / max(1, chars[i])
    score = [p * (1 - density(i)) for i, p in enumerate(points)]
    best = max(range(n), key=score.__getitem__)
    if score[best] <= 0:
        return "\n".join(text for text, _, _ in tree.blocks)
    whole, above = best, best
    while above > 0:
        if tree.tag[above] in ("article", "main"):
            whole = above
        above = tree.parent[above]
    kept = bytearray(n + 1)
    kept[whole : tree.end[whole]] = b"\1" * (tree.end[whole] - whole)
    for i in range(1, n):
        if tree.tag[whole] != "main" and tree.parent[i] == tree.parent[whole] and i != whole and density(i) < 0.5:
            kept[i : tree.end[i]] = b"\1" * (tree.end[i] - i)
    return "\n".join(text for text, element, _ in tree.blocks if kept[element])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, "html", 8 << 20):
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        keep = [n for n in batch.schema.names if n != "html"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(texts, pa.string())], [*keep, "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: its id, url and main ``text``.

    White space inside a block becomes one space and blocks are joined by line breaks.
    NULL or empty html gives an empty text, NULL ids and urls stay, repeated rows are all
    kept, other columns are left out, and an empty table gives no rows.
    """
    rows = pages.select(F.col(id_column), F.col(url), F.coalesce(F.col(html), F.lit("")).alias("html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:2])
    return rows.mapInArrow(_texts, f"{schema}, text string")
