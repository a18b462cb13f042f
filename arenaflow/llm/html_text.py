"""Visible text of HTML pages, laid out as a browser would show it.

The tags of a page are read in one pass, and whatever is malformed counts as a comment or as
text. The tree builder closes tags that HTML lets authors leave open; the renderer drops what is
not shown and keeps blocks, lists, preformatted text and table columns apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tokens import slices

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = set("head title script style template noscript iframe object datalist audio video canvas".split())
# Parts of drawings and formulas that describe or define something, but are not drawn themselves.
_UNDRAWN = {
    "svg": set("desc metadata defs symbol clippath mask pattern marker".split()),
    "math": {"annotation", "annotation-xml"},
}
# Blocks with an empty line around them, and blocks that only begin a new line.
_SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
_BLOCKS = _SPACED | set(
    "html body div section article aside header footer nav main address form fieldset li dt dd tr caption figcaption "
    "details summary thead tbody tfoot td th legend center".split()
)
# What may stand in a head; any other tag ends it, as does text.
_HEAD = set("base basefont bgsound link meta title style script template noscript noframes".split())
# An opening tag ends these open elements, but none outside the scope given with them.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"})),
}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_NAME = re.compile(r"[^\s/>]*")
_BETWEEN = re.compile(r"[\s/]*")
# A name with or without a value; a quote that is left open takes the rest of the page.
_ATTRIBUTE = re.compile(r"""(.[^\s/>=]*)(?:\s*+=\s*+(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>]*)))?""", re.S)
# Elements that hold text alone, whatever tags it seems to have.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style textarea title iframe xmp noembed noframes".split()}
# Character numbers with more digits than any character has.
_NO_CHARACTER = re.compile(r"&#[0-9]{9,};?")


class _Node:
    __slots__ = ("attrs", "children", "tag")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []


def _characters(text: str) -> str:
    """``text`` with its character references replaced."""
    return unescape(_NO_CHARACTER.sub("\ufffd", text)) if "&" in text else text


class _Tree:
    """Builds nodes; end tags that match nothing are ignored, and open elements end with the page."""

    def __init__(self) -> None:
        self.root = _Node("html", {})
        self._open = [self.root]
        # Open elements by tag, so that a tag that closes nothing doesn't search a deep page.
        self._count: Counter = Counter()

    def read(self, html: str) -> None:
        """Read a page, each character once. A tag or comment without an end takes all that follows."""
        at, size = 0, len(html)
        while at < size:
            tag = html.find("<", at)
            while 0 <= tag and not (html[tag + 1 : tag + 2].isalpha() or html[tag + 1 : tag + 2] in ("/", "!", "?")):
                tag = html.find("<", tag + 1)
            end = size if tag < 0 else tag
            if end > at:
                self.handle_data(_characters(html[at:end]))
            if tag < 0:
                return
            if html[tag + 1].isalpha():
                at = self._start(html, tag + 1)
            else:
                close = "-->" if html.startswith("<!--", tag) else ">"
                end = html.find(close, tag + 2)
                if end < 0:
                    return
                if html[tag + 1] == "/":
                    self.handle_endtag(_NAME.match(html, tag + 2)[0].lower())
                at = end + len(close)

    def _start(self, html: str, at: int) -> int:
        """Read a start tag from its name on, with the text of elements that hold no tags; return where it ends."""
        name = _NAME.match(html, at)
        tag, at, attrs = name[0].lower(), name.end(), {}
        while True:
            at = _BETWEEN.match(html, at).end()
            if at == len(html):
                return at
            if html[at] == ">":
                break
            found = _ATTRIBUTE.match(html, at)
            value = next((v for v in found.groups()[1:] if v is not None), None)
            attrs.setdefault(found[1].lower(), value and _characters(value))
            at = found.end()
        self.handle_starttag(tag, attrs)
        if tag not in _RAW:
            return at + 1
        end = _RAW[tag].search(html, at + 1)
        text = html[at + 1 : end.start() if end else len(html)]
        if text:
            self.handle_data(_characters(text) if tag in ("textarea", "title") else text)
        return end.start() if end else len(html)

    def _end(self, i: int) -> None:
        self._count.subtract(node.tag for node in self._open[i:])
        del self._open[i:]

    def _close(self, tags: set[str], scope: set[str]) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag in scope or not any(self._count[tag] for tag in tags):
                return
            if self._open[i].tag in tags:
                self._end(i)

    def _end_head(self) -> None:
        if self._open[-1].tag == "head":
            self._end(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: dict[str, str | None]) -> None:
        if tag not in _HEAD:
            self._end_head()
        if tag in _BLOCKS:
            self._close({"p"}, {"table", "td", "th", "button"})
        if tag == "select" and self._count["select"]:
            # Selections don't nest: a second tag ends the first.
            self._close_one("select", set())
            return
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        node = _Node(tag, attrs)
        if any(self._count[outer] and tag in tags for outer, tags in _UNDRAWN.items()):
            node.attrs["hidden"] = None
        self._open[-1].children.append(node)
        if tag not in _VOID:
            self._open.append(node)
            self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        scope = {"table"} if tag != "table" else set()
        self._close_one(tag, scope)

    def _close_one(self, tag: str, scope: set[str]) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if not self._count[tag]:
                return
            if self._open[i].tag == tag:
                self._end(i)
                return
            if self._open[i].tag in scope:
                return

    def handle_data(self, data: str) -> None:
        if _SPACE.sub("", data):
            self._end_head()
        self._open[-1].children.append(data)


class _Page:
    """Lines of text so far; gaps are kept back until more text comes."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self._gap, self._space, self._prefix = 0, False, ""

    def gap(self, lines: int) -> None:
        self._gap, self._space = max(self._gap, lines), False

    def bullet(self, mark: str) -> None:
        self.gap(1)
        self._prefix = mark

    def write(self, text: str, exact: bool = False) -> None:
        if not exact:
            flat = _SPACE.sub(" ", text)
            self._space |= flat.startswith(" ")
            text = flat.strip(" ")
            if not text:
                return
        if self.parts:
            self.parts.append("\n" * self._gap if self._gap else " " * self._space)
        self.parts += [self._prefix, text]
        self._gap, self._prefix = 0, ""
        self._space = not exact and flat.endswith(" ")


def _shown(node: _Node) -> bool:
    return not (
        node.tag in _HIDDEN
        or "hidden" in node.attrs
        or _UNSEEN.search(node.attrs.get("style") or "")
    )


def _options(node: _Node) -> list[_Node]:
    """The options that a selection shows: all in a list box, the chosen one in a closed menu."""
    found: list[tuple[_Node, bool, bool]] = []
    waiting = [(c, False, True) for c in reversed(node.children)]
    while waiting:
        item, disabled, shown = waiting.pop()
        if isinstance(item, str):
            continue
        disabled, shown = disabled or "disabled" in item.attrs, shown and _shown(item)
        if item.tag == "option":
            found.append((item, disabled, shown))
        else:
            if item.tag == "optgroup" and item.attrs.get("label"):
                # The name of a group shows in a list box, but can't be chosen.
                found.append((item, True, shown))
            waiting += [(c, disabled, shown) for c in reversed(item.children)]
    if "multiple" in node.attrs or (node.attrs.get("size") or "1").strip() not in ("0", "1"):
        return [item for item, _, shown in found if shown]
    chosen = [item for item, _, _ in found if item.tag == "option" and "selected" in item.attrs]
    return chosen[-1:] or [item for item, disabled, _ in found if not disabled][:1]


def _table(node: _Node, depth: int, limits: tuple[int, int]) -> str:
    """Rows of cells, with columns padded to one width. Text outside the cells comes first.

    A cell keeps its lines, so blocks, lists and tables within it stay apart.
    """
    rows: list[list[list[str]]] = []
    others: list[str] = []
    waiting = [node]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str) or not _shown(item):
            others += [item.strip()] if isinstance(item, str) and item.strip() else []
        elif item.tag == "tr":
            rows.append([_text(c.children, limits, depth).split("\n") for c in item.children if isinstance(c, _Node) and _shown(c)])
            others += [_text([c], limits) for c in item.children if isinstance(c, str)]
        elif item.tag in ("table", "thead", "tbody", "tfoot") and (item is node or item.tag != "table"):
            waiting += item.children[::-1]
        else:
            others.append(_text([item], limits, depth))
    count = max(map(len, rows), default=0)
    widths = [0] * count
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *map(len, cell))
    # Padding a wide column in every row could outgrow the page, so it stays ragged.
    widths = [w if w <= limits[0] else 0 for w in widths]
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            parts = [cell[k] if k < len(cell) else "" for cell in row]
            # Below a row's first line, nothing marks the cells that have ended.
            while k and parts and not parts[-1]:
                parts.pop()
            lines.append(" | ".join(c.ljust(w) for c, w in zip(parts, widths)).rstrip())
    return "\n".join([*(x for x in others if x), *lines]).strip("\n")


def _text(children: list, limits: tuple[int, int], depth: int = 0) -> str:
    page = _Page()
    # An entry is a child to render, or a gap to leave once an element has ended.
    stack: list[tuple] = [(c, False, "") for c in reversed(children)]
    while stack:
        item, exact, mark = stack.pop()
        if isinstance(item, int):
            page.gap(item)
        elif isinstance(item, str):
            page.write(item, exact)
        elif not _shown(item):
            continue
        elif item.tag == "br":
            page.gap(page._gap + 1)
        elif item.tag == "img":
            page.write(item.attrs.get("alt") or "")
        elif item.tag == "select":
            options = _options(item)
            for option in options:
                if len(options) > 1:
                    page.gap(1)
                page.write(f" {option.attrs.get('label') or _text(option.children, limits, depth)} ")
            if len(options) > 1:
                page.gap(1)
        else:
            lines = 2 if item.tag in _SPACED else 1 if item.tag in _BLOCKS or item.tag == "text" else 0
            if lines:
                page.gap(lines)
                stack.append((lines, False, ""))
            if item.tag == "table" and depth < limits[1]:
                if table := _table(item, depth + 1, limits):
                    page.write(table, True)
                continue
            if item.tag == "li":
                page.bullet(mark or "- ")
            exact = exact or item.tag in ("pre", "textarea")
            number, inside = 0, []
            for child in item.children:
                number += isinstance(child, _Node) and child.tag == "li"
                inside.append((child, exact, f"{number}. " if item.tag == "ol" else ""))
            stack += inside[::-1]
    return "".join(page.parts)


def visible_text(html: str | None, widest: int = 40, deepest: int = 40) -> str:
    """The text a reader of the page would see; empty for a null or empty page.

    Table columns wider than ``widest`` characters aren't padded, and tables nested deeper than
    ``deepest`` are shown as plain blocks.
    """
    tree = _Tree()
    tree.read(html or "")
    return _text(tree.root.children, (widest, deepest))


def extract_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text", widest: int = 40, deepest: int = 40
) -> DataFrame:
    """``pages`` with the visible text in place of the HTML. An older column of that name gives way.

    Any text is a page: malformed tags never fail. For the other two see :func:`visible_text`.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept] or [F.lit(0)]).alias("row"), F.col(f"`{html_col}`").alias("html"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [visible_text(page, widest, deepest) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    schema = rows.withColumnRenamed("html", "text").schema
    return rows.mapInArrow(render, schema).select(*[F.col(f"row.`{c}`") for c in kept], F.col("text").alias(text_col))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page, with its id and address."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
