"""Visible text of web pages, laid out as a browser would show it.

A tree builder with implied end tags reads the page once. Blocks start new lines
and paragraphs keep a blank line between them. List items, table cells and
preformatted text are laid out on their own when they close: items get their
marks and indentation, and cells are aligned in columns. Everything visible is
kept, menus and notices included. The time to read a page grows with its length,
however broken its markup is.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose contents are no markup, and those that show nothing.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style title template noscript iframe noembed noframes datalist object audio "
                   "video canvas".split())
# In drawings and formulas, elements that describe or define what is shown elsewhere.
UNDRAWN = frozenset("desc defs metadata symbol clippath mask pattern marker annotation annotation-xml".split())
# An open head ends before any other start tag, and before text.
IN_HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
# Blocks with the number of line breaks around them.
BLOCKS = dict.fromkeys("html body address article aside center details dialog dd div dt fieldset figcaption figure "
                       "footer form header hgroup legend li main nav option section summary table tbody tfoot thead "
                       "tr caption optgroup select".split(), 1) | dict.fromkeys(
                           "p h1 h2 h3 h4 h5 h6 blockquote dl ol ul menu pre".split(), 2)

# A start tag closes these open elements, unless one of the limits is nearer.
_PARAGRAPH_ENDS = frozenset(BLOCKS) - frozenset("html body option optgroup li dd dt tr tbody thead tfoot caption".split())
CLOSES = {tag: (frozenset(["p"]), frozenset("button td th li table".split())) for tag in _PARAGRAPH_ENDS} | {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "tbody": (frozenset("tbody thead tfoot caption".split()), frozenset(["table"])),
    "thead": (frozenset("tbody thead tfoot caption".split()), frozenset(["table"])),
    "tfoot": (frozenset("tbody thead tfoot caption".split()), frozenset(["table"])),
    "body": (frozenset(["head"]), frozenset()),
}

# A quote mark encloses a value only right after the equals sign; elsewhere it is an ordinary character.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*))""", re.S)
ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+""")
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*)))?""")
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
SPACE = re.compile(r"[ \t\n\r\f]+")

# Columns are as wide as their cells, but for cells beyond this width, which stand as they
# are. No column is aligned that would begin further right than a line may be long.
WIDEST_COLUMN = 40
LONGEST_LINE = 1000
MOST_COLUMNS = 1000  # that one cell may span

# Items, cells and preformatted text nested deeper than this are laid out as plain blocks.
DEEPEST_LAYOUT = 32

LINE_BREAK = (0, "")


class Element:
    __slots__ = ("tag", "hidden", "drawn", "parts", "depth", "table", "span", "rows", "items")

    def __init__(self, tag: str, hidden: bool, drawn: bool, parts: list, depth: int):
        self.tag, self.hidden = tag, hidden
        self.drawn = drawn  # whether its contents belong to a drawing or formula
        self.parts = parts  # inline texts, and blocks as (line breaks around, text); often shared with the parent
        self.depth = depth  # number of layouts it is in
        self.table: Element | None = None  # that a cell belongs to
        self.span = 1
        self.rows: list[list[tuple[str, int]]] = []
        self.items = 0


class OpenElements(list):
    """The elements that are open, and where those of each tag are."""

    def __init__(self):
        super().__init__([Element("#page", False, False, [], 0)])
        self.places: dict[str, list[int]] = {}

    def push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self))
        self.append(element)

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, or 0."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close(self, place: int) -> None:
        """Close all elements from this place on."""
        while len(self) > place:
            element = self.pop()
            self.places[element.tag].pop()
            if not element.hidden:
                self._finish(element, self[-1])

    def _finish(self, element: Element, parent: Element) -> None:
        tag, breaks = element.tag, BLOCKS.get(element.tag, 0)
        if element.table is not None:
            rows = element.table.rows
            if not rows:
                rows.append([])
            rows[-1].append((SPACE.sub(" ", lay_out(element.parts)), element.span))
        elif element.parts is parent.parts:
            if tag == "table" and any(element.rows):
                parent.parts.append((breaks, align([row for row in element.rows if row])))
            elif breaks:
                parent.parts.append((breaks, ""))
        elif tag == "pre":
            parent.parts.append((breaks, preformatted(element.parts)))
        else:
            text, mark = lay_out(element.parts), "- "
            if text:
                if at := self.last(("ol", "ul", "menu")):
                    self[at].items += 1
                    mark = f"{self[at].items}. " if self[at].tag == "ol" else mark
                text = mark + re.sub(r"\n(?=[^\n])", "\n" + " " * len(mark), text)
            parent.parts.append((breaks, text))


def attribute_values(attributes: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values))  # of a repeated attribute the first one counts
    return found


def spanned_columns(attributes: str) -> int:
    """Number of columns that a cell takes."""
    if "colspan" not in attributes.lower():
        return 1
    number = re.match(r"\s*\+?([0-9]{1,9})", attribute_values(attributes).get("colspan", ""))
    return min(max(int(number[1]), 1), MOST_COLUMNS) if number else 1


def invisible(attributes: str) -> bool:
    """Whether an element's own attributes hide it: ``hidden``, or its style's display or visibility."""
    if "hidden" not in (lower := attributes.lower()) and "style" not in lower:
        return False
    found = attribute_values(attributes)
    style: dict[str, tuple[bool, str]] = {}
    for declaration in COMMENT.sub("", html.unescape(found.get("style", "")).lower()).split(";"):
        name, _, value = declaration.partition(":")
        value, mark, _ = value.partition("!")
        if bool(mark) >= style.get(name.strip(), (False, ""))[0]:
            style[name.strip()] = (bool(mark), value.strip())
    return ("hidden" in found or style.get("display", (False, ""))[1] == "none"
            or style.get("visibility", (False, ""))[1] == "hidden")


def lay_out(parts: list) -> str:
    """Join inline texts into lines, and blocks with the larger of their spacings."""
    out, line, due = [], [], 0

    def put(text: str, breaks: int) -> None:
        if out:
            out.append("\n" * max(due, breaks, 1))
        out.append(text)

    for part in [*parts, (1, "")]:
        if isinstance(part, str):
            line.append(part)
            continue
        text = SPACE.sub(" ", "".join(line)).strip(" ")
        line = []
        breaks, block = part
        if text:
            put(text, 1)
            due = 1
        if block:
            put(block, breaks)
            due = breaks
        elif breaks:
            due = max(due, breaks)
    return "".join(out)


def preformatted(parts: list) -> str:
    """Join texts as they are; blocks begin and end on lines of their own."""
    out: list[str] = []
    for part in parts:
        if isinstance(part, str):
            out.append(part)
        elif part == LINE_BREAK or out and not out[-1].endswith("\n"):
            out.append("\n")
        if not isinstance(part, str) and part[1]:
            out += [part[1], "\n"]
    return "".join(out).strip("\n")


def align(rows: list[list[tuple[str, int]]]) -> str:
    """Rows of cells and the columns they span as lines, in which equal columns begin at equal places."""
    ends: dict[int, list[tuple[int, int]]] = {}  # column after a cell: its first column and its width
    for row in rows:
        column = 0
        for cell, span in row:
            ends.setdefault(column + span, []).append((column, len(cell) if len(cell) <= WIDEST_COLUMN else 0))
            column += span
    begins, place = {0: 0}, 0
    for column in sorted(ends):
        place = begins[column] = max(place, *(begins[first] + width + 2 for first, width in ends[column]))
    lines = []
    for row in rows:
        line, length, column = [], 0, 0
        for cell, span in row:
            if column:
                gap = max(2, begins[column] - length) if begins[column] <= LONGEST_LINE else 2
                line.append(" " * gap)
                length += gap
            line.append(cell)
            length += len(cell)
            column += span
        lines.append("".join(line).rstrip())
    return "\n".join(lines)


def visible_text(page: str | None) -> str:
    """All visible text of a page; empty for a missing one. Broken markup is read as far as it goes.

    A tag whose quoted value never ends is closed by the next ``>``; without one, the rest of the page is text.
    """
    page = page or ""
    stack = OpenElements()
    at, quotes = 0, True
    while True:
        found = MARKUP.search(page, at)
        tag_end = found.end() if found else len(page)
        attributes = ""
        if found and found[2]:
            if quotes:
                tag_end = ATTRIBUTES.match(page, found.end()).end()
                quotes = tag_end < len(page)
            if not quotes:
                tag_end = page.find(">", found.end())
            if tag_end < 0:
                found = None
            else:
                attributes = page[found.end():tag_end]
                tag_end += 1
        text = page[at:found.start() if found else len(page)]
        if stack[-1].tag == "head" and text.strip():
            stack.close(len(stack) - 1)
        if text and not stack[-1].hidden:
            stack[-1].parts.append(html.unescape(text) if "&" in text else text)
        if not found:
            break
        at = tag_end
        end, tag = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            if place := stack.last((tag,)):
                stack.close(place)
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.close(len(stack) - 1)
        if tag in CLOSES:
            closed, limits = CLOSES[tag]
            place = stack.last(closed)
            if place > stack.last(limits):
                stack.close(place)
        parent = stack[-1]
        drawn = parent.drawn or tag in ("svg", "math")
        hidden = (parent.hidden or tag in HIDDEN or drawn and tag in UNDRAWN
                  or bool(attributes and invisible(attributes)))
        if drawn and tag == "text" and not hidden:
            parent.parts.append(" ")  # each text of a drawing has a place of its own
        if drawn and attributes.endswith("/"):
            continue
        if tag in VOID:
            if tag in ("br", "hr") and not hidden:
                parent.parts.append(LINE_BREAK if tag == "br" else (1, ""))
            continue
        element = Element(tag, hidden, drawn and tag != "foreignobject", parent.parts, parent.depth)
        if not hidden:
            table = stack.last(("table",)) if tag in ("tr", "td", "th") else 0
            if tag == "tr" and table:
                stack[table].rows.append([])
            if (tag in ("li", "pre") or tag != "tr" and table) and parent.depth < DEEPEST_LAYOUT:
                element.parts, element.depth = [], parent.depth + 1
                if table:
                    element.table, element.span = stack[table], spanned_columns(attributes)
            elif tag in BLOCKS:
                parent.parts.append((BLOCKS[tag], ""))
            elif table:
                parent.parts.append((1, ""))
        stack.push(element)
        if tag in RAW:
            last = re.compile(rf"</{re.escape(tag)}", re.I).search(page, at)
            raw = page[at:last.start() if last else len(page)]
            if not hidden:
                element.parts.append(html.unescape(raw))
            at = last.start() if last else len(page)
    stack.close(1)
    return lay_out(stack[0].parts)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every page.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; further columns are
    ignored. A missing or empty page has an empty text, repeated rows are
    rendered each, and an empty table gives an empty result.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = pd.Series([visible_text(p) for p in batch.html], index=batch.index, dtype=object)
            yield batch[["page_id", "url"]].assign(text=texts)

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(
        render, "page_id long, url string, text string")


def visible_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of all ``pages``."""
    return extract_text(read_table(spark, root, "pages"))
