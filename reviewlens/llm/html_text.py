"""Visible text of HTML pages, laid out as a reader would see it.

Tags build a stack of open elements, with the tags that HTML lets authors
leave out put in: a new list item ends the one before, a block ends an open
paragraph, a cell starts its row.  Every element knows whether it is shown.
An element with a layout of its own (list item, table, cell, quote) gathers
its text apart and hands the finished lines to its parent when it ends, so no
step recurses and nesting can be of any depth.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object audio video canvas datalist".split())
# Parts of drawings and formulas that are not displayed; elsewhere these names mean nothing.
UNSEEN_PARTS = frozenset("annotation annotation-xml clippath defs desc marker mask metadata mphantom pattern symbol".split())
# Lines between a block and what stands beside it: 2 leaves one empty line.
GAPS = dict.fromkeys(
    "address article aside body center details dd div dt fieldset figcaption footer form header html legend li main "
    "nav option section summary tr".split(),
    1,
) | dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 2)
OWN_LAYOUT = frozenset("li blockquote dd table tr td th caption".split())
# A start tag ends these elements, looking outwards up to the nearest of the fences.
CELLS, ROWS, GROUPS = {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot"}
TABLE_PARTS = CELLS | ROWS | GROUPS | {"caption"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table", "tr"})),
    "tr": (CELLS | ROWS | {"caption"}, {"table"}),
    **dict.fromkeys(GROUPS, (CELLS | ROWS | GROUPS | {"caption"}, {"table"})),
}
SPACES = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
# A comment, a start tag with its attributes, an end tag, or a declaration.  A quote opens a quoted
# value only right after the equals sign; anywhere else it is a character like any other.
TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|([a-zA-Z][^\s/>]*)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))?+)*+)>|/([a-zA-Z][^\s/>]*)[^>]*>|[!?/][^>]*>)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*+)))?+""")
LAYOUT_ATTRIBUTES = re.compile("hidden|style|colspan|rowspan|start", re.I)
# Their content is not markup; it ends at their own end tag.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])|\\Z", re.I) for tag in "script style textarea title iframe noscript".split()}
STYLE = re.compile(r"(display|visibility)\s*:\s*([a-z-]+)")
WIDEST_CELL = 80
# Open elements beyond which unclosed inline ones stand side by side instead of inside each other.
DEEPEST = 512
LONG_REFERENCE = re.compile(r"&#0*([0-9]{0,8})[0-9]*(?<=[0-9]{9})")


def number(digits: str, most: int) -> int:
    """A number written in decimal digits, ``most`` at most."""
    return most if len(digits) > 18 else min(int(digits), most)


def plain(text: str) -> str:
    """``text`` with its character references replaced, also those of very many digits."""
    return unescape(LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class Flow:
    """Text under way, with the line breaks and the space still owed before the next piece."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap = 0
        self.space = False

    def add(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.gap or " " * self.space)
        self.parts.append(text)
        self.gap, self.space = 0, False

    def add_inline(self, text: str) -> None:
        text = SPACES.sub(" ", text)
        self.space |= text.startswith(" ")
        if text != " " and text:
            self.add(text.strip(" "))
            self.space = text.endswith(" ")

    def apart(self, lines: int) -> None:
        self.gap = max(self.gap, lines)

    def text(self) -> str:
        return "".join(self.parts)


class Element:
    __slots__ = ("tag", "flow", "gone", "shown", "pre", "number", "rows", "span", "depth", "reserved")

    def __init__(self, tag: str, parent: Element | None, attributes: dict[str, str]):
        self.tag = tag
        self.gone = tag in UNSEEN or (parent is not None and parent.gone)
        self.shown = parent is None or parent.shown
        self.pre = tag in ("pre", "textarea") or (parent is not None and parent.pre)
        self.flow = Flow() if parent is None or tag in OWN_LAYOUT else parent.flow
        # A table has rows of texts, a row has its cells with the number of rows they reach over.
        self.rows: list = []
        self.reserved: dict[int, int] = {}  # rows for which cells above still fill a table's column
        self.number = self.span = self.depth = 1
        if attributes:
            style = dict(STYLE.findall(attributes.get("style", "").lower()))
            self.gone |= "hidden" in attributes or style.get("display") == "none"
            if "visibility" in style:
                self.shown = style["visibility"] == "visible"
            if attributes.get("start", "").isdecimal():
                self.number = number(attributes["start"], 2**31 - 1)
            if attributes.get("colspan", "").isdecimal():
                self.span = max(number(attributes["colspan"], 1000), 1)
            if attributes.get("rowspan", "").isdecimal():
                self.depth = number(attributes["rowspan"], 65534) or 65534  # 0 reaches to the end of the group


def place_cells(cells: list[tuple[list[str], int]], reserved: dict[int, int]) -> list[str]:
    """The texts of a table row by column, leaving out the columns that cells of earlier rows fill."""
    row: list[str] = []
    filled = {}
    for texts, depth in cells:
        while reserved.get(len(row)):
            row.append("")
        if depth > 1:
            filled |= dict.fromkeys(range(len(row), len(row) + len(texts)), depth)
        row += texts
    left = {column: rows - 1 for column, rows in (reserved | filled).items() if rows > 1}
    reserved.clear()
    reserved.update(left)
    return row


def align(rows: list[list[str]]) -> str:
    """Table rows as lines with their columns aligned; longer cells than ``WIDEST_CELL`` do not widen a column."""
    split = [[cell.split("\n") for cell in row] for row in rows]
    widths = [
        max((len(line) for cell in column for line in cell if len(line) <= WIDEST_CELL), default=0)
        for column in zip_longest(*split, fillvalue=())
    ]
    return "\n".join(
        "  ".join(line.ljust(width) for line, width in zip(lines, widths)).rstrip(" ")
        for row in split
        for lines in zip_longest(*row, fillvalue="")
    )


def indent(text: str, first: str) -> str:
    """``text`` after ``first``, its later lines indented as far; empty lines stay empty."""
    return text and first + re.sub(r"\n(?!\n)", "\n" + " " * len(first), text)


class Renderer:
    """Reads one page's markup; ``render`` gives its text."""

    def __init__(self):
        self.open = [Element("", None, {})]
        self.tags: Counter[str] = Counter()

    def render(self, html: str) -> str:
        at = 0
        last = html.rfind(">")
        while at <= last and (tag := TAG.search(html, at, last + 1)):
            self.add_text(html[at : tag.start()])
            at = tag.end()
            start, attributes, end = tag.groups()
            if start:
                start = start.lower()
                self.start_tag(start, attributes)
                if attributes.endswith("/") and self._in_graphic() and self.open[-1].tag == start:
                    self._close()  # only there does a slash end an element
                elif start in RAW:
                    stop = RAW[start].search(html, at).start()
                    self.add_text(html[at:stop])
                    at = stop
            elif end:
                self.end_tag(end.lower())
        self.add_text(html[at:])
        while len(self.open) > 1:
            self._close()
        return self.open[0].flow.text().strip("\n")

    def start_tag(self, tag: str, attributes: str = "") -> None:
        if tag in TABLE_PARTS and not self.tags["table"]:
            return
        if tag in IMPLIED_ENDS:
            self._end_implied(*IMPLIED_ENDS[tag])
        elif tag in GAPS and self.tags["p"]:
            self._end_implied({"p"}, OWN_LAYOUT)
        if tag in CELLS and self.open[-1].tag != "tr":
            self._start("tr", {})
        found = {}
        if attributes and LAYOUT_ATTRIBUTES.search(attributes):
            found = {name.lower(): plain(a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)}
        self._start(tag, found)
        if tag in VOID:
            self._close()

    def end_tag(self, tag: str) -> None:
        if tag == "br":
            self.start_tag(tag)
        if not self.tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self._close()
                return
            if self.open[i].tag == "table" or (self.open[i].tag in CELLS and tag not in ("tr", "table", *GROUPS)):
                return

    def add_text(self, data: str) -> None:
        here = self.open[-1]
        if not data or here.gone or not here.shown:
            return
        data = plain(data)
        if here.pre:
            here.flow.add(data)
        else:
            here.flow.add_inline(data)

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if len(self.open) > DEEPEST and self.open[-1].flow is self.open[-2].flow:
            self._close()
        parent = self.open[-1]
        if not parent.gone:
            parent.flow.apart(GAPS.get(tag, 0))
        element = Element(tag, parent, attributes)
        if self._in_graphic():
            element.gone |= tag in UNSEEN_PARTS
            parent.flow.space |= tag == "text"  # each label of a drawing stands apart
        self.open.append(element)
        self.tags[tag] += 1

    def _in_graphic(self) -> bool:
        return bool(self.tags["svg"] or self.tags["math"])

    def _end_implied(self, ended: set[str], fences: set[str]) -> None:
        if not any(self.tags[tag] for tag in ended):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in fences:
                return
            if self.open[i].tag in ended:
                while len(self.open) > i:
                    self._close()
                # A new row or row group ends cells, rows and groups alike.
                if not ended & ROWS:
                    return

    def _close(self) -> None:
        element, parent = self.open.pop(), self.open[-1]
        self.tags[element.tag] -= 1
        if element.gone:
            return
        tag, flow = element.tag, parent.flow
        if tag == "br":
            flow.gap += 1
        if element.flow is not flow:
            text = element.flow.text().strip("\n")
            if tag in CELLS:
                parent.rows.append(([text, *[""] * (element.span - 1)], element.depth))
            elif tag == "tr":
                table = next(e for e in reversed(self.open) if e.tag == "table")
                row = place_cells(element.rows, table.reserved)
                if text:  # stray text between cells
                    row.append(text)
                if any(row):
                    table.rows.append(row)
            elif tag == "table":
                text = "\n".join(filter(None, (text, align(element.rows))))
            elif tag == "li":
                group = next((e for e in reversed(self.open) if e.tag in ("ol", "ul", "menu")), None)
                mark = "- "
                if group and group.tag == "ol":
                    mark, group.number = f"{group.number}. ", group.number + 1
                text = indent(text, mark)
            elif tag in ("blockquote", "dd"):
                text = indent(text, "    ")
            if text and tag not in CELLS and tag != "tr":
                flow.add(text)
        if tag in GROUPS:
            next(e for e in reversed(self.open) if e.tag == "table").reserved.clear()
        flow.apart(GAPS.get(tag, 0))


def html_to_text(html: str) -> str:
    """The visible text of one page."""
    return Renderer().render(html)


def visible_text(html):
    """The visible text of an HTML column, with block spacing, list marks and aligned table cells.

    Null and empty pages, and pages without visible text, give an empty text.
    Text that is not HTML comes back with its white space collapsed.  A very long
    page is rendered whole, in memory that grows with that page; an empty table
    gives no rows.
    """

    @F.arrow_udf("string")
    def column(pages: pa.Array) -> pa.Array:
        return pa.array([html_to_text(page or "") for page in pages.to_pylist()], pa.string())

    return column(html)
