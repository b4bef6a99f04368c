"""Visible text of HTML pages, laid out as a reader sees it.

A tree is built with the end tags that HTML implies, hidden parts are left out, and the rest is rendered:
blocks on lines of their own, paragraphs set apart, lists with marks, table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphkit.session import ship_package

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: A column is padded to its longest line, but to no more than so many characters.
MOST_PADDED = 80
HIDDEN = set("head script style template noscript title iframe object audio video canvas desc metadata defs datalist".split())
#: What may stand in a page's head; anything else ends it.
IN_HEAD = set("title meta link base style script noscript template".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = APART | set("html body div section article aside header footer nav main address form fieldset li dt dd tr caption "
                     "thead tbody tfoot details summary figcaption legend".split())
#: Tags whose start ends an open element of the kinds named first, unless one of the second kinds is nearer.
IMPLIED = {tag: (set(kinds.split()), set(until.split())) for tag, kinds, until in (
    ("li", "li", "ul ol"), ("dt", "dt dd", "dl"), ("dd", "dt dd", "dl"), ("td", "td th", "tr table"), ("th", "td th", "tr table"),
    ("tr", "tr", "table"), ("thead", "thead tbody tfoot", "table"), ("tbody", "thead tbody tfoot", "table"), ("tfoot", "thead tbody tfoot", "table"),
    ("option", "option", "select"), ("optgroup", "option optgroup", "select"))}
#: Elements that an end tag of something outside them does not close.
WALLS = {"table", "td", "th"}
CELLS, ROWS = {"td", "th"}, {"tr", "thead", "tbody", "tfoot"}
#: Tags whose start ends an open paragraph, unless one of the second kinds is nearer.
ENDS_PARAGRAPH, PARAGRAPH_WALLS = BLOCKS - CELLS - {"li"}, WALLS | {"li", "div"}
#: Parts of a line that stand apart from the text around them.
BOXES = CELLS | {"button", "textarea", "select"}


class Element:
    __slots__ = ("tag", "attrs", "children", "rows")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs, self.children, self.rows = tag, attrs, [], ""

    def visible(self) -> bool:
        if self.tag in HIDDEN or "hidden" in self.attrs or self.tag == "dialog" and "open" not in self.attrs:
            return False
        style = self.attrs.get("style")
        return not style or not re.search("display:none|visibility:hidden", re.sub(r"\s", "", style).lower())


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open, self.tables = [self.root], []
        self.count = Counter()

    def _close(self, kinds: set[str], until: set[str]) -> None:
        if not any(map(self.count.get, kinds)):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in kinds:
                for element in self.open[depth:]:
                    self.count[element.tag] -= 1
                del self.open[depth:]
                return
            if self.open[depth].tag in until:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            self._close({"head"}, set())
            self.root.attrs = dict(attrs) | self.root.attrs
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close({"head"}, set())
        if tag in ENDS_PARAGRAPH and self.count["p"]:
            self._close({"p"}, PARAGRAPH_WALLS)
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        element = Element(tag, dict(attrs))
        if tag == "form" and (self.open[-1].tag == "table" or self.open[-1].tag in ROWS):
            return  # rows inside such a form belong to the table
        self.open[-1].children.append(element)
        if tag == "table":
            self.tables.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, WALLS - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close({"head"}, set())
        self.open[-1].children.append(data)


class Layout:
    """Collects lines.  Spaces collapse within a line; ``gap`` is the number of line ends that are due."""

    def __init__(self):
        self.parts, self.gap, self.space, self.lists = [], 0, False, 0

    def text(self, data: str) -> None:
        words = data.split()
        if not words:
            self.space |= bool(data)
            return
        self._due(self.space or data[0].isspace())
        self.parts.append(" ".join(words))
        self.space = data[-1].isspace()

    def mark(self, sign: str) -> None:
        """Begins a list item, indented by the lists around it."""
        self._due(False)
        self.parts.append("  " * (self.lists - 1) + sign)

    def lines(self, data: str) -> None:
        """Text whose line ends and spaces stay as they are."""
        if data.strip():
            self._due(False)
            self.parts.append(data)

    def _due(self, space: bool) -> None:
        if self.parts:
            self.parts.append("\n" * self.gap or " " * space)
        self.gap, self.space = 0, False

    def ends(self, n: int) -> None:
        self.gap = max(self.gap, n)

    def result(self) -> str:
        return "".join(self.parts)


def _number(value: str | None, default: int = 1) -> int:
    """The whole number at the start of an attribute."""
    found = re.match(r"\s*(-?\d{1,9})", value or "")
    return int(found[1]) if found else default


def _grid(table: Element) -> list[list[tuple[int, int, list[str]]]]:
    """Per row its cells: first column, columns spanned, lines of text.  Cells keep clear of those that reach
    down from rows above."""
    rows, stack, taken = [], [table], {}
    while stack:
        element = stack.pop()
        if element.tag != "tr":
            inner = [c for c in element.children if isinstance(c, Element) and c.visible() and c.tag in ROWS]
            stack.extend(reversed(inner))
            continue
        row, column = [], 0
        for cell in element.children:
            if isinstance(cell, Element) and cell.tag in CELLS and cell.visible():
                while taken.get(column, 0) > len(rows):
                    column += 1
                wide, high = (min(max(_number(cell.attrs.get(a)), 1), 1000) for a in ("colspan", "rowspan"))
                if high > 1:
                    taken.update(dict.fromkeys(range(column, column + wide), len(rows) + high))
                row.append((column, wide, render(cell).split("\n")))
                column += wide
        rows.append(row)
    return rows


def _table(table: Element) -> str:
    """The rows with each cell as a block of lines, columns side by side."""
    rows = _grid(table)
    widths = dict.fromkeys(sorted({column for row in rows for column, _, _ in row}), 0)
    for column, wide, lines in sorted((cell for row in rows for cell in row), key=itemgetter(1)):  # single columns first
        inside = [column] if wide == 1 else [c for c in range(column, column + wide) if c in widths]
        missing = min(max(map(len, lines)), MOST_PADDED) - sum(widths[c] + 2 for c in inside) + 2
        widths[inside[-1]] += max(missing, 0)
    starts, at = {}, 0
    for column, width in widths.items():
        starts[column] = at
        at += width + 2
    out = []
    for row in rows:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for column, _, lines in row:
                if k < len(lines) and lines[k]:
                    line = line.ljust(starts[column] if not line else max(starts[column], len(line) + 2)) + lines[k]
            out.append(line)
        while out and not out[-1]:
            out.pop()
    return "\n".join(out)


def _shown(select: Element) -> list:
    """Of a select box, the text of the option that is chosen, else of the first."""
    options, stack = [], [select]
    while stack:
        node = stack.pop()
        if isinstance(node, Element) and node.visible():
            if node.tag == "option":
                options.append(node)
            else:
                stack.extend(reversed(node.children))
    chosen = [o for o in options if "selected" in o.attrs]
    return (chosen[-1:] or options[:1])


def _loose(table: Element) -> list:
    """What stands in a table outside its cells, such as its caption; browsers show it before the rows."""
    found, stack = [], [table]
    while stack:
        node = stack.pop()
        if isinstance(node, str) or node is not table and node.tag not in ROWS | CELLS:
            found.append(node)
        elif node is table or node.tag in ROWS and node.visible():
            stack.extend(reversed(node.children))
    return found


def render(root: Element) -> str:
    """The visible text below ``root``, whose tables have their ``rows``.  Keeps its own stack, as pages may
    nest deeper than Python calls."""
    out, stack = Layout(), [("in", root.children, None)]
    while stack:
        what, value, number = stack.pop()
        if what == "in":
            count = number
            steps = []
            for child in value:
                if count is not None and isinstance(child, Element) and child.tag == "li" and child.visible():
                    count = _number(child.attrs.get("value"), count)
                    steps.append(("one", child, count))
                    count += 1
                else:
                    steps.append(("one", child, None))
            stack.extend(reversed(steps))
        elif what == "end":
            out.ends(value)
            out.lists -= number or 0
        elif what == "pre":
            out.lines(value)
        elif isinstance(value, str):
            out.text(value)
        elif value.tag == "br":
            out.gap = min(out.gap + 1, 2)
        elif value.visible():
            is_list = value.tag in ("ul", "ol")
            ends = 1 if is_list and out.lists else 2 if value.tag in APART else 1 if value.tag in BLOCKS else 0
            out.ends(ends)
            out.lists += is_list
            out.space |= value.tag in BOXES
            stack.append(("end", ends, int(is_list)))
            if value.tag == "li":
                out.mark("- " if number is None else f"{number}. ")
            if value.tag == "pre":
                stack.append(("pre", _plain(value), None))
            elif value.tag == "table":
                stack.append(("pre", value.rows, None))
                stack.append(("end", 1, None))
                stack.append(("in", _loose(value), None))
            elif value.tag == "select":
                stack.append(("in", _shown(value), None))
            elif value.tag == "img":
                out.text(value.attrs.get("alt") or "")
            else:
                stack.append(("in", value.children, _number(value.attrs.get("start")) if value.tag == "ol" else None))
    return out.result()


def _plain(element: Element) -> str:
    parts, stack = [], [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append("\n")
        elif node.visible():
            stack.extend(reversed(node.children))
    return "".join(parts).strip("\n")


def visible_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    for table in reversed(builder.tables):  # those inside others first
        table.rows = _table(table)
    return render(builder.root) if builder.root.visible() else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every row of ``pages`` (``page_id``, ``html``): all text that a reader sees.

    Null and empty pages give an empty text, malformed ones what a tolerant reading finds.  Each page is
    rendered whole and on its own; repeated rows give repeated results.  Select boxes show their chosen or first
    option.  What a ``details`` element holds counts as seen, open or not.
    """
    ship_package(pages.sparkSession)
    rendered = F.pandas_udf(lambda pages: pd.Series([visible_text(p) for p in pages], dtype=object), "string")
    return pages.select("page_id", rendered(F.col("html").cast("string")).alias("text"))
