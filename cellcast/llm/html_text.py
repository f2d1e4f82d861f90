"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*+)>|<[!?/][^>]*+>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")
_MAY_HIDE = re.compile("hidden|display|visibility", re.IGNORECASE)
_NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
_INTEGER = re.compile(r"\s*(-?\d{1,9})")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag.
_RAW = set("script style textarea title noscript iframe xmp".split())
_INVISIBLE = set("head script style title template noscript iframe datalist object audio video canvas svg".split())
#: What can stand in a head. Any other element, and any text, ends it.
_IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks with an empty line around them, and blocks on lines of their own.
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
_BLOCKS = _SPACED | set(
    "address article aside body caption center dd details div dt fieldset figcaption footer form header html legend li main nav option section summary tr".split()
)
#: What a start tag ends: open elements of these names, up to the nearest of the others.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
#: Columns aren't widened beyond this for a longer line, which then ends its line of the table.
_WIDEST = 60
#: Most columns and rows that a cell can cover.
_MOST_COLUMNS, _MOST_ROWS = 1000, 65534


def _attributes(raw: str) -> dict[str, str]:
    """Attributes of a start tag; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for match in _ATTRIBUTE.finditer(raw):
        found.setdefault(match[1].lower(), match[2] or match[3] or match[4] or "")
    return found


def _number(attributes: dict[str, str], name: str, default: int) -> int:
    found = _INTEGER.match(attributes.get(name, ""))
    return int(found[1]) if found else default


class _Flow:
    """Text of a page or of a table cell."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap = 0  # line ends due before the next text
        self.blank = False  # a blank due before the next text
        self.lead = ""  # list mark before the next text

    def space(self, lines: int) -> None:
        self.gap = max(self.gap, lines)

    def write(self, text: str, exact: bool = False) -> None:
        words = text if exact else " ".join(text.split())
        if not words:
            self.blank |= bool(text)
            return
        if self.gap or not self.parts:
            self.parts.append("\n" * self.gap if self.parts else "")
        elif self.blank or (not exact and text[0].isspace()):
            self.parts.append(" ")
        self.parts += [self.lead, words]
        self.gap, self.lead = 0, ""
        self.blank = not exact and text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts)


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int  # 0: all that follow in its part of the table


def _placed(rows: list[list[_Cell] | None]) -> list[list[tuple[int, _Cell]]]:
    """Rows with the first column of each cell, beside those that cells above still cover. None starts a part of the table."""
    placed = []
    covered: dict[int, int] = {}  # rows still covered, by column
    for row in rows:
        if row is None:
            covered = {}
            continue
        at, cells, below = 0, [], {k: n - 1 for k, n in covered.items() if n > 1}
        for cell in row:
            while at in covered:
                at += 1
            cells.append((at, cell))
            if cell.rows != 1:
                below |= dict.fromkeys(range(at, at + cell.columns), (cell.rows or _MOST_ROWS) - 1)
            at += cell.columns
        placed.append(cells)
        covered = below
    return placed


def _aligned(rows: list[list[_Cell] | None]) -> str:
    """Text of a table with each column at one offset.

    Where a cell is wider than its columns, the row's next cells go on below it.
    """
    placed = _placed(rows)
    widths: dict[int, int] = {}

    def widest(cell: _Cell) -> int:
        return max((len(x) for x in cell.lines if len(x) <= _WIDEST), default=0)

    for at, cell in (c for row in placed for c in row if c[1].columns == 1):
        widths[at] = max(widths.get(at, 0), widest(cell))
    single = sorted(widths)
    for at, cell in (c for row in placed for c in row if c[1].columns > 1):
        within = single[bisect_left(single, at) : bisect_left(single, at + cell.columns)] or [at]
        missing = widest(cell) - sum(widths.get(k, 0) + 2 for k in within) + 2
        widths[within[-1]] = widths.get(within[-1], 0) + max(0, missing)
    known = sorted(widths)
    offsets = [0, *accumulate(widths[k] + 2 for k in known)]

    lines = []
    for row in placed:
        beside: list[list[tuple[int, list[str]]]] = [[]]
        for at, cell in row:
            start, end = (offsets[bisect_left(known, k)] for k in (at, at + cell.columns))
            beside[-1].append((start, cell.lines))
            if max(map(len, cell.lines)) > end - start - 2:
                beside.append([])
        for cells in beside:
            for k in range(max((len(c) for _, c in cells), default=0)):
                line = ""
                for start, c in cells:
                    if k < len(c) and c[k]:
                        line = line.ljust(start) + c[k]
                if line.strip():
                    lines.append(line.rstrip())
    return "\n".join(lines)


class _Page:
    """Open elements of a page, and the text they have given so far."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool, bool]] = []  # name, whether it hides all content, and visibility around it
        self.count: Counter[str] = Counter()  # open elements by name
        self.hidden = 0
        self.visible = True  # what is inside an invisible element can be made visible again
        self.flows = [_Flow()]
        self.tables: list[list[list[_Cell] | None]] = []
        self.spans: list[tuple[int, int]] = []  # columns and rows of open cells
        self.lists: list[int | None] = []  # next number, or None for plain lists
        self.verbatim = 0

    def end_head(self) -> None:
        """Ends the head if it is the innermost open element."""
        if self.open and self.open[-1][0] == "head":
            self.close(len(self.open) - 1)

    def start_row(self) -> None:
        """Starts a row if the innermost table has no open one; what else is open in that table ends."""
        k = len(self.open) - 1
        while self.open[k][0] not in ("tr", "table", "tbody", "thead", "tfoot", "template"):
            k -= 1
        if self.open[k][0] not in ("tr", "template"):
            self.close(k + 1)
            self.start("tr", "")

    def start(self, name: str, raw: str) -> None:
        if name not in _IN_HEAD:
            self.end_head()
        if name in _BLOCKS and self.count["p"]:
            self.end("p")
        if name in _ENDS:
            ended, within = _ENDS[name]
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in within or not any(self.count[x] for x in ended):
                    break
                if self.open[k][0] in ended:
                    self.close(k)
        if name in ("td", "th") and self.tables:
            self.start_row()
        if name == "br":
            self.flows[-1].space(self.flows[-1].gap + 1 if self.flows[-1].gap < 2 else 2)
        if name in _BLOCKS or name == "hr":
            self.flows[-1].space(2 if name in _SPACED and len(self.lists) == 0 else 1)
        if name in _VOID:
            return
        hides, around = name in _INVISIBLE, self.visible
        attributes = _attributes(raw) if name in ("ol", "li", "td", "th") or _MAY_HIDE.search(raw) else {}
        if attributes:
            style = attributes.get("style", "")
            hides |= "hidden" in attributes or _NOT_DISPLAYED.search(style) is not None
            if found := _VISIBILITY.search(style):
                self.visible = found[1].lower() == "visible"
        self.open.append((name, hides, around))
        self.count[name] += 1
        self.hidden += hides
        if name in ("ul", "ol"):
            self.lists.append(_number(attributes, "start", 1) if name == "ol" else None)
        elif name == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                number = _number(attributes, "value", number)
            self.flows[-1].lead = "  " * (len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] = number + 1
        elif name == "pre":
            self.verbatim += 1
        elif name == "table":
            self.tables.append([])
        elif name in ("thead", "tbody", "tfoot") and self.tables:
            self.tables[-1].append(None)
        elif name == "tr" and self.tables:
            self.tables[-1].append([])
        elif name in ("td", "th") and self.tables:
            columns, rows = _number(attributes, "colspan", 1), _number(attributes, "rowspan", 1)
            self.spans.append((min(max(1, columns), _MOST_COLUMNS), min(max(0, rows), _MOST_ROWS)))
            self.flows.append(_Flow())

    def end(self, name: str) -> None:
        for k in range(len(self.open) - 1, -1, -1) if self.count[name] else ():
            if self.open[k][0] == name:
                self.close(k)
                return
            if self.open[k][0] in ("td", "th", "table") and name not in ("tr", "tbody", "thead", "tfoot", "table", "body", "html"):
                return

    def close(self, upto: int) -> None:
        """Ends the open elements from one on."""
        while len(self.open) > upto:
            name, hides, around = self.open.pop()
            self.count[name] -= 1
            if name in ("td", "th") and self.spans and len(self.flows) > 1:
                cell = _Cell(self.flows.pop().text().split("\n"), *self.spans.pop())
                if not self.hidden:
                    self.tables[-1][-1].append(cell)
            elif name == "table":
                if text := _aligned(self.tables.pop()):
                    self.flows[-1].space(2)
                    self.flows[-1].write(text, exact=True)
            elif name in ("ul", "ol"):
                self.lists.pop()
            elif name == "pre":
                self.verbatim -= 1
            self.hidden -= hides
            self.visible = around
            if name in _BLOCKS:
                self.flows[-1].space(2 if name in _SPACED and len(self.lists) == 0 else 1)

    def text(self, raw: str) -> None:
        if self.hidden and raw.strip():
            self.end_head()
        if raw and self.visible and not self.hidden:
            self.flows[-1].write(unescape(raw), exact=self.verbatim > 0 and bool(raw.strip()))


def visible_text(html: str) -> str:
    """Text of a page without markup, hidden elements and comments.

    Blocks stand on lines of their own, paragraphs and headings with an empty line between, list items
    behind a mark or their number, table cells in columns. Missing end tags are implied; markup that is cut off is text.
    """
    page, at = _Page(), 0
    while found := _MARKUP.search(html, at):
        page.text(html[at : found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        if found[1] or found[4]:
            page.end(name)
            continue
        page.start(name, found[3] or found[6] or "")
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            page.text(html[at : end.start() if end else len(html)])
            page.end(name)
            at = end.end() if end else len(html)
    page.text(html[at:])
    page.close(0)
    return page.flows[0].text()


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replaces a column of whole pages by their visible text (see ``visible_text``).

    A null or empty page gives an empty text. All rows and other columns stay as they are; ``text_col`` is
    replaced if it exists.
    """
    rows = pages.drop(text_col) if text_col != html_col else pages
    rows = rows.withColumnRenamed(html_col, text_col)
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(x.as_py() or "") for x in batch[text_col]], pa.string())
            yield pa.RecordBatch.from_arrays([texts if n == text_col else batch[n] for n in names], names)

    return rows.withColumn(text_col, F.col(text_col).cast("string")).mapInArrow(run, rows.schema)
