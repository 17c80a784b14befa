"""Extract the visible text of web pages, laid out as in a text-mode browser.

Block elements get their own lines, and paragraphs, headings, lists and tables are separated by a
blank line. List items are bulleted or numbered and indented by nesting depth, and table cells are
aligned in columns. Lines are never wrapped.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listening_enrich.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
)

# Blocks that browsers render with a vertical margin, blocks that they indent, and inline-block
# elements, which are separated from adjacent text by a space.
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = frozenset(["blockquote", "dd"])
_INLINE_BLOCK_TAGS = frozenset("button img input option select textarea".split())

_INDENT = _COLUMN_GAP = "  "

# Cells over the width limit do not widen their column. If a multi-line cell exceeds either limit,
# its table is treated as a page layout table and the cells are stacked vertically.
_MAX_CELL_WIDTH = 80
_MAX_CELL_LINES = 12

# Cap padding and spans to keep the output size proportional to the input.
_MAX_ALIGNED_WIDTH = 400
_MAX_SPAN = 64

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER_PATTERN = re.compile(r"\s*([+-]?[0-9]{1,9})")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Replace the `html` column with a `text` column holding each page's visible text.

    An existing `text` column is overwritten and other columns pass through. All rows are kept,
    including nulls and duplicates. Empty input produces empty output.
    """
    return pages_df.withColumn("text", visible_text("html")).drop("html")


def visible_text(html: Column | str) -> Column:
    """Return a page's full visible text: null for null input, and empty if nothing is visible.

    Excludes the title, scripts and their fallbacks, closed dialogs and details, and anything hidden
    by the `hidden` attribute, an inline style or a simple rule in an earlier stylesheet. Malformed
    markup never raises an error, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def render_pages(pages: pa.Array) -> pa.Array:
        texts = (None if page is None else render(page) for page in pages.to_pylist())
        return pa.array(texts, pa.string())

    return render_pages(F.make_valid_utf8(html))


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    return "\n".join(
        _render_lines(build_tree(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")))
    )


class _LineWriter:
    """Output buffer that defers line breaks, spaces and list markers until text follows them."""

    def __init__(self) -> None:
        self.lines: list[list[str]] = []
        self._breaks, self._space = 0, False
        self._margins: list[str] = []

    def separate(self, num_breaks: int) -> None:
        self._breaks, self._space = max(self._breaks, num_breaks), True

    def line_break(self) -> None:
        self._breaks += 1

    @contextmanager
    def indented(self, marker: str) -> Iterator[None]:
        """Prefix the block's first line with `marker` and indent the rest by the same width."""
        self._margins.append(marker)
        yield
        self._margins.pop()

    def write(self, text: str) -> None:
        """Append text, collapsing whitespace runs to one space and trimming both ends of a line."""
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write_exactly(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_exactly(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            if not line:
                continue
            if self._breaks or not self.lines:
                self.lines += [[]] * (self._breaks - 1 if self.lines else 0) + [
                    self._margins
                ]
                self._margins = [" " * len(marker) for marker in self._margins]
            elif self._space:
                self.lines[-1].append(" ")
            self.lines[-1].append(line)
            self._breaks, self._space = 0, False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_lines(element: Element) -> list[str]:
    writer = _LineWriter()
    _lay_out_children(element, element.children, writer, None)
    return [
        "".join(line).replace("\N{NO-BREAK SPACE}", " ").rstrip(" ")
        for line in writer.lines
    ]


def _lay_out_children(
    parent: Element,
    children: list[Element | str],
    writer: _LineWriter,
    markers: Iterator[str] | None,
) -> None:
    """Write `children` to `writer`. `markers` comes from the innermost enclosing list, if any."""
    for child in children:
        if isinstance(child, str):
            (writer.write_exactly if parent.preformatted else writer.write)(child)
        elif child.tag == "br":
            writer.line_break()
        elif child.is_block or child.tag in _INLINE_BLOCK_TAGS or child.tag == "li":
            is_sublist = child.tag in LIST_TAGS and markers is not None
            num_breaks = child.is_block * (
                2 if child.tag in _MARGIN_TAGS and not is_sublist else 1
            )
            writer.separate(num_breaks)
            _lay_out(child, writer, markers)
            writer.separate(num_breaks)
        else:
            _lay_out(child, writer, markers)


def _lay_out(
    element: Element, writer: _LineWriter, markers: Iterator[str] | None
) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [child for child in children if _tag_name(child) == "summary"][:1]
    elif (
        element.tag in ("pre", "textarea") and children and isinstance(children[0], str)
    ):
        children = [children[0].removeprefix("\n"), *children[1:]]

    if element.tag == "table":
        _lay_out_table(element, writer)
    elif element.tag in LIST_TAGS:
        _lay_out_children(element, children, writer, _list_markers(element))
    elif element.is_block and (element.tag == "li" or element.tag in _INDENTED_TAGS):
        with writer.indented(
            next(markers or repeat("* ")) if element.tag == "li" else _INDENT
        ):
            _lay_out_children(element, children, writer, markers)
    else:
        _lay_out_children(element, children, writer, markers)


def _list_markers(list_element: Element) -> Iterator[str]:
    if list_element.tag != "ol":
        return repeat("* ")
    step = -1 if "reversed" in list_element.attributes else 1
    num_items = sum(_tag_name(child) == "li" for child in list_element.children)
    return (
        f"{n}. "
        for n in count(
            _parse_int_attribute(list_element, "start", 1 if step > 0 else num_items),
            step,
        )
    )


def _lay_out_table(table: Element, writer: _LineWriter) -> None:
    """Write the caption and other non-cell content, then the header, body and footer rows."""
    rows, non_cell_nodes = [], []
    for section in sorted(
        table.children,
        key=lambda c: (_tag_name(c) == "tfoot") - (_tag_name(c) == "thead"),
    ):
        for row in (
            section.children if _tag_name(section) in ROW_GROUP_TAGS else [section]
        ):
            row_nodes = row.children if _tag_name(row) == "tr" else [row]
            rows.append([cell for cell in row_nodes if _tag_name(cell) in CELL_TAGS])
            non_cell_nodes += (
                node for node in row_nodes if _tag_name(node) not in CELL_TAGS
            )
    _lay_out_children(table, non_cell_nodes, writer, None)

    grid = list(_assign_cell_columns(filter(None, rows)))
    cells = [cell for row in grid for cell in row]
    if any(map(_is_oversized_cell, cells)):
        blocks = [cell.lines for cell in cells]
        num_breaks = 2
    else:
        column_starts = _column_starts(cells)
        blocks = [_render_aligned_row(row, column_starts) for row in grid]
        num_breaks = 1
    for lines in blocks:
        writer.separate(num_breaks)
        writer.write_exactly("\n".join(lines))


def _assign_cell_columns(rows: Iterator[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan from an earlier row."""
    occupied_until_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while occupied_until_row.get(column, 0) > row_index:
                column += 1
            colspan = _parse_cell_span(cell, "colspan")
            rowspan = _parse_cell_span(cell, "rowspan")
            occupied_until_row.update(
                dict.fromkeys(range(column, column + colspan), row_index + rowspan)
            )
            cells.append(_Cell(column, colspan, _render_lines(cell)))
            column += colspan
        yield cells


def _is_oversized_cell(cell: _Cell) -> bool:
    if len(cell.lines) < 2:
        return False
    return (
        len(cell.lines) > _MAX_CELL_LINES or max(map(len, cell.lines)) > _MAX_CELL_WIDTH
    )


def _column_starts(cells: list[_Cell]) -> list[int]:
    """Compute each column's start offset so that cells end before the next column begins."""
    spans_by_end = defaultdict(list)
    for cell in cells:
        width = max(map(_display_width, cell.lines), default=0)
        padded_width = width + len(_COLUMN_GAP) if 0 < width <= _MAX_CELL_WIDTH else 0
        spans_by_end[cell.column + cell.span].append((cell.column, padded_width))
    starts = [0]
    for column in range(1, max(spans_by_end, default=0)):
        min_start = max(
            (
                starts[first] + padded_width
                for first, padded_width in spans_by_end[column]
            ),
            default=0,
        )
        starts.append(min(max(min_start, starts[-1]), _MAX_ALIGNED_WIDTH))
    return starts


def _render_aligned_row(row: list[_Cell], column_starts: list[int]) -> list[str]:
    lines = []
    for line_index in range(max(len(cell.lines) for cell in row)):
        parts, width = [], 0
        for cell in row:
            if line_index < len(cell.lines) and cell.lines[line_index]:
                padding = max(
                    column_starts[cell.column] - width, len(_COLUMN_GAP) if parts else 0
                )
                parts += [" " * padding, cell.lines[line_index]]
                width += padding + _display_width(cell.lines[line_index])
        lines.append("".join(parts))
    return lines


def _display_width(text: str) -> int:
    """Return the display width of `text`. Wide characters count as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("F", "W")) for char in base_chars
    )


def _parse_cell_span(cell: Element, attribute: str) -> int:
    return min(max(_parse_int_attribute(cell, attribute, 1), 1), _MAX_SPAN)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _tag_name(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag
