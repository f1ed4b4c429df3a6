"""Extract the visible content of web pages as plain text, preserving its layout."""

import re
import unicodedata
from collections.abc import Generator, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from scoreloom.llm.html_styles import StyleSheet
from scoreloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    parse_html,
    tag_set,
)
from scoreloom.llm.texts import chunked_udf, sanitise_text

# Wider cells are not truncated, but the rest of the column is not padded to match them.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 64
CELL_SEPARATOR = " | "

# Default browser rendering of each element.
_HIDDEN_TAGS = tag_set(
    "script style title template noscript iframe noembed noframes datalist rp audio video canvas "
    "colgroup desc defs metadata"
)
_PARAGRAPH_BREAK_TAGS = (
    HEADINGS | LISTS | tag_set("p pre listing xmp blockquote dl figure table hr")
)
_LINE_BREAK_TAGS = BLOCKS | TABLE_PARTS | tag_set("option textarea")
_PREFORMATTED_TAGS = tag_set("pre listing xmp textarea")
_INDENTED_TAGS = tag_set("blockquote dd")
_INLINE_DISPLAY_VALUES = ("inline", "contents")
_TEXTLESS_INPUTS = tag_set("hidden password checkbox radio file image range color")

_WHITE_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
# Roman numerals in descending order of value.
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# A trampolined rendering step. It yields the sub-steps that must complete before it resumes.
type _Steps[Result] = Generator[_Steps[None], None, Result]


def extract_text(pages_df: DataFrame, html: str | Column = "html") -> DataFrame:
    """Add or replace a `text` column containing each page's visible text.

    Paragraphs and headings are separated by a blank line, list items get markers and indentation,
    and table cells are aligned. Null, empty and fully hidden pages produce an empty string.
    Malformed markup is repaired, and there is no limit on page length or nesting depth. Rows are
    rendered independently, so duplicate rows get identical output and empty input returns no rows.
    """

    def render_batch(markup: pa.Array) -> pa.Array:
        return pa.array(map(render_html, markup.to_pylist()), pa.string())

    return pages_df.withColumn(
        "text", chunked_udf(render_batch, "string")(sanitise_text(html))
    )


def render_html(html: str) -> str:
    """Render one page as plain text.

    The body is always treated as visible, because pages only hide it until a script runs.
    """
    body, css = parse_html(html)
    flow = _TextFlow()
    # Use an explicit stack because nesting can exceed Python's recursion limit.
    stack = [_Renderer(StyleSheet(css)).children(body, _Style(), flow)]
    while stack:
        if substep := next(stack[-1], None):
            stack.append(substep)
        else:
            stack.pop()
    return "\n".join(flow.finish())


@dataclass(frozen=True, slots=True)
class _Style:
    """Style properties that an element inherits from its ancestors."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    markers: bool = True


@dataclass(frozen=True, slots=True)
class _Cell:
    column: int
    span: int
    lines: list[str]


class _TextFlow:
    """A buffer of output lines. Consecutive block breaks collapse like CSS margins."""

    def __init__(self):
        self._lines = []
        self._pieces = []
        self._space_due = False
        self._gap_due = False

    def write(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        if stripped := text.strip(" "):
            if self._pieces and (self._space_due or text[0] == " "):
                self._pieces.append(" ")
            self._pieces.append(stripped)
        if text:
            self._space_due = text[-1] == " "

    def write_verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.new_line()
            if line:
                self._pieces.append(
                    " " + line if self._space_due and self._pieces else line
                )
                self._space_due = False

    def new_line(self) -> None:
        self.add(["".join(self._pieces)])
        self._pieces = []

    def end_block(self, paragraph_break: bool = False) -> None:
        if self._pieces:
            self.new_line()
        self._gap_due |= paragraph_break

    def add(self, lines: list[str]) -> None:
        for line in lines:
            if line and self._gap_due and self._lines and self._lines[-1]:
                self._lines.append("")
            if line or (self._lines and not self._gap_due):
                self._lines.append(line)
                self._gap_due = False

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _Renderer:
    """Renders an element tree as text, applying its style sheet."""

    def __init__(self, styles: StyleSheet):
        self._styles = styles

    def _lines_of(self, element: Element, style: _Style) -> _Steps[list[str]]:
        flow = _TextFlow()
        yield self.children(element, style, flow)
        return flow.finish()

    def _shown(self, parent: Element, style: _Style) -> Iterator[tuple]:
        """Yield (child, style, declared display) for each child that takes part in layout."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if not is_collapsed:
                    yield child if style.visible else " ", style, None
            elif child.tag not in _HIDDEN_TAGS and (
                child.tag == "summary" or not is_collapsed
            ):
                declared = self._styles.declared(child)
                child_style = style
                if "visibility" in declared and declared["visibility"] != "inherit":
                    child_style = replace(
                        child_style,
                        visible=declared["visibility"] not in ("hidden", "collapse"),
                    )
                if child.tag in _PREFORMATTED_TAGS or "white-space" in declared:
                    preserve_whitespace = declared.get("white-space", "pre").startswith(
                        "pre"
                    )
                    child_style = replace(child_style, preformatted=preserve_whitespace)
                if child.tag in LISTS or "list-style" in declared:
                    child_style = replace(
                        child_style, markers=declared.get("list-style") != "none"
                    )
                if declared.get("display") != "none":
                    yield child, child_style, declared.get("display")

    def children(self, parent: Element, style: _Style, flow: _TextFlow) -> _Steps[None]:
        step = -1 if "reversed" in parent.attributes else 1
        displayed = list(self._shown(parent, style))
        default_start = (
            1
            if step > 0
            else sum(getattr(child, "tag", "") == "li" for child, _, _ in displayed)
        )
        ordinal = _parse_int_attribute(parent, "start", default_start)
        for child, child_style, display in displayed:
            if (
                isinstance(child, str)
                or child.tag != "li"
                or display not in (None, "list-item")
            ):
                yield from self._node(child, child_style, display, flow)
                continue
            ordinal = _parse_int_attribute(child, "value", ordinal)
            marker = _list_marker(child, ordinal) if child_style.markers else ""
            flow.end_block()
            lines = yield from self._lines_of(child, replace(child_style, in_list=True))
            flow.add(_indent_lines(lines, marker))
            ordinal += step

    def _node(
        self, node: Element | str, style: _Style, display: str | None, flow: _TextFlow
    ) -> _Steps[None]:
        if isinstance(node, str):
            (flow.write_verbatim if style.preformatted else flow.write)(node)
        elif node.tag == "br":
            flow.new_line()
        elif node.tag == "input":
            if (
                style.visible
                and node.attributes.get("type", "").lower() not in _TEXTLESS_INPUTS
            ):
                flow.write(f" {node.attributes.get('value', '')} ")
        elif (
            node.tag not in _LINE_BREAK_TAGS
            if display is None
            else display.startswith(_INLINE_DISPLAY_VALUES)
        ):
            yield self.children(node, style, flow)
        else:
            paragraph_break = node.tag in _PARAGRAPH_BREAK_TAGS and not (
                style.in_list and node.tag in LISTS
            )
            flow.end_block(paragraph_break)
            if node.tag == "table":
                yield from self._table(node, style, flow)
            elif node.tag in _INDENTED_TAGS:
                lines = yield from self._lines_of(node, style)
                flow.add(_indent_lines(lines, "  "))
            else:
                yield self.children(node, style, flow)
            flow.end_block(paragraph_break)

    def _table(self, table: Element, style: _Style, flow: _TextFlow) -> _Steps[None]:
        """Render a table as a grid, with captions and other content outside cells above it."""

        def flatten_row_groups(
            parent: Element, parent_style: _Style
        ) -> Iterator[tuple]:
            for child, child_style, display in self._shown(parent, parent_style):
                if isinstance(child, Element) and child.tag in ROW_GROUPS:
                    yield from flatten_row_groups(child, child_style)
                else:
                    yield child, child_style, display

        rows, rowspan_ends = [], {}
        for row, row_style, row_display in flatten_row_groups(table, style):
            if isinstance(row, str) or row.tag != "tr":
                yield from self._node(row, row_style, row_display, flow)
                continue
            row_idx, cells, column = len(rows), [], 0
            for cell, cell_style, display in flatten_row_groups(row, row_style):
                if isinstance(cell, str) or cell.tag not in CELLS:
                    yield from self._node(cell, cell_style, display, flow)
                    continue
                while rowspan_ends.get(column, 0) > row_idx:
                    cells.append(_Cell(column, 1, []))
                    column += 1
                span = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
                )
                cells.append(
                    _Cell(column, span, (yield from self._lines_of(cell, cell_style)))
                )
                spanned_columns = range(column, min(column + span, MAX_COLUMN_SPAN))
                rowspan_ends |= dict.fromkeys(
                    spanned_columns, row_idx + _parse_int_attribute(cell, "rowspan", 1)
                )
                column += span
            rows.append(cells)
        flow.end_block()
        flow.add(list(_align_table_rows(rows)))


def _list_marker(item: Element, ordinal: int) -> str:
    """Return a bullet or, in an ordered list, the ordinal formatted by `type`: 4, d, D, iv, IV."""
    if item.parent.tag != "ol":
        return "- "
    marker_type = item.attributes.get("type") or item.parent.attributes.get("type", "1")
    label = ""
    if marker_type in ("a", "A") and ordinal > 0:
        while ordinal:
            ordinal, letter_idx = divmod(ordinal - 1, len(ascii_lowercase))
            label = ascii_lowercase[letter_idx] + label
    elif marker_type in ("i", "I") and 0 < ordinal < 4000:
        for numeral, value in _ROMAN.items():
            count, ordinal = divmod(ordinal, value)
            label += numeral * count
    else:
        label = str(ordinal)
    return f"{label.upper() if marker_type.isupper() else label}. "


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    if attribute not in element.attributes:
        return default
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes[attribute])
    return int(match[1]) if match else default


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    indent = " " * len(marker)
    return [line and (indent if i else marker) + line for i, line in enumerate(lines)]


def _display_width(line: str) -> int:
    """Return the monospace width, counting combining marks as 0 and wide characters as 2."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    cells = [cell for row in rows for cell in row]
    widths = [len(CELL_SEPARATOR)] * max(
        (cell.column + cell.span for cell in cells), default=0
    )
    for cell in sorted(cells, key=lambda cell: cell.span):
        line_widths = [
            width
            for width in map(_display_width, cell.lines)
            if width <= MAX_COLUMN_WIDTH
        ]
        available_width = sum(widths[cell.column : cell.column + cell.span]) - len(
            CELL_SEPARATOR
        )
        widths[cell.column + cell.span - 1] += max(
            max(line_widths, default=0) - available_width, 0
        )
    offsets = [0, *accumulate(widths)]
    for row in rows:
        for line_idx in range(max((len(cell.lines) for cell in row), default=0)):
            padded_cells = []
            for cell in row:
                line = cell.lines[line_idx] if line_idx < len(cell.lines) else ""
                available_width = (
                    offsets[cell.column + cell.span]
                    - offsets[cell.column]
                    - len(CELL_SEPARATOR)
                )
                padded_cells.append(
                    line + " " * (available_width - _display_width(line))
                )
            while padded_cells and not padded_cells[-1].strip(" "):
                padded_cells.pop()
            yield CELL_SEPARATOR.join(padded_cells).rstrip(" ")
            # Stop padding exhausted cells past MAX_COLUMN_SPAN, or tall rows grow quadratically.
            row = [
                c
                for c in row
                if len(c.lines) > line_idx + 1 or c.column < MAX_COLUMN_SPAN
            ]
