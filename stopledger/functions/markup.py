"""A tag scanner that extracts tables or dropdowns from an HTML page.

This runs in Python because nested tables require a stack and decoding requires the full HTML entity table. It has no
stop-specific logic: table selection and field extraction are column expressions in ``page_tables``.
"""

import re
from collections.abc import Iterator
from html import unescape

from stopledger.functions.text import WHITESPACE

CELL_TYPE = "struct<is_header: boolean, text: string, items: array<string>, place: int>"
TABLES_TYPE = (
    "array<struct<classes: array<string>, width: string, after_marker: boolean, row_places: array<int>, "
    f"rows: array<array<{CELL_TYPE}>>>>"
)
DROPDOWNS_TYPE = "array<struct<name: string, options: array<string>>>"

# Tags that wrap individual items, such as bus services, within a cell.
ITEM_TAGS = ("span", "a", "div")

_ITEM_END_TAGS = tuple(f"/{tag}" for tag in ITEM_TAGS)
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script(?=[\s/>]) (?:[^<]++|<(?!/script[\s/>]))*+
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"(?<=&#)0*(\d{1,8})\d*", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def scan_tables(html: str, marker: str) -> list[tuple]:
    """Parse the page's tables in start-tag order, matching the ``TABLES_TYPE`` schema.

    Rows, cells and text belong to their innermost table. A missing end tag is implied by the next cell, row or
    table end. ``after_marker`` indicates whether the page text before the table contains ``marker``. ``row_places``
    and ``place`` hold the page-wide index of each row's and cell's start tag.
    """
    tables, table_stack = [], []
    rows = row_positions = row = cell = None
    text_buffer, after_marker = "", False
    for position, (tag, attributes, text) in enumerate(_iter_tags(html)):
        if tag == "table":
            table_stack.append((rows, row_positions, row, cell))
            rows, row_positions, row, cell = [], [], None, None
            classes = _get_attribute(attributes, "class").split()
            width = _get_attribute(attributes, "width")
            tables.append((classes, width, after_marker, row_positions, rows))
        elif rows is None:
            pass
        elif tag in ("td", "th"):
            if row is None:
                rows.append(row := [])
                row_positions.append(position)
            row.append(cell := _Cell(tag == "th", position))
        elif tag in ("/td", "/th"):
            cell = None
        elif tag == "tr":
            rows.append(row := [])
            row_positions.append(position)
            cell = None
        elif tag == "/tr":
            row = cell = None
        elif tag == "/table":
            rows, row_positions, row, cell = table_stack.pop()
        elif cell and tag in ITEM_TAGS:
            cell.open_item(tag)
        elif cell and tag in _ITEM_END_TAGS:
            cell.close_item(tag[1:])
        if text:
            text = _decode_entities(text)
            if cell:
                cell.texts.append(text)
            if not after_marker:
                text_buffer = text_buffer[-len(marker) :] + text
                after_marker = marker in text_buffer
    return [
        (*metadata, [[cell.value() for cell in row] for row in rows])
        for *metadata, rows in tables
    ]


def scan_dropdowns(html: str) -> list[tuple]:
    """Parse the name and option values of each ``select`` element, matching the ``DROPDOWNS_TYPE`` schema."""
    dropdowns, options = [], None
    for tag, attributes, _ in _iter_tags(html):
        if tag == "select":
            dropdowns.append((_get_attribute(attributes, "name"), options := []))
        elif tag == "/select":
            options = None
        elif tag == "option" and options is not None:
            options.append(_get_attribute(attributes, "value"))
    return dropdowns


class _Cell:
    """Parser state for a table cell: its text fragments and the range of fragments that each item element spans."""

    __slots__ = ("is_header", "place", "texts", "spans", "open_spans")

    def __init__(self, is_header: bool, place: int):
        self.is_header = is_header
        self.place = place
        self.texts = []
        self.spans = []
        self.open_spans = {}

    def open_item(self, tag: str) -> None:
        self.spans.append([len(self.texts), None])
        self.open_spans.setdefault(tag, []).append(self.spans[-1])

    def close_item(self, tag: str) -> None:
        if self.open_spans.get(tag):
            self.open_spans[tag].pop()[1] = len(self.texts)

    def value(self) -> tuple:
        items = (
            ["".join(self.texts[start:end]) for start, end in self.spans]
            if self.spans
            else None
        )
        return self.is_header, "".join(self.texts).strip(WHITESPACE), items, self.place


def _iter_tags(html: str) -> Iterator[tuple[str | None, str | None, str]]:
    """Iterate over each tag's lowercase name, attributes and trailing text. Comments and scripts have no name."""
    parts = [None, None, *_MARKUP_PATTERN.split(html)]
    return zip([tag and tag.lower() for tag in parts[0::3]], parts[1::3], parts[2::3])


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight digits.

    Python rejects integers with thousands of digits, and eight digits are already outside the Unicode range.
    """
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"\1", text)) if "&" in text else text


def _get_attribute(attributes: str, name: str) -> str:
    for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        if key.lower() == name:
            return _decode_entities("".join(value_groups))
    return ""
