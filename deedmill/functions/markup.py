"""Parse the deal table from a saved listing page.

Finding the end of an element requires tracking nesting, which no built-in function supports, so
``page_rows`` runs in a Python worker. Checking whether the table exists does not depend on nesting
and runs in the JVM, using the same patterns.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deedmill.functions.batches import slice_by_bytes
from deedmill.functions.sql import literal

# CSS classes that identify the parts of the listing site's deal table.
TABLE_CLASS = "mainTable"
ROW_CLASS = "mainTable__row"
CELL_CLASS = "mainTable__cell"
ARROW_CLASS = "collapseArrow"
DETAILS_CLASS = "innerTablesContainer"
DETAIL_CELL_CLASS = "innerTable__cell"
_TABLE_CLASSES = {
    TABLE_CLASS,
    ROW_CLASS,
    CELL_CLASS,
    ARROW_CLASS,
    DETAILS_CLASS,
    DETAIL_CELL_CLASS,
}

# HTML elements that have no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

ROWS_TYPE = "array<struct<cells: array<string>, has_arrow: boolean, detail_cells: array<string>>>"

# Limit how much HTML is parsed at once: rows take more memory as Python objects than as markup.
_SLICE_BYTES = 1024 * 1024

# Tag regex fragments, valid in both Python and Java. Quotes are special only after an equals sign.
_NAME = r"[a-zA-Z][^\s/>]*+"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_TAG_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_CLASS_ATTRIBUTE_PREFIX = (
    rf"(?:[\s/]++|(?!(?i:class)\s*+=)[^\s/>=]++|=\s*+{_VALUE})*+(?i:class)\s*+=\s*+"
)

# Markup with no elements or visible text: comments, scripts, styles and declarations.
_IGNORED_MARKUP = "|".join(
    [
        r"<!--(?:[^-]++|-(?!->))*+(?:-->)?+",
        *(
            rf"<(?i:{name})(?=[\s/>]){_TAG_ATTRIBUTES}(?:[^<]++|<(?!/(?i:{name})[\s/>]))*+"
            for name in ("script", "style")
        ),
        r"<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?+",
    ]
)

# Fast path: match consecutive plain-text cells, which make up most of a page, as a single token.
_CELL_RUN = (
    r"(?P<start><(?P<name>td|div) "
    rf"""class=(?P<quote>["'])(?:{CELL_CLASS}|{DETAIL_CELL_CLASS})(?P=quote)>)"""
    r"(?P<run>[^<]*+(?:</(?P=name)>(?P=start)[^<]*+)*)(?P<end></(?P=name)>)"
)

# A markup token and its trailing text. A tag truncated by the end of the page is ignored.
_HTML_TOKEN = re.compile(
    rf"(?:{_CELL_RUN}|{_IGNORED_MARKUP}|(?P<tag></?{_NAME}{_TAG_ATTRIBUTES}>)|</?{_NAME}{_TAG_ATTRIBUTES})"
    r"(?P<text>[^<]*+(?:<(?![a-zA-Z/!?])[^<]*+)*+)",
    re.ASCII,
)
_TAG = re.compile(rf"<(/?)({_NAME})(?:{_CLASS_ATTRIBUTE_PREFIX}({_VALUE}))?", re.ASCII)
_SPACES = re.compile(r"[ \t\n\f\r]+")
_NEEDS_CLEANING = re.compile(r"[&\t\n\f\r]|  ")


def has_deal_table(html: str) -> str:
    """Check whether the page contains a deal table, ignoring comments, scripts and styles."""
    space = r"[ \t\n\f\r]"
    quoted_values = [
        f"{q}(?:[^{q}]*{space})?{TABLE_CLASS}(?:{space}[^{q}]*+)?{q}" for q in "\"'"
    ]
    class_value = "|".join([*quoted_values, rf"{TABLE_CLASS}(?=[\s>])"])
    table_tag = f"<{_NAME}{_CLASS_ATTRIBUTE_PREFIX}(?:{class_value}){_TAG_ATTRIBUTES}>"
    pattern = f"^(?:[^<]++|{_IGNORED_MARKUP}|(?!{table_tag})<(?:/?{_NAME}{_TAG_ATTRIBUTES})?+)*+<"
    return f"coalesce({html} RLIKE {literal(pattern)}, false)"


def page_rows(html: Column | str) -> Column:
    """Parse the page's first deal table into ``ROWS_TYPE``, or return null if there is none.

    Each batch is parsed and returned in small slices. Duplicate pages in a slice are parsed once.
    """
    cells_type = pa.list_(pa.string())
    row_type = pa.struct(
        [("cells", cells_type), ("has_arrow", pa.bool_()), ("detail_cells", cells_type)]
    )

    @F.arrow_udf(ROWS_TYPE)
    def table_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in slice_by_bytes(batches, _SLICE_BYTES):
            encoded = pages.dictionary_encode()
            tables = read_pages(page.as_py() for page in encoded.dictionary)
            yield pa.array(tables, pa.list_(row_type)).take(encoded.indices)

    return table_rows(html)


def read_pages(pages: Iterable[str | None]) -> list[list[dict] | None]:
    """Parse each page into rows of cells, has_arrow and detail_cells; ``None`` if it has no table.

    Malformed HTML is tolerated. An unclosed element ends with its parent or at the end of the page,
    and unmatched end tags are ignored.
    """
    cached_parse_tag = cache(_parse_tag)
    return [_parse_page(html, cached_parse_tag) for html in pages]


def _parse_page(
    html: str | None, parse_tag: Callable[[str], tuple]
) -> list[dict] | None:
    rows = scope = None
    tag_stack, scope_stack = [], []
    for start_tag, _, _, cell_run, end_tag, tag, text in _HTML_TOKEN.findall(
        html or ""
    ):
        if tag:
            name, is_start, is_end, classes = parse_tag(tag)
            if is_start:
                tag_stack.append(name)
                scope_stack.append(scope)
                if scope and (classes or name == "br"):
                    scope = scope.enter(name, classes, rows)
                elif TABLE_CLASS in classes:
                    rows, scope = [], _Scope((), (), ())
            if is_end and name in tag_stack:
                while tag_stack.pop() != name:
                    scope_stack.pop()
                scope = scope_stack.pop()
                if rows is not None and not scope:
                    break
        elif start_tag and scope:
            scope.add_plain_cells(
                parse_tag(start_tag)[-1], cell_run.split(end_tag + start_tag)
            )
        if text and scope and scope.cells:
            scope.add_text(text)
    return rows and [_render_cell_texts(row) for row in rows]


def _parse_tag(tag: str) -> tuple[str, bool, bool, set[str]]:
    """Return a tag's name, whether it opens and/or closes an element, and its table CSS classes."""
    slash, name, class_attr = _TAG.match(tag).groups("")
    name = name.lower()
    classes = _SPACES.split(
        class_attr[1:-1] if class_attr.startswith(('"', "'")) else class_attr
    )
    is_end = bool(slash) or name in VOID_ELEMENTS or tag.endswith("/>")
    return name, not slash, is_end, _TABLE_CLASSES.intersection(classes)


class _Scope(NamedTuple):
    """Parser state: the open rows, detail containers and cells. An open cell is a list of lines."""

    rows: tuple[dict, ...]
    details: tuple[list, ...]
    cells: tuple[list[str], ...]

    def enter(self, tag_name: str, classes: set[str], table: list[dict]) -> "_Scope":
        """Update the table's rows for a newly opened element and return its inner scope."""
        rows, details, cells = self
        if CELL_CLASS in classes or DETAIL_CELL_CLASS in classes:
            cells += ([""],)
            self._add_cells(classes, cells[-1:])
        if tag_name == "br":
            for lines in cells:
                lines.append("")
        if ARROW_CLASS in classes:
            for row in rows:
                row["has_arrow"] = True
        if ROW_CLASS in classes:
            table.append({"cells": [], "has_arrow": False, "detail_cells": None})
            rows += (table[-1],)
        elif DETAILS_CLASS in classes and table and table[-1]["detail_cells"] is None:
            details += ([],)
            table[-1]["detail_cells"] = details[-1]
        return _Scope(rows, details, cells)

    def add_text(self, text: str) -> None:
        for lines in self.cells:
            lines[-1] += unescape(text)

    def add_plain_cells(self, classes: set[str], texts: list[str]) -> None:
        if self.cells or _NEEDS_CLEANING.search("".join(texts)):
            for text in texts:
                self.enter("", classes, []).add_text(text)
        else:
            self._add_cells(classes, list(map(str.strip, texts)))

    def _add_cells(self, classes: set[str], cells: Sequence) -> None:
        for row in self.rows if CELL_CLASS in classes else ():
            row["cells"] += cells
        for details in self.details if DETAIL_CELL_CLASS in classes else ():
            details += cells


def _render_cell_texts(row: dict) -> dict:
    """Replace each cell's list of lines, in place, with the text a browser would display."""
    for cells in (row["cells"], row["detail_cells"] or ()):
        for index, cell in enumerate(cells):
            if isinstance(cell, list):
                cells[index] = "\n".join(
                    _SPACES.sub(" ", line) for line in cell
                ).strip()
    return row
