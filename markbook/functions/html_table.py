"""Extract cell text from the results table of a stored HTML page.

Column expressions cannot parse nested or unclosed elements, so this step runs in Python on Arrow
batches of pages.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle

RESULTS_CLASS = "records-table"

# Flush after this much HTML to limit memory: cell text is several times larger as Python objects.
_SLICE_CHARS = 1 << 20

# HTML elements that have no content and no end tag.
_VOID_ELEMENTS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

_FLAGS = re.ASCII | re.IGNORECASE | re.DOTALL
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ATTRIBUTES_PATTERN = r"""(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_OPEN_TAG_END_PATTERN = rf"{_ATTRIBUTES_PATTERN}(?<!/)>"
_IGNORED_MARKUP_PATTERN = (
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    rf"|<script{_OPEN_TAG_END_PATTERN}.*?(?:</script\s*>|\Z)|<style{_OPEN_TAG_END_PATTERN}.*?(?:</style\s*>|\Z)"
)
_MARKUP_RE = re.compile(
    rf"{_IGNORED_MARKUP_PATTERN}|<(/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>", _FLAGS
)


def _build_inline_pattern(inner_pattern: str) -> str:
    """Build a regex for text, comments, images, breaks and closed tags around ``inner_pattern``."""
    elements = "|".join(
        rf"<{name}{_OPEN_TAG_END_PATTERN}{inner_pattern}</{name}>"
        for name in ("a", "span", "b")
    )
    return rf"[^<]*+(?:(?!</)(?>{elements}|<(?:img|br){_ATTRIBUTES_PATTERN}>|<!--.*?-->)[^<]*+)*+"


# Fast path: nearly all tables are well-formed, with every element closed and only simple inline
# markup in cells.
_NON_TABLE_TAG_PATTERN = rf"<(?!table[\s/>])/?[a-z][^\s/>]*+{_ATTRIBUTES_PATTERN}>"
_NEXT_TABLE_RE = re.compile(
    rf"(?:[^<]++|{_IGNORED_MARKUP_PATTERN}|{_NON_TABLE_TAG_PATTERN})*+<table({_OPEN_TAG_END_PATTERN})",
    _FLAGS,
)
_CELL_CONTENT_PATTERN = _build_inline_pattern(_build_inline_pattern("[^<]*+"))
_CELLS_PATTERN = rf"(?:\s*+(?:<td{_OPEN_TAG_END_PATTERN}{_CELL_CONTENT_PATTERN}</td>|<th>[^<]*+</th>))*+\s*+"
_ROWS_PATTERN = rf"(?:\s*+<tr{_OPEN_TAG_END_PATTERN}{_CELLS_PATTERN}</tr>)*+\s*+"
_TABLE_BODY_RE = re.compile(
    rf"\s*+(?:<thead>{_ROWS_PATTERN}</thead>\s*+)?<tbody{_OPEN_TAG_END_PATTERN}({_ROWS_PATTERN})</tbody>",
    _FLAGS,
)
_ROW_OR_CELL_RE = re.compile(
    rf"<t(?:(r){_OPEN_TAG_END_PATTERN}|d{_OPEN_TAG_END_PATTERN}({_CELL_CONTENT_PATTERN}))",
    _FLAGS,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _is_results_table(attributes: str) -> bool:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    return RESULTS_CLASS in unescape(values.get("class", "")).split()


def _parse_well_formed_cells(html: str) -> list[list[str]] | None:
    """Return each cell's inner HTML by row, or None if the fast path does not match."""
    table = _NEXT_TABLE_RE.match(html)
    while table and not _is_results_table(table[1][:-1]):
        table = _NEXT_TABLE_RE.match(html, table.end())
    body = table and _TABLE_BODY_RE.match(html, table.end())
    if not body:
        return None
    rows = []
    for starts_row, markup in _ROW_OR_CELL_RE.findall(body[1]):
        if starts_row:
            rows.append([])
        else:
            rows[-1].append(markup)
    return rows


def _parse_nested_cells(html: str) -> list[list[str]]:
    """Return each cell's inner HTML by row, tracking open elements on a stack."""
    rows = []
    tag_stack = []
    open_rows = []
    open_cells = []
    in_body = False
    depth = 0  # Stack depth of the results table once found, then of its first tbody.
    for match in _MARKUP_RE.finditer(html):
        tag = (match[1] or "").lower()
        attributes = match[2]
        if not tag or tag in _VOID_ELEMENTS:
            continue
        if not tag.startswith("/"):
            tag_stack.append(tag)
            if in_body and tag == "td":
                open_cells.append([match.end(), len(html)])
                for row in open_rows:
                    row.append(open_cells[-1])
            elif in_body and tag == "tr":
                open_rows.append([])
                rows.append(open_rows[-1])
            elif depth and not in_body and tag == "tbody":
                in_body, depth = True, len(tag_stack)
            elif not depth and tag == "table" and _is_results_table(attributes):
                depth = len(tag_stack)
            if not (attributes == "/" or attributes.endswith((" /", '"/', "'/"))):
                continue
        # Closing an element also closes its open descendants. Unmatched end tags are ignored.
        tag, closed_tag = tag.removeprefix("/"), None
        while closed_tag != tag and tag in tag_stack and len(tag_stack) >= depth:
            closed_tag = tag_stack.pop()
            if in_body and closed_tag == "td":
                open_cells.pop()[1] = match.start()
            elif in_body and closed_tag == "tr":
                open_rows.pop()
        if len(tag_stack) < depth:
            break
    return [[html[start:end] for start, end in row] for row in rows]


def _extract_text(markup: str) -> str:
    if "<" in markup or "&" in markup:
        markup = "".join(map(unescape, _MARKUP_RE.split(markup)[::3]))
    return markup.strip()


def table_rows(html: str | None) -> list[list[str]]:
    """Return unescaped, trimmed cell text by row from the first results table's first tbody."""
    rows = _parse_well_formed_cells(html or "")
    if rows is None:
        rows = _parse_nested_cells(html or "")
    return [list(map(_extract_text, row)) for row in rows]


def replace_html_with_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop the ``html`` column and append the parsed ``table_rows``. Use with ``mapInArrow``."""
    for batch in batches:
        other_columns = batch.drop_columns("html")
        tables = []
        buffered_chars = 0
        for num_parsed, page in enumerate(batch.column("html"), start=1):
            html = page.as_py() or ""
            tables.append(table_rows(html))
            buffered_chars += len(html)
            if buffered_chars >= _SLICE_CHARS or num_parsed == len(batch):
                parsed = pa.array(tables, pa.list_(pa.list_(pa.string())))
                yield other_columns[
                    num_parsed - len(tables) : num_parsed
                ].append_column("table_rows", parsed)
                tables, buffered_chars = [], 0
