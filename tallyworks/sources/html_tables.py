"""Extract HTML tables from stored web pages."""

from __future__ import annotations

import re
import sys
from contextlib import suppress
from html.parser import HTMLParser
from itertools import chain, repeat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARSED_TABLE_SCHEMA = """
    cells array<struct<row_no: int, column_name: string, cell_text: string>>, problems array<string>
"""

# A decimal character reference that is too long for a code point, and may be too long for ``int``.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{8,})")
REPLACEMENT_CODE_POINT = "65533"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_html_tables(
    pages: DataFrame, key_col: str, html_col: str, table_id: str
) -> DataFrame:
    """Return ``key_col``, ``cells`` and ``problems`` for each page's first ``table_id`` table.

    Header cells provide column names; rows without them are data rows, numbered from 1. Each cell
    has ``row_no``, ``column_name`` and ``cell_text``, with tags stripped, entities decoded and
    whitespace preserved. Missing or duplicate headers get positional names such as ``column_3``.
    Parsing continues after malformed tokens. Pages that don't contain the id are filtered out.
    """

    def parse_batch(documents: pd.Series) -> pd.DataFrame:
        parsed = [parse_table_cells(document, table_id) for document in documents]
        return pd.DataFrame(parsed, columns=["cells", "problems"])

    candidates = pages.where(F.col(html_col).contains(table_id))
    parsed = candidates.select(
        key_col,
        F.pandas_udf(parse_batch, PARSED_TABLE_SCHEMA)(html_col).alias("parsed"),
    )
    return parsed.select(key_col, "parsed.*")


def extract_html_table(
    pages: DataFrame, key_col: str, html_col: str, table_id: str
) -> DataFrame:
    """Explode the output of :func:`parse_html_tables` into one row per data cell."""
    return parse_html_tables(pages, key_col, html_col, table_id).select(
        key_col, F.inline("cells")
    )


def parse_table_cells(
    document: str, table_id: str
) -> tuple[list[dict[str, object]], list[str]]:
    """Return the table's data cells in document order, and the distinct parse problems found."""
    parser = _TableParser(table_id)
    document, n_overlong = OVERLONG_CHAR_REF_PATTERN.subn(_normalize_char_ref, document)
    if n_overlong:
        parser.problems.add("overlong character reference")
    with suppress(_StopParsing):
        parser.feed(document)
        parser.close()
        if parser.rows:
            parser.problems.add("table not closed")

    headers = ["".join(text) for row in parser.rows for tag, text in row if tag == "th"]
    data_rows = [row for row in parser.rows if all(tag == "td" for tag, _ in row)]
    names = _build_column_names(headers, max(map(len, data_rows), default=0))
    if names != headers[: len(names)]:
        parser.problems.add("column without a header of its own")
    cells = [
        {"row_no": row_no, "column_name": name, "cell_text": "".join(text)}
        for row_no, row in enumerate(data_rows, start=1)
        for name, (_, text) in zip(names, row)
    ]
    return cells, sorted(parser.problems)


def _normalize_char_ref(reference: re.Match) -> str:
    digits = reference[1].lstrip("0")
    return f"&#{digits if 0 < len(digits) < 8 else REPLACEMENT_CODE_POINT}"


def _build_column_names(headers: list[str], n_columns: int) -> list[str]:
    names: dict[str, None] = {}
    for position, name in zip(range(1, n_columns + 1), chain(headers, repeat(None))):
        if name is None or name in names:
            name = f"column_{position}"
            while name in headers:
                name += "_"
        names[name] = None
    return list(names)


class _StopParsing(Exception):
    """Raised to stop parsing once the target table closes, as later markup can't affect it."""


class _TableParser(HTMLParser):
    """Collects a table's rows as ``(tag, text fragments)`` cells; nested tables become text."""

    def __init__(self, table_id: str) -> None:
        super().__init__()
        self.rows: list[list[tuple[str, list[str]]]] = []
        self.problems: set[str] = set()
        self._table_id = table_id
        self._depth = 0
        self._cell: list[str] | None = None

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip to the next ``>`` if the base class can't parse the section, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            self.problems.add("unreadable declaration")
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table" and (self._depth or ("id", self._table_id) in attrs):
            self._depth += 1
        elif self._depth == 1 and tag == "tr":
            self.rows.append([])
            self._cell = None
        elif self._depth == 1 and tag in ("th", "td"):
            if not self.rows:
                self.rows.append([])
            self._cell = []
            self.rows[-1].append((tag, self._cell))

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self._depth:
            self._depth -= 1
            if not self._depth:
                raise _StopParsing
        elif self._depth == 1 and tag in ("tr", "th", "td"):
            self._cell = None

    def handle_data(self, data: str) -> None:
        if self._cell is not None:
            self._cell.append(data)
