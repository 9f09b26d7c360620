"""Cells of CSV lines, for scans that cover many files with different headers at once."""

from __future__ import annotations

# A cell follows a comma and is either quoted, with inner quotes doubled, or ends at the next comma.
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_NEXT_CELL = rf",({_QUOTED_CELL}(?=,|\z)|[^,]*+)"
_VALID_CELL = rf'(?:{_QUOTED_CELL}|[^",]*+)'


def quoting_status_sql(text: str) -> str:
    """Classify quoting as ``whole`` (valid), ``open`` (only lacks a closing quote) or ``bad``."""
    return rf"""CASE
        WHEN NOT contains({text}, '"') THEN 'whole'
        WHEN {text} RLIKE r'^(?:{_VALID_CELL},)*+{_VALID_CELL}\z' THEN 'whole'
        WHEN {text} RLIKE r'^(?:{_VALID_CELL},)*+"(?:[^"]++|"")*+\z' THEN 'open'
        ELSE 'bad'
    END"""


def strip_trailing_cr_sql(line: str) -> str:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def has_content_sql(line: str) -> str:
    """Check that a line contains a non-whitespace character."""
    return rf"({line} RLIKE r'(?U)\S')"


def split_cells_sql(line: str) -> str:
    """Split a CSV line into an array of unquoted, untrimmed strings."""
    unquoted = f"""IF(
        startswith(_cell, '"') AND _cell RLIKE r'^{_QUOTED_CELL}\\z',
        replace(substring(_cell, 2, length(_cell) - 2), '""', '"'),
        _cell)"""
    return f"""IF(
        contains({line}, '"'),
        transform(regexp_extract_all(concat(',', {line}), r'{_NEXT_CELL}'), _cell -> {unquoted}),
        split({line}, ','))"""


def get_cell_sql(cells: str, index: str | int) -> str:
    """Return the cell at a zero-based index, or null if it is empty or out of bounds."""
    return f"IF(get({cells}, {index}) = '', NULL, get({cells}, {index}))"
