"""Parse release files with differing headers into a single DataFrame.

Headers are treated as data rather than schema: each line is joined to its file's column positions,
so any number of files can be read in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalogue.releases import find_available_releases
from skyledger.catalogue.spectra import SPECTRUM_TYPES, cast_spectra
from skyledger.functions.csv_cells import (
    get_cell_sql,
    split_cells_sql,
    has_content_sql,
    quoting_status_sql,
)
from skyledger.functions.sql_text import struct_sql
from skyledger.operators.joins import lookup_join


def parse_release_headers(files: DataFrame) -> DataFrame:
    """Filter ``(file_name, header_line)`` to releases and add ``positions``, a name-to-index map.

    Duplicate column names resolve to the first occurrence. A missing header gives an empty map.
    """
    positions_sql = """map_from_entries(transform(
        array_distinct(array_remove(names, '')),
        _name -> struct(_name, int(array_position(names, _name)) - 1)))"""
    names_sql = split_cells_sql("coalesce(header_line, '')")
    releases = find_available_releases(
        files.selectExpr("file_name", f"{names_sql} AS names")
    )
    return releases.selectExpr("* EXCEPT (names)", f"{positions_sql} AS positions")


def with_missing_columns(headers: DataFrame) -> DataFrame:
    """Add ``missing_columns``: the required spectrum columns that a release's header lacks."""
    required = F.lit(list(SPECTRUM_TYPES))
    return headers.withColumn(
        "missing_columns", F.array_except(required, F.map_keys("positions"))
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and replace ``line_text`` with ``listed``, an array of its cells."""
    non_blank = lines.filter(has_content_sql("line_text"))
    return non_blank.selectExpr(
        "* EXCEPT (line_text)", f"{split_cells_sql('line_text')} AS listed"
    )


def classify_records(header_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``n_cells`` and a parse ``status`` to each record.

    The status is ``broken`` for malformed quoting, ``short`` or ``long`` for fewer or more cells
    than the header, and ``loaded`` otherwise. An empty or malformed header counts as zero cells.
    """

    def cell_count_sql(column: str) -> str:
        return f"IF({quoting_status_sql(column)} = 'whole', size({split_cells_sql(column)}), NULL)"

    header_widths = header_lines.selectExpr(
        "file_name",
        f"coalesce(IF(header_line != '', {cell_count_sql('header_line')}, 0), 0) AS width",
    )
    status_sql = """CASE
        WHEN n_cells IS NULL THEN 'broken'
        WHEN n_cells < width THEN 'short'
        WHEN n_cells > width THEN 'long'
        ELSE 'loaded'
    END"""
    records_with_counts = records.selectExpr(
        "*", f"{cell_count_sql('line_text')} AS n_cells"
    )
    joined = lookup_join(records_with_counts, header_widths, ["file_name"], "inner")
    return joined.selectExpr("* EXCEPT (width)", f"{status_sql} AS status")


def parse_release_rows(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each line of the given releases into ``cells``, a map of column name to string value.

    Empty and missing cells are null; extra cells are ignored.
    """
    cells_sql = f"transform_values(positions, (_name, _position) -> {get_cell_sql('listed', '_position')})"
    rows = _with_column_positions(headers, lines, "positions")
    return rows.selectExpr("* EXCEPT (listed, positions)", f"{cells_sql} AS cells")


def parse_typed_release_rows(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the given releases into typed spectra, keeping the original strings in ``raw``."""
    position_fields_sql = ", ".join(
        f"positions['{name}'] AS {name}" for name in SPECTRUM_TYPES
    )
    untyped = _with_column_positions(
        headers, lines, f"struct({position_fields_sql})"
    ).selectExpr(
        "* EXCEPT (listed, positions)",
        *(
            f"{get_cell_sql('listed', f'positions.{name}')} AS {name}"
            for name in SPECTRUM_TYPES
        ),
    )
    return cast_spectra(untyped.selectExpr("*", f"{struct_sql(SPECTRUM_TYPES)} AS raw"))


def _with_column_positions(
    headers: DataFrame, lines: DataFrame, positions_sql: str
) -> DataFrame:
    layouts = headers.selectExpr(
        "file_name",
        "source_name",
        "version AS catalogue_version",
        f"{positions_sql} AS positions",
    )
    return lookup_join(split_lines(lines), layouts, ["file_name"], "inner")
