"""Lossless reading and writing of plain or gzipped CSV files with a header row."""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.operators.schema import union_losslessly
from skyledger.sources.files import FileSystem, literal_path

log = logging.getLogger(__name__)

# If an unsplittable file exceeds this size, its rows are repartitioned into tasks of this size.
BYTES_PER_TASK = 256 * 1024**2

_HEADER_BYTES = 32 * 1024
# A quote opens a cell only at the start, or after a byte order mark, a comma or another quote.
_FIRST_LINE = re.compile(rb'((?:(?<![^,\xbf"])"[^"]*+"|[^\r\n])*+)(\r\n|\n|\r)')
_CONCURRENT_HEADER_READS = 16

# Standard CSV dialect: quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files that share a header in permissive mode, so unparseable values become null.

    An explicit schema is matched to the header by name, and undeclared columns are read as strings.
    Without one, types are inferred in an extra pass, or are all strings if ``infer_types=False``.
    Quoted cells may span lines, and their line breaks are preserved. If no cell spans lines, pass
    ``multiline=False`` to let Spark split large uncompressed files.
    """
    declared_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema or []
    )
    types = {field.name.lower(): field.dataType for field in declared_schema}

    def read_files(
        paths: list[str], header: Sequence[str] = (), **options: str
    ) -> DataFrame:
        def create_reader():
            return spark.read.options(
                **CSV_DIALECT, **options, multiLine=multiline, enforceSchema=False
            )

        if schema is None and infer_types:
            return create_reader().csv(paths, inferSchema=True)
        columns = header or create_reader().csv(paths).columns
        fields = [
            StructField(name, types.get(name.lower(), StringType())) for name in columns
        ]
        return create_reader().csv(paths, StructType(fields))

    files = _read_file_headers(spark, path) if multiline else []
    if not files:
        return read_files([path])
    # Set the line separator explicitly: auto-detection also normalizes line breaks inside cells.
    paths_by_sep = defaultdict(list)
    for file in files:
        paths_by_sep[file.line_end].append(literal_path(file.path))
    if len(paths_by_sep) == 1:
        paths_by_sep[files[0].line_end] = [path]
    scans = [
        read_files(paths, files[0].header, lineSep=sep)
        for sep, paths in paths_by_sep.items()
    ]
    df = union_losslessly(scans)
    sizes = [file.size for file in files]
    if max(sizes) <= BYTES_PER_TASK:
        return df
    log.warning(
        "One task must read %d bytes of %s; deliver it in parts", max(sizes), path
    )
    return df.repartition(sum(sizes) // BYTES_PER_TASK + 1)


class _CsvFileInfo(NamedTuple):
    path: str
    size: int
    line_end: str = "\n"
    header: Sequence[str] = ()


def _read_file_headers(spark: SparkSession, path: str) -> list[_CsvFileInfo]:
    """Inspect each non-empty file. Headers with blank or duplicate names are left to Spark."""
    fs = FileSystem(spark, path)

    def read_file_info(file_path: str) -> _CsvFileInfo:
        size = fs.size(file_path)
        if not (
            size and (match := _FIRST_LINE.match(fs.head(file_path, _HEADER_BYTES)))
        ):
            return _CsvFileInfo(file_path, size)
        columns = next(csv.reader([match[1].decode("utf-8-sig", "replace")]))
        is_valid_header = len({name.lower() for name in columns} - {""}) == len(columns)
        return _CsvFileInfo(
            file_path, size, match[2].decode(), columns if is_valid_header else ()
        )

    with ThreadPoolExecutor(_CONCURRENT_HEADER_READS) as pool:
        files = pool.map(
            read_file_info, sorted(map(unquote, spark.read.text(path).inputFiles()))
        )
        return [file for file in files if file.size]


def write_csv(rows: DataFrame, folder: str, compression: str = "none") -> None:
    """Write rows to a new directory in a format that round-trips through ``read_csv``."""
    rows.write.options(**CSV_DIALECT).csv(
        folder,
        compression=compression,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
