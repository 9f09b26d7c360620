"""Read gzipped CSV releases, each with its own header, keeping all values as strings.

Gzip is not splittable, so each file is decompressed by a single task. Its lines are repartitioned
across the cluster before being parsed into cells. A release too large for this can instead be a
directory of the same name, containing gzip part files that all start with the same header.

The same rules apply to single files and parts, in batch and streaming: lines end with LF or CRLF,
the first line is the header, and whitespace-only lines are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.csv_cells import (
    get_cell_sql,
    split_cells_sql,
    has_content_sql,
    strip_trailing_cr_sql,
)
from skyledger.functions.sql_text import quoted
from skyledger.functions.versions import release_feed_sql
from skyledger.operators.csv_records import join_quoted_lines
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint, new_scratch_path
from skyledger.sources.files import FileSystem, is_hidden, literal_path

GZIP_BYTES_PER_TASK = 32 * 1024**2

_WITHOUT_CR = strip_trailing_cr_sql("line_text")


def read_release(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Read all columns of a release, suffixing ``reserved`` column names with their position.

    By default every non-blank line is a row, so an unbalanced quote cannot consume subsequent
    lines. With ``multiline``, quoted cells may contain line breaks instead.
    """
    parts = _parts(spark, path)
    first_line = _scan(spark, parts[:1]).selectExpr(f"{_WITHOUT_CR} AS header")
    header, names = first_line.selectExpr(
        "header", split_cells_sql("header")
    ).first() or ("", [""])
    is_data_row = (
        F.when(F.col("line_no") > 0, True)
        .when(F.col("line_text") == header, False)
        .otherwise(F.raise_error(F.lit(f"The parts of {path} have different headers")))
    )
    records = (
        _parse_records(spark, parts, multiline).filter(is_data_row).select("line_text")
    )

    n_full_tasks = FileSystem(spark, path).size(path) / GZIP_BYTES_PER_TASK
    # Much smaller tasks are worth the overhead when cores would otherwise be idle.
    n_tasks = math.ceil(
        max(n_full_tasks, min(16 * n_full_tasks, spark.sparkContext.defaultParallelism))
    )
    partitioned = (
        records.repartition(n_tasks) if n_tasks > max(len(parts), 1) else records
    )
    columns = enumerate(_deduplicate_column_names(names, reserved))
    return partitioned.selectExpr(
        f"{split_cells_sql('line_text')} AS _cells"
    ).selectExpr(
        *(f"{get_cell_sql('_cells', i)} AS {quoted(name)}" for i, name in columns)
    )


def read_release_lines(
    listing: DataFrame, *, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read all releases in a listing of ``file_name`` and ``path`` rows in a single scan.

    Returns their headers as ``(file_name, header_line)`` and their rows as
    ``(file_name, part_name, line_no, line_text)``, numbering lines from 1 after each part's header.
    """
    spark = listing.sparkSession
    releases = listing.filter(f"{release_feed_sql('file_name')} IS NOT NULL").select(
        "path"
    )
    parts = sorted(
        {part for row in releases.collect() for part in _parts(spark, row.path)}
    )
    basename, parent = (
        f"url_decode(replace(split_part(part, '/', {i}), '+', '%2B'))" for i in (-1, -2)
    )
    records = checkpoint(
        _parse_records(spark, parts, multiline)
        .hint("rebalance")
        .selectExpr(
            f"IF({release_feed_sql(parent)} IS NULL, {basename}, {parent}) AS file_name",
            f"{basename} AS part_name",
            "line_no",
            "line_text",
        )
    )
    common_header = """IF(min(line_text) = max(line_text), min(line_text),
        raise_error(concat('The parts of ', file_name, ' have different headers')))"""
    headers = aggregate(
        records.filter("line_no = 0"), ["file_name"], header_line=common_header
    )
    return headers, records.filter("line_no > 0")


def _parts(spark: SparkSession, path: str) -> list[str]:
    """List a release's gzip files, copying a hidden single file to a path Spark will not skip."""
    fs = FileSystem(spark, path)
    name = path.rpartition("/")[2]
    if fs.is_folder(path):
        return [f"{path}/{part}" for part in fs.names(path) if not is_hidden(part)]
    if not is_hidden(name):
        return [path]
    scratch_path = f"{new_scratch_path(spark, 'release')}/{name}/part.gz"
    fs.copy(path, scratch_path)
    return [scratch_path]


def _scan(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    # Gzip files are never split, so the IDs increase in line order within each file.
    return spark.read.text(list(map(literal_path, parts)), lineSep="\n").selectExpr(
        "_metadata.file_path AS part",
        "monotonically_increasing_id() AS line_no",
        "value AS line_text",
    )


def _parse_records(
    spark: SparkSession, parts: Sequence[str], multiline: bool
) -> DataFrame:
    """Return each part's header (``line_no`` 0) and data rows, with line endings stripped."""
    lines = _scan(spark, parts)
    if multiline:
        lines = join_quoted_lines(lines)
    elif len(parts) > 1:
        lines = checkpoint(lines)
        offsets = aggregate(lines, ["part"], start="min(line_no)", n_lines="count(*)")
        lines = lookup_join(
            lines, offsets, ["part"], "inner", rows_per_key="n_lines"
        ).selectExpr("part", "line_no - start AS line_no", "line_text")
    records = lines.filter(f"line_no = 0 OR {has_content_sql('line_text')}")
    return records.withColumn("line_text", F.expr(_WITHOUT_CR))


def _deduplicate_column_names(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Make column names case-insensitively unique, as a table schema requires.

    The first occurrence of a duplicate keeps its name, with lowercase spellings taking priority.
    Other duplicates, and blank or reserved names, are suffixed with their column position.
    """
    index_by_name = dict.fromkeys(["", *map(str.lower, reserved)])
    for position in sorted(
        range(len(names)), key=lambda i: names[i] != names[i].lower()
    ):
        index_by_name.setdefault(names[position].lower(), position)
    return [
        name if index_by_name[name.lower()] == i else f"{name}#{i}"
        for i, name in enumerate(names)
    ]
