"""Incremental ingestion of release files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.catalogue.release_rows import parse_release_headers, parse_release_rows
from skyledger.functions.versions import parse_version_sql
from skyledger.operators.frames import create_literal_df
from skyledger.operators.keys import aggregate
from skyledger.sources.files import FileSystem, is_hidden
from skyledger.sources.release_files import read_release_lines
from skyledger.streaming.runner import StreamSink, read_file_stream

LANDED_SCHEMA = "file_name string, source_name string, catalogue_version string, cells map<string, string>"
_LISTING = "file_name string, path string"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def land_releases(
    folder: str,
    sink: StreamSink,
    files_per_batch: int | None = None,
    *,
    multiline: bool = False,
) -> StreamingQuery:
    """Ingest each release in ``folder`` exactly once, storing cells in a map keyed by column name.

    The stream discovers new files, and each micro-batch parses its files in a single scan. Part
    files are ingested as they arrive. Spark's file source ignores names starting with a dot or an
    underscore, so those releases are listed separately at startup and on every micro-batch.
    """
    warehouse = sink.warehouse

    def parse_files(listing_df: DataFrame) -> DataFrame:
        headers_df, lines_df = read_release_lines(listing_df, multiline=multiline)
        return parse_release_rows(
            parse_release_headers(headers_df), lines_df.select("file_name", "line_text")
        )

    def ingest_hidden_files() -> None:
        for name, path in _list_hidden_release_files(
            FileSystem(warehouse.spark, folder), folder
        ):
            if not warehouse.written_by(sink.table, path):
                listing_df = create_literal_df(
                    warehouse.spark, [(name, f"{folder}/{path}")], _LISTING
                )
                warehouse.append(sink.table, parse_files(listing_df), run_id=path)

    def process_batch(new_files_df: DataFrame) -> DataFrame:
        ingest_hidden_files()
        return parse_files(new_files_df)

    ingest_hidden_files()
    files_df = read_file_stream(
        warehouse.spark,
        folder,
        _FILE_SCHEMA,
        "binaryFile",
        files_per_batch,
        recursiveFileLookup=True,
    )
    prefix_length = (
        len(FileSystem(warehouse.spark, folder).qualified(folder).rstrip("/")) + 1
    )
    file_name_sql = (
        f"substring_index(substr(path, {prefix_length + 1}), '/', 1) AS file_name"
    )
    return sink.append(files_df.selectExpr(file_name_sql, "path"), process_batch)


def _list_hidden_release_files(
    fs: FileSystem, folder: str
) -> Iterator[tuple[str, str]]:
    """Yield (release name, path relative to ``folder``) for each file of a hidden release."""
    for name in fs.names(folder):
        if not (is_hidden(name) and name.endswith(".csv.gz")):
            continue
        if fs.is_folder(f"{folder}/{name}"):
            parts = fs.names(f"{folder}/{name}")
            yield from (
                (name, f"{name}/{part}") for part in parts if not is_hidden(part)
            )
        else:
            yield name, name


def landed_releases(sink: StreamSink) -> DataFrame:
    """Return the row count of each ingested release and flag the highest version per feed."""
    landed_df = sink.warehouse.read_or_empty(sink.table, LANDED_SCHEMA)
    releases_df = aggregate(
        landed_df, ["source_name", "catalogue_version"], n_rows="count(*)"
    )
    version = F.expr(parse_version_sql("catalogue_version"))
    # Each window partition has only one row per release of a feed.
    max_version = F.max(version).over(Window.partitionBy("source_name"))
    return releases_df.withColumn("is_newest", version == max_version)
