"""Release ingestion that quarantines malformed records instead of truncating, padding or dropping.

As in a backfill, each load appends under a new ``load_id``, and reads return only the rows from
each release's latest recorded load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalogue.release_rows import (
    classify_records,
    parse_release_headers,
    parse_release_rows,
)
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint
from skyledger.plans import tables
from skyledger.plans.backfill import filter_to_latest_loads
from skyledger.sources.files import list_folder
from skyledger.sources.release_files import read_release_lines
from skyledger.sources.warehouse import Warehouse


def load_with_quarantine(
    warehouse: Warehouse, folder: str, pattern: str = "*.csv.gz"
) -> DataFrame:
    """Load the release files matching ``pattern``. Quoted fields may span multiple lines.

    Returns the ``n_loaded`` and ``n_quarantined`` counts for each file.
    """
    files_df = list_folder(warehouse.spark, folder, pattern)
    header_lines_df, records_df = read_release_lines(files_df, multiline=True)
    header_lines_df = checkpoint(header_lines_df)
    classified_df = classify_records(header_lines_df, records_df)
    load_id = F.lit(len(warehouse.snapshot_ids(tables.RELEASE_RECORDS))).alias(
        "load_id"
    )

    valid_df = parse_release_rows(
        parse_release_headers(header_lines_df),
        classified_df.filter("status = 'loaded'"),
    )
    warehouse.append(tables.RELEASE_RECORDS, valid_df.select("*", load_id), [folder])
    malformed_df = classified_df.filter("status != 'loaded'").withColumnRenamed(
        "line_text", "raw_text"
    )
    warehouse.append(
        tables.RELEASE_QUARANTINE, malformed_df.select("*", load_id), [folder]
    )

    counts_df = aggregate(
        classified_df.unionByName(
            header_lines_df.select("file_name"), allowMissingColumns=True
        ),
        ["file_name"],
        n_loaded="count_if(status = 'loaded')",
        n_quarantined="count_if(status != 'loaded')",
    )
    loads_snapshot = warehouse.append(
        tables.RECORD_LOADS, counts_df.select("*", load_id), [folder]
    )
    return warehouse.read_written(loads_snapshot).drop("load_id")


def read_loaded(warehouse: Warehouse) -> DataFrame:
    """Read the well-formed records of all releases, with ``cells`` keyed by column name."""
    return _read_latest_loads(warehouse, tables.RELEASE_RECORDS)


def read_quarantined(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined records with their location, ``status`` and ``raw_text``."""
    return _read_latest_loads(warehouse, tables.RELEASE_QUARANTINE)


def _read_latest_loads(warehouse: Warehouse, table: str) -> DataFrame:
    loads_df = warehouse.read(tables.RECORD_LOADS)
    return filter_to_latest_loads(warehouse.read(table), loads_df, ["file_name"])
