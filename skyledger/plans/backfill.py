"""Backfill every published release of every feed into one typed history table.

Each backfill appends its rows under a new ``load_id`` and then records the releases it covered in
a control table. Reads use only the latest recorded load of each release, so reloading a release
supersedes its rows without affecting other releases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalogue.release_rows import (
    parse_release_headers,
    parse_typed_release_rows,
    with_missing_columns,
)
from skyledger.catalogue.spectra import SPECTRUM_TYPES
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint
from skyledger.plans import tables
from skyledger.sources.files import list_folder
from skyledger.sources.release_files import read_release_lines
from skyledger.sources.warehouse import Warehouse

RELEASE_KEY = ("source_name", "catalogue_version")
_IS_ACCEPTED = "size(missing_columns) = 0"


def backfill_releases(
    warehouse: Warehouse,
    folder: str,
    pattern: str = "*.csv.gz",
    *,
    multiline: bool = False,
) -> DataFrame:
    """Load the release files in ``folder`` that match ``pattern`` in a single scan.

    A file missing a required column is rejected entirely. Rejected files are returned and recorded
    in the control table, each with its ``missing_columns``.
    """
    listing = list_folder(warehouse.spark, folder, pattern)
    header_lines_df, lines_df = read_release_lines(listing, multiline=multiline)
    headers_df = checkpoint(
        with_missing_columns(parse_release_headers(header_lines_df))
    )
    accepted_df = headers_df.filter(_IS_ACCEPTED)

    load_id = F.lit(len(warehouse.snapshot_ids(tables.RELEASE_HISTORY))).alias(
        "load_id"
    )
    typed_df = parse_typed_release_rows(accepted_df, lines_df)
    warehouse.append(
        tables.RELEASE_HISTORY,
        typed_df.select(*RELEASE_KEY, *SPECTRUM_TYPES, load_id),
        [folder],
    )
    version = F.col("version").alias("catalogue_version")
    loads_df = headers_df.select(
        "file_name", "source_name", version, "missing_columns", load_id
    )
    warehouse.append(tables.BACKFILL_LOADS, loads_df, [folder])
    return loads_df.filter(f"NOT {_IS_ACCEPTED}").select("file_name", "missing_columns")


def read_release_history(warehouse: Warehouse) -> DataFrame:
    """Read the current rows of all releases. Feed and release filters are pushed down to the scan."""
    loads_df = warehouse.read(tables.BACKFILL_LOADS).filter(_IS_ACCEPTED)
    return filter_to_latest_loads(
        warehouse.read(tables.RELEASE_HISTORY), loads_df, RELEASE_KEY
    )


def filter_to_latest_loads(
    df: DataFrame, loads_df: DataFrame, release_key: Sequence[str]
) -> DataFrame:
    """Keep the rows with the highest ``load_id`` recorded in ``loads_df`` for their release."""
    latest_df = aggregate(loads_df, release_key, load_id="max(load_id)")
    return lookup_join(df, latest_df, [*release_key, "load_id"], "left_semi").drop(
        "load_id"
    )
