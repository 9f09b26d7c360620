"""Load each feed's latest release into bronze when it is newer than the feed's watermark.

The watermark advances only after the data is written. Each load overwrites the feed's table, so
retrying after a crash cannot create duplicates.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from skyledger.catalogue import releases
from skyledger.operators.frames import create_literal_df, union_all
from skyledger.plans import tables
from skyledger.plans.config import ReleaseFolder
from skyledger.sources.files import list_folder
from skyledger.sources.release_files import read_release
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each feed has its own schema and can fail independently, so each load is a separate Spark job.
CONCURRENT_LOADS = 16


class Load(NamedTuple):
    """The result of successfully loading a release."""

    source_name: str
    from_version: str
    to_version: str
    n_rows: int


class IngestError(RuntimeError):
    """Raised when some feeds fail. The others were loaded and their watermarks advanced."""

    def __init__(self, failures: dict[str, BaseException], loads: list[Load]):
        self.failures = failures
        self.loads = loads
        super().__init__(f"Could not load these feeds: {', '.join(failures)}")


def ingest_releases(
    warehouse: Warehouse,
    folder: ReleaseFolder,
    now: datetime,
    feeds: Sequence[str] | None = None,
    run_id: str | None = None,
) -> list[Load]:
    """Load pending releases for the given feeds, or for all feeds by default.

    The load plan is persisted first. Rerunning with the same ``run_id`` resumes that plan instead
    of creating a new one, and loads only the feeds that did not complete.
    """
    watermark_df = read_watermark(warehouse)
    plan_df = _plan_loads(watermark_df, folder, feeds)
    plan_snapshot = warehouse.replace(
        tables.LOAD_PLAN, plan_df, [folder.path, tables.WATERMARK], run_id
    )
    plan_df = warehouse.read(tables.LOAD_PLAN, plan_snapshot.snapshot_id)

    def load_release(plan_row: Row) -> Load:
        path = f"{folder.path}/{plan_row.file_name}"
        release_df = read_versioned_release(
            warehouse.spark, path, plan_row.latest_version, folder.multiline
        )
        snapshot = warehouse.replace(
            tables.feed_table(plan_row.source_name), release_df, [path], run_id
        )
        return Load(
            plan_row.source_name,
            plan_row.stored_version,
            plan_row.latest_version,
            snapshot.n_rows,
        )

    with ThreadPoolExecutor(CONCURRENT_LOADS) as pool:
        futures = {
            plan_row.source_name: pool.submit(
                inheritable_thread_target(warehouse.spark)(load_release), plan_row
            )
            for plan_row in sorted(
                releases.get_unfinished_loads(plan_df, watermark_df).collect()
            )
        }
    failures = {
        feed: error for feed, future in futures.items() if (error := future.exception())
    }
    loads = [
        future.result() for feed, future in futures.items() if feed not in failures
    ]

    loaded_df = create_literal_df(
        warehouse.spark, [(load.source_name,) for load in loads], "source_name string"
    )
    upsert_watermark(warehouse, plan_df, loaded_df, now)
    log.info("Loaded %d releases; %d failed", len(loads), len(failures))
    if failures:
        raise IngestError(failures, loads) from next(iter(failures.values()))
    return loads


def catch_up(
    warehouse: Warehouse, folder: ReleaseFolder, now: datetime
) -> list[list[Load]]:
    """Ingest until nothing new is found, as each run has limited lookahead. Return loads per run."""
    runs = []
    while loads := ingest_releases(warehouse, folder, now):
        runs.append(loads)
    return runs


def read_versioned_release(
    spark: SparkSession, path: str, version: str, multiline: bool
) -> DataFrame:
    """Read a release and add ``catalogue_version``, renaming any existing column of that name."""
    df = read_release(spark, path, multiline=multiline, reserved=["catalogue_version"])
    return df.withColumn("catalogue_version", F.lit(version))


def read_watermark(warehouse: Warehouse) -> DataFrame:
    """Read the watermark table, or return an empty DataFrame before the first run."""
    return warehouse.read_or_empty(tables.WATERMARK, releases.WATERMARK_SCHEMA)


def upsert_watermark(
    warehouse: Warehouse, plan_df: DataFrame, loaded_df: DataFrame, now: datetime
) -> None:
    """Merge a run's results into the watermark table, creating it if it does not exist."""
    updated_df = releases.advance_watermark(
        read_watermark(warehouse), plan_df, loaded_df, now
    )
    warehouse.replace(
        tables.WATERMARK, updated_df, [tables.LOAD_PLAN, tables.WATERMARK]
    )


def read_feeds(
    warehouse: Warehouse, feeds: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Union the given string columns from the feeds' bronze tables. Missing columns are null."""
    schema = ", ".join(f"{name} string" for name in ["source_name", *columns])
    dfs = [create_literal_df(warehouse.spark, [], schema)]
    for feed in feeds:
        feed_df = warehouse.read(tables.feed_table(feed))
        available_cols = [name for name in feed_df.columns if name in columns]
        dfs.append(
            feed_df.selectExpr(*available_cols).withColumn("source_name", F.lit(feed))
        )
    return union_all(dfs)


def _plan_loads(
    watermark_df: DataFrame, folder: ReleaseFolder, feeds: Sequence[str] | None
) -> DataFrame:
    spark = watermark_df.sparkSession
    available_df = releases.find_available_releases(list_folder(spark, folder.path))
    if feeds is None:
        feeds_df = available_df
    else:
        feeds_df = create_literal_df(
            spark, [(feed,) for feed in feeds], "source_name string"
        )
        watermark_df = watermark_df.filter(F.col("source_name").isin(*feeds))
    seeded_watermark_df = releases.seed_watermark(
        watermark_df, feeds_df, folder.seed_version
    )
    return releases.build_load_plan(available_df, seeded_watermark_df)
