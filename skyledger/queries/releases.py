"""Queries on the release file listing, file contents and the ingestion watermark."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalogue import releases
from skyledger.catalogue.release_rows import parse_release_headers
from skyledger.operators.frames import repartition_if_small
from skyledger.operators.staging import checkpoint
from skyledger.plans import ingest, tables
from skyledger.queries.inputs import create_empty_warehouse
from skyledger.reports import release_files as reports
from skyledger.sources.tables import read_table

RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def available_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available releases for each feed, based only on file names."""
    return releases.find_available_releases(
        read_table(spark, data_dir, "release_files")
    ).select("file_name", "source_name", "version", "major", "minor", "published_at")


def release_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest reachable release and whether it needs loading."""
    available_df = available_releases(spark, data_dir)
    watermark_df = releases.seed_watermark(
        read_table(spark, data_dir, "ingestion_watermark"), available_df
    )
    return releases.build_load_plan(available_df, watermark_df)


def watermark_upsert(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert and return the watermark, assuming every due load succeeded."""
    warehouse = create_empty_warehouse(spark)
    warehouse.replace(
        tables.WATERMARK, read_table(spark, data_dir, "ingestion_watermark")
    )
    plan_df = checkpoint(release_load_plan(spark, data_dir))
    ingest.upsert_watermark(warehouse, plan_df, releases.get_due_loads(plan_df), now)
    return ingest.read_watermark(warehouse)


def release_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that would become null when cast, per release and column."""
    return reports.cast_audit(*_read_headers_and_lines(spark, data_dir))


def release_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each release's schema and compare it with the feed's previous release."""
    return reports.schema_drift(*_read_headers_and_lines(spark, data_dir))


def _read_headers_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    headers_df = parse_release_headers(read_table(spark, data_dir, "release_files"))
    return headers_df, repartition_if_small(
        read_table(spark, data_dir, "release_lines")
    )
