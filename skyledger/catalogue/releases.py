"""Release discovery, incremental load planning and per-feed watermarks.

The watermark is a version marker per feed, not an event time. Every function processes all feeds
at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.versions import (
    parse_version_sql,
    release_feed_sql,
    release_label_sql,
    version_label_sql,
)
from skyledger.operators.frames import union_all
from skyledger.operators.keys import aggregate

WATERMARK_SCHEMA = "source_name string, version string, last_checked_at timestamp, last_ingested_at timestamp"

# Initial version for a new feed, and the limits on how far one run looks past the watermark.
SEED_VERSION = "v4.4"
MAX_MINOR_STEPS = 10
MAX_MAJOR_STEPS = 3


def find_available_releases(listing: DataFrame) -> DataFrame:
    """Filter a file listing to releases, adding the feed and version parsed from ``file_name``."""
    releases = listing.selectExpr(
        "*",
        f"{release_feed_sql('file_name')} AS source_name",
        f"{release_label_sql('file_name')} AS version",
    ).filter("source_name IS NOT NULL")
    version_sql = parse_version_sql("version")
    return releases.selectExpr(
        "*", f"{version_sql}.major AS major", f"{version_sql}.minor AS minor"
    )


def seed_watermark(
    watermark: DataFrame, feeds: DataFrame, seed_version: str = SEED_VERSION
) -> DataFrame:
    """Return exactly one watermark row per feed in ``watermark`` or ``feeds``.

    Duplicates are merged, keeping the highest valid version. Feeds with none get ``seed_version``.
    """
    rows = union_all([watermark, feeds.select("source_name")]).filter(
        "source_name IS NOT NULL"
    )
    state = aggregate(
        rows,
        ["source_name"],
        highest=f"max({parse_version_sql('version', optional_prefix=True)})",
        last_checked_at="max(last_checked_at)",
        last_ingested_at="max(last_ingested_at)",
    )
    stored_version = F.expr(version_label_sql("highest.major", "highest.minor"))
    version = F.coalesce(stored_version, F.lit(seed_version)).alias("version")
    return state.select("source_name", version, "last_checked_at", "last_ingested_at")


def build_load_plan(
    releases: DataFrame,
    watermark: DataFrame,
    max_minor_steps: int = MAX_MINOR_STEPS,
    max_major_steps: int = MAX_MAJOR_STEPS,
) -> DataFrame:
    """Find each feed's latest release reachable from a seeded watermark, and flag pending loads.

    A version gap may indicate an upload in progress, so the search follows consecutive minor
    versions and stops at the first gap. Only if it cannot advance at all does it try later major
    versions, continuing from the first one that has a ``.0`` release.
    """
    in_lookahead_sql = f"""major - stored.major BETWEEN 0 AND {max_major_steps}
        AND minor - IF(major = stored.major, stored.minor, 0) BETWEEN 0 AND {max_minor_steps}"""
    feeds = watermark.selectExpr(
        "source_name",
        "version AS stored_version",
        f"{parse_version_sql('version')} AS stored",
        "last_ingested_at IS NULL AS never_loaded",
    )
    available_versions = releases.select("source_name", "version", "major", "minor")
    candidate_versions = aggregate(
        feeds.join(available_versions, "source_name", "left"),
        feeds.columns,
        in_reach=f"collect_set(IF({in_lookahead_sql}, version, NULL))",
    )

    next_major_sql = f"""array_min(filter(
        sequence(stored.major, stored.major + {max_major_steps}),
        _major -> _major > stored.major AND {_is_listed_sql("_major", "0")}))"""
    latest_version_sql = f"""IF(
        next_major IS NULL OR {_is_listed_sql("stored.major", "stored.minor + 1")},
        {_latest_reachable_version_sql("stored.major", "stored.minor", max_minor_steps)},
        {_latest_reachable_version_sql("next_major", "0", max_minor_steps - 1)})"""
    file_name_sql = "concat(source_name, '_', latest_version, '.csv.gz')"
    return (
        candidate_versions.selectExpr("*", f"{next_major_sql} AS next_major")
        .selectExpr("*", f"{latest_version_sql} AS latest_version")
        .selectExpr(
            "source_name",
            "stored_version",
            "latest_version",
            "latest_version != stored_version OR never_loaded AS is_pending",
            f"IF(array_contains(in_reach, latest_version), {file_name_sql}, NULL) AS file_name",
        )
    )


def _is_listed_sql(major: str, minor: str) -> str:
    return f"array_contains(in_reach, {version_label_sql(major, minor)})"


def _latest_reachable_version_sql(major: str, start_minor: str, max_steps: int) -> str:
    """Build SQL for the last consecutive version within ``max_steps`` of ``start_minor``."""
    max_minor = f"{start_minor} + {max_steps}"
    stop_condition = (
        f"_minor -> _minor = {max_minor} OR NOT {_is_listed_sql(major, '_minor + 1')}"
    )
    return version_label_sql(
        major,
        f"array_min(filter(sequence({start_minor}, {max_minor}), {stop_condition}))",
    )


def get_due_loads(plan: DataFrame) -> DataFrame:
    """Return the pending feeds in a plan that have a file to load."""
    return plan.filter("is_pending AND file_name IS NOT NULL")


def get_unfinished_loads(plan: DataFrame, watermark: DataFrame) -> DataFrame:
    """Return the due loads whose feed has not yet ingested the planned version or a later one."""
    ingested_versions = watermark.filter("last_ingested_at IS NOT NULL").selectExpr(
        "source_name AS feed",
        f"{parse_version_sql('version', optional_prefix=True)} AS reached",
    )
    is_ingested_sql = (
        f"feed = source_name AND reached >= {parse_version_sql('latest_version')}"
    )
    return get_due_loads(plan).join(
        ingested_versions, F.expr(is_ingested_sql), "left_anti"
    )


def advance_watermark(
    watermark: DataFrame, plan: DataFrame, loaded_feeds: DataFrame, now: datetime
) -> DataFrame:
    """Return the updated watermark after checking the plan's feeds and loading ``loaded_feeds``.

    Feeds outside the plan keep their timestamps, and versions never decrease.
    """
    loaded_flags = loaded_feeds.selectExpr("source_name", "true AS was_loaded")
    load_results = plan.join(loaded_flags, "source_name", "left").selectExpr(
        "source_name",
        "IF(was_loaded, latest_version, stored_version) AS version",
        "was_loaded IS TRUE AS was_loaded",
    )
    state = seed_watermark(
        union_all([watermark, load_results.drop("was_loaded")]), plan
    )
    was_loaded = F.col("was_loaded")
    update_conditions = {
        "last_checked_at": was_loaded.isNotNull(),
        "last_ingested_at": was_loaded,
    }
    timestamps = {
        name: F.when(condition, now).otherwise(F.col(name))
        for name, condition in update_conditions.items()
    }
    joined = state.join(load_results.drop("version"), "source_name", "left")
    return joined.withColumns(timestamps).drop("was_loaded")
