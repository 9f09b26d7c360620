"""SparkSession helpers and the recommended settings for this library.

These settings only affect performance and housekeeping; job results do not depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages block sizes, which hides skew unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when all build-side partitions fit, to avoid sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Let Spark delete its own checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Parquet data expands about 4x in a shuffle, so this yields a typical shuffle partition size.
PARQUET_BYTES_PER_PARTITION = 32 * 1024**2
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scale_shuffle_partitions(
    spark: SparkSession, parquet_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to the table size, never reducing it.

    Adaptive query execution coalesces partitions when only narrow rows or aggregates are shuffled.
    """
    key = "spark.sql.shuffle.partitions"
    n_partitions = min(
        parquet_bytes // PARQUET_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    return session_settings(
        spark, {key: str(max(n_partitions, int(spark.conf.get(key))))}
    )
