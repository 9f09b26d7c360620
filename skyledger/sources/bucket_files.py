"""Read and write Parquet directories bucketed by slot.

Spark only supports bucketing through catalog tables, so each call temporarily registers its files
as an external table. Dropping that table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.sql_text import string_sql
from skyledger.operators.slots import N_SLOTS, SLOT
from skyledger.session import session_settings


def write_buckets(df: DataFrame, path: str, n_buckets: int, **options: str) -> None:
    """Bucket rows by slot into a new directory. ``bucketed_lookup_join`` output is not moved."""
    spark = df.sparkSession
    partitioned = df.withMetadata(SLOT, {}).repartition(n_buckets, SLOT)
    one_task_per_bucket = {"spark.sql.shuffle.partitions": str(n_buckets)}
    with session_settings(spark, one_task_per_bucket), _temporary_table_name(
        spark
    ) as table_name:
        writer = partitioned.write.bucketBy(n_buckets, SLOT).sortBy(SLOT)
        writer.saveAsTable(table_name, "parquet", path=path, **options)


def read_buckets(
    spark: SparkSession, paths: str, schema: StructType, n_buckets: int
) -> DataFrame:
    """Read rows and slots from all directories matching a glob. Their bucketing must match."""
    columns_ddl = f"{schema.toNullable().toDDL()}, {SLOT} bigint, {N_SLOTS} bigint"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet
            CLUSTERED BY ({SLOT}) INTO {n_buckets} BUCKETS LOCATION {string_sql(paths)}"""
        )
        return spark.table(table_name).withMetadata(SLOT, {"n_buckets": n_buckets})


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.skyledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
