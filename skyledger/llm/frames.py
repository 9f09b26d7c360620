"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import create_literal_df
from skyledger.operators.key_filter import KeyFilterResult, split_by_keys
from skyledger.operators.staging import SizedFrame, checkpoint


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and add ``text_hash`` to distinguish rows with null or duplicate ids."""
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))


def document_join_condition(docs: DataFrame, findings: DataFrame) -> Column:
    """Build the null-safe condition joining documents to findings from ``select_hashed_texts``."""
    hash_matches = F.xxhash64(text_or_empty(docs)) == findings["text_hash"]
    return docs["doc_id"].eqNullSafe(findings["doc_id"]) & hash_matches


def split_by_findings(docs: DataFrame, findings: SizedFrame) -> KeyFilterResult:
    """Split documents into candidates for ``document_join_condition`` and rows that skip the join."""
    join_keys = {"doc_id": docs["doc_id"], "text_hash": F.xxhash64(text_or_empty(docs))}
    return split_by_keys(docs, findings, join_keys)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. False for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(False))


def with_offsets(
    df: DataFrame, order_by: Sequence[str], size: Column, output_col: str
) -> DataFrame:
    """Add a column with the cumulative ``size`` of all preceding rows, sorted by ``order_by``.

    Rows are range-partitioned and summed within each partition, so only one total per partition is
    collected to the driver. Tied rows get distinct offsets in nondeterministic order.
    """
    sized_df = df.withColumns(
        {"_size": size.cast("long"), "_origin": F.spark_partition_id()}
    )
    partitioned_df = checkpoint(
        sized_df.repartitionByRange(*order_by, "_origin").withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = sorted(partitioned_df.groupBy("_range").sum("_size").collect())
    base_offsets = accumulate((total for _, total in totals), initial=0)
    offsets_df = create_literal_df(
        df.sparkSession,
        zip((range_id for range_id, _ in totals), base_offsets),
        "_range int, _base long",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_base") + F.sum("_size").over(window) - F.col("_size")
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, offset.alias(output_col)
    )
