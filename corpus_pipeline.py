"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and tokenise documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. Each stage's output is written to Parquet and read back as the next input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.mixing import apply_mix, schedule_mix, compute_tempered_targets
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import TOXICITY_THRESHOLD, describe_tokens
from skyledger.llm.token_files import write_tokens
from skyledger.llm.toxicity import drop_toxic, train_lexicon
from skyledger.operators.staging import new_scratch_path
from skyledger.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the ``labels`` table."""
    return drop_toxic(
        docs,
        train_lexicon(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the surrounding text may leak answers."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources and interleave documents to keep the source mix uniform."""
    return apply_mix(docs, schedule_mix(docs, compute_tempered_targets(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in document storage order and return their per-document metadata."""
    token_dir = new_scratch_path(spark, "tokens")
    storage_order = [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    # Part numbers are padded to only five digits, so sort by name length first for numeric order.
    write_tokens(docs, token_dir, order=[F.length(F.input_file_name()), *storage_order])
    return describe_tokens(spark, token_dir).withColumn(
        "token_folder", F.lit(token_dir)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return one row per tokenised document."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_scratch_path(spark, "corpus")
    for name, apply_stage in STAGES:
        apply_stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
