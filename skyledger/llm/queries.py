"""Queries that apply each corpus operator to a full table, with signature ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.frames import in_fold
from skyledger.llm.kernels.minhash import SimilarityConfig
from skyledger.llm.language_model import score_documents, train_language_model
from skyledger.llm.mixing import schedule_mix, compute_tempered_targets
from skyledger.llm.near_duplicates import find_near_duplicate_groups
from skyledger.llm.personal_data import find_personal_data
from skyledger.llm.repeated_passages import find_repeated_passages
from skyledger.llm.token_files import read_tokens, write_tokens
from skyledger.llm.toxicity import train_lexicon, score_toxicity
from skyledger.llm.url_filter import Rule, classify_urls
from skyledger.llm.vector_search import quantise, top_k_inner_products
from skyledger.operators.staging import new_scratch_path
from skyledger.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with repeated passages and list the spans that duplicate an earlier one."""
    passages_df = find_repeated_passages(read_table(spark, data_dir, "documents"))
    return passages_df.select("doc_id", "has_repeats", "n_removed_chars", "spans")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one fifth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` or a rule-labelled template."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents, write them in ``doc_id`` order, and summarise the output."""
    folder = new_scratch_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), folder)
    return describe_tokens(spark, folder)


def describe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start offset, token count and token id CRC-32 of each document in ``folder``."""
    tokens_df = read_tokens(spark, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from lexicon training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    lexicon = train_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = score_toxicity(docs["text"], lexicon)
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of ``COUNTED_PII_KINDS``, all spans as text."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downsamples sources above the mean size."""
    docs = read_table(spark, data_dir, "documents")
    return schedule_mix(docs, compute_tempered_targets(docs)).drop("text_hash")
