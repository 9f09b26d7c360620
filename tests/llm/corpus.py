"""Synthetic test documents."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import create_literal_df

# Intermediate and output column names used by the operators, which input tables may also contain.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "score",
        "spans",
        "size",
        "text_hash",
        "kept",
        "start",
        "end",
        "group",
        "n",
        "row",
    ),
    *(
        "slot",
        "offset",
        "place",
        "toxic",
        "host",
        "path",
        "label",
        "shard",
        "_size",
        "a.b",
    ),
    *("block", "words"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One\tTWO\n\nthree",
    "ÉCOLE école İstanbul   日本語 😀 a\x00b \x1c",
    "x" * 70_000,
    "la " * 30_000,
)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], n_parts: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts), n_parts)


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[Sequence], n_parts: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs, adding columns with conflicting names."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string").repartition(n_parts)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES})


def generate_words(seed: int, n_words: int, n_distinct: int = 1_000_000) -> list[str]:
    """Generate random words. Different seeds rarely share words unless ``n_distinct`` is small."""
    rng = random.Random(seed)
    return [f"wö{rng.randrange(n_distinct)}" for _ in range(n_words)]


def tokenize_words(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return distinct word shingles. Non-empty text under ``width`` words yields one shingle."""
    words = tokenize_words(text)
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    return {tuple(words[start : start + width]) for start in range(n_shingles)}


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict by ``key``, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
