"""Near-duplicate document detection using circulant MinHash and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.frames import select_texts
from skyledger.llm.kernels.arrays import slice_batches
from skyledger.llm.kernels.minhash import (
    SKETCH_SCHEMA,
    CirculantMinHash,
    SimilarityConfig,
)
from skyledger.llm.kernels.words import Words, hashed_shingles
from skyledger.llm.similar_sets import find_similar_components
from skyledger.operators.key_filter import split_by_keys
from skyledger.operators.staging import SizedFrame, checkpoint, stage


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the
    shingle width produces one shingle. ``component_id`` is the minimum id in the document's
    connected component of the similarity graph, and the document with that id is kept.

    Null or blank text has no shingles and no edges. A row with a null id has no edges and a null
    component, and is kept. Rows that share an id count as one document with the union of their
    edges. Other columns are ignored.
    """
    texts = select_texts(docs).withColumnRenamed("doc_id", "id")
    sketches = checkpoint(
        texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity),
            f"id long, {SKETCH_SCHEMA}",
        )
    )

    def with_text(candidates: SizedFrame) -> DataFrame:
        return split_by_keys(texts, candidates, ["id"]).possible.join(
            candidates.hinted, "id"
        )

    components = find_similar_components(sketches, with_text, similarity)
    return sketches.join(stage(components).hinted, "id", "left").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns."""
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = stage(groups.filter("NOT kept").select("doc_id"))
    candidates, unique_docs = split_by_keys(docs, duplicate_ids, ["doc_id"])
    is_duplicate = docs["doc_id"] == duplicate_ids.rows["doc_id"]
    return candidates.join(duplicate_ids.hinted, is_duplicate, "left_anti").union(
        unique_docs
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    minhash = CirculantMinHash(similarity)
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        shingle_sets = hashed_shingles(
            words, words.offsets[:-1], words.counts, similarity.shingle_words
        )
        yield pa.record_batch({"id": batch["id"], **minhash.sketch(*shingle_sets)})
