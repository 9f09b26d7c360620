"""Detect repeated passages in a corpus using paragraph-level MinHash LSH.

A paragraph is a line of text. Paragraphs that collide in a band are verified by exact Jaccard
similarity and clustered into connected components. Only the first paragraph of each is kept.

Line-level matching misses passages embedded in a longer line or split across short lines. To find
those, the text is also covered with *seeds*: short, content-defined fingerprints selected by a
sliding MinHash (winnowing). Every shingle near a repeated seed is then looked up. The minimum
length applies to whole runs of repeated shingles, merged across small edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import select_hashed_texts
from skyledger.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    slice_batches,
)
from skyledger.llm.kernels.minhash import (
    SKETCH_SCHEMA,
    CirculantMinHash,
    SimilarityConfig,
)
from skyledger.llm.kernels.paragraphs import (
    winnow_fingerprints,
    find_line_paragraphs,
    hash_ngrams,
)
from skyledger.llm.kernels.passages import PassageRule, coverage_mask
from skyledger.llm.kernels.words import Words, hashed_shingles
from skyledger.llm.similar_sets import find_similar_components
from skyledger.llm.spans import merge_spans, total_length
from skyledger.operators.joins import join_null_safe, lookup_join
from skyledger.operators.key_filter import split_by_keys
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import SizedFrame, checkpoint, stage

PARAGRAPH_SIMILARITY = SimilarityConfig(rows_per_band=4, miss_rate=1e-3)
# Number of fingerprints a task buffers and checks for local duplicates before the shuffle.
PARAGRAPHS_AT_ONCE = 500_000

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LOCATION_KEYS = [*_DOCUMENT_KEYS, "start", "end"]
_LINE_SCHEMA = f"doc_id long, text_hash long, start int, end int, {SKETCH_SCHEMA}"
_FINGERPRINT_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, cluster long, proof int, "
    "has_repeats boolean, is_later boolean"
)
_SHINGLE_SCHEMA = f"from_char int, to_char int, {_FINGERPRINT_SCHEMA}"
_PASSAGE_SCHEMA = "doc_id long, text_hash long, start int, end int, is_later boolean"


def find_repeated_passages(
    docs: DataFrame,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    min_words: int = 35,
    sure_words: int = 50,
) -> DataFrame:
    """Return one row per document, with the duplicate ``spans`` for ``remove_spans`` to remove.

    ``has_repeats`` indicates whether any of the document's paragraphs also occurs elsewhere, and
    ``n_removed_chars`` is the total span length. The spans never include the first occurrence,
    ordered by ``doc_id`` and then by position. Duplicates within a document also count.

    An exact duplicate of at least ``min_words`` words is covered from its first word to its last.
    A duplicate of at least ``sure_words`` words is also detected if its edits stay within the
    similarity threshold, regardless of line breaks. Shorter duplicates are kept unless they are
    adjacent and together reach these lengths; their earlier occurrences need not be adjacent.
    Word comparison ignores ASCII case and whitespace.

    Null and empty texts have no paragraphs. Null ids sort first. Rows with the same id and text
    are treated as one document and reported once. Other columns are ignored.
    """
    if not 1 <= min_words <= sure_words:
        raise ValueError("min_words must lie between 1 and sure_words.")
    rows = select_hashed_texts(docs)
    width = min(similarity.shingle_words, min_words)
    rule = PassageRule(width, similarity.ratio, min_words, sure_words)
    lines = _flag_repeated_lines(_cluster_similar_lines(rows, similarity, min_words))
    # Add an empty span per document so that documents without duplicates appear in the result.
    empty_spans = rows.selectExpr(
        *_DOCUMENT_KEYS, "0 AS start", "0 AS end", "false AS is_later"
    )
    per_document = aggregate(
        lines.union(_find_unaligned_passages(rows, rule)).union(empty_spans),
        _DOCUMENT_KEYS,
        has_repeats="count_if(start < end) > 0",
        spans="collect_list(struct(start, end)) FILTER (WHERE is_later)",
    )
    merged_df = per_document.withColumn("spans", merge_spans(F.col("spans")))
    return merged_df.withColumn("n_removed_chars", total_length(F.col("spans")))


def _cluster_similar_lines(
    rows: DataFrame, similarity: SimilarityConfig, min_words: int
) -> DataFrame:
    """Return the location and ``cluster`` of each line that is similar to another."""
    sketch = partial(_sketch_lines, similarity=similarity, min_words=min_words)
    lines = checkpoint(
        rows.mapInArrow(sketch, _LINE_SCHEMA).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    locations = lines.select("id", *_LOCATION_KEYS)

    def join_locations(line_ids: SizedFrame) -> DataFrame:
        return split_by_keys(locations, line_ids, ["id"]).possible.join(
            line_ids.hinted, "id"
        )

    def join_text(line_ids: SizedFrame) -> DataFrame:
        lines_expr = (
            f"collect_list(struct({', '.join(line_ids.rows.columns)}, start, end))"
        )
        doc_lines = stage(
            aggregate(join_locations(line_ids), _DOCUMENT_KEYS, lines=lines_expr)
        )
        candidate_docs = split_by_keys(rows, doc_lines, _DOCUMENT_KEYS).possible
        matched_df = join_null_safe(
            candidate_docs, doc_lines.hinted, _DOCUMENT_KEYS, "inner"
        )
        return matched_df.selectExpr("text", "inline(lines)").selectExpr(
            *line_ids.rows.columns, "substr(text, start + 1, end - start) AS text"
        )

    components = stage(find_similar_components(lines, join_text, similarity))
    return join_locations(components).selectExpr(
        *_LOCATION_KEYS, "component AS cluster"
    )


def _flag_repeated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines in clusters with multiple locations, flagging all but the first ``is_later``."""
    lines = checkpoint(lines)
    location = f"struct({', '.join(_LOCATION_KEYS)})"
    clusters = aggregate(
        lines,
        ["cluster"],
        earliest=f"min({location})",
        latest=f"max({location})",
        n="count(*)",
    )
    repeated_clusters = clusters.filter("earliest != latest").drop("latest")
    joined_df = lookup_join(
        lines, repeated_clusters, ["cluster"], "inner", rows_per_key="n"
    )
    return joined_df.selectExpr(*_LOCATION_KEYS, f"{location} != earliest AS is_later")


def _find_unaligned_passages(rows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the location and ``is_later`` flag of repeated passages, ignoring line boundaries."""
    seeds = _flag_repeated_fingerprints(
        rows.mapInArrow(partial(_generate_seed_batches, rule=rule), _FINGERPRINT_SCHEMA)
    )
    doc_seeds = aggregate(
        seeds,
        _DOCUMENT_KEYS,
        earliest="collect_list(struct(start, end)) FILTER (WHERE NOT is_later)",
        later="collect_list(struct(start, end)) FILTER (WHERE is_later)",
    )
    merged_columns = {name: merge_spans(F.col(name)) for name in ("earliest", "later")}
    seed_spans = stage(doc_seeds.withColumns(merged_columns))
    candidates = split_by_keys(rows, seed_spans, _DOCUMENT_KEYS).possible
    shingles = join_null_safe(
        candidates, seed_spans.hinted, _DOCUMENT_KEYS, "inner"
    ).mapInArrow(partial(_generate_shingle_batches, rule=rule), _SHINGLE_SCHEMA)
    matches_expr = (
        "sort_array(collect_list(struct(start, end, from_char, to_char, is_later)))"
    )
    return aggregate(
        _flag_repeated_fingerprints(shingles), _DOCUMENT_KEYS, matches=matches_expr
    ).mapInArrow(partial(_merge_matches, rule=rule), _PASSAGE_SCHEMA)


def _flag_repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Keep seeds or shingles that occur at multiple locations and flag the later occurrences.

    ``start`` and ``end`` are shingle offsets. However frequent a passage is, its window partition
    receives only one row from each ``_flag_local_duplicates`` call, which limits skew.
    """
    window = Window.partitionBy("cluster", "proof").orderBy(*_LOCATION_KEYS)
    location = F.struct(*_LOCATION_KEYS)
    is_later = F.col("is_later") | (F.rank().over(window) > 1)
    has_repeats = F.col("has_repeats") | (F.lead(location).over(window) != location)
    flagged_df = fingerprints.withColumns(
        {"is_later": is_later, "has_repeats": has_repeats}
    )
    return flagged_df.filter("is_later OR has_repeats").drop(
        "cluster", "proof", "has_repeats"
    )


def _sketch_lines(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig, min_words: int
) -> Iterator[pa.RecordBatch]:
    minhash = CirculantMinHash(similarity)
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        line_starts, counts = find_line_paragraphs(words, min_words)
        doc_indices, starts, ends = words.locate(line_starts, line_starts + counts)
        sketch = minhash.sketch(
            *hashed_shingles(words, line_starts, counts, similarity.shingle_words)
        )
        doc_keys = {name: batch[name].take(doc_indices) for name in _DOCUMENT_KEYS}
        yield pa.record_batch({**doc_keys, "start": starts, "end": ends, **sketch})


def _generate_seed_batches(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    return _preaggregate_batches(
        _extract_seeds(batch, rule) for batch in slice_batches(batches)
    )


def _generate_shingle_batches(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    return _preaggregate_batches(
        _extract_shingles_near_seeds(batch, rule) for batch in slice_batches(batches)
    )


def _extract_seeds(batch: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Extract seed fingerprints short enough that two copies of a passage share at least one."""
    words = Words.of(batch["text"])
    seed_length = max(rule.intact_words * 3 // 5, rule.width)
    starts, hashes, checksums = winnow_fingerprints(
        words, seed_length, rule.intact_words - seed_length
    )
    locations = _build_location_columns(
        batch, words, starts, starts + seed_length - rule.width + 1
    )
    all_false = np.zeros(len(starts), bool)
    match_columns = {
        "cluster": hashes,
        "proof": checksums,
        "has_repeats": all_false,
        "is_later": all_false,
    }
    return pa.record_batch(locations | match_columns)


def _extract_shingles_near_seeds(
    batch: pa.RecordBatch, rule: PassageRule
) -> pa.RecordBatch:
    """Extract every shingle within ``sure_words`` of a repeated seed.

    Shingles inside ``is_later`` seeds are known duplicates, so each such run yields only one row.
    """
    words = Words.of(batch["text"])

    def pad_spans(name: str, padding: int) -> np.ndarray:
        doc_indices, bounds = _flatten_struct_lists(batch[name])
        padded = np.stack(bounds) + [[-padding], [padding]]
        return words.offsets[doc_indices] + padded.clip(
            0, words.counts[doc_indices] - rule.width + 1
        )

    search_spans = np.hstack(
        [pad_spans(name, rule.sure_words) for name in ("earliest", "later")]
    )
    duplicate_spans = pad_spans("later", 0)
    n_words = len(words.starts)
    lookup_starts = np.flatnonzero(
        coverage_mask(*search_spans, n_words)
        & ~coverage_mask(*duplicate_spans, n_words)
    )
    starts, ends = np.hstack([[lookup_starts, lookup_starts + 1], duplicate_spans])
    locations = _build_location_columns(batch, words, starts, ends)
    _, from_chars, to_chars = words.locate(starts, ends + rule.width - 1)

    hashes, checksums = hash_ngrams(words, starts, rule.width)
    is_duplicate = np.arange(len(starts)) >= len(lookup_starts)
    in_seed = is_duplicate | coverage_mask(*pad_spans("earliest", 0), n_words)[starts]
    match_columns = {
        "cluster": hashes,
        "proof": checksums,
        "has_repeats": in_seed,
        "is_later": is_duplicate,
    }
    return pa.record_batch(
        {"from_char": from_chars, "to_char": to_chars} | locations | match_columns
    )


def _build_location_columns(
    batch: pa.RecordBatch,
    words: Words,
    batch_starts: np.ndarray,
    batch_ends: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Convert batch-relative shingle ranges to document keys and document-relative offsets."""
    doc_indices = np.searchsorted(words.offsets, batch_starts, side="right") - 1
    starts, ends = (
        np.stack([batch_starts, batch_ends]) - words.offsets[doc_indices]
    ).astype(np.int32)
    return {name: batch[name].take(doc_indices) for name in _DOCUMENT_KEYS} | {
        "start": starts,
        "end": ends,
    }


def _merge_matches(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Merge each document's matches into passages: first all matches, then only the later ones."""
    for batch in batches:
        doc_indices, (starts, ends, from_chars, to_chars, later_mask) = (
            _flatten_struct_lists(batch["matches"])
        )
        for is_later, subset in (
            (False, np.arange(len(later_mask))),
            (True, np.flatnonzero(later_mask)),
        ):
            passage_bounds = rule.passages(
                doc_indices[subset], starts[subset], ends[subset]
            )
            first_indices, last_indices = (
                subset[indices] for indices in passage_bounds
            )
            doc_keys = {
                name: batch[name].take(doc_indices[first_indices])
                for name in _DOCUMENT_KEYS
            }
            spans = {"start": from_chars[first_indices], "end": to_chars[last_indices]}
            yield pa.record_batch(
                doc_keys | spans | {"is_later": np.full(len(first_indices), is_later)}
            )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into parent row indices and one value array per field."""
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    return (
        offsets_to_run_ids(lengths_to_offsets(lists.value_lengths().to_numpy())),
        fields,
    )


def _preaggregate_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= PARAGRAPHS_AT_ONCE:
            yield from _flag_local_duplicates(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield from _flag_local_duplicates(pa.concat_batches(buffer))


def _flag_local_duplicates(fingerprints: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Flag duplicates within a batch and salt the cluster key of all but the first occurrence."""
    sort_keys = [(name, "ascending") for name in ("cluster", "proof", *_LOCATION_KEYS)]
    sorted_batch = fingerprints.sort_by(sort_keys, null_placement="at_start")
    columns = dict(zip(sorted_batch.schema.names, sorted_batch.columns))
    hashes = columns["cluster"].to_numpy()
    offsets = run_offsets(hashes ^ columns["proof"].to_numpy())
    run_starts = offsets[offsets_to_run_ids(offsets)]

    is_later = columns["is_later"].to_numpy(zero_copy_only=False, writable=True)
    for key_column in (
        columns["doc_id"].is_null(),
        *(columns[name].fill_null(0) for name in _LOCATION_KEYS),
    ):
        values = key_column.to_numpy(zero_copy_only=False)
        is_later |= values != values[run_starts]
    has_repeats = columns["has_repeats"].to_numpy(zero_copy_only=False, writable=True)
    has_repeats[run_starts[is_later]] = True

    salted_hashes = hashes + np.arange(len(run_starts)) - run_starts
    match_columns = {
        "cluster": salted_hashes,
        "has_repeats": has_repeats,
        "is_later": is_later,
    }
    return pa.table(columns | match_columns).to_batches(max_chunksize=65_536)
