"""Detect benchmark contamination in training documents using a per-shard FM-index.

No text is shuffled. Each task splits its documents into shards, indexes each shard's words, runs a
batched backward search for all benchmark n-grams and merges the matches into spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    select_hashed_texts,
    document_join_condition,
    split_by_findings,
    text_or_empty,
)
from skyledger.llm.kernels.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from skyledger.llm.kernels.fm_index import NO_SYMBOL, FmIndex
from skyledger.llm.kernels.words import LETTERS_AND_DIGITS, Words
from skyledger.llm.spans import merge_spans, total_length
from skyledger.operators.frames import union_all
from skyledger.operators.staging import checkpoint, stage

SHARD_BYTES = 2 * 1024 * 1024
# The benchmark is broadcast and searched in blocks that exceed this size by at most one item.
BENCHMARK_BLOCK_BYTES = 2 * 1024 * 1024

# Symbol 0 terminates a shard. _GAP separates documents and replaces out-of-vocabulary words.
_GAP, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HITS_SCHEMA = (
    "doc_id long, text_hash long, n_words long, item_ids array<string>, "
    f"word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids`` and the ``spans`` to remove for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``ngram_size`` consecutive words of a benchmark row (``item_id``, ``text``), or all
    its words if it has fewer. ``n_hit`` counts the document's words covered by any matching n-gram.
    ``item_ids`` lists the ids of the matched items as sorted strings.

    Null and empty texts have no words in either input. Items with a null id still match but are
    omitted from ``item_ids``, and duplicate ids are listed once. Documents are deduplicated by
    ``doc_id`` (including null) and text. Other columns are ignored.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    hashed_df = select_hashed_texts(docs)
    block_results = []
    for block in _iter_benchmark_blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(block)
        search = partial(
            _find_ngram_hits, items=items, width=ngram_size, shard_bytes=SHARD_BYTES
        )
        block_results.append(checkpoint(hashed_df.mapInArrow(search, _HITS_SCHEMA)))
        items.unpersist()

    def collect_flattened(name: str) -> Column:
        return F.flatten(F.collect_set(name))

    item_ids = F.array_compact(collect_flattened("item_ids"))
    by_document = union_all(block_results).groupBy("doc_id", "text_hash", "n_words")
    return by_document.agg(
        total_length(merge_spans(collect_flattened("word_spans"))).alias("n_hit"),
        F.sort_array(F.array_distinct(item_ids)).alias("item_ids"),
        merge_spans(collect_flattened("spans")).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop documents containing a benchmark n-gram. Use ``remove_spans`` to keep the other text."""
    findings_df = find_contamination(docs, benchmark, ngram_size)
    contaminated = stage(findings_df.filter("n_hit > 0").select("doc_id", "text_hash"))
    candidates_df, clean_df = split_by_findings(docs, contaminated)
    return candidates_df.join(
        contaminated.hinted,
        document_join_condition(docs, contaminated.rows),
        "left_anti",
    ).union(clean_df)


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in one or more bounded blocks, fetching one partition at a time."""
    items_df = benchmark.select(
        benchmark["item_id"].cast("string").alias("item_id"),
        text_or_empty(benchmark).cast("binary").alias("text"),
    )
    schema = pa.schema({"item_id": pa.string(), "text": pa.binary()})
    block, n_bytes = [], 0
    for item in items_df.filter("length(text) > 0").toLocalIterator():
        if n_bytes >= BENCHMARK_BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(block, schema)
            block, n_bytes = [], 0
        block.append(item.asDict())
        n_bytes += len(item.text) + len(item.item_id or "")
    yield pa.RecordBatch.from_pylist(block, schema)


@dataclass(frozen=True)
class _NgramIndex:
    """An inverted index from a block's distinct encoded n-grams to the items containing them."""

    vocabulary: pa.Array
    patterns: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, item_texts: pa.Array, width: int) -> _NgramIndex:
        words = Words.of(item_texts, LETTERS_AND_DIGITS)
        encoded = words.spellings().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        n_ngrams = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        items = np.repeat(np.arange(len(n_ngrams)), n_ngrams)
        word_indices = concat_ranges(words.offsets[:-1], n_ngrams)[:, None] + np.arange(
            width
        )
        ngrams = symbols.take(word_indices, mode="clip")
        ngrams[word_indices >= words.offsets[items + 1, None]] = NO_SYMBOL
        patterns, inverse, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        return cls(
            encoded.dictionary,
            patterns,
            items[np.argsort(inverse)],
            lengths_to_offsets(counts),
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and first word index of each match in a shard, in text order."""
        codes = (
            pc.index_in(words.spellings(), value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(codes >= 0)
        follows_gap = np.append(True, codes < 0)
        follows_gap[words.offsets] = True
        symbol_positions = np.arange(len(in_vocab)) + np.cumsum(follows_gap[in_vocab])
        symbols = np.full(symbol_positions.max(initial=0) + 1, _GAP, np.int32)
        symbols[symbol_positions] = codes[in_vocab] + _FIRST_WORD

        found, positions = FmIndex(symbols, len(self.vocabulary) + _FIRST_WORD).find(
            self.patterns
        )
        order = np.argsort(positions)
        return (
            found[order],
            in_vocab[np.searchsorted(symbol_positions, positions[order])],
        )

    def items_by_text(
        self, found: np.ndarray, doc_indices: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct item indices matched by each text, as a flat array and offsets."""
        pairs = np.unique(doc_indices << 32 | found)
        doc_indices = pairs >> 32
        found = pairs.astype(np.uint32)
        n_items = self.item_offsets[found + 1] - self.item_offsets[found]
        items = self.items[concat_ranges(self.item_offsets[found], n_items)]
        pairs = np.unique(np.repeat(doc_indices, n_items) << 32 | items)
        return pairs.astype(np.uint32), np.searchsorted(
            pairs >> 32, np.arange(n_texts + 1)
        )


def _find_ngram_hits(
    batches: Iterable[pa.RecordBatch], items: Broadcast, width: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    ngram_index = _NgramIndex.of(items.value["text"], width)
    lengths = (ngram_index.patterns != NO_SYMBOL).sum(axis=1)
    for shard in slice_batches(batches, max_bytes=shard_bytes):
        words = Words.of(shard["text"], LETTERS_AND_DIGITS)
        found, word_starts = ngram_index.occurrences(words)
        doc_indices = np.searchsorted(words.offsets, word_starts, side="right") - 1
        item_indices, item_offsets = ngram_index.items_by_text(
            found, doc_indices, len(shard)
        )

        word_starts, word_ends = _merge_overlaps(
            word_starts, word_starts + lengths[found]
        )
        doc_indices, starts, ends = words.locate(word_starts, word_ends)
        doc_starts = words.offsets[doc_indices]
        span_offsets = np.searchsorted(word_starts, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "text_hash": shard["text_hash"],
                "n_words": words.counts,
                "item_ids": list_array(
                    items.value["item_id"].take(item_indices), item_offsets
                ),
                "word_spans": _build_span_lists(
                    word_starts - doc_starts, word_ends - doc_starts, span_offsets
                ),
                "spans": _build_span_lists(starts, ends, span_offsets),
            }
        )


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    return list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)
