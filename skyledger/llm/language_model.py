"""Document scoring with a hashed maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended to
each text. Tokens are identified by a 64-bit hash. A token's probability is the probability of its
outcome under ``kernels.maxent``, multiplied by its smoothed share of that outcome. Each word ending
reserves a pseudocount of 0.5 for unseen words, so the probabilities sum to 1.

The full word counts stay distributed. Only a bounded set of the most frequent words (the head) is
broadcast; counts for the remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import select_texts
from skyledger.llm.kernels.arrays import (
    binary_array,
    get_buffer_and_offsets,
    list_array,
    run_sums,
    slice_batches,
)
from skyledger.llm.kernels.maxent import MaxentModel, Tokens
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import (
    BROADCAST_LIMIT_BYTES,
    SizedFrame,
    checkpoint,
    stage,
)

SMOOTHING_ALPHA = 0.5

_ROWS_PER_BLOCK = 64
_MIN_TABLE_BITS = 16
_TOKENS_PER_ROW = 256
_COUNT_BATCH_BYTES = 4 * 1024 * 1024
# Damps the first updates to a weight row, which would otherwise overfit a single example.
_INITIAL_SQUARED_GRADIENTS = 16.0


@dataclass(frozen=True)
class ModelSettings:
    """Settings for a model with ``n_classes ** 2`` outcomes and ``2 ** table_bits`` weight rows.

    By default the weight table scales with the number of training tokens. It is capped at
    ``max_table_bytes`` because every task holds it in memory.

    Training runs for one epoch, split into ``n_updates`` shards. For each shard, every task takes
    gradient steps on its own texts, and the tasks' weight deltas are then averaged.
    """

    n_classes: int = 32
    table_bits: int | None = None
    n_updates: int = 3
    learning_rate: float = 0.5
    max_broadcast_words: int = 1 << 19
    max_table_bytes: int = BROADCAST_LIMIT_BYTES

    def __post_init__(self):
        if self.n_classes < 2 or self.n_classes % 2:
            raise ValueError("The number of classes must be even.")

    @property
    def n_endings(self) -> int:
        """The number of word-ending outcomes (the first half; the rest are the top words)."""
        return self.n_classes**2 // 2

    def table_rows(self, n_tokens: int) -> int:
        """Return the number of weight rows, a power of two, for ``n_tokens`` training tokens."""
        bits = self.table_bits
        if bits is None:
            target_bits = max(
                (n_tokens // _TOKENS_PER_ROW).bit_length(), _MIN_TABLE_BITS
            )
            bits = min(
                target_bits,
                (self.max_table_bytes // (4 * self.n_classes)).bit_length() - 1,
            )
        return max(2**bits, _ROWS_PER_BLOCK)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: distributed ``counts`` (``word``, ``n``) and bounded arrays to broadcast."""

    settings: ModelSettings
    counts: SizedFrame
    n_tokens: int
    head: dict[str, np.ndarray]
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count words and train the model on the full text of every row.

    Null text is treated as empty, and rows are not deduplicated. The counts are exact. The weights
    depend slightly on how the rows are partitioned.
    """
    texts = select_texts(docs)
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_words, n_endings=settings.n_endings),
        "word long, ending int, n long",
    )
    counts = stage(
        aggregate(partial_counts, ["word"], ending="min(ending)", n="sum(n)"),
        n_tokens="sum(n)",
    )
    head = _build_vocabulary(counts.rows, settings)
    n_tokens = counts.metrics["n_tokens"] or 0
    return LanguageModel(
        settings,
        counts.reduced_to(counts.rows.drop("ending")),
        n_tokens,
        head,
        _train_weights(texts, head, settings, n_tokens),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is the same under a
    unigram model with add-0.5 smoothing. ``n_known`` counts the tokens seen in training. Null or
    empty text has only the end token. Ids may be null or duplicated; other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    score_partition = partial(
        _score,
        head=sc.broadcast(model.head),
        weights=sc.broadcast(model.weights),
        settings=model.settings,
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, log_rates double, "
        "rare array<long>"
    )
    scored = checkpoint(
        select_texts(docs)
        .mapInArrow(score_partition, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts = lookup_join(
        scored.select("row", F.explode("rare").alias("word")),
        model.counts,
        ["word"],
        "inner",
    )
    rare_totals = aggregate(
        rare_counts,
        ["row"],
        n_rare_known="count(*)",
        gain=f"sum(log10(1 + n / {SMOOTHING_ALPHA}D))",
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(model.n_tokens + SMOOTHING_ALPHA * (model.counts.n_rows + 1))
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_known + coalesce(n_rare_known, 0) AS n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_rates")).alias("score"),
    )


def _build_vocabulary(
    counts: DataFrame, settings: ModelSettings
) -> dict[str, np.ndarray]:
    """Return the most frequent ``words``, their ``counts`` and the smoothed outcome ``masses``."""
    binned = counts.withColumn("level", F.floor(8 * F.log2("n")))
    histogram = aggregate(
        binned, ["level", "ending"], n_words="count(*)", n="sum(n)"
    ).toArrow()
    levels, endings, n_words, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )
    n_words_at_or_above = np.bincount(levels, n_words)[::-1].cumsum()[::-1]
    min_level = int((n_words_at_or_above > settings.max_broadcast_words).sum())
    head = (
        binned.filter(f"level >= {min_level}").select("word", "ending", "n").toArrow()
    )
    words, head_endings, head_counts = (
        column.to_numpy()
        for column in head.sort_by([("n", "descending"), ("word", "ascending")])
    )

    masses = np.zeros(settings.n_classes**2)
    masses[: settings.n_endings] = SMOOTHING_ALPHA
    np.add.at(masses, endings, n_tokens + SMOOTHING_ALPHA * n_words)
    top_word_masses = head_counts[: len(masses) - settings.n_endings] + SMOOTHING_ALPHA
    np.subtract.at(masses, head_endings[: len(top_word_masses)], top_word_masses)
    masses[settings.n_endings :][: len(top_word_masses)] = top_word_masses
    return {"words": words, "counts": head_counts, "masses": masses}


def _train_weights(
    texts: DataFrame,
    head: dict[str, np.ndarray],
    settings: ModelSettings,
    n_tokens: int,
) -> np.ndarray:
    sc = texts.sparkSession.sparkContext
    broadcast_head = sc.broadcast(head)
    # Each task emits a full table of deltas, so it should process a full partition's worth of text.
    n_tasks = max(
        texts.rdd.getNumPartitions() // settings.n_updates, sc.defaultParallelism
    )
    weights = np.zeros((settings.table_rows(n_tokens), settings.n_classes), "f4")
    schema = "block int, n_tokens long, change binary"
    for update in range(settings.n_updates):
        shard = texts.filter(f"pmod(xxhash64(doc_id), {settings.n_updates}) = {update}")
        broadcast_weights = sc.broadcast(weights)
        rate = settings.learning_rate / math.sqrt(update + 1)
        train_partition = partial(
            _compute_weight_deltas,
            head=broadcast_head,
            weights=broadcast_weights,
            settings=settings,
            rate=rate,
        )
        deltas = (
            shard.select("text").coalesce(n_tasks).mapInArrow(train_partition, schema)
        )
        mean_deltas = (
            deltas.repartition("block").mapInArrow(_average_deltas, schema).toArrow()
        )
        broadcast_weights.unpersist()
        weights = weights.copy()
        blocks = weights.reshape(len(weights) // _ROWS_PER_BLOCK, -1)
        for batch in slice_batches(mean_deltas.to_batches(), "change"):
            blocks[batch["block"].to_numpy()] += _unpack_deltas(batch)
    return weights


def _count_words(
    batches: Iterable[pa.RecordBatch], n_endings: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=_COUNT_BATCH_BYTES):
        tokens = Tokens.of(batch["text"], n_endings)
        codes, words = pd.factorize(tokens.hashes)
        endings = np.empty(len(words), np.int32)
        endings[codes] = tokens.endings
        yield pa.record_batch(
            {"word": words, "ending": endings, "n": np.bincount(codes)}
        )


def _read(
    batches: Iterable[pa.RecordBatch],
    head: dict[str, np.ndarray],
    settings: ModelSettings,
) -> Iterator[tuple[pa.RecordBatch, Tokens, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its tokens, their ``head`` ranks (-1 if absent) and outcomes."""
    index = pd.Index(head["words"])
    for batch in slice_batches(batches):
        tokens = Tokens.of(batch["text"], settings.n_endings)
        ranks = index.get_indexer(tokens.hashes)
        word_outcomes = settings.n_endings + ranks
        has_word_outcome = (ranks >= 0) & (word_outcomes < len(head["masses"]))
        yield batch, tokens, ranks, np.where(
            has_word_outcome, word_outcomes, tokens.endings
        )


def _compute_weight_deltas(
    batches: Iterable[pa.RecordBatch],
    head: Broadcast,
    weights: Broadcast,
    settings: ModelSettings,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    """Run gradient updates on one partition and yield the weight delta of each block."""
    model = MaxentModel(head.value["masses"], weights.value.copy())
    squared_grads = np.full(len(model.weights), _INITIAL_SQUARED_GRADIENTS, np.float32)
    n_tokens = 0
    for _, tokens, _, outcomes in _read(batches, head.value, settings):
        model.learn(outcomes, tokens.offsets, squared_grads, rate, tokens.hashes)
        n_tokens += len(outcomes)
    if n_tokens:
        deltas = (model.weights - weights.value).reshape(
            len(squared_grads) // _ROWS_PER_BLOCK, -1
        )
        yield _pack_deltas(
            np.arange(len(deltas)), np.full(len(deltas), n_tokens), deltas
        )


def _average_deltas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the token-weighted mean delta of each block, keeping only running sums in memory."""
    weighted_sums, token_totals = {}, {}
    for batch in slice_batches(batches, "change"):
        blocks = batch["block"].to_pylist()
        counts = batch["n_tokens"].to_pylist()
        for block, n_tokens, delta in zip(blocks, counts, _unpack_deltas(batch)):
            weighted_sums[block] = weighted_sums.get(block, 0) + n_tokens * delta
            token_totals[block] = token_totals.get(block, 0) + n_tokens
    if weighted_sums:
        counts = np.array(list(token_totals.values()))
        means = np.stack(list(weighted_sums.values())) / counts[:, None]
        yield _pack_deltas(np.array(list(weighted_sums)), counts, means)


def _pack_deltas(
    blocks: np.ndarray, n_tokens: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    deltas_fp16 = deltas.astype(np.float16)
    packed = binary_array(
        deltas_fp16.tobytes(), np.arange(len(deltas_fp16) + 1) * deltas_fp16[0].nbytes
    )
    columns = {"block": blocks.astype(np.int32), "n_tokens": n_tokens, "change": packed}
    return pa.record_batch(columns)


def _unpack_deltas(batch: pa.RecordBatch) -> np.ndarray:
    packed, _ = get_buffer_and_offsets(batch["change"])
    return np.frombuffer(packed, np.float16).reshape(len(batch), -1).astype(float)


def _score(
    batches: Iterable[pa.RecordBatch],
    head: Broadcast,
    weights: Broadcast,
    settings: ModelSettings,
) -> Iterator[pa.RecordBatch]:
    """Score each text, treating its ``rare`` words as unseen. A later join adds their counts."""
    masses = head.value["masses"]
    model = MaxentModel(masses, weights.value)
    log_masses = np.log10(masses.clip(SMOOTHING_ALPHA))
    log_counts = np.log10(np.append(head.value["counts"], 0) + SMOOTHING_ALPHA)
    for batch, tokens, ranks, outcomes in _read(batches, head.value, settings):
        log_probs = model.log10_probabilities(outcomes, tokens.offsets, tokens.hashes)
        log_rates = log_probs - log_masses[outcomes]
        rare_indices = np.flatnonzero(ranks < 0)
        rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": np.diff(tokens.offsets - rare_offsets),
                "log_counts": run_sums(log_counts[ranks], tokens.offsets),
                "log_rates": run_sums(log_rates, tokens.offsets),
                "rare": list_array(tokens.hashes[rare_indices], rare_offsets),
            }
        )
