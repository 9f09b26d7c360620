"""Mixing sources to target weights with Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block
``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. After
any number of slots, each source is then less than one block away from its target share.

The schedule repeats with a bounded period, so each document's slot comes from a lookup and the
corpus is never scanned sequentially.

If there are too many tempered sources for that period, the excess is scheduled as a single pool
whose slots are distributed through a binary tree. Each node keeps both of its children within half
a block of their share.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql_text import quoted
from skyledger.llm.frames import document_join_condition, text_or_empty, with_offsets
from skyledger.operators.frames import create_literal_df
from skyledger.operators.joins import join_null_safe, lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.ranking import rank_within
from skyledger.operators.staging import checkpoint, stage

# Weights are rounded to integer shares of this many slots. Divisible by 1 through 10 and by 100.
PERIOD = 100_800


@dataclass(frozen=True)
class Tempering:
    """Caps a source of ``x`` times the mean size at ``x ** exponent`` times the mean."""

    mean: float
    exponent: float

    def amount(self, size: Column) -> Column:
        return F.least(size, self.mean * (size / self.mean) ** self.exponent)


@dataclass(frozen=True)
class MixTargets:
    """The target share of each source in a mix.

    Sources missing from ``weights`` form one pool with weight ``other_weight``. ``total`` is the
    size of the mix and defaults to the largest size that every source can supply. With
    ``tempering``, each pooled source gets a share of the pool proportional to its tempered size.
    """

    weights: Mapping[str | None, float]
    other_weight: float = 0.0
    total: float | None = None
    tempering: Tempering | None = field(default=None, compare=False)

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf
            for weight in [*self.weights.values(), self.other_weight]
        ):
            raise ValueError("Weights must be finite and not negative.")
        if len(self.weights) > PERIOD // 10:
            raise ValueError(
                f"Name at most {PERIOD // 10} sources, and pool the others."
            )


def compute_tempered_targets(
    docs: DataFrame,
    exponent: float = 0.5,
    size: Column | None = None,
    max_sources: int = 1000,
) -> MixTargets:
    """Compute targets that keep sources up to the mean size in full and downsample larger ones.

    A source of ``x`` times the mean size contributes ``x ** exponent`` times the mean. The largest
    ``max_sources`` get explicit weights. The rest are tempered the same way, but their weights are
    not collected to the driver.
    """
    sizes = stage(
        aggregate(_select_document_sizes(docs, size), ["source"], size="sum(size)"),
        total="sum(size)",
    )
    if not sizes.n_rows:
        return MixTargets({})
    tempering = Tempering(sizes.metrics["total"] / sizes.n_rows, exponent)
    tempered = sizes.rows.withColumn("amount", tempering.amount(F.col("size")))
    tempered = tempered.withColumn("whole", _rounded_amount(tempering))
    top_sources = (
        tempered.orderBy(F.desc("size"), "source").limit(max_sources).collect()
    )
    amounts = {row.source: row.amount for row in top_sources}
    pool_amount = 0
    if sizes.n_rows > max_sources:
        pool_amount = tempered.agg(F.sum("whole")).first()[0] - sum(
            row.whole for row in top_sources
        )
    return MixTargets(
        amounts, pool_amount, sum(amounts.values()) + pool_amount, tempering
    )


def schedule_mix(
    docs: DataFrame,
    targets: MixTargets,
    block_size: int = 8192,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``block`` and that block's ``release``, ``deadline`` and ``slot``.

    A document belongs to the block in which it starts, at ``offset`` within its source. It is
    ``selected`` if that offset lies within the source's share of the total. ``weight`` is the
    source's rounded share; if it is 0, ``slot`` is null.

    ``size`` defaults to the text length in characters plus one; a size that is null or below 1
    counts as 1. A null source is treated as a regular source, and null text as empty. Rows with the
    same ``doc_id`` (null-safe), text and source are merged into one document with their sizes
    summed. Other columns are ignored.
    """
    spark = docs.sparkSession
    names = list(targets.weights)
    weights = [*targets.weights.values(), targets.other_weight]
    stream_lookup = create_literal_df(
        spark, enumerate(names), "stream int, source string"
    )
    doc_sizes = aggregate(
        _select_document_sizes(docs, size),
        ["doc_id", "text_hash", "source"],
        size="sum(size)",
    )
    stream_docs = checkpoint(
        join_null_safe(
            doc_sizes, F.broadcast(stream_lookup), ["source"], "left"
        ).withColumns(
            {
                "stream": F.coalesce("stream", F.lit(len(names))),
                "draw": F.xxhash64(F.lit(seed), "doc_id", "text_hash", "source"),
            }
        )
    )
    size_by_stream = dict(stream_docs.groupBy("stream").sum("size").collect())
    stream_sizes = [size_by_stream.get(stream, 0) for stream in range(len(weights))]

    quotas = compute_integer_quotas(weights)
    period = max(sum(quotas), 1)
    streams = create_literal_df(
        spark,
        zip(
            count(),
            quotas,
            accumulate(stream_sizes, initial=0),
            _allocate_stream_amounts(targets, stream_sizes),
        ),
        "stream int, quota long, stream_start long, share long",
    )
    slot_lookup = create_literal_df(
        spark,
        schedule_pfair_period(quotas),
        "stream int, turn long, slot_in_period long",
    )

    has_tempered_pool = bool(targets.tempering and stream_sizes[-1] and quotas[-1])
    direct_docs = (
        stream_docs.filter(f"stream < {len(names)}")
        if has_tempered_pool
        else stream_docs
    )
    doc_offsets = with_offsets(
        direct_docs, ["stream", "draw", "doc_id"], F.col("size"), "at"
    )
    blocks = (
        doc_offsets.join(F.broadcast(streams), "stream")
        .selectExpr("*", "at - stream_start AS offset", "nullif(quota, 0) AS n_turns")
        .selectExpr("*", f"offset DIV {block_size} AS block")
        .selectExpr("*", "block % n_turns AS turn")
    )
    schedule = blocks.join(
        F.broadcast(slot_lookup), ["stream", "turn"], "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "source",
        "size",
        f"quota / {period} AS weight",
        "offset",
        "block",
        f"block * {period} DIV n_turns AS release",
        f"((block + 1) * {period} + n_turns - 1) DIV n_turns AS deadline",
        f"block DIV n_turns * {period} + slot_in_period AS slot",
        "offset < share AS selected",
    )
    if not has_tempered_pool:
        return schedule

    pool = _assign_pool_blocks(
        stream_docs.filter(f"stream = {len(names)}"), targets.tempering, block_size
    )
    pool = pool.join(F.broadcast(streams), "stream").selectExpr(
        "*",
        "pool_block % quota AS turn",
        "CAST(amount AS decimal(38)) * quota AS n_turns",
        f"CAST(pool_amount AS decimal(38)) * {period} AS n_slots",
    )
    pool_schedule = pool.join(F.broadcast(slot_lookup), ["stream", "turn"]).selectExpr(
        *doc_sizes.columns,
        "double(n_turns) / double(n_slots) AS weight",
        "offset",
        "block",
        "block * n_slots DIV n_turns AS release",
        "((block + 1) * n_slots + n_turns - 1) DIV n_turns AS deadline",
        f"pool_block DIV quota * {period} + slot_in_period AS slot",
        "offset < bround(amount * (share / pool_amount)) AS selected",
    )
    return schedule.unionByName(pool_schedule)


def apply_mix(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the selected documents with all their columns, sorted in schedule order."""
    selected = schedule.filter("selected").select(
        "doc_id", "text_hash", "source", "slot", "offset"
    )
    positions = stage(selected).hinted
    same_source = docs["source"].cast("string").eqNullSafe(positions["source"])
    joined = docs.join(
        positions, document_join_condition(docs, positions) & same_source
    )
    ordered = joined.orderBy(positions["slot"], positions["offset"])
    return ordered.select(*(docs[quoted(name)] for name in docs.columns))


def compute_integer_quotas(weights: Sequence[float]) -> list[int]:
    """Convert weights to slots per period, in lowest terms. A nonzero weight gets at least 1."""
    total = sum(weights)
    quotas = [
        max(round(PERIOD * weight / total), 1) if weight else 0 for weight in weights
    ]
    return [quota // (math.gcd(*quotas) or 1) for quota in quotas]


def schedule_pfair_period(quotas: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return ``(stream, turn, slot)`` for each slot of one period, earliest deadline first."""
    period = sum(quotas)
    releases = defaultdict(
        list, {0: [(stream, 0) for stream, quota in enumerate(quotas) if quota]}
    )
    ready_queue, schedule = [], []
    for slot in range(period):
        for stream, turn in releases.pop(slot, ()):
            heapq.heappush(
                ready_queue, (-(-(turn + 1) * period // quotas[stream]), stream, turn)
            )
        _, stream, turn = heapq.heappop(ready_queue)
        schedule.append((stream, turn, slot))
        releases[max((turn + 1) * period // quotas[stream], slot + 1)].append(
            (stream, turn + 1)
        )
    return schedule


def _assign_pool_blocks(
    docs: DataFrame, tempering: Tempering, block_size: int
) -> DataFrame:
    """Add ``offset`` and ``block`` within the source, and ``pool_block``, its index in the pool.

    The source's share of the pool is ``amount / pool_amount``.
    """
    sizes = aggregate(docs, ["source"], size="sum(size)")
    sources = stage(
        sizes.withColumn("amount", _rounded_amount(tempering)), total="sum(amount)"
    )
    source_offsets = with_offsets(
        sources.rows, ["source"], F.col("size"), "source_start"
    )
    leaves = rank_within(
        source_offsets.withColumn("order", -F.col("amount")), [], ["order", "source"]
    )
    max_level = max((sources.n_rows - 1).bit_length() - 1, 0)
    path_steps = leaves.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    ).selectExpr(
        "source",
        "amount",
        "source_start",
        "level",
        "shiftright(rank - 1, level) AS node",
    )
    nodes = aggregate(
        path_steps, ["level", "node"], own="sum(amount)", n="count(*)"
    ).selectExpr("*", "sum(own) OVER (PARTITION BY level, node DIV 2) AS fork")
    paths = aggregate(
        lookup_join(path_steps, nodes, ["level", "node"], "inner", rows_per_key="n"),
        ["source", "amount", "source_start"],
        path="sort_array(collect_list(struct(level, node % 2 AS side, own, fork)))",
    )
    # Block k of a child node maps to block (k + 1/2) * fork / own of its parent, where ``own`` and
    # ``fork`` are the child and parent amounts. ``side`` breaks ties.
    to_parent_block = (
        "(k, s) -> (CAST(2 * k + 1 AS decimal(38)) * s.fork - s.side) DIV (2 * s.own)"
    )
    doc_offsets = with_offsets(docs, ["source", "draw", "doc_id"], F.col("size"), "at")
    return (
        lookup_join(doc_offsets, paths, ["source"], "inner")
        .selectExpr("*", "at - source_start AS offset")
        .selectExpr("*", f"offset DIV {block_size} AS block")
        .selectExpr("*", f"aggregate(path, block, {to_parent_block}) AS pool_block")
        .withColumn("pool_amount", F.lit(sources.metrics["total"]))
    )


def _rounded_amount(tempering: Tempering) -> Column:
    return F.greatest(F.bround(tempering.amount(F.col("size"))).cast("long"), F.lit(1))


def _allocate_stream_amounts(
    targets: MixTargets, stream_sizes: Sequence[int]
) -> list[int]:
    """Return the target size to select from each stream."""
    weights = [*targets.weights.values(), targets.other_weight]
    if targets.total is not None:
        scale = targets.total / (sum(weights) or 1)
    else:
        scale = min(
            (n / w for n, w in zip(stream_sizes, weights) if n and w), default=0
        )
    return [round(weight * scale) for weight in weights]


def _select_document_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    size = F.length(text_or_empty(docs)) + 1 if size is None else size
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(docs)).alias("text_hash"),
        docs["source"].cast("string").alias("source"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
