"""Exact top-k inner product search, using one ball tree per vector shard.

Each task searches one tile: a shard paired with a block of queries, both of bounded size. Shards
are processed in rounds of increasing size. After each round, every query's current k-th result is
passed to the remaining shards as a threshold, so pruning can start at the root node.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.llm.kernels.arrays import concat_ranges
from skyledger.llm.kernels.ball_tree import NO_ID, NO_SCORE, TopKSearch
from skyledger.operators.frames import create_literal_df
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.staging import SizedFrame, checkpoint, stage

SHARD_BYTES = 4 * 1024 * 1024
QUERY_BLOCK_BYTES = 4 * 1024 * 1024
WAVE_GROWTH = 16

_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector: Column, scale: float = 256) -> Column:
    """Quantise each vector component to the integer ``floor(scale * x)``.

    Returns null if the vector is null, or if any component is null, not finite, or too large for a
    64-bit integer.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < 2.0**63, F.lit(False)))
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; see ``quantise``. Ties are broken by the
    smaller id. With ``skip_own_id``, candidates with the same id as the query are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Candidates are not deduplicated, and queries with the same id share one result list. Scores
    that could overflow 64 bits raise an error. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    staged_queries = _stage_valid_vectors(queries)
    staged_candidates = _stage_valid_vectors(candidates)
    n_shards = math.ceil(staged_candidates.n_bytes / SHARD_BYTES)
    n_blocks = math.ceil(staged_queries.n_bytes / QUERY_BLOCK_BYTES)
    top_k = create_literal_df(queries.sparkSession, [], f"{_RESULT_SCHEMA}, rank int")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, skip_own_id)

    n_searched = 0
    while n_blocks and n_searched < n_shards:
        shard_ids = range(n_searched, min(max(n_searched * WAVE_GROWTH, 1), n_shards))
        shards = staged_candidates.rows.withColumn(
            "shard", F.pmod("scatter", F.lit(n_shards))
        )
        shards = shards.filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        thresholds = top_k.filter(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS bar_score", "vec_id AS bar_id"
        )
        blocks = staged_queries.rows.join(thresholds, "vec_id", "left")
        blocks = blocks.withColumn("block", F.pmod("scatter", F.lit(n_blocks)))
        tiles = _replicate_to_tiles(shards, "block", range(n_blocks)).cogroup(
            _replicate_to_tiles(blocks, "shard", shard_ids)
        )
        results = tiles.applyInArrow(search_tile, _RESULT_SCHEMA).union(
            top_k.drop("rank")
        )
        top_k = checkpoint(
            get_top_n_per_key(results, ["query_id"], ["-score", "vec_id"], k, "rank")
        )
        n_searched = shard_ids.stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def _stage_valid_vectors(rows: DataFrame) -> SizedFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return stage(
        valid.withColumn("scatter", F.xxhash64(F.monotonically_increasing_id()))
    )


def _replicate_to_tiles(rows: DataFrame, name: str, ids: range) -> GroupedData:
    """Replicate the rows once per id, stored in column ``name``, and group them by tile."""
    exploded_ids = F.expr(f"explode(sequence({ids[0]}L, {ids[-1]}L))")
    return rows.withColumn(name, exploded_ids).drop("scatter").groupBy("shard", "block")


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    vectors, queries = _to_padded_matrices(
        shard["vector"].combine_chunks(), block["vector"].combine_chunks()
    )
    search = TopKSearch(
        queries,
        query_ids if skip_own_id else None,
        block["bar_score"].fill_null(NO_SCORE).to_numpy(),
        block["bar_id"].fill_null(NO_ID).to_numpy(),
        k,
    )
    if len(shard) and len(block):
        search.run(vectors, shard["vec_id"].to_numpy())
    has_result = search.scores != NO_SCORE
    return pa.table(
        {
            "query_id": np.repeat(query_ids, has_result.sum(axis=1)),
            "vec_id": search.ids[has_result],
            "score": search.scores[has_result],
        }
    )


def _to_padded_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert integer list arrays to zero-padded matrices of equal width."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(row_lengths.max(initial=0) for row_lengths in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix.ravel()[
            concat_ranges(np.arange(len(row_lengths)) * width, row_lengths)
        ] = column.flatten().to_numpy()
    return matrices
