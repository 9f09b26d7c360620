"""Cluster MinHash sketches by verified similarity without enumerating the pairs in an LSH bucket.

1. Texts with identical shingle sets are linked directly and reduced to one representative.
2. Buckets with the same minimum id form a *group*. Only group members are candidates.
3. In oversized groups, texts with too many unique shingles to match any member are pruned.
   This removes the many texts that have only a single passage in common.
4. Each candidate is verified against one hub text, which clusters near duplicates in linear time.
5. In groups that still span multiple components, every cross-component pair is verified.

Verification runs on *tiles*: two blocks of a group, of bounded weight, processed in one task.
Tiles are planned using only ids, and texts are joined last. Each tile returns only a spanning
forest of its edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.kernels.arrays import offsets_to_run_ids, run_offsets, slice_batches
from skyledger.llm.kernels.minhash import SimilarityConfig, find_component_roots
from skyledger.llm.kernels.words import Words, hashed_shingles, numbered_shingles
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.operators.key_filter import split_by_keys
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import SizedFrame, checkpoint, stage

# Target bytes of text per block. Each text counts as at least MIN_WEIGHT bytes.
BLOCK_BYTES = 1024 * 1024
MIN_WEIGHT = 2048


def find_similar_components(
    sketches: DataFrame,
    join_text: Callable[[SizedFrame], DataFrame],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each ``id`` that is linked to another, with the minimum id of its ``component``.

    ``sketches`` is a checkpointed DataFrame with ``id`` and the ``SKETCH_SCHEMA`` columns.
    ``join_text`` adds the ``text`` column to a frame of ids.
    """
    sketches = sketches.filter("id IS NOT NULL AND size > 0")
    duplicate_edges = _link_exact_duplicates(sketches)
    possible_duplicates, unmatched_df = split_by_keys(
        sketches, duplicate_edges, {"b": F.col("id")}
    )
    is_duplicate = F.expr("id = b AND set_low = digest")
    deduplicated_df = possible_duplicates.join(
        duplicate_edges.hinted, is_duplicate, "left_anti"
    ).union(unmatched_df)
    lsh_candidates = stage(join_text(_find_lsh_candidates(deduplicated_df)))
    texts = lsh_candidates.reduced_to(lsh_candidates.rows.select("id", "text"))
    candidates = aggregate(
        lsh_candidates.rows,
        ["id", "size", "groups"],
        weight=f"sum(greatest(octet_length(text), {MIN_WEIGHT}))",
        n_texts="count(*)",
    )
    candidates = _prune_candidates(checkpoint(candidates), texts, similarity)

    edges = checkpoint(
        _verify(_join_tile_texts(_build_hub_tiles(candidates), texts), similarity)
    )
    remaining_tiles = _build_cross_component_tiles(
        candidates, stage(connected_components(edges))
    )
    if remaining_tiles is not None:
        edges = edges.union(
            _verify(_join_tile_texts(remaining_tiles, texts), similarity)
        )
    components = connected_components(edges.union(duplicate_edges.rows.drop("digest")))
    return components.withColumnRenamed("node", "id")


def _link_exact_duplicates(sketches: DataFrame) -> SizedFrame:
    """Return edges ``(a, b)`` from the minimum id per shingle set ``digest`` to each duplicate."""
    digest_keys = ["set_low", "set_high"]
    duplicate_digests = stage(
        aggregate(sketches, digest_keys, a="min(id)", n="count(*)").filter("n > 1")
    )
    digests = split_by_keys(
        sketches.select("id", *digest_keys), duplicate_digests, digest_keys
    ).possible
    joined_df = lookup_join(
        digests, duplicate_digests, digest_keys, "inner", rows_per_key="n"
    )
    return stage(
        joined_df.filter("id != a").selectExpr("a", "id AS b", "set_low AS digest")
    )


def _find_lsh_candidates(sketches: DataFrame) -> SizedFrame:
    """Return ids that share an LSH band with another, with their ``groups`` (up to one per band)."""
    bands = sketches.select("id", "size", F.explode("bands").alias("band"))
    buckets = stage(
        aggregate(bands, ["band"], group="min(id)", n="count(*)").filter("n > 1")
    )
    candidate_bands = split_by_keys(bands, buckets, ["band"]).possible
    members = lookup_join(candidate_bands, buckets, ["band"], "inner", rows_per_key="n")
    return stage(
        aggregate(members, ["id"], size="min(size)", groups="collect_set(group)")
    )


def _explode_groups(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("group", F.explode("groups")).drop("groups")


def _prune_candidates(
    candidates: DataFrame, texts: SizedFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove candidates from oversized groups in which they provably have no match.

    At threshold ``t``, sets of sizes ``m`` and ``n`` match only if they share at least
    ``(m + n) t / (1 + t)`` shingles and ``n >= t m``. ``n_own`` counts the shingles unique to a
    text, which cannot contribute to the overlap.
    """
    members = _explode_groups(candidates)
    groups = aggregate(
        members, ["group"], least_size="min(size)", load="sum(weight)", n="count(*)"
    )
    oversized_groups = stage(groups.filter(f"load > {BLOCK_BYTES}"))
    if not oversized_groups.n_rows:
        return candidates.withColumn("n_own", F.lit(0))

    members_to_check = checkpoint(
        lookup_join(members, oversized_groups, ["group"], "inner", rows_per_key="n")
    )
    ids = stage(members_to_check.select("id").distinct())
    member_texts = split_by_keys(texts.rows, ids, ["id"]).possible.join(
        ids.hinted, "id"
    )
    shingles = member_texts.mapInArrow(
        partial(_find_shingle_owners, width=similarity.shingle_words),
        "shingle long, id long",
    )
    owners = aggregate(shingles, ["shingle"], id="min(id)", n="count(*)")
    unique_counts = aggregate(
        owners.filter("n = 1 AND id IS NOT NULL"), ["id"], n_own="count(*)"
    )
    # When multiple texts share an id, their counts are combined and cannot be used for pruning.
    n_unique = F.expr("if(n_texts = 1, coalesce(n_own, 0), 0)")

    p, q = similarity.ratio.as_integer_ratio()
    insufficient_overlap = f"(size - n_own) * {q} < size * {p} OR (size - n_own) * {p + q} < (size + least_size) * {p}"
    exclusions = aggregate(
        members_to_check.join(unique_counts, "id", "left").withColumn(
            "n_own", n_unique
        ),
        ["id"],
        n_own="max(n_own)",
        hopeless=f"collect_list(group) FILTER (WHERE {insufficient_overlap})",
    )
    pruned_df = candidates.join(stage(exclusions).hinted, "id", "left").selectExpr(
        "id",
        "weight",
        "coalesce(n_own, 0) AS n_own",
        "coalesce(array_except(groups, hopeless), groups) AS groups",
    )
    return pruned_df.filter("size(groups) > 0")


def _build_hub_tiles(candidates: DataFrame) -> DataFrame:
    """Pair each text with its first group's hub, the member with the fewest unique shingles."""
    members = candidates.selectExpr("*", "array_min(groups) AS group", "id AS label")
    plan = aggregate(
        members,
        ["group"],
        core="min_by(id, struct(n_own, id))",
        core_load="1",
        other_load="sum(weight)",
        n="count(*)",
    )
    return _assign_tiles(members, stage(plan.filter("n > 1")), among_others=False)


def _build_cross_component_tiles(
    candidates: DataFrame, components: SizedFrame
) -> DataFrame | None:
    """Build tiles for all pairs in a group except those within its largest component by weight.

    Return None if no group spans multiple components.
    """
    labelled_df = candidates.join(components.hinted, F.expr("id = node"), "left")
    members = _explode_groups(
        labelled_df.withColumn("label", F.coalesce("component", "id"))
    )
    component_sizes = aggregate(
        members, ["group", "label"], load="sum(weight)", n="count(*)"
    )
    plan = aggregate(
        component_sizes,
        ["group"],
        core="max_by(label, struct(load, label))",
        core_load="max(load)",
        other_load="sum(load) - max(load)",
        n="sum(n)",
    )
    unresolved = stage(plan.filter("other_load > 0"))
    return (
        _assign_tiles(members, unresolved, among_others=True)
        if unresolved.n_rows
        else None
    )


def _assign_tiles(
    members: DataFrame, plan: SizedFrame, among_others: bool
) -> DataFrame:
    """Assign each member to its tiles. Only a group's core blocks have negative block numbers.

    Each non-core block is paired with every core block and, if ``among_others`` is set, with every
    other non-core block.
    """
    members = members.select("group", "label", "id")
    block_counts = lookup_join(
        members, plan, ["group"], "inner", rows_per_key="n"
    ).selectExpr(
        "*",
        f"ceil(core_load / {BLOCK_BYTES}) AS n_core",
        f"ceil(other_load / {BLOCK_BYTES}) AS n_other",
    )
    max_block = "n_other - 1" if among_others else "-1L"
    block_pairs = block_counts.selectExpr(
        "*",
        "if(label = core, -1 - pmod(xxhash64(id), n_core), pmod(xxhash64(id), n_other)) AS block",
        f"explode(if(label = core, sequence(0L, n_other - 1), sequence(-n_core, {max_block}))) met",
    )
    tile_expr = "xxhash64(group, least(block, met), greatest(block, met)) AS tile"
    return block_pairs.filter("block != met").selectExpr(tile_expr, "id")


def _join_tile_texts(tiles: DataFrame, texts: SizedFrame) -> DataFrame:
    """Join tiles to their texts. A text in many tiles, such as a hub, is a hot key in this join."""
    staged_tiles = stage(tiles)
    if staged_tiles.fits_broadcast:
        return texts.rows.join(staged_tiles.hinted, "id")
    candidate_texts = split_by_keys(texts.rows, staged_tiles, ["id"]).possible
    return lookup_join(
        staged_tiles.rows, texts.reduced_to(candidate_texts), ["id"], "inner"
    )


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    partitioned_df = tiles.repartition("tile").sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(
        partial(_find_spanning_edges, similarity=similarity), "a long, b long"
    )


def _find_shingle_owners(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct shingle per slice with its text's id, or null if shared in that slice."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        shingles, offsets = hashed_shingles(
            words, words.offsets[:-1], words.counts, width
        )
        distinct, first_indices, n_texts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        owner_ids = pa.array(
            batch["id"].to_numpy()[offsets_to_run_ids(offsets)[first_indices]],
            mask=n_texts > 1,
        )
        yield pa.record_batch({"shingle": distinct.view(np.int64), "id": owner_ids})


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of each tile's spanning forest, comparing actual words rather than hashes."""
    threshold = similarity.ratio
    for batch in _rebatch_by_tile(batches):
        ids = batch["id"].to_numpy()
        shingles, offsets = numbered_shingles(
            Words.of(batch["text"]), similarity.shingle_words
        )
        roots = ids.copy()
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
            bounds = offsets[start : end + 1]
            root_indices = find_component_roots(
                shingles[bounds[0] : bounds[-1]], bounds - bounds[0], threshold
            )
            roots[start:end] = ids[start:end][root_indices]
        yield pa.record_batch({"a": roots[roots != ids], "b": ids[roots != ids]})


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    buffer = []
    for batch in slice_batches(batches):
        last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
        if last_tile_start or (buffer and buffer[0]["tile"][0] != batch["tile"][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.concat_batches(buffer)
