"""Tests comparing the sky operators with brute-force results on synthetic edge-case positions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skyledger.functions.sphere import separation_arcsec
from skyledger.operators import graph
from skyledger.operators.frames import create_literal_df
from skyledger.operators.sky import (
    SkyIndex,
    SkyPoints,
    SkyTree,
    grid,
    linked_groups,
    match_one_to_one,
    pairs_within,
    summarise_nearby,
    tree,
)
from tests.odd_tables import jitter_position
from tests.rows import ARCSEC, INF, NAN, collect_tuples

FIELD_CENTRES = [
    (0.0, 90.0),
    (0.0, -90.0),
    (0.0, 0.0),
    (359.9999, -31.0),
    (45.0, 35.2644),
]
INVALID_COORDS = [
    (None, 1.0),
    (1.0, None),
    (NAN, 1.0),
    (INF, 1.0),
    (1.0, NAN),
    (-99.0, -99.0),
]


def generate_positions(seed, n, spreads):
    rng = random.Random(seed)
    return [
        jitter_position(rng, *rng.choice(FIELD_CENTRES), rng.choice(spreads))
        for _ in range(n)
    ]


def make_sky_points(spark, side, positions):
    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    df = create_literal_df(
        spark, rows, f"{side} bigint, {side}_ra double, {side}_dec double"
    )
    return SkyPoints(df, side, f"{side}_ra", f"{side}_dec")


def pairwise_separations(probes, catalogue):
    """Return all pairwise separations in arcseconds, computed from cross and dot products."""

    def to_unit_vectors(positions):
        ra, dec = np.radians(np.array(positions)).T
        return np.stack(
            [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)], axis=1
        )

    a = to_unit_vectors(probes)[:, None]
    b = to_unit_vectors(catalogue)[None]
    return (
        np.degrees(
            np.arctan2(np.linalg.norm(np.cross(a, b), axis=2), (a * b).sum(axis=2))
        )
        * 3600
    )


def brute_force_nearest(probes, catalogue, k=1, radius=np.inf):
    matches = []
    for probe, row in enumerate(pairwise_separations(probes, catalogue)):
        nearest = [
            int(n) for n in np.argsort(row, kind="stable")[:k] if row[n] < radius
        ]
        matches += [(probe, rank, n) for rank, n in enumerate(nearest, 1)] or [
            (probe, None, None)
        ]
    return matches


def test_separation_is_accurate_across_scales_and_positions(spark):
    cases = [
        (150.0, 2.0, 150.0, 2.0, 0.0),
        (150.0, 2.0001, 150.0, 2.0, 0.36),
        (359.99995, 0.0, 0.00005, 0.0, 0.36),
        (-0.00005, 0.0, 720.00005, 0.0, 0.36),
        (0.0, 89.99995, 180.0, 89.99995, 0.36),
        (10.0, 90.0, 200.0, 90.0, 0.0),
        (10.0002, 60.0, 10.0, 60.0, 0.36),
        (0.0, 0.0, 180.0, 0.0001, 647_999.64),
        (0.0, 0.0, 180.0, 0.0, 648_000.0),
    ]
    df = create_literal_df(
        spark, cases, "a double, b double, c double, d double, expected double"
    )
    for forward, reverse, expected in df.select(
        separation_arcsec(*"abcd"), separation_arcsec(*"cdab"), "expected"
    ).collect():
        assert (
            forward
            == reverse
            == pytest.approx(expected, rel=0, abs=1e-8 if expected else 0)
        )


@pytest.mark.parametrize("radius", [0.5, 40.0, 400_000.0])
def test_pairs_within_finds_each_close_pair_once(spark, either_size, radius):
    probes = generate_positions(1, 150, [0.5, 20])
    catalogue = generate_positions(2, 150, [0.5, 20])
    pairs_df = pairs_within(
        make_sky_points(spark, "p", probes + INVALID_COORDS),
        make_sky_points(spark, "c", catalogue + INVALID_COORDS),
        radius,
    )
    expected = np.argwhere(pairwise_separations(probes, catalogue) < radius)
    assert collect_tuples(pairs_df, "p", "c") == [
        tuple(pair) for pair in expected.tolist()
    ]


@pytest.mark.parametrize("capacity", [grid.CELL_CAPACITY, 4], ids=["listed", "crowded"])
def test_index_finds_nearest_neighbour_within_radius(
    spark, either_size, monkeypatch, capacity
):
    monkeypatch.setattr(grid, "CELL_CAPACITY", capacity)
    probes = generate_positions(3, 400, [1, 8])
    catalogue = generate_positions(4, 400, [1, 8]) * 2
    index = SkyIndex(make_sky_points(spark, "c", catalogue + INVALID_COORDS), 0.5)
    expected = [
        (probe, nearest)
        for probe, _, nearest in brute_force_nearest(probes, catalogue, radius=0.5)
    ]
    unmatched = [(len(probes) + n, None) for n in range(len(INVALID_COORDS))]
    assert (
        collect_tuples(
            index.nearest(make_sky_points(spark, "p", probes + INVALID_COORDS)),
            "p",
            "c",
        )
        == expected + unmatched
    )


@pytest.mark.parametrize(("k", "fanout"), [(1, tree.FANOUT), (3, 8), (9, 8)])
def test_tree_finds_k_nearest_at_any_distance(
    spark, either_size, monkeypatch, k, fanout
):
    monkeypatch.setattr(tree, "FANOUT", fanout)
    probes = generate_positions(5, 300, [0.01, 30, 3_000, 500_000])
    catalogue = (
        generate_positions(6, 900, [0.01, 1, 30]) + generate_positions(7, 10, [30]) * 20
    )
    nearest_df = SkyTree(
        make_sky_points(spark, "c", catalogue + INVALID_COORDS), k
    ).nearest(make_sky_points(spark, "p", probes))
    assert collect_tuples(
        nearest_df, "p", "neighbour_rank", "c"
    ) == brute_force_nearest(probes, catalogue, k)


@pytest.mark.parametrize("catalogue", [[], [(180.0, 0.0)], [(1.0, 0.0), (359.0, 0.0)]])
def test_tree_returns_all_neighbours_when_fewer_than_k_exist(spark, catalogue):
    nearest_df = SkyTree(make_sky_points(spark, "c", catalogue), 3).nearest(
        make_sky_points(spark, "p", [(0.0, 0.0), INVALID_COORDS[0]])
    )
    expected = [(0, n + 1, n) for n in range(len(catalogue))] or [(0, None, None)]
    assert collect_tuples(nearest_df, "p", "neighbour_rank", "c") == [
        *expected,
        (1, None, None),
    ]


def test_dense_clusters_on_both_sides_avoid_pairwise_comparison(spark):
    def make_dense_grid(side, shift):
        df = spark.range(62_500).selectExpr(
            f"id AS {side}",
            f"10 + (id % 250 + {shift}) * 2e-7 AS {side}_ra",
            f"20 + (id DIV 250) * 2e-7 AS {side}_dec",
        )
        return SkyPoints(df, side, f"{side}_ra", f"{side}_dec")

    assert (
        SkyIndex(make_dense_grid("c", 0), 0.5)
        .nearest(make_dense_grid("p", 0.25))
        .filter("p = c")
        .count()
        == 62_500
    )
    assert collect_tuples(
        linked_groups(make_dense_grid("c", 0), 1.0).drop("c").distinct()
    ) == [(0, 62_500)]


@pytest.mark.parametrize(("n_left", "n_right"), [(1, 50), (60, 45), (40, 70)])
def test_one_to_one_match_handles_duplicate_and_competing_positions(
    spark, n_left, n_right
):
    rng = random.Random(10)

    def generate_with_duplicates(n_copies):
        frequent, infrequent, *singletons = (
            jitter_position(rng, 0.0, 30.0, 0.25) for _ in range(14)
        )
        positions = [frequent] * n_copies + [infrequent] * 5 + singletons
        return rng.sample(positions, len(positions))

    left = generate_with_duplicates(n_left)
    right = generate_with_duplicates(n_right)
    separations = pairwise_separations(left, right)
    expected = {}
    for _, a, b in sorted(
        (separations[a, b], a, b) for a, b in np.argwhere(separations < 0.7).tolist()
    ):
        if a not in expected and b not in expected.values():
            expected[a] = b
    matched_df = match_one_to_one(
        make_sky_points(spark, "p", left + INVALID_COORDS),
        make_sky_points(spark, "c", right),
        0.7,
    )
    assert collect_tuples(matched_df, "p", "c") == sorted(expected.items())


def test_duplicate_positions_on_both_sides_avoid_pairwise_comparison(spark):
    probes, catalogue = (
        make_sky_points(spark, side, [(0.0, 0.0)] * 50_000) for side in "pc"
    )
    assert match_one_to_one(probes, catalogue, 0.5).filter("p = c").count() == 50_000
    counts_df = summarise_nearby(probes, catalogue, 0.5, "n")
    assert counts_df.filter("n = 50000").count() == 50_000


def test_counts_in_dense_and_sparse_fields_match_brute_force(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(grid, "CELL_CAPACITY", 30)
    monkeypatch.setattr(tree, "FANOUT", 8)
    centres = generate_positions(11, 200, [0.3, 30])
    candidates = generate_positions(12, 600, [0.1, 0.4, 30])
    candidates += candidates[:50]
    separations = pairwise_separations(centres, candidates)
    expected = [
        (p, (row < 0.5).sum(), row.argmin() if row.min() < 0.5 else None)
        for p, row in enumerate(separations)
    ]
    expected += [(len(centres) + n, 0, None) for n in range(len(INVALID_COORDS))]
    probes = make_sky_points(spark, "p", centres + INVALID_COORDS)
    catalogue = make_sky_points(spark, "c", candidates + INVALID_COORDS)
    assert (
        collect_tuples(
            summarise_nearby(probes, catalogue, 0.5, "n", "c"), "p", "n", "c"
        )
        == expected
    )


def make_dense_cluster(spark, side, seed, n):
    """Return ``n`` distinct points in a 0.7 arcsec square, as ``SkyPoints`` and as a list."""
    positions = np.random.default_rng(seed).uniform(0, 0.7 * ARCSEC, (n, 2)) + [10, 0]
    return make_sky_points(spark, side, positions.tolist()), positions.tolist()


def test_counts_dense_cluster_without_materialising_all_pairs(spark):
    probes, centres = make_dense_cluster(spark, "p", 1, 50_000)
    catalogue, candidates = make_dense_cluster(spark, "c", 2, 50_000)
    actual = collect_tuples(
        summarise_nearby(probes, catalogue, 0.5, "n", "c"), "p", "n", "c"
    )
    separations = pairwise_separations(centres[:20], candidates)
    assert len(actual) == 50_000
    assert actual[:20] == [
        (p, (row < 0.5).sum(), row.argmin()) for p, row in enumerate(separations)
    ]


def test_matches_dense_cluster_one_to_one_without_materialising_all_pairs(spark):
    (left, left_positions), (right, right_positions) = make_dense_cluster(
        spark, "p", 3, 50_000
    ), make_dense_cluster(spark, "c", 4, 50_000)
    left_ids, right_ids, separations = map(
        np.array, zip(*collect_tuples(match_one_to_one(left, right, 0.5)))
    )
    assert (
        len(set(left_ids)) == len(set(right_ids)) == len(left_ids) > 49_000
        and separations.max() < 0.5
    )

    # Greedy closest-first matching is the only stable matching: no two rows are closer to each
    # other than both are to their assigned matches.
    left_separations, right_separations = np.full((2, 50_000), 0.5)
    left_separations[left_ids], right_separations[right_ids] = separations, separations
    for p in [*np.argsort(-left_separations)[:150], *range(150)]:
        [row] = pairwise_separations([left_positions[p]], right_positions)
        assert (row > np.minimum(left_separations[p], right_separations) - 1e-8).all()


def test_linked_groups_are_transitive_and_exclude_near_misses(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 150)
    rng = random.Random(8)
    chain = [(100.0, -10 + 0.99 * step * ARCSEC) for step in range(120)]
    clusters = [
        jitter_position(rng, 200.0, 40 + offset * ARCSEC, 0.02)
        for offset in (0, 1.06, 2.25)
        for _ in range(150)
    ]
    positions = generate_positions(9, 500, [2, 6]) + chain + clusters + chain[:5]
    rng.shuffle(positions)

    adjacency = pairwise_separations(positions, positions) < 1
    labels = np.arange(len(positions))
    while (
        (new_labels := np.where(adjacency, labels, len(positions)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    expected = [
        (n, min_id, (labels == min_id).sum()) for n, min_id in enumerate(labels)
    ]
    assert (
        collect_tuples(
            linked_groups(make_sky_points(spark, "c", positions + INVALID_COORDS), 1.0)
        )
        == expected
    )
